"""Allow or block URLs by a list of canonical URLs: a blocked Bloom filter, then an exact join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.session import ship_code

WORDS = 8
BITS_PER_ENTRY = 16


def host_of(url: str) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; without one, empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """A key's block, and its bit in each of the block's eight words."""
    key = hashes.view(np.uint64)
    block = (key >> np.uint64(32)) % np.uint64(n_blocks)
    mixed = (key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(16)
    shifts = mixed[:, None] >> (np.uint64(6) * np.arange(WORDS, dtype=np.uint64)) & np.uint64(63)
    return block.astype(np.int64), np.uint64(1) << shifts


def bloom_filter(hashes: DataFrame, n: int, most_bytes: int) -> np.ndarray:
    """Blocks of eight 64-bit words over the column ``hash``, built in tasks and merged by Spark.

    One block, a cache line, answers for a key. The filter grows with the list up
    to ``most_bytes``, which bounds what is broadcast; beyond that more false
    positives pass, and the join that follows removes them.
    """
    n_blocks = int(min(max(1, n * BITS_PER_ENTRY // (64 * WORDS) + 1), most_bytes // (8 * WORDS)))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = _bits(batch.column("hash").to_numpy(), n_blocks)
            place = block[:, None] * WORDS + np.arange(WORDS)
            yield pa.record_batch([pa.array(place.ravel()), pa.array(bits.ravel().view(np.int64))], ["place", "bits"])

    words = (hashes.mapInArrow(set_bits, "place long, bits long")
             .groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros(n_blocks * WORDS, np.uint64)
    table[words["place"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table.reshape(-1, WORDS)


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url", otherwise: str = "allow",
               filter_bytes: int = 32 << 20) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``listed`` has canonical URLs (host, then path, without scheme) as ``rule``,
    each with its ``verdict``. An entry covers its host and all subdomains, where
    the path starts with the entry's; the longest one that covers a URL decides,
    and of two verdicts for one entry ``block``. A URL that none covers has a null
    rule and the verdict ``otherwise``. A URL that is null or has no ``://`` has
    neither host nor path.

    Hosts come first: the last labels of a URL's host, for the numbers of labels
    that the list holds, are looked up among the listed hosts. Then the start of its
    path is, only in the lengths listed under that host, so a long list costs a URL
    no more than the entries of its own sites. Before each exact join a Bloom filter
    turns away nearly all that is not listed, where it arises. Equal addresses are
    judged once, however many pages share them. Existing columns with the four
    names are replaced.
    """
    ship_code()
    pages = pages.drop(*({"host", "path", "rule", "verdict"} - {url})).withColumns({"host": host_of(url), "path": path_of(url)})
    listed = (listed.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
              .withColumn("hash", F.xxhash64("rule")))
    site = F.regexp_extract("rule", r"(?s)^([^/]*)", 1)
    sites = (listed.groupBy(site.alias("site")).agg(F.collect_set(F.length("rule") - F.length(site)).alias("lengths"))
             .withColumn("hash", F.xxhash64("site")))
    n_sites, depths = sites.agg(F.count(F.lit(1)), F.collect_set(F.size(F.split("site", r"\.")))).first()

    def possible(lookups: DataFrame, key: str, hashes: DataFrame, n: int) -> DataFrame:
        """Lookups that the filter over ``hashes`` can't turn away."""
        table = bloom_filter(hashes.select("hash"), n, filter_bytes // 2)

        def may_be_listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block, bits = _bits(batch.column("hash").to_numpy(), len(table))
                yield batch.filter(pa.array(((table[block] & bits) == bits).all(axis=1)))

        hashed = lookups.withColumn("hash", F.xxhash64(key))
        return hashed.mapInArrow(may_be_listed, hashed.schema).drop("hash")

    endings = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in sorted(depths) or [1])))
    under = (possible(pages.select("host", "path").distinct().select("host", "path", F.explode(endings).alias("site")), "site", sites, n_sites)
             .join(sites.drop("hash"), "site"))
    starts = F.transform(F.filter("lengths", lambda n: n <= F.length("path")),
                         lambda n: F.concat("site", F.substring(F.col("path"), F.lit(1), n)))
    lookups = possible(under.select("host", "path", F.explode(starts).alias("rule")), "rule", listed, listed.count())
    covered = (lookups.join(listed.drop("hash"), "rule")
               .groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
               .select("host", "path", "best.rule", "best.verdict"))
    return pages.join(covered, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
