"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from climgrid.llm.components import connected_components, split_large_buckets, star_links, whole_cells
from climgrid.session import checkpoint_root, ship_code

HASH_SEED = 42
HALF_BITS = 32
CHUNK = 1 << 16


def fingerprint(text: bytes | None, width: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased. A text
    with fewer words than ``width`` is one shingle; one without words gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
                if len(words) >= width else iter([b" ".join(words)]))
    ones, total = np.zeros(64, dtype=np.int64), max(1, len(words) - width + 1)
    for start in range(0, total, CHUNK):
        hashes = np.fromiter(map(xxh64_intdigest, islice(shingles, CHUNK), repeat(HASH_SEED)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row; a null text counts as empty."""
    ship_code()
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), width) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return rows.mapInArrow(score, "doc_id long, fingerprint long")


def _linked(cells: np.ndarray, prints: np.ndarray, exact: np.ndarray, max_bits: int):
    """Links of the fingerprints that meet in a cell, at least one of them as a table entry."""
    order = np.lexsort((~exact, cells))
    cells, prints, exact = cells[order], prints[order], exact[order]
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])
    entries = np.flatnonzero(exact)
    group = np.searchsorted(starts, entries, side="right") - 1
    later = starts[group] + sizes[group] - entries - 1
    entries, later = entries[later > 0], later[later > 0]
    a, b = np.empty(0, np.int64), np.empty(0, np.int64)
    ends = np.cumsum(later)
    done = 0
    while done < len(entries):
        upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + (1 << 21), side="right")))
        n = later[done:upto]
        left = np.repeat(entries[done:upto], n)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
        x, y = prints[left], prints[right]
        near = (np.bitwise_count((x ^ y).view(np.uint64)) <= max_bits) & (x != y)
        if near.any():
            a, b = star_links(np.r_[a, x[near]], np.r_[b, y[near]])
        done = upto
    return a, b


def link_fingerprints(prints: DataFrame, max_bits: int = 3, bucket_rows: int = 20_000) -> DataFrame:
    """Links ``a``-``b`` that join all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Multi-index hashing over the two 32-bit halves: of two fingerprints that
    differ in at most three bits, one half differs in at most one. Each half's
    table holds its exact value; the lookups are the exact value and the ball of
    values with one zero bit set (of two halves one bit apart, one reaches the
    other so). Whatever meets in a table is compared in full, a few whole buckets
    at a time, and leaves the task as spanning stars. Links between all near values are kept by
    way of others, never listed pair by pair.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two tables with balls of one bit find distances up to 3 only")
    ship_code()
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", HALF_BITS)

    def lookups(half, number):
        bits = F.array(*(F.lit(1 << i).cast("long") for i in range(HALF_BITS)))
        unset = F.filter(bits, lambda bit: half.bitwiseAND(bit) == 0)
        values = F.concat(F.array(half), F.transform(unset, lambda bit: half.bitwiseOR(bit)))
        return F.transform(values, lambda v: F.struct((v * 2 + number).alias("bucket"), (v == half).alias("exact")))

    table = (prints.select("fingerprint").distinct()
             .select("fingerprint", F.explode(F.concat(lookups(low, 0), lookups(high, 1))).alias("at"))
             .select("fingerprint", "at.bucket", "at.exact"))
    cells = split_large_buckets(table, "bucket", "fingerprint", bucket_rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in filter(len, whole_cells(batches)):
            a, b = _linked(*(rows[c].to_numpy() for c in ("cell", "fingerprint", "exact")), max_bits)
            if len(a):
                yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return (cells.select("cell", "fingerprint", "exact").repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(compare, "a long, b long"))


def _firsts(prints: DataFrame, rank: str, max_bits: int) -> DataFrame:
    """(fingerprint, first): the smallest ``rank`` in the group of each fingerprint."""
    firsts = prints.groupBy("fingerprint").agg(F.min(rank).alias("own"))
    roots = connected_components(link_fingerprints(prints, max_bits)).toDF("fingerprint", "root")
    placed = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = placed.groupBy("root").agg(F.min("own").alias("first"))
    return placed.join(groups, "root").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, width: int, max_bits: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or by way of others.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the
    smallest doc_id of the group) and ``kept`` (true for that document), one row
    per input row. Equal fingerprints are linked, so texts without words form one
    group. Documents meet their group only through their fingerprint: a group of
    copies is one value in the search, however many documents hold it.
    """
    prints = fingerprints(docs, width, doc_id, text)
    checkpoint_root(docs.sparkSession)
    prints = prints.checkpoint()
    return (prints.join(_firsts(prints, "doc_id", max_bits).withColumnRenamed("first", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, width: int, max_bits: int) -> DataFrame:
    """One row of each group of near-duplicates, columns unchanged.

    The row with the smallest ``doc_id`` stays, one without an id only if no row of
    the group has one; a hash of the text decides between different texts that
    share an id. Rows equal in id and text are always of one group, so they are
    combined first, before they are shuffled.
    """
    ship_code()
    number = F.col("doc_id").cast("long")
    id_, mark = F.coalesce(number, F.lit(2**63 - 1)), F.xxhash64(number, F.col("text").cast("binary"))
    rows = docs.select(id_.alias("id"), mark.alias("mark"), F.col("text").cast("binary").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), width) for t in batch.column(2)]
            yield pa.record_batch([*batch.columns[:2], pa.array(prints, pa.int64())], ["id", "mark", "fingerprint"])

    checkpoint_root(docs.sparkSession)
    prints = (rows.mapInArrow(score, "id long, mark long, fingerprint long")
              .select("fingerprint", F.struct("id", "mark").alias("rank")).checkpoint())
    gone = (prints.join(_firsts(prints, "rank", max_bits), "fingerprint").where("rank <> first")
            .select("rank.id", "rank.mark").distinct())
    single = (docs.select(id_.alias("id"), mark.alias("mark"), F.struct(*docs.columns).alias("row"))
              .groupBy("id", "mark").agg(F.first("row").alias("row")))
    return single.join(gone, ["id", "mark"], "left_anti").select("row.*")
