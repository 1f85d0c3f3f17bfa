"""Remove passages that occur earlier in the corpus, by Rabin-Karp hashes of word windows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from climgrid.llm.rows import slices, texts_of
from climgrid.session import ship_code

WINDOW = 20
ANCHOR = 10
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
PLACE_BITS = np.uint64(20)
START_BITS = 32


def _rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of the ``width`` values from each position on."""
    out = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for j in range(width):
        out *= np.uint64(BASE)
        out += hashes[j:j + len(out)]
    return out


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, anchor, text number, start) of every window of 20 words of one text, in order.

    A window's anchor is the smallest hash of ten words inside it, with its
    position in the low bits. Equal windows have equal anchors, neighbours mostly
    share one, so there are about a sixth as many anchors as windows.
    """
    words = [t.split() for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    total = int(counts.sum())
    hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, total)
    if total < WINDOW:
        none = np.empty(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    short = _rolled(hashes, ANCHOR)
    whole = short[:-ANCHOR] * np.uint64(pow(BASE, ANCHOR, 1 << 64)) + short[ANCHOR:]
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    mixed = (short ^ (short >> np.uint64(32))) * MIX
    least = (mixed & ~low) | (np.arange(len(short), dtype=np.uint64) & low)
    for shift in (1, 2, 4, 3):
        least = np.minimum(least[:-shift], least[shift:])
    text = np.repeat(np.arange(len(texts)), counts)
    inside = np.flatnonzero(text[:total - WINDOW + 1] == text[WINDOW - 1:])
    first = np.cumsum(counts) - counts
    return whole[inside], least[inside], text[inside], inside - first[text[inside]]


def _anchors(ids: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
    """Each distinct anchor of the texts once, with the document of each of its occurrences."""
    _, anchor, text, _ = _windows(texts)
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    anchor, holder = (anchor[new] >> PLACE_BITS).view(np.int64), ids[text[new]]
    order = np.argsort(anchor, kind="stable")
    values, start = np.unique(anchor[order], return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(start, len(order)), pa.int32()), pa.array(holder[order]))
    return pa.record_batch([pa.array(values), lists], ["anchor", "holders"])


def _checksums(texts: list[bytes]) -> np.ndarray:
    """31 bits of each text, moved above a window's start: they tell apart texts that share an id."""
    return np.fromiter((crc32(t) >> 1 for t in texts), np.int64, len(texts)) << START_BITS


def _candidates(ids: np.ndarray, texts: list[bytes], anchors: np.ndarray) -> pa.RecordBatch:
    """Windows whose anchor repeats. Only the earliest of equal ones is left to be compared with other tasks'."""
    window, anchor, text, start = _windows(texts)
    may = np.isin((anchor >> PLACE_BITS).view(np.int64), anchors)
    window, doc, start = window[may], ids[text[may]], _checksums(texts)[text[may]] | start[may]
    order = np.lexsort((start, doc, window))
    head = np.ones(len(order), bool)
    head[1:] = window[order][1:] != window[order][:-1]
    first = np.empty(len(order), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
    again = (doc != doc[first]) | (start != start[first])
    spread = (window + doc.view(np.uint64) * MIX + start.view(np.uint64)) * MIX
    return pa.record_batch([pa.array(np.where(again, spread, window).view(np.int64)), pa.array(again), pa.array(doc),
                            pa.array(start)], ["window", "again", "doc_id", "start"])


def _identified(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    yield from slices(batch.filter(batch.column("doc_id").is_valid()), "text")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, starts): where a document has a window of 20 words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same one.
    Two counts in Spark find them. The first counts anchors, and only windows
    whose anchor repeats go on, since no other window can. The second compares
    the hashes of those windows. Both combine what a task holds before the
    shuffle: a passage found in a third of all documents arrives as one row from
    each batch of documents. Rows that repeat an id and its text count as one
    document; different texts of one id follow each other in the order of their
    checksums, which stand above the lower 32 bits of a start. Rows without an id
    are left alone.
    """
    ship_code()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _identified(batch):
                yield _anchors(part.column("doc_id").to_numpy(), texts_of(part.column("text")))

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _identified(batch.filter(batch.column("anchors").is_valid())):
                anchors = np.unique(part.column("anchors").flatten().to_numpy())
                yield _candidates(part.column("doc_id").to_numpy(), texts_of(part.column("text")), anchors)

    repeated = (texts.mapInArrow(find_anchors, "anchor long, holders array<long>")
                .withColumn("times", F.sum(F.size("holders")).over(W.partitionBy("anchor"))).where("times > 1")
                .select("anchor", F.explode("holders").alias("doc_id"))
                .groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    order = F.rank().over(W.partitionBy("window", "again").orderBy("doc_id", "start"))
    return (texts.join(repeated, "doc_id", "left")
            .mapInArrow(find_candidates, "window long, again boolean, doc_id long, start long")
            .withColumn("place", order).where("again or place > 1")
            .groupBy("doc_id").agg(F.collect_set("start").alias("starts")))


def _kept(text: bytes, checksum: int, starts: np.ndarray | None) -> tuple[int, int, bytes]:
    words = text.split()
    if starts is None:
        return len(words), 0, b" ".join(words)
    starts = starts[starts >> START_BITS << START_BITS == checksum] - checksum
    cover = np.zeros(len(words) + 1, np.int64)
    cover[starts] += 1
    cover[starts + WINDOW] -= 1
    stay = np.flatnonzero(np.cumsum(cover)[:-1] == 0)
    return len(words), len(words) - len(stay), b" ".join([words[i] for i in stay.tolist()])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the words that repeated windows cover.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that
    stay joined by one blank. Overlapping windows merge into the longest spans.
    Words are runs of characters other than ASCII white space; null has none.
    """
    starts = repeated_windows(docs)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [None if s is None else np.array(s) for s in part.column("starts").to_pylist()]
                texts = texts_of(part.column("text"))
                n, gone, text = zip(*map(_kept, texts, _checksums(texts).tolist(), found))
                yield pa.record_batch([part.column("doc_id"), pa.array(n, pa.int64()), pa.array(gone, pa.int64()),
                                       pa.array(text, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return (texts.join(starts, "doc_id", "left")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string"))
