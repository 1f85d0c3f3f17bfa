"""Shared steps of the text operators: judging whole rows in Arrow batches, choosing labelled rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.session import ship_code

FOLDS = 5
BATCH_BYTES = 4 << 20


def texts_of(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null gives an empty one."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``BATCH_BYTES`` of text each; a longer text stands alone."""
    sizes = [s or 0 for s in pa.compute.binary_length(batch.column(column)).to_pylist()]
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > BATCH_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def keep_rows(docs: DataFrame, text: str, judge: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """The rows, columns unchanged, whose texts ``judge`` marks true; no shuffle."""
    ship_code()

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(judge(texts_of(part.column(text))), pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def score_rows(docs: DataFrame, doc_id: str, text: str, score: Callable[[list[bytes]], np.ndarray],
               kind: str = "double") -> DataFrame:
    """(doc_id, score) of every row."""
    ship_code()
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch([part.column(0), pa.array(score(texts_of(part.column(1))))], ["doc_id", "score"])

    return rows.mapInArrow(scored, f"doc_id long, score {kind}")


def fold(doc_id: str = "doc_id"):
    """0 to 4 by the CRC-32 of the id as text; fold 0 is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def hashed_sample(rows: DataFrame, key: str, n: int) -> DataFrame:
    """About the first ``n`` rows, and no more, by the hash of their key, in that order.

    The hash is cut at a bound that fits the number of rows, so what the tasks
    hand on to be sorted stays near ``n`` rows however many tasks there are.
    """
    share = min(1.0, (1.2 * n + 100) / max(1, rows.count()))
    bound = min(2**63 - 1, int(2**64 * share) - 2**63)
    return rows.where(F.xxhash64(key) <= bound).orderBy(F.xxhash64(key), key).limit(n)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, fit_rows: int | None = None) -> DataFrame:
    """(doc_id, text, label) of the documents labelled 0 or 1 outside fold 0.

    With ``fit_rows``, that many rows with the smallest hash of their id: a
    sample that does not depend on how the tables are stored.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & (fold() != 0)).dropDuplicates(["doc_id"]))
    if fit_rows:
        chosen = F.broadcast(hashed_sample(chosen, "doc_id", fit_rows))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(chosen, "doc_id")
