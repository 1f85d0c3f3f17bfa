"""Links found inside dense groups: spanning stars, and large buckets dealt over many tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.operators.components import connected_components

__all__ = ["connected_components", "split_large_buckets", "star_links", "whole_cells"]


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that join what the pairs (a[i], b[i]) join: each node to its smallest relative.

    Tasks that find many pairs inside a dense group return these instead, so a
    group of n members leaves a task as n - 1 links at most.
    """
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = index[:len(a)], index[len(a):]
    root = np.arange(len(nodes))
    while True:
        ri, rj = root[i], root[j]
        apart = ri != rj
        if not apart.any():
            break
        i, j, ri, rj = i[apart], j[apart], ri[apart], rj[apart]
        low = np.minimum(ri, rj)
        np.minimum.at(root, np.maximum(ri, rj), low)
        while not np.array_equal(up := root[root], root):
            root = up
    leaf = root != np.arange(len(nodes))
    return nodes[leaf], nodes[root[leaf]]


def split_large_buckets(members: DataFrame, bucket: str, member: str, limit: int) -> DataFrame:
    """Add ``cell``: rows that share a bucket meet in a common cell of about ``2 * limit`` rows.

    A bucket within the limit is one cell. A larger one is dealt into parts by a
    hash of ``member``, with a cell for each pair of parts, so that however many
    rows share a bucket, many tasks compare them. To see each pair once, take
    those of a cell where one row's ``part`` is the other's ``other``.
    """
    large = (members.groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit)
             .select(bucket, F.ceil(F.col("n") / limit).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    return (members.join(large, bucket, "left")
            .withColumn("part", F.pmod(F.xxhash64(member), parts))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
            .withColumn("cell", F.xxhash64(bucket, F.least("part", "other"), F.greatest("part", "other")))
            .drop("parts"))


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows sorted by ``cell`` so that no cell is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch.column("cell").to_numpy()
        cut = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
        if cut or held and len(cells) and held[-1].column("cell")[-1].as_py() != cells[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
