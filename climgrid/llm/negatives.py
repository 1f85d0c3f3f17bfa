"""Hard negatives for contrastive training: close vectors of another label, found exactly.

Anchors are clustered by direction. A cluster shares one list of candidates,
sorted by how large their inner product with any member can be: the candidate's
length times the cosine of its angle to the cluster's centre, less the cluster's
widest angle. Each member walks down the list and stops where nothing further
down can change its result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climgrid.llm.rows import hashed_sample
from climgrid.llm.steps import is_finite, stacked
from climgrid.session import checkpoint_root, ship_code

STRIDE = 256
MEMBERS = 512


def _directions(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and unit vectors; a zero vector stays zero."""
    lengths = np.linalg.norm(values, axis=1)
    return lengths, values / np.where(lengths > 0, lengths, 1)[:, None]


def fit_centres(sample: np.ndarray, clusters: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Spherical k-means: unit centres of the directions in a sample."""
    _, units = _directions(sample)
    centres = units[np.random.default_rng(seed).permutation(len(units))[:clusters]]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        moved = np.linalg.norm(sums, axis=1) > 0
        centres[moved] = _directions(sums[moved])[1]
    return centres


@dataclass
class _Rows:
    """Rows that are searched, or rows that search, with the score bands they search in."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def of(batch: pa.RecordBatch) -> _Rows:
        bands = [stacked(batch.column(c)) for c in ("low", "high")]
        return _Rows(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), stacked(batch.column("vector")), *bands)

    def take(self, rows: np.ndarray) -> _Rows:
        return _Rows(self.ids[rows], self.labels[rows], self.values[rows], self.low[rows], self.high[rows])


def _walk(members: _Rows, pool: _Rows, order: np.ndarray, bound: np.ndarray, same_label: bool, best: int) -> tuple[np.ndarray, ...]:
    """(member, band, score, id) of the ``best`` candidates of each member and band, from a list sorted by ``bound``.

    Bands hold a hundred times the score, so that limits in whole per cent of an integer score are exact.
    """
    bands = members.low.shape[1]
    lengths = np.linalg.norm(members.values, axis=1)
    needed = np.where(members.low <= members.high, members.low, np.inf)
    slot, score, ids = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
    walking = np.arange(len(lengths))
    for start in range(0, len(order), STRIDE):
        reach = 100 * (bound[order[start]] * lengths[walking] + 1e-9 * np.abs(bound[order[start]] * lengths[walking]) + 1e-6)
        walking = walking[reach >= needed[walking].min(axis=1)]
        if not len(walking):
            break
        step = order[start:start + STRIDE]
        scores = members.values[walking] @ pool.values[step].T
        allowed = (members.labels[walking][:, None] == pool.labels[step]) == same_label
        allowed &= members.ids[walking][:, None] != pool.ids[step]
        hundred = 100 * scores[:, None, :]
        inside = (allowed[:, None, :] & (hundred >= needed[walking][:, :, None]) & (hundred <= members.high[walking][:, :, None]))
        member, band, column = np.nonzero(inside)
        slot = np.r_[slot, walking[member] * bands + band]
        score, ids = np.r_[score, scores[member, column]], np.r_[ids, pool.ids[step][column]]
        ranked = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[ranked], score[ranked], ids[ranked]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        slot, score, ids, rank = (a[rank < best] for a in (slot, score, ids, rank))
        full = rank == best - 1
        needed.reshape(-1)[slot[full]] = 100 * score[full]
    return slot // bands, slot % bands, score, ids


def _search(pool: _Rows, queries: _Rows, centres: np.ndarray, same_label: bool, best: int) -> Iterator[pa.RecordBatch]:
    """The best candidates in ``pool`` of every query, cluster by cluster."""
    lengths, units = _directions(pool.values)
    nearest = (_directions(queries.values)[1] @ centres.T).argmax(axis=1)
    for cluster in np.unique(nearest):
        own = np.flatnonzero(nearest == cluster)
        to_centre = lambda u: np.arccos(np.clip(u @ centres[cluster], -1, 1))
        widest = to_centre(_directions(queries.values[own])[1]).max()
        bound = lengths * np.cos(np.maximum(0, to_centre(units) - widest))
        order = np.argsort(-bound)
        for first in range(0, len(own), MEMBERS):
            members = queries.take(own[first:first + MEMBERS])
            member, band, score, ids = _walk(members, pool, order, bound, same_label, best)
            yield pa.record_batch([members.ids[member], band.astype(np.int32), score, ids], ["anchor_id", "band", "score", "vec_id"])


def best_in_bands(rows: DataFrame, queries: DataFrame, centres: dict[int, np.ndarray], parts: int, same_label: bool,
                  best: int) -> DataFrame:
    """(anchor_id, band, score, vec_id, rank): per query and score band, the ``best`` rows of the same or of another label.

    ``rows`` are dealt into ``parts`` by their id; every part meets all
    ``queries``, which stream past it, so a task holds one part and one batch.
    """
    ship_code()
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    none = F.array().cast("array<double>")
    searched = rows.select(part.alias("part"), F.lit(0).alias("asks"), "vec_id", "label", "vector", none.alias("low"), none.alias("high"))
    asking = queries.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(1).alias("asks"), "vec_id",
                            "label", "vector", "low", "high")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pool, at = [], None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column("width").to_numpy(), batch.column("part").to_numpy(), batch.column("asks").to_numpy()])
            cuts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])
            for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                width, part, asks = keys[:, low].tolist()
                if at != (width, part):
                    held, pool, at = [], None, (width, part)
                if not asks:
                    held.append(batch.slice(low, high - low))
                elif held or pool:
                    if held:
                        every = _Rows.of(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                        pool, held = every.take(np.unique(every.ids, return_index=True)[1]), []
                    yield from _search(pool, _Rows.of(batch.slice(low, high - low)), centres[width], same_label, best)

    found = (searched.union(asking).withColumn("width", F.size("vector")).repartition("width", "part")
             .sortWithinPartitions("width", "part", "asks", "vec_id", "label", "vector")
             .mapInArrow(search, "anchor_id long, band int, score double, vec_id long"))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), clusters: int = 32, fit_rows: int = 5_000,
                   part_rows: int = 2_048) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of another label that score a share of the positive's score.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``; a score is an inner
    product in double precision, exact for whole numbers while a hundred times
    the score stays below 2^53. An anchor's positives are its ``positives`` highest-scoring other
    rows of its label; a negative's score lies within ``percent`` of the
    positive's. Ties go to the smaller id. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows without id or label, and vectors that are null or hold null or
    non-finite entries, take no part. Vectors only meet vectors of their own length. Of
    rows that share an id the one with the smallest label, then vector, counts.
    The clusters come from at most ``fit_rows`` anchors and decide only how
    early a walk ends, never its result.
    """
    checkpoint_root(vectors.sparkSession)
    good = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("vector"))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.col("vector").cast("array<double>").alias("vector")).where(F.size("vector") > 0))
    anchors = (good.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
               .select("vec_id", "row.label", "row.vector").checkpoint())
    sample = [r[0] for r in hashed_sample(anchors, "vec_id", fit_rows).select("vector").collect()]
    widths = [r[0] for r in anchors.select(F.size("vector")).distinct().collect()]
    centres = {w: fit_centres(np.array([v for v in sample if len(v) == w] or [np.ones(w)], np.float64), clusters) for w in widths}
    rows = good.where(F.size("vector").isin(widths))
    parts = max(1, -(-rows.count() // part_rows))

    anywhere = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    pairs = (best_in_bands(rows, anywhere, centres, parts, True, positives)
             .select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"),
                     F.col("score").alias("positive_score")).checkpoint())
    limit = lambda share, missing: F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda band: F.coalesce(
        F.try_element_at("scores", band) * share, F.lit(missing)))
    scores = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.map_from_entries(F.collect_list(F.struct("band", "positive_score"))).alias("scores"))
    banded = anchors.join(scores, "vec_id").withColumns({"low": limit(percent[0], float("inf")), "high": limit(percent[1], float("-inf"))})
    return (best_in_bands(rows, banded, centres, parts, False, negatives).join(pairs, ["anchor_id", "band"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
