"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.llm.components import connected_components, split_large_buckets, star_links, whole_cells
from climgrid.llm.rows import hashed_sample
from climgrid.session import checkpoint_root, ship_code

SEGMENTS = 7
MOST_BITS = 63
TABLES = list(combinations(range(SEGMENTS), 2))
#: For each set of equal segments, as bits: the first table that holds both vectors, or -1.
FIRST_TABLE = np.array([next((t for t, (i, j) in enumerate(TABLES) if same >> i & same >> j & 1), -1)
                        for same in range(1 << SEGMENTS)])


def fit_rotation(sample: np.ndarray, rounds: int = 50, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are balanced binary codes with little quantisation loss.

    Iterative quantisation: project the centred unit vectors onto their leading
    directions, then alternate between the codes for a rotation and the rotation
    that brings the vectors closest to their codes.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, directions = np.linalg.eigh(centred.T @ centred)
    projection = directions[:, ::-1][:, :MOST_BITS]
    points = centred @ projection
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((points.shape[1],) * 2))
    for _ in range(rounds):
        codes = np.where(points @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(points.T @ codes)
        rotation = left @ right
    return mean, projection @ rotation


def _cell_links(rows: pa.Table, threshold: float, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, n) of whole cells: stars that join linked vectors, with n = 0, and with a = b the links of each."""
    cells, ids, weights, tables, codes, parts, others = (
        rows[c].to_numpy() for c in ("cell", "vec_id", "copies", "table", "code", "part", "other"))
    labels = rows["label"].to_numpy()
    vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), kind).reshape(len(ids), -1)
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    ends = np.r_[starts[1:], len(cells)]
    several = ends - starts > 1
    found, counted = [np.empty((2, 0), np.int64)], [np.empty((2, 0), np.int64)]
    for low, high in zip(starts[several].tolist(), ends[several].tolist()):
        own = slice(low, high)
        x = vectors[own].astype(np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        a, b = np.nonzero(np.triu(x @ x.T >= threshold, 1))
        a, b = a + low, b + low
        apart = codes[a] ^ codes[b]
        same = np.zeros(len(a), np.int64)
        for s in range(SEGMENTS):
            same |= ((apart >> (s * (MOST_BITS // SEGMENTS)) & ((1 << MOST_BITS // SEGMENTS) - 1)) == 0).astype(np.int64) << s
        once = (FIRST_TABLE[same] == tables[a]) & (tables[a] == tables[b]) & (labels[a] == labels[b]) & (parts[a] == others[b])
        a, b = a[once], b[once]
        if len(a):
            found.append(np.stack(star_links(ids[a], ids[b])))
            counted.append(np.stack([np.r_[ids[a], ids[b]], np.r_[weights[b], weights[a]]]))
    links, counts = np.concatenate(found, axis=1), np.concatenate(counted, axis=1)
    nodes, index = np.unique(counts[0], return_inverse=True)
    total = np.bincount(index, counts[1], len(nodes)).astype(np.int64)
    return np.r_[links[0], nodes], np.r_[links[1], nodes], np.r_[np.zeros(links.shape[1], np.int64), total]


def _links(good: DataFrame, distinct: DataFrame, size: int, threshold: float, fit_rows: int, bucket_rows: int) -> DataFrame:
    """(a, b, n) of the different vectors of one length, as ``_cell_links`` gives them."""
    vectors = distinct.where(F.size("embedding") == size)
    kind = "<f4" if distinct.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"
    sample = [r[0] for r in hashed_sample(good.where(F.size("embedding") == size), "vec_id", fit_rows).select("embedding").collect()]
    points = np.array(sample or [[1.0] * size], np.float64)
    mean, projection = fit_rotation(points / np.linalg.norm(points, axis=1, keepdims=True))
    width = MOST_BITS // SEGMENTS

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            raw = batch.column("embedding").flatten().to_numpy().astype(kind).reshape(-1, size)
            x = raw.astype(np.float64)
            bits = (x / np.linalg.norm(x, axis=1, keepdims=True) - mean) @ projection >= 0
            codes = bits.astype(np.int64) @ (np.int64(1) << np.arange(bits.shape[1], dtype=np.int64))
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), batch.column("copies"), pa.array(codes),
                                   pa.array([v.tobytes() for v in raw], pa.binary())],
                                  ["vec_id", "label", "copies", "code", "vector"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_cells(batches):
            if len(rows):
                yield pa.record_batch(list(map(pa.array, _cell_links(rows, threshold, kind))), ["a", "b", "n"])

    segment = lambda s: F.shiftright("code", s * width).bitwiseAND(F.lit((1 << width) - 1))
    tables = F.array(*(F.struct(F.lit(t).alias("table"), F.xxhash64("label", F.lit(t), segment(i), segment(j)).alias("bucket"))
                       for t, (i, j) in enumerate(TABLES)))
    members = (vectors.mapInArrow(encode, "vec_id long, label long, copies long, code long, vector binary")
               .select("*", F.explode(tables).alias("at")).select("*", "at.table", "at.bucket").drop("at"))
    return (split_large_buckets(members, "bucket", "vec_id", bucket_rows).drop("bucket")
            .repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long, n long"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, fit_rows: int = 20_000, bucket_rows: int = 1_000) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``, and group what is linked.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns per row
    ``vec_id``, ``n_links``, ``component_id`` (smallest vec_id reachable) and
    ``kept`` (true for that one). A vector links with nothing if it, its label or
    its id is null, or if it is zero or holds null, NaN or infinite values. Vectors
    of different lengths never link; each length present is searched by itself. Of
    rows that share an id, the one with the most links counts for all.

    Binary codes of up to 63 bits come from a rotation learned on at most
    ``fit_rows`` vectors of the length. Every vector stands in 21 tables, one for each pair of
    the code's seven segments; two codes up to five bits apart share at least one,
    and most pairs further apart do. Whatever shares a bucket is compared by its
    original values, in double precision, so no link is below the threshold. Tasks
    return counts and spanning stars, not pairs, and large buckets are split. Equal
    vectors are compared once, for all of them.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_code()
    value = F.col("embedding")
    kind = "float" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "double"
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists(value, lambda v: v != 0)
                         & ~F.exists(value, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))))
    good = good.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                       value.cast(f"array<{kind}>").alias("embedding"))
    distinct = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    lengths = sorted(r[0] for r in good.select(F.size("embedding")).distinct().collect())
    found = [_links(good, distinct, size, threshold, fit_rows, bucket_rows) for size in lengths]
    links = reduce(DataFrame.unionAll, found, spark.createDataFrame([], "a long, b long, n long")).checkpoint()

    roots = connected_components(links.select("a", "b"))
    smallest = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    groups = roots.join(smallest, "root").select(F.col("node").alias("first"), "component_id")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    firsts = (distinct.withColumnRenamed("vec_id", "first").join(groups, "first", "left").join(counts, "first", "left")
              .select("label", "embedding", F.coalesce("component_id", "first").alias("component_id"),
                      (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    named = good.join(firsts, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    rest = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    most = named.groupBy("vec_id").agg(F.max("n_links").alias("n_links"),
                                         F.max_by("component_id", F.struct("n_links", -F.col("component_id"))).alias("component_id"))
    return (rest.join(most, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
