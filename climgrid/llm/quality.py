"""Document quality by kernel ridge regression on random Fourier features, calibrated to chances."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.llm.rows import fold, slices, texts_of
from climgrid.session import checkpoint_root, ship_code

N_STATS = 18


def statistics(text: bytes) -> list[float]:
    """What a reader sees at a glance: lengths, kinds of characters, repetition of words and lines."""
    words, lines = text.split(), [line for line in text.splitlines() if line.strip()]
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, n, distinct = max(1, len(text)), max(1, len(words)), len(set(words))
    upper, lower, digits = int(counts[65:91].sum()), int(counts[97:123].sum()), int(counts[48:58].sum())
    stops = int(counts[[33, 46, 63]].sum())
    signs = int(counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum())
    short = sum(map((3).__gt__, map(len, words)))
    return [np.log1p(len(text)), np.log1p(len(words)), np.log1p(len(lines)), size / n, upper / max(1, upper + lower),
            digits / size, signs / size, int(counts[33]) / n, stops / n, int(counts[44]) / n, int(counts[124] + counts[35] + counts[42]) / n,
            int(counts[128:].sum()) / size, distinct / n, np.log1p(n / max(1, distinct)), short / n,
            len(set(lines)) / max(1, len(lines)), np.log1p(n / max(1, len(lines))), int(counts[[60, 62, 123, 125, 61, 59]].sum()) / size]


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the statistics, random frequencies, ridge weights and the calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """cos features whose products approximate a Gaussian kernel, and a constant."""
        scaled = np.clip((stats - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.c_[waves, np.ones(len(waves))]

    def ridge(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(stats), self.raw, self.chance)


def isotonic(raw: np.ndarray, ones: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the share of ones: neighbours that fall are pooled. Points are pool means."""
    pools: list[list[float]] = []
    for x, y, n in sorted(zip(raw.tolist(), ones.tolist(), total.tolist())):
        pools.append([x * n, y, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([p[0] / p[2] for p in pools]), np.array([p[1] / p[2] for p in pools])


def _stacked(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, N_STATS)


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) of every row, from its whole text; null counts as empty."""
    ship_code()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                stats = [statistics(t) for t in texts_of(part.column("text"))]
                yield pa.record_batch([part.column("doc_id"), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return texts.mapInArrow(measure, "doc_id long, stats array<double>")


def fit_quality(stats: DataFrame, labels: DataFrame, waves: int = 256, width: float = 4.0, penalty: float = 1.0,
                seed: int = 7) -> QualityModel:
    """Learn from all labelled rows outside fold 0: folds 1 to 3 fit the ridge weights, fold 4 the calibration.

    Each task adds up the normal equations of its rows, Spark adds up those of
    the tasks row by row, and only the sum, of ``waves`` squared numbers, is
    solved on the driver. The calibration sees counts per thousandth of a raw
    score. Without labelled rows every score is one half.
    """
    labelled = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label"))
                .where(F.col("label").isin(0, 1) & (fold() != 0)).dropDuplicates(["doc_id"]))
    known = stats.join(labelled, "doc_id").withColumn("fold", fold()).checkpoint()
    of = [F.struct(F.avg(F.col("stats")[i]), F.stddev_pop(F.col("stats")[i])) for i in range(N_STATS)]
    scale = np.array([[v or 0.0 for v in pair] for pair in known.agg(F.array(*of)).first()[0]])
    random = np.random.default_rng(seed)
    model = QualityModel(scale[:, 0], np.maximum(scale[:, 1], 1e-9), random.standard_normal((N_STATS, waves)) / width,
                         random.uniform(0, 2 * np.pi, waves), np.zeros(waves + 1), np.array([0.0]), np.array([0.5]))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            z = model.features(_stacked(batch.column("stats")))
            total += z.T @ np.c_[z, batch.column("label").to_numpy()]
        yield pa.record_batch([pa.array(range(waves + 1), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))],
                              ["line", "terms"])

    sums = (known.where("fold < 4").select("stats", "label").mapInArrow(equations, "line int, terms array<double>")
            .select("line", F.posexplode("terms").alias("place", "term"))
            .groupBy("line", "place").agg(F.sum("term").alias("term")).toArrow())
    total = np.zeros((waves + 1, waves + 2))
    total[sums["line"].to_numpy(), sums["place"].to_numpy()] = sums["term"].to_numpy()
    weights = np.linalg.solve(total[:, :-1] + penalty * np.eye(waves + 1), total[:, -1])
    model = QualityModel(model.mean, model.spread, model.frequencies, model.phases, weights, model.raw, model.chance)

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.round(model.ridge(_stacked(batch.column("stats"))), 3)
            yield pa.record_batch([pa.array(raw), batch.column("label")], ["raw", "label"])

    curve = (known.where("fold = 4").select("stats", "label").mapInArrow(raw_scores, "raw double, label int")
             .groupBy("raw").agg(F.sum("label").alias("ones"), F.count(F.lit(1)).alias("n")).toArrow())
    if not len(curve):
        return model
    return QualityModel(model.mean, model.spread, model.frequencies, model.phases, weights,
                        *isotonic(*(curve[c].to_numpy().astype(float) for c in ("raw", "ones", "n"))))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every row: the chance that its label would be 1. Texts are read once."""
    checkpoint_root(docs.sparkSession)
    stats = document_statistics(docs).checkpoint()
    model = fit_quality(stats, labels)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.score(_stacked(batch.column("stats"))))],
                                  ["doc_id", "score"])

    return stats.mapInArrow(scored, "doc_id long, score double")
