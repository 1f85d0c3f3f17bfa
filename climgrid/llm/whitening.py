"""Whitening of embeddings on their leading components, found by slicing the covariance's spectrum."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.llm.steps import in_steps, is_finite, stacked
from climgrid.session import checkpoint_root, ship_code

#: The least ratio of a one-row pivot to the largest entry for which elimination stays stable.
PIVOT_RATIO = (1 + 17 ** 0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    The LDLᵀ factors of the shifted matrix have as many positive pivots. Pivots
    are single entries, or pairs of rows where no diagonal entry is large
    enough; such a pair always has one positive and one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        sizes = np.abs(rest)
        largest = np.unravel_index(sizes.argmax(), sizes.shape)
        if sizes[largest] == 0:
            break
        single = sizes.diagonal().argmax()
        pivot = [single] if sizes[single, single] >= PIVOT_RATIO * sizes[largest] else list(largest)
        above += 1 if len(pivot) == 2 else int(rest[single, single] > 0)
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return above


def leading_eigenpairs(matrix: np.ndarray, most: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Bisection on the counts of :func:`eigenvalues_above` isolates each
    eigenvalue; Rayleigh quotient iteration then converges from within its
    interval, and counts on both sides of the result certify its number. Of
    equal eigenvalues any orthogonal vectors serve. Eigenvalues that rounding
    cannot tell from zero are left out.
    """
    n, scale = len(matrix), np.abs(matrix).sum(axis=1).max(initial=0.0)
    noise = 8 * max(n, 1) * np.finfo(float).eps * scale
    values, vectors = [], np.empty((n, 0))
    if scale == 0:
        return np.array(values), vectors
    random = np.random.default_rng(seed)
    counts = {-noise: n, scale + noise: 0}

    def count(shift: float) -> int:
        if shift not in counts:
            counts[shift] = eigenvalues_above(matrix, shift)
        return counts[shift]

    def bracket(number: int) -> tuple[float, float]:
        return max(s for s, c in counts.items() if c >= number), min(s for s, c in counts.items() if c < number)

    def refine(start: float) -> tuple[float, np.ndarray]:
        away = lambda v: v - vectors @ (vectors.T @ v)
        vector, value = away(random.standard_normal(n)), start
        for step in range(40):
            try:
                vector = np.linalg.solve(matrix - value * np.eye(n), vector / np.linalg.norm(vector))
            except np.linalg.LinAlgError:
                value += noise / 8
                continue
            vector = away(away(vector))
            vector /= np.linalg.norm(vector)
            if step:
                value = vector @ matrix @ vector
            if np.linalg.norm(matrix @ vector - value * vector) <= noise / 8:
                break
        return vector @ matrix @ vector, vector

    for number in range(1, min(most, n) + 1):
        while True:
            low, high = bracket(number)
            if high <= 2 * noise:
                return np.array(values), vectors
            if counts[low] - counts[high] > 1 and high - low > noise:
                count((low + high) / 2)
                continue
            value, vector = refine((low + high) / 2)
            if high - low <= noise or count(value + noise) < number <= count(value - noise):
                break
            count((low + high) / 2)
        if value <= noise:
            break
        values.append(value)
        vectors = np.c_[vectors, vector]
    return np.array(values), vectors


@dataclass(frozen=True)
class Whitening:
    """What the fit list says about vectors of one length."""

    rows: int
    sums: np.ndarray
    trace: float = 0.0
    values: np.ndarray | None = None
    vectors: np.ndarray | None = None
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.sums / self.rows

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> np.ma.MaskedArray:
        """Sum over dimensions of (rows * x - sums)^2, exact; masked where it exceeds a long."""
        exact = np.square(self.rows * x - self.sums).sum(axis=1)
        return np.ma.masked_array(exact, np.square(self.rows * x.astype(float) - self.sums).sum(axis=1) > 9.2e18)


def _summed(fit: DataFrame, partial, kind: str) -> dict[int, np.ndarray]:
    """Per vector length, the sum over all rows of the matrices that ``partial(width, x)`` gives for those of a batch.

    Each task adds up its own rows; the tasks' sums then meet line by line.
    """
    ship_code()
    of = pa.list_({"long": pa.int64(), "double": pa.float64()}[kind])
    names = ["width", "line", "terms"]

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, rows in _by_width(batch):
                totals[width] = totals.get(width, 0) + partial(width, stacked(rows.column("x")))
        for width, total in totals.items():
            widths, lines = np.full(len(total), width, np.int32), np.arange(len(total), dtype=np.int32)
            yield pa.record_batch([widths, lines, pa.array(list(total), of)], names)

    def add_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for width, line, terms in zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns)):
                totals[width, line] = totals.get((width, line), 0) + terms
        if totals:
            yield pa.record_batch([*np.array(list(totals), np.int32).T.copy(), pa.array(list(totals.values()), of)], names)

    schema = f"width int, line int, terms array<{kind}>"
    sums = fit.mapInArrow(add_rows, schema).repartition("width", "line").mapInArrow(add_lines, schema).sort("width", "line").toArrow()
    lines: dict[int, list[np.ndarray]] = {}
    for width, terms in zip(sums["width"].to_pylist(), sums["terms"].to_numpy()):
        lines.setdefault(width, []).append(terms)
    return {width: np.array(terms) for width, terms in lines.items()}


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch by the length of their vectors."""
    widths = pa.compute.list_value_length(batch.column("x")).to_numpy()
    for width in np.unique(widths).tolist():
        yield width, batch.filter(pa.array(widths == width))


def fit_whitening(x: DataFrame, components: int) -> dict[int, Whitening]:
    """Learn from each distinct vector once; per vector length, only sums and one matrix reach the driver."""
    checkpoint_root(x.sparkSession)
    fit = x.select("x").distinct().checkpoint()
    sums = _summed(fit, lambda width, x: np.c_[len(x), x.sum(axis=0)[None]], "long")
    models = {width: Whitening(int(s[0, 0]), s[0, 1:].astype(np.int64)) for width, s in sums.items()}

    def products(width: int, x: np.ndarray) -> np.ndarray:
        centred = models[width].centred(x)
        return centred.T @ centred

    for width, total in _summed(fit, products, "double").items():
        covariance = total / models[width].rows
        values, vectors = leading_eigenpairs((covariance + covariance.T) / 2, components)
        models[width] = replace(models[width], trace=float(np.trace(covariance)), values=values, vectors=vectors)

    def whitened_products(width: int, x: np.ndarray) -> np.ndarray:
        white = models[width].whitened(x)
        return white.T @ white

    for width, total in _summed(fit, whitened_products, "double").items():
        error = np.abs(total / models[width].rows - np.eye(len(total))).max()
        models[width] = replace(models[width], identity_error=float(error))
    return models


def whiten(vectors: DataFrame, components: int = 4, per_unit: int = 256) -> DataFrame:
    """Each embedding on the leading ``components`` of the covariance, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``. Entries count as whole steps,
    ``per_unit`` to one, so that repeated vectors are recognised and sums are
    exact; the fit takes each distinct vector once. Returns one row per vector and
    component: ``vec_id``, ``component`` from 1, ``n`` (vectors in the fit),
    ``deviation`` (sum over dimensions of (n x - S)^2, S the fit's sums; null
    beyond a long), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of the whitened fit
    is from the identity).

    Vectors that are null or hold null or non-finite entries give no rows, nor do
    components without variance. Each vector length has a fit of its own. Repeated rows give repeated results.
    """
    x = vectors.where(is_finite("embedding")).select("vec_id", in_steps("embedding", per_unit).alias("x")).where(F.size("x") > 0)
    models = fit_whitening(x, components)
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, rows in _by_width(batch):
                model, entries = models[width], stacked(rows.column("x"))
                deviation, white = model.deviation(entries), model.whitened(entries)
                deviation = pa.array(deviation.data, mask=np.ma.getmaskarray(deviation))
                for i, value in enumerate(model.values):
                    same = lambda v, kind: pa.array(np.full(len(entries), v, kind))
                    yield pa.record_batch([rows.column("vec_id"), same(i + 1, np.int32), same(model.rows, np.int64), deviation,
                                           pa.array(np.ascontiguousarray(white[:, i])), same(value / model.trace, float),
                                           same(model.identity_error, float)], names)

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return x.mapInArrow(project, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
                                 "identity_error double")
