"""Empirical orthogonal functions (EOFs) of monthly anomalies.

With x(t, c) the anomaly of cell c in month t scaled by sqrt(cos(latitude)),
the EOFs are the eigenvectors e_j of S = X^T X (cells x cells). Cells number up
to a million while months in a span number at most a few hundred, so the work
is done on the months x months Gram matrix G = X X^T, which shares S's non-zero
eigenvalues: with G u_j = l_j u_j, e_j = X^T u_j / sqrt(l_j) and the principal
component is pc_j = X e_j = sqrt(l_j) u_j.

* Spark groups each cell's series (at most one value per month of the span).
* Executors build anomalies and a partial G for their cells with NumPy; Spark
  sums the partial matrices by (i, j) with a partial + final aggregate.
* Only G (months x months) reaches the driver for ``numpy.linalg.eigh``.
* Executors project every cell on the leading u_j to give the patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.functions.grid import EPOCH_YEAR, month_index
from climgrid.operators.anomaly import in_years
from climgrid.session import checkpoint_root, ship_code

# Eigenvalues below this fraction of the largest are treated as zero.
ZERO_EIGENVALUE = 1e-10


@dataclass
class EofResult:
    """Leading modes of one variable's anomalies over a span of years."""

    months: list            # dates of the span, ascending
    eigenvalues: np.ndarray  # leading non-zero eigenvalues, descending
    total: float             # sum of x(t, c)^2 over months and kept cells
    pcs: np.ndarray          # (modes, months) principal components, sign-fixed
    cells: DataFrame         # kept cells: latitude, longitude, values (array in month order)


def _anomaly_matrix(values: np.ndarray, latitudes: np.ndarray, calendar: np.ndarray) -> np.ndarray:
    """Rows of monthly values -> weighted anomalies (calendar-month means removed); NaN, a missing value, gives zero."""
    known = ~np.isnan(values)
    x = np.where(known, values, 0.0)
    for m in np.unique(calendar):
        idx = calendar == m
        x[:, idx] -= x[:, idx].sum(axis=1, keepdims=True) / np.maximum(known[:, idx].sum(axis=1, keepdims=True), 1)
    x[~known] = 0.0
    weight = np.sqrt(np.clip(np.cos(np.radians(latitudes)), 0.0, None))
    return x * weight[:, None]


def _over_all_months(series: DataFrame, months: list) -> DataFrame:
    """Each cell's series as one value per month, NaN where it has none."""
    ship_code()
    places = np.array([12 * (d.year - EPOCH_YEAR) + d.month - 1 for d in months])

    def lay_out(batches):
        for pdf in batches:
            values = np.full((len(pdf), len(places)), np.nan)
            for row, at, known in zip(values, pdf["at"], pdf["known"]):
                row[np.searchsorted(places, at)] = known
            yield pd.DataFrame({"latitude": pdf["latitude"], "longitude": pdf["longitude"], "values": list(values)})

    known = F.filter("s", lambda m: m["v"].isNotNull())
    return (series.select("latitude", "longitude", F.transform(known, lambda m: month_index(m["date"])).alias("at"),
                          F.transform(known, lambda m: m["v"]).alias("known"))
            .mapInPandas(lay_out, "latitude double, longitude double, values array<double>"))


def cell_series(resolved: DataFrame, variable: str, years: tuple[int, int], gaps: bool = False) -> tuple[DataFrame, list]:
    """Cells holding a non-NULL value in every month of the span, with their series.

    With ``gaps``, cells that hold any value at all, and NaN for months without.

    Returns (cells, months): ``cells`` has latitude, longitude and ``values``
    (array in month order); ``months`` is the sorted list of the span's months,
    a list bounded by twelve times the span's length.
    """
    checkpoint_root(resolved.sparkSession)
    series = (resolved.where(in_years(F.year("date"), years)).groupBy("latitude", "longitude")
              .agg(F.count(variable).alias("n"), F.array_sort(F.collect_list(F.struct("date", F.col(variable).alias("v")))).alias("s"))
              .checkpoint())
    months = sorted(r["date"] for r in series.select(F.explode("s.date").alias("date")).distinct().collect())
    if gaps:
        return _over_all_months(series.where("n > 0"), months), months
    cells = (series.where(F.col("n") == F.lit(len(months)))
             .select("latitude", "longitude", F.col("s.v").alias("values")))
    return cells, months


def gram_matrix(cells: DataFrame, months: list) -> np.ndarray:
    """G = X X^T summed over cells on the executors; only G comes back."""
    ship_code()
    n = len(months)
    calendar = np.array([d.month for d in months])

    def partial(batches):
        g = np.zeros((n, n))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _anomaly_matrix(np.stack(pdf["values"].to_numpy()), pdf["latitude"].to_numpy(), calendar)
            g += x.T @ x
        i, j = np.triu_indices(n)
        yield pd.DataFrame({"i": i.astype("int32"), "j": j.astype("int32"), "g": g[i, j]})

    parts = cells.select("latitude", "values").mapInPandas(partial, "i int, j int, g double")
    summed = parts.groupBy("i", "j").agg(F.sum("g").alias("g")).collect()
    g = np.zeros((n, n))
    for r in summed:
        g[r["i"], r["j"]] = r["g"]
        g[r["j"], r["i"]] = r["g"]
    return g


def eof_modes(resolved: DataFrame, variable: str, years: tuple[int, int], k: int, gaps: bool = False) -> EofResult:
    """Leading ``k`` modes (fewer when fewer non-zero eigenvalues exist).

    With ``gaps``, every cell that has data counts, a missing month as no anomaly.
    """
    cells, months = cell_series(resolved, variable, years, gaps)
    if not months:
        return EofResult([], np.zeros(0), 0.0, np.zeros((0, 0)), cells)
    g = gram_matrix(cells, months)
    vals, vecs = np.linalg.eigh(g)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    top = vals[0] if len(vals) else 0.0
    keep = [i for i in range(min(k, len(vals))) if vals[i] > ZERO_EIGENVALUE * max(top, 0.0) and vals[i] > 0]
    vals, vecs = vals[keep], vecs[:, keep]
    pcs = (vecs * np.sqrt(vals)).T
    for j in range(len(keep)):
        if pcs[j, np.argmax(np.abs(pcs[j]))] < 0:
            pcs[j] = -pcs[j]
    return EofResult(months, vals, float(np.trace(g)), pcs, cells)


def eof_patterns(result: EofResult) -> DataFrame:
    """Per mode and kept cell, the pattern value e_j(c) = sum_t x(t, c) pc_j(t) / l_j."""
    ship_code()
    calendar = np.array([d.month for d in result.months])
    proj = (result.pcs / result.eigenvalues[:, None]).T if len(result.eigenvalues) else np.zeros((0, 0))
    modes = len(result.eigenvalues)

    def project(batches):
        for pdf in batches:
            if len(pdf) == 0 or modes == 0:
                continue
            x = _anomaly_matrix(np.stack(pdf["values"].to_numpy()), pdf["latitude"].to_numpy(), calendar)
            e = x @ proj
            for j in range(modes):
                yield pd.DataFrame({"mode": np.full(len(pdf), j + 1, dtype="int32"),
                                    "latitude": pdf["latitude"].to_numpy(),
                                    "longitude": pdf["longitude"].to_numpy(),
                                    "pattern": e[:, j]})

    return result.cells.mapInPandas(project, "mode int, latitude double, longitude double, pattern double")


def eof_time_series(spark: SparkSession, result: EofResult) -> DataFrame:
    """Per mode and month of the span, the principal component (modes x months rows)."""
    rows = [(j + 1, d, float(result.pcs[j, t]))
            for j in range(len(result.eigenvalues)) for t, d in enumerate(result.months)]
    return spark.createDataFrame(rows, "mode int, date date, pc double")


def eof_variance_shares(spark: SparkSession, result: EofResult) -> DataFrame:
    """Per mode, its eigenvalue and its share of the total weighted anomaly variance."""
    total = result.total
    rows = [(j + 1, float(v), float(v / total) if total > 0 else None)
            for j, v in enumerate(result.eigenvalues)]
    return spark.createDataFrame(rows, "mode int, eigenvalue double, share double")
