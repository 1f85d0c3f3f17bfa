"""How every cell follows a climate index: correlations at several lags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climgrid.functions.grid import wrap_longitude

#: A series whose values differ by less than this part of the variable's size is constant but for rounding.
ROUNDING = 1e-12


def cell_keys(resolved: DataFrame) -> list[str]:
    """The columns that name a cell; with them its number, if the rows are spread by that (see :func:`~climgrid.operators.resolve.by_cell`)."""
    return [name for name in ("cell", "latitude", "longitude") if name in resolved.columns]


def anomalies(resolved: DataFrame, variables: Sequence[str]) -> DataFrame:
    """The values as they are and, under ``anomaly_`` and the name, each minus its cell's mean for the same calendar month."""
    cell = cell_keys(resolved)
    month = Window.partitionBy(*cell, F.month("date"))
    return resolved.select(*cell, "date", *variables,
                           *((F.col(v) - F.avg(v).over(month)).alias(f"anomaly_{v}") for v in variables))


def box_index(resolved: DataFrame, variable: str, latitudes: tuple[float, float], longitudes: tuple[float, float]) -> DataFrame:
    """(date, value): the plain mean of a variable's anomalies over the cells of a box, for months that have any."""
    box = F.col("latitude").between(*latitudes) & F.col("longitude").between(*longitudes)
    anomaly = f"anomaly_{variable}"
    return (anomalies(resolved.where(box), [variable]).where(F.col(anomaly).isNotNull())
            .groupBy("date").agg(F.avg(anomaly).alias("value")))


def lagged_correlations(resolved: DataFrame, variables: Sequence[str], index: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Per variable, lag and cell: the number of months with both an index and an anomaly ``lag`` months later, and their correlation.

    The correlation is NULL below three such months or where either side is
    constant. ``index`` has one row per month however many cells there are, so it is
    sent to the cells' rows; each month's index values at all lags stand in one row.
    One aggregate per cell then holds the sums of all variables and lags. Rows that
    were spread by the number of their cell are not moved again.
    """
    if not lags:
        raise ValueError("at least one lag is needed")
    later = [(F.add_months("date", lag), lag) for lag in dict.fromkeys(lags)]
    by_month = (index.select("value", F.inline(F.array(*(F.struct(date.alias("date"), F.lit(lag).alias("lag")) for date, lag in later))))
                .groupBy("date").agg(*(F.max(F.when(F.col("lag") == lag, F.col("value"))).alias(f"index_{i}") for i, lag in enumerate(lags))))
    rows = anomalies(resolved, variables).join(F.broadcast(by_month), "date", "left")

    def fitted(v: str, i: int) -> Column:
        anomaly, at = F.col(f"anomaly_{v}"), F.col(f"index_{i}")
        x, y = F.when(anomaly.isNotNull(), at), F.when(at.isNotNull(), anomaly)
        flat = (F.max(y) - F.min(y) <= F.max(F.abs(v)) * ROUNDING) | (F.max(x) == F.min(x))
        return F.struct(F.lit(v).alias("variable"), F.lit(lags[i]).alias("lag"), F.count(x).alias("n_months"),
                        F.when((F.count(x) >= 3) & ~flat, F.regr_sxy(y, x) / F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias("r"))

    fits = F.array(*(fitted(v, i) for v in variables for i in range(len(lags))))
    return (rows.groupBy(*cell_keys(resolved)).agg(fits.alias("fits"))
            .select("latitude", wrap_longitude("longitude").alias("longitude"), F.inline("fits"))
            .select("variable", "lag", "latitude", "longitude", "n_months", "r"))
