"""Anomaly maps: the mean of one span of years minus the mean of another, per cell.

Both periods are averaged in the same aggregate with conditional expressions
(``avg(CASE WHEN in_target THEN v END) - avg(CASE WHEN in_base THEN v END)``),
so the resolved rows are read once and shuffled once on the cell key, whatever
the overlap of the two spans.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climgrid.functions.grid import SURFACE_VARIABLES, display_units, wrap_longitude

SEASONS = {"DJF": (12, 1, 2), "MAM": (3, 4, 5), "JJA": (6, 7, 8), "SON": (9, 10, 11)}


def in_years(year: Column, span: tuple[int, int]) -> Column:
    """``span[0] <= year < span[1]``."""
    return (year >= F.lit(span[0])) & (year < F.lit(span[1]))


def _check_month(month: int) -> None:
    if not 1 <= int(month) <= 12:
        raise ValueError(f"month must be 1-12, got {month!r}")


def _span_difference(rows: DataFrame, keys: Sequence[str], value: Column, year: Column,
                     target: tuple[int, int], base: tuple[int, int]) -> DataFrame:
    """Mean of ``value`` over target years minus over base years, per key."""
    in_t, in_b = in_years(year, target), in_years(year, base)
    return (rows.where(in_t | in_b)
            .groupBy(*keys)
            .agg((F.avg(F.when(in_t, value)) - F.avg(F.when(in_b, value))).alias("anomaly")))


def _present_map(diff: DataFrame, variable: str) -> DataFrame:
    return diff.select("latitude", wrap_longitude("longitude").alias("longitude"),
                       display_units(variable, F.col("anomaly")).alias("anomaly"))


def anomaly_map(resolved: DataFrame, variable: str, month: int, years: tuple[int, int],
                base_years: tuple[int, int], inclusive_end: bool = False) -> DataFrame:
    """Per cell, mean of calendar ``month`` over ``years`` minus its mean over ``base_years``.

    Spans are half-open ``[y1, y2)`` unless ``inclusive_end``. Precipitation is
    converted to mm after the subtraction; longitude is wrapped to [-180, 180).
    """
    _check_month(month)
    if inclusive_end:
        years, base_years = (years[0], years[1] + 1), (base_years[0], base_years[1] + 1)
    rows = resolved.where(F.month("date") == F.lit(int(month)))
    diff = _span_difference(rows, ("latitude", "longitude"), F.col(variable), F.year("date"),
                            years, base_years)
    return _present_map(diff, variable)


def annual_anomaly(resolved: DataFrame, variable: str, years: tuple[int, int],
                   base_years: tuple[int, int] | None = None) -> DataFrame:
    """Per cell, mean of all months in ``years`` minus the mean over ``base_years``
    (or over the whole record when no base is given); months weigh equally."""
    v = F.col(variable)
    year = F.year("date")
    in_t = in_years(year, years)
    if base_years is None:
        in_b = F.lit(True)
        rows = resolved
    else:
        in_b = in_years(year, base_years)
        rows = resolved.where(in_t | in_b)
    diff = (rows.groupBy("latitude", "longitude")
            .agg((F.avg(F.when(in_t, v)) - F.avg(F.when(in_b, v))).alias("anomaly")))
    return _present_map(diff, variable)


def season_values(resolved: DataFrame, variable: str, season: str) -> DataFrame:
    """Per cell and season year, the mean of the season's three months.

    December counts toward the next year's DJF. Seasons with fewer than three
    non-NULL monthly values are dropped.
    """
    months = SEASONS[season.upper()]
    m = F.month("date")
    season_year = F.when(m == F.lit(12), F.year("date") + 1).otherwise(F.year("date"))
    return (resolved.where(m.isin(list(months)))
            .groupBy("latitude", "longitude", season_year.alias("season_year"))
            .agg(F.avg(variable).alias("value"), F.count(variable).alias("n"))
            .where(F.col("n") == F.lit(3)))


def seasonal_anomaly(resolved: DataFrame, variable: str, season: str, years: tuple[int, int],
                     base_years: tuple[int, int]) -> DataFrame:
    """Per cell, mean season value over ``years`` minus over ``base_years``."""
    seasons = season_values(resolved, variable, season)
    diff = _span_difference(seasons, ("latitude", "longitude"), F.col("value"),
                            F.col("season_year"), years, base_years)
    return _present_map(diff, variable)


def anomaly_maps_all_months(resolved: DataFrame, years: tuple[int, int], base_years: tuple[int, int],
                            variables: Sequence[str] = SURFACE_VARIABLES) -> DataFrame:
    """Anomaly maps of every variable for all twelve calendar months in one pass.

    One aggregate per (calendar month, cell) computes all variables' differences
    side by side; ``stack`` then turns the 8 result columns into rows, so the
    shuffle carries one row per cell-month rather than one per cell-month and
    variable.
    """
    year = F.year("date")
    in_t, in_b = in_years(year, years), in_years(year, base_years)
    wide = (resolved.where(in_t | in_b)
            .groupBy(F.month("date").cast("int").alias("month"), "latitude", "longitude")
            .agg(*[(F.avg(F.when(in_t, F.col(v))) - F.avg(F.when(in_b, F.col(v)))).alias(v)
                   for v in variables]))
    args = ", ".join(f"'{v}', `{v}`" for v in variables)
    long = wide.selectExpr("month", "latitude", "longitude", f"stack({len(variables)}, {args}) AS (variable, anomaly)")
    return long.select("variable", "month", "latitude", wrap_longitude("longitude").alias("longitude"),
                       display_units(F.col("variable"), F.col("anomaly")).alias("anomaly"))


def month_anomalies(resolved: DataFrame, month: _dt.date, base_years: tuple[int, int],
                    variables: Sequence[str] = SURFACE_VARIABLES) -> DataFrame:
    """One month's value minus the cell's mean for that calendar month over ``base_years``, per variable and cell.

    Cells without a row that month are left out; the anomaly is NULL where the value or the mean is missing.
    """
    now = F.col("date") == F.lit(month)
    base = in_years(F.year("date"), base_years)
    differences = [F.struct(F.lit(v).alias("variable"),
                            display_units(v, F.max(F.when(now, F.col(v))) - F.avg(F.when(base, F.col(v)))).alias("anomaly")) for v in variables]
    cells = (resolved.where((F.month("date") == month.month) & (now | base)).groupBy("latitude", "longitude")
             .agg(F.count_if(now).alias("n"), F.array(*differences).alias("differences")).where("n > 0"))
    return (cells.select("latitude", wrap_longitude("longitude").alias("longitude"), F.inline("differences"))
            .select("variable", F.lit(month).alias("date"), "latitude", "longitude", "anomaly"))


def period_mean(resolved: DataFrame, variable: str, month: int, years: tuple[int, int]) -> DataFrame:
    """Per cell, mean of calendar ``month`` over ``[y1, y2)``, with the count of values used."""
    _check_month(month)
    return (resolved.where((F.month("date") == F.lit(int(month))) & in_years(F.year("date"), years))
            .groupBy("latitude", "longitude")
            .agg(F.avg(variable).alias("mean"), F.count(variable).alias("n_years")))


def monthly_climatology(resolved: DataFrame, variable: str, base_years: tuple[int, int],
                        months: Sequence[int] = tuple(range(1, 13))) -> DataFrame:
    """Per cell and listed calendar month, the mean over ``base_years`` and its value count."""
    m = F.month("date")
    return (resolved.where(in_years(F.year("date"), base_years) & m.isin([int(x) for x in months]))
            .groupBy("latitude", "longitude", m.cast("int").alias("month"))
            .agg(F.avg(variable).alias("climatology"), F.count(variable).alias("n_years")))


def monthly_anomaly_series(resolved: DataFrame, variable: str, base_years: tuple[int, int]) -> DataFrame:
    """Every resolved value minus its cell's baseline for the same calendar month.

    The baseline is a window average over (cell, calendar month) of the values
    inside the base span, so the series is read once and shuffled once; each
    window partition holds one value per year of the record.
    """
    v = F.col(variable)
    cell_month = Window.partitionBy("latitude", "longitude", F.month("date"))
    base = F.avg(F.when(in_years(F.year("date"), base_years), v)).over(cell_month)
    return resolved.select("latitude", "longitude", "date", v.alias("value"), (v - base).alias("anomaly"))


def field_difference(resolved: DataFrame, variable: str, first, second) -> DataFrame:
    """Two monthly fields of one variable subtracted cell by cell (cells present in either).

    One aggregate over the two months instead of a full outer join: each
    side is a conditional pick, so there is a single shuffle on the cell.
    """
    d = F.col("date")
    first, second = F.lit(first).cast("date"), F.lit(second).cast("date")
    v = F.col(variable)
    out = (resolved.where((d == first) | (d == second))
           .groupBy("latitude", "longitude")
           .agg(F.max(F.when(d == first, v)).alias("a"), F.max(F.when(d == second, v)).alias("b")))
    return out.select("latitude", "longitude", "a", "b", (F.col("a") - F.col("b")).alias("difference"))


def global_mean_series(resolved: DataFrame, variable: str) -> DataFrame:
    """Per month, the plain mean over all cells and the number of values used."""
    out = resolved.groupBy("date").agg(F.avg(variable).alias("mean"), F.count(variable).alias("n_cells"))
    return out.select("date", display_units(variable, F.col("mean")).alias("mean"), "n_cells")


def zonal_climatology(zonal: DataFrame, base_years: tuple[int, int], variables: Sequence[str]) -> DataFrame:
    """Per (level, latitude, calendar month), the mean of the zonal means over ``base_years``."""
    m = F.month("date")
    return (zonal.where(in_years(F.year("date"), base_years))
            .groupBy("level", "latitude", m.cast("int").alias("month"))
            .agg(*[F.avg(v).alias(v) for v in variables]))


def zonal_anomaly_series(zonal: DataFrame, base_years: tuple[int, int], variables: Sequence[str]) -> DataFrame:
    """Each zonal-mean row minus the baseline of its level, latitude and calendar month (a window)."""
    w = Window.partitionBy("level", "latitude", F.month("date"))
    in_b = in_years(F.year("date"), base_years)
    return zonal.select("level", "latitude", "date",
                        *[(F.col(v) - F.avg(F.when(in_b, F.col(v))).over(w)).alias(v) for v in variables])


def zonal_anomaly_map(zonal: DataFrame, variable: str, month: int, years: tuple[int, int],
                      base_years: tuple[int, int]) -> DataFrame:
    """Per (level, latitude), calendar ``month``'s zonal mean over ``years`` minus over ``base_years``."""
    _check_month(month)
    rows = zonal.where(F.month("date") == F.lit(int(month)))
    return _span_difference(rows, ("level", "latitude"), F.col(variable), F.year("date"),
                            years, base_years)
