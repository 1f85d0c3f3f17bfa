"""Jobs over the resolved surface table: anomaly maps, means, series and subsets.

Every job reads ``surface_landed`` from the given folder and resolves only what
it needs: the variables it uses (column pruning) and the months it uses (a
``time`` range pushed into the Parquet scan plus a calendar-month filter), so
the resolving shuffle moves only the relevant slice of the landed rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.functions.grid import SURFACE_VARIABLES, display_units, month_index, wrap_longitude
from climgrid.operators import anomaly as A
from climgrid.operators.resolve import (SURFACE_KEYS, clustered, in_ranges, month_span, resolve_surface,
                                        restrict_landed, surface_zonal_means, year_bounds)
from climgrid.plans.sql import RESOLVED_PRESSURE_SQL, WRAPPED_LONGITUDE_SQL, with_surface
from climgrid.sources.lake import StoredTables, read_months
from climgrid.sources.tables import surface_landed

FLAGSHIP = dict(variable="t2m", month=1, years=(1998, 2001), base_years=(1995, 1998))


def resolved_surface(spark: SparkSession, folder: str | StoredTables, variables=SURFACE_VARIABLES,
                     start: dt.date | None = None, end: dt.date | None = None,
                     months=None, spread=clustered("latitude", "longitude")) -> DataFrame:
    """The resolved surface table for the given variables and months.

    Read from the stored table where ``folder`` names one, else resolved from
    the landed rows of these months.
    """
    if isinstance(folder, StoredTables):
        return read_months(spark, folder.surface, (*SURFACE_KEYS, *variables), start, end, months)
    landed = restrict_landed(surface_landed(spark, folder), start, end, months)
    return resolve_surface(landed, tuple(variables), spread=spread)


# --- anomaly maps -------------------------------------------------------------------------

def anomaly_map_job(spark: SparkSession, folder: str, variable: str = "t2m", month: int = 1,
                    years=(1998, 2001), base_years=(1995, 1998)) -> DataFrame:
    """Per cell, calendar-month mean over ``years`` minus over ``base_years`` (end years excluded)."""
    start, end = year_bounds(years, base_years)
    if start is None:
        start = end = dt.date(1979, 1, 1)
    resolved = resolved_surface(spark, folder, [variable], start, end, [month])
    return A.anomaly_map(resolved, variable, month, years, base_years)


def _anomaly_sql(variable: str, month: int, years, base_years) -> str:
    t = f"year(date) >= {years[0]} AND year(date) < {years[1]}"
    b = f"year(date) >= {base_years[0]} AND year(date) < {base_years[1]}"
    scale = " * 1000" if variable == "tp" else ""
    return with_surface(
        f"SELECT latitude, {WRAPPED_LONGITUDE_SQL} AS longitude, "
        f"(avg(CASE WHEN {t} THEN {variable} END) - avg(CASE WHEN {b} THEN {variable} END)){scale} "
        f"AS anomaly FROM surface WHERE month(date) = {month} AND (({t}) OR ({b})) "
        f"GROUP BY latitude, longitude")


# January t2m, 1998-2000 minus 1995-1997, per cell.
ANOMALY_MAP_SQL = _anomaly_sql("t2m", 1, (1998, 2001), (1995, 1998))


def anomaly_map_inclusive_end_job(spark: SparkSession, folder: str, variable: str = "t2m",
                                  month: int = 1, years=(1998, 2000), base_years=(1995, 1997)) -> DataFrame:
    """The anomaly map with both spans including their end years."""
    return anomaly_map_job(spark, folder, variable, month, (years[0], years[1] + 1),
                           (base_years[0], base_years[1] + 1))


# January t2m, 1998-2000 minus 1995-1997 with end years included.
ANOMALY_MAP_INCLUSIVE_END_SQL = _anomaly_sql("t2m", 1, (1998, 2001), (1995, 1998))


def annual_anomaly_job(spark: SparkSession, folder: str, variable: str = "t2m", years=(1998, 2001),
                       base_years=None) -> DataFrame:
    """Mean of all months in ``years`` minus the whole-record mean (or a base span's mean)."""
    if base_years is None:
        resolved = resolved_surface(spark, folder, [variable])
    else:
        start, end = year_bounds(years, base_years)
        resolved = resolved_surface(spark, folder, [variable], start, end)
    return A.annual_anomaly(resolved, variable, years, base_years)


# All months of 1998-2000 minus the whole record, t2m, per cell.
ANNUAL_ANOMALY_SQL = with_surface(
    f"SELECT latitude, {WRAPPED_LONGITUDE_SQL} AS longitude, "
    "avg(CASE WHEN year(date) >= 1998 AND year(date) < 2001 THEN t2m END) - avg(t2m) AS anomaly "
    "FROM surface GROUP BY latitude, longitude")


def seasonal_anomaly_job(spark: SparkSession, folder: str, variable: str = "t2m", season: str = "DJF",
                         years=(1998, 2001), base_years=(1995, 1998)) -> DataFrame:
    """Season mean over ``years`` minus over ``base_years``; December joins the next year's DJF."""
    start, end = year_bounds(years, base_years)
    if start is not None:
        start = dt.date(start.year - 1, 12, 1)
    resolved = resolved_surface(spark, folder, [variable], start, end, A.SEASONS[season.upper()])
    return A.seasonal_anomaly(resolved, variable, season, years, base_years)


# DJF t2m, winters 1998-2000 minus 1995-1997, December counted in the next winter.
SEASONAL_ANOMALY_SQL = with_surface(
    "SELECT latitude, " + WRAPPED_LONGITUDE_SQL + " AS longitude, "
    "avg(CASE WHEN sy >= 1998 AND sy < 2001 THEN value END) "
    "- avg(CASE WHEN sy >= 1995 AND sy < 1998 THEN value END) AS anomaly FROM ("
    "  SELECT latitude, longitude, "
    "    CASE WHEN month(date) = 12 THEN year(date) + 1 ELSE year(date) END AS sy, "
    "    avg(t2m) AS value, count(t2m) AS n "
    "  FROM surface WHERE month(date) IN (12, 1, 2) GROUP BY 1, 2, 3) "
    "WHERE n = 3 AND ((sy >= 1998 AND sy < 2001) OR (sy >= 1995 AND sy < 1998)) "
    "GROUP BY latitude, longitude")


def anomaly_maps_all_months(spark: SparkSession, folder: str, years=(1998, 2001),
                            base_years=(1995, 1998), target: str | None = None) -> DataFrame:
    """Precompute every variable's anomaly maps for all twelve months into a table
    partitioned by variable, and return the stored table."""
    from climgrid.sources.lake import write_partitioned
    from climgrid.session import scratch_path
    start, end = year_bounds(years, base_years)
    resolved = resolved_surface(spark, folder, SURFACE_VARIABLES, start, end)
    maps = A.anomaly_maps_all_months(resolved, years, base_years)
    target = target or scratch_path(spark, "anomaly_maps")
    write_partitioned(maps, target, ["variable"], mode="overwrite")
    stored = spark.read.parquet(target)
    return stored.select("variable", F.col("month").cast("int").alias("month"),
                         "latitude", "longitude", "anomaly")


ANOMALY_MAPS_ALL_MONTHS_SQL = with_surface(
    "SELECT variable, CAST(month(date) AS INTEGER) AS month, latitude, "
    + WRAPPED_LONGITUDE_SQL + " AS longitude, "
    "(avg(CASE WHEN year(date) >= 1998 AND year(date) < 2001 THEN value END) "
    "- avg(CASE WHEN year(date) >= 1995 AND year(date) < 1998 THEN value END)) "
    "* CASE WHEN variable = 'tp' THEN 1000 ELSE 1 END AS anomaly "
    "FROM surface UNPIVOT INCLUDE NULLS (value FOR variable IN (u10, v10, d2m, t2m, msl, sst, sp, tp)) "
    "WHERE year(date) >= 1995 AND year(date) < 2001 "
    "GROUP BY variable, month(date), latitude, longitude")


# --- means and series ----------------------------------------------------------------------

def period_mean_job(spark: SparkSession, folder: str, variable: str = "t2m", month: int = 1,
                    years=(1998, 2001)) -> DataFrame:
    start, end = year_bounds(years)
    resolved = resolved_surface(spark, folder, [variable], start, end, [month])
    return A.period_mean(resolved, variable, month, years)


# Per cell, mean January t2m over 1998-2000 and the number of values.
PERIOD_MEAN_SQL = with_surface(
    "SELECT latitude, longitude, avg(t2m) AS mean, count(t2m) AS n_years FROM surface "
    "WHERE month(date) = 1 AND year(date) >= 1998 AND year(date) < 2001 GROUP BY 1, 2")


def monthly_climatology_job(spark: SparkSession, folder: str, variable: str = "t2m",
                            base_years=(1981, 2011), months=tuple(range(1, 13)),
                            target: str | None = None) -> DataFrame:
    """Per cell and calendar month, the baseline mean, stored as a table for the map page."""
    from climgrid.session import scratch_path
    start, end = year_bounds(base_years)
    resolved = resolved_surface(spark, folder, [variable], start, end, months)
    clim = A.monthly_climatology(resolved, variable, base_years, months)
    target = target or scratch_path(spark, "climatology")
    clim.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Per cell and calendar month, mean t2m over 1981-2010.
MONTHLY_CLIMATOLOGY_SQL = with_surface(
    "SELECT latitude, longitude, CAST(month(date) AS INTEGER) AS month, avg(t2m) AS climatology, "
    "count(t2m) AS n_years FROM surface WHERE year(date) >= 1981 AND year(date) < 2011 "
    "GROUP BY 1, 2, 3")


def monthly_anomaly_series_job(spark: SparkSession, folder: str, variable: str = "t2m",
                               base_years=(1981, 2011)) -> DataFrame:
    resolved = resolved_surface(spark, folder, [variable])
    return A.monthly_anomaly_series(resolved, variable, base_years)


# Every resolved t2m minus its cell's 1981-2010 mean for the same calendar month.
MONTHLY_ANOMALY_SERIES_SQL = with_surface(
    "SELECT s.latitude, s.longitude, s.date, s.t2m AS value, s.t2m - c.clim AS anomaly "
    "FROM surface s LEFT JOIN (SELECT latitude, longitude, month(date) AS m, avg(t2m) AS clim "
    "  FROM surface WHERE year(date) >= 1981 AND year(date) < 2011 GROUP BY 1, 2, 3) c "
    "ON s.latitude = c.latitude AND s.longitude = c.longitude AND month(s.date) = c.m")


def global_mean_series_job(spark: SparkSession, folder: str, variable: str = "t2m") -> DataFrame:
    return A.global_mean_series(resolved_surface(spark, folder, [variable]), variable)


# Per month, plain mean of t2m over all cells and the count of values.
GLOBAL_MEAN_SERIES_SQL = with_surface(
    "SELECT date, avg(t2m) AS mean, count(t2m) AS n_cells FROM surface GROUP BY date")


def field_difference_job(spark: SparkSession, folder: str, variable: str = "t2m",
                         first: str = "1998-01-01", second: str = "1997-01-01") -> DataFrame:
    d1, d2 = dt.date.fromisoformat(first), dt.date.fromisoformat(second)
    if isinstance(folder, StoredTables):
        both = [read_months(spark, folder.surface, (*SURFACE_KEYS, variable), *month_span(d), [d.month]) for d in {d1, d2}]
        resolved = reduce(DataFrame.union, both)
    else:
        landed = surface_landed(spark, folder).where(in_ranges([month_span(d1), month_span(d2)]))
        resolved = resolve_surface(landed, (variable,))
    return A.field_difference(resolved, variable, first, second)


# t2m of January 1998 minus January 1997, cells present in either month.
FIELD_DIFFERENCE_SQL = with_surface(
    "SELECT latitude, longitude, a, b, a - b AS difference FROM ("
    " SELECT latitude, longitude, max(CASE WHEN date = DATE '1998-01-01' THEN t2m END) AS a, "
    " max(CASE WHEN date = DATE '1997-01-01' THEN t2m END) AS b FROM surface "
    " WHERE date IN (DATE '1998-01-01', DATE '1997-01-01') GROUP BY 1, 2)")


def surface_zonal_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return surface_zonal_means(resolved_surface(spark, folder, spread=clustered("latitude", "date")))


# Per latitude and month, plain means over longitude of every variable.
SURFACE_ZONAL_MEANS_SQL = with_surface(
    "SELECT latitude, date, avg(u10) AS u10, avg(v10) AS v10, avg(d2m) AS d2m, avg(t2m) AS t2m, "
    "avg(msl) AS msl, avg(sst) AS sst, avg(sp) AS sp, avg(tp) AS tp FROM surface GROUP BY 1, 2")


# --- selections ------------------------------------------------------------------------------

def select_variable_job(spark: SparkSession, folder: str, variable: str = "t2m") -> DataFrame:
    from climgrid.operators.subset import select_variable
    return select_variable(resolved_surface(spark, folder, [variable]), variable)


# Date, coordinates and t2m of every resolved row.
SELECT_VARIABLE_SQL = with_surface("SELECT date, latitude, longitude, t2m AS value FROM surface")


BOX = dict(latitudes=(-45.0, 45.0), longitudes=(0.0, 180.0),
           dates=(dt.date(1995, 1, 1), dt.date(2000, 12, 1)))


def subset_box_job(spark: SparkSession, folder: str, variable: str = "t2m",
                   latitudes=BOX["latitudes"], longitudes=BOX["longitudes"],
                   dates=BOX["dates"]) -> DataFrame:
    from climgrid.operators.subset import subset_box, subset_landed_box
    if isinstance(folder, StoredTables):
        stored = resolved_surface(spark, folder, [variable], dates[0], dates[1] + dt.timedelta(days=1))
        return subset_box(stored, variable, latitudes, longitudes, dates)
    landed = subset_landed_box(surface_landed(spark, folder), latitudes, longitudes, dates)
    return subset_box(resolve_surface(landed, (variable,)), variable, latitudes, longitudes, dates)


# t2m inside latitude -45..45, longitude 0..180 and 1995-01..2000-12, ends included.
SUBSET_BOX_SQL = with_surface(
    "SELECT date, latitude, longitude, t2m AS value FROM surface "
    "WHERE latitude BETWEEN -45 AND 45 AND longitude BETWEEN 0 AND 180 "
    "AND date BETWEEN DATE '1995-01-01' AND DATE '2000-12-01'")


def select_month_years_job(spark: SparkSession, folder: str, variable: str = "t2m", month: int = 1,
                           years=(1998, 2001)) -> DataFrame:
    from climgrid.operators.subset import select_month_years
    start, end = year_bounds(years)
    resolved = resolved_surface(spark, folder, [variable], start, end, [month])
    return select_month_years(resolved, variable, month, years)


# January t2m of 1998, 1999 and 2000.
SELECT_MONTH_YEARS_SQL = with_surface(
    "SELECT date, latitude, longitude, t2m AS value FROM surface "
    "WHERE month(date) = 1 AND year(date) >= 1998 AND year(date) < 2001")


def convert_units_job(spark: SparkSession, folder: str) -> DataFrame:
    from climgrid.operators.reshape import to_long
    long = to_long(resolved_surface(spark, folder), SURFACE_VARIABLES)
    return long.select("latitude", "longitude", "date", "variable",
                       display_units(F.col("variable"), F.col("value")).alias("value"))


# Every resolved value in long form, precipitation in millimetres.
CONVERT_UNITS_SQL = with_surface(
    "SELECT latitude, longitude, date, variable, "
    "CASE WHEN variable = 'tp' THEN value * 1000 ELSE value END AS value "
    "FROM surface UNPIVOT INCLUDE NULLS (value FOR variable IN (u10, v10, d2m, t2m, msl, sst, sp, tp))")


def list_variables_job(spark: SparkSession, folder: str) -> DataFrame:
    from climgrid.operators.reshape import list_variables
    landed = surface_landed(spark, folder)
    return list_variables(resolve_surface(landed), landed.columns,
                          dimensions=("latitude", "longitude", "time", "date"),
                          exclude=("source_file", "landed_at"))


# Per variable, resolved cell-months holding a value and holding none.
LIST_VARIABLES_SQL = with_surface(
    "SELECT variable, count(value) AS n_values, count(*) - count(value) AS n_missing "
    "FROM surface UNPIVOT INCLUDE NULLS (value FOR variable IN (u10, v10, d2m, t2m, msl, sst, sp, tp)) "
    "GROUP BY variable")


def month_index_job(spark: SparkSession, folder: str) -> DataFrame:
    dates = surface_landed(spark, folder).select(F.trunc(F.to_date("time"), "month").alias("date"))
    return dates.distinct().select("date", month_index("date").alias("month_index"))


# Each distinct month and its position counted from January 1979.
MONTH_INDEX_SQL = (
    "SELECT DISTINCT CAST(date_trunc('month', time) AS DATE) AS date, "
    "CAST(12 * (year(time) - 1979) + month(time) - 1 AS INTEGER) AS month_index FROM surface_landed")


def wrap_longitude_job(spark: SparkSession, folder: str) -> DataFrame:
    lons = surface_landed(spark, folder).select("longitude").distinct()
    return lons.select("longitude", wrap_longitude("longitude").alias("wrapped"))


# Each distinct stored longitude and its wrapped value.
WRAP_LONGITUDE_SQL = (
    "SELECT DISTINCT longitude, " + WRAPPED_LONGITUDE_SQL + " AS wrapped FROM surface_landed")


def point_time_series_job(spark: SparkSession, folder: str, variable: str = "t2m",
                          latitude: float = 51.5, longitude: float = -0.12) -> DataFrame:
    from climgrid.operators.subset import nearest_cells
    stored = isinstance(folder, StoredTables)
    rows = resolved_surface(spark, folder, [variable]) if stored else surface_landed(spark, folder)
    (lat, lon), = nearest_cells(rows, [(latitude, longitude)])
    cell = rows.where((F.col("latitude") == F.lit(lat)) & (F.col("longitude") == F.lit(lon)))
    resolved = cell if stored else resolve_surface(cell, (variable,))
    return resolved.select("date", "latitude", "longitude", F.col(variable).alias("value"))


def grid_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    from climgrid.operators.quality import grid_completeness
    cells = resolved_surface(spark, folder, []) if isinstance(folder, StoredTables) else surface_landed(spark, folder)
    return grid_completeness(resolved_surface(spark, folder, ["t2m"]), "t2m", cells)


# Per month from the first to the last, cells present against all cells, and NULL t2m rows.
GRID_COMPLETENESS_SQL = with_surface(
    "SELECT m.date, coalesce(c.n, 0) AS n_cells, e.n AS n_expected, "
    "e.n - coalesce(c.n, 0) AS n_missing, coalesce(c.nn, 0) AS n_t2m_null "
    "FROM (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH)) AS DATE) "
    "      AS date FROM surface) m "
    "LEFT JOIN (SELECT date, count(*) AS n, count(*) - count(t2m) AS nn FROM surface GROUP BY date) c "
    "ON m.date = c.date, (SELECT count(*) AS n FROM (SELECT DISTINCT latitude, longitude FROM surface)) e")


def approx_anomaly_quantiles_job(spark: SparkSession, folder: str, variable: str = "t2m",
                                 base_years=(1981, 2011)) -> DataFrame:
    from climgrid.operators.quality import anomaly_quantiles
    series = A.monthly_anomaly_series(resolved_surface(spark, folder, [variable]), variable, base_years)
    return anomaly_quantiles(series, "anomaly", (0.05, 0.5, 0.95), relative_error=0.001)


REQUEST = dict(variables=("t2m", "tp", "t", "z"), levels=(500.0, 850.0), years=(1998, 1999), months=(1, 7))


def subset_request_job(spark: SparkSession, folder: str, variables=REQUEST["variables"],
                       levels=REQUEST["levels"], years=REQUEST["years"],
                       months=REQUEST["months"]) -> DataFrame:
    """Select by lists of variables, levels, years and months over surface and pressure data."""
    from climgrid.functions.grid import PRESSURE_VARIABLES
    from climgrid.operators.resolve import resolve_pressure
    from climgrid.operators.subset import subset_request
    from climgrid.sources.tables import pressure_landed
    years = [int(y) for y in years]
    start, end = (dt.date(min(years), 1, 1), dt.date(max(years) + 1, 1, 1)) if years else (None, None)
    surf = [v for v in SURFACE_VARIABLES if v in variables]
    pres = [v for v in PRESSURE_VARIABLES if v in variables]
    surface = resolved_surface(spark, folder, surf, start, end, months) if surf else None
    pressure = None
    if pres:
        landed = restrict_landed(pressure_landed(spark, folder), start, end, months)
        landed = landed.where(F.col("level").isin([float(x) for x in levels]))
        pressure = resolve_pressure(landed, tuple(pres))
    if surface is None and pressure is None:
        surface = resolved_surface(spark, folder, ["t2m"], dt.date(1979, 1, 1), dt.date(1979, 1, 1))
    return subset_request(surface, pressure, variables, levels, years, months)


# t2m and tp at the surface, t and z at 500 and 850 hPa, January and July of 1998 and 1999.
SUBSET_REQUEST_SQL = with_surface(
    "SELECT variable, CAST(NULL AS DOUBLE) AS level, latitude, longitude, date, value FROM surface "
    "UNPIVOT INCLUDE NULLS (value FOR variable IN (t2m, tp)) "
    "WHERE year(date) IN (1998, 1999) AND month(date) IN (1, 7) UNION ALL "
    "SELECT variable, level, latitude, longitude, date, value FROM (" + RESOLVED_PRESSURE_SQL + ") "
    "UNPIVOT INCLUDE NULLS (value FOR variable IN (t, z)) "
    "WHERE year(date) IN (1998, 1999) AND month(date) IN (1, 7) AND level IN (500, 850)")


# The monthly t2m series of the cell nearest 51.5 N, 0.12 W.
POINT_TIME_SERIES_SQL = with_surface(
    "SELECT s.date, s.latitude, s.longitude, s.t2m AS value FROM surface s JOIN ("
    " SELECT latitude, longitude FROM (SELECT DISTINCT latitude, longitude FROM surface_landed) "
    " ORDER BY 2 * asin(sqrt(least(1.0, pow(sin((radians(latitude) - radians(51.5)) / 2), 2) "
    " + cos(radians(51.5)) * cos(radians(latitude)) "
    " * pow(sin((radians(longitude) - radians(-0.12)) / 2), 2)))), latitude DESC, longitude LIMIT 1) c "
    "ON s.latitude = c.latitude AND s.longitude = c.longitude")
