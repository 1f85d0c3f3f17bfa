"""Trend maps, correlation maps and area-weighted means over the resolved tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.functions.grid import PRESSURE_VARIABLES, SURFACE_VARIABLES
from climgrid.operators import correlation, trend
from climgrid.operators.resolve import by_cell, resolve_pressure, year_bounds
from climgrid.plans.climate import resolved_surface
from climgrid.plans.sql import RESOLVED_PRESSURE_SQL, WRAPPED_LONGITUDE_SQL, with_surface
from climgrid.session import scratch_path
from climgrid.sources.lake import write_partitioned
from climgrid.sources.tables import pressure_landed


def trend_maps_job(spark: SparkSession, folder: str, years=(1979, 2020), target: str | None = None) -> DataFrame:
    """Store every surface variable's trend map in a table partitioned by variable, and return it."""
    maps = trend.trend_maps(resolved_surface(spark, folder, SURFACE_VARIABLES, *year_bounds(years)), SURFACE_VARIABLES)
    target = target or scratch_path(spark, "trend_maps")
    write_partitioned(maps, target, ["variable"])
    return spark.read.parquet(target).select(*maps.columns)


_LONG_SURFACE = "FROM surface UNPIVOT (value FOR variable IN (u10, v10, d2m, t2m, msl, sst, sp, tp))"

# Slope per decade of monthly anomalies over 1979-2019, per variable and cell, and its standard error.
TREND_MAPS_SQL = with_surface(
    ", a AS (SELECT variable, latitude, longitude, ((year(date) - 1979) * 12 + month(date) - 1) / 120.0::DOUBLE AS t, "
    "(value - avg(value) OVER (PARTITION BY variable, latitude, longitude, month(date))) "
    f"* CASE WHEN variable = 'tp' THEN 1000 ELSE 1 END AS y {_LONG_SURFACE}), "
    "s AS (SELECT variable, latitude, longitude, count(y) AS n, regr_sxx(y, t) AS xx, regr_syy(y, t) AS yy, "
    "regr_sxy(y, t) AS xy FROM a GROUP BY ALL) "
    f"SELECT variable, latitude, {WRAPPED_LONGITUDE_SQL} AS longitude, n AS n_months, CASE WHEN n >= 2 THEN xy / xx END AS trend, "
    "CASE WHEN n >= 3 THEN sqrt(greatest(yy - xy * xy / xx, 0) / (n - 2) / xx) END AS trend_error FROM s")


def zonal_mean_weighted_job(spark: SparkSession, folder: str, width: int = 30) -> DataFrame:
    """Monthly means of every surface and pressure variable over the globe and over latitude belts."""
    surface = trend.belt_means(resolved_surface(spark, folder), SURFACE_VARIABLES, width, F.lit(None).cast("double"))
    pressure = trend.belt_means(resolve_pressure(pressure_landed(spark, folder)), PRESSURE_VARIABLES, width, F.col("level"))
    return surface.unionByName(pressure)


# Plain and cosine-weighted means over the globe and belts of 30 degrees.
ZONAL_MEAN_WEIGHTED_SQL = with_surface(
    f", pressure AS ({RESOLVED_PRESSURE_SQL}), "
    "v AS (SELECT variable, NULL::DOUBLE AS level, date, latitude, value FROM surface "
    "UNPIVOT INCLUDE NULLS (value FOR variable IN (u10, v10, d2m, t2m, msl, sst, sp, tp)) "
    "UNION ALL SELECT variable, level, date, latitude, value FROM pressure "
    "UNPIVOT INCLUDE NULLS (value FOR variable IN (u, v, t, z, o3))), "
    "w AS (SELECT *, CASE WHEN abs(latitude) = 90 THEN 0 ELSE cos(radians(latitude)) END AS weight, "
    "least(floor((latitude + 90) / 30), 5) * 30 - 90 AS belt FROM v), "
    "b AS (SELECT *, belt::DOUBLE AS lat_from, belt::DOUBLE + 30 AS lat_to FROM w UNION ALL SELECT *, -90, 90 FROM w) "
    "SELECT variable, level, date, lat_from, lat_to, count(value) AS n_cells, avg(value) AS plain_mean, "
    "CASE WHEN sum(weight) FILTER (WHERE value IS NOT NULL) > 0 THEN sum(value * weight) / sum(weight) "
    "FILTER (WHERE value IS NOT NULL) END AS weighted_mean FROM b GROUP BY ALL")


def index_correlation_maps_job(spark: SparkSession, folder: str, variable: str = "sst", latitudes=(-30.0, 30.0),
                               longitudes=(150.0, 270.0), years=(1979, 2020), lags=(0, 3, 6)) -> DataFrame:
    """Correlate the mean anomaly of a box of ocean with every surface variable's anomalies in every cell, months later."""
    start, end = year_bounds(years)
    ocean = resolved_surface(spark, folder, [variable], start, end, spread=by_cell)
    index = correlation.box_index(ocean, variable, latitudes, longitudes)
    resolved = resolved_surface(spark, folder, SURFACE_VARIABLES, start, end, spread=by_cell)
    return correlation.lagged_correlations(resolved, SURFACE_VARIABLES, index, lags)


# The mean sst anomaly of the tropical Pacific against every cell's anomalies 0, 3 and 6 months later.
INDEX_CORRELATION_MAPS_SQL = with_surface(
    ", a AS (SELECT variable, latitude, longitude, date, abs(value) AS size, "
    "value - avg(value) OVER (PARTITION BY variable, latitude, longitude, month(date)) AS y "
    "FROM surface UNPIVOT INCLUDE NULLS (value FOR variable IN (u10, v10, d2m, t2m, msl, sst, sp, tp))), "
    "i AS (SELECT date, avg(y) AS x FROM a WHERE variable = 'sst' AND latitude BETWEEN -30 AND 30 AND longitude BETWEEN 150 AND 270 "
    "GROUP BY date HAVING count(y) > 0), "
    "p AS (SELECT a.*, lag, CASE WHEN y IS NOT NULL THEN x END AS x, CASE WHEN x IS NOT NULL THEN y END AS yx "
    "FROM a CROSS JOIN (SELECT unnest([0, 3, 6])::INTEGER AS lag) l LEFT JOIN i ON i.date + to_months(lag) = a.date) "
    f"SELECT variable, lag, latitude, {WRAPPED_LONGITUDE_SQL} AS longitude, count(x) AS n_months, "
    "CASE WHEN count(x) >= 3 AND max(x) > min(x) AND max(yx) - min(yx) > max(size) * 1e-12 THEN corr(yx, x) END AS r "
    "FROM p GROUP BY variable, lag, latitude, p.longitude")
