"""Jobs over the resolved zonal-mean table (pressure levels averaged over longitude)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climgrid.functions.grid import PRESSURE_VARIABLES
from climgrid.operators import anomaly as A
from climgrid.operators.resolve import ZONAL_KEYS, resolve_pressure, restrict_landed, year_bounds, zonal_means
from climgrid.plans.sql import with_zonal
from climgrid.sources.lake import StoredTables, read_months
from climgrid.sources.tables import pressure_landed


def resolved_zonal(spark: SparkSession, folder: str, variables=PRESSURE_VARIABLES, start=None, end=None,
                   months=None) -> DataFrame:
    if isinstance(folder, StoredTables):
        return read_months(spark, folder.zonal_means, (*ZONAL_KEYS, *variables), start, end, months)
    landed = restrict_landed(pressure_landed(spark, folder), start, end, months)
    return zonal_means(resolve_pressure(landed, tuple(variables)), tuple(variables))


def zonal_climatology_job(spark: SparkSession, folder: str, base_years=(1981, 2011)) -> DataFrame:
    start, end = year_bounds(base_years)
    return A.zonal_climatology(resolved_zonal(spark, folder, start=start, end=end), base_years,
                               PRESSURE_VARIABLES)


# Per level, latitude and calendar month, mean zonal means over 1981-2010.
ZONAL_CLIMATOLOGY_SQL = with_zonal(
    "SELECT level, latitude, CAST(month(date) AS INTEGER) AS month, avg(u) AS u, avg(v) AS v, "
    "avg(t) AS t, avg(z) AS z, avg(o3) AS o3 FROM zonal WHERE year(date) >= 1981 AND year(date) < 2011 "
    "GROUP BY 1, 2, 3")


def zonal_anomaly_series_job(spark: SparkSession, folder: str, base_years=(1981, 2011)) -> DataFrame:
    return A.zonal_anomaly_series(resolved_zonal(spark, folder), base_years, PRESSURE_VARIABLES)


# Each zonal-mean row minus the 1981-2010 baseline of its level, latitude and calendar month.
ZONAL_ANOMALY_SERIES_SQL = with_zonal(
    "SELECT z.level, z.latitude, z.date, z.u - c.u AS u, z.v - c.v AS v, z.t - c.t AS t, "
    "z.z - c.z AS z, z.o3 - c.o3 AS o3 FROM zonal z LEFT JOIN ("
    " SELECT level, latitude, month(date) AS m, avg(u) AS u, avg(v) AS v, avg(t) AS t, avg(z) AS z, "
    " avg(o3) AS o3 FROM zonal WHERE year(date) >= 1981 AND year(date) < 2011 GROUP BY 1, 2, 3) c "
    "ON z.level = c.level AND z.latitude = c.latitude AND month(z.date) = c.m")


def zonal_anomaly_map_job(spark: SparkSession, folder: str, variable: str = "t", month: int = 1,
                          years=(1998, 2001), base_years=(1995, 1998)) -> DataFrame:
    start, end = year_bounds(years, base_years)
    if start is None:
        start = end = year_bounds((1979, 1980))[0]
    zonal = resolved_zonal(spark, folder, [variable], start, end, [month])
    return A.zonal_anomaly_map(zonal, variable, month, years, base_years)


# January t zonal means, 1998-2000 minus 1995-1997, per level and latitude.
ZONAL_ANOMALY_MAP_SQL = with_zonal(
    "SELECT level, latitude, avg(CASE WHEN year(date) >= 1998 AND year(date) < 2001 THEN t END) "
    "- avg(CASE WHEN year(date) >= 1995 AND year(date) < 1998 THEN t END) AS anomaly FROM zonal "
    "WHERE month(date) = 1 AND year(date) >= 1995 AND year(date) < 2001 GROUP BY 1, 2")
