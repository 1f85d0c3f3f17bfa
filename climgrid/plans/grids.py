"""Jobs that derive new grids from the resolved tables: a coarser surface, the tropopause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climgrid.functions.grid import SURFACE_VARIABLES
from climgrid.operators.regrid import by_block, regrid
from climgrid.operators.resolve import clustered, resolve_pressure
from climgrid.operators.tropopause import tropopause
from climgrid.plans.climate import resolved_surface
from climgrid.plans.sql import RESOLVED_PRESSURE_SQL, with_surface
from climgrid.sources.tables import pressure_landed


def regrid_surface_job(spark: SparkSession, folder: str, step: float = 2.5) -> DataFrame:
    """Every surface variable in boxes of ``step`` degrees, for comparison with coarser data sets."""
    return regrid(resolved_surface(spark, folder, spread=by_block(step)), SURFACE_VARIABLES, step)


# Boxes of 2.5 degrees joined with the cells of half a degree that overlap them; a cell may also stand a turn further east or west.
REGRID_SURFACE_SQL = with_surface(
    ", box AS (SELECT i * 2.5::DOUBLE - 90 AS s, j * 2.5::DOUBLE AS w FROM range(72) a(i), range(144) b(j)), "
    "cell AS (SELECT DISTINCT latitude, longitude, greatest(latitude - 0.25, -90) AS s, least(latitude + 0.25, 90) AS n, "
    "longitude - 0.25 + turn * 360 AS w FROM surface, range(-1, 2) t(turn)), "
    "shared AS (SELECT latitude, longitude, box.s, box.w, (sin(radians(least(n, box.s + 2.5))) - sin(radians(greatest(cell.s, box.s)))) "
    "* (least(cell.w + 0.5, box.w + 2.5) - greatest(cell.w, box.w)) AS area FROM cell JOIN box "
    "ON cell.s < box.s + 2.5 AND n > box.s AND cell.w < box.w + 2.5 AND cell.w + 0.5 > box.w), "
    "v AS (SELECT * FROM surface UNPIVOT INCLUDE NULLS (value FOR variable IN (u10, v10, d2m, t2m, msl, sst, sp, tp))) "
    "SELECT variable, date, s + 1.25 AS latitude, w + 1.25 AS longitude, "
    "sum(value * area) / sum(area) FILTER (WHERE value IS NOT NULL) AS value, "
    "coalesce(sum(area) FILTER (WHERE value IS NOT NULL), 0) / ((sin(radians(s + 2.5)) - sin(radians(s))) * 2.5) AS coverage "
    "FROM v JOIN shared USING (latitude, longitude) GROUP BY variable, date, s, w")


def tropopause_height_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pressure, height and temperature of the tropopause above every cell in every month.

    Rows are dealt out by cell and month, so resolving and comparing levels share one exchange.
    """
    by_cell = clustered("latitude", "longitude", "date")
    return tropopause(resolve_pressure(pressure_landed(spark, folder), ("t", "z"), spread=by_cell))


# The lowest level of 500 hPa or less that is no more than 2 K a km warmer than the next one and all within 2 km above.
TROPOPAUSE_HEIGHT_SQL = (
    f"WITH pressure AS ({RESOLVED_PRESSURE_SQL}), "
    "p AS (SELECT latitude, longitude, date, z / 9.80665 AS height, min(level) AS level, arg_min(t, level) AS t FROM pressure "
    "WHERE level <= 500 AND t IS NOT NULL AND z IS NOT NULL GROUP BY ALL), "
    "n AS (SELECT *, lead(height) OVER (PARTITION BY latitude, longitude, date ORDER BY height) AS above FROM p), "
    "stable AS (SELECT a.latitude, a.longitude, a.date, a.level, a.height, a.t FROM n a JOIN n b "
    "ON a.latitude = b.latitude AND a.longitude = b.longitude AND a.date = b.date AND b.height > a.height "
    "AND (b.height = a.above OR b.height - a.height <= 2000) GROUP BY ALL "
    "HAVING bool_and(a.t - b.t <= 0.002::DOUBLE * (b.height - a.height))), "
    "lowest AS (SELECT latitude, longitude, date, arg_min(level, height) AS level, min(height) AS height, "
    "arg_min(t, height) AS temperature FROM stable GROUP BY ALL) "
    "SELECT latitude, longitude, date, level, height, temperature "
    "FROM (SELECT DISTINCT latitude, longitude, date FROM pressure) LEFT JOIN lowest USING (latitude, longitude, date)")
