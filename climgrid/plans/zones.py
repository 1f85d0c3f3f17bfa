"""Jobs that name the climate zone of every cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climgrid.functions.grid import wrap_longitude
from climgrid.operators.resolve import year_bounds
from climgrid.operators.zones import climate_zones
from climgrid.plans.climate import resolved_surface
from climgrid.plans.sql import WRAPPED_LONGITUDE_SQL, with_surface


def climate_zones_job(spark: SparkSession, folder: str, years=(1980, 2000), later_years=(2000, 2020)) -> DataFrame:
    """Köppen-Geiger zone of every cell in two spans of years, and whether it changed."""
    resolved = resolved_surface(spark, folder, ["t2m", "tp"], *year_bounds(years, later_years))
    return climate_zones(resolved, years, later_years).withColumn("longitude", wrap_longitude("longitude"))


# One row per cell, span and calendar month; then the year's figures, and the zone from them.
CLIMATE_ZONES_SQL = with_surface(
    ", a AS (SELECT latitude, longitude, later, month(date) AS m, avg(t2m) - 273.15 AS t, avg(tp) * 1000 AS daily FROM surface "
    "JOIN (VALUES (false, 1980, 2000), (true, 2000, 2020)) s(later, y0, y1) ON year(date) >= y0 AND year(date) < y1 GROUP BY ALL), "
    "b AS (SELECT *, daily * CASE WHEN m = 2 THEN 28.25 WHEN m IN (4, 6, 9, 11) THEN 30 ELSE 31 END AS p, m BETWEEN 4 AND 9 AS north, "
    "avg(t) FILTER (WHERE m BETWEEN 4 AND 9) OVER c >= avg(t) FILTER (WHERE m NOT BETWEEN 4 AND 9) OVER c AS warm_north "
    "FROM a WINDOW c AS (PARTITION BY latitude, longitude, later)), "
    "y AS (SELECT latitude, longitude, later, count(t) + count(p) AS n, min(t) AS cold, max(t) AS hot, avg(t) AS mean, "
    "count(*) FILTER (WHERE t >= 10) AS mild, sum(p) AS rain, min(p) AS driest, "
    "sum(p) FILTER (WHERE north = warm_north) AS ss, sum(p) FILTER (WHERE north <> warm_north) AS ws, "
    "min(p) FILTER (WHERE north = warm_north) AS sd, min(p) FILTER (WHERE north <> warm_north) AS wd, "
    "max(p) FILTER (WHERE north = warm_north) AS sw, max(p) FILTER (WHERE north <> warm_north) AS ww FROM b GROUP BY ALL), "
    "d AS (SELECT *, 20 * mean + CASE WHEN ss >= 0.7 * rain THEN 280 WHEN ws >= 0.7 * rain THEN 0 ELSE 140 END AS need FROM y WHERE n = 24), "
    "z AS (SELECT latitude, longitude, later, CASE WHEN hot < 0 THEN 'EF' WHEN hot < 10 THEN 'ET' "
    "WHEN rain < need THEN CASE WHEN rain < need / 2 THEN 'BW' ELSE 'BS' END || CASE WHEN mean >= 18 THEN 'h' ELSE 'k' END "
    "WHEN cold >= 18 THEN CASE WHEN driest >= 60 THEN 'Af' WHEN driest >= 100 - rain / 25 THEN 'Am' ELSE 'Aw' END "
    "ELSE CASE WHEN cold > 0 THEN 'C' ELSE 'D' END "
    "|| CASE WHEN sd < 40 AND sd < ww / 3 AND ws > ss THEN 's' WHEN wd < sw / 10 AND ws <= ss THEN 'w' ELSE 'f' END "
    "|| CASE WHEN hot >= 22 THEN 'a' WHEN mild >= 4 THEN 'b' WHEN cold < -38 THEN 'd' ELSE 'c' END END AS zone FROM d) "
    f"SELECT latitude, {WRAPPED_LONGITUDE_SQL} AS longitude, b.zone, l.zone AS later_zone, b.zone <> l.zone AS changed "
    "FROM (SELECT DISTINCT latitude, longitude FROM surface WHERE year(date) BETWEEN 1980 AND 2019) "
    "LEFT JOIN (SELECT * FROM z WHERE NOT later) b USING (latitude, longitude) LEFT JOIN (SELECT * FROM z WHERE later) l USING (latitude, longitude)")
