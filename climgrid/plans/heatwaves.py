"""Jobs over spells of unusually warm ocean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climgrid.operators.heatwaves import heatwaves
from climgrid.plans.climate import resolved_surface
from climgrid.plans.sql import with_surface
from climgrid.sources.lake import StoredTables
from climgrid.sources.tables import surface_landed


def marine_heatwaves_job(spark: SparkSession, folder: str, share: float = 0.9, base_years=(1981, 2011)) -> DataFrame:
    """Every marine heatwave of the record, above the 90th percentile of 1981 to 2010."""
    cells = resolved_surface(spark, folder, []) if isinstance(folder, StoredTables) else surface_landed(spark, folder)
    return heatwaves(resolved_surface(spark, folder, ["sst"]), cells, "sst", share, base_years)


# Every warm cell-month takes the smallest number among those it touches, until no number changes.
MARINE_HEATWAVES_SQL = with_surface(
    ", base AS (SELECT latitude, longitude, month(date) AS m, sst, cume_dist() OVER (PARTITION BY latitude, longitude, month(date) "
    "ORDER BY sst) AS part FROM surface WHERE sst IS NOT NULL AND year(date) >= 1981 AND year(date) < 2011), "
    "bar AS (SELECT latitude, longitude, m, min(sst) AS bar FROM base WHERE part >= 0.9 GROUP BY ALL), "
    "la AS (SELECT latitude, row_number() OVER (ORDER BY latitude) AS r FROM (SELECT DISTINCT latitude FROM surface)), "
    "lo AS (SELECT longitude, row_number() OVER (ORDER BY longitude) AS c, count(*) OVER () AS around "
    "FROM (SELECT DISTINCT longitude FROM surface)), "
    "warm AS MATERIALIZED (SELECT s.*, sst - bar AS excess, r, c, around, year(date) * 12 + month(date) AS t, "
    "row_number() OVER (ORDER BY date, latitude, longitude) AS id FROM surface s JOIN la USING (latitude) JOIN lo USING (longitude) "
    "JOIN bar ON bar.latitude = s.latitude AND bar.longitude = s.longitude AND m = month(date) WHERE sst > bar), "
    "one_way AS (SELECT a.id AS a, b.id AS b FROM warm a JOIN warm b ON b.r = a.r AND b.c = a.c AND b.t = a.t + 1 "
    "UNION ALL SELECT a.id, b.id FROM warm a JOIN warm b ON b.t = a.t AND b.c = a.c AND b.r = a.r + 1 "
    "UNION ALL SELECT a.id, b.id FROM warm a JOIN warm b ON b.t = a.t AND b.r = a.r AND b.c = a.c % a.around + 1), "
    "touch AS MATERIALIZED (SELECT a, b FROM one_way UNION SELECT b, a FROM one_way), "
    "label AS (WITH RECURSIVE named(id, event) USING KEY (id) AS (SELECT id, id FROM warm UNION "
    "SELECT touch.b, min(named.event) FROM named JOIN touch ON touch.a = named.id JOIN recurring.named own ON own.id = touch.b "
    "WHERE named.event < own.event GROUP BY touch.b) SELECT * FROM named), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY event ORDER BY excess DESC, date, latitude DESC, longitude) AS place "
    "FROM warm JOIN label USING (id)) "
    "SELECT max(date) FILTER (WHERE place = 1) AS peak_date, max(latitude) FILTER (WHERE place = 1) AS peak_latitude, "
    "max(longitude) FILTER (WHERE place = 1) AS peak_longitude, max(excess) AS peak_excess, min(date) AS first_date, "
    "max(date) AS last_date, count(DISTINCT (r, c)) AS n_cells, count(*) AS n_cell_months FROM ranked GROUP BY event")
