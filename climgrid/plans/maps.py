"""Jobs behind the map page: packed values, catalog lookups, bands, layers and grids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.operators import anomaly as A
from climgrid.operators import mapdata as M
from climgrid.operators import reshape as R
from climgrid.operators.catalog import attach_variable_info, packed_monthly_values, unpack_values
from climgrid.operators.resolve import year_bounds
from climgrid.plans.climate import FLAGSHIP, anomaly_map_job, resolved_surface
from climgrid.plans.sql import WRAPPED_LONGITUDE_SQL, with_surface
from climgrid.session import checkpoint_root
from climgrid.sources.tables import outline_vertices, packed_fields, variable_catalog

MAP_DATE = "1998-01-01"


def unpack_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return unpack_values(packed_fields(spark, folder), variable_catalog(spark, folder))


# Every packed row as a physical value, the fill value as NULL.
UNPACK_VALUES_SQL = (
    "SELECT p.latitude, p.longitude, CAST(p.time AS DATE) AS date, p.variable, "
    "CASE WHEN p.raw <> c.fill_value THEN CAST(p.raw AS DOUBLE) * c.scale_factor + c.add_offset END AS value "
    "FROM packed_fields p LEFT JOIN variable_catalog c ON p.variable = c.variable")


def attach_variable_info_job(spark: SparkSession, folder: str) -> DataFrame:
    return attach_variable_info(packed_fields(spark, folder), variable_catalog(spark, folder))


# Every packed row with its catalog unit, contour settings and packing.
ATTACH_VARIABLE_INFO_SQL = (
    "SELECT p.latitude, p.longitude, p.time, p.variable, p.raw, c.unit, c.contour_limit, "
    "c.contour_interval, c.scale_factor, c.add_offset, c.fill_value "
    "FROM packed_fields p LEFT JOIN variable_catalog c ON p.variable = c.variable")


def merge_variables_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.merge_variables(packed_fields(spark, folder), variable_catalog(spark, folder))


# One wide unpacked row per cell and month.
MERGE_VARIABLES_SQL = (
    "SELECT latitude, longitude, date, "
    + ", ".join(f"max(CASE WHEN variable = '{v}' THEN value END) AS {v}"
                for v in ("u10", "v10", "d2m", "t2m", "msl", "sst", "sp", "tp"))
    + " FROM (" + UNPACK_VALUES_SQL + ") WHERE variable IN "
    "('u10', 'v10', 'd2m', 't2m', 'msl', 'sst', 'sp', 'tp') GROUP BY 1, 2, 3")


def anomaly_map_packed_job(spark: SparkSession, folder: str, variable: str = "t2m", month: int = 1,
                           years=(1998, 2001), base_years=(1995, 1998)) -> DataFrame:
    """The flagship map from packed per-variable downloads, unpacked before averaging."""
    start, end = year_bounds(years, base_years)
    packed = packed_fields(spark, folder).where(
        (F.col("variable") == F.lit(variable)) & (F.month("time") == F.lit(int(month))))
    if start is not None:
        packed = packed.where((F.col("time") >= F.lit(start.isoformat()).cast("timestamp_ntz"))
                              & (F.col("time") < F.lit(end.isoformat()).cast("timestamp_ntz")))
    per_month = packed_monthly_values(packed, variable_catalog(spark, folder), variable)
    return A.anomaly_map(per_month, variable, month, years, base_years)


# The January t2m map from packed values, 1998-2000 minus 1995-1997.
ANOMALY_MAP_PACKED_SQL = (
    "WITH v AS (SELECT latitude, longitude, date, max(value) AS t2m FROM (" + UNPACK_VALUES_SQL + ") "
    "WHERE variable = 't2m' AND month(date) = 1 GROUP BY 1, 2, 3) "
    f"SELECT latitude, {WRAPPED_LONGITUDE_SQL} AS longitude, "
    "avg(CASE WHEN year(date) >= 1998 AND year(date) < 2001 THEN t2m END) "
    "- avg(CASE WHEN year(date) >= 1995 AND year(date) < 1998 THEN t2m END) AS anomaly FROM v "
    "WHERE year(date) >= 1995 AND year(date) < 2001 GROUP BY latitude, longitude")


def label_anomaly_job(spark: SparkSession, folder: str, variable: str = "t2m", month: int = 1,
                      years=(1998, 2001), base_years=(1995, 1998)) -> DataFrame:
    return M.label_anomaly(variable_catalog(spark, folder), variable, month, years, base_years)


# The map's unit and title.
LABEL_ANOMALY_SQL = (
    "SELECT 't2m' AS variable, (SELECT max(unit) FROM variable_catalog WHERE variable = 't2m') AS unit, "
    "'January t2m anomaly, 1998-2001 minus 1995-1998' AS title")


def contour_bands_job(spark: SparkSession, folder: str, **params) -> DataFrame:
    p = {**FLAGSHIP, **params}
    field = anomaly_map_job(spark, folder, **p)
    return M.contour_bands(field, variable_catalog(spark, folder), p["variable"])


def _bands_sql(value: str) -> str:
    lim = "(SELECT max(contour_limit) FROM variable_catalog WHERE variable = 't2m')"
    itv = "(SELECT max(contour_interval) FROM variable_catalog WHERE variable = 't2m')"
    return (f"CASE WHEN {value} IS NULL THEN NULL WHEN {value} < -{lim} THEN 0 "
            f"WHEN {value} >= {lim} THEN CAST(round(2 * {lim} / {itv}) AS INTEGER) + 1 "
            f"ELSE CAST(floor(({value} + {lim}) / {itv}) AS INTEGER) + 1 END")


def first_paths_job(spark: SparkSession, folder: str, n: int = M.COAST_PATHS) -> DataFrame:
    return M.first_paths(outline_vertices(spark, folder), n)


# Vertices of the 91 lowest-id coast paths and of every country path.
FIRST_PATHS_SQL = (
    "SELECT layer, path_id, seq, longitude, latitude FROM outline_vertices WHERE layer = 'country' "
    "OR (layer = 'coast' AND path_id IN (SELECT DISTINCT path_id FROM outline_vertices "
    "WHERE layer = 'coast' ORDER BY path_id LIMIT 91))")


def assemble_paths_job(spark: SparkSession, folder: str, n: int = M.COAST_PATHS) -> DataFrame:
    return M.assemble_paths(M.first_paths(outline_vertices(spark, folder), n))


# Per layer, path count and NaN-separated x and y lists in path and vertex order.
ASSEMBLE_PATHS_SQL = (
    "WITH p AS (SELECT layer, path_id, list(longitude ORDER BY seq) || [CAST('nan' AS DOUBLE)] AS x, "
    "list(latitude ORDER BY seq) || [CAST('nan' AS DOUBLE)] AS y FROM (" + FIRST_PATHS_SQL + ") "
    "GROUP BY layer, path_id) SELECT layer, count(*) AS n_paths, flatten(list(x ORDER BY path_id)) AS x, "
    "flatten(list(y ORDER BY path_id)) AS y FROM p GROUP BY layer")


def combine_layers_job(spark: SparkSession, folder: str, **params) -> DataFrame:
    field = anomaly_map_job(spark, folder, **{**FLAGSHIP, **params})
    return M.combine_layers(field, outline_vertices(spark, folder))


def anomaly_figure_layers_job(spark: SparkSession, folder: str, n: int = M.COAST_PATHS,
                              **params) -> DataFrame:
    p = {**FLAGSHIP, **params}
    field = M.contour_bands(anomaly_map_job(spark, folder, **p), variable_catalog(spark, folder),
                            p["variable"]).withColumnRenamed("anomaly", "value")
    outlines = M.first_paths(outline_vertices(spark, folder), n)
    return M.combine_layers(field, outlines, "value", extra=("band",))


def _resolved_month(spark: SparkSession, folder: str, variable: str, date: str) -> DataFrame:
    """One month of a variable, resolved once and kept in the shared folder for the field and its axes."""
    d = dt.date.fromisoformat(date)
    checkpoint_root(spark)
    return resolved_surface(spark, folder, [variable], d, _next_month(d)).checkpoint()


def grid_to_rows_job(spark: SparkSession, folder: str, variable: str = "t2m", date: str = MAP_DATE) -> DataFrame:
    return R.grid_to_rows(_resolved_month(spark, folder, variable, date), variable, date)


def orient_grid_job(spark: SparkSession, folder: str, variable: str = "t2m", date: str = MAP_DATE) -> DataFrame:
    return R.orient_grid(_resolved_month(spark, folder, variable, date), variable, date)


def flatten_grid_job(spark: SparkSession, folder: str, variable: str = "t2m", date: str = MAP_DATE) -> DataFrame:
    """Explode the month's matrix (from ``grid_to_rows``) back into one row per cell."""
    month = _resolved_month(spark, folder, variable, date)
    return R.flatten_grid(R.grid_to_rows(month, variable, date), R.longitude_axis(month, date).scalar())


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


# t2m of January 1998 with each cell's row (south first) and column (west first).
ORIENT_GRID_SQL = with_surface(
    f"SELECT latitude, {WRAPPED_LONGITUDE_SQL} AS longitude, t2m AS value, "
    "CAST(dense_rank() OVER (ORDER BY latitude) - 1 AS INTEGER) AS row_index, "
    f"CAST(dense_rank() OVER (ORDER BY {WRAPPED_LONGITUDE_SQL}) - 1 AS INTEGER) AS col_index "
    "FROM surface WHERE date = DATE '1998-01-01'")

_AXIS_SQL = ("(SELECT list(DISTINCT " + WRAPPED_LONGITUDE_SQL + " ORDER BY " + WRAPPED_LONGITUDE_SQL
             + ") FROM surface WHERE date = DATE '1998-01-01')")
_GRID_BODY_SQL = (
    "SELECT CAST(dense_rank() OVER (ORDER BY latitude) - 1 AS INTEGER) AS row_index, latitude, "
    "list_transform(" + _AXIS_SQL + ", lambda x: (list_filter(cells, lambda c: c.lon = x))[1].value) AS values "
    "FROM (SELECT latitude, list({'lon': " + WRAPPED_LONGITUDE_SQL + ", 'value': t2m}) AS cells "
    " FROM surface WHERE date = DATE '1998-01-01' GROUP BY latitude)")

# The same month as a matrix: per latitude, values along the full longitude axis.
GRID_TO_ROWS_SQL = with_surface(_GRID_BODY_SQL)

# The matrix exploded back: one row per latitude and axis longitude.
FLATTEN_GRID_SQL = with_surface(
    "SELECT latitude, axis[i] AS longitude, values[i] AS value FROM ("
    " SELECT latitude, values, " + _AXIS_SQL + " AS axis, unnest(range(1, len(values) + 1)) AS i "
    " FROM (" + _GRID_BODY_SQL + "))")


def _map_body() -> str:
    return ("SELECT latitude, " + WRAPPED_LONGITUDE_SQL + " AS longitude, "
            "avg(CASE WHEN year(date) >= 1998 AND year(date) < 2001 THEN t2m END) "
            "- avg(CASE WHEN year(date) >= 1995 AND year(date) < 1998 THEN t2m END) AS anomaly "
            "FROM surface WHERE month(date) = 1 AND year(date) >= 1995 AND year(date) < 2001 "
            "GROUP BY latitude, longitude")


# The flagship map with each anomaly's display band.
CONTOUR_BANDS_SQL = with_surface(
    f"SELECT latitude, longitude, anomaly, {_bands_sql('anomaly')} AS band FROM ({_map_body()})")

# The flagship map stacked on every outline vertex.
COMBINE_LAYERS_SQL = with_surface(
    "SELECT 'field' AS layer, CAST(NULL AS BIGINT) AS path_id, CAST(NULL AS BIGINT) AS seq, latitude, "
    f"longitude, anomaly FROM ({_map_body()}) UNION ALL SELECT layer, path_id, seq, latitude, longitude, "
    "CAST(NULL AS DOUBLE) FROM outline_vertices")

# The banded flagship map stacked on the first coast paths and every country path.
ANOMALY_FIGURE_LAYERS_SQL = with_surface(
    "SELECT 'field' AS layer, CAST(NULL AS BIGINT) AS path_id, CAST(NULL AS BIGINT) AS seq, latitude, "
    f"longitude, anomaly AS value, {_bands_sql('anomaly')} AS band FROM ({_map_body()}) UNION ALL "
    "SELECT layer, path_id, seq, latitude, longitude, CAST(NULL AS DOUBLE), CAST(NULL AS INTEGER) "
    "FROM (" + FIRST_PATHS_SQL + ")")
