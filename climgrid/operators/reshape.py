"""Reshaping: long and wide forms, per-latitude matrices and their inverse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climgrid.functions.grid import SURFACE_VARIABLES, wrap_longitude
from climgrid.operators.catalog import unpack_values


def to_long(wide: DataFrame, variables: Sequence[str], keys=("latitude", "longitude", "date")) -> DataFrame:
    """One row per key and variable (``variable``, ``value``); NULL values are kept."""
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
                      for v in variables])
    return wide.select(*keys, F.inline(pairs))


def list_variables(resolved: DataFrame, columns: Sequence[str], dimensions: Sequence[str],
                   exclude: Sequence[str] = ()) -> DataFrame:
    """Every non-dimension column with the number of rows holding a value and holding none.

    One aggregate computes all counts; ``stack`` turns them into one row per variable.
    """
    variables = [c for c in columns if c not in set(dimensions) | set(exclude)]
    counts = resolved.agg(F.count(F.lit(1)).alias("n"),
                          *[F.count(v).alias(f"c_{v}") for v in variables])
    args = ", ".join(f"'{v}', c_{v}, n - c_{v}" for v in variables)
    return counts.selectExpr(f"stack({len(variables)}, {args}) AS (variable, n_values, n_missing)")


def merge_variables(packed: DataFrame, catalog: DataFrame,
                    variables: Sequence[str] = SURFACE_VARIABLES) -> DataFrame:
    """Per-variable packed rows combined into one wide, unpacked row per cell and month.

    A single conditional aggregate (one shuffle) instead of a pivot (two).
    Identical repeated rows collapse under ``max``.
    """
    values = unpack_values(packed.where(F.col("variable").isin(list(variables))), catalog)
    return (values.groupBy("latitude", "longitude", "date")
            .agg(*[F.max(F.when(F.col("variable") == F.lit(v), F.col("value"))).alias(v)
                   for v in variables]))


def _month_field(resolved: DataFrame, variable: str, date) -> DataFrame:
    return (resolved.where(F.col("date") == F.lit(date).cast("date"))
            .select("latitude", wrap_longitude("longitude").alias("longitude"), F.col(variable).cast("double").alias("value")))


def _axis(field: DataFrame, coordinate: str, position: str) -> DataFrame:
    """A grid axis: its distinct coordinates, numbered from 0 in ascending order."""
    place = F.row_number().over(Window.orderBy(coordinate)) - 1
    return field.select(coordinate).distinct().withColumn(position, place.cast("int"))


def orient_grid(resolved: DataFrame, variable: str, date) -> DataFrame:
    """One month of a field with each cell's row (south first) and column (west first).

    The month is read for the field and for both axes: pass a stored or checkpointed table.
    """
    field = _month_field(resolved, variable, date)
    return (field.join(_axis(field, "latitude", "row_index"), "latitude")
            .join(_axis(field, "longitude", "col_index"), "longitude")
            .select("latitude", "longitude", "value", "row_index", "col_index"))


def grid_to_rows(resolved: DataFrame, variable: str, date) -> DataFrame:
    """One month of a variable as a matrix: per latitude, the values west to east.

    Every place on the grid gets a NULL entry beside those of the cells, so a
    missing cell or a NULL value becomes a NULL element and every array has the
    axis length. As for ``orient_grid``, pass a stored or checkpointed table.
    """
    field = _month_field(resolved, variable, date)
    width = _axis(field, "longitude", "col_index").agg(F.count(F.lit(1)).cast("int")).scalar()
    places = _axis(field, "latitude", "row_index").select(
        "latitude", "row_index", F.explode(F.sequence(F.lit(0), width - 1)).alias("col_index"),
        F.lit(None).cast("double").alias("value"))
    cells = orient_grid(resolved, variable, date).select("latitude", "row_index", "col_index", "value")
    return (cells.union(places).repartition("latitude")
            .groupBy("row_index", "latitude", "col_index").agg(F.max("value").alias("value"))
            .groupBy("row_index", "latitude")
            .agg(F.array_sort(F.collect_list(F.struct("col_index", "value"))).alias("cells"))
            .select("row_index", "latitude", F.col("cells.value").alias("values")))


def longitude_axis(resolved: DataFrame, date) -> DataFrame:
    """The month's distinct wrapped longitudes, ascending, as one array row ``axis``."""
    rows = resolved.where(F.col("date") == F.lit(date).cast("date"))
    return rows.agg(F.sort_array(F.collect_set(wrap_longitude("longitude"))).alias("axis"))


def flatten_grid(rows: DataFrame, axis) -> DataFrame:
    """Per-latitude value arrays back to one row per (latitude, longitude); NULLs kept.

    ``axis`` is a Column holding the longitude array (for example a scalar
    subquery of ``longitude_axis``).
    """
    exploded = rows.select("latitude", F.posexplode("values").alias("pos", "value"))
    return exploded.select("latitude", F.element_at(axis, F.col("pos") + 1).alias("longitude"), "value")
