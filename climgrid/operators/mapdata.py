"""Data behind an anomaly figure: bands, titles, outline paths and stacked layers."""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.functions.grid import contour_band

# Number of coast paths drawn under a map, in stored order.
COAST_PATHS = 91


def catalog_value(catalog: DataFrame, variable: str, column: str) -> F.Column:
    """A scalar subquery: ``column`` of ``variable``'s catalog row (NULL when absent)."""
    return catalog.where(F.col("variable") == F.lit(variable)).agg(F.max(column)).scalar()


def contour_bands(anomalies: DataFrame, catalog: DataFrame, variable: str,
                  value_col: str = "anomaly") -> DataFrame:
    """Add ``band``: the display band of each value from ``variable``'s contour limit and interval."""
    limit = catalog_value(catalog, variable, "contour_limit")
    interval = catalog_value(catalog, variable, "contour_interval")
    return anomalies.withColumn("band", contour_band(F.col(value_col), limit, interval))


def label_anomaly(catalog: DataFrame, variable: str, month: int, years, base_years) -> DataFrame:
    """One row: the variable, its unit and the map title.

    The aggregate without grouping always yields one row, with a NULL unit when
    the catalog lacks the variable.
    """
    title = (f"{calendar.month_name[int(month)]} {variable} anomaly, "
             f"{years[0]}-{years[1]} minus {base_years[0]}-{base_years[1]}")
    unit = catalog.where(F.col("variable") == F.lit(variable)).agg(F.max("unit").alias("unit"))
    return unit.select(F.lit(variable).alias("variable"), "unit", F.lit(title).alias("title"))


def first_paths(vertices: DataFrame, n: int = COAST_PATHS) -> DataFrame:
    """Every vertex of the ``n`` coast paths with the smallest ids and of every country path.

    The cut-off id is a scalar subquery over the distinct coast ids (a top-n
    of ids, never of vertices), so the vertices pass through a plain filter:
    no join and no shuffle of vertex rows.
    """
    coast = F.col("layer") == F.lit("coast")
    ids = vertices.where(coast).select("path_id").distinct().orderBy("path_id").limit(int(n))
    cutoff = ids.agg(F.max("path_id")).scalar()
    keep = (F.col("layer") == F.lit("country")) | (coast & (F.col("path_id") <= cutoff))
    return vertices.where(keep).select("layer", "path_id", "seq", "longitude", "latitude")


def assemble_paths(vertices: DataFrame) -> DataFrame:
    """Per layer, x and y lists of all paths in id order, each path followed by a NaN.

    Vertices are first folded per path (sorted by ``seq``), then the short
    per-path arrays are folded per layer in id order. The outline set is a
    fixed map asset, so the per-layer arrays have a bounded size.
    """
    nan = F.lit(float("nan"))
    per_path = (vertices.groupBy("layer", "path_id")
                .agg(F.array_sort(F.collect_list(F.struct("seq", "longitude", "latitude"))).alias("v"))
                .select("layer", "path_id",
                        F.concat(F.col("v.longitude"), F.array(nan)).alias("x"),
                        F.concat(F.col("v.latitude"), F.array(nan)).alias("y")))
    per_layer = (per_path.groupBy("layer")
                 .agg(F.count(F.lit(1)).alias("n_paths"),
                      F.array_sort(F.collect_list(F.struct("path_id", "x", "y"))).alias("p")))
    return per_layer.select("layer", "n_paths", F.flatten(F.col("p.x")).alias("x"),
                            F.flatten(F.col("p.y")).alias("y"))


def combine_layers(field: DataFrame, vertices: DataFrame, value_col: str = "anomaly",
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Stack a field (layer 'field') on top of outline vertices, nothing dropped or merged."""
    null_long = F.lit(None).cast("long")
    f = field.select(F.lit("field").alias("layer"), null_long.alias("path_id"), null_long.alias("seq"),
                     "latitude", "longitude", F.col(value_col), *extra)
    v = vertices.select("layer", "path_id", "seq", "latitude", "longitude",
                        F.lit(None).cast("double").alias(value_col),
                        *[F.lit(None).cast("int").alias(c) for c in extra])
    return f.unionByName(v)
