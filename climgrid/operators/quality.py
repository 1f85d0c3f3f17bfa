"""Data-quality reports: grid completeness, landing audit, row validation, quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.functions.grid import FILL_MAGNITUDE, SURFACE_VARIABLES, date_of


def grid_completeness(resolved: DataFrame, variable: str = "t2m", cells: DataFrame | None = None) -> DataFrame:
    """Per month from the first to the last present, cells held against all cells.

    Per-month counts are one aggregate; the month list comes from that small
    aggregate, and the number of expected cells is a scalar subquery over
    ``cells`` (distinct latitude/longitude pairs; by default those of the
    resolved table - pass the landed table's two key columns to avoid a second
    resolution).
    """
    per_month = resolved.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(F.col(variable).isNull()).alias("n_null"))
    cells = resolved if cells is None else cells
    n_expected = cells.select("latitude", "longitude").distinct().agg(F.count(F.lit(1))).scalar()
    span = per_month.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    months = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("date"))
    joined = months.join(per_month, "date", "left")
    n_cells = F.coalesce(F.col("n_cells"), F.lit(0)).cast("long")
    return joined.select("date", n_cells.alias("n_cells"), n_expected.cast("long").alias("n_expected"),
                         (n_expected - n_cells).cast("long").alias("n_missing"),
                         F.coalesce(F.col("n_null"), F.lit(0)).cast("long").alias(f"n_{variable}_null"))


def landing_audit(landed: DataFrame) -> DataFrame:
    """Per landed object: months covered, rows, repeated rows and overridden cell-months.

    A cell-month of an object is overridden when another object holds the same
    cell and month with a later ``landed_at`` (ties: larger ``source_file``).
    Rows are reduced per (object, cell, time) and per (object, cell, month)
    before the objects of a cell-month are compared, so each has one entry
    there whatever the number of repeats. One exchange on the cell serves all
    three steps; a second one gathers the totals per object.
    """
    per_time = (landed.select("source_file", "latitude", "longitude", "time", "landed_at")
                .repartition("latitude", "longitude").groupBy("source_file", "latitude", "longitude", "time")
                .agg(F.count(F.lit(1)).alias("n"), F.max("landed_at").alias("landed_at")))
    per_month = (per_time.groupBy("source_file", "latitude", "longitude", date_of("time").alias("date"))
                 .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
                      F.max("landed_at").alias("landed_at")))
    me = F.struct("landed_at", "source_file")
    cell_months = per_month.groupBy("latitude", "longitude", "date").agg(
        F.max(me).alias("newest"),
        F.collect_list(F.struct("landed_at", "source_file", "n_rows", "n_distinct")).alias("objects"))
    flagged = (cell_months.select("date", "newest", F.inline("objects"))
               .withColumn("superseded", (me < F.col("newest")).cast("long")))
    return (flagged.groupBy("source_file")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.max("landed_at").alias("landed_at"), F.sum("n_rows").alias("n_rows"),
                 (F.sum("n_rows") - F.sum("n_distinct")).alias("n_repeated"),
                 F.sum("superseded").alias("n_superseded")))


def violations(landed: DataFrame, variables: Sequence[str] = SURFACE_VARIABLES) -> F.Column:
    """Sorted labels of the schema rules a landed surface row breaks (empty when none)."""
    lat, lon, t = F.col("latitude"), F.col("longitude"), F.col("time")
    month_start = F.trunc(F.to_date(t), "month").cast("timestamp_ntz")
    checks = [
        F.when(lat.isNull() | F.isnan(lat) | (lat < -90) | (lat > 90), F.lit("latitude")),
        F.when(lon.isNull() | F.isnan(lon) | (lon < 0) | (lon >= 360), F.lit("longitude")),
        F.when(t.isNull() | (t != month_start), F.lit("time")),
    ] + [F.when(~F.isnan(F.col(v)) & (F.abs(F.col(v)) >= F.lit(FILL_MAGNITUDE)), F.lit(f"fill:{v}"))
         for v in variables]
    return F.array_sort(F.array_compact(F.array(*checks)))


def validate_surface_rows(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed surface rows into (quarantined rows with reasons, rows that pass)."""
    tagged = landed.withColumn("reasons", violations(landed))
    bad = tagged.where(F.size("reasons") > 0).select(
        "latitude", "longitude", "time", "source_file", "landed_at", "reasons")
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    return bad, good


def anomaly_quantiles(series: DataFrame, column: str, probabilities: Sequence[float],
                      relative_error: float = 0.001, by: str = "latitude") -> DataFrame:
    """Per group, the exact value count and approximate quantiles within a rank error.

    ``percentile_approx`` keeps a mergeable sketch per group, so a large group
    is summarised map-side and never gathered into one task.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    rows = series.where(F.col(column).isNotNull())
    q = F.percentile_approx(column, list(probabilities), accuracy)
    names = [f"q{int(round(p * 100)):02d}" for p in probabilities]
    out = rows.groupBy(by).agg(F.count(column).alias("n_values"), q.alias("q"))
    return out.select(by, "n_values", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
