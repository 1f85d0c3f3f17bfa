"""Data-quality jobs over the landed surface rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.functions.grid import SURFACE_VARIABLES, date_of, usable_or_null
from climgrid.operators import quality as Q
from climgrid.operators.resolve import check_keys, resolve_surface
from climgrid.session import scratch_path
from climgrid.sources.lake import write_months
from climgrid.sources.tables import surface_landed


def landing_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.landing_audit(surface_landed(spark, folder))


# Per landed object: months, rows, repeats and cell-months that later objects override.
LANDING_AUDIT_SQL = (
    "WITH t AS (SELECT source_file, latitude, longitude, time, count(*) AS n, max(landed_at) AS la "
    "  FROM surface_landed GROUP BY 1, 2, 3, 4), "
    "m AS (SELECT source_file, latitude, longitude, CAST(date_trunc('month', time) AS DATE) AS date, "
    "  sum(n) AS n_rows, count(*) AS n_distinct, max(la) AS la FROM t GROUP BY 1, 2, 3, 4), "
    "f AS (SELECT *, CASE WHEN (la, source_file) < max((la, source_file)) OVER "
    "  (PARTITION BY latitude, longitude, date) THEN 1 ELSE 0 END AS sup FROM m) "
    "SELECT source_file, min(date) AS first_date, max(date) AS last_date, max(la) AS landed_at, "
    "CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(n_rows) - sum(n_distinct) AS BIGINT) AS n_repeated, "
    "CAST(sum(sup) AS BIGINT) AS n_superseded FROM f GROUP BY source_file")


def validate_surface_rows_job(spark: SparkSession, folder: str, quarantine: str | None = None,
                              target: str | None = None) -> DataFrame:
    """Quarantine rows that break the schema's rules, load the rest, return the quarantine."""
    bad, good = Q.validate_surface_rows(surface_landed(spark, folder))
    quarantine = quarantine or scratch_path(spark, "surface_quarantine")
    target = target or scratch_path(spark, "surface_valid")
    bad.write.mode("overwrite").parquet(quarantine)
    write_months(resolve_surface(good), target)
    return spark.read.parquet(quarantine)


def _violation_sql() -> str:
    checks = [
        "CASE WHEN latitude IS NULL OR isnan(latitude) OR latitude < -90 OR latitude > 90 THEN 'latitude' END",
        "CASE WHEN longitude IS NULL OR isnan(longitude) OR longitude < 0 OR longitude >= 360 "
        "THEN 'longitude' END",
        "CASE WHEN time IS NULL OR time <> CAST(date_trunc('month', time) AS TIMESTAMP) THEN 'time' END",
    ] + [f"CASE WHEN NOT isnan({v}) AND abs({v}) >= 1e30 THEN 'fill:{v}' END" for v in SURFACE_VARIABLES]
    return "list_sort(list_filter([" + ", ".join(checks) + "], lambda x: x IS NOT NULL))"


# Landed rows breaking a schema rule, with the sorted rule labels.
VALIDATE_SURFACE_ROWS_SQL = (
    f"SELECT latitude, longitude, time, source_file, landed_at, reasons FROM (SELECT *, {_violation_sql()} "
    "AS reasons FROM surface_landed) WHERE len(reasons) > 0")


def conform_schema(landed: DataFrame, variables=SURFACE_VARIABLES) -> DataFrame:
    """Fixed surface schema, bound by name: date from time, NaN and fill values as NULL.

    A NULL latitude, longitude or time stops the job with an error.
    """
    rows = check_keys(landed, ("latitude", "longitude", "time"))
    return rows.select(F.col("latitude").cast("double").alias("latitude"),
                       F.col("longitude").cast("double").alias("longitude"),
                       F.to_date("time").alias("date"),
                       *[usable_or_null(F.col(v).cast("double")).alias(v) for v in variables])


def conform_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_schema(surface_landed(spark, folder))


# Every landed row in the fixed schema, NaN and fill values as NULL.
CONFORM_SCHEMA_SQL = (
    "SELECT latitude, longitude, CAST(time AS DATE) AS date, "
    + ", ".join(f"CASE WHEN lower(CAST({v} AS VARCHAR)) NOT LIKE '%nan%' AND abs({v}) < 1e30 THEN {v} END AS {v}"
                for v in SURFACE_VARIABLES)
    + " FROM surface_landed")


def month_manifest(landed: DataFrame, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Each month from ``first`` to ``last`` with its object path and the objects holding it."""
    spark = landed.sparkSession
    f = dt.date(first.year, first.month, 1)
    e = dt.date(last.year, last.month, 1)
    months = spark.range(1).select(F.explode(F.sequence(F.lit(f), F.lit(e), F.expr("INTERVAL 1 MONTH")))
                                   .alias("date")) if f <= e else spark.range(0).select(
        F.lit(f).alias("date"))
    counts = (landed.where((F.col("time") >= F.lit(f.isoformat()).cast("timestamp_ntz"))
                           & (F.col("time") < F.add_months(F.lit(e), 1).cast("timestamp_ntz")))
              .groupBy(date_of("time").alias("date"))
              .agg(F.count_distinct("source_file").alias("n_objects")))
    path = F.concat(F.lit(f"{root}/"), F.date_format("date", "yyyy-MM"), F.lit(".nc"))
    return (months.join(counts, "date", "left")
            .select("date", path.alias("path"), F.coalesce("n_objects", F.lit(0)).cast("long").alias("n_objects")))


def month_manifest_job(spark: SparkSession, folder: str, root: str = "landing/monthly/single-levels",
                       first: str = "1979-01-01", last: str = "2019-12-01") -> DataFrame:
    return month_manifest(surface_landed(spark, folder), root, dt.date.fromisoformat(first),
                          dt.date.fromisoformat(last))


# Each month of 1979-2019 with its object path and number of landed objects.
MONTH_MANIFEST_SQL = (
    "SELECT CAST(m AS DATE) AS date, 'landing/monthly/single-levels/' || strftime(m, '%Y-%m') || '.nc' AS path, "
    "coalesce(c.n, 0) AS n_objects FROM unnest(generate_series(DATE '1979-01-01', DATE '2019-12-01', "
    "INTERVAL 1 MONTH)) AS g(m) LEFT JOIN (SELECT CAST(date_trunc('month', time) AS DATE) AS d, "
    "count(DISTINCT source_file) AS n FROM surface_landed GROUP BY 1) c ON CAST(m AS DATE) = c.d")
