"""A landing area divided by year and month, and tables kept current from it.

Arriving rows are first filed under the year and month they describe and the
batch that brought them. A batch then rebuilds the months it touched from
their folders alone, however much else has landed. A replayed batch replaces its
own folders and rebuilds the same months, so a stop at any point loses and
repeats nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.operators.resolve import resolve_surface_months
from climgrid.sources.lake import with_year_month, write_months, write_partitioned
from climgrid.streaming.refresh import SURFACE_LANDED_SCHEMA, run_available


def file_by_month(batch: DataFrame, batch_id: int, landing: str) -> list[tuple[int, int]]:
    """Store a batch's rows in the landing area, and return the (year, month) pairs it touches.

    Rows without a time belong to no month and are not kept.
    """
    rows = with_year_month(batch.where(F.col("time").isNotNull()), "time").withColumn("batch", F.lit(batch_id))
    write_partitioned(rows, landing, ["year", "month", "batch"])
    return sorted(tuple(r) for r in rows.select("year", "month").distinct().collect())


def rebuild_from(spark: SparkSession, landing: str, schema: str, months: list[tuple[int, int]], target: str,
                 resolve: Callable[[DataFrame], DataFrame], gathered: bool = False) -> None:
    """Replace the given months of a stored table by what the landing area now holds of them; no other folder is opened.

    With ``gathered``, ``resolve`` leaves each month in few tasks, which write it where it is.
    """
    if months:
        landed = spark.read.schema(schema).option("basePath", landing).parquet(*(f"{landing}/year={year}/month={month}" for year, month in months))
        write_months(resolve(landed), target, gathered=gathered)


def refresh_surface_from_lake(spark: SparkSession, arrivals: str, landing: str, target: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> None:
    """File every newly arrived surface row by month, bring the surface table up to date, then stop."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        months = file_by_month(batch, batch_id, landing)
        rebuild_from(batch.sparkSession, landing, SURFACE_LANDED_SCHEMA, months, target, resolve_surface_months, gathered=True)

    run_available(spark, arrivals, SURFACE_LANDED_SCHEMA, checkpoint, handle, max_files_per_trigger)
