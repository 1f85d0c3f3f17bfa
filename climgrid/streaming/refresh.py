"""Keep the monthly tables current as landed objects arrive.

A file stream over the landing folder feeds ``foreachBatch``. A batch only says
which months it touches: these are resolved again from everything in the
landing folder and replace their folders of the published table. Nothing else
is kept between batches, so a stop at any point loses nothing. The batch is
replayed and writes the same months again, whatever state they were left in,
and the result is that of loading everything at once.

The streaming checkpoint records which files were processed; a restart
resumes after the last committed batch and a run with no new files changes
nothing. ``trigger(availableNow=True)`` processes all available input and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from climgrid.functions.grid import date_of
from climgrid.operators.resolve import in_ranges, month_span, resolve_pressure, resolve_surface_months, zonal_means
from climgrid.sources.lake import write_months

SURFACE_LANDED_SCHEMA = (
    "latitude double, longitude double, time timestamp_ntz, u10 double, v10 double, d2m double, "
    "t2m double, msl double, sst double, sp double, tp double, source_file string, landed_at timestamp_ntz")
PRESSURE_LANDED_SCHEMA = (
    "level double, latitude double, longitude double, time timestamp_ntz, u double, v double, t double, "
    "z double, o3 double, source_file string, landed_at timestamp_ntz")


def rebuild_months(batch: DataFrame, landing: DataFrame, target_path: str,
                   resolve: Callable[[DataFrame], DataFrame], gathered: bool = False) -> int:
    """Resolve the months that a batch touches from all landed rows and replace them in the target.

    The months become ``time`` ranges that are pushed into the scan of the
    landing folder. With ``gathered``, ``resolve`` leaves each month in few tasks,
    which write it where it is. Returns the number of months rewritten.
    """
    touched = batch.where("time is not null").select(date_of("time").alias("date")).distinct().collect()
    if touched:
        write_months(resolve(landing.where(in_ranges([month_span(r["date"]) for r in touched]))), target_path, gathered=gathered)
    return len(touched)


def run_available(spark: SparkSession, arrivals: str, schema: str, checkpoint: str, handle: Callable[[DataFrame, int], None],
                  max_files_per_trigger: int | None = None) -> None:
    """Hand all files that have arrived since the last run to ``handle(batch, batch_id)``, batch by batch, then stop."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    query = (reader.parquet(arrivals).writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _run(spark: SparkSession, landing: str, schema: str, target: str, checkpoint: str,
         resolve: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None, gathered: bool = False) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        rebuild_months(batch, batch.sparkSession.read.schema(schema).parquet(landing), target, resolve, gathered)

    run_available(spark, landing, schema, checkpoint, handle, max_files_per_trigger)


def refresh_surface_monthly(spark: SparkSession, landing: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Process every newly landed surface file into the monthly surface table, then stop."""
    _run(spark, landing, SURFACE_LANDED_SCHEMA, target, checkpoint, resolve_surface_months, max_files_per_trigger, gathered=True)


def refresh_zonal_means_monthly(spark: SparkSession, landing: str, target: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> None:
    """Process every newly landed pressure-level file into the zonal-mean table, then stop."""
    _run(spark, landing, PRESSURE_LANDED_SCHEMA, target, checkpoint, lambda rows: zonal_means(resolve_pressure(rows)),
         max_files_per_trigger)
