"""The monthly run from newly landed objects to the map page."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.functions.grid import SURFACE_VARIABLES
from climgrid.operators.anomaly import month_anomalies
from climgrid.operators.quality import violations
from climgrid.operators.resolve import SURFACE_KEYS, resolve_pressure, resolve_surface_months, zonal_means
from climgrid.sources.lake import read_listed_months, write_partitioned
from climgrid.streaming.landing import file_by_month, rebuild_from
from climgrid.streaming.refresh import PRESSURE_LANDED_SCHEMA, SURFACE_LANDED_SCHEMA, run_available


@dataclass(frozen=True)
class PageStore:
    """The folders that the monthly run keeps: what has landed, the tables made of it, and how far each stream has come."""

    surface_landing: str
    pressure_landing: str
    set_aside: str
    surface: str
    zonal_means: str
    page: str
    surface_progress: str
    pressure_progress: str

    @classmethod
    def under(cls, root: str) -> PageStore:
        return cls(*(f"{root.rstrip('/')}/{field.name}" for field in fields(cls)))


def publish_page(spark: SparkSession, store: PageStore, base_years: tuple[int, int]) -> None:
    """Replace the page's table by the anomalies of the surface table's newest month; without a surface table there is no page."""
    try:
        newest = spark.read.parquet(store.surface).agg(F.max(F.struct("year", "month"))).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    months = {(year, newest.month) for year in range(*base_years)} | {(newest.year, newest.month)}
    rows = read_listed_months(spark, store.surface, (*SURFACE_KEYS, *SURFACE_VARIABLES), months)
    month_anomalies(rows, dt.date(newest.year, newest.month, 1), base_years).write.mode("overwrite").parquet(store.page)


def refresh_page(spark: SparkSession, surface_arrivals: str, pressure_arrivals: str, store: PageStore,
                 base_years: tuple[int, int] = (1981, 2011), max_files_per_trigger: int | None = None) -> None:
    """Take in all that has arrived, bring the stored tables up to date, publish the newest month, and stop.

    Surface rows with an impossible place or a time that is not the start of a month are
    set aside with the reasons and count nowhere. The page is computed from the
    stored table at the end of every run, so a late correction to a base year
    reaches it, and a run that was stopped before the end is made good by the next.
    """
    def take_surface(batch: DataFrame, batch_id: int) -> None:
        judged = batch.withColumn("reasons", violations(batch, variables=()))
        write_partitioned(judged.where(F.size("reasons") > 0).withColumn("batch", F.lit(batch_id)), store.set_aside, ["batch"])
        months = file_by_month(judged.where(F.size("reasons") == 0).drop("reasons"), batch_id, store.surface_landing)
        rebuild_from(batch.sparkSession, store.surface_landing, SURFACE_LANDED_SCHEMA, months, store.surface, resolve_surface_months,
                     gathered=True)

    def take_pressure(batch: DataFrame, batch_id: int) -> None:
        months = file_by_month(batch, batch_id, store.pressure_landing)
        rebuild_from(batch.sparkSession, store.pressure_landing, PRESSURE_LANDED_SCHEMA, months, store.zonal_means,
                     lambda rows: zonal_means(resolve_pressure(rows)))

    run_available(spark, surface_arrivals, SURFACE_LANDED_SCHEMA, store.surface_progress, take_surface, max_files_per_trigger)
    run_available(spark, pressure_arrivals, PRESSURE_LANDED_SCHEMA, store.pressure_progress, take_pressure, max_files_per_trigger)
    publish_page(spark, store, base_years)
