"""The Parquet lake: month-partitioned tables that are safe to rerun.

Writes use dynamic partition overwrite, so a job replaces exactly the
``year``/``month`` folders present in its input and leaves every other month
untouched; loading the same month twice leaves one copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def with_year_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumn("year", F.year(date_col)).withColumn("month", F.month(date_col))


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite",
                      max_records_per_file: int | None = None, writers: int | None = None, gathered: bool = False) -> None:
    """Write Parquet partitioned by ``partition_by``.

    In ``overwrite`` mode only the partitions present in ``df`` are replaced
    (dynamic partition overwrite). Rows are clustered by the partition columns
    so each task writes few files. Adaptive execution sizes the tasks and splits
    a partition value that holds a large share of the rows; a caller that wants
    many small folders written side by side names the number of ``writers``. Rows
    that a few tasks per partition value already hold (``gathered``) are written
    where they are.
    """
    clustered = df if gathered else df.repartition(writers, *partition_by) if writers else df.hint("rebalance", *partition_by)
    writer = (clustered.write.mode(mode)
              .option("partitionOverwriteMode", "dynamic"))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.partitionBy(*partition_by).parquet(path)


def write_months(df: DataFrame, path: str, date_col: str = "date",
                 max_records_per_file: int | None = None, writers: int | None = None, gathered: bool = False) -> None:
    """Store a monthly table partitioned by year and month, replacing only the months present."""
    write_partitioned(with_year_month(df, date_col), path, ["year", "month"], "overwrite",
                      max_records_per_file, writers, gathered)


def read_months(spark: SparkSession, path: str, columns: Sequence[str], start: dt.date | None = None,
                end: dt.date | None = None, months: Iterable[int] | None = None) -> DataFrame:
    """Read a month-partitioned table back with its original columns.

    Of the dates in [start, end) and the listed calendar months, only the
    ``year=/month=`` folders that can hold them are opened.
    """
    rows = spark.read.parquet(path)
    if start is not None:
        rows = rows.where((F.col("year") >= start.year) & (F.col("date") >= F.lit(start)))
    if end is not None:
        rows = rows.where((F.col("year") <= end.year) & (F.col("date") < F.lit(end)))
    if months is not None:
        rows = rows.where(F.col("month").isin(sorted({int(m) for m in months})))
    return rows.select(*columns)


def read_listed_months(spark: SparkSession, path: str, columns: Sequence[str],
                       months: Iterable[tuple[int, int]]) -> DataFrame:
    """Read the listed (year, month) pairs of a month-partitioned table; no other folder is opened."""
    years: dict[int, list[int]] = {}
    for year, month in sorted(set(months)):
        years.setdefault(month, []).append(year)
    listed = F.lit(False)
    for month, own in years.items():
        listed = listed | ((F.col("month") == month) & F.col("year").isin(own))
    return spark.read.parquet(path).where(listed).select(*columns)


@dataclass(frozen=True)
class StoredTables:
    """Folders of tables that the load jobs have stored.

    Map, series and zonal jobs take it in place of the folder of landed tables:
    they then read the resolved months they need instead of resolving them again.
    """

    surface: str | None = None
    zonal_means: str | None = None


def append_month(df: DataFrame, path: str, month: dt.date, date_col: str = "date") -> None:
    """Store the rows of one ``month`` in its folder of a table, replacing what the folder held.

    A row of any other month stops the job. The folder is written directly,
    without staging other partitions; rows that come from one file are written where they are read.
    """
    name = month.isoformat()[:7]
    folder = f"{path.rstrip('/')}/year={month.year}/month={month.month}"
    # compared as text, a month is no part of the code that Spark compiles, which then serves every load
    own = F.date_format(date_col, "yyyy-MM") == name
    stray = F.raise_error(F.concat(F.lit(f"a row outside {name}: "), F.coalesce(F.col(date_col).cast("string"), F.lit("NULL"))))
    rows = df.where(F.when(own, F.lit(True)).otherwise(stray))
    (rows if len(df.inputFiles()) == 1 else rows.hint("rebalance")).write.mode("overwrite").parquet(folder)
