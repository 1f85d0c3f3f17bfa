"""Resolve landed rows into the monthly tables.

Landed objects overlap: a bulk object covers several years, months arrive in
pieces, objects are appended twice, and ``_fix`` objects correct some cells
later. For every key (cell and month, plus level for pressure data) and every
variable on its own, the resolved value is the usable value (not NULL, not NaN,
magnitude below 1e30) of the row with the latest ``landed_at``, ties broken by
the larger ``source_file``.

This is a single aggregate: ``max_by(v, ordering)`` where the ordering is NULL
on rows whose ``v`` is unusable, so those rows never win. The result does not
depend on arrival order.

Landed rows are first spread by ``cluster``, columns that the jobs go on to
group by. The aggregates that follow on the same columns, here and in the maps
and means above, then need no further exchange.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.functions.grid import PRESSURE_VARIABLES, SURFACE_VARIABLES, date_of, usable

SURFACE_KEYS = ("latitude", "longitude", "date")
PRESSURE_KEYS = ("level", "latitude", "longitude", "date")
ZONAL_KEYS = ("level", "latitude", "date")

#: Landed rows that one task resolves, on average; each takes about a kilobyte of memory there.
ROWS_PER_TASK = 200_000


def _ntz(day: _dt.date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def restrict_landed(landed: DataFrame, start: _dt.date | None = None, end: _dt.date | None = None,
                    months: Iterable[int] | None = None) -> DataFrame:
    """Keep landed rows whose ``time`` lies in [start, end) and in the listed calendar months.

    The range test is on the stored ``time`` column, so it reaches the Parquet
    scan as pushed filters and prunes row groups; the calendar-month test runs
    right after the scan. Filtering before resolution is exact because
    resolution never mixes months.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("time") >= _ntz(start))
    if end is not None:
        cond = cond & (F.col("time") < _ntz(end))
    if months is not None and set(int(m) for m in months) != set(range(1, 13)):
        months = sorted({int(m) for m in months})
        cond = cond & F.month("time").isin(months)
        if start is not None and end is not None:
            # the same months as explicit time ranges: Parquet row groups outside them are skipped
            cond = cond & in_ranges(month_ranges(start, end, months))
    return landed.where(cond)


def in_ranges(ranges: Sequence[tuple[_dt.date, _dt.date]]) -> Column:
    """Whether ``time`` lies in one of the half-open date ranges; pushed into a Parquet scan."""
    return _any_of([(F.col("time") >= _ntz(lo)) & (F.col("time") < _ntz(hi)) for lo, hi in ranges])


def month_span(day: _dt.date) -> tuple[_dt.date, _dt.date]:
    """First day of a date's month and of the month after."""
    return day.replace(day=1), _dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)


def _any_of(conds: list[Column]) -> Column:
    """OR of many conditions as a balanced tree (shallow, so planning stays cheap)."""
    if not conds:
        return F.lit(False)
    while len(conds) > 1:
        conds = [conds[i] | conds[i + 1] if i + 1 < len(conds) else conds[i] for i in range(0, len(conds), 2)]
    return conds[0]


def month_ranges(start: _dt.date, end: _dt.date, months: Iterable[int]) -> list[tuple[_dt.date, _dt.date]]:
    """[first day, first day of next month) for each listed calendar month in [start, end)."""
    wanted = set(months)
    out = []
    y, m = start.year, start.month
    while _dt.date(y, m, 1) < end:
        nxt = (y + (m == 12), m % 12 + 1)
        if m in wanted:
            out.append((max(_dt.date(y, m, 1), start), min(_dt.date(*nxt, 1), end)))
        y, m = nxt
    return out


def year_bounds(*spans: tuple[int, int]) -> tuple[_dt.date | None, _dt.date | None]:
    """Smallest [start, end) date range covering half-open year spans; (None, None) if all empty."""
    live = [(a, b) for a, b in spans if a < b]
    if not live:
        return None, None
    return _dt.date(min(a for a, _ in live), 1, 1), _dt.date(max(b for _, b in live), 1, 1)


def _latest_usable(variables: Sequence[str], order: Column) -> list[Column]:
    return [F.max_by(F.col(v), F.when(usable(v), order)).alias(v) for v in variables]


def check_keys(landed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stop the job with an error when a key column is NULL (instead of emitting a row)."""
    bad = F.lit(False)
    for k in keys:
        bad = bad | F.col(k).isNull()
    return landed.where(F.when(bad, F.raise_error(F.lit("NULL key column in landed rows")))
                        .otherwise(F.lit(True)))


def _resolve(landed: DataFrame, keys: Sequence[str], variables: Sequence[str], strict_keys: bool,
             spread: Callable[[DataFrame], DataFrame]) -> DataFrame:
    axes = [k for k in keys if k != "date"]
    rows = check_keys(landed, (*axes, "time")) if strict_keys else landed
    rows = rows.select(*[F.col(a).cast("double").alias(a) for a in axes], date_of("time").alias("date"),
                       "landed_at", "source_file", *[F.col(v).cast("double").alias(v) for v in variables])
    order = F.struct(F.col("landed_at"), F.col("source_file"))
    dealt = spread(rows)
    dealt_by = [c for c in dealt.columns if c not in rows.columns]
    return dealt.groupBy(*keys, *dealt_by).agg(*_latest_usable(variables, order)).drop("part")


def shuffle_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def resolving_tasks(rows: DataFrame, times: int = 1) -> int:
    """Tasks to resolve rows with: as many as the session's shuffles have, more where one would get over ``ROWS_PER_TASK`` rows.

    Tasks that go on to work with what they resolve can be made ``times`` as many.

    Counts the rows, which reads only the columns that filter them.
    """
    return max(shuffle_tasks(rows.sparkSession), -(-rows.count() * times // ROWS_PER_TASK))


def clustered(*columns: str) -> Callable[[DataFrame], DataFrame]:
    """Spread rows over tasks by the values of the columns.

    The number is named so that tasks are not merged by the size of their packed
    rows: resolving takes many times that in memory.
    """
    return lambda rows: rows.repartition(resolving_tasks(rows), *columns)


def by_cell(rows: DataFrame) -> DataFrame:
    """Spread rows by a number of their cell, which stays with what is resolved from them as ``cell``.

    Spark compares doubles in a window's keys in a form of their own, so rows
    spread by latitude and longitude move again for a window over cells. They
    stay where they are if its keys are this number, latitude and longitude; two
    cells may share a number. A task then holds rows for the window and the totals
    besides those that it resolves, so it gets a fifth of the rows.
    """
    return rows.withColumn("cell", F.xxhash64("latitude", "longitude")).repartition(resolving_tasks(rows, times=5), "cell")


def by_month(parts: int) -> Callable[[DataFrame], DataFrame]:
    """Spread rows over tasks by month, each month in ``parts`` by latitude.

    What is resolved from them can be stored by month without moving again. A
    part should fit a task: about a gigabyte of landed rows.
    """
    part = F.pmod(F.xxhash64("latitude"), F.lit(parts))
    return lambda rows: rows.withColumn("part", part).repartition(resolving_tasks(rows), "date", "part")


def resolve_surface(landed: DataFrame, variables: Sequence[str] = SURFACE_VARIABLES, strict_keys: bool = False,
                    spread: Callable[[DataFrame], DataFrame] = clustered("latitude", "longitude")) -> DataFrame:
    """The resolved surface table: one row per (latitude, longitude, date), all values double.

    ``variables`` limits the measures resolved (column pruning reaches the scan).
    ``spread`` deals the rows out by some of the key columns, or by a column
    that it makes of them; of such columns only ``part`` is dropped again.
    """
    return _resolve(landed, SURFACE_KEYS, variables, strict_keys, spread)


def resolve_surface_months(landed: DataFrame) -> DataFrame:
    """The resolved surface table with each month in one task, ready to be stored by month (see :func:`by_month`)."""
    return resolve_surface(landed, spread=by_month(1))


def resolve_pressure(landed: DataFrame, variables: Sequence[str] = PRESSURE_VARIABLES, strict_keys: bool = False,
                     spread: Callable[[DataFrame], DataFrame] = clustered("level", "latitude")) -> DataFrame:
    """The resolved pressure table: one row per (level, latitude, longitude, date), all values double."""
    return _resolve(landed, PRESSURE_KEYS, variables, strict_keys, spread)


def zonal_means(resolved_pressure: DataFrame, variables: Sequence[str] = PRESSURE_VARIABLES) -> DataFrame:
    """Plain mean over longitude per (level, latitude, date); NULL values are skipped."""
    return resolved_pressure.groupBy(*ZONAL_KEYS).agg(*[F.avg(v).alias(v) for v in variables])


def surface_zonal_means(resolved: DataFrame, variables: Sequence[str] = SURFACE_VARIABLES) -> DataFrame:
    """Plain mean over longitude of every surface variable, per (latitude, date)."""
    return resolved.groupBy("latitude", "date").agg(*[F.avg(v).alias(v) for v in variables])
