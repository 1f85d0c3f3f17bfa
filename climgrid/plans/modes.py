"""EOF jobs: leading patterns, their time series and variance shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climgrid.operators import eof as E
from climgrid.operators.resolve import year_bounds
from climgrid.plans.climate import resolved_surface
from climgrid.session import scratch_path

EOF_PARAMS = dict(variable="t2m", years=(1990, 2000), k=3)


def _modes(spark, folder, variable, years, k, gaps=False) -> E.EofResult:
    start, end = year_bounds(years)
    return E.eof_modes(resolved_surface(spark, folder, [variable], start, end), variable, years, k, gaps)


def eof_patterns_job(spark: SparkSession, folder: str, variable: str = "t2m", years=(1990, 2000),
                     k: int = 3) -> DataFrame:
    return E.eof_patterns(_modes(spark, folder, variable, years, k))


def eof_time_series_job(spark: SparkSession, folder: str, variable: str = "t2m", years=(1990, 2000),
                        k: int = 3) -> DataFrame:
    return E.eof_time_series(spark, _modes(spark, folder, variable, years, k))


def eof_variance_shares_job(spark: SparkSession, folder: str, variable: str = "t2m", years=(1990, 2000),
                            k: int = 3) -> DataFrame:
    return E.eof_variance_shares(spark, _modes(spark, folder, variable, years, k))


def eof_fill_missing_job(spark: SparkSession, folder: str, variable: str = "t2m", years=(1979, 2020), k: int = 3,
                         series_target: str | None = None) -> DataFrame:
    """Leading patterns over every cell that has data, each with its eigenvalue and share of the variance.

    The modes' time series (``mode``, ``date``, ``pc``) are stored under ``series_target``.
    """
    result = _modes(spark, folder, variable, years, k, gaps=True)
    E.eof_time_series(spark, result).write.parquet(series_target or scratch_path(spark, "eof_series"))
    return E.eof_patterns(result).join(E.eof_variance_shares(spark, result), "mode").select(
        "mode", "latitude", "longitude", "pattern", "eigenvalue", "share")
