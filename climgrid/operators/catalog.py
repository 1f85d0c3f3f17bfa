"""The variable catalog: what is known of each variable, and unpacking by it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.functions.grid import unpack

CATALOG_INFO = ("unit", "contour_limit", "contour_interval", "scale_factor", "add_offset", "fill_value")


def attach_variable_info(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every row with its variable's unit, contour limit and interval, and packing.

    Exact, case-sensitive match on ``variable``; rows without a catalog entry keep
    their place with the six columns NULL (left join, so the row count is kept).
    """
    info = catalog.select("variable", *CATALOG_INFO)
    return rows.join(info, "variable", "left").select(*rows.columns, *CATALOG_INFO)


def unpack_values(packed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Packed rows as physical values: ``raw * scale_factor + add_offset``, fill as NULL."""
    rows = attach_variable_info(packed, catalog)
    return rows.select("latitude", "longitude", F.to_date("time").alias("date"), "variable",
                       unpack("raw", "scale_factor", "add_offset", "fill_value").alias("value"))


def packed_monthly_values(packed: DataFrame, catalog: DataFrame, variable: str) -> DataFrame:
    """One variable's packed rows as a monthly table (latitude, longitude, date, variable).

    Repeated deliveries are identical rows, so ``max`` keeps one copy; fill values
    are NULL and stay NULL unless a usable copy exists.
    """
    rows = unpack_values(packed.where(F.col("variable") == F.lit(variable)), catalog)
    return (rows.groupBy("latitude", "longitude", F.trunc("date", "month").alias("date"))
            .agg(F.max("value").alias(variable)))
