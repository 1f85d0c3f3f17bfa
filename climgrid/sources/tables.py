"""Read the landed input tables from a folder of Parquet files.

Readers return plain lazy DataFrames: nothing is read until an action runs,
and Catalyst prunes unused columns and pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SURFACE_LANDED = "surface_landed"
PRESSURE_LANDED = "pressure_landed"
PACKED_FIELDS = "packed_fields"
VARIABLE_CATALOG = "variable_catalog"
OUTLINE_VERTICES = "outline_vertices"
AWARD_ACTIONS = "award_actions"

AWARD_COLUMNS = ("action_key", "award_piid", "modification_number", "action_date",
                 "last_modified_date", "awarding_agency_name", "recipient_name",
                 "recipient_parent_name", "total_dollars_obligated",
                 "country_of_product_or_service_origin")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def surface_landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SURFACE_LANDED)


def pressure_landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRESSURE_LANDED)


def packed_fields(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PACKED_FIELDS)


def variable_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, VARIABLE_CATALOG)


def outline_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OUTLINE_VERTICES)


def award_actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AWARD_ACTIONS)
