"""The border between troposphere and stratosphere, from temperatures on pressure levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Standard gravity, m/s2: geopotential divided by it is height in metres.
GRAVITY = 9.80665


def tropopause(resolved_pressure: DataFrame, from_level: float = 500.0, lapse: float = 0.002, depth: float = 2000.0) -> DataFrame:
    """(latitude, longitude, date, level, height, temperature) of every cell's tropopause in every month.

    It is the lowest level, at ``from_level`` hPa or less, from which temperature
    falls by at most ``lapse`` K per metre up to the next level and up to every
    level within ``depth`` metres. The highest level has nothing above it and never
    counts. Levels without temperature or geopotential are left out, and of levels
    at one height the one of smallest pressure stays. Cells without a tropopause
    have nulls.

    A cell's month has a few dozen levels at most, so they are compared as an array.
    """
    height = F.col("z") / F.lit(GRAVITY)
    known = (F.col("level") <= from_level) & F.col("t").isNotNull() & F.col("z").isNotNull()
    column = F.when(known, F.struct(height.alias("height"), "level", F.col("t").alias("temperature")))

    def stable(low: Column, high: Column) -> Column:
        return low["temperature"] - high["temperature"] <= lapse * (high["height"] - low["height"])

    def is_border(low: Column, place: Column) -> Column:
        above = F.get("levels", place + 1)
        near = lambda high: (high["height"] > low["height"]) & (high["height"] - low["height"] <= depth)
        return above.isNotNull() & stable(low, above) & F.forall("levels", lambda high: ~near(high) | stable(low, high))

    first_at_height = lambda level, place: (place == 0) | (F.get("stacked", place - 1)["height"] != level["height"])
    return (resolved_pressure.groupBy("latitude", "longitude", "date").agg(F.array_sort(F.collect_list(column)).alias("stacked"))
            .withColumn("levels", F.filter("stacked", first_at_height))
            .withColumn("border", F.get(F.filter("levels", is_border), F.lit(0)))
            .select("latitude", "longitude", "date", "border.level", "border.height", "border.temperature"))
