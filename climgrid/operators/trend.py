"""Linear trends of monthly anomalies, and means weighted by the area of a cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climgrid.functions.grid import display_units, month_index, wrap_longitude


def trend_maps(resolved: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Per variable and cell, the least-squares slope of its anomalies per decade and the slope's standard error.

    Anomalies are values minus the cell's mean for the same calendar month.
    Missing months are skipped. The window and the sums both work on whole
    cells, so rows spread by cell move no further.
    """
    month = Window.partitionBy("latitude", "longitude", F.month("date"))
    decades = month_index("date") / F.lit(120.0)
    rows = resolved.select("latitude", "longitude", decades.alias("t"),
                           *[(F.col(v) - F.avg(v).over(month)).alias(v) for v in variables])

    def fitted(v: str) -> Column:
        n, slope = F.count(v), F.when(F.count(v) >= 2, F.regr_slope(v, "t"))
        rest = F.greatest(F.regr_syy(v, "t") - slope * F.regr_sxy(v, "t"), F.lit(0.0))
        error = F.when(n >= 3, F.sqrt(rest / (n - 2) / F.regr_sxx(v, "t")))
        return F.struct(F.lit(v).alias("variable"), n.alias("n_months"), display_units(v, slope).alias("trend"),
                        display_units(v, error).alias("trend_error"))

    return (rows.groupBy("latitude", "longitude").agg(F.array(*map(fitted, variables)).alias("fits"))
            .select("latitude", wrap_longitude("longitude").alias("longitude"), F.explode("fits").alias("fit"))
            .where("fit.n_months > 0")
            .select("fit.variable", "latitude", "longitude", "fit.n_months", "fit.trend", "fit.trend_error"))


def belt_means(resolved: DataFrame, variables: Sequence[str], width: int, level: Column) -> DataFrame:
    """Plain and area-weighted monthly means of every variable, for latitude belts of ``width`` degrees and the globe.

    Belts count from the south pole; the last one includes the north pole. The
    globe's sums are those of its belts.
    """
    if not 0 < width < 180 or 180 % width:
        raise ValueError("the belt width must divide 180 and be below it")
    weight = F.when(F.abs("latitude") == 90, 0.0).otherwise(F.cos(F.radians("latitude")))
    belt = F.least(F.floor((F.col("latitude") + 90) / width), F.lit(180 // width - 1))
    sums = [F.struct(F.lit(v).alias("variable"), F.count(v).alias("n"), F.sum(v).alias("plain"),
                     F.sum(F.col(v) * weight).alias("weighted"), F.sum(F.when(F.col(v).isNotNull(), weight)).alias("weight"))
            for v in variables]
    belts = (resolved.groupBy(level.alias("level"), "date", (belt * width - 90).cast("double").alias("lat_from"))
             .agg(F.array(*sums).alias("sums")).select("level", "date", "lat_from", F.explode("sums").alias("s"))
             .select("level", "date", F.explode(F.array(
                 F.struct("lat_from", (F.col("lat_from") + width).alias("lat_to")),
                 F.struct(F.lit(-90.0).alias("lat_from"), F.lit(90.0).alias("lat_to")))).alias("belt"), "s.*"))
    total = F.sum("weight")
    return (belts.groupBy("variable", "level", "date", "belt.lat_from", "belt.lat_to")
            .agg(F.sum("n").alias("n_cells"), (F.sum("plain") / F.sum("n")).alias("plain_mean"),
                 F.when(total > 0, F.sum("weighted") / total).alias("weighted_mean")))
