"""Events of unusually warm ocean, joined through space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climgrid.functions.grid import month_index
from climgrid.operators.components import smallest_relatives
from climgrid.session import checkpoint_root

#: A spell's number holds the places of its cell on both axes and of its first month, in these many values each.
COLUMNS, MONTHS = 1 << 20, 1 << 17


def _numbered(cells: DataFrame, axis: str, number: str, before: str, closed: bool) -> DataFrame:
    """Each value of an axis once, with its number and that of the value before it; on a closed one the last comes before the first.

    One task numbers them: a grid has a few thousand latitudes or longitudes at most.
    """
    place = F.row_number().over(Window.orderBy(axis)).cast("long") - 1
    last = F.count(F.lit(1)).over(Window.partitionBy()) - 1
    return (cells.select(axis).distinct().select(axis, place.alias(number), last.alias("last"))
            .select(axis, number, F.when((F.col(number) == 0) & F.lit(closed), F.col("last")).otherwise(F.col(number) - 1).alias(before)))


def warm_months(resolved: DataFrame, variable: str, share: float, base_years: tuple[int, int]) -> DataFrame:
    """(latitude, longitude, date, excess) where a value lies above its cell's threshold for the calendar month.

    The threshold is the smallest value of the base years that at least ``share``
    of them do not exceed. A cell without values in these years has none.
    """
    base = F.when((F.year("date") >= base_years[0]) & (F.year("date") < base_years[1]), F.col(variable))
    threshold = F.expr(f"percentile_disc({share!r}) WITHIN GROUP (ORDER BY base) OVER (PARTITION BY latitude, longitude, month(date))")
    return (resolved.select("latitude", "longitude", "date", variable, base.alias("base"))
            .select("latitude", "longitude", "date", (F.col(variable) - threshold).alias("excess")).where("excess > 0"))


def heatwaves(resolved: DataFrame, cells: DataFrame, variable: str = "sst", share: float = 0.9,
              base_years: tuple[int, int] = (1981, 2011)) -> DataFrame:
    """One row for each event: where and when it peaked, how long it lasted, how many cells it touched.

    ``cells`` has the ``latitude`` and ``longitude`` of the whole grid. Warm months
    belong to one event if a chain joins them: months that follow each other in one
    cell, or neighbours on the grid in one month, also across longitude 0. Of equal
    peaks the earliest counts, then the northernmost, then the one of smallest
    longitude.

    Warm months of a cell that follow each other are one spell before anything is
    joined. Neighbours meet at the border they share, which has two sides only, so
    no group grows with the size of an event.
    """
    checkpoint_root(resolved.sparkSession)
    cell = Window.partitionBy("latitude", "longitude").orderBy("date")
    # months less their position in the cell's list stay the same until a month is left out
    run = month_index("date", 0) - F.row_number().over(cell)
    warm = (warm_months(resolved, variable, share, base_years).withColumn("run", run)
            .join(_numbered(cells, "latitude", "row", "south", closed=False), "latitude")
            .join(_numbered(cells, "longitude", "column", "west", closed=True), "longitude")
            .withColumn("spell", (F.col("row") * COLUMNS + F.col("column")) * MONTHS + F.col("run")).checkpoint())

    border = lambda side, row, column: F.struct(F.lit(side).alias("side"), F.col(row).alias("row"), F.col(column).alias("column"))
    borders = F.array(border("east", "row", "column"), border("east", "row", "west"),
                      border("north", "row", "column"), border("north", "south", "column"))
    links = (warm.select("date", "spell", F.explode(borders).alias("border")).groupBy("date", "border")
             .agg(F.min("spell").alias("a"), F.max("spell").alias("b")).where("a <> b").select("a", "b"))

    peak = F.struct("excess", (-F.unix_date("date")).alias("early"), "latitude", (-F.col("longitude")).alias("west"), "date", "longitude")
    spells = warm.groupBy("spell", "row", "column").agg(
        F.max(peak).alias("peak"), F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("months"))
    events = (spells.join(smallest_relatives(links).toDF("spell", "event"), "spell", "left")
              .groupBy(F.coalesce("event", "spell").alias("event"))
              .agg(F.max("peak").alias("peak"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
                   F.count_distinct("row", "column").alias("n_cells"), F.sum("months").alias("n_cell_months")))
    return events.select(F.col("peak.date").alias("peak_date"), F.col("peak.latitude").alias("peak_latitude"),
                         F.col("peak.longitude").alias("peak_longitude"), F.col("peak.excess").alias("peak_excess"),
                         "first_date", "last_date", "n_cells", "n_cell_months")
