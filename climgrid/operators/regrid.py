"""Bring a resolved surface table onto a coarser grid, weighted by shared area."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.operators.resolve import resolving_tasks

#: Degrees that a block of boxes spans at least.
BLOCK = 30.0


def _boxes(low: Column, high: Column, step: float) -> tuple[Column, Column]:
    """First and last number of the boxes of ``step`` degrees, counted from 0, that an interval shares more than an edge with."""
    return F.floor(low / step), F.ceil(high / step) - 1


def _height(south: Column, north: Column) -> Column:
    """Area between two latitudes, per degree of longitude, in units that cancel out."""
    return F.sin(F.radians(north)) - F.sin(F.radians(south))


def _around(step: float) -> int:
    """Boxes of ``step`` degrees on a circle of latitude."""
    if step <= 0 or 180 % step:
        raise ValueError(f"the step must divide 180 degrees, not {step}")
    return round(360 / step)


def _block_boxes(step: float) -> int:
    """Boxes on one side of a block, so that whole blocks cover the globe."""
    boxes = _around(step) // 2
    return next(n for n in range(1, boxes + 1) if boxes % n == 0 and (n * step >= BLOCK or n == boxes))


def _edges(reach: float) -> dict[str, Column]:
    """Where a cell ends on each side."""
    return {"south": F.greatest(F.col("latitude") - reach, F.lit(-90.0)), "north": F.least(F.col("latitude") + reach, F.lit(90.0)),
            "west": F.col("longitude") - reach, "east": F.col("longitude") + reach}


def by_block(step: float = 2.5, reach: float = 0.25) -> Callable[[DataFrame], DataFrame]:
    """Spread rows by month and block of boxes, for :func:`regrid` with the same step and reach.

    A cell that reaches into several blocks is dealt to each; those are few, as a
    block is wide. What is resolved keeps the block as ``block_row`` and ``block_column``.
    Tasks get a fifth of the usual rows, since they go on to sum up the boxes.
    """
    around, boxes = _around(step), _block_boxes(step)

    def spread(rows: DataFrame) -> DataFrame:
        edges = _edges(reach)
        own_rows = _boxes(edges["south"] + 90, edges["north"] + 90, step)
        own_columns = _boxes(edges["west"], edges["east"], step)
        dealt = (rows.withColumn("block_row", F.explode(F.sequence(*(F.floor(n / boxes) for n in own_rows))))
                 .withColumn("block_column", F.explode(F.sequence(*(F.floor(n / boxes) for n in own_columns))))
                 .withColumn("block_column", F.pmod("block_column", F.lit(around // boxes))))
        return dealt.repartition(resolving_tasks(rows, times=5), "date", "block_row", "block_column")

    return spread


def regrid(resolved: DataFrame, variables: Sequence[str], step: float = 2.5, reach: float = 0.25) -> DataFrame:
    """(variable, date, latitude, longitude, value, coverage) in boxes of ``step`` degrees, a divisor of 180.

    Boxes count from the south pole and from longitude 0, and are named by their
    centre. A cell reaches ``reach`` degrees to each side of its own, not beyond the
    poles, and on across longitude 0. ``value`` is the mean of the known values,
    weighted by the area on the sphere that cell and box share, and ``coverage``
    the share of the box that they cover: null and 0 where cells have no value.

    Rows that were spread by :func:`by_block` already stand with all others of
    their boxes, so the sums are not moved. Other rows are summed up per task first.
    """
    around, boxes = _around(step), _block_boxes(step)
    block = [name for name in ("block_row", "block_column") if name in resolved.columns]
    edges = _edges(reach)
    cells = resolved.select("date", *block, *variables, *(edge.alias(name) for name, edge in edges.items()))
    parts = (cells.withColumn("row", F.explode(F.sequence(*_boxes(F.col("south") + 90, F.col("north") + 90, step))))
             .withColumn("column", F.explode(F.sequence(*_boxes(F.col("west"), F.col("east"), step)))))
    south, west = F.col("row") * step - 90, F.col("column") * step
    width = F.least("east", west + step) - F.greatest("west", west)
    area = _height(F.greatest("south", south), F.least("north", south + step)) * width
    parts = parts.select("date", *block, "row", F.pmod("column", F.lit(around)).alias("column"), area.alias("area"), *variables)
    if block:
        parts = parts.where((F.floor(F.col("row") / boxes) == F.col("block_row")) & (F.floor(F.col("column") / boxes) == F.col("block_column")))
    sums = parts.groupBy("date", *block, "row", "column").agg(*(
        F.struct(F.sum(F.col(v) * F.col("area")).alias("total"),
                 F.coalesce(F.sum(F.when(F.col(v).isNotNull(), F.col("area"))), F.lit(0.0)).alias("area")).alias(v)
        for v in variables))
    long = sums.drop(*block).unpivot(["date", "row", "column"], list(variables), "variable", "sums")
    return long.select(
        "variable", "date", (south + step / 2).alias("latitude"), (west + step / 2).alias("longitude"),
        F.when(F.col("sums.area") > 0, F.col("sums.total") / F.col("sums.area")).alias("value"),
        (F.col("sums.area") / (_height(south, south + step) * step)).alias("coverage"))
