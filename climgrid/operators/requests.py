"""Answers to a list of page requests: maps, cross-sections and series, many at a time.

Requests of one kind share one pass: the rows that any of them needs are read
once, shuffled once on the cell, and averaged by one conditional aggregate that
holds two means per request.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.functions.grid import display_units, wrap_longitude
from climgrid.operators.anomaly import in_years

ANSWER_COLUMNS = ("request", "kind", "level", "latitude", "longitude", "date", "value")
#: Requests whose means are kept side by side; more of them take further passes.
REQUESTS_PER_PASS = 40


@dataclass(frozen=True)
class Anomaly:
    """A calendar month's mean over ``years`` minus its mean over ``base_years``; end years excluded."""

    variable: str
    month: int
    years: tuple[int, int]
    base_years: tuple[int, int]

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be 1-12, got {self.month!r}")

    def months(self) -> set[tuple[int, int]]:
        """The (year, month) pairs that the answer depends on."""
        return {(year, self.month) for span in (self.years, self.base_years) for year in range(*span)}


class MapRequest(Anomaly):
    """An anomaly map of a surface variable."""


class SectionRequest(Anomaly):
    """A latitude-height anomaly of a zonal-mean variable."""


@dataclass(frozen=True)
class SeriesRequest:
    """The monthly series of a surface variable at the cell nearest a point."""

    variable: str
    latitude: float
    longitude: float


def _answer(request: Column, kind: str, **columns: Column) -> list[Column]:
    kinds = dict(level="double", latitude="double", longitude="double", date="date", value="double")
    return [request.cast("int").alias("request"), F.lit(kind).alias("kind"),
            *(columns.get(name, F.lit(None)).cast(of).alias(name) for name, of in kinds.items())]


def _anomalies(rows: DataFrame, keys: Sequence[str], asked: Sequence[tuple[int, Anomaly]]) -> DataFrame:
    """(request, keys, anomaly): for each request, every key with a row in one of its two spans."""
    year, month = F.year("date"), F.month("date")
    answers = []
    for number, request in asked:
        target, base = (in_years(year, span) & (month == request.month) for span in (request.years, request.base_years))
        value = F.col(request.variable)
        answers.append(F.struct(F.lit(number).alias("request"), F.count_if(target | base).alias("n"),
                                (F.avg(F.when(target, value)) - F.avg(F.when(base, value))).alias("anomaly")))
    return rows.groupBy(*keys).agg(F.array(*answers).alias("answers")).select(*keys, F.inline("answers")).where("n > 0")


def answer_maps(surface: DataFrame, asked: Sequence[tuple[int, MapRequest]]) -> DataFrame:
    """Anomaly maps from resolved surface rows; ``asked`` pairs each request with its number."""
    variable = F.element_at(F.create_map(*(F.lit(x) for n, r in asked for x in (n, r.variable))), F.col("request"))
    return _anomalies(surface, ("latitude", "longitude"), asked).select(*_answer(
        F.col("request"), "map", latitude=F.col("latitude"), longitude=wrap_longitude("longitude"),
        value=display_units(variable, F.col("anomaly"))))


def answer_sections(zonal: DataFrame, asked: Sequence[tuple[int, SectionRequest]]) -> DataFrame:
    """Latitude-height anomalies from resolved zonal means."""
    return _anomalies(zonal, ("level", "latitude"), asked).select(*_answer(
        F.col("request"), "section", level=F.col("level"), latitude=F.col("latitude"), value=F.col("anomaly")))


def answer_series(surface: DataFrame, asked: Sequence[tuple[int, SeriesRequest]],
                  cells: Sequence[tuple[float, float]]) -> DataFrame:
    """Monthly series at one stored cell per request."""
    at = lambda cell: (F.col("latitude") == cell[0]) & (F.col("longitude") == cell[1])
    answers = [F.when(at(cell), F.struct(F.lit(number).alias("request"), F.col(request.variable).alias("value")))
               for (number, request), cell in zip(asked, cells)]
    wanted = F.struct("latitude", "longitude").isin([F.struct(F.lit(a), F.lit(b)) for a, b in set(cells)])
    near = F.col("latitude").isin([a for a, _ in cells]) & F.col("longitude").isin([b for _, b in cells])
    rows = surface.where(near & wanted).select("latitude", "longitude", "date", F.inline(F.array_compact(F.array(*answers))))
    return rows.select(*_answer(F.col("request"), "series", **{c: F.col(c) for c in ("latitude", "longitude", "date", "value")}))
