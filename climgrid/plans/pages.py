"""What the map page asks for: lists of requests, answered from the stored tables alone."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from climgrid.operators.requests import (ANSWER_COLUMNS, REQUESTS_PER_PASS, MapRequest, SectionRequest, SeriesRequest, answer_maps,
                                         answer_sections, answer_series)
from climgrid.operators.resolve import SURFACE_KEYS, ZONAL_KEYS
from climgrid.operators.subset import nearest_cells
from climgrid.plans.climate import ANOMALY_MAP_SQL, POINT_TIME_SERIES_SQL
from climgrid.plans.loads import load_surface_months, load_zonal_means
from climgrid.plans.zonal import ZONAL_ANOMALY_MAP_SQL
from climgrid.session import scratch_path
from climgrid.sources.lake import StoredTables, read_listed_months, read_months

Request = MapRequest | SectionRequest | SeriesRequest

#: A map, a cross-section and a series; the first map is asked for twice.
PAGE_REQUESTS = (MapRequest("t2m", 1, (1998, 2001), (1995, 1998)), SectionRequest("t", 1, (1998, 2001), (1995, 1998)),
                 SeriesRequest("t2m", 51.5, -0.12), MapRequest("t2m", 1, (1998, 2001), (1995, 1998)))


def requested_rows(spark: SparkSession, path: str, keys: Sequence[str], asked: Sequence[tuple[int, MapRequest | SectionRequest]]) -> DataFrame:
    """Rows of a stored table for the months and variables that anomaly requests depend on."""
    months = set().union(*(request.months() for _, request in asked))
    return read_listed_months(spark, path, (*keys, *dict.fromkeys(request.variable for _, request in asked)), months)


def answer_requests(spark: SparkSession, tables: StoredTables, requests: Sequence[Request]) -> DataFrame:
    """The answers to all requests in one table; ``request`` is a request's position in the list, from 1.

    ``level``, ``latitude``, ``longitude`` and ``date`` are NULL where a kind has
    no such column. Requests of one kind are answered from one pass over the
    stored months that any of them needs.
    """
    numbered = list(enumerate(requests, 1))
    answers = []
    for kind, path, keys, answer in ((MapRequest, tables.surface, SURFACE_KEYS, answer_maps),
                                     (SectionRequest, tables.zonal_means, ZONAL_KEYS, answer_sections)):
        own = [(n, r) for n, r in numbered if isinstance(r, kind)]
        for first in range(0, len(own), REQUESTS_PER_PASS):
            some = own[first:first + REQUESTS_PER_PASS]
            answers.append(answer(requested_rows(spark, path, keys, some), some))
    series = [(n, r) for n, r in numbered if isinstance(r, SeriesRequest)]
    if series:
        stored = read_months(spark, tables.surface, (*SURFACE_KEYS, *dict.fromkeys(r.variable for _, r in series)))
        answers.append(answer_series(stored, series, nearest_cells(stored, [(r.latitude, r.longitude) for _, r in series])))
    if not answers:
        return spark.createDataFrame([], "request int, kind string, level double, latitude double, longitude double, date date, value double")
    return reduce(DataFrame.unionByName, answers).select(*ANSWER_COLUMNS)


def answer_page_requests(spark: SparkSession, folder: str, requests: Sequence[Request] = PAGE_REQUESTS) -> DataFrame:
    """Store the surface and zonal-mean tables, then answer the requests from them."""
    tables = StoredTables(scratch_path(spark, "surface"), scratch_path(spark, "zonal_means"))
    load_surface_months(spark, folder, tables.surface)
    load_zonal_means(spark, folder, tables.zonal_means)
    return answer_requests(spark, tables, requests)


# The single queries' answers under their numbers.
ANSWER_PAGE_REQUESTS_SQL = (
    "SELECT CAST(unnest([1, 4]) AS INTEGER) AS request, 'map' AS kind, NULL::DOUBLE AS level, latitude, longitude, NULL::DATE AS date, "
    f"anomaly AS value FROM ({ANOMALY_MAP_SQL}) UNION ALL "
    f"SELECT 2, 'section', level, latitude, NULL, NULL, anomaly FROM ({ZONAL_ANOMALY_MAP_SQL}) UNION ALL "
    f"SELECT 3, 'series', NULL, latitude, longitude, date, value FROM ({POINT_TIME_SERIES_SQL})")
