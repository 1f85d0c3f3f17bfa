"""Page requests answered from stored tables. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from climgrid.operators.requests import MapRequest, SectionRequest, SeriesRequest
from climgrid.plans import climate, pages, zonal
from climgrid.sources.lake import StoredTables, write_months

MAPS = [MapRequest("t2m", 1, (2001, 2003), (1999, 2001)), MapRequest("tp", 7, (2000, 2002), (1999, 2001))]
SECTION = SectionRequest("t", 1, (2001, 2003), (1999, 2001))
SERIES = [SeriesRequest("t2m", 11.0, 359.0), SeriesRequest("tp", -90.0, 0.0)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("stored")
    days = [dt.date(y, m, 1) for y in range(1998, 2004) for m in (1, 2, 7)]
    rows = [(la, lo, d, la + lo * d.month + (d.year - 1998) ** 2, None if lo == 180.0 else 0.001 * d.year)
            for la in (-10.0, 10.0) for lo in (0.0, 180.0) for d in days]
    surface = spark.createDataFrame(rows, "latitude double, longitude double, date date, t2m double, tp double")
    means = spark.createDataFrame([(500.0, 10.0, d, 250.0 + (d.year - 1998) ** 2) for d in days], "level double, latitude double, date date, t double")
    stored = StoredTables(str(root / "surface"), str(root / "zonal_means"))
    write_months(surface, stored.surface)
    write_months(means, stored.zonal_means)
    return stored


def answers(spark, tables, requests):
    found = {}
    for r in pages.answer_requests(spark, tables, requests).collect():
        found.setdefault(r.request, []).append(tuple(r)[1:])
    return {n: sorted(rows, key=repr) for n, rows in found.items()}


def test_answers_are_those_of_the_single_queries(spark, tables):
    found = answers(spark, tables, [*MAPS, SECTION, *SERIES, MAPS[0], MapRequest("t2m", 3, (1999, 2001), (1999, 2001))])
    singles = {}
    for n, r in enumerate(MAPS, 1):
        rows = climate.anomaly_map_job(spark, tables, r.variable, r.month, r.years, r.base_years).collect()
        singles[n] = [("map", None, x.latitude, x.longitude, None, x.anomaly) for x in rows]
    rows = zonal.zonal_anomaly_map_job(spark, tables, SECTION.variable, SECTION.month, SECTION.years, SECTION.base_years).collect()
    singles[3] = [("section", x.level, x.latitude, None, None, x.anomaly) for x in rows]
    for n, r in enumerate(SERIES, 4):
        rows = climate.point_time_series_job(spark, tables, r.variable, r.latitude, r.longitude).collect()
        singles[n] = [("series", None, x.latitude, x.longitude, x.date, x.value) for x in rows]
    singles[6] = singles[1]
    assert found == {n: sorted(rows, key=repr) for n, rows in singles.items()}
    assert ("map", None, 10.0, -180.0, None, 10.0) in found[1]
    assert found[3] == [("section", 500.0, 10.0, None, None, 10.0)]


def test_only_requested_months_are_opened(spark, tables):
    rows = pages.requested_rows(spark, tables.surface, ("latitude", "date"), list(enumerate(MAPS)))
    files = {tuple(part.split("=")[1] for part in r[0].split("/")[-3:-1]) for r in rows.select(F.input_file_name()).distinct().collect()}
    assert files == {(str(y), "1") for y in range(1999, 2003)} | {(str(y), "7") for y in range(1999, 2002)}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_many_requests_take_several_passes(spark, tables, monkeypatch):
    monkeypatch.setattr(pages, "REQUESTS_PER_PASS", 2)
    assert answers(spark, tables, [MAPS[0]] * 5).keys() == {1, 2, 3, 4, 5}


def test_no_requests_and_wrong_months(spark, tables):
    assert answers(spark, tables, []) == {}
    with pytest.raises(ValueError):
        MapRequest("t2m", 0, (1999, 2000), (1999, 2000))


def test_other_jobs_read_stored_tables(spark, tables):
    box = climate.subset_box_job(spark, tables, "t2m", (0.0, 90.0), (0.0, 90.0), (dt.date(1999, 1, 1), dt.date(1999, 7, 1)))
    assert sorted(r.date.month for r in box.collect()) == [1, 2, 7]
    months = climate.grid_completeness_job(spark, tables).collect()
    assert len(months) == 67 and {(r.n_cells, r.n_expected) for r in months} == {(4, 4), (0, 4)}
