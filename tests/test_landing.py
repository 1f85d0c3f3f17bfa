"""Tables kept current from a landing area divided by month, and the monthly page run. All rows are made up for the tests."""

import datetime as dt
import os

import pytest

from climgrid.functions.grid import SURFACE_VARIABLES
from climgrid.operators.resolve import  zonal_means
from climgrid.sources.lake import read_months
from climgrid.streaming import landing, page, refresh

JAN, FEB = dt.datetime(1990, 1, 1), dt.datetime(1990, 2, 1)


def surface(spark, rows):
    """Rows of (latitude, longitude, time, t2m, object, day it landed)."""
    full = [(a, b, t, None, None, None, v, None, None, None, None, name, dt.datetime(2018, 1, day)) for a, b, t, v, name, day in rows]
    return spark.createDataFrame(full, refresh.SURFACE_LANDED_SCHEMA)


def pressure(spark, rows):
    """Rows of (level, latitude, longitude, time, t, object, day it landed)."""
    full = [(lv, a, b, t, None, None, v, None, None, name, dt.datetime(2018, 1, day)) for lv, a, b, t, v, name, day in rows]
    return spark.createDataFrame(full, refresh.PRESSURE_LANDED_SCHEMA)


def stored(spark, path, columns):
    return sorted((tuple(r) for r in read_months(spark, path, columns).collect()), key=repr)


def expected(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


WAVES = [[(0.0, 0.0, JAN, 280.0, "a", 1), (0.0, 1.0, JAN, 281.0, "a", 1), (0.0, 0.0, FEB, 270.0, "b", 2)],
         [(0.0, 0.0, FEB, 272.0, "b_fix", 3), (5.0, 0.0, FEB, 260.0, "b_2", 3), (0.0, 0.0, FEB, 270.0, "b", 2)]]


def test_the_page_shows_the_newest_month_against_its_base_years(spark, tmp_path):
    store = page.PageStore.under(str(tmp_path / "store"))
    above, below = str(tmp_path / "surface"), str(tmp_path / "pressure")
    years = lambda value, name, day: [(0.0, 200.0, dt.datetime(y, 1, 1), value + y - 1981, name, day) for y in (1981, 1982, 1983)]
    wrong = [(91.0, 0.0, JAN, 1.0, "x", 1), (0.0, 360.0, JAN, 1.0, "x", 1), (0.0, 0.0, dt.datetime(1999, 5, 2), 1.0, "x", 1)]
    waves = [years(280.0, "old", 1) + wrong, [(0.0, 200.0, JAN, 290.0, "new", 2), (8.0, 0.0, JAN, 250.0, "new", 2)],
             [(0.0, 200.0, dt.datetime(1981, 1, 1), 283.0, "old_fix", 3)]]
    shown = []
    for wave in waves:
        surface(spark, wave).coalesce(1).write.mode("append").parquet(above)
        pressure(spark, [(500.0, 0.0, 0.0, JAN, 250.0, "p", 1)]).coalesce(1).write.mode("append").parquet(below)
        for _ in range(2):
            page.refresh_page(spark, above, below, store, base_years=(1981, 1984))
            rows = spark.read.parquet(store.page).collect()
            assert len(rows) == len({(r.variable, r.latitude, r.longitude) for r in rows})
            shown.append({(r.date.year, r.latitude, r.longitude): r.anomaly for r in rows if r.variable == "t2m"})
    assert {r.variable for r in rows} == set(SURFACE_VARIABLES)
    assert shown[0] == shown[1] == {(1983, 0.0, -160.0): 1.0}
    assert shown[2] == shown[3] == {(1990, 0.0, -160.0): 9.0, (1990, 8.0, 0.0): None}
    assert shown[4] == shown[5] == {(1990, 0.0, -160.0): 8.0, (1990, 8.0, 0.0): None}
    assert sorted(r.reasons[0] for r in spark.read.parquet(store.set_aside).collect()) == ["latitude", "longitude", "time"]
    assert [tuple(r) for r in read_months(spark, store.zonal_means, ("level", "t")).collect()] == [(500.0, 250.0)]


def test_a_run_before_anything_has_landed(spark, tmp_path):
    above, below = str(tmp_path / "surface"), str(tmp_path / "pressure")
    surface(spark, []).write.parquet(above)
    pressure(spark, []).write.parquet(below)
    page.refresh_page(spark, above, below, page.PageStore.under(str(tmp_path / "store")))
    assert not os.path.exists(tmp_path / "store" / "page")
