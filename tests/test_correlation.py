"""Correlation maps against numpy, cell by cell and lag by lag."""

import datetime as dt

import numpy as np
import pytest

from climgrid.operators import correlation
from climgrid.operators.resolve import by_cell, resolve_surface
from climgrid.streaming.refresh import SURFACE_LANDED_SCHEMA

SCHEMA = "latitude double, longitude double, date date, sst double, t2m double"
MONTHS = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(60)]
CELLS = [(0.0, 200.0), (10.0, 210.0), (60.0, 0.0), (-60.0, 180.0)]


def made_up_rows(shift=0.0):
    rng = np.random.default_rng(6)
    rows = []
    for cell in CELLS:
        for day in MONTHS:
            sst, t2m = rng.normal(290, 3, 2)
            gone = rng.random(2) < 0.2
            rows.append((*cell, day, None if gone[0] or cell[0] == 60 else float(sst), None if gone[1] else float(t2m) + shift))
    return rows


def departures(rows, column):
    """{cell: {month position: value minus the mean of its calendar month}}"""
    series = {}
    for row in rows:
        if row[column] is not None:
            series.setdefault(row[:2], {})[MONTHS.index(row[2])] = row[column]
    return {cell: {i: v - np.mean([w for j, w in own.items() if j % 12 == i % 12]) for i, v in own.items()} for cell, own in series.items()}


def maps(spark, rows, lags=(0, 3, 14)):
    table = spark.createDataFrame(rows, SCHEMA)
    index = correlation.box_index(table, "sst", (-30, 30), (150, 270))
    found = correlation.lagged_correlations(table, ["sst", "t2m"], index, lags)
    return {(r.variable, r.lag, r.latitude, r.longitude): (r.n_months, r.r) for r in found.collect()}


def test_maps_equal_numpy_and_ignore_constants(spark):
    rows = made_up_rows()
    box = [departures(rows, 3)[cell] for cell in CELLS[:2]]
    index = {i: np.mean([own[i] for own in box if i in own]) for i in range(60) if any(i in own for own in box)}
    expected = {}
    for column, variable in ((3, "sst"), (4, "t2m")):
        for cell in CELLS:
            own = departures(rows, column).get(cell, {})
            for lag in (0, 3, 14):
                pairs = [(x, own[i + lag]) for i, x in index.items() if i + lag in own]
                r = np.corrcoef(np.array(pairs).T)[0, 1] if pairs else None
                expected[variable, lag, cell[0], cell[1] - 360 * (cell[1] >= 180)] = (len(pairs), r)
    found = maps(spark, rows)
    assert found.keys() == expected.keys()
    for key, (n, r) in expected.items():
        assert found[key][0] == n
        assert found[key][1] == (r if r is None else pytest.approx(r, abs=1e-9))
    moved = maps(spark, made_up_rows(shift=1000.0))
    assert all(moved[key][1] == pytest.approx(r, abs=1e-9) for key, (n, r) in found.items() if n)


def test_constant_series_and_few_months_have_no_correlation(spark):
    wave = [0.1 * (i * i % 7) for i in range(60)]
    rows = [(0.0, 200.0, day, 290.0 + wave[i], 281.3) for i, day in enumerate(MONTHS)]
    rows += [(50.0, 10.0, day, None, 280.0 + wave[i]) for i, day in enumerate(MONTHS[:14]) if i in (0, 12)]
    found = maps(spark, rows, (0,))
    assert found["t2m", 0, 0.0, -160.0] == (60, None)
    assert found["t2m", 0, 50.0, 10.0] == (2, None)
    assert found["sst", 0, 0.0, -160.0] == (60, pytest.approx(1))


def landed(spark, rows):
    """Made-up landed rows of (latitude, longitude, month, sst, t2m), each of them twice."""
    full = [(a, b, dt.datetime(day.year, day.month, 1), None, None, None, t2m, None, sst, None, None, "made up", dt.datetime(2021, 1, 1))
            for a, b, day, sst, t2m in rows]
    return spark.createDataFrame(full * 2, SURFACE_LANDED_SCHEMA)


def test_rows_spread_by_cell_move_once_and_give_the_same_maps(spark):
    rows = made_up_rows()
    # one cell lies on the equator and on its negative zero, another has no latitude
    rows += [(-0.0 if i % 2 else 0.0, 90.0, day, None, 280.0 + i * i % 11) for i, day in enumerate(MONTHS)]
    rows += [(None, 90.0, day, None, 280.0 + i * i % 13) for i, day in enumerate(MONTHS)]

    def found(**spread):
        resolved = resolve_surface(landed(spark, rows), ["sst", "t2m"], **spread)
        index = correlation.box_index(resolved, "sst", (-30, 30), (150, 270)).localCheckpoint()
        return correlation.lagged_correlations(resolved, ["sst", "t2m"], index, (0, 3))

    maps = [{tuple(r)[:4]: (r.n_months, r.r) for r in df.collect()} for df in (found(), found(spread=by_cell))]
    assert len(maps[0]) == 2 * 2 * (len(CELLS) + 2) and maps[0]["t2m", 0, 0.0, 90.0][0] > len(MONTHS) / 2
    assert maps[1].keys() == maps[0].keys()
    for key, (n, r) in maps[0].items():
        assert maps[1][key] == (n, r if r is None else pytest.approx(r, abs=1e-9))
    plan = found(spread=by_cell)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "date" not in line]
    assert len(moved) == 1 and "cell" in moved[0]
