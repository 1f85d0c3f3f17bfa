"""The coarser surface grid and the tropopause: hand-worked values, laws and reference SQL."""

import datetime as dt
import math
import random

import pytest

from climgrid.operators.regrid import by_block, regrid
from climgrid.operators.resolve import resolve_surface
from climgrid.operators.tropopause import GRAVITY, tropopause
from climgrid.plans import grids
from climgrid.streaming.refresh import SURFACE_LANDED_SCHEMA

from .conftest import assert_matches_sql

JAN = dt.date(2000, 1, 1)
LEVELS = "latitude double, longitude double, date date, level double, t double, z double"


@pytest.mark.parametrize("job, sql", [(grids.regrid_surface_job, grids.REGRID_SURFACE_SQL),
                                      (grids.tropopause_height_job, grids.TROPOPAUSE_HEIGHT_SQL)], ids=["regrid", "tropopause"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    assert_matches_sql(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def column(latitude, *levels):
    return [(latitude, 10.0, JAN, level, t, None if km is None else km * 1000 * GRAVITY) for level, km, t in levels]


def test_tropopause_by_hand(spark):
    rows = column(0.0, (700.0, 3.0, 270.0), (500.0, 5.5, 255.0), (300.0, 9.0, 230.0), (200.0, 12.0, 215.0), (150.0, 13.5, 214.0),
                  (100.0, 16.0, 212.0))
    # 9 km: cool enough up to 10 km, but not up to 11 km
    rows += column(1.0, (300.0, 9.0, 230.0), (250.0, 10.0, 229.0), (225.0, 11.0, 222.0), (200.0, 12.0, 222.0))
    # ever colder upwards; the highest level never counts
    rows += column(2.0, (500.0, 5.0, 260.0), (300.0, 9.0, 230.0), (200.0, 12.0, 200.0))
    # only below 500 hPa, or without values
    rows += column(3.0, (700.0, 3.0, 270.0), (600.0, 4.0, 270.0), (300.0, 9.0, None), (200.0, None, 215.0))
    # two levels at one height: the one of smaller pressure stays
    rows += column(4.0, (300.0, 9.0, 100.0), (250.0, 9.0, 220.0), (200.0, 12.0, 219.0))
    random.Random(1).shuffle(rows)
    found = {r.latitude: (r.level, r.height and round(r.height), r.temperature)
             for r in tropopause(spark.createDataFrame(rows, LEVELS)).collect()}
    none = (None, None, None)
    assert found == {0.0: (200.0, 12000, 215.0), 1.0: (225.0, 11000, 222.0), 2.0: none, 3.0: none, 4.0: (250.0, 9000, 220.0)}


def test_regrid_keeps_constants_and_sums(spark):
    rng = random.Random(2)
    places = [(90.0, 0.0), (-90.0, 359.5), (0.0, 0.0), (2.5, 2.5), (2.0, 1.0), (-45.5, 180.0), (10.0, 100.0)]
    rows = [(JAN, la, lo, 7.0, None if la == 10 else rng.uniform(200, 300)) for la, lo in places]
    cells = spark.createDataFrame(rows, "date date, latitude double, longitude double, t2m double, sst double")
    boxes = regrid(cells, ["t2m", "sst"]).collect()
    area = lambda south, north: math.sin(math.radians(north)) - math.sin(math.radians(south))
    size = lambda b: area(b.latitude - 1.25, b.latitude + 1.25) * 2.5
    assert all(math.isclose(b.value, 7.0) for b in boxes if b.variable == "t2m")
    own = sum(v * area(max(la - 0.25, -90), min(la + 0.25, 90)) * 0.5 for _, la, _, _, v in rows if v is not None)
    assert math.isclose(own, sum(b.value * b.coverage * size(b) for b in boxes if b.variable == "sst" and b.value is not None))
    empty = [b for b in boxes if b.variable == "sst" and b.value is None]
    assert len(empty) == 4 and all(b.coverage == 0 for b in empty)
    # the cell on the equator at longitude 0 lies in four boxes, on both sides of each line
    assert {(b.latitude, b.longitude) for b in boxes if abs(b.latitude) < 2 and b.longitude in (1.25, 358.75)} == {
        (-1.25, 1.25), (-1.25, 358.75), (1.25, 1.25), (1.25, 358.75)}
    with pytest.raises(ValueError):
        regrid(cells, ["t2m"], 7)


def test_resolving_and_comparing_levels_share_one_exchange(spark, sf_small):
    plan = grids.tropopause_height_job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_rows_spread_by_block_move_once_and_give_the_same_boxes(spark):
    # made-up rows, each landed twice: poles, both sides of longitude 0, edges of boxes and blocks, no latitude, no longitude, no value
    places = [(a, b) for a in (-90.0, -60.0, -0.0, 0.5, 1.0, 30.0, 90.0, None) for b in (0.0, 0.5, 29.8, 30.0, 180.0, 359.9, None)]
    rows = [(a, b, dt.datetime(2000, month, 1), None, None, None, None if n % 5 == 0 else 270.0 + n, None, None, None, None, "made up",
             dt.datetime(2021, 1, 1)) for n, (a, b) in enumerate(places) for month in (1, 2)]
    landed = spark.createDataFrame(rows * 2, SURFACE_LANDED_SCHEMA)

    for step in (2.5, 20.0, 180.0):
        boxes = [regrid(resolve_surface(landed, ["t2m"], **spread), ["t2m"], step) for spread in ({}, {"spread": by_block(step)})]
        plain, dealt = ({tuple(r)[:4]: (r.value, r.coverage) for r in df.collect()} for df in boxes)
        assert boxes[1].count() == len(dealt) and dealt.keys() == plain.keys() and plain
        for key, (value, coverage) in plain.items():
            assert dealt[key] == (value if value is None else pytest.approx(value), pytest.approx(coverage))
    plan = boxes[1]._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 1
