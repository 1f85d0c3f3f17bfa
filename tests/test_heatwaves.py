"""Marine heatwaves: hand-worked events, a brute-force search and reference SQL."""

import datetime as dt
import random

import pytest

from climgrid.operators.heatwaves import heatwaves
from climgrid.plans import heatwaves as plans

from .conftest import assert_matches_sql

COLUMNS = "latitude double, longitude double, date date, sst double"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    assert_matches_sql(plans.marine_heatwaves_job(spark, folder), folder, plans.MARINE_HEATWAVES_SQL)


def events(spark, values, cells):
    """Events of a table where January to December 2000 are the base, all at 10 degrees, and ``values`` follow."""
    base = [(la, lo, dt.date(2000, m, 1), 10.0) for la, lo in cells for m in range(1, 13)]
    rows = spark.createDataFrame(base + values, COLUMNS)
    found = heatwaves(rows, rows, base_years=(2000, 2001)).collect()
    return {(r.peak_date, r.peak_latitude, r.peak_longitude): tuple(r)[3:] for r in found}


def test_events_by_hand(spark):
    day = lambda m, y=2001: dt.date(y, m, 1)
    cells = [(la, lo) for la in (-1.0, 0.0, 1.0) for lo in (0.0, 90.0, 180.0, 270.0)]
    values = [(0.0, 0.0, day(12), 11.0), (0.0, 0.0, day(1, 2002), 12.0),        # over the turn of the year
              (0.0, 270.0, day(1, 2002), 12.0),                                 # across longitude 0, an equal peak
              (1.0, 270.0, day(1, 2002), 10.5), (1.0, 270.0, day(2, 2002), None),
              (1.0, 270.0, day(3, 2002), 10.25),                                # a month without a value parts it
              (-1.0, 180.0, day(1, 2002), 11.0),                                # touches by a corner only
              (0.0, 90.0, day(5), 10.0)]                                        # not above the threshold
    assert events(spark, values, cells) == {
        (day(1, 2002), 0.0, 0.0): (2.0, day(12), day(1, 2002), 3, 4),
        (day(3, 2002), 1.0, 270.0): (0.25, day(3, 2002), day(3, 2002), 1, 1),
        (day(1, 2002), -1.0, 180.0): (1.0, day(1, 2002), day(1, 2002), 1, 1)}
    assert events(spark, [], cells) == {}


def test_events_match_a_search_cell_by_cell(spark):
    rng = random.Random(3)
    lats, lons = [-10.0, 0.0, 10.0, 20.0], [0.0, 60.0, 120.0, 180.0, 240.0, 300.0]
    months = [dt.date(2001 + i // 12, i % 12 + 1, 1) for i in range(24)]
    warm = {(i, j, k): 10 + rng.random() for i in range(4) for j in range(6) for k in range(24) if rng.random() < 0.3}
    left, expected = set(warm), []
    while left:
        stack = [left.pop()]
        event = []
        while stack:
            i, j, k = stack.pop()
            event.append((i, j, k))
            for near in ((i + 1, j, k), (i - 1, j, k), (i, (j + 1) % 6, k), (i, (j - 1) % 6, k), (i, j, k + 1), (i, j, k - 1)):
                if near in left:
                    left.remove(near)
                    stack.append(near)
        i, j, k = max(event, key=warm.get)
        expected.append(((months[k], lats[i], lons[j]), (warm[i, j, k] - 10, months[min(e[2] for e in event)],
                        months[max(e[2] for e in event)], len({e[:2] for e in event}), len(event))))
    values = [(lats[i], lons[j], months[k], v) for (i, j, k), v in warm.items()]
    assert events(spark, values, [(la, lo) for la in lats for lo in lons]) == dict(expected)
