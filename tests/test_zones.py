"""Climate zones: made-up years of known kinds, missing months and reference SQL."""

import datetime as dt
import math

import pytest

from climgrid.operators.zones import DAYS, climate_zones
from climgrid.plans import zones

from .conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    assert_matches_sql(zones.climate_zones_job(spark, folder), folder, zones.CLIMATE_ZONES_SQL)


#: Zone: coldest and warmest month in °C, mm of rain in each month from January on. July is the warmest month.
YEARS = {
    "Af": (25, 27, [200] * 12),
    "Am": (25, 27, [300] * 8 + [40] + [300] * 3),
    "Aw": (24, 28, [0] * 4 + [200] * 6 + [0] * 2),
    "BWh": (14, 30, [2] * 12),
    "BSk": (-5, 22, [25] * 12),
    "Csa": (8, 26, [100, 90, 80, 60, 40, 15, 5, 15, 60, 100, 120, 110]),
    "Cwa": (5, 28, [10, 15, 20, 90, 150, 250, 300, 250, 120, 60, 20, 10]),
    "Cfb": (4, 18, [60] * 12),
    "Dfb": (-8, 19, [50] * 12),
    "Dwc": (-25, 13, [2, 2, 5, 15, 40, 70, 90, 80, 50, 15, 5, 3]),
    "Dfd": (-42, 14, [25] * 12),
    "ET": (-20, 6, [20] * 12),
    "EF": (-40, -5, [5] * 12),
}


def year(y, latitude, longitude, cold, hot, rain, shift=0):
    """Rows of one year; with a shift of six months the seasons are those of the southern half."""
    for i in range(12):
        t = (cold + hot) / 2 - (hot - cold) / 2 * math.cos(math.pi * i / 6)
        m = (i + shift) % 12
        yield latitude, longitude, dt.date(y, m + 1, 1), t + 273.15, rain[i] / 1000 / DAYS[m]


def test_known_climates_on_both_halves_of_the_globe(spark):
    rows = []
    for i, (cold, hot, rain) in enumerate(YEARS.values()):
        later = list(YEARS.values())[(i + 1) % len(YEARS)]
        for longitude, shift in ((0.0, 0), (1.0, 6)):
            rows += [*year(1990, float(i), longitude, cold, hot, rain, shift), *year(2000, float(i), longitude, *later, shift)]
    rows += [*year(1990, 50.0, 0.0, *YEARS["Cfb"]), *year(2000, 50.0, 0.0, *YEARS["Cfb"])]
    rows += [*year(1990, 51.0, 0.0, *YEARS["Cfb"]), *list(year(2000, 51.0, 0.0, *YEARS["Cfb"]))[1:]]
    table = spark.createDataFrame(rows, "latitude double, longitude double, date date, t2m double, tp double")
    found = {(r.latitude, r.longitude): (r.zone, r.later_zone, r.changed) for r in climate_zones(table, (1990, 1991), (2000, 2001)).collect()}
    names = list(YEARS)
    expected = {(float(i), lo): (z, names[(i + 1) % len(names)], True) for i, z in enumerate(names) for lo in (0.0, 1.0)}
    assert found == expected | {(50.0, 0.0): ("Cfb", "Cfb", False), (51.0, 0.0): ("Cfb", None, None)}
