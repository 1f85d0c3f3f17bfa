"""Trends, weighted means, award balances and yearly spending against hand-worked values. All rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from climgrid.operators import awards, trend

AWARDS = ("action_key string, award_piid string, modification_number string, action_date string, last_modified_date string, "
          "awarding_agency_name string, recipient_name string, total_dollars_obligated string, country_of_product_or_service_origin string")


def test_trend_skips_missing_months_and_the_yearly_cycle(spark):
    rows = [(10.0, 200.0, dt.date(y, m, 1), 280.0 + 20 * m + 0.3 * (y - 2000)) for y in range(2000, 2010) for m in (1, 7)]
    rows += [(10.0, 200.0, dt.date(2003, 2, 1), None), (0.0, 10.0, dt.date(2003, 2, 1), 5.0), (5.0, 10.0, dt.date(2003, 2, 1), None)]
    found = trend.trend_maps(spark.createDataFrame(rows, "latitude double, longitude double, date date, t2m double"), ["t2m"])
    one, line = sorted(found.collect(), key=lambda r: r.n_months)
    assert (one.latitude, one.n_months, one.trend, one.trend_error) == (0.0, 1, None, None)
    assert (line.longitude, line.n_months) == (-160.0, 20)
    # squares about the mean: years 165, half-years 1.25 more; the anomalies follow the years alone
    assert line.trend == pytest.approx(3 * 165 / 166.25)
    assert line.trend_error == pytest.approx((9 * (165 - 165 ** 2 / 166.25) / 18 / 166.25) ** 0.5)


def test_belts_include_the_north_pole_and_weigh_by_area(spark):
    day = dt.date(2000, 1, 1)
    rows = [(90.0, day, 100.0), (60.0, day, 4.0), (0.0, day, 1.0), (-90.0, day, 7.0), (-60.0, day, None)]
    found = trend.belt_means(spark.createDataFrame(rows, "latitude double, date date, t double"), ["t"], 30, F.lit(None).cast("double"))
    means = {(r.lat_from, r.lat_to): (r.n_cells, r.plain_mean, r.weighted_mean and round(r.weighted_mean, 9)) for r in found.collect()}
    assert means == {(60.0, 90.0): (2, 52.0, 4.0), (0.0, 30.0): (1, 1.0, 1.0), (-90.0, -60.0): (1, 7.0, None),
                     (-60.0, -30.0): (0, None, None), (-90.0, 90.0): (4, 28.0, 2.0)}


def test_award_balances_and_yearly_spending(spark):
    first = ("k1", "A", "0", "2018-09-30", "2018-10-01", "X", "B AND C", "100", "UNITED STATES")
    rows = [first, first, ("k2", "A", "P00001", "2018-10-01", "2018-10-02", "X", None, "-30.5", "FRANCE"),
            ("k3", "B", "0", "2018-10-05", "2018-10-06", "Y", "D.", "n/a", None)]
    actions = spark.createDataFrame(rows, AWARDS)
    balances = {r[0]: tuple(r)[1:] for r in awards.award_balances(actions).collect()}
    assert balances == {"A": (2, "2018-09-30", "2018-10-01", Decimal("69.50"), Decimal("-30.50"), None, "X"),
                        "B": (1, "2018-10-05", "2018-10-05", None, None, "D.", "Y")}
    spend = {(r[0], r[1]): tuple(r)[2:] for r in awards.agency_year_spend(actions).collect()}
    abroad = (Decimal("-30.50"), None, Decimal("-30.50"))
    assert spend == {(2018, "X"): (2, Decimal(200), Decimal(200), None, 1, "BC"), (2018, None): (2, Decimal(200), Decimal(200), None, 1, "BC"),
                     (2019, "X"): (1, *abroad, 1, None), (2019, "Y"): (1, None, None, None, 1, None), (2019, None): (2, *abroad, 2, None)}
