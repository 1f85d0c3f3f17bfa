"""Small operators against rows worked out by hand. All rows are made up for the tests."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest

from climgrid.operators import anomaly, subset
from climgrid.operators.catalog import attach_variable_info
from climgrid.operators.reshape import list_variables
from climgrid.plans.quality import month_manifest

CELL = "latitude double, longitude double, date date, t2m double"


@pytest.fixture(scope="module")
def cell(spark):
    """One cell with a January a year and one February."""
    january = [(2000, 1.0), (2001, 2.0), (2002, None), (2003, 6.0)]
    rows = [(0.0, 190.0, dt.date(y, 1, 1), v) for y, v in january] + [(0.0, 190.0, dt.date(2001, 2, 1), 50.0)]
    return spark.createDataFrame(rows, CELL)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_period_mean_skips_missing_years_and_the_end_year(cell):
    assert rows_of(anomaly.period_mean(cell, "t2m", 1, (2000, 2003))) == [(0.0, 190.0, 1.5, 2)]
    assert rows_of(anomaly.period_mean(cell, "t2m", 1, (2002, 2003))) == [(0.0, 190.0, None, 0)]
    assert rows_of(anomaly.period_mean(cell, "t2m", 1, (2003, 2003))) == []


def test_climatology_has_a_mean_per_calendar_month(cell):
    assert rows_of(anomaly.monthly_climatology(cell, "t2m", (2000, 2004))) == [(0.0, 190.0, 1, 3.0, 3), (0.0, 190.0, 2, 50.0, 1)]
    assert rows_of(anomaly.monthly_climatology(cell, "t2m", (2000, 2002), [1])) == [(0.0, 190.0, 1, 1.5, 2)]


def test_one_variable_and_one_month_of_years(cell):
    assert rows_of(subset.select_variable(cell, "t2m")) == sorted([(r.date, 0.0, 190.0, r.t2m) for r in cell.collect()], key=repr)
    assert rows_of(subset.select_month_years(cell, "t2m", 1, (2001, 2003))) == [
        (dt.date(2001, 1, 1), 0.0, 190.0, 2.0), (dt.date(2002, 1, 1), 0.0, 190.0, None)]


def test_variables_are_the_columns_that_are_no_dimension(cell):
    assert rows_of(list_variables(cell, cell.columns, ("latitude", "longitude", "date"))) == [("t2m", 4, 1)]


def test_rows_without_a_catalog_entry_stay(spark):
    catalog = spark.createDataFrame([("t2m", "K", 3.0, 0.5, 0.01, 270.0, -32767)],
                                    "variable string, unit string, contour_limit double, contour_interval double, scale_factor double, "
                                    "add_offset double, fill_value int")
    rows = spark.createDataFrame([("t2m", 1), ("T2M", 2), (None, 3), ("t2m", 1)], "variable string, raw int")
    known = ("K", 3.0, 0.5, 0.01, 270.0, -32767)
    assert rows_of(attach_variable_info(rows, catalog)) == sorted(
        [("t2m", 1, *known), ("t2m", 1, *known), ("T2M", 2, *[None] * 6), (None, 3, *[None] * 6)], key=repr)


def test_manifest_lists_every_month_with_its_objects(spark):
    landed = spark.createDataFrame([(dt.datetime(2000, 12, 1), "a"), (dt.datetime(2000, 12, 1), "a"), (dt.datetime(2000, 12, 9), "b"),
                                    (dt.datetime(2001, 3, 1), "c")], "time timestamp_ntz, source_file string")
    assert rows_of(month_manifest(landed, "root", dt.date(2000, 12, 5), dt.date(2001, 2, 1))) == [
        (dt.date(2000, 12, 1), "root/2000-12.nc", 2), (dt.date(2001, 1, 1), "root/2001-01.nc", 0), (dt.date(2001, 2, 1), "root/2001-02.nc", 0)]
