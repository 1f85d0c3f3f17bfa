"""Resolving landed rows: latest usable value per key and variable, order-free."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from climgrid.functions.grid import SURFACE_VARIABLES
from climgrid.operators.resolve import by_month, resolve_pressure, resolve_surface, resolve_surface_months, zonal_means

FILL = 9.969209968386869e36
SCHEMA = ("latitude double, longitude double, time timestamp_ntz, t2m double, tp double, "
          "source_file string, landed_at timestamp_ntz")


def ts(s):
    return dt.datetime.fromisoformat(s)


# Made-up landed rows: a bulk object, a later fix, a repeated object and a NaN.
ROWS = [
    (10.0, 0.0, ts("1990-01-01"), 280.0, 0.001, "bulk", ts("2018-01-01")),
    (10.0, 0.0, ts("1990-01-01"), 280.0, 0.001, "bulk", ts("2018-01-01")),
    (10.0, 0.0, ts("1990-01-01"), 281.0, float("nan"), "fix", ts("2018-06-01")),
    (10.0, 0.0, ts("1990-01-01"), FILL, None, "late", ts("2019-01-01")),
    (10.0, 5.0, ts("1990-01-01"), 290.0, 0.002, "a_1", ts("2018-02-01")),
    (10.0, 5.0, ts("1990-01-01"), 291.0, None, "a_2", ts("2018-02-01")),
    (20.0, 5.0, ts("1990-02-01"), None, None, "b", ts("2018-02-01")),
]


def test_latest_usable_value_wins(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = {(r["latitude"], r["longitude"], r["date"]): (r["t2m"], r["tp"])
           for r in resolve_surface(df, ("t2m", "tp")).collect()}
    assert out[(10.0, 0.0, dt.date(1990, 1, 1))] == (281.0, 0.001)
    # equal landed_at: the larger source_file wins for t2m; tp only usable in a_1
    assert out[(10.0, 5.0, dt.date(1990, 1, 1))] == (291.0, 0.002)
    assert out[(20.0, 5.0, dt.date(1990, 2, 1))] == (None, None)
    assert len(out) == 3


def test_arrival_order_and_repeats_do_not_matter(spark):
    a = resolve_surface(spark.createDataFrame(ROWS, SCHEMA), ("t2m", "tp"))
    b = resolve_surface(spark.createDataFrame(list(reversed(ROWS)) * 2, SCHEMA).repartition(3), ("t2m", "tp"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_null_key_stops_the_job(spark):
    bad = ROWS + [(None, 0.0, ts("1990-01-01"), 1.0, 1.0, "x", ts("2018-01-01"))]
    df = spark.createDataFrame(bad, SCHEMA)
    with pytest.raises(Exception, match="NULL key"):
        resolve_surface(df, ("t2m",), strict_keys=True).collect()


def test_zonal_mean_skips_nulls(spark):
    rows = [(500.0, 0.0, float(lon), ts("1990-01-01"), v, "f", ts("2018-01-01"))
            for lon, v in [(0, 1.0), (90, 2.0), (180, None), (270, 6.0)]]
    rows += [(500.0, 10.0, 0.0, ts("1990-01-01"), None, "f", ts("2018-01-01"))]
    df = spark.createDataFrame(rows, "level double, latitude double, longitude double, time timestamp_ntz, "
                                     "t double, source_file string, landed_at timestamp_ntz")
    out = {r["latitude"]: r["t"] for r in zonal_means(resolve_pressure(df, ("t",)), ("t",)).collect()}
    assert out == {0.0: 3.0, 10.0: None}


def test_month_filter_pushes_time_range_into_scan(spark, sf_small):
    from climgrid.plans.climate import resolved_surface
    plan = resolved_surface(spark, sf_small, ["t2m"], dt.date(1995, 1, 1), dt.date(2001, 1, 1), [1])
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "GreaterThanOrEqual(time" in text and "LessThan(time" in text
    assert "ReadSchema: struct<latitude:double,longitude:double,time:timestamp_ntz,t2m:double," in text


def _made_up_rows(spark):
    """Two objects over six cells and five months, invented for the tests."""
    schema = "latitude double, longitude double, time timestamp_ntz, t2m double, source_file string, landed_at timestamp_ntz"
    return spark.createDataFrame([(float(c), 0.0, dt.datetime(1990, m, 1), float(c * m + o), f"object {o}", dt.datetime(2000, 1, 1 + o))
                                  for c in range(6) for m in range(1, 6) for o in range(2)], schema)


def test_cells_are_dealt_to_all_tasks_of_a_shuffle(spark):
    resolved = resolve_surface(_made_up_rows(spark), ("t2m",))
    assert resolved.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("resolve", [lambda rows: resolve_surface(rows, ("t2m",)), lambda rows: resolve_surface(rows, ("t2m",), spread=by_month(1))])
def test_more_rows_get_more_tasks(spark, monkeypatch, resolve):
    monkeypatch.setattr("climgrid.operators.resolve.ROWS_PER_TASK", 3)
    resolved = resolve(_made_up_rows(spark))
    assert resolved.rdd.getNumPartitions() == 20
    assert resolved.count() == 30


def test_resolved_months_stay_whole_for_storing(spark):
    rows = _made_up_rows(spark).withColumns({v: F.col("t2m") for v in SURFACE_VARIABLES if v != "t2m"})
    months = resolve_surface_months(rows)
    assert months.select("date", F.spark_partition_id()).distinct().count() == 5
    assert sorted(map(tuple, months.collect())) == sorted(map(tuple, resolve_surface(rows).collect()))
