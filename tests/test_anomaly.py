"""Anomaly maps, means and series on hand-worked cells and generated fields."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from climgrid.operators import anomaly as A
from climgrid.operators.catalog import packed_monthly_values

SCHEMA = "latitude double, longitude double, date date, t2m double, tp double"


def januaries(spark, values, lon=200.0):
    rows = [(10.0, lon, dt.date(1979 + i, 1, 1), v, v / 1000.0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def one(df, col="anomaly"):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


def test_hand_worked_anomalies(spark):
    df = januaries(spark, [270.0, 272.0, 275.0, 279.0, 290.0])
    assert one(A.anomaly_map(df, "t2m", 1, (1981, 1983), (1979, 1981))) == 6.0
    assert abs(one(A.anomaly_map(df, "t2m", 1, (1981, 1983), (1979, 1981), inclusive_end=True)) - 9.0) < 1e-9
    assert one(A.anomaly_map(df, "t2m", 1, (1980, 1982), (1979, 1983))) == -0.5
    assert one(A.anomaly_map(df, "t2m", 1, (1981, 1981), (1979, 1981))) is None
    assert A.anomaly_map(df, "t2m", 1, (1979, 1979), (1979, 1979)).count() == 0


def test_longitude_wrapped_and_precipitation_in_mm(spark):
    df = januaries(spark, [270.0, 272.0, 275.0, 279.0, 290.0], lon=180.0)
    row = A.anomaly_map(df, "tp", 1, (1981, 1983), (1979, 1981)).collect()[0]
    assert row["longitude"] == -180.0
    assert abs(row["anomaly"] - 6.0) < 1e-9


def test_packed_values_give_the_same_map(spark):
    raws = [0, 4, 10, 18, 40]
    packed = spark.createDataFrame(
        [(10.0, 20.0, dt.datetime(1979 + i, 1, 1), "t2m", r) for i, r in enumerate(raws)]
        + [(10.0, 20.0, dt.datetime(1980, 1, 1), "t2m", 4)],
        "latitude double, longitude double, time timestamp_ntz, variable string, raw smallint")
    catalog = spark.createDataFrame([("t2m", "K", 3.0, 0.5, 0.5, 270.0, -32767)],
                                    "variable string, unit string, contour_limit double, contour_interval double, "
                                    "scale_factor double, add_offset double, fill_value smallint")
    monthly = packed_monthly_values(packed, catalog, "t2m")
    assert one(A.anomaly_map(monthly, "t2m", 1, (1981, 1983), (1979, 1981))) == 6.0


def test_seasonal_december_counts_toward_next_winter(spark):
    rows = []
    for year, base in [(1990, 0.0), (1991, 10.0)]:
        rows += [(0.0, 0.0, dt.date(year - 1, 12, 1), base, 0.0), (0.0, 0.0, dt.date(year, 1, 1), base, 0.0),
                 (0.0, 0.0, dt.date(year, 2, 1), base, 0.0)]
    rows += [(0.0, 0.0, dt.date(1991, 12, 1), 99.0, 0.0)]  # starts winter 1992, which is incomplete
    df = spark.createDataFrame(rows, SCHEMA)
    assert one(A.seasonal_anomaly(df, "t2m", "DJF", (1991, 1993), (1990, 1991))) == 10.0


def test_annual_anomaly_against_whole_record(spark):
    rows = [(0.0, 0.0, dt.date(1990, m, 1), 1.0, 0.0) for m in range(1, 13)]
    rows += [(0.0, 0.0, dt.date(1991, m, 1), 3.0, 0.0) for m in range(1, 13)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert one(A.annual_anomaly(df, "t2m", (1991, 1992))) == 1.0
    assert one(A.annual_anomaly(df, "t2m", (1991, 1992), (1990, 1991))) == 2.0


def test_field_difference_keeps_cells_of_either_month(spark):
    rows = [(0.0, 0.0, dt.date(1990, 1, 1), 5.0, 0.0), (0.0, 0.0, dt.date(1990, 2, 1), 3.0, 0.0),
            (1.0, 0.0, dt.date(1990, 1, 1), 5.0, 0.0), (2.0, 0.0, dt.date(1990, 2, 1), None, 0.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = {r["latitude"]: (r["a"], r["b"], r["difference"])
           for r in A.field_difference(df, "t2m", "1990-01-01", "1990-02-01").collect()}
    assert out == {0.0: (5.0, 3.0, 2.0), 1.0: (5.0, None, None), 2.0: (None, None, None)}


def test_monthly_anomalies_sum_to_zero_over_the_base(spark):
    rows = [(0.0, 0.0, dt.date(y, m, 1), float(y * m % 7), 0.0) for y in range(1990, 1995) for m in (1, 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = A.monthly_anomaly_series(df, "t2m", (1990, 1995))
    sums = out.groupBy(F.month("date")).agg(F.sum("anomaly").alias("s")).collect()
    assert all(abs(r["s"]) < 1e-9 for r in sums)


values = st.lists(st.floats(min_value=200, max_value=320, allow_nan=False, width=32), min_size=6, max_size=6)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=values, b=values, shift=st.floats(min_value=-50, max_value=50, allow_nan=False, width=32))
def test_laws_swap_negates_and_constants_cancel(spark, a, b, shift):
    rows = [(0.0, 0.0, dt.date(1990 + i, 1, 1), v, 0.0) for i, v in enumerate(a)]
    rows += [(5.0, 0.0, dt.date(1990 + i, 1, 1), v, 0.0) for i, v in enumerate(b)]
    df = spark.createDataFrame(rows, SCHEMA)
    fwd = {r[0]: r[1] for r in A.anomaly_map(df, "t2m", 1, (1993, 1996), (1990, 1993))
           .select("latitude", "anomaly").collect()}
    back = {r[0]: r[1] for r in A.anomaly_map(df, "t2m", 1, (1990, 1993), (1993, 1996))
            .select("latitude", "anomaly").collect()}
    shifted = {r[0]: r[1] for r in A.anomaly_map(df.withColumn("t2m", F.col("t2m") + shift), "t2m", 1,
                                                 (1993, 1996), (1990, 1993)).select("latitude", "anomaly").collect()}
    same = {r[0]: r[1] for r in A.anomaly_map(df, "t2m", 1, (1990, 1993), (1990, 1993))
            .select("latitude", "anomaly").collect()}
    for k in fwd:
        assert abs(fwd[k] + back[k]) < 1e-9
        assert abs(fwd[k] - shifted[k]) < 1e-6
        assert abs(same[k]) < 1e-9
