"""Grid reshaping, map layers and data-quality reports on small hand-made grids."""

import datetime as dt
import math

from pyspark.sql import functions as F

from climgrid.operators import mapdata as M
from climgrid.operators import quality as Q
from climgrid.operators import reshape as R

SCHEMA = "latitude double, longitude double, date date, t2m double"
D = dt.date(1998, 1, 1)


def field(spark):
    # longitudes 0, 90, 180, 270 hold 1, 2, NULL, 4 on one latitude; a second latitude misses a cell
    rows = [(10.0, 0.0, D, 1.0), (10.0, 90.0, D, 2.0), (10.0, 180.0, D, None), (10.0, 270.0, D, 4.0),
            (-10.0, 0.0, D, 5.0), (-10.0, 270.0, D, 6.0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_grid_to_rows_orders_west_to_east(spark):
    rows = {r["latitude"]: (r["row_index"], r["values"]) for r in R.grid_to_rows(field(spark), "t2m", D).collect()}
    assert rows[10.0] == (1, [None, 4.0, 1.0, 2.0])
    assert rows[-10.0] == (0, [None, 6.0, 5.0, None])


def test_flatten_inverts_grid_to_rows(spark):
    df = field(spark)
    grid = R.grid_to_rows(df, "t2m", D)
    flat = R.flatten_grid(grid, R.longitude_axis(df, D).scalar())
    assert flat.count() == 8
    again = {r["latitude"]: r["values"] for r in R.grid_to_rows(
        flat.withColumn("date", F.lit(D)).withColumnRenamed("value", "t2m"), "t2m", D).collect()}
    assert again == {r["latitude"]: r["values"] for r in grid.collect()}


def test_orient_grid_positions(spark):
    out = {(r["latitude"], r["longitude"]): (r["row_index"], r["col_index"])
           for r in R.orient_grid(field(spark), "t2m", D).collect()}
    assert out[(10.0, -180.0)] == (1, 0) and out[(-10.0, -90.0)] == (0, 1) and out[(10.0, 90.0)] == (1, 3)
    assert len(set(out.values())) == len(out)


def test_first_and_assembled_paths(spark):
    verts = spark.createDataFrame(
        [("coast", 1, 0, 0.0, 0.0), ("coast", 1, 1, 1.0, 1.0), ("coast", 3, 0, 2.0, 2.0),
         ("coast", 5, 0, 9.0, 9.0), ("country", 2, 1, 4.0, 4.0), ("country", 2, 0, 3.0, 3.0),
         ("country", 2, 2, 3.0, 3.0)],
        "layer string, path_id long, seq long, longitude double, latitude double")
    kept = M.first_paths(verts, 2)
    assert sorted(r["path_id"] for r in kept.collect()) == [1, 1, 2, 2, 2, 3]
    paths = {r["layer"]: r for r in M.assemble_paths(kept).collect()}
    x = paths["coast"]["x"]
    assert paths["coast"]["n_paths"] == 2 and x[:2] == [0.0, 1.0] and math.isnan(x[2]) and x[3] == 2.0
    assert math.isnan(x[4]) and len(x) == 5
    assert paths["country"]["y"][:3] == [3.0, 4.0, 3.0]


def test_combine_layers_keeps_every_row(spark):
    verts = spark.createDataFrame([("coast", 1, 0, 0.0, 0.0)],
                                  "layer string, path_id long, seq long, longitude double, latitude double")
    f = field(spark).select("latitude", "longitude", F.col("t2m").alias("anomaly"))
    out = M.combine_layers(f, verts)
    assert out.count() == 7 and out.where(F.col("layer") == "field").count() == 6


def test_label_and_bands(spark):
    cat = spark.createDataFrame([("t2m", "K", 3.0, 0.5), ("tp", "mm", 10.0, 1.0)],
                                "variable string, unit string, contour_limit double, contour_interval double")
    label = M.label_anomaly(cat, "t2m", 1, (1998, 2001), (1995, 1998)).first()
    assert label["title"] == "January t2m anomaly, 1998-2001 minus 1995-1998" and label["unit"] == "K"
    assert M.label_anomaly(cat, "zz", 2, (1, 2), (3, 4)).first()["unit"] is None
    an = spark.createDataFrame([(v,) for v in [-3.1, -3.0, 0.0, 2.9, 3.0]], "anomaly double")
    assert [r["band"] for r in M.contour_bands(an, cat, "t2m").collect()] == [0, 1, 7, 12, 13]


def test_grid_completeness_counts_missing_months(spark):
    rows = [(0.0, 0.0, dt.date(1990, 1, 1), 1.0), (0.0, 1.0, dt.date(1990, 1, 1), None),
            (0.0, 0.0, dt.date(1990, 3, 1), 1.0)]
    out = {r["date"]: tuple(r)[1:] for r in Q.grid_completeness(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {dt.date(1990, 1, 1): (2, 2, 0, 1), dt.date(1990, 2, 1): (0, 2, 2, 0),
                   dt.date(1990, 3, 1): (1, 2, 1, 0)}


def test_validation_reasons_sorted(spark):
    rows = [(95.0, 360.0, dt.datetime(1990, 1, 2), 9.97e36, "f", dt.datetime(2018, 1, 1)),
            (0.0, 0.0, dt.datetime(1990, 1, 1), float("nan"), "f", dt.datetime(2018, 1, 1))]
    df = spark.createDataFrame(rows, "latitude double, longitude double, time timestamp_ntz, t2m double, "
                                     "source_file string, landed_at timestamp_ntz")
    bad = df.withColumn("reasons", Q.violations(df, ("t2m",))).where(F.size("reasons") > 0).collect()
    assert len(bad) == 1 and bad[0]["reasons"] == ["fill:t2m", "latitude", "longitude", "time"]


def test_landing_audit_supersession(spark):
    t = dt.datetime(1990, 1, 1)
    rows = [(0.0, 0.0, t, "bulk", dt.datetime(2018, 1, 1)), (0.0, 0.0, t, "bulk", dt.datetime(2018, 1, 1)),
            (0.0, 1.0, t, "bulk", dt.datetime(2018, 1, 1)), (0.0, 0.0, t, "fix", dt.datetime(2018, 5, 1))]
    df = spark.createDataFrame(rows, "latitude double, longitude double, time timestamp_ntz, source_file string, "
                                     "landed_at timestamp_ntz")
    out = {r["source_file"]: (r["n_rows"], r["n_repeated"], r["n_superseded"])
           for r in Q.landing_audit(df).collect()}
    assert out == {"bulk": (3, 1, 1), "fix": (1, 0, 0)}
