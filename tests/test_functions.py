"""Column expressions on small hand-made rows, including odd values."""

import pytest
from pyspark.sql import functions as F

from climgrid.functions.grid import contour_band, display_units, index_to_month, month_index, unpack, wrap_longitude
from climgrid.functions.text import amount_problem, normalize_name, parse_amount, same_first_char


def col_values(spark, values, expr, dtype="double"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


def test_wrap_longitude(spark):
    got = col_values(spark, [0.0, 90.0, 179.75, 180.0, 359.75, 359.5], wrap_longitude)
    assert got == [0.0, 90.0, 179.75, -180.0, -0.25, -0.5]
    assert col_values(spark, got, wrap_longitude) == got


def test_display_units(spark):
    assert col_values(spark, [0.002], lambda c: display_units("tp", c)) == [2.0]
    assert col_values(spark, [0.002], lambda c: display_units("t2m", c)) == [0.002]
    df = spark.createDataFrame([("tp", 0.002), ("t2m", 0.002), ("tp", None)], "variable string, v double")
    assert [r[0] for r in df.select(display_units(F.col("variable"), F.col("v"))).collect()] == [2.0, 0.002, None]


def test_month_index_round_trip(spark):
    df = spark.createDataFrame([("1979-01-01",), ("1980-01-01",), ("2019-12-01",), ("1978-12-01",)], "d string")
    df = df.select(F.to_date("d").alias("d"))
    rows = df.select(month_index("d").alias("i"), "d").collect()
    assert [r["i"] for r in rows] == [0, 12, 491, -1]
    back = df.select(index_to_month(month_index("d")).alias("b"), "d").collect()
    assert all(r["b"] == r["d"] for r in back)


def test_contour_bands_t2m(spark):
    got = col_values(spark, [-3.1, -3.0, 0.0, 2.9, 3.0, None], lambda c: contour_band(c, 3.0, 0.5))
    assert got == [0, 1, 7, 12, 13, None]


def test_unpack_fill_is_null(spark):
    df = spark.createDataFrame([(0,), (4,), (-32767,)], "raw smallint")
    got = [r[0] for r in df.select(unpack("raw", F.lit(0.5), F.lit(270.0), F.lit(-32767).cast("smallint"))).collect()]
    assert got == [270.0, 272.0, None]


@pytest.mark.parametrize("name, expected", [
    ("A AND B, INC.", "ABINC"), ("A & B INC", "ABINC"), ("A and B", "AandB"), ("SAND CO.", "SANDCO"),
    (None, None), ("  LEADING", "LEADING"), ("NO BREAK", "NO BREAK"), ("ÉCOLE & FILS", "ÉCOLEFILS"),
])
def test_normalize_name(spark, name, expected):
    got = col_values(spark, [name], normalize_name, "string")[0]
    assert got == expected
    if got is not None:
        assert col_values(spark, [got], normalize_name, "string")[0] == got


@pytest.mark.parametrize("text, cents", [
    ("100.50", "100.50"), ("-20.25", "-20.25"), ("n/a", None), ("7", "7.00"), ("", None), (None, None),
    ("1.2346E+03", "1234.60"), ("$1,234.56", None), (" 12.50 ", "12.50"), ("12.500", "12.50"),
    ("12.345", "12.35"), ("-0.005", "-0.01"), ("0", "0.00"),
])
def test_parse_amount(spark, text, cents):
    got = col_values(spark, [text], parse_amount, "string")[0]
    assert (None if got is None else str(got)) == cents
    problem = col_values(spark, [text], amount_problem, "string")[0]
    assert (problem is None) == (cents is not None)


def test_amount_problem_reasons(spark):
    got = col_values(spark, [None, "", "  ", "n/a", "$1,234.56", "5"], amount_problem, "string")
    assert got == ["missing", "missing", "missing", "unparsable", "unparsable", None]


def test_same_first_char(spark):
    df = spark.createDataFrame([("ABINC", "ALPHA"), ("AandB", "alpha"), ("", ""), (None, "A"), (" X", " Y")],
                               "a string, b string")
    assert [r[0] for r in df.select(same_first_char("a", "b")).collect()] == [True, False, True, False, True]


def test_large_amounts_are_kept(spark):
    from climgrid.functions.text import amount_problem, parse_amount
    rows = spark.createDataFrame([("1e17",), ("123456789012345678.905",), ("n/a",)], "amount string")
    got = [tuple(map(str, r)) for r in rows.select(parse_amount("amount"), amount_problem("amount")).collect()]
    assert got == [("100000000000000000.00", "None"), ("123456789012345678.91", "None"), ("None", "unparsable")]


def test_nearest_cell_breaks_ties_by_the_smaller_longitude(spark):
    from climgrid.operators.subset import nearest_cells
    cells = spark.createDataFrame([(50.0, 4.0), (50.0, 4.5), (49.0, 4.0)], "latitude double, longitude double")
    assert nearest_cells(cells, [(50.0, 4.25), (50.0, 4.5)]) == [(50.0, 4.0), (50.0, 4.5)]
