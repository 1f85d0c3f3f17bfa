"""Award-spend operators on the hand-worked rows and on generated odd rows."""

from decimal import Decimal

from climgrid.operators import awards as W

COLUMNS = ("recipient_name string, recipient_parent_name string, total_dollars_obligated string, "
           "country_of_product_or_service_origin string, action_key string")
# Made-up award rows covering the normalisation and origin rules.
ROWS = [
    ("A AND B, INC.", "ALPHA", "100.50", "UNITED STATES", "k1"),
    ("A & B INC", "BETA", "-20.25", "UNITED STATES MINOR OUTLYING ISLANDS", "k2"),
    ("A and B", "alpha", "n/a", "CANADA", "k3"),
    ("SAND CO.", "SAND", "7", "united states", "k4"),
    (None, None, "5", None, "k5"),
]


def awards(spark, rows=ROWS):
    return spark.createDataFrame(rows, COLUMNS)


def test_counts_and_totals(spark):
    df = awards(spark)
    assert W.row_count(df).first()["n_rows"] == 5
    assert W.distinct_count(df).first()["n_distinct"] == 5
    eff = W.normalization_effect(df).first()
    assert (eff["n_before"], eff["n_after"], eff["n_removed"]) == (5, 4, 1)
    tot = W.contract_totals(df).first()
    assert (tot["n_contracts"], tot["total_obligated"]) == (5, Decimal("92.25"))
    sides = {r["side"]: (r["n_contracts"], r["total_obligated"]) for r in W.contract_totals_by_origin(df).collect()}
    assert sides == {"domestic": (2, Decimal("80.25")), "foreign": (2, Decimal("7.00"))}


def test_empty_side_gives_zero_and_null(spark):
    df = awards(spark, [r for r in ROWS if r[3] is None or r[3].startswith("UNITED STATES")])
    sides = {r["side"]: (r["n_contracts"], r["total_obligated"]) for r in W.contract_totals_by_origin(df).collect()}
    assert sides["foreign"] == (0, None)


def test_prefix_filters_are_disjoint_and_skip_null(spark):
    df = awards(spark)
    dom = {r["action_key"] for r in W.filter_prefix(df).collect()}
    fgn = {r["action_key"] for r in W.filter_not_prefix(df).collect()}
    assert dom == {"k1", "k2"} and fgn == {"k3", "k4"}
    assert {r["action_key"] for r in W.filter_prefix(df, "").collect()} == {"k1", "k2", "k3", "k4"}


def test_same_initial_and_preview(spark):
    df = awards(spark)
    pairs = sorted(tuple(r) for r in W.same_initial(df).collect())
    assert pairs == [("ABINC", "ALPHA"), ("SANDCO", "SAND")]
    prev = W.preview_rows(df, 1).collect()
    assert [(r["rank"], r["recipient_name"]) for r in prev] == [(1, "ABINC")]


def test_recipient_totals_and_top_k(spark):
    rows = ROWS + [("ZED", "Z", "100.50", "CANADA", "k6"), ("Y", "Y", "1000", "CANADA", "k7")]
    df = awards(spark, rows)
    totals = {r["recipient"]: (r["n_contracts"], r["total_obligated"]) for r in W.recipient_totals(df).collect()}
    assert totals["ABINC"] == (2, Decimal("80.25")) and totals[None] == (1, Decimal("5.00"))
    assert totals["AandB"] == (1, None)
    top = [(r["rank"], r["recipient"]) for r in W.top_recipients(df, 3).collect()]
    assert top == [(1, "Y"), (2, "ZED"), (3, "ABINC")]


def test_quarantine_matches_null_amounts(spark):
    rows = [("A", "A", t, "X", f"k{i}") for i, t in enumerate([None, "", " ", "n/a", "$1,234.56", " 12.50 ", "1E3"])]
    q = {r["action_key"]: r["reason"] for r in W.amount_quarantine(awards(spark, rows)).collect()}
    assert q == {"k0": "missing", "k1": "missing", "k2": "missing", "k3": "unparsable", "k4": "unparsable"}


def test_dedupe_keeps_one_row_per_key(spark):
    df = awards(spark, ROWS + ROWS[:2])
    out = W.dedupe_award_actions(df)
    assert out.count() == 5 and out.select("action_key").distinct().count() == 5


def test_approx_distinct_within_error(spark):
    rows = [(f"NAME {i % 700}", None, "1", "X", str(i)) for i in range(3000)] + [(None, None, "1", "X", "n")]
    est = W.approx_distinct_recipients(awards(spark, rows)).first()
    assert abs(est["approx_before"] - 701) <= 0.05 * 701
    assert abs(est["approx_after"] - 701) <= 0.05 * 701
