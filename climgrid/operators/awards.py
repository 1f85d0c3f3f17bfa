"""Award-spend operators: name clean-up, counts, totals and filters.

All totals are single-pass conditional aggregates (``count_if`` and
``sum(CASE ...)``), so the domestic, foreign and overall figures share one
scan and one (map-side combined) aggregation. A recipient that holds a large
share of the rows is harmless: every grouping here is partial + final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climgrid.functions.text import TOTAL_TYPE, amount_problem, normalize_name, parse_amount, same_first_char

NAME = "recipient_name"
PARENT = "recipient_parent_name"
AMOUNT = "total_dollars_obligated"
ORIGIN = "country_of_product_or_service_origin"
DOMESTIC_PREFIX = "UNITED STATES"


def total_of(amount) -> F.Column:
    return F.sum(amount).cast(TOTAL_TYPE)


def distinct_with_null(col) -> F.Column:
    """Exact distinct count where NULL, if present, counts as one value."""
    col = F.col(col) if isinstance(col, str) else col
    return (F.count_distinct(col) + F.coalesce(F.max(col.isNull().cast("int")), F.lit(0))).cast("long")


def normalized_names(awards: DataFrame) -> DataFrame:
    """Each distinct recipient name (NULL included once) with its normalised form."""
    return awards.select(NAME).distinct().select(NAME, normalize_name(NAME).alias("normalized"))


def clean_names(awards: DataFrame) -> DataFrame:
    """Every row unchanged except ``recipient_name``, which is normalised."""
    return awards.select(*[normalize_name(c).alias(c) if c == NAME else F.col(c) for c in awards.columns])


def row_count(awards: DataFrame) -> DataFrame:
    return awards.agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_count(awards: DataFrame) -> DataFrame:
    return awards.agg(distinct_with_null(NAME).alias("n_distinct"))


def normalization_effect(awards: DataFrame) -> DataFrame:
    """Distinct names before and after normalisation in one aggregate."""
    counts = awards.agg(distinct_with_null(NAME).alias("n_before"),
                        distinct_with_null(normalize_name(NAME)).alias("n_after"))
    return counts.select("n_before", "n_after", (F.col("n_before") - F.col("n_after")).alias("n_removed"))


def approx_distinct_recipients(awards: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct names before and after normalisation.

    ``rsd`` is the relative standard deviation of each estimate; NULL adds one.
    """
    nulls = F.coalesce(F.max(F.col(NAME).isNull().cast("int")), F.lit(0))
    return awards.agg(
        (F.approx_count_distinct(NAME, rsd) + nulls).cast("double").alias("approx_before"),
        (F.approx_count_distinct(normalize_name(NAME), rsd) + nulls).cast("double").alias("approx_after"))


def is_domestic(prefix: str = DOMESTIC_PREFIX) -> F.Column:
    return F.col(ORIGIN).startswith(F.lit(prefix))


def is_foreign(prefix: str = DOMESTIC_PREFIX) -> F.Column:
    return F.col(ORIGIN).isNotNull() & ~F.col(ORIGIN).startswith(F.lit(prefix))


def filter_prefix(awards: DataFrame, prefix: str = DOMESTIC_PREFIX) -> DataFrame:
    """Rows whose origin starts with ``prefix`` (case-sensitive, untrimmed); NULL never passes."""
    return awards.where(is_domestic(prefix))


def filter_not_prefix(awards: DataFrame, prefix: str = DOMESTIC_PREFIX) -> DataFrame:
    """Rows whose origin is not NULL and does not start with ``prefix``."""
    return awards.where(is_foreign(prefix))


def contract_totals(awards: DataFrame) -> DataFrame:
    return awards.agg(F.count(F.lit(1)).alias("n_contracts"), total_of(parse_amount(AMOUNT)).alias("total_obligated"))


def _scoped_totals(awards: DataFrame, scopes: list[tuple[str, F.Column]], label: str) -> DataFrame:
    amount = parse_amount(AMOUNT)
    aggs = []
    for i, (_, cond) in enumerate(scopes):
        aggs += [F.count_if(cond).alias(f"n{i}"), total_of(F.when(cond, amount)).alias(f"t{i}")]
    one = awards.agg(*aggs)
    args = ", ".join(f"'{name}', n{i}, t{i}" for i, (name, _) in enumerate(scopes))
    return one.selectExpr(f"stack({len(scopes)}, {args}) AS ({label}, n_contracts, total_obligated)")


def contract_totals_by_origin(awards: DataFrame, prefix: str = DOMESTIC_PREFIX) -> DataFrame:
    """Two rows, domestic and foreign; NULL origins are on neither side."""
    return _scoped_totals(awards, [("domestic", is_domestic(prefix)), ("foreign", is_foreign(prefix))], "side")


def totals_by_scope(awards: DataFrame, prefix: str = DOMESTIC_PREFIX) -> DataFrame:
    """Three rows: all rows, domestic and foreign."""
    return _scoped_totals(awards, [("all", F.lit(True)), ("domestic", is_domestic(prefix)),
                                   ("foreign", is_foreign(prefix))], "scope")


def origin_totals(awards: DataFrame, prefix: str = DOMESTIC_PREFIX) -> DataFrame:
    """Per origin as written (NULL one group): side, count and total."""
    out = awards.groupBy(F.col(ORIGIN).alias("origin")).agg(
        F.count(F.lit(1)).alias("n_contracts"), total_of(parse_amount(AMOUNT)).alias("total_obligated"))
    side = (F.when(F.col("origin").isNull(), F.lit(None).cast("string"))
            .when(F.col("origin").startswith(F.lit(prefix)), F.lit("domestic")).otherwise(F.lit("foreign")))
    return out.select("origin", side.alias("side"), "n_contracts", "total_obligated")


def recipient_totals(awards: DataFrame) -> DataFrame:
    """Per normalised recipient (NULL one group): count and total obligated."""
    return awards.groupBy(normalize_name(NAME).alias("recipient")).agg(
        F.count(F.lit(1)).alias("n_contracts"), total_of(parse_amount(AMOUNT)).alias("total_obligated"))


def top_recipients(awards: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` recipients with the most dollars; ties by recipient ascending.

    ``orderBy(...).limit(k)`` plans a distributed top-k (each task keeps its
    best ``k``), so only ``k`` rows per task reach the final ordering.
    """
    totals = recipient_totals(awards).where(F.col("recipient").isNotNull() & F.col("total_obligated").isNotNull())
    top = totals.orderBy(F.col("total_obligated").desc(), F.col("recipient").asc()).limit(int(k))
    rank = F.row_number().over(Window.orderBy(F.col("total_obligated").desc(), F.col("recipient").asc()))
    return top.select(rank.cast("int").alias("rank"), "recipient", "n_contracts", "total_obligated")


def same_initial(awards: DataFrame) -> DataFrame:
    """Normalised name and raw parent name pairs that share their first character."""
    pairs = awards.select(normalize_name(NAME).alias(NAME), F.col(PARENT))
    return pairs.where(same_first_char(NAME, PARENT))


def preview_rows(awards: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` same-initial pairs by name then parent (code-point order), ranked."""
    pairs = same_initial(awards)
    top = pairs.orderBy(NAME, PARENT).limit(int(n))
    rank = F.row_number().over(Window.orderBy(NAME, PARENT))
    return top.select(rank.cast("int").alias("rank"), NAME, PARENT)


def dedupe_award_actions(awards: DataFrame) -> DataFrame:
    """One row per ``action_key``; rows sharing a key are identical copies."""
    return awards.dropDuplicates(["action_key"])


def award_balances(awards: DataFrame) -> DataFrame:
    """One row per award: its actions, net and taken-back dollars, dates, and the names on its latest action.

    Copies of an action count once. The latest action is the one with the largest
    date, then modification number, then last-modified date, then key.
    """
    amount = parse_amount(AMOUNT)
    latest = F.max_by(F.struct(NAME, "awarding_agency_name"),
                      F.struct("action_date", "modification_number", "last_modified_date", "action_key"))
    return (dedupe_award_actions(awards).groupBy("award_piid")
            .agg(F.count(F.lit(1)).alias("n_actions"), F.min("action_date").alias("first_action_date"),
                 F.max("action_date").alias("last_action_date"), total_of(amount).alias("total_obligated"),
                 total_of(F.when(amount < 0, amount)).alias("deobligated"), latest.alias("latest"))
            .select("award_piid", "n_actions", "first_action_date", "last_action_date", "total_obligated",
                    "deobligated", f"latest.{NAME}", "latest.awarding_agency_name"))


def fiscal_year(date) -> F.Column:
    """Year of a yyyy-MM-dd text, the next one from October on; NULL if it is no such date."""
    day = F.when(F.col(date).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col(date).try_cast("date"))
    return F.year(F.add_months(day, 3))


def agency_year_spend(awards: DataFrame) -> DataFrame:
    """Spending per fiscal year and agency, and per fiscal year over all agencies (agency NULL).

    Rows are first totalled per recipient, so that an agency or recipient with
    most of the rows is combined before any shuffle; recipients are then counted
    and ranked from those totals.
    """
    amount = parse_amount(AMOUNT)
    sums = ("total_obligated", "domestic_obligated", "foreign_obligated")
    per_agency = (awards.groupBy(fiscal_year("action_date").alias("fiscal_year"), F.lit(False).alias("every"),
                                 F.col("awarding_agency_name").alias("agency"), normalize_name(NAME).alias("recipient"))
                  .agg(F.count(F.lit(1)).alias("n_contracts"), total_of(amount).alias(sums[0]),
                       total_of(F.when(is_domestic(), amount)).alias(sums[1]),
                       total_of(F.when(is_foreign(), amount)).alias(sums[2])))
    overall = (per_agency.groupBy("fiscal_year", F.lit(True).alias("every"), F.lit(None).cast("string").alias("agency"), "recipient")
               .agg(F.sum("n_contracts").alias("n_contracts"), *[total_of(s).alias(s) for s in sums]))
    ranked = F.when(F.col("recipient").isNotNull() & F.col(sums[0]).isNotNull(), F.struct(-F.col(sums[0]), F.col("recipient")))
    return (per_agency.unionByName(overall).groupBy("fiscal_year", "every", "agency")
            .agg(F.sum("n_contracts").alias("n_contracts"), *[total_of(s).alias(s) for s in sums],
                 F.count(F.lit(1)).alias("n_recipients"), F.min_by("recipient", ranked).alias("top_recipient"))
            .drop("every"))


def amount_quarantine(awards: DataFrame) -> DataFrame:
    """Rows whose amount is missing or unreadable, with the reason."""
    reason = amount_problem(AMOUNT)
    return (awards.select("action_key", AMOUNT, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
