"""Award-spend jobs over ``award_actions``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from climgrid.operators import awards as W
from climgrid.operators.spelling import grouping_effect, spelling_groups
from climgrid.session import scratch_path
from climgrid.sources.tables import award_actions

log = logging.getLogger(__name__)

# Name normalisation and amount parsing in SQL.
NORMALIZED_SQL = ("replace(replace(replace(replace(replace(recipient_name, ' AND ', ''), '&', ''), "
                  "'.', ''), ',', ''), ' ', '')")
TRIMMED_AMOUNT_SQL = r"regexp_replace(total_dollars_obligated, '^\s+|\s+$', '', 'g')"
AMOUNT_SQL = (f"CASE WHEN regexp_matches({TRIMMED_AMOUNT_SQL}, "
              r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') "
              f"THEN TRY_CAST({TRIMMED_AMOUNT_SQL} AS DECIMAL(28,2)) END")
DOMESTIC_SQL = "starts_with(country_of_product_or_service_origin, 'UNITED STATES')"
FOREIGN_SQL = ("country_of_product_or_service_origin IS NOT NULL AND NOT "
               "starts_with(country_of_product_or_service_origin, 'UNITED STATES')")


def normalize_name_job(spark: SparkSession, folder: str) -> DataFrame:
    return W.normalized_names(award_actions(spark, folder))


# Each distinct recipient name with its normalised form.
NORMALIZE_NAME_SQL = f"SELECT DISTINCT recipient_name, {NORMALIZED_SQL} AS normalized FROM award_actions"


def row_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return W.row_count(award_actions(spark, folder))


# Number of award rows.
ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM award_actions"


def distinct_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return W.distinct_count(award_actions(spark, folder))


# Distinct recipient names, NULL counted once.
DISTINCT_COUNT_SQL = "SELECT count(*) AS n_distinct FROM (SELECT DISTINCT recipient_name FROM award_actions)"


def normalization_effect_job(spark: SparkSession, folder: str) -> DataFrame:
    return W.normalization_effect(award_actions(spark, folder))


# Distinct names before and after normalisation, NULL counted once.
NORMALIZATION_EFFECT_SQL = (
    "SELECT b AS n_before, a AS n_after, b - a AS n_removed FROM "
    "(SELECT count(*) AS b FROM (SELECT DISTINCT recipient_name FROM award_actions)), "
    f"(SELECT count(*) AS a FROM (SELECT DISTINCT {NORMALIZED_SQL} FROM award_actions))")


def approx_distinct_recipients_job(spark: SparkSession, folder: str) -> DataFrame:
    return W.approx_distinct_recipients(award_actions(spark, folder))


def contract_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return W.contract_totals(award_actions(spark, folder))


# Rows and summed readable amounts over all award rows.
CONTRACT_TOTALS_SQL = (f"SELECT count(*) AS n_contracts, CAST(sum({AMOUNT_SQL}) AS DECIMAL(28,2)) "
                       "AS total_obligated FROM award_actions")


def contract_totals_by_origin_job(spark: SparkSession, folder: str) -> DataFrame:
    return W.contract_totals_by_origin(award_actions(spark, folder))


# Count and total for domestic and for foreign origin.
CONTRACT_TOTALS_BY_ORIGIN_SQL = (
    f"SELECT 'domestic' AS side, count(*) FILTER (WHERE {DOMESTIC_SQL}) AS n_contracts, "
    f"CAST(sum({AMOUNT_SQL}) FILTER (WHERE {DOMESTIC_SQL}) AS DECIMAL(28,2)) AS total_obligated "
    "FROM award_actions UNION ALL "
    f"SELECT 'foreign', count(*) FILTER (WHERE {FOREIGN_SQL}), "
    f"CAST(sum({AMOUNT_SQL}) FILTER (WHERE {FOREIGN_SQL}) AS DECIMAL(28,2)) FROM award_actions")


def filter_prefix_job(spark: SparkSession, folder: str, prefix: str = W.DOMESTIC_PREFIX) -> DataFrame:
    return W.filter_prefix(award_actions(spark, folder), prefix)


# Rows whose origin starts with 'UNITED STATES'.
FILTER_PREFIX_SQL = f"SELECT * FROM award_actions WHERE {DOMESTIC_SQL}"


def filter_not_prefix_job(spark: SparkSession, folder: str, prefix: str = W.DOMESTIC_PREFIX) -> DataFrame:
    return W.filter_not_prefix(award_actions(spark, folder), prefix)


# Rows with a non-NULL origin not starting with 'UNITED STATES'.
FILTER_NOT_PREFIX_SQL = f"SELECT * FROM award_actions WHERE {FOREIGN_SQL}"


def same_initial_job(spark: SparkSession, folder: str) -> DataFrame:
    return W.same_initial(award_actions(spark, folder))


# Normalised name and raw parent sharing their first character.
SAME_INITIAL_SQL = (
    f"SELECT {NORMALIZED_SQL} AS recipient_name, recipient_parent_name FROM award_actions "
    f"WHERE recipient_name IS NOT NULL AND recipient_parent_name IS NOT NULL "
    f"AND substring({NORMALIZED_SQL}, 1, 1) = substring(recipient_parent_name, 1, 1)")


def preview_rows_job(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return W.preview_rows(award_actions(spark, folder), n)


# The first twenty same-initial pairs by name, then parent.
PREVIEW_ROWS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY recipient_name COLLATE \"binary\", "
    "recipient_parent_name COLLATE \"binary\") AS INTEGER) AS rank, recipient_name, recipient_parent_name "
    f"FROM ({SAME_INITIAL_SQL}) ORDER BY rank LIMIT 20")


def recipient_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return W.recipient_totals(award_actions(spark, folder))


# Count and total per normalised recipient.
RECIPIENT_TOTALS_SQL = (
    f"SELECT {NORMALIZED_SQL} AS recipient, count(*) AS n_contracts, "
    f"CAST(sum({AMOUNT_SQL}) AS DECIMAL(28,2)) AS total_obligated FROM award_actions GROUP BY 1")


def top_recipients_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return W.top_recipients(award_actions(spark, folder), k)


# The ten recipients with the largest totals.
TOP_RECIPIENTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY total_obligated DESC, recipient COLLATE \"binary\") AS INTEGER) "
    "AS rank, recipient, n_contracts, total_obligated FROM (" + RECIPIENT_TOTALS_SQL + ") "
    "WHERE recipient IS NOT NULL AND total_obligated IS NOT NULL ORDER BY rank LIMIT 10")


def origin_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return W.origin_totals(award_actions(spark, folder))


# Count and total per origin as written, with its side.
ORIGIN_TOTALS_SQL = (
    "SELECT country_of_product_or_service_origin AS origin, "
    f"CASE WHEN country_of_product_or_service_origin IS NULL THEN NULL WHEN {DOMESTIC_SQL} THEN 'domestic' "
    "ELSE 'foreign' END AS side, count(*) AS n_contracts, "
    f"CAST(sum({AMOUNT_SQL}) AS DECIMAL(28,2)) AS total_obligated FROM award_actions GROUP BY 1")


def dedupe_award_actions_job(spark: SparkSession, folder: str) -> DataFrame:
    return W.dedupe_award_actions(award_actions(spark, folder))


# One row per action key.
DEDUPE_AWARD_ACTIONS_SQL = "SELECT DISTINCT * FROM award_actions"


def award_amount_quarantine_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Set aside rows with a missing or unreadable amount in their own table."""
    target = target or scratch_path(spark, "award_quarantine")
    W.amount_quarantine(award_actions(spark, folder)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Rows whose amount is missing or unreadable, with the reason.
AWARD_AMOUNT_QUARANTINE_SQL = (
    f"SELECT action_key, total_dollars_obligated, CASE WHEN {TRIMMED_AMOUNT_SQL} IS NULL OR "
    f"{TRIMMED_AMOUNT_SQL} = '' THEN 'missing' ELSE 'unparsable' END AS reason "
    f"FROM award_actions WHERE ({AMOUNT_SQL}) IS NULL")


def award_balances_job(spark: SparkSession, folder: str) -> DataFrame:
    return W.award_balances(award_actions(spark, folder))


# Per award: actions, dates, sums and the names on the latest action.
AWARD_BALANCES_SQL = (
    f"WITH a AS (SELECT *, {AMOUNT_SQL} AS amount, row_number() OVER (PARTITION BY award_piid ORDER BY action_date DESC, "
    "modification_number DESC, last_modified_date DESC, action_key DESC) AS place FROM (SELECT DISTINCT * FROM award_actions)) "
    "SELECT award_piid, count(*) AS n_actions, min(action_date) AS first_action_date, max(action_date) AS last_action_date, "
    "CAST(sum(amount) AS DECIMAL(28,2)) AS total_obligated, "
    "CAST(sum(amount) FILTER (WHERE amount < 0) AS DECIMAL(28,2)) AS deobligated, "
    "max(recipient_name) FILTER (WHERE place = 1) AS recipient_name, "
    "max(awarding_agency_name) FILTER (WHERE place = 1) AS awarding_agency_name FROM a GROUP BY award_piid")


def agency_year_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    return W.agency_year_spend(award_actions(spark, folder))


# Per fiscal year and agency, and per fiscal year for all agencies together.
AGENCY_YEAR_SPEND_SQL = (
    "WITH a AS (SELECT TRY_CAST(action_date AS DATE) AS day, awarding_agency_name AS agency, "
    f"{NORMALIZED_SQL} AS recipient, {AMOUNT_SQL} AS amount, {DOMESTIC_SQL} AS home, {FOREIGN_SQL} AS abroad FROM award_actions), "
    "b AS (SELECT *, CAST(year(day) + (month(day) >= 10)::INT AS INTEGER) AS fiscal_year FROM a), "
    "c AS (SELECT false AS every, * FROM b UNION ALL SELECT true, * REPLACE (NULL AS agency) FROM b), "
    "d AS (SELECT fiscal_year, every, agency, recipient, count(*) AS n, sum(amount) AS t, sum(amount) FILTER (WHERE home) AS h, "
    "sum(amount) FILTER (WHERE abroad) AS f FROM c GROUP BY ALL) "
    "SELECT fiscal_year, agency, CAST(sum(n) AS BIGINT) AS n_contracts, CAST(sum(t) AS DECIMAL(28,2)) AS total_obligated, "
    "CAST(sum(h) AS DECIMAL(28,2)) AS domestic_obligated, CAST(sum(f) AS DECIMAL(28,2)) AS foreign_obligated, "
    "count(*) AS n_recipients, (array_agg(recipient ORDER BY t DESC, recipient) "
    "FILTER (WHERE recipient IS NOT NULL AND t IS NOT NULL))[1] AS top_recipient FROM d GROUP BY fiscal_year, every, agency")


def group_spellings(spark: SparkSession, folder: str, threshold: float = 0.8, target: str | None = None) -> tuple[DataFrame, dict]:
    """Store every recipient name's spelling group; returns the stored groups and the distinct names before and after."""
    target = target or scratch_path(spark, "spelling_groups")
    spelling_groups(award_actions(spark, folder), threshold).write.mode("overwrite").parquet(target)
    groups = spark.read.parquet(target)
    effect = grouping_effect(groups).first().asDict()
    log.info("recipient spellings: %s", effect)
    return groups, effect


def recipient_spelling_groups_job(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    return group_spellings(spark, folder, threshold)[0]


# Names joined by chains of forms that share 0.8 of their runs of three characters, from all pairs of forms.
RECIPIENT_SPELLING_GROUPS_SQL = (
    "WITH RECURSIVE n AS (SELECT recipient_name, count(*) AS n_contracts, "
    + NORMALIZED_SQL.replace("recipient_name", "translate(recipient_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')")
    + " AS form FROM award_actions WHERE recipient_name IS NOT NULL GROUP BY recipient_name), "
    "f AS (SELECT form, list_distinct(list_transform(range(1, length(form) - 1), lambda i: substring(form, i, 3))) AS p "
    "FROM (SELECT DISTINCT form FROM n)), "
    "links AS (SELECT a.form AS a, b.form AS b FROM f a, f b WHERE a.form <> b.form AND len(a.p) > 0 AND len(b.p) > 0 "
    "AND len(list_intersect(a.p, b.p)) / len(list_distinct(list_concat(a.p, b.p))) >= 0.8), "
    "r AS (SELECT form, form AS other FROM f UNION SELECT r.form, links.b FROM r JOIN links ON r.other = links.a) "
    "SELECT recipient_name, group_name, n_contracts FROM n JOIN (SELECT form, min(other) AS group_name FROM r GROUP BY form) USING (form)")


# Every award row with its recipient name normalised.
CLEANED_AWARDS_SQL = (
    "SELECT action_key, award_piid, modification_number, action_date, last_modified_date, "
    f"awarding_agency_name, {NORMALIZED_SQL} AS recipient_name, recipient_parent_name, "
    "total_dollars_obligated, country_of_product_or_service_origin FROM award_actions")

# Count and total for all rows, domestic rows and foreign rows.
TOTALS_BY_SCOPE_SQL = (
    f"SELECT 'all' AS scope, count(*) AS n_contracts, CAST(sum({AMOUNT_SQL}) AS DECIMAL(28,2)) "
    "AS total_obligated FROM award_actions UNION ALL "
    + CONTRACT_TOTALS_BY_ORIGIN_SQL.replace("AS side", "AS scope"))
