"""Jobs over corporate families of award recipients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climgrid.operators.families import family_totals, recipient_families
from climgrid.plans.awards import AMOUNT_SQL, NORMALIZED_SQL
from climgrid.session import scratch_path
from climgrid.sources.tables import award_actions


def corporate_families_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store every recipient with its family under ``target``, and return the totals by family."""
    target = target or scratch_path(spark, "recipient_families")
    recipient_families(award_actions(spark, folder)).write.mode("overwrite").parquet(target)
    return family_totals(spark.read.parquet(target))


def _form_sql(column: str) -> str:
    upper = f"translate({column}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    return NORMALIZED_SQL.replace("recipient_name", upper)


# Every way up is walked step by step; it ends at a form without a parent, or in a circle of forms that reach themselves.
CORPORATE_FAMILIES_SQL = (
    f"WITH RECURSIVE a AS (SELECT {_form_sql('recipient_name')} AS form, {_form_sql('recipient_parent_name')} AS parent, "
    f"{AMOUNT_SQL} AS amount, struct_pack(a := action_date::VARCHAR, b := last_modified_date::VARCHAR, c := action_key::VARCHAR) "
    "AS place FROM award_actions), "
    "up AS (SELECT * FROM (SELECT form, arg_max(parent, struct_pack(p := place, q := parent)) AS parent FROM a "
    "WHERE form IS NOT NULL AND parent IS NOT NULL GROUP BY form) WHERE form <> parent), "
    "r AS (SELECT form, parent AS place FROM up UNION SELECT r.form, up.parent FROM r JOIN up ON r.place = up.form), "
    "ends AS (SELECT form, place FROM r WHERE place NOT IN (SELECT form FROM up) OR place IN (SELECT form FROM r WHERE form = place)), "
    "tops AS (SELECT form, min(place) AS top FROM ends GROUP BY form) "
    "SELECT coalesce(top, form) AS family, count(DISTINCT form) AS n_recipients, count(*) AS n_contracts, "
    "CAST(sum(amount) AS DECIMAL(28,2)) AS total_obligated FROM a LEFT JOIN tops USING (form) GROUP BY 1")
