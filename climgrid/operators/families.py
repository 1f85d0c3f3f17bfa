"""Follow recipients through their parents to the top of their corporate family."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.functions.text import parse_amount
from climgrid.operators.awards import AMOUNT, NAME, PARENT, total_of
from climgrid.operators.spelling import form_of
from climgrid.session import checkpoint_root


def latest_parents(awards: DataFrame) -> DataFrame:
    """(node, parent): each recipient's parent in its latest row that names one, both as compared forms."""
    parent = form_of(F.col(PARENT))
    order = F.struct(*(F.col(c).cast("string") for c in ("action_date", "last_modified_date", "action_key")), parent)
    return (awards.where(F.col(NAME).isNotNull() & F.col(PARENT).isNotNull())
            .groupBy(form_of(F.col(NAME)).alias("node")).agg(F.max_by(parent, order).alias("parent")))


def tops(links: DataFrame) -> DataFrame:
    """(node, top) for every node that has a parent other than itself; ``links`` has (node, parent), one row a node.

    The top has no parent or is its own. Where the way up runs in a circle, the top
    is the circle's smallest node. Every node looks twice as far up in each round,
    so the rounds grow with the logarithm of the longest way. Each is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    state = links.where("node <> parent").select(
        "node", F.col("parent").alias("at"), F.col("node").alias("least"), F.lit(False).alias("done")).checkpoint()
    moving, before, reach = state.count(), -1, 1
    # once a round brings nobody to a top, only circles are left; they are known when the reach covers them
    while moving and not (moving == before and reach >= moving):
        further = state.select(F.col("node").alias("at"), F.col("at").alias("next"), F.col("least").alias("least_there"),
                               F.col("done").alias("done_there"))
        ahead = state.where("not done").join(further, "at", "left").select(
            "node", F.coalesce("next", "at").alias("at"), F.least("least", "least_there").alias("least"),
            F.coalesce("done_there", F.lit(True)).alias("done"))
        state = state.where("done").unionByName(ahead).checkpoint()
        before, moving, reach = moving, state.where("not done").count(), 2 * reach
    circles = state.where("not done").select(F.col("node").alias("at"), F.col("least").alias("smallest"))
    return state.join(circles, "at", "left").select("node", F.coalesce("smallest", "at").alias("top"))


def recipient_families(awards: DataFrame) -> DataFrame:
    """(recipient, family, n_contracts, total_obligated) of every recipient form; rows without a recipient are one with nulls."""
    totals = awards.groupBy(form_of(F.col(NAME)).alias("recipient")).agg(
        F.count(F.lit(1)).alias("n_contracts"), total_of(parse_amount(AMOUNT)).alias("total_obligated"))
    found = tops(latest_parents(awards)).withColumnRenamed("node", "recipient")
    return totals.join(found, "recipient", "left").select(
        "recipient", F.coalesce("top", "recipient").alias("family"), "n_contracts", "total_obligated")


def family_totals(recipients: DataFrame) -> DataFrame:
    """Recipients, contracts and dollars of every family, from ``recipient_families``."""
    return recipients.groupBy("family").agg(
        F.count("recipient").alias("n_recipients"), F.sum("n_contracts").alias("n_contracts"),
        total_of("total_obligated").alias("total_obligated"))
