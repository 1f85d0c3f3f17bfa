"""Groups of recipient names that are spelt alike.

Names are compared by their runs of three characters. Two names are linked when
the runs they share make up a given part of all their runs, and groups are what
links join. The join is exact and looks at no pair twice: a pair that is alike
enough must share one of the few rarest runs of either name, so only those are
joined on, each together with the lengths that a partner can have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.functions.text import normalize_name
from climgrid.operators.awards import NAME
from climgrid.operators.components import smallest_relatives

PIECE = 3
#: Keeps rounding from raising a least number of shared pieces above its true value.
ROUNDING = 1e-9
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def form_of(name) -> Column:
    """The name in capitals (ASCII letters only), without ' AND ', ampersands, periods, commas and spaces."""
    return normalize_name(F.translate(name, LOWER, UPPER))


def pieces_of(form) -> Column:
    """The distinct runs of three characters of a text; none of a shorter one."""
    form = F.col(form) if isinstance(form, str) else form
    starts = F.when(F.length(form) >= PIECE, F.sequence(F.lit(1), F.length(form) - (PIECE - 1))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(form, i, F.lit(PIECE))))


def rarest_first(forms: DataFrame) -> DataFrame:
    """(form, pieces) with the pieces ordered by how few forms hold them, then by themselves."""
    held = forms.select("form", F.explode(pieces_of("form")).alias("piece"))
    spread = held.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    ordered = F.array_sort(F.collect_list(F.struct("n", "piece")))
    return held.join(spread, "piece").groupBy("form").agg(F.transform(ordered, lambda p: p["piece"]).alias("pieces"))


def similar_forms(forms: DataFrame, threshold: float) -> DataFrame:
    """(a, b), a below b, for every two forms whose shared pieces are at least ``threshold`` of all their pieces.

    ``forms`` holds distinct texts in ``form``. With n pieces, a partner shares
    at least threshold * n of them, so one of the n - threshold * n + 1 rarest is
    among them, for either side. A partner has between threshold * n and
    n / threshold pieces. A pair counts where it meets at the first piece that
    both of these short lists hold. No more than that piece and those after it can
    be shared, which rules out most pairs that meet late, at common pieces, before
    their pieces are compared.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    least = lambda n: F.ceil(n * threshold - ROUNDING).cast("int")
    enough = lambda shared: shared / (F.col("size") + F.col("size_b") - shared) >= threshold
    size = F.size("pieces")
    listed = rarest_first(forms).select("form", "pieces", size.alias("size"), F.slice("pieces", F.lit(1), size - least(size) + 1).alias("rare"))
    listed = listed.checkpoint()
    short = listed.select(F.col("form").alias("a"), F.col("pieces").alias("pieces_a"), F.col("rare").alias("rare_a"),
                          F.col("size").alias("size"), F.posexplode("rare").alias("at", "piece"))
    long = (listed.select(F.col("form").alias("b"), F.col("pieces").alias("pieces_b"), F.col("rare").alias("rare_b"),
                          F.col("size").alias("size_b"), F.posexplode("rare").alias("at_b", "piece"))
            .withColumn("size", F.explode(F.sequence(F.greatest(F.lit(1), least(F.col("size_b"))), "size_b")))
            .where(enough(F.col("size_b") - F.col("at_b"))))
    alike = enough(F.size(F.array_intersect("pieces_a", "pieces_b")))
    possible = enough(F.col("size") - F.col("at"))
    once = (F.col("size") < F.col("size_b")) | (F.col("a") < F.col("b"))
    first = F.col("piece") == F.element_at(F.array_intersect("rare_a", "rare_b"), 1)
    return (short.join(long, ["piece", "size"]).where(possible & once & first & alike)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def spelling_groups(awards: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per recipient name as written: the name of its group, and its number of contracts.

    A group takes the smallest of its members' forms (see :func:`form_of`) as its
    name. Rows are counted per name first, so a recipient with most of the rows
    is one row from then on. Forms under three characters stand alone.
    """
    names = (awards.where(F.col(NAME).isNotNull()).groupBy(NAME).agg(F.count(F.lit(1)).alias("n_contracts"))
             .withColumn("form", form_of(NAME)))
    groups = smallest_relatives(similar_forms(names.select("form").distinct(), threshold))
    return (names.join(groups.toDF("form", "group_name"), "form", "left")
            .select(NAME, F.coalesce("group_name", "form").alias("group_name"), "n_contracts"))


def grouping_effect(groups: DataFrame) -> DataFrame:
    """Distinct names before and after grouping."""
    counts = groups.agg(F.count(F.lit(1)).alias("n_before"), F.count_distinct("group_name").alias("n_after"))
    return counts.select("n_before", "n_after", (F.col("n_before") - F.col("n_after")).alias("n_removed"))
