"""Connected components of link tables that never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links ``a``-``b``; nodes share a root if links join them.

    Contraction: each node moves to the first of its neighbours and itself in a
    fixed order, and links between the places they moved to remain. The order
    alternates between the ids, which folds stars around their smallest node at
    once, and a new hash each time, which shortens chains by a constant factor.
    So the rounds grow with the logarithm of the longest chain. A node with many
    links is combined before the shuffle. Each round is checkpointed, and so are
    the links themselves: finding them may be the larger part of the work.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select("a", "b").checkpoint()
    moves = []
    while True:
        salt = F.lit(len(moves))
        order = (lambda c: F.xxhash64(c, salt)) if len(moves) % 2 else (lambda c: c)
        both = links.union(links.select("b", "a"))
        first = F.least(F.min(F.struct(order(F.col("b")).alias("o"), F.col("b").alias("node"))),
                        F.struct(order(F.col("a")).alias("o"), F.col("a").alias("node")))
        move = both.groupBy("a").agg(first.alias("to")).select(F.col("a").alias("node"), F.col("to.node").alias("root"))
        move = move.checkpoint()
        moves.append(move)
        links = (links.join(move.toDF("a", "ra"), "a").join(move.toDF("b", "rb"), "b")
                 .where("ra <> rb")
                 .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct().checkpoint())
        if links.isEmpty():
            break
    found = moves.pop()
    while moves:
        found = (moves.pop().toDF("node", "via").join(found.toDF("via", "root"), "via", "left")
                 .select("node", F.coalesce("root", "via").alias("root")))
    return found


def smallest_relatives(links: DataFrame) -> DataFrame:
    """(node, first) for every linked node: the smallest node that links join it to, itself included."""
    roots = connected_components(links)
    firsts = roots.groupBy("root").agg(F.min("node").alias("first"))
    return roots.join(firsts, "root").select("node", "first")
