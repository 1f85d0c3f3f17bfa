"""Mix sources to target weights by entropy balancing, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from climgrid.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 2
UNIT = 1 << 20
PARTS = 64
STARTS = 32


def n_words(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """Give each source (``source``, ``source_size``) its ``target`` and a number, ``place``.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words by weight. No target exceeds ``MOST_COPIES`` times
    the source's size; what is above goes to the others by weight. Filling the
    sources up in order of cap by weight finds that level in one pass. The table
    has one row per source.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * F.lit(float(MOST_COPIES))
    by_cap = W.orderBy(cap / F.col("weight"), "place")
    before = by_cap.rowsBetween(W.unboundedPreceding, -1)
    after = by_cap.rowsBetween(0, W.unboundedFollowing)
    level = ((F.lit(share) * F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (sizes.withColumn("place", F.row_number().over(order))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))).over(W.partitionBy()))
            .withColumn("target", F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)))
            .drop("weight", "level"))


def _exact(value: Column) -> Column:
    """Terms as whole thousandths: their sum is the same in whatever order tasks add them, and has room for 10^35 words."""
    return F.sum(F.round(value * 1000).cast("decimal(38,0)")).cast("double") / 1000


def tilts(counts: DataFrame, targets: DataFrame, rounds: int = 40, tolerance: float = 1e-4) -> DataFrame:
    """Per source the ``tilt`` with which its documents' rates meet the target.

    Of all rates from 0 to ``MOST_COPIES`` that give the source its words, those
    closest to 1 in relative entropy are ``exp(tilt * size)``, cut at the most
    copies. The tilt solves the convex dual. Each round is one aggregation over
    ``counts`` (place, size, docs), from which every source takes a Newton step on
    the logarithm of its words, or halves its bracket where the step leaves it.
    The state is one row per source and stays in Spark; the loop reads one number.
    """
    smallest = counts.where("size > 0").groupBy("place").agg(F.min("size").alias("least"))
    ratio = F.log(F.col("target") / F.col("source_size")) / F.col("least")
    state = (targets.where("source_size > 0 and target > 0").join(smallest, "place")
             .select("place", "target",
                     F.least(ratio, F.lit(0.0)).alias("low"),
                     F.when(ratio > 0, F.log(F.lit(float(MOST_COPIES))) / F.col("least")).otherwise(0.0).alias("high"),
                     F.when(F.col("target") >= MOST_COPIES * F.col("source_size"), F.lit(1e9)).otherwise(0.0).alias("tilt"))
             .checkpoint())
    for _ in range(rounds):
        rate = F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(1.0)))
        words = F.col("docs") * F.col("size") * F.least(rate, F.lit(float(MOST_COPIES)))
        slope = F.when(rate < MOST_COPIES, words * F.col("size")).otherwise(0.0)
        at = counts.join(state, "place").groupBy("place").agg(_exact(words).alias("words"), _exact(slope).alias("slope"))
        step = F.col("tilt") + F.log(F.col("target") / F.col("words")) * F.col("words") / F.col("slope")
        low = F.when(F.col("words") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("words") < F.col("target"), F.col("high")).otherwise(F.col("tilt"))
        done = F.abs(F.col("words") / F.col("target") - 1) <= tolerance
        state = (state.join(at, "place").withColumn("done", done)
                 .withColumn("next", F.when((F.col("slope") > 0) & (F.col("words") > 0), step))
                 .withColumn("low", low).withColumn("high", high)
                 .withColumn("tilt", F.when(F.col("done"), F.col("tilt"))
                             .when((F.col("next") > F.col("low")) & (F.col("next") < F.col("high")), F.col("next"))
                             .otherwise((F.col("low") + F.col("high")) / 2))
                 .select("place", "target", "low", "high", "tilt", "done").checkpoint())
        if state.where("not done").isEmpty():
            break
        state = state.drop("done")
    return state.select("place", "tilt")


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, doc_id: str = "doc_id",
        source: str = "source", text: str = "text") -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    Sizes are words. Rates from :func:`tilts` are rounded into 0, 1 or 2 copies
    by systematic sampling: along the documents of a source in order of size, a
    copy falls wherever the running sum of rates passes a whole number. So the
    copies follow the rates at every size. Of 32 places to start from, each source
    takes the one that brings it nearest its target. Running sums are built from
    cells of at most a 64th of the documents of one size class, so a source
    with most of the documents is still summed by many tasks. Everything that is
    rounded is a whole number: reruns agree. Documents without words are taken
    never. A null source is a source; a null id is kept as it is.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), n_words(text).alias("size")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share).checkpoint()
    placed = (sized.withColumnRenamed("source", "own").join(targets, F.col("own").eqNullSafe(F.col("source")))
              .drop("own"))
    counts = placed.groupBy("place", "size").agg(F.count(F.lit(1)).alias("docs")).checkpoint()

    rate = F.least(F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(1.0))), F.lit(float(MOST_COPIES)))
    cell = ["place", "class", "part"]
    rated = (placed.join(tilts(counts, targets), "place", "left")
             .withColumn("rate", F.when(F.col("size") > 0, F.round(rate * UNIT)).otherwise(0).cast("long"))
             .withColumn("rate", F.coalesce("rate", F.lit(0)))
             .withColumn("class", F.floor(4 * F.log2(F.col("size") + 1)))
             .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS).cast("long"))))
    cells = (rated.groupBy(*cell).agg(F.sum("rate").alias("held"))
             .withColumn("before", F.sum("held").over(W.partitionBy("place").orderBy("class", "part")) - F.col("held"))
             .drop("held"))
    run = F.sum("rate").over(W.partitionBy(*cell).orderBy("size", "doc_id").rowsBetween(W.unboundedPreceding, 0))
    summed = (rated.withColumn("run", run).join(cells, cell).withColumn("upto", F.col("before") + F.col("run"))
              .drop("before", "run", "tilt", "class").checkpoint())

    def copies(start):
        passed = lambda at: F.floor((at + start) / F.lit(UNIT))
        return passed(F.col("upto")) - passed(F.col("upto") - F.col("rate"))

    starts = [i * UNIT // STARTS for i in range(STARTS)]
    errors = [F.struct(F.abs(F.sum(F.col("size") * copies(F.lit(s))) - F.first("target")).alias("off"), F.lit(s).alias("start"))
              for s in starts]
    best = summed.groupBy("place").agg(F.array_min(F.array(*errors))["start"].alias("start"))
    everywhere = best.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    return (summed.join(everywhere, ["place", "part"]).withColumn("copies", copies(F.col("start")).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def take_mix(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents, columns unchanged, each as often as the mix takes it.

    Rows that repeat an id are each taken as often as the one taken most.
    """
    times = mixed.groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("times")).where("times > 0")
    return (docs.select("doc_id", F.struct(*docs.columns).alias("doc"))
            .join(times, F.col("doc_id").eqNullSafe(F.col("taken_id")))
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*"))
