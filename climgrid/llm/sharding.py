"""Shuffle a corpus into shards in two passes, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from climgrid.session import checkpoint_root

def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of the text (null has none), plus one for the end of the record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffle_into_shards(records: DataFrame, size: Column, shards: int = 16, seed: int = 7,
                        bucket_bytes: int = 16 << 20) -> DataFrame:
    """Put every record at a uniformly random place: adds ``shard`` (from 0) and ``slot`` (gapless from 0).

    The first pass numbers the records and scatters them by a seeded hash of
    their number into as many buckets as hold ``bucket_bytes`` each, by ``size``.
    So copies of a record, and records without an id, spread like any others. The
    second pass gathers each bucket in one task and gives it a Fisher-Yates shuffle.
    The buckets laid end to end are the shuffled corpus, cut into shards whose row
    counts differ by one at most; a bucket's rows go to one shard, or to two at a
    cut. The numbered records are checkpointed, buckets are sorted before the
    shuffle, and the shuffle is seeded, so a task that runs again gives the same
    order. Existing columns named ``shard`` or ``slot`` are replaced.
    """
    checkpoint_root(records.sparkSession)
    columns = [c for c in records.columns if c not in ("shard", "slot")]
    numbered = records.select(F.monotonically_increasing_id().alias("number"), size.alias("size"),
                              F.struct(*columns).alias("record")).checkpoint()
    total = numbered.agg(F.sum("size")).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    at = F.xxhash64(F.lit(seed), F.col("number"))
    bucket = F.pmod(at, F.lit(buckets))
    starts = (numbered.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("start", F.sum("n").over(W.orderBy("bucket")) - F.col("n"))
              .withColumn("rows", F.sum("n").over(W.partitionBy())).drop("n"))
    mixed = (numbered.select(bucket.alias("bucket"), F.struct(at.alias("at"), "number", "record").alias("row"))
             .repartition(2 * buckets, "bucket")
             .groupBy("bucket").agg(F.sort_array(F.collect_list("row")).alias("rows_of"))
             .sortWithinPartitions("bucket")
             .select("bucket", F.posexplode(F.shuffle("rows_of", seed)).alias("place", "row")))
    at, each, more = F.col("start") + F.col("place"), F.floor(F.col("rows") / shards), F.col("rows") % shards
    long_part = more * (each + 1)
    in_long = at < long_part
    return (mixed.join(starts, "bucket")
            .select(*(F.col("row")["record"][c].alias(c) for c in columns),
                    F.when(in_long, F.floor(at / (each + 1))).otherwise(more + F.floor((at - long_part) / each)).cast("int").alias("shard"),
                    F.when(in_long, at % (each + 1)).otherwise((at - long_part) % each).cast("long").alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in the order of their slots within each file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
