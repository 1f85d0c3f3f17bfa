"""A training corpus from raw documents: five stages, each written before the next reads it.

Toxic documents go, one document of each group of near-duplicates stays,
documents that hold benchmark passages go, sources are mixed to their target
weights, and the result is shuffled into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climgrid.llm import contamination, mixing, sharding, simhash, toxicity
from climgrid.session import scratch_path
from climgrid.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, learned from the folder's labels, scores 0.5 or more."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, width=3, max_bits=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the folder's benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document 0, 1 or 2 times, so that the sources meet their target weights."""
    return mixing.take_mix(docs, mixing.mix(docs, weights=(3, 1, 2), share=1.5))


def into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document a random place: ``shard`` 0 to 15 and ``slot`` within it."""
    return sharding.shuffle_into_shards(docs, sharding.text_bytes(), shards=16)


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed_to_targets),
    ("sharding", into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result but the last is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
