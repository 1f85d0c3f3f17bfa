"""The operators of this package over a folder of tables, with production settings.

Each function takes a session and the folder that holds ``documents``,
``embeddings``, ``pages``, ``benchmark`` and ``labels``, and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.llm import (contamination, licences, mixing, negatives, personal_data, quality, repeats, sharding, simhash, toxicity, urls,
                          vectors, whitening)
from climgrid.llm.rows import fold
from climgrid.llm.steps import in_steps, is_finite
from climgrid.sources.tables import read_table

#: Canonical URLs and what becomes of pages under them.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document: shingles of 3 words, links at 3 bits or fewer."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), width=3, max_bits=3)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the edits between them."""
    return contamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 16 shards of equal row counts, with size and CRC-32 of the text put there."""
    docs = read_table(spark, folder, "documents")
    return sharding.shuffle_into_shards(docs, sharding.text_bytes(), shards=16).select(
        "doc_id", sharding.text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document: sources weigh 3, 1, 2 in turn and share 150% of all words."""
    mixed = mixing.mix(read_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside fold 0."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many an earlier passage of 20 words or more repeats, and a digest of the rest."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding: equal label and a cosine of 0.98 or more."""
    return vectors.near_duplicates(read_table(spark, folder, "embeddings"), threshold=0.98)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside fold 0."""
    scores = quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scores.select("doc_id", (fold() == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page; pages that no rule covers are allowed."""
    listed = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return urls.judge_urls(pages, listed).select("page_id", "host", "path", "rule", "verdict")


def licence_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a document that grants or names a licence, with its family."""
    docs = read_table(spark, folder, "documents")
    return licences.licence_paragraphs(docs, licences.fit_licences(docs))


def hard_negative_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Three hard negatives for each of five positives of every 50th embedding, on whole steps of 1/256.

    Every seventh vector's label moves on by one, so that neighbours of another label exist.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, folder, "embeddings").where(is_finite("embedding")).select(
        "vec_id", moved.alias("label"), in_steps("embedding").alias("vector"))
    whole = lambda score: F.col(score).cast("long").alias(score)
    return negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0).select(
        "anchor_id", "positive_id", "rank", "negative_id", whole("positive_score"), whole("negative_score"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components of all, at unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), components=4)


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    base = ("email", "ip", "card", "phone")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return personal_data.personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(personal_data.listed(of(*base)).cast("binary"), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"))
