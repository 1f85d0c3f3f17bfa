"""Toxicity and quality scores: accuracy on rows kept out, and odd inputs. The insults are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from climgrid.llm import quality, toxicity
from climgrid.llm.rows import fold

DOCS = "doc_id long, text string, score string"
LABELS = "doc_id long, quality int, toxic int"


def corpus(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(1500):
        bad, poor = i % 5 == 0, i % 4 == 0
        text = [f"word{rng.randrange(300)}" for _ in range(rng.randrange(10, 80))]
        if bad:
            text[rng.randrange(len(text))] = rng.choice(["blorp", "Snarg!", "fimble"])
        rows.append((i, (" !! ".join(text).upper() if poor else " ".join(text)), "a clashing column"))
        labels.append((i, int(not poor), int(bad)))
    rows += [(2000, None, ""), (2001, "", ""), (None, "blorp", "")]
    labels += [(2000, None, None), (3000, 1, 1), (None, 1, 1)]
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)


def held_out_accuracy(scores, labels, label):
    rows = scores.join(labels, "doc_id").where((fold() == 0) & F.col(label).isNotNull()).select("score", label).collect()
    assert len(rows) > 200
    return np.mean([(r[0] >= 0.5) == bool(r[1]) for r in rows])


def test_toxicity_is_learned_and_toxic_rows_go(spark):
    docs, labels = corpus(spark)
    model = toxicity.fit_toxicity(docs, labels, l1=2.0)
    scores = toxicity.toxicity_scores(docs, model)
    assert scores.count() == docs.count()
    assert held_out_accuracy(scores, labels, "toxic") > 0.97
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and 1150 < kept.count() < 1260
    again = toxicity.fit_toxicity(docs.repartition(7), labels.repartition(3), l1=2.0)
    assert np.array_equal(again.weight, model.weight) and again.bias == model.bias


def test_quality_is_learned(spark):
    docs, labels = corpus(spark)
    scores = quality.quality_scores(docs, labels)
    assert held_out_accuracy(scores, labels, "quality") > 0.97
    assert scores.where("score is null or score < 0 or score > 1").count() == 0
    assert scores.count() == docs.count()


def test_without_labels_or_documents(spark):
    docs, labels = corpus(spark)
    none = labels.limit(0)
    assert {r.score for r in toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, none)).collect()} == {0.5}
    assert {r.score for r in quality.quality_scores(docs, none).collect()} == {0.5}
    assert quality.quality_scores(docs.limit(0), labels).count() == 0


def test_isotonic_curve_rises():
    raw, chance = quality.isotonic(np.array([0.1, 0.2, 0.3, 0.4]), np.array([1.0, 0, 3, 4]), np.array([4.0, 4, 4, 4]))
    assert np.allclose(raw, [0.15, 0.3, 0.4]) and np.allclose(chance, [0.125, 0.75, 1.0])
