"""Toxicity scores by logistic regression over hashed word n-grams, learned with FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from climgrid.llm.rows import keep_rows, labelled_texts, score_rows, slices, texts_of
from climgrid.session import ship_code

FEATURE_BITS = 20
#: ASCII letters to lower case; ASCII signs other than letters and digits to blanks.
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()
_CHUNK = 1 << 17


def features(text: bytes) -> np.ndarray:
    """Distinct hashed features of a text: words, pairs of neighbours, and pairs with one word skipped."""
    words = text.translate(_PLAIN).split()
    found = [np.empty(0, np.uint32)]
    for start in range(0, len(words), _CHUNK):
        part = words[start:start + _CHUNK + 2]
        h = np.fromiter(map(crc32, part), np.uint64, len(part))
        for key in (h * np.uint64(0x9E3779B97F4A7C15),
                    (h[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[1:]) * np.uint64(0x9E3779B97F4A7C15),
                    (h[:-2] * np.uint64(0x165667B19E3779F9) + h[2:]) * np.uint64(0xD6E8FEB86659FD93)):
            found.append((key >> np.uint64(64 - FEATURE_BITS)).astype(np.uint32))
    return np.concatenate(found)


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature, sorted, and a bias."""

    index: np.ndarray
    weight: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Chance that each text is toxic. A text without words gets the bias alone."""
        dense = np.zeros(1 << FEATURE_BITS, np.float32)
        dense[self.index] = self.weight
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            f = features(text)
            f = np.unique(f[dense[f] != 0])
            out[i] = self.bias + dense[f].sum(dtype=float)
        return 1 / (1 + np.exp(-np.clip(out, -35, 35)))


def ftrl(rows: list[tuple[np.ndarray, int]], epochs: int, alpha: float, beta: float, l1: float, l2: float) -> ToxicityModel:
    """One FTRL-proximal pass after another over (features, label) rows, in the order given.

    Each coordinate has its own learning rate, falling with the squared
    gradients it has seen, and L1 keeps rare or useless features at exactly zero.
    """
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    for _ in range(epochs):
        for f, label in rows:
            f = np.append(f, size)
            zf, nf = z[f], n[f]
            keep = np.where(np.arange(len(f)) == len(f) - 1, 0.0, l1)
            w = np.where(np.abs(zf) <= keep, 0.0, (np.sign(zf) * keep - zf) / ((beta + np.sqrt(nf)) / alpha + l2))
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[f] = zf + g - (np.sqrt(nf + g * g) - np.sqrt(nf)) / alpha * w
            n[f] = nf + g * g
    keep = np.append(np.full(size, l1), 0.0)
    w = np.where(np.abs(z) <= keep, 0.0, (np.sign(z) * keep - z) / ((beta + np.sqrt(n)) / alpha + l2))
    index = np.flatnonzero(w[:-1])
    return ToxicityModel(index.astype(np.uint32), w[index].astype(np.float32), float(w[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = 16_000, epochs: int = 3, alpha: float = 2.0,
                 beta: float = 1.0, l1: float = 12.0, l2: float = 0.1) -> ToxicityModel:
    """Learn from at most ``fit_rows`` labelled documents outside fold 0.

    FTRL is a sequential method, so one task learns from the bounded sample, as
    features hashed where the texts lie, and hands on the non-zero weights alone;
    a few thousand rows settle the weights of the words that matter. Rows are
    taken in the order of their hashed ids, so a rerun gives the same weights.
    Without labelled rows the model scores every text 0.5.
    """
    ship_code()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [np.unique(features(t)).tobytes() for t in texts_of(part.column("text"))]
                yield pa.record_batch([part.column("doc_id"), pa.array(sets, pa.binary()), part.column("label")],
                                      ["doc_id", "features", "label"])

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
        rows.sort(key=lambda row: (crc32(str(row[0]).encode()), row))
        model = ftrl([(np.frombuffer(found, np.uint32), label) for _, found, label in rows], epochs, alpha, beta, l1, l2)
        yield pa.record_batch([pa.array([model.index.tobytes()]), pa.array([model.weight.tobytes()]), pa.array([model.bias])],
                              ["place", "weight", "bias"])

    fitted = (labelled_texts(docs, labels, "toxic", fit_rows)
              .mapInArrow(hashed, "doc_id long, features binary, label int").repartition(1)
              .mapInArrow(learned, "place binary, weight binary, bias double").first())
    if fitted is None:
        return ftrl([], epochs, alpha, beta, l1, l2)
    return ToxicityModel(np.frombuffer(fitted.place, np.uint32), np.frombuffer(fitted.weight, np.float32), fitted.bias)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row, from its whole text; null counts as empty."""
    return score_rows(docs, "doc_id", "text", model.score)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows, columns unchanged, that score below the threshold."""
    return keep_rows(docs, "text", lambda texts: model.score(texts) < threshold)
