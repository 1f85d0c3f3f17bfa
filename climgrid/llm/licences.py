"""Find licence paragraphs: a sparse n-gram classifier names the family, a template confirms it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.llm.rows import hashed_sample, slices, texts_of
from climgrid.session import ship_code

UNKNOWN = "unknown"
SHINGLE = 5
MIN_WORDS = 4
SIMILAR = 0.8
FEATURE_BITS = 18
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 or c == 10 else 32 for c in range(256)).lower()

#: Sentences of the standard notices and texts of public licences.
NOTICES = {
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "This project is licensed under the terms of the MIT license."),
    "Apache-2.0": ("you may not use this file except in compliance with the License. You may obtain a copy of the License at",),
    "GPL-2.0": ("it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
                "it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    "GPL-3.0": ("it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",),
    "LGPL-2.1": ("it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",),
    "LGPL-3.0": ("it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",),
    "AGPL-3.0": ("it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "EPL-2.0": ("are made available under the terms of the Eclipse Public License 2.0 which is available at",
                "are made available under the terms of the Eclipse Public License v2.0 which accompanies this distribution"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "Zlib": ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages",),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License.",),
    "CC-BY-SA-4.0": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",),
    "CC-BY-NC-4.0": ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
                "have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}
#: What follows "licensed under" in a sentence that only names the licence.
NAMES = {
    "MIT": ("the MIT License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GNU GPL v2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GNU GPL v3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "the GNU LGPL v2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the GNU LGPL v3"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the GNU AGPL v3"),
    "BSD": ("the BSD License", "the BSD 2-Clause License", "the BSD 3-Clause License"),
    "MPL-2.0": ("the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0"),
    "EPL-2.0": ("the Eclipse Public License 2.0", "the Eclipse Public License, version 2.0"),
    "ISC": ("the ISC License",),
    "Zlib": ("the zlib License",),
    "CC-BY-4.0": ("CC BY 4.0",),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal License"),
    "Unlicense": ("the Unlicense license",),
}
#: Identifiers of the families that have several or another one, as in "SPDX-License-Identifier: MIT".
IDENTIFIERS = {"BSD": ("BSD-2-Clause", "BSD-3-Clause")}
TEMPLATES = {
    family: (*notices, *(f"{verb} under {name}" for name in NAMES[family] for verb in ("licensed", "released", "distributed")),
             *(f"SPDX-License-Identifier: {name}" for name in IDENTIFIERS.get(family, (family,))))
    for family, notices in NOTICES.items()}


def _words(text: str | bytes) -> list[bytes]:
    return (text.encode() if isinstance(text, str) else text).translate(_PLAIN).split()


def _features(words: list[bytes]) -> np.ndarray:
    """Hashed words and pairs of neighbours; position i holds word i, then the pairs follow."""
    h = np.fromiter(map(crc32, words), np.uint64, len(words))
    pairs = (h[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[1:]) * np.uint64(0x9E3779B97F4A7C15)
    return (np.r_[h * np.uint64(0x9E3779B97F4A7C15), pairs] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _shingles(words: list[bytes], width: int = SHINGLE) -> dict[bytes, int]:
    """The runs of ``width`` words and where they start first."""
    return {b" ".join(words[i:i + width]): i for i in range(len(words) - width, -1, -1)}


@dataclass(frozen=True)
class Template:
    """The shingles of a sentence; one of four words is a single, shorter shingle."""

    size: int
    width: int
    shingles: dict[bytes, int]

    @classmethod
    def of(cls, text: str) -> Template:
        words = _words(text)
        width = min(SHINGLE, len(words))
        return cls(len(words), width, _shingles(words, width))


@dataclass(frozen=True)
class LicenceModel:
    """Weights by known feature and family, and the least chance that counts as a licence."""

    families: tuple[str, ...]
    column: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    least: float
    templates: dict[str, list[Template]]

    def chances(self, words: list[bytes]) -> np.ndarray:
        """Chance of each family and, last, of none of them."""
        known = self.column[_features(words)]
        score = self.bias + self.weights[np.unique(known[known >= 0])].sum(axis=0)
        score = np.exp(score - score.max())
        return score / score.sum()

    def confirmed(self, family: str, words: list[bytes]) -> tuple[float, int, int]:
        """Share of the best template's shingles that stand in the words, and where they start and end."""
        own = {width: _shingles(words, width) for width in {t.width for t in self.templates[family]}}
        best = 0.0, 0, 0
        for t in self.templates[family]:
            at = [own[t.width][shingle] for shingle in t.shingles.keys() & own[t.width].keys()]
            if at:
                best = max(best, (len(at) / len(t.shingles), min(at), max(at) + t.width), key=lambda b: (b[0], b[2] - b[1]))
        return best

    def notices(self, words: list[bytes]) -> Iterator[tuple[int, int, str, float, float]]:
        """(first word, last word, family, chance, similarity) of the notices in a short run of words.

        The classifier names the family and a template of it has to agree. The
        notice is then taken out and the rest judged again, until no licence is left.
        """
        place = list(range(len(words)))
        while words:
            chance = self.chances(words)
            best = int(chance[:-1].argmax())
            if 1 - chance[-1] < self.least:
                return
            similar, first, end = self.confirmed(self.families[best], words)
            if similar < SIMILAR:
                return
            yield place[first], place[end - 1], self.families[best], float(chance[best]), similar
            words, place = words[:first] + words[end:], place[:first] + place[end:]

    def scan(self, text: bytes) -> list[tuple[int, str, float, float]]:
        """(line, family, chance, similarity) of the licence notices of a text, by the line they start in.

        Single lines are judged first, then whole paragraphs, for notices wrapped
        over line ends. Both are read in overlapping stretches twice as long as the
        longest template, so a notice that starts in the first half of one stands
        whole in it; the others are left to the next stretch.
        Stretches where no four words follow each other as in a template cannot be
        confirmed and are passed over.
        """
        plain = text.translate(_PLAIN)
        words = plain.split()
        if len(words) < MIN_WORDS:
            return []
        pairs = self.column[_features(words)[len(words):]] >= 0
        at = np.flatnonzero(pairs[:-2] & pairs[1:-1] & pairs[2:])
        if not len(at):
            return []
        sizes = np.array([len(line.split()) for line in plain.split(b"\n")])
        line = np.repeat(np.arange(len(sizes)), sizes)
        paragraph = np.cumsum(sizes == 0)[line]
        step = max(t.size for known in self.templates.values() for t in known)
        found: dict[tuple[int, str], tuple[float, float]] = {}
        for unit in line, paragraph:
            own = at[(unit[at] == unit[at + MIN_WORDS - 1]) & ~np.isin(line[at], [n for n, _ in found])]
            last = -1
            for k in np.unique(np.r_[own // step, np.maximum(own // step - 1, 0)]).tolist():
                low, high, before = k * step, (k + 2) * step, last
                for u in np.unique(unit[own[(own >= low) & (own < high)]]).tolist():
                    start, end = (int(np.searchsorted(unit, u, side)) for side in ("left", "right"))
                    start, end = max(start, low), min(end, high)
                    for first, final, family, *scores in self.notices(words[start:end]):
                        if before < start + first < (k + 1) * step:
                            found.setdefault((int(line[start + first]), family), tuple(scores))
                            last = max(last, start + final)
        return [(*place, *scores) for place, scores in sorted(found.items())]


def fit_licences(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, fit_rows: int = 2_000,
                 rounds: int = 300, rate: float = 2.0, penalty: float = 1e-4, false_share: float = 0.001, seed: int = 7) -> LicenceModel:
    """Multinomial logistic regression over the n-grams of the templates.

    Each family learns from its templates, whole and with words lost and corpus
    words around them. The unknown class learns from paragraphs of at most
    ``fit_rows`` documents, those with the smallest hashed ids, that no template
    matches. Half of these are kept out to calibrate: the least chance that
    counts as a family is the one that at most ``false_share`` of them reach.
    """
    families = tuple(templates)
    compared = {f: [Template.of(t) for t in texts] for f, texts in templates.items()}
    shingles = {s for own in compared.values() for t in own for s in t.shingles}
    random = np.random.default_rng(seed)
    rows = hashed_sample(docs.select("doc_id", F.col("text").cast("string")), "doc_id", fit_rows).select("text").collect()
    paragraphs = [w for (t,) in rows for line in (t or "").split("\n") if (w := _words(line))]
    other = [w for w in paragraphs if shingles.isdisjoint(_shingles(w)) and shingles.isdisjoint(_shingles(w, MIN_WORDS))]
    filler = [w for p in other[:2000] for w in p] or [b"text"]
    examples, targets = [], []
    for k, family in enumerate(families):
        for text in templates[family]:
            words = _words(text)
            for n in range(40):
                kept = [w for w in words if n == 0 or random.random() > 0.05]
                around = [filler[i] for i in random.integers(0, len(filler), 2 * (n % 12))]
                examples.append(around[::2] + kept + around[1::2])
                targets.append(k)
    learned, held = other[::2], other[1::2]
    examples += learned + [[w] for s in shingles for w in s.split()]
    targets += [len(families)] * (len(examples) - len(targets))

    column = np.full(1 << FEATURE_BITS, -1, np.int64)
    vocabulary = np.unique(np.concatenate([_features(_words(t)) for texts in templates.values() for t in texts]))
    column[vocabulary] = np.arange(len(vocabulary))
    x = np.zeros((len(examples), len(vocabulary)), np.float32)
    for i, words in enumerate(examples):
        known = column[_features(words)]
        x[i, known[known >= 0]] = 1
    x, index, size = np.unique(np.c_[x, np.array(targets)], axis=0, return_inverse=False, return_index=True, return_counts=True)
    y = np.eye(len(families) + 1, dtype=np.float32)[x[:, -1].astype(int)]
    x, share = x[:, :-1], (size / size.sum()) ** 0.5
    share = (share / share.sum())[:, None].astype(np.float32)
    weights, bias = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
    for _ in range(rounds):
        score = x @ weights + bias
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - y) * share
        weights -= rate * (x.T @ error + penalty * weights)
        bias -= rate * error.sum(axis=0)
    model = LicenceModel(families, column, weights, bias, 0.0, compared)
    reached = [1 - float(model.chances(w)[-1]) for w in held]
    least = max(0.5, float(np.quantile(reached, 1 - false_share))) if reached else 0.5
    return LicenceModel(families, column, weights, bias, min(least, 0.9), compared)


def licence_paragraphs(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """(doc_id, paragraph, family, chance, similarity): each line of a text that grants or names a licence.

    Lines are numbered from 0; a notice wrapped over several lines counts for
    the one it starts in. The classifier must give a family its calibrated
    chance, and four fifths of the 5-word shingles of one of the family's
    templates must stand in the notice (templates of four words: all of it). Blank lines, also those with comment
    signs only, end a notice. Null texts have no lines.
    """
    ship_code()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    names = ["doc_id", "paragraph", "family", "chance", "similarity"]
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [(i, *found) for i, t in zip(part.column("doc_id").to_pylist(), texts_of(part.column("text")))
                        for found in model.scan(t)]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)], names)

    return texts.mapInArrow(scan, "doc_id long, paragraph int, family string, chance double, similarity double")
