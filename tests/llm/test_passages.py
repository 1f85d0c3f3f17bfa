"""Repeated passages, benchmark passages and licence lines in small made-up texts."""

import random
import tracemalloc

from climgrid.llm import contamination, licences, repeats

DOCS = "doc_id long, text string, anchors string"


def words(rng, n, size=400):
    return [f"word{rng.randrange(size)}" for _ in range(n)]


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(2)
    passage, texts = words(rng, 55), [None, "", "one two", " ".join(["again"] * 60), " ".join(["a", "b"] * 40)]
    for i in range(40):
        text = words(rng, rng.randrange(5, 120))
        if i % 3 == 0:
            text += passage[rng.randrange(30):] + words(rng, 30)
        texts.append("\n ".join(text))
    texts += texts[8:12] + [" ".join(words(rng, 19))] * 2
    rows = [(i * 3, t, "a clashing column") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([*rows, (None, texts[9], "no id")], DOCS).repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(docs).collect()}
    seen, expected = set(), {}
    for i, text, _ in sorted(rows):
        own = (text or "").split()
        gone = set()
        for k in range(len(own) - 19):
            if (window := tuple(own[k:k + 20])) in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[i] = len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)
    expected[None] = len(texts[9].split()), 0, " ".join(texts[9].split())
    assert found == expected
    assert sum(n for _, n, _ in expected.values()) > 500


def test_texts_that_share_an_id_keep_their_own_words(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(1, passage), (2, "a b " + passage), (2, "short one"), (2, "short one"), (2, None), (3, passage)]
    docs = spark.createDataFrame([(*r, "") for r in rows], DOCS).repartition(3)
    found = sorted((r.doc_id, r.text) for r in repeats.remove_repeats(docs).collect())
    assert found == [(1, passage), (2, ""), (2, "a b"), (2, "short one"), (2, "short one"), (3, "")]


def test_no_documents(spark):
    empty = spark.createDataFrame([], DOCS)
    assert repeats.remove_repeats(empty).count() == 0
    benchmark = spark.createDataFrame([(1, "x" * 100)], "item_id long, text string")
    assert contamination.contaminated(empty, benchmark).count() == 0


def test_benchmark_passages_are_found_despite_edits(spark):
    rng = random.Random(8)
    say = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    items = [(i, say(30)) for i in range(20)] + [(90, None), (91, "zzz"), (92, "")]
    rows, planted = [(0, None, ""), (1, "", ""), (2, say(4000), "")], set()
    for i, text in items[:20]:
        noisy = list(text)
        for place in range(20, len(noisy), 25):
            noisy[place] = "#"
        for form in (text, text.upper().replace(" ", "\n"), "".join(noisy), text[:100]):
            planted.add((len(rows), i))
            rows.append((len(rows), f"{say(rng.randrange(1, 60))} {form} {say(9)}", ""))
        rows.append((len(rows), f"{say(50)} {text[:40]} {say(50)}", ""))
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.contaminated(docs, benchmark).collect()} == planted
    kept = contamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {d for d, _ in planted}
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_a_passage_is_found_wherever_it_starts():
    rng = random.Random(5)
    say = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n)).encode()
    items = [(7, say(300)), (8, say(81)), (9, say(1000))]
    index = contamination.PassageIndex.build(items)
    for item, text in items:
        pieces = [text[i:i + 80] for i in range(len(text) - 79)]
        worn = [p[:9] + b"#" + p[10:30] + p[31:50] + b"##" + p[50:70] + b"##" + p[72:] for p in pieces]
        for edits, forms in ((0, pieces), (6, worn)):
            found = index.search([say(rng.randrange(200)) + p + say(50) for p in forms])
            assert sorted(found[0].tolist()) == list(range(len(forms)))
            assert set(found[1].tolist()) == {item} and max(found[2]) <= edits
    assert not len(index.search([say(90) + items[0][1][i:i + 60] + say(90) for i in range(200)])[0])


def test_short_items_are_found_word_for_word():
    index = contamination.PassageIndex.build([(1, b"Forty two"), (2, b"forty"), (3, b"?!"), (4, b"the quick answer is forty two")])
    texts = [b"It is forty\n TWO.", b"fortytwo forty-twos", b"so the quick answer is forty two!", b"", b"two forty"]
    found = sorted(zip(*(column.tolist() for column in index.search(texts))))
    assert found == [(0, 1, 0), (0, 2, 0), (1, 2, 0), (2, 1, 0), (2, 2, 0), (2, 4, 0), (4, 2, 0)]


def test_repetitive_texts_take_little_memory():
    rng = random.Random(9)
    say = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n)).encode()
    item = say(200)
    index = contamination.PassageIndex.build([(1, b"=" * 300), (2, item), (3, b"+-----" * 40)])
    tracemalloc.start()
    found = index.search([b"=" * 4_000_000 + item[20:120] + b"=" * 90, b"+-----" * 100_000, b"=" * 60 + say(90)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(zip(*(column.tolist() for column in found))) == [(0, 1, 0), (0, 2, 0), (1, 3, 0)]
    assert peak < 500 << 20


def test_licence_lines_are_named_and_confirmed(spark):
    rng = random.Random(1)
    filler = [" ".join(words(rng, 12)) for _ in range(200)]
    rows = [(i, "\n".join(rng.sample(filler, 5)), "") for i in range(60)] + [(60, None, ""), (61, "", "")]
    rows += [(100 + i, f"{filler[i]}\n{texts[0]}\n{filler[i + 1]}", "") for i, texts in enumerate(licences.TEMPLATES.values())]
    rows += [(200, "the license of the driver was lost", ""), (201, "released under pressure by the work", "")]
    docs = spark.createDataFrame(rows, DOCS)
    found = licences.licence_paragraphs(docs, licences.fit_licences(docs)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(100 + i, 1, f) for i, f in enumerate(licences.TEMPLATES)}


#: How the standard texts begin, in the lines they are usually wrapped to.
WRAPPED = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
}


def test_wrapped_licence_texts_are_found(spark):
    rng = random.Random(3)
    filler = [" ".join(words(rng, 12)) for _ in range(200)]
    rows, planted = [(i, "\n".join(rng.sample(filler, 5)), "") for i in range(60)], set()
    for family, text in WRAPPED.items():
        start = 1 if family == "GPL-3.0" else 0
        for sign in ("", "# ", " * "):
            lines = [sign + line for line in text.split("\n")]
            planted |= {(len(rows), 2 + start, family), (len(rows), 5 + start + len(lines), family)}
            rows.append((len(rows), "\n".join([*filler[:2], *lines, sign, *filler[2:4], *lines, filler[5]]), ""))
        rows.append((len(rows), text.replace("\n", "\n\n"), ""))
    rows.append((len(rows), "This work is licensed under the GNU General\nPublic License, version 3.", ""))
    planted.add((rows[-1][0], 0, "GPL-3.0"))
    docs = spark.createDataFrame(rows, DOCS)
    found = licences.licence_paragraphs(docs, licences.fit_licences(docs)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == planted
