"""Licence notices in their usual forms, planted in made-up texts."""

import random
import textwrap

import pytest

from climgrid.llm import licences

DOCS = "doc_id long, text string"
GNU = """This program is free software{0} you can redistribute it and/or modify it under the terms of the GNU {1}General Public \
License as published by the Free Software Foundation{2} either version {3} of the License, or (at your option) any later version."""
#: The usual notice of each family, and sentences and tags that only name it.
STANDARD = {
    "MIT": ["This code is licensed under the MIT License.", "SPDX-License-Identifier: MIT", "Released under the MIT license (see LICENSE)."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\");", "SPDX-License-Identifier: Apache-2.0"],
    "GPL-2.0": [GNU.format(";", "", ";", 2), "SPDX-License-Identifier: GPL-2.0-or-later",
                "The tool is distributed under the GNU General Public License, version 2."],
    "GPL-3.0": [GNU.format(":", "", ",", 3), "SPDX-License-Identifier: GPL-3.0-only",
                "The tool is distributed under the GNU General Public License, version 3."],
    "LGPL-2.1": [GNU.format(";", "Lesser ", ";", 2.1), "SPDX-License-Identifier: LGPL-2.1-only"],
    "LGPL-3.0": [GNU.format(":", "Lesser ", ",", 3), "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "AGPL-3.0": [GNU.format(":", "Affero ", ",", 3), "SPDX-License-Identifier: AGPL-3.0-only"],
    "CC0-1.0": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
                "software to the public domain worldwide. This software is distributed without any warranty.",
                "SPDX-License-Identifier: CC0-1.0"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                "which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
             "for any damages arising from the use of this software."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "BSD": ["SPDX-License-Identifier: BSD-3-Clause", "Use of this source code is licensed under the BSD 2-Clause License."],
}


@pytest.fixture(scope="module")
def filler():
    rng = random.Random(1)
    return [" ".join(f"word{rng.randrange(400)}" for _ in range(12)) for _ in range(200)]


@pytest.fixture(scope="module")
def model(spark, filler):
    rng = random.Random(2)
    rows = [(i, "\n".join(rng.sample(filler, 5))) for i in range(60)]
    return licences.fit_licences(spark.createDataFrame(rows, DOCS))


def named(model, text):
    return [(line, family) for line, family, *_ in model.scan(text.encode())]


@pytest.mark.parametrize("family", STANDARD)
def test_standard_notices_are_found_on_one_line_and_wrapped(model, filler, family):
    for text in STANDARD[family]:
        assert named(model, f"{filler[0]}\n{text}\n{filler[1]}") == [(1, family)]
        wrapped = textwrap.fill(text, 60, initial_indent="# ", subsequent_indent="# ")
        found = named(model, f"{filler[0]}\n\n{wrapped}\n\n{filler[1]}")
        assert {f for _, f in found} == {family} and all(2 <= n < 3 + wrapped.count("\n") for n, _ in found)


def test_every_template_is_found(model):
    missed = [(family, text) for family, texts in licences.TEMPLATES.items() for text in texts if named(model, text) != [(0, family)]]
    assert not missed


def test_two_licences_side_by_side(model, filler):
    both = "Released under the MIT License or released under the Mozilla Public License 2.0."
    assert sorted(named(model, both)) == [(0, "MIT"), (0, "MPL-2.0")]
    wrapped = "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated documentation " \
              "files\nThis Source Code Form is subject to the terms\nof the Mozilla Public License, v. 2.0."
    assert named(model, wrapped) == [(0, "MIT"), (2, "MPL-2.0")]


def test_notices_deep_in_one_long_line_are_found(model, filler):
    text = " ".join(filler * 20) + " Licensed under the MIT License. " + " ".join(filler * 20)
    assert named(model, text) == [(0, "MIT")]
    assert named(model, "\n".join([*filler * 20, "Licensed under the", "MIT License.", *filler * 20])) == [(4000, "MIT")]


def test_a_notice_is_read_whole_wherever_it_stands(model, filler):
    lead = " ".join(filler).split()
    for n in range(70):
        for family in ("GPL-2.0", "GPL-3.0"):
            notice = f"licensed under\nthe GNU General Public License, version {family[4]}."
            assert named(model, " ".join(lead[:n]) + "\n" + notice) == [(1, family)]
            assert model.scan(" ".join([*lead[:n], notice]).encode())[0][3] == 1


def test_texts_without_a_notice(model, spark):
    for text in ("", "MIT", "The licence of the driver was lost.", "released under pressure by the work", "under the terms of the contract",
                 "this program is available at the door"):
        assert named(model, text) == []
    assert licences.licence_paragraphs(spark.createDataFrame([], DOCS), model).count() == 0
    assert licences.licence_paragraphs(spark.createDataFrame([(1, None)], DOCS), model).count() == 0
