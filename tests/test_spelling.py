"""Spelling groups against a comparison of all pairs. All names are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from climgrid.operators import spelling
from climgrid.operators.components import smallest_relatives

SCHEMA = "recipient_name string, other int"


def form(name):
    capitals = "".join(c.upper() if "a" <= c <= "z" else c for c in name).replace(" AND ", "")
    return "".join(c for c in capitals if c not in "&., ")


def all_pairs(names, threshold):
    """Name of every form's group, from every pair of forms."""
    forms = sorted({form(n) for n in names})
    pieces = {f: {f[i:i + 3] for i in range(len(f) - 2)} for f in forms}
    group = {f: f for f in forms}

    def first(f):
        while group[f] != f:
            f = group[f]
        return f

    for i, a in enumerate(forms):
        for b in forms[i + 1:]:
            if pieces[a] and len(pieces[a] & pieces[b]) / len(pieces[a] | pieces[b]) >= threshold:
                low, high = sorted((first(a), first(b)))
                group[high] = low
    return {f: first(f) for f in forms}


def made_up_names(n):
    """Names with common parts, numbered ones among them, and spellings a letter or two apart."""
    rng = random.Random(8)
    words = ["NORTHERN", "Water", "SYSTEMS", "GROUP", "OF", "Étude", "and", "INC.", "CO", "AAAAAAAA", "SERVICES", "\U0001f30d"]
    names = []
    while len(names) < n:
        name = " ".join(rng.choices(words, k=rng.randrange(1, 6))) + rng.choice(["", f" {rng.randrange(300):05d}"])
        names.append(name)
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(name) + 1)
            names.append(name[:at] + rng.choice(["", "x", ".", " "]) + name[at + rng.randrange(2):])
    return names


@pytest.mark.parametrize("threshold", [0.8, 0.5, 1.0])
def test_groups_equal_those_of_all_pairs(spark, threshold):
    names = made_up_names(800)
    rows = [(n, 1) for n in names] + [(None, 2), ("", 3), ("ab", 4), ("AB", 4), ("A.B", 5)]
    found = spelling.spelling_groups(spark.createDataFrame(rows, SCHEMA), threshold).collect()
    named = [r[0] for r in rows if r[0] is not None]
    expected = all_pairs(named, threshold)
    assert {r.recipient_name: r.group_name for r in found} == {n: expected[form(n)] for n in named}
    assert {r.recipient_name: r.n_contracts for r in found} == {n: named.count(n) for n in set(named)}


def test_names_before_and_after(spark):
    rows = [("Acme Widgets Incorporated", 1), ("ACME WIDGETS, INCORPORATED", 1), ("Acme Widgets Incorporatd", 1), ("Zebra", 1)]
    groups = spelling.spelling_groups(spark.createDataFrame(rows, SCHEMA))
    assert tuple(spelling.grouping_effect(groups).first()) == (4, 2, 2)
    assert {r.group_name for r in groups.collect()} == {"ACMEWIDGETSINCORPORATD", "ZEBRA"}


def test_no_names(spark):
    assert spelling.spelling_groups(spark.createDataFrame([(None, 1)], SCHEMA)).count() == 0


def test_links_are_found_once(spark):
    found = spark.sparkContext.accumulator(0)

    def seen(a):
        found.add(1)
        return a

    links = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "d")], "a string, b string").coalesce(1)
    links = links.select(F.udf(seen, "string").asNondeterministic()("a").alias("a"), "b")
    assert sorted(map(tuple, smallest_relatives(links).collect())) == [("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "d")]
    assert found.value == 3
