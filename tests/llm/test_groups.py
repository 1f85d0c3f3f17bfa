"""Near-duplicate groups of documents and vectors against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from climgrid.llm import components, simhash, vectors

DOCS = "doc_id long, text string, fingerprint string"


def groups(nodes, links):
    """Smallest member of each node's group."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chain_star_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)]
    links += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(90)]
    links = [(a, b) for a, b in links if a != b]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    root = {r.node: r.root for r in found.collect()}
    expected = groups({n for link in links for n in link}, links)
    assert root.keys() == expected.keys()
    smallest = {r: min(n for n in root if root[n] == r) for r in set(root.values())}
    assert {n: smallest[r] for n, r in root.items()} == expected


def test_no_links_give_no_components(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rows_of_a_split_bucket_meet_once(spark):
    rows = spark.createDataFrame([(1, i) for i in range(40)] + [(2, 100), (2, 101)], "bucket long, id long")
    cells = components.split_large_buckets(rows, "bucket", "id", 10)
    a, b = cells.alias("a"), cells.alias("b")
    met = a.join(b, F.expr("a.cell = b.cell and a.id < b.id and a.part = b.other")).groupBy("a.id", "b.id").count()
    assert met.count() == 40 * 39 // 2 + 1
    assert met.agg(F.max("count")).first()[0] == 1


def print_of(text, width=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(50)]
    base = [[rng.choice(words) for _ in range(300)] for _ in range(12)]
    texts = [None, "", " \n", "One", "one", "É x", "a b c"]
    for b in base:
        texts.append(" ".join(b))
        for _ in range(5):
            changed = list(b)
            changed[rng.randrange(300)] = "new"
            texts.append("\t".join(changed).upper())
    rows = [(i, t, "a clashing column") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS), 3).collect()}
    prints = {i: print_of(t) for i, t, _ in rows}
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 3]
    expected = groups(prints, links)
    assert len(links) > 20
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_distances_near_the_limit_are_told_apart(spark):
    rng = random.Random(6)
    values = []
    for _ in range(60):
        value = rng.getrandbits(64)
        values += [value, *(value ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 2, 3, 4, 5))]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3, bucket_rows=4)
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    assert groups(signed, [(r.a, r.b) for r in links.collect()]) == groups(signed, near)


def test_no_documents_give_no_groups(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS), 3).count() == 0


@pytest.mark.parametrize("bucket_rows", [20, 1000])
def test_vector_links_match_brute_force(spark, bucket_rows):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((30, 32))
    rows = [(i * 10 + j, (base[i] + 0.12 * rng.standard_normal(32)).astype(np.float32).tolist(), i % 3)
            for i in range(30) for j in range(10)]
    rows += [(1000 + j, rows[0][1], 0) for j in range(5)] + [(1100, rows[0][1], 1), (1101, rows[0][1], None)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [], [1.0] * 5]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vectors.near_duplicates(table, 0.98, bucket_rows=bucket_rows).collect()}
    good = [r for r in rows if r[0] < 2000 and r[2] is not None]
    x = np.array([r[1] for r in good], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    pairs = [(good[a][0], good[b][0]) for a, b in zip(*np.nonzero(np.triu(x @ x.T >= 0.98, 1))) if good[a][2] == good[b][2]]
    count = {r[0]: 0 for r in rows}
    for pair in pairs:
        for v in pair:
            count[v] += 1
    assert found.keys() == count.keys()
    assert all(found[v].n_links <= n for v, n in count.items())
    assert sum(r.n_links for r in found.values()) >= 0.9 * sum(count.values()) > 0
    expected = groups(count, pairs)
    assert sum(found[v].component_id == c for v, c in expected.items()) >= 0.98 * len(expected)
    assert all(found[v].n_links == 0 and found[v].kept for v in range(2000, 2007))


def test_every_length_is_searched_in_double_precision(spark):
    near = lambda size, angle: [float(np.cos(angle)), float(np.sin(angle))] + [0.0] * (size - 2)
    edge = float(np.arccos(0.98))
    rows = [(i, near(8, 0), 0) for i in range(5)] + [(10 + i, near(3, 0), 0) for i in range(3)]
    rows += [(20, near(3, 0), 1), (21, near(3, edge * (1 - 1e-9)), 1), (30, near(3, 0), 2), (31, near(3, edge * (1 + 1e-9)), 2)]
    rows += [(40, near(8, 0), 3), (40, near(3, 0), 3), (41, near(3, 0), 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    found = {(r.vec_id, r.n_links, r.component_id) for r in vectors.near_duplicates(table).collect()}
    assert found == {*((i, 4, 0) for i in range(5)), *((10 + i, 2, 10) for i in range(3)), (20, 1, 20), (21, 1, 20),
                     (30, 0, 30), (31, 0, 31), (40, 1, 40), (41, 1, 40)}


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicates(table).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    say = lambda word: " ".join(f"{word}{i}" for i in range(60))
    rows = [(1, say("a")), (2, say("a")), (2, say("b")), (3, say("b")), (4, say("c")), (4, say("c")), (None, say("d")),
            (None, say("d")), (None, say("e")), (None, say("a")), (5, None), (6, "")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, mark string").repartition(3)
    left = simhash.drop_near_duplicates(docs, width=3, max_bits=3)
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(
        [(1, say("a")), (2, say("b")), (4, say("c")), (None, say("d")), (None, say("e")), (5, None)])
