"""Source mixing, sharding, URL verdicts and the whole pipeline."""

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from climgrid.llm import mixing, queries, sharding, urls

DOCS = "doc_id long, text string, source string, shard string, size string"


def corpus(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * int(rng.lognormvariate(4, 1))), rng.choice(["b", "a", None, "É", "B"] + ["hot"] * 4), "x", "y")
            for i in range(3000)]
    return spark.createDataFrame([*rows, (9001, None, "a", "", ""), (9002, "", "empty", "", "")], DOCS)


def test_mix_meets_the_targets(spark):
    docs = corpus(spark)
    rows = mixing.mix(docs).collect()
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, open_, rest = {}, set(order), 1.5 * sum(sizes.values())
    while full := [s for s in open_ if rest * weight[s] / sum(weight[o] for o in open_) > 2 * sizes[s]]:
        for s in full:
            target[s] = 2 * sizes[s]
        open_ -= set(full)
        rest = 1.5 * sum(sizes.values()) - sum(target.values())
    target |= {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
    taken = defaultdict(int)
    for r in rows:
        taken[r.source] += r.size * r.copies
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.copies <= 2
    assert open_ and len(open_) < len(order)
    assert all(taken[s] == pytest.approx(target[s], rel=0.01) for s in order)
    again = {r.doc_id: r.copies for r in mixing.mix(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.copies for r in rows}
    mixed = mixing.take_mix(docs, mixing.mix(docs))
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_shards_hold_every_row_once(spark):
    docs = corpus(spark).union(spark.createDataFrame([(None, "no id", "a", "", "")], DOCS))
    sharded = sharding.shuffle_into_shards(docs, sharding.text_bytes(), shards=7, bucket_bytes=20_000)
    rows = sharded.collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(s) for s in slots.values()]
    assert len(counts) == 7 and max(counts) - min(counts) <= 1
    assert Counter((r.doc_id, r.text, r.source) for r in rows) == Counter((r.doc_id, r.text, r.source) for r in docs.collect())
    place = [r.doc_id or 0 for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert sum(a < b for a, b in zip(place, place[1:])) == pytest.approx(len(place) / 2, rel=0.1)
    assert sorted(map(str, rows)) == sorted(map(str, sharded.collect()))


def test_copies_and_rows_without_an_id_spread_over_the_shards(spark):
    rows = [(i, f"text {i}", "a", "", "") for i in range(1000)] * 2 + [(None, "no id", "a", "", "")] * 500
    sharded = sharding.shuffle_into_shards(spark.createDataFrame(rows, DOCS), sharding.text_bytes(), bucket_bytes=500).collect()
    places = defaultdict(list)
    for r in sharded:
        places[r.doc_id].append(r.shard)
    assert set(Counter(places.pop(None))) == set(range(16))
    assert sum(a == b for a, b in places.values()) == pytest.approx(1000 / 16, abs=30)


def test_written_shards_keep_their_order(spark, tmp_path):
    sharded = sharding.shuffle_into_shards(corpus(spark), sharding.text_bytes(), shards=3, bucket_bytes=20_000).checkpoint()
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter((r.shard, r.slot, r.doc_id) for r in back.collect()) == Counter((r.shard, r.slot, r.doc_id) for r in sharded.collect())
    for part in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = pq.read_table(part, partitioning=None)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_tilts_of_ten_billion_documents(spark):
    counts = spark.createDataFrame([(1, 3_000, 10**10), (1, 10, 10**9), (2, 500, 10**9)], "place int, size long, docs long")
    targets = spark.createDataFrame([(1, 3 * 10**13 + 10**10, 2e13), (2, 5 * 10**11, 6e11)], "place int, source_size long, target double")
    tilt = {r.place: r.tilt for r in mixing.tilts(counts, targets).collect()}
    words = {1: sum(n * s * min(2, math.exp(tilt[1] * s)) for s, n in ((3_000, 10**10), (10, 10**9))), 2: 5e11 * math.exp(500 * tilt[2])}
    assert words == {1: pytest.approx(2e13, rel=1e-3), 2: pytest.approx(6e11, rel=1e-3)}


def test_shard_plan_describes_the_shuffled_texts(spark, sf_small, monkeypatch):
    shuffle = sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards",
                        lambda docs, *a, **k: shuffle(docs, *a, **k).withColumn("text", F.concat(F.lit("+"), "text")))
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("text is not null").collect()
    plan = {r.doc_id: (r.size, r.text_crc32) for r in queries.shard_plan(spark, sf_small).collect()}
    assert all(plan[r.doc_id] == (len(t := b"+" + r.text.encode()) + 1, crc32(t)) for r in docs)


def test_columns_named_like_intermediate_ones_survive(spark):
    names = ["at", "row", "record", "bucket", "place", "start", "n", "doc", "times", "taken_id", "copies"]
    docs = corpus(spark).limit(50).withColumns({n: F.lit("own") for n in names})
    sharded = sharding.shuffle_into_shards(docs, sharding.text_bytes(), shards=4)
    mixed = mixing.take_mix(docs, mixing.mix(docs))
    assert mixed.columns == docs.columns
    for out in (sharded, mixed):
        assert out.select(*names).distinct().collect() == [tuple(["own"] * len(names))]


def test_few_and_no_rows(spark):
    docs = corpus(spark)
    few = sharding.shuffle_into_shards(docs.limit(3), sharding.text_bytes(), shards=16).collect()
    assert sorted((r.shard, r.slot) for r in few) == [(0, 0), (1, 0), (2, 0)]
    assert sharding.shuffle_into_shards(docs.limit(0), sharding.text_bytes()).count() == 0
    assert mixing.mix(docs.limit(0)).count() == 0


def test_longest_listed_url_decides(spark):
    listed = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("a.example.net/en/x.html", "block"),
                                    (None, "block")], "rule string, verdict string")
    cases = {"http://Example.NET/": ("example.net", "/", "net/", "block"),
             "https://b.example.net/en/p?q=/de/": ("b.example.net", "/en/p", "example.net/en/", "allow"),
             "x://a.example.net/en/x.html#top": ("a.example.net", "/en/x.html", "a.example.net/en/x.html", "block"),
             "http://example.net": ("example.net", "", None, "allow"), "http://notnet/": ("notnet", "/", None, "allow"),
             "http://net/\n/": ("net", "/\n/", "net/", "block"), "example.net/": ("", "", None, "allow"),
             "": ("", "", None, "allow"), None: ("", "", None, "allow"), "a://b://net/": ("b:", "//net/", None, "allow")}
    pages = spark.createDataFrame([(u, "a clashing column") for u in cases] * 2, "url string, path string")
    found = urls.judge_urls(pages, listed).collect()
    assert len(found) == 2 * len(cases)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases
    assert {r.verdict for r in urls.judge_urls(pages, listed.limit(0)).collect()} == {"allow"}


def test_verdicts_match_a_search_through_the_whole_list(spark):
    rng = random.Random(5)
    hosts = [".".join(rng.choice("abc") for _ in range(rng.randint(1, 4))) for _ in range(40)]
    paths = ["/" + "".join(rng.choice("xy/") for _ in range(rng.randint(0, 5))) for _ in range(40)]
    rules = {rng.choice(hosts) + rng.choice([*paths, ""]): rng.choice(["allow", "block"]) for _ in range(60)}
    places = [(rng.choice(hosts), rng.choice([*paths, ""])) for _ in range(400)]

    def judged(host, path):
        fits = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith(r[len(r.partition("/")[0]):])]
        best = max(fits, key=lambda r: (len(r), r), default=None)
        return best, rules.get(best, "allow")

    pages = spark.createDataFrame([(i, f"http://{h}{p}?q#f") for i, (h, p) in enumerate(places)], "page_id long, url string")
    found = urls.judge_urls(pages, spark.createDataFrame(list(rules.items()), "rule string, verdict string")).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {i: judged(*place) for i, place in enumerate(places)}


def test_pipeline_stages_take_effect(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, left, sf_small).checkpoint()
        assert after.schema.names == docs.schema.names
        assert 0 < after.count() <= left.count()
        left = after
    result = corpus_pipeline.run(spark, sf_small)
    assert set(result.columns) == {*docs.columns, "shard", "slot"}
    assert result.select("doc_id").distinct().join(left, "doc_id", "left_anti").isEmpty()
    assert result.groupBy("shard").agg((F.max("slot") + 1 - F.count("slot")).alias("gap")).where("gap <> 0").isEmpty()
