"""Corporate families: chains, circles and shared parents against a plain walk, and reference SQL."""

import random

import pytest

from climgrid.operators import families
from climgrid.plans.families import CORPORATE_FAMILIES_SQL, corporate_families_job

from .conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_matches_sql(corporate_families_job(spark, path), path, CORPORATE_FAMILIES_SQL)


def top_of(node, parents):
    way = [node]
    while (up := parents.get(way[-1], way[-1])) != way[-1]:
        if up in way:
            return min(way[way.index(up):])
        way.append(up)
    return way[-1]


def test_every_way_up_ends_where_a_plain_walk_does(spark):
    rng = random.Random(5)
    parents = {f"c{i:02}": f"c{i + 1:02}" for i in range(40)}  # a long chain
    parents |= {f"k{i}": f"k{(i + 1) % 7}" for i in range(7)} | {"a1": "k3", "a0": "a1"}  # a circle, and a way into it
    parents |= {"self": "self", "under": "self", "x": "y", "y": "x"}
    parents |= {f"n{i:03}": f"n{rng.randrange(150):03}" for i in range(100)}
    links = spark.createDataFrame(list(parents.items()), "node string, parent string").repartition(3)
    found = {r.node: r.top for r in families.tops(links).collect()}
    assert found == {n: top_of(n, parents) for n, p in parents.items() if n != p}


def test_no_links(spark):
    assert families.tops(spark.createDataFrame([], "node string, parent string")).count() == 0


def test_latest_named_parent_counts_and_rows_without_a_recipient_stay_apart(spark):
    rows = [("1", "2020-01-01", "Acme, Inc.", "Old Holding", "1.00"), ("2", "2021-01-01", "ACME INC", "New & Holding", "2.00"),
            ("3", "2022-01-01", "acme inc", None, "n/a"), ("4", "2020-01-01", "new holding", None, "4.00"),
            ("5", "2020-01-01", None, "New Holding", "8.00"), ("5", "2020-01-01", None, "New Holding", "8.00")]
    awards = spark.createDataFrame([(k, d, d, n, p, a) for k, d, n, p, a in rows],
                                   "action_key string, action_date string, last_modified_date string, recipient_name string, "
                                   "recipient_parent_name string, total_dollars_obligated string")
    found = {r.family: (r.n_recipients, r.n_contracts, float(r.total_obligated))
             for r in families.family_totals(families.recipient_families(awards)).collect()}
    assert found == {"NEWHOLDING": (2, 4, 7.0), None: (0, 2, 16.0)}
