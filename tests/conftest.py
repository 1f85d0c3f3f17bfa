"""Shared fixtures: one local Spark session and access to the test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest
from pyspark.sql import SparkSession

TABLES = ("surface_landed", "pressure_landed", "packed_fields", "variable_catalog",
          "outline_vertices", "award_actions")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getCheckpointDir() or session.conf.get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root):
    return os.path.join(data_root, "sf0.01")


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def normalized(rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in rows), key=repr)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_same, a, b))
    return a == b


def assert_matches_sql(df, folder: str, sql: str):
    """The DataFrame's rows equal (as a multiset, doubles to nine digits) the SQL's rows in DuckDB."""
    rel = duck(folder).sql(sql)
    cols = list(rel.columns)
    assert df.columns == cols

    def paired(rows):
        # what is no double decides which rows belong together; doubles order those that agree in the rest
        own = [tuple(_norm(r[c]) for c in cols) for r in rows]
        return sorted(own, key=lambda r: (repr([v for v in r if not isinstance(v, float)]), [v for v in r if isinstance(v, float)]))

    expected = paired([dict(zip(cols, r)) for r in rel.fetchall()])
    got = paired([r.asDict() for r in df.collect()])
    assert len(got) == len(expected)
    assert [(g, e) for g, e in zip(got, expected) if not _same(g, e)] == []
