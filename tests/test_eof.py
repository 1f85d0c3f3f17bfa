"""EOF analysis against a dense eigen-decomposition of the cells x cells matrix."""

import datetime as dt

import numpy as np

from climgrid.operators import eof as E
from climgrid.plans import modes


def test_eof_matches_dense_decomposition(spark):
    rng = np.random.default_rng(7)
    lats = [-30.0, 0.0, 20.0, 45.0, 60.0]
    lons = [0.0, 90.0, 200.0]
    months = [dt.date(1990 + i // 12, i % 12 + 1, 1) for i in range(36)]
    cells = [(la, lo) for la in lats for lo in lons]
    values = rng.normal(size=(len(months), len(cells))) + np.outer(np.sin(np.arange(36)), np.arange(len(cells)))
    rows = [(la, lo, d, float(values[t, c])) for t, d in enumerate(months) for c, (la, lo) in enumerate(cells)]
    rows.append((80.0, 0.0, months[0], None))  # a cell missing a value is dropped
    df = spark.createDataFrame(rows, "latitude double, longitude double, date date, t2m double")

    result = E.eof_modes(df, "t2m", (1990, 1993), 3)
    pats = E.eof_patterns(result).toPandas()
    pcs = E.eof_time_series(spark, result).toPandas()
    shares = E.eof_variance_shares(spark, result).toPandas()

    x = values.copy()
    cal = np.array([d.month for d in months])
    for m in range(1, 13):
        x[cal == m] -= x[cal == m].mean(axis=0)
    x *= np.sqrt(np.cos(np.radians([la for la, _ in cells])))
    vals, vecs = np.linalg.eigh(x.T @ x)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    assert np.allclose(shares["eigenvalue"], vals[:3])
    assert np.allclose(shares["share"], vals[:3] / np.sum(x ** 2))
    for j in range(3):
        pc = x @ vecs[:, j]
        sign = np.sign(pc[np.argmax(np.abs(pc))])
        got = pats[pats["mode"] == j + 1].set_index(["latitude", "longitude"])["pattern"]
        assert len(got) == len(cells)
        assert np.allclose([got[c] for c in cells], vecs[:, j] * sign, atol=1e-9)
        series = pcs[pcs["mode"] == j + 1].sort_values("date")["pc"].to_numpy()
        assert np.allclose(series, pc * sign, atol=1e-9)
        assert abs(np.sum(series ** 2) - vals[j]) < 1e-6 * vals[j]


def test_missing_months_count_as_no_anomaly(spark, tmp_path):
    rng = np.random.default_rng(8)
    cells = [(la, lo) for la in (-60.0, 0.0, 45.0) for lo in (0.0, 90.0)]
    months = [dt.date(1990 + i // 12, i % 12 + 1, 1) for i in range(36)]
    values = rng.normal(size=(36, 6)) + 280
    values[rng.random((36, 6)) < 0.2] = np.nan
    values[::12, 1] = np.nan  # no January at all
    # some missing values are rows without a value, others have no row
    rows = [(la, lo, dt.datetime(d.year, d.month, 1), None if np.isnan(values[t, c]) else float(values[t, c]), "f", dt.datetime(2020, 1, 1))
            for t, d in enumerate(months) for c, (la, lo) in enumerate(cells) if c % 2 or not np.isnan(values[t, c])]
    rows.append((10.0, 10.0, dt.datetime(1990, 1, 1), None, "f", dt.datetime(2020, 1, 1)))  # a cell without data is left out
    kinds = "latitude double, longitude double, time timestamp_ntz, t2m double, source_file string, landed_at timestamp_ntz"
    spark.createDataFrame(rows, kinds).write.parquet(f"{tmp_path}/surface_landed.parquet")
    found = modes.eof_fill_missing_job(spark, str(tmp_path), years=(1990, 1993), k=2, series_target=f"{tmp_path}/series").collect()

    x = values.copy()
    for m in range(12):
        known = ~np.isnan(x[m::12])
        x[m::12] -= np.where(known, x[m::12], 0).sum(axis=0) / np.maximum(known.sum(axis=0), 1)
    x = np.nan_to_num(x) * np.sqrt(np.cos(np.radians([la for la, _ in cells])))
    vals, vecs = np.linalg.eigh(x.T @ x)
    series = spark.read.parquet(f"{tmp_path}/series").collect()
    for j in (1, 2):
        pc = x @ vecs[:, -j]
        sign = np.sign(pc[np.argmax(np.abs(pc))])
        own = {(r.latitude, r.longitude): r for r in found if r.mode == j}
        assert np.allclose([own[c].pattern for c in cells], vecs[:, -j] * sign) and len(own) == len(cells)
        assert all(np.allclose([r.eigenvalue, r.share], [vals[-j], vals[-j] / np.sum(x ** 2)]) for r in own.values())
        at = {r.date: r.pc for r in series if r.mode == j}
        assert np.allclose([at[d] for d in months], pc * sign)
