"""Chart tables against brute-force numpy versions, on rows built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ledgerlens.operators.distributions import (
    approx_quantiles,
    box_stats,
    correlation_matrix,
    histogram,
    kernel_density,
    sampled,
)
from ledgerlens.operators.ordering import global_sequence, time_order


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(11)
    rows = [(f"h{i}", round(rng.random() * 100, 2), rng.randrange(24)) for i in range(2000)]
    rows += [("nul", None, 3)]
    return spark.createDataFrame(rows, "transaction_hash string, risk_score double, hour int").cache(), rows


def test_histogram_counts_all_rows_and_includes_empty_bins(spark, scores):
    df, rows = scores
    h = histogram(df, "risk_score", 30).orderBy("bin").collect()
    assert len(h) == 30 and sum(r["n"] for r in h) == 2000
    vals = np.array([r[1] for r in rows if r[1] is not None])
    counts, _ = np.histogram(vals, bins=30, range=(vals.min(), vals.max()))
    assert [r["n"] for r in h] == counts.tolist()
    flat = spark.createDataFrame([(5.0,), (5.0,)], "risk_score double")
    f = histogram(flat, "risk_score", 30).orderBy("bin").collect()
    assert f[0]["lo"] == 4.5 and f[-1]["hi"] == 5.5 and sum(r["n"] for r in f) == 2


def test_density_matches_numpy_and_integrates_to_one(scores):
    df, rows = scores
    d = kernel_density(df, "risk_score", 200).orderBy("point").collect()
    vals = np.array([r[1] for r in rows if r[1] is not None])
    h = vals.std(ddof=1) * len(vals) ** (-0.2)
    xs = np.array([r["x"] for r in d])
    ref = np.exp(-((xs[:, None] - vals[None, :]) / h) ** 2 / 2).sum(1) / (len(vals) * h * math.sqrt(2 * math.pi))
    assert np.allclose([r["density"] for r in d], ref, rtol=1e-9)
    assert xs[0] == pytest.approx(vals.min() - 3 * h) and xs[-1] == pytest.approx(vals.max() + 3 * h)
    assert np.trapezoid(ref, xs) == pytest.approx(1.0, abs=0.01)


def test_box_stats_match_numpy(scores):
    df, rows = scores
    got = {r["hour"]: r for r in box_stats(df).collect()}
    for hour in (0, 3, 23):
        v = np.array([r[1] for r in rows if r[2] == hour and r[1] is not None])
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        lo = v[v >= q1 - 1.5 * (q3 - q1)].min()
        hi = v[v <= q3 + 1.5 * (q3 - q1)].max()
        g = got[hour]
        assert (g["n"], g["lo"], g["hi"]) == (len(v), lo, hi)
        assert g["q1"] == pytest.approx(q1) and g["median"] == pytest.approx(med) and g["q3"] == pytest.approx(q3)
        assert g["outliers"] == int(((v < lo) | (v > hi)).sum())


def test_approx_quantiles_are_within_rank_error(scores):
    df, rows = scores
    vals = sorted(r[1] for r in rows if r[1] is not None)
    n = len(vals)
    for r in approx_quantiles(df).collect():
        le = sum(1 for v in vals if v <= r["value"])
        ge = sum(1 for v in vals if v >= r["value"])
        assert le >= (r["q"] - 0.001) * n and ge >= (1 - r["q"] - 0.001) * n


def test_sample_is_repeatable_and_near_its_rate(spark):
    df = spark.range(100000).selectExpr("cast(id as string) as transaction_hash")
    a = sampled(df, 0.01, 42)
    n = a.count()
    assert abs(n - 1000) <= 4 * math.sqrt(1000) + 5
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in sampled(df.repartition(9), 0.01, 42).collect())


def test_correlation_is_symmetric_and_null_for_constants(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=300)
    rows = [(float(a), float(2 * a + rng.normal()), 1.0, None if i % 7 == 0 else float(-a)) for i, a in enumerate(x)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r[0], r[1]): r[2] for r in correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    assert len(got) == 16
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None
    assert got[("a", "b")] == got[("b", "a")] == pytest.approx(np.corrcoef(x, [r[1] for r in rows])[0, 1])
    assert got[("a", "d")] == pytest.approx(-1.0)


def test_global_sequence_is_a_permutation_in_time_order(spark):
    import datetime as dt

    rows = [(f"h{i:03d}", None if i % 9 == 0 else dt.datetime(2025, 1, 1) + dt.timedelta(seconds=i % 13))
            for i in range(300)]
    df = spark.createDataFrame(rows, "transaction_hash string, block_timestamp timestamp").repartition(6)
    got = [r[0] for r in global_sequence(df, time_order()).orderBy("seq").collect()]
    expect = [h for h, _ in sorted(rows, key=lambda r: (r[1] is None, r[1] or dt.datetime.min, r[0]))]
    assert got == expect
    seqs = sorted(r[0] for r in global_sequence(df, time_order()).select("seq").collect())
    assert seqs == list(range(1, 301))
