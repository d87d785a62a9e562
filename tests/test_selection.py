"""Exact quantiles and merged correlations against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.distributions import CoMoments, correlation_matrix
from ledgerlens.operators.evaluation import exact_quantile
from ledgerlens.operators.selection import quantiles

QS = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
RNG = np.random.default_rng(3)
SAMPLES = {
    "continuous": RNG.normal(size=3000),
    "clustered at all sizes": np.concatenate([10.0 ** RNG.integers(-300, 300, 1500), RNG.random(500) * 1e-9]),
    "the whole range of doubles": np.array([-1.7e308, 1.7e308, 0.0, 5e-324, -5e-324, 1.0, 2.0]),
    "mostly one value": np.concatenate([np.full(2000, 0.1), RNG.random(20)]),
    "one value": np.array([7.5]),
}


@pytest.mark.parametrize("name", SAMPLES)
def test_quantiles_match_numpy(spark, name):
    values = SAMPLES[name]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double").repartition(4)
    n, found = quantiles(df, "v", QS)[None]
    ordered, places = np.sort(values), [(len(values) - 1) * q for q in QS]
    wanted = [ordered[int(p)] if p == int(p) else ordered[int(p)] + (ordered[int(p) + 1] - ordered[int(p)]) * (p - int(p)) for p in places]
    assert n == len(values) and found == wanted


def test_quantiles_by_key(spark):
    df = spark.range(5000).select((F.col("id") % 7).alias("k"), F.sqrt("id").alias("v")).union(spark.createDataFrame([(None, 1.0), (9, None)], "k long, v double"))
    found = quantiles(df, "v", [0.5], by="k")
    for k in range(7):
        values = np.sqrt(np.arange(k, 5000, 7))
        assert found[k] == (len(values), [pytest.approx(np.quantile(values, 0.5), rel=1e-12)])
    assert set(found) == set(range(7))


def test_quantile_of_nothing_is_null(spark):
    assert tuple(exact_quantile(spark.createDataFrame([(None,)], "v double"), "v", 0.5).first()) == (0.5, 0, None)


def test_parts_merge_to_the_whole_matrix(spark):
    values = RNG.normal(size=(600, 4)) @ RNG.normal(size=(4, 4)) * [1, 1e6, 1e18, 1e-9] + [0, 5, 1e18, 3]
    values[:, 3] = 0.1  # constant, and not exact in binary
    known = RNG.random(values.shape) < [1.0, 0.8, 0.6, 0.9]
    rows = [tuple(float(v) if k else None for v, k in zip(*row)) for row in zip(values, known)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(9)
    found = {(r.col_a, r.col_b): r["corr"] for r in correlation_matrix(df, list("abcd")).collect()}
    for i, a in enumerate("abcd"):
        for j, b in enumerate("abcd"):
            both = known[:, i] & known[:, j]
            wanted = None if 3 in (i, j) else 1.0 if i == j else pytest.approx(np.corrcoef(values[both, i], values[both, j])[0, 1], abs=1e-9)
            assert found[a, b] == wanted
    parts = [CoMoments(values[at:at + 100], known[at:at + 100]) for at in range(0, 600, 100)]
    for part in parts[1:]:
        parts[0].add(part)
    assert np.allclose(parts[0].cross, CoMoments(values, known).cross, rtol=1e-9) and parts[0].square[3, 0] == 0
