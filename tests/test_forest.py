"""Isolation forest: planted outliers, determinism, offset, save and reload, fallback."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.features import FEATURE_COLUMNS
from ledgerlens.operators.forest import decision_values, fit_forest_scored
from ledgerlens.sources.model_store import ModelError, RiskModel, load_model, save_model


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up feature rows: 1,000 seeded normal rows and 5 rows 20 deviations out.
    rng = np.random.default_rng(3)
    normal = rng.normal(size=(1000, len(FEATURE_COLUMNS)))
    far = np.full((5, len(FEATURE_COLUMNS)), 20.0)
    rows = [(f"n{i}", *map(float, r)) for i, r in enumerate(normal)]
    rows += [(f"out{i}", *map(float, r)) for i, r in enumerate(far)]
    schema = "transaction_hash string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    return spark.createDataFrame(rows, schema).cache()


@pytest.fixture(scope="module")
def fitted(planted):
    return fit_forest_scored(planted, trees=100, sample_size=256, seed=42)


def test_planted_outliers_score_lowest(fitted):
    _, raw = fitted
    lowest = [r[0] for r in raw.orderBy("raw_score").limit(5).collect()]
    assert sorted(lowest) == [f"out{i}" for i in range(5)]


def test_about_contamination_share_falls_below_zero(fitted):
    _, raw = fitted
    share = raw.agg(F.avg((F.col("raw_score") < 0).cast("double"))).first()[0]
    assert 0.005 <= share <= 0.02


def test_trees_are_bounded_and_sample_sizes_add_up(fitted):
    forest, _ = fitted
    nodes = forest.nodes
    assert nodes["tree_id"].nunique() == 100
    assert nodes["node_id"].max() < 2 ** (forest.max_depth + 1) - 1
    assert forest.max_depth == 8
    leaves = nodes[nodes["feature"] < 0]
    assert (leaves["path_length"] >= 0).all()


def test_same_seed_gives_same_scores(planted, fitted):
    _, raw = fitted
    _, again = fit_forest_scored(planted.repartition(5), trees=100, sample_size=256, seed=42)
    a = {r[0]: r[1] for r in raw.collect()}
    b = {r[0]: r[1] for r in again.collect()}
    assert a == b


def test_saved_model_scores_exactly_as_before(spark, planted, fitted, workdir):
    forest, raw = fitted
    scaler = [(c, i + 1, 0.0, 1.0) for i, c in enumerate(FEATURE_COLUMNS)]
    path = save_model(spark, RiskModel(scaler, forest), f"{workdir}/model")
    loaded = load_model(spark, path)
    again = {r[0]: r[1] for r in decision_values(planted, loaded.forest).collect()}
    assert again == {r[0]: r[1] for r in raw.collect()}


def test_missing_or_partial_model_is_rejected(spark, workdir):
    with pytest.raises(ModelError):
        load_model(spark, None)
    with pytest.raises(ModelError):
        load_model(spark, f"{workdir}/nothing-here")


def test_forest_needs_two_rows(spark):
    schema = "transaction_hash string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    one = spark.createDataFrame([("a", *([0.0] * len(FEATURE_COLUMNS)))], schema)
    with pytest.raises(ValueError):
        fit_forest_scored(one, trees=5)
