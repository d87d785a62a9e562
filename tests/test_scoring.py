"""Scaler, relative model risk, heuristic edge cases and the scorer fallback."""

from __future__ import annotations

import pytest

from ledgerlens.operators.scoring import apply_scaler, fit_scaler, heuristic_risk, relative_risk


def test_scaler_uses_population_deviation_and_unit_scale_for_constants(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 3.0, 5.0)], "transaction_hash string, x double, y double")
    scaler = fit_scaler(df, ["x", "y"])
    assert scaler[1] == ("y", 2, 5.0, 1.0)
    out = {r[0]: (r[1], r[2]) for r in apply_scaler(df, scaler).collect()}
    assert out["a"][0] == pytest.approx(-1.224745, abs=1e-6)
    assert out["b"][0] == pytest.approx(0.0, abs=1e-12)
    assert out["c"][0] == pytest.approx(1.224745, abs=1e-6)
    assert {v[1] for v in out.values()} == {0.0}


def test_scaler_refuses_empty_input(spark):
    df = spark.createDataFrame([], "transaction_hash string, x double")
    with pytest.raises(ValueError):
        fit_scaler(df, ["x"])


def test_relative_risk_maps_lowest_raw_to_100(spark):
    df = spark.createDataFrame([("a", -0.2), ("b", 0.0), ("c", 0.2)], "transaction_hash string, raw_score double")
    assert sorted(r[0] for r in relative_risk(df).select("risk_score").collect()) == [0.0, 50.0, 100.0]
    flat = spark.createDataFrame([("a", 0.1), ("b", 0.1)], "transaction_hash string, raw_score double")
    assert [r[0] for r in relative_risk(flat).select("risk_score").collect()] == [100.0, 100.0]


def test_heuristic_gives_zero_to_a_flat_batch(spark):
    df = spark.createDataFrame([("a", 0.5, 10.0), ("b", 0.5, 10.0)], "transaction_hash string, value_z_score double, tx_fee double")
    assert [r[0] for r in heuristic_risk(df).select("risk_score").collect()] == [0.0, 0.0]


def test_heuristic_stays_in_range_with_missing_inputs(spark):
    df = spark.createDataFrame([("a", None, None), ("b", -3.0, 1e19), ("c", 1.0, 0.0)],
                               "transaction_hash string, value_z_score double, tx_fee double")
    risks = {r[0]: r[1] for r in heuristic_risk(df).select("transaction_hash", "risk_score").collect()}
    assert risks["a"] == 0.0 and risks["b"] == 100.0
    assert all(0.0 <= v <= 100.0 for v in risks.values())
