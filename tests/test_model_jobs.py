"""Model and report jobs on the smallest sample: relations that must hold row by row."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import round2_half_even
from ledgerlens.operators.evaluation import latest_labels
from ledgerlens.operators.scoring import relative_risk
from ledgerlens.plans import common as C
from ledgerlens.plans.models import compare_forests, model_decision_values, score_with_model, train_model
from ledgerlens.plans.reports import score_and_report_batch
from ledgerlens.sources.model_store import ModelError, load_model, save_model


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    feats = C.features(spark, sf0001)
    model, raw = train_model(feats, trees=50)
    return feats, model, raw


def test_risk_follows_from_raw_scores_row_by_row(trained):
    feats, model, raw = trained
    scored = score_with_model(feats, model)
    lo, hi = scored.agg(F.min("raw_score"), F.max("raw_score")).first()
    expect = round2_half_even(F.lit(100.0) * (F.lit(1.0) - (F.col("raw_score") - F.lit(lo)) / F.lit(hi - lo)))
    assert scored.where(F.col("risk_score") != expect).count() == 0
    top = scored.orderBy("raw_score").first()
    assert top["risk_score"] == 100.0
    assert scored.agg(F.min("risk_score"), F.max("risk_score")).first() == (0.0, 100.0)


def test_training_values_give_the_risk_that_the_model_gives(trained):
    feats, model, raw = trained
    risks = [{r.transaction_hash: (r.raw_score, r.risk_score) for r in scored.collect()}
             for scored in (relative_risk(raw), score_with_model(feats, model))]
    assert risks[0] == risks[1] and len(risks[0]) == feats.count()


def test_about_one_percent_of_training_rows_fall_below_zero(trained):
    _, _, raw = trained
    share = raw.agg(F.avg((F.col("raw_score") < 0).cast("double"))).first()[0]
    assert 0.0 < share <= 0.03


def test_reloaded_model_scores_exactly_as_before(spark, trained, workdir):
    feats, model, raw = trained
    path = save_model(spark, model, f"{workdir}/model")
    again = model_decision_values(feats, load_model(spark, path))
    before = {r[0]: r[1] for r in raw.collect()}
    assert {r[0]: r[1] for r in again.collect()} == before


def test_score_and_report_writes_every_report(spark, sf0001, trained, workdir):
    feats, model, _ = trained
    path = save_model(spark, model, f"{workdir}/model")
    out = f"{workdir}/reports"
    score_and_report_batch(C.transactions(spark, sf0001), path, out, C.EXAMPLE_SALT, feats=feats,
                           threshold=50)
    scored = spark.read.parquet(f"{out}/scored")
    assert scored.count() == feats.count()
    assert "from_address" not in scored.columns and "raw_score" in scored.columns
    alerts = spark.read.parquet(f"{out}/top_alerts")
    assert 0 < alerts.count() <= 100
    wl = spark.read.parquet(f"{out}/watchlist")
    assert 0 < wl.count() <= 50 and set(wl.columns) == {"wallet_hash", "risky_tx_count", "risk_level"}
    deep = spark.read.parquet(f"{out}/deep_dive")
    assert deep.select("transaction_hash").distinct().count() == deep.count()
    keys = {os.path.basename(p).split("=", 1)[1] for p in glob.glob(f"{out}/histories/wallet_key=*")}
    assert keys and all(len(k) == 57 for k in keys)
    assert spark.read.json(f"{out}/run_info").first()["scorer"] == "model"


def test_score_and_report_stops_without_a_model(spark, sf0001, workdir):
    with pytest.raises(ModelError):
        score_and_report_batch(C.transactions(spark, sf0001), f"{workdir}/absent", f"{workdir}/out",
                               C.EXAMPLE_SALT)


def test_forest_sizes_are_compared_on_later_tagged_rows(spark, sf0001, trained):
    feats, labels = trained[0], latest_labels(C.tags(spark, sf0001))
    sizes = {"trees": (5, 10), "sample_sizes": (16, 64)}
    found = compare_forests(feats, labels, "2025-11-01 00:00:00", **sizes)
    assert [(r["trees"], r["sample_size"]) for r in found] == [(5, 16), (5, 64), (10, 16), (10, 64)]
    late = feats.where("block_timestamp >= '2025-11-01'").join(labels, "transaction_hash")
    assert {r["n"] for r in found} == {late.count()} and [r["best"] for r in found].count(True) == 1
    assert found == compare_forests(feats, labels, "2025-11-01 00:00:00", **sizes)
    untrained = compare_forests(feats, labels, "2000-01-01 00:00:00", **sizes)
    assert [r["average_precision"] for r in untrained] == [None] * 4 and untrained[0]["best"]
