"""Quantiles, ranking metrics, sampling, latest tags and risk levels, on rows built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerlens.operators.evaluation import (
    evaluation_sample,
    exact_quantile,
    latest_labels,
    pseudo_labels,
    ranking_metrics,
    sample_negatives,
)
from ledgerlens.operators.watchlist import build_watchlist, risk_levels, wallet_risk_counts


def brute_auc_ap(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    ap, prev_recall = 0.0, 0.0
    for t in sorted(set(scores), reverse=True):
        tp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 1)
        fp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 0)
        recall = tp / len(pos)
        ap += (recall - prev_recall) * (tp / (tp + fp))
        prev_recall = recall
    return auc, ap


def test_quantile_interpolates_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "risk_score double")
    r = exact_quantile(df, "risk_score", 0.99).first()
    assert r["n"] == 4 and r["threshold"] == pytest.approx(9.79)


def test_metrics_on_the_worked_example(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "s double, y int")
    r = ranking_metrics(df, "y", "s").first()
    assert (r["n"], r["n_positive"]) == (4, 2)
    assert r["roc_auc"] == pytest.approx(0.75) and r["average_precision"] == pytest.approx(0.833333, abs=1e-6)


def test_metrics_match_brute_force_with_ties(spark):
    rng = random.Random(7)
    rows = [(round(rng.random() * 10) / 10, int(rng.random() < 0.3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "s double, y int")
    r = ranking_metrics(df, "y", "s").first()
    auc, ap = brute_auc_ap([s for s, _ in rows], [y for _, y in rows])
    assert r["roc_auc"] == pytest.approx(auc) and r["average_precision"] == pytest.approx(ap)


def test_metrics_are_null_without_both_classes(spark):
    df = spark.createDataFrame([(0.1, 1), (0.4, 1)], "s double, y int")
    r = ranking_metrics(df, "y", "s").first()
    assert r["roc_auc"] is None and r["average_precision"] is None and r["n_positive"] == 2


def test_sample_has_exact_size_and_real_negatives(spark):
    rows = [(f"h{i}", float(i % 100), 1 if i % 100 >= 99 else 0) for i in range(5000)]
    df = spark.createDataFrame(rows, "transaction_hash string, risk_score double, is_simulated_anomaly int")
    sample = evaluation_sample(df).collect()
    p = sum(1 for r in rows if r[2] == 1)
    assert len(sample) == p + 5 * p
    assert len({r[0] for r in sample}) == len(sample)
    truth = {r[0]: r for r in rows}
    assert all(tuple(r) == truth[r[0]] for r in sample)
    again = sorted(r[0] for r in evaluation_sample(df.repartition(7)).collect())
    assert again == sorted(r[0] for r in sample)


def test_sample_is_capped_at_the_negatives_available(spark):
    df = spark.createDataFrame([(f"h{i}", 0) for i in range(10)], "transaction_hash string, y int")
    assert sample_negatives(df, 50).count() == 10
    assert sample_negatives(df, 3).count() == 3
    assert sample_negatives(df, 0).count() == 0


def test_pseudo_labels_mark_at_least_one_row(spark):
    df = spark.createDataFrame([(f"h{i}", float(i)) for i in range(50)], "transaction_hash string, risk_score double")
    assert pseudo_labels(df).where("is_simulated_anomaly = 1").count() >= 1


def test_latest_tag_wins_with_tag_id_breaking_ties(spark):
    # Made-up fraud tags: a later tag, a tie on time, and a single tag.
    t = dt.datetime(2025, 10, 1)
    rows = [(1, "a", 0, t, "rule"), (2, "a", 1, t + dt.timedelta(days=1), None),
            (3, "b", 1, t, "analyst"), (4, "b", 0, t, "partner"), (5, "c", 1, t, "rule")]
    df = spark.createDataFrame(rows, "tag_id long, transaction_hash string, is_fraud int, tagged_at timestamp, source string")
    got = {r[0]: tuple(r[1:]) for r in latest_labels(df).collect()}
    assert got["a"] == (1, 2, True, None, t + dt.timedelta(days=1))
    assert got["b"] == (0, 2, True, "partner", t)
    assert got["c"] == (1, 1, False, "rule", t)


@pytest.mark.parametrize("counts,levels", [
    ([1, 2, 3, 4], ["Low", "Low", "Medium", "High"]),
    ([1, 1], ["Medium", "Medium"]),
    ([5], ["Medium"]),
])
def test_risk_levels(spark, counts, levels):
    df = spark.createDataFrame([(f"w{i}", c) for i, c in enumerate(counts)], "wallet_hash string, risky_tx_count long")
    got = [r["risk_level"] for r in risk_levels(df).orderBy("wallet_hash").collect()]
    assert got == levels


def test_self_transfer_counts_twice_and_watchlist_ranks_ties_by_hash(spark):
    rows = [("t1", "w1", "w1"), ("t2", "w2", "w3"), ("t3", "w3", None), ("t4", None, "w2")]
    df = spark.createDataFrame(rows, "transaction_hash string, from_address_hashed string, to_address_hashed string")
    counts = {r[0]: r[1] for r in wallet_risk_counts(df).collect()}
    assert counts == {"w1": 2, "w2": 2, "w3": 2}
    assert sum(counts.values()) == 6
    wl = [(r[0], r[2]) for r in build_watchlist(wallet_risk_counts(df), 2).collect()]
    assert wl == [("w1", 1), ("w2", 2)]


def test_running_sums_follow_the_order(spark):
    from pyspark.sql import functions as F

    from ledgerlens.operators import ordering

    rows = [(float(i % 37) / 3, i % 5) for i in range(400)]
    df = spark.createDataFrame(rows, "s double, y int").groupBy("s").agg(F.sum("y").alias("y"))
    sums = {r[0]: r[1] for r in ordering.running_sums(df, [F.col("s").desc()], ["y"]).select("s", "_cum_y").collect()}
    total, run = 0, {}
    for s in sorted({r[0] for r in rows}, reverse=True):
        total += sum(y for v, y in rows if v == s)
        run[s] = total
    assert sums == run
