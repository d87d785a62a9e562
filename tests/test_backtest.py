"""Replayed weekly alerts: no hindsight, every transaction new once, and the last week agrees with a full run."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import backtest
from ledgerlens.operators.backtest import replay_weekly_alerts
from ledgerlens.operators.evaluation import latest_labels
from ledgerlens.operators.features import build_features
from ledgerlens.operators.scoring import heuristic_risk
from ledgerlens.plans.common import EXAMPLE_SALT, landed, tags
from ledgerlens.session import materialize
from ledgerlens.sources.transactions import latest_delivery, type_transactions


@pytest.fixture(scope="module")
def smallest(data_root):
    return f"{data_root}/sf0.001"


def test_weeks_are_judged_by_what_had_landed(spark, smallest):
    typed, labels = type_transactions(landed(spark, smallest)), latest_labels(tags(spark, smallest))
    newest = typed.agg(F.date_trunc("week", F.max("ingested_at"))).first()[0]
    typed = typed.where(F.col("ingested_at") >= F.lit(newest - timedelta(days=14)))  # three weeks
    weeks = replay_weekly_alerts(typed, labels, EXAMPLE_SALT, k=20).collect()
    assert sum(w.new_txs for w in weeks) == typed.select("transaction_hash").distinct().count()
    assert all(w.week_start.weekday() == 0 and w.alerts == min(20, w.new_txs) for w in weeks)

    # Without the last two weeks' rows, earlier weeks come out the same.
    assert len(weeks) == 3
    cut = weeks[-2].week_start
    assert replay_weekly_alerts(typed.where(F.col("ingested_at") < F.lit(cut).cast("timestamp")), labels, EXAMPLE_SALT, k=20).collect() == weeks[:-2]

    # By the end of the last week everything has landed, so its run scores like a full one.
    last, full = weeks[-1], heuristic_risk(build_features(latest_delivery(typed), EXAMPLE_SALT))
    risk = {r.transaction_hash: r.risk_score for r in full.collect()}
    first = typed.groupBy("transaction_hash").agg(F.to_date(F.min("ingested_at")).alias("day")).collect()
    fraud = {r.transaction_hash: r.is_fraud for r in labels.collect()}
    new = sorted((r.transaction_hash for r in first if last.week_start <= r.day < last.week_start + timedelta(days=7)), key=lambda h: (-risk[h], h))
    caught = [fraud.get(h) for h in new[:20]]
    assert tuple(last)[1:] == (len(new), len(caught), risk[new[:20][-1]], caught.count(1), caught.count(0), sum(fraud.get(h) == 1 for h in new[20:]))


def test_nothing_landed_gives_no_weeks(spark, smallest):
    typed = type_transactions(landed(spark, smallest)).limit(0)
    assert replay_weekly_alerts(typed, latest_labels(tags(spark, smallest)), EXAMPLE_SALT).count() == 0


def test_rows_are_stored_once_for_all_weeks(spark, smallest, monkeypatch):
    stored = []

    def counted(df):
        out = materialize(df)
        stored.append(out.count())
        return out

    monkeypatch.setattr(backtest, "materialize", counted)
    typed = type_transactions(landed(spark, smallest))
    weeks = replay_weekly_alerts(typed, latest_labels(tags(spark, smallest)), EXAMPLE_SALT).count()
    assert weeks > 3 and sum(stored) <= typed.count() + 2 * weeks
