"""Feature drift against a plain computation, and kept sender statistics against full rebuilds."""

from __future__ import annotations

import math
import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from ledgerlens.operators.drift import feature_drift
from ledgerlens.operators.features import sender_value_stats
from ledgerlens.plans.reports import generate_watchlists
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.sender_stats import kept_stats, update_stats
from ledgerlens.sources.transactions import latest_delivery

START = datetime(2025, 11, 1, tzinfo=timezone.utc)
ROW = "transaction_hash string, ingested_at timestamp, from_address_hashed string, value_eth double"


def test_drift_of_small_periods(spark):
    rows = [(START - timedelta(days=1), float(x), 0.0) for x in (1, 2, 3, 4)]
    rows += [(START + timedelta(days=8), float(x), 0.0) for x in (3, 4, 5, 6)]
    rows += [(START, x, 1.0) for x in (1.0, 2.0, 3.0, 4.0)] + [(None, 99.0, 99.0)]
    found = feature_drift(spark.createDataFrame(rows, "block_timestamp timestamp, a double, b double"), ["a", "b"], "2025-11-01 00:00:00")
    assert {(str(r.period_start), r.feature): (r.n_baseline, r.n, r.drift) for r in found.collect()} == {
        ("2025-11-01", "a"): (4, 4, 0.0), ("2025-11-08", "a"): (4, 4, 0.5), ("2025-11-01", "b"): (4, 4, 1.0), ("2025-11-08", "b"): (4, 4, 0.0)}


def test_drift_equals_the_largest_difference_of_shares(spark):
    rng = random.Random(5)
    rows = [(START + timedelta(days=rng.randint(-20, 20)), rng.choice([rng.gauss(0, 2), 0.0, 1.0])) for _ in range(900)]
    found = feature_drift(spark.createDataFrame(rows, "block_timestamp timestamp, a double"), ["a"], "2025-11-01 00:00:00")
    base = [x for at, x in rows if at < START]
    for r in found.collect():
        span = [x for at, x in rows if at >= START and (at - START).days // 7 == (r.period_start - START.date()).days // 7]
        share = lambda held, x: sum(v <= x for v in held) / len(held)
        assert r.n == len(span) and math.isclose(r.drift, max(abs(share(base, x) - share(span, x)) for x in base + span))


def test_drift_without_a_baseline_is_null_and_empty_input_gives_no_rows(spark):
    rows = spark.createDataFrame([(START, 1.0)], "block_timestamp timestamp, a double")
    assert [tuple(r)[2:] for r in feature_drift(rows, ["a"], "2025-11-01 00:00:00").collect()] == [(0, 1, None)]
    assert feature_drift(rows.limit(0), ["a"], "2025-11-01 00:00:00").count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_kept_statistics_equal_a_full_rebuild(spark, workdir, seed):
    """Deliveries bring new transactions, copies, late old versions, corrected values and corrected senders."""
    rng, store, held = random.Random(seed), f"{workdir}/stats", spark.createDataFrame([], ROW)
    for version in range(1, 4):
        rows = [(f"t{rng.randrange(150)}", START + timedelta(minutes=rng.randrange(1000)), rng.choice([None, *"abcdefgh"]),
                 rng.choice([None, 1e6, rng.random()])) for _ in range(80 if version == 1 else 12)]
        delivered = spark.createDataFrame(list({r[:2]: r for r in rows}.values()) , ROW)
        for _ in range(2):  # an update may be repeated
            update_stats(store, held, delivered, version)
        held = spark.createDataFrame(latest_delivery(held.unionByName(delivered)).collect(), ROW)
        expect = {r[0]: r[1:] for r in sender_value_stats(held).collect()}
        found = {r[0]: r[1:] for r in kept_stats(spark, store).collect()}
        assert found.keys() == expect.keys()
        for sender, stats in expect.items():
            assert all(a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) for a, b in zip(found[sender], stats)), (sender, found[sender], stats)


def test_written_reports_leave_no_stages(spark, sf001):
    folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), "ledgerlens", "stage")
    stages = lambda: set(os.listdir(folder)) if os.path.isdir(folder) else set()
    before = stages()
    assert generate_watchlists(spark, sf001).count() > 0
    assert stages() == before
