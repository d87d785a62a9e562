"""Chains of transfers and threshold curves on made-up rows, and chains against a search edge by edge."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerlens.operators.evaluation import threshold_curve
from ledgerlens.operators.tracing import trace_funds
from ledgerlens.plans import common as C
from ledgerlens.plans.saved_scores import export_wallet_cases

TRANSFERS = "from_address_hashed string, to_address_hashed string, block_timestamp timestamp"


def at(hour: int) -> dt.datetime:
    return dt.datetime(2025, 10, 1, hour)


def test_chains_follow_time(spark):
    rows = [("L", "A", at(10)), ("A", "B", at(9)), ("A", "C", at(11)), ("C", "D", at(11)), ("D", "D", at(12)),
            ("L", "E", at(20)), ("C", "E", at(12)), ("E", "F", at(13)), ("D", "L", at(12)), ("C", None, at(12)), ("C", "G", None)]
    listed = spark.createDataFrame([("L",), ("L",), (None,)], "wallet_hash string")
    found = {r[0]: (r[1], r[2]) for r in trace_funds(spark.createDataFrame(rows, TRANSFERS), listed).collect()}
    # E is one transfer away at 20:00, but reached through C at 12:00 already.
    assert found == {"A": (1, at(10)), "C": (2, at(11)), "D": (3, at(11)), "E": (1, at(12)), "F": (4, at(13))}


def test_no_transfers_or_no_listed_wallets_reach_nothing(spark):
    none = spark.createDataFrame([], "wallet_hash string")
    some = spark.createDataFrame([("L",)], "wallet_hash string")
    assert trace_funds(spark.createDataFrame([("L", "A", at(1))], TRANSFERS), none).count() == 0
    assert trace_funds(spark.createDataFrame([], TRANSFERS), some).count() == 0


def test_chains_equal_a_search_edge_by_edge(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    scores, listed = C.saved_scores(spark, folder), C.saved_watchlist(spark, folder)
    start = {r.wallet_hash for r in listed.collect()}
    edges = {tuple(r) for r in scores.select("from_address_hashed", "to_address_hashed", "block_timestamp").dropna().collect()}
    hops, last = 1, {e for e in edges if e[0] in start}
    seen, expect = set(), {}
    while last:
        for _, to, when in last:
            if to not in start:
                known = expect.get(to, (hops, when))
                expect[to] = (known[0], min(known[1], when))
        seen |= last
        last = {e for e in edges - seen if any(e[0] == d[1] and e[2] >= d[2] for d in last)}
        hops += 1
    assert expect and {r[0]: (r[1], r[2]) for r in trace_funds(scores, listed).collect()} == expect


def test_threshold_curve_by_hand(spark):
    scored = spark.createDataFrame([("a", 90.0), ("b", 90.0), ("c", 50.0), ("d", 10.0), ("e", None)], "transaction_hash string, risk_score double")
    labels = spark.createDataFrame([("b", 1), ("c", 0), ("d", 1), ("e", 1), ("x", 1)], "transaction_hash string, is_fraud int")
    found = {r[0]: tuple(r[1:]) for r in threshold_curve(scored, labels).collect()}
    assert found == {90.0: (2, 1, 0, 1, 1, 1.0, 0.5), 50.0: (3, 1, 1, 1, 0, 0.5, 0.5), 10.0: (4, 2, 1, 0, 0, pytest.approx(2 / 3), 1.0)}
    assert threshold_curve(scored.limit(0), labels).count() == 0
    assert {r.precision for r in threshold_curve(scored, labels.limit(0)).collect()} == {None}


def test_cases_are_written_by_wallet_key(spark, data_root, workdir):
    summaries = export_wallet_cases(spark, os.path.join(data_root, "sf0.001"), f"{workdir}/cases").collect()
    rows = spark.read.option("header", True).csv(f"{workdir}/cases/transactions").groupBy("wallet_key").count()
    assert {r[0]: r[1] for r in rows.collect()} == {r.wallet_key: r.tx_count for r in summaries if r.tx_count}
    stored = spark.read.json(f"{workdir}/cases/summaries")
    assert {r.wallet_key for r in stored.collect()} == {r.wallet_key for r in summaries}
