"""Refreshing a saved watchlist from CSV reports, on rows made up for the test."""

from __future__ import annotations

import pytest

from ledgerlens.plans.saved_scores import refresh_watchlist
from ledgerlens.sources.csv_files import read_csv
from ledgerlens.sources.sinks import write_report


def test_wallets_stay_join_and_leave(spark, workdir):
    scores = [("t1", "2025-01-01 00:00:00", "a", "b", "1", "99"), ("t2", "2025-01-01 00:00:00", "a", "a", "1", "96"),
              ("t3", None, "c", " B ", "1", "10"), ("t4", None, None, "c", "1", None)]
    watched = [(" A", 7), ("c", 2), ("C", 4), (" ", 9)]
    tagged = [(1, "t2", 1, "2025-02-01", "x"), (2, "t3", 0, "2025-02-01", "x"), (3, "t3", 1, "2025-02-02", "y"), (4, "t1", 1, "2025-02-01", "x"), (5, "t1", 0, "2025-02-03", "x")]
    tables = {
        "scored_txs": (scores, "transaction_hash string, block_timestamp string, from_address_hashed string, to_address_hashed string, value_eth string, risk_score string"),
        "watch_wallets": (watched, "wallet_hash string, risky_tx_count int"),
        "tx_tags": (tagged, "tag_id int, transaction_hash string, is_fraud int, tagged_at string, source string"),
    }
    for name, (rows, schema) in tables.items():
        with pytest.raises(FileNotFoundError):
            refresh_watchlist(spark, workdir, f"{workdir}/unwritten-{name}")
        write_report(spark.createDataFrame(rows, schema), f"{workdir}/{name}.csv", "csv")
    found = refresh_watchlist(spark, workdir, f"{workdir}/new_list")
    assert sorted(map(tuple, found.collect())) == [("a", "kept", 7, 3, 1), ("b", "added", None, 1, 1), ("c", "dropped", 4, 0, 1)]
    assert [tuple(r) for r in read_csv(spark, f"{workdir}/new_list").orderBy("rank").collect()] == [("a", "3", "1"), ("b", "1", "2")]
