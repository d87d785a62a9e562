"""Runs of reports appear whole, and wallet histories are kept between them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import time_sequence
from ledgerlens.plans import reports
from ledgerlens.session import materialize
from ledgerlens.sources.history_store import extend_histories, open_history
from ledgerlens.sources.runs import latest_run, read_run
from ledgerlens.sources.sinks import write_report

SENT = "wallet_hash string, transaction_hash string, block_timestamp timestamp, value_eth double, risk_score double"


def files_of(path: str) -> set[str]:
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names}


def test_histories_grow_by_runs(spark, workdir):
    store = f"{workdir}/store"
    day = lambda d: F.expr(f"timestamp'2025-09-0{d} 00:00:00'")
    first = spark.createDataFrame([("aa", "t1", None, 1.0, 50.0), ("aa", "t2", None, 2.0, None), ("bb", "t3", None, 3.0, 99.0)], SENT).withColumn("block_timestamp", day(1))
    second = spark.createDataFrame([("aa", "t2", None, 2.0, 97.0), ("aa", "t4", None, 4.0, 1.0)], SENT).withColumn("block_timestamp", day(2))
    extend_histories(first, store, "2025-09-01")
    extend_histories(second, store, "2025-09-02")
    extend_histories(first, store, "2025-09-01")  # a repeated run changes nothing
    before = files_of(workdir)
    history = open_history(spark, store, " AA ")
    assert {r.transaction_hash: r.risk_score for r in history.collect()} == {"t1": 50.0, "t2": 97.0, "t4": 1.0}
    assert [r.transaction_hash for r in time_sequence(history).orderBy("seq").collect()] == ["t1", "t2", "t4"]
    assert all("wallet_key=aa_" in f for f in history.inputFiles()) and files_of(workdir) == before
    assert open_history(spark, store, "cc").count() == open_history(spark, store, "").count() == 0


def test_time_sequence_numbers_missing_times_last(spark):
    rows = [(f"{i * 7919 % 1000:03}", i * 977 % 50_000 if i % 3 else None) for i in range(1000)]
    df = spark.createDataFrame(rows, "transaction_hash string, at long").withColumn("block_timestamp", F.timestamp_seconds("at"))
    found = [r.transaction_hash for r in time_sequence(df).orderBy("seq").collect()]
    assert found == [h for h, at in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[0]))]
    assert [r.seq for r in time_sequence(df).orderBy("seq").collect()] == list(range(1, 1001))


def test_a_stopped_run_stays_out_of_sight(spark, data_root, workdir, monkeypatch):
    from ledgerlens.plans.common import transactions

    tx = transactions(spark, f"{data_root}/sf0.001")
    assert latest_run(spark, workdir) is None
    reports.heuristic_report_batch(tx, f"{workdir}/first", "salt", history_store=f"{workdir}/store", threshold=1)
    assert latest_run(spark, workdir).endswith("/first")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(reports, "write_wallet_histories", stop)
    with pytest.raises(RuntimeError):
        reports.heuristic_report_batch(tx, f"{workdir}/second", "salt")
    assert latest_run(spark, workdir).endswith("/first")
    with pytest.raises(FileNotFoundError):
        read_run(spark, f"{workdir}/second", "scored")
    watchlist = read_run(spark, latest_run(spark, workdir), "watchlist")
    wallet = watchlist.first().wallet_hash
    scored = read_run(spark, latest_run(spark, workdir), "scored")
    assert open_history(spark, f"{workdir}/store", wallet).count() == scored.where(F.col("from_address_hashed") == wallet).count()


def test_stages_and_reports_are_stored_compactly(spark, workdir):
    stage = materialize(spark.range(3))
    report = spark.read.parquet(write_report(spark.range(3), f"{workdir}/report"))
    files = stage.inputFiles() + report.inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
