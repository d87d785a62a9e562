"""Merging landed batches into the stored typed table: order, repeats, and resuming."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.sources import typed_table
from ledgerlens.sources.transactions import (
    TYPED_COLUMNS,
    ingest_transactions,
    read_landed,
    type_transactions,
)
from ledgerlens.sources.typed_table import apply_batches, applied_batches, applied_log, compact, current_rows, merge_into


def table_rows(df):
    return sorted(tuple(r) for r in df.select(*TYPED_COLUMNS).collect())


@pytest.fixture(scope="module")
def landed(spark, data_root):
    rows = read_landed(spark, os.path.join(data_root, "sf0.001", "chain_txs.parquet")).cache()
    yield rows
    rows.unpersist()


def test_batches_in_any_order_give_the_ingested_table(spark, landed, workdir):
    expect = table_rows(ingest_transactions(landed))
    schema = ingest_transactions(landed).schema
    files = sorted(r[0] for r in landed.select("source_file").distinct().collect())
    forward, backward = f"{workdir}/forward", f"{workdir}/backward"
    apply_batches(spark, forward, landed, batches_per_commit=200)
    for group in (files[::-1][i:i + 300] for i in range(0, len(files), 300)):
        merge_into(backward, type_transactions(landed.where(F.col("source_file").isin(group))))
    assert table_rows(current_rows(spark, forward, schema)) == expect
    assert table_rows(current_rows(spark, backward, schema)) == expect


def test_applying_a_batch_again_changes_nothing(spark, landed, workdir):
    schema = ingest_transactions(landed).schema
    path = f"{workdir}/table"
    merge_into(path, type_transactions(landed))
    first = table_rows(current_rows(spark, path, schema))
    merge_into(path, type_transactions(landed.limit(200)))
    merge_into(path, type_transactions(landed))
    assert table_rows(current_rows(spark, path, schema)) == first


def test_a_stopped_run_resumes_where_it_stopped(spark, landed, workdir):
    schema = ingest_transactions(landed).schema
    files = {r[0] for r in landed.select("source_file").distinct().collect()}
    path = f"{workdir}/resumed"
    assert apply_batches(spark, path, landed, batches_per_commit=100, max_commits=2) == 2
    part = applied_batches(spark, path)
    assert 0 < len(part) < len(files)
    assert apply_batches(spark, path, landed, batches_per_commit=100) > 0
    log = applied_log(spark, path)
    assert log.count() == log.distinct().count() == len(files)
    assert applied_batches(spark, path) == files
    assert table_rows(current_rows(spark, path, schema)) == table_rows(ingest_transactions(landed))
    assert apply_batches(spark, path, landed) == 0


def test_a_compacted_table_reads_the_same_and_takes_further_merges(spark, landed, workdir):
    expect, schema, path = table_rows(ingest_transactions(landed)), ingest_transactions(landed).schema, f"{workdir}/compacted"
    typed = type_transactions(landed)
    half = F.pmod(F.xxhash64("source_file"), F.lit(2))
    merge_into(path, typed.where(half == 0))
    before = table_rows(current_rows(spark, path, schema))
    assert compact(spark, path, schema) and compact(spark, path, schema)
    plain = current_rows(spark, path, schema)
    assert table_rows(plain) == before
    assert "Exchange" not in plain._jdf.queryExecution().executedPlan().toString()  # no repeats are sought
    merge_into(path, typed.where(half == 1))
    merge_into(path, typed.where(half == 0).limit(50))
    assert table_rows(current_rows(spark, path, schema)) == expect
    assert compact(spark, path, schema)
    assert table_rows(current_rows(spark, path, schema)) == expect


def test_an_interrupted_compaction_changes_nothing(spark, landed, workdir, monkeypatch):
    schema, path = ingest_transactions(landed).schema, f"{workdir}/interrupted"
    merge_into(path, type_transactions(landed))
    expect = table_rows(current_rows(spark, path, schema))
    real = typed_table.current_rows

    def merged_meanwhile(*args):
        merge_into(path, type_transactions(landed.limit(10)))
        return real(*args)

    monkeypatch.setattr(typed_table, "current_rows", merged_meanwhile)
    assert not compact(spark, path, schema)
    monkeypatch.setattr(typed_table, "current_rows", lambda *args: real(*args).withColumn("gas", F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        compact(spark, path, schema)
    monkeypatch.undo()
    assert table_rows(current_rows(spark, path, schema)) == expect
