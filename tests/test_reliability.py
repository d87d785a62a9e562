"""Jobs after replaced inputs, interrupted writes, and on tables that lack a class or any high risk."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.evaluation import ranking_metrics
from ledgerlens.operators.forest import sample_pool
from ledgerlens.plans import distributions, reports, saved_scores
from ledgerlens.plans.common import features, landed, table_path, transactions
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.transactions import ingest_transactions, type_transactions
from ledgerlens.sources.typed_table import current_rows, merge_into


@pytest.fixture(scope="module")
def smallest(data_root):
    return os.path.join(data_root, "sf0.001")


def files_below(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder.removeprefix("file:")) for f in names}


def scores(spark, path: str, rows: list[tuple]) -> None:
    full = [(f"t{i}", "2025-10-01 10:00:00+00:00", a, b, "1.5", risk) for i, (a, b, risk) in enumerate(rows)]
    (spark.createDataFrame(full, "transaction_hash string, block_timestamp string, from_address_hashed string, "
                                 "to_address_hashed string, value_eth string, risk_score string")
     .coalesce(1).write.mode("overwrite").parquet(path))


def test_a_replaced_input_gives_new_results_in_the_same_session(spark, workdir):
    path = table_path(workdir, "scored_txs")
    for n in (5, 9):
        scores(spark, path, [("a", "b", "50")] * n)
        assert distributions.risk_histogram(spark, workdir).agg(F.sum("n")).first()[0] == n


def test_histories_are_empty_when_nothing_is_high_risk(spark, workdir):
    scores(spark, table_path(workdir, "scored_txs"), [("a", "b", "50")])
    assert saved_scores.wallet_history_export(spark, workdir).count() == 0


@pytest.mark.parametrize("labels,expect", [([0, 0], (2, 0, None, None)), ([1, 1], (2, 2, None, None)), ([], (0, 0, None, None)),
                                           ([0, 1], (2, 1, 1.0, 1.0))])
def test_metrics_are_null_when_a_class_is_absent(spark, labels, expect):
    rows = spark.createDataFrame([(y, float(i)) for i, y in enumerate(labels)], "y int, s double")
    assert tuple(ranking_metrics(rows, "y", "s").first()) == expect


def test_uploads_are_analyzed_without_writing_files(spark, smallest):
    before = files_below(checkpoint_root(spark))
    assert reports.analyze_upload(spark, smallest).count() > 0
    assert reports.upload_wallet_explorer(spark, smallest).count() > 0
    assert files_below(checkpoint_root(spark)) == before


def test_features_neither_read_nor_hold_call_data(spark, smallest):
    assert "input_data" not in features(spark, smallest).columns
    narrow = transactions(spark, smallest).drop("block_number", "input_data", "ingested_at", "source_file")
    assert "input_data" not in narrow._jdf.queryExecution().executedPlan().toString()


def test_csv_and_parquet_give_the_same_transactions(spark, smallest, workdir):
    raw = landed(spark, smallest).drop("ingested_at").limit(500)
    raw.write.option("header", True).option("escape", '"').csv(f"{workdir}/csv/chain_txs.csv")
    raw.write.parquet(f"{workdir}/parquet/chain_txs.parquet")
    columns = ["transaction_hash", "block_timestamp", "from_address", "to_address", "value"]
    read = lambda kind: sorted(map(str, type_transactions(landed(spark, f"{workdir}/{kind}")).select(*columns).collect()))
    assert read("csv") == read("parquet")


def test_small_tables_give_trees_different_samples(spark):
    rows = spark.range(512).select(F.col("id").cast("string").alias("transaction_hash"))

    def samples():
        pool, size = sample_pool(rows, 200, 256, 42)
        held = {}
        for r in pool.collect():
            held.setdefault(r.tree_id, set()).add(r.transaction_hash)
        assert size == 256 and all(len(s) == 256 for s in held.values())
        return held

    first = samples()
    assert len({frozenset(s) for s in first.values()}) > 150 and samples() == first


def test_an_interrupted_first_merge_is_made_good_by_the_next(spark, smallest, workdir):
    raw = landed(spark, smallest)
    expect, table = ingest_transactions(raw), f"{workdir}/table"
    os.makedirs(f"{table}/data/_temporary/0")  # what a killed writer leaves behind
    assert current_rows(spark, table, expect.schema).count() == 0
    merge_into(table, type_transactions(raw.limit(300)))  # part of a merge, then all of it
    merge_into(table, type_transactions(raw))
    assert sorted(map(str, current_rows(spark, table, expect.schema).collect())) == sorted(map(str, expect.select(*current_rows(spark, table, expect.schema).columns).collect()))
