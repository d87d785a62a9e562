"""The Bloom filter keeps every listed value and drops nearly all others before any shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators.membership import ListedValues
from ledgerlens.operators.watchlist import deep_dive, sent_by_listed


def wallets(spark, start, end, name="wallet"):
    return spark.range(start, end).select(F.sha2(F.col("id").cast("string"), 256).alias(name))


def test_all_listed_and_few_other_values_pass(spark):
    listed = ListedValues(wallets(spark, 0, 20_000), "wallet", words=2**13)
    assert wallets(spark, 0, 20_000).where(listed.may_hold("wallet")).count() == 20_000
    assert wallets(spark, 20_000, 120_000).where(listed.may_hold("wallet")).count() < 2_000


def test_nothing_passes_an_empty_list_and_null_never_does(spark):
    nulls = spark.createDataFrame([(None,), ("a",)], "wallet string")
    assert nulls.where(ListedValues(nulls.limit(0), "wallet").may_hold("wallet")).count() == 0
    assert [r.wallet for r in nulls.where(ListedValues(nulls, "wallet").may_hold("wallet")).collect()] == ["a"]


def test_large_lists_give_the_rows_of_small_ones(spark):
    scored = spark.range(3_000).select(
        F.col("id").cast("string").alias("transaction_hash"),
        F.when(F.col("id") % 11 != 0, F.sha2((F.col("id") % 97).cast("string"), 256)).alias("from_address_hashed"),
        F.sha2((F.col("id") % 89).cast("string"), 256).alias("to_address_hashed"))
    listed = wallets(spark, 0, 9, "wallet_hash").withColumn("risky_tx_count", F.lit(3).cast("bigint"))
    for job in (deep_dive, sent_by_listed):
        small, large = (sorted(map(str, job(scored, listed, small).collect())) for small in (True, False))
        assert small == large and small
