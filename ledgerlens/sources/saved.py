"""Saved reports read back as text: scored transactions, watchlists and fraud tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import normalize_address, parse_number, parse_utc_timestamp
from ledgerlens.sources.transactions import read_landed, require_columns

SAVED_SCORE_COLUMNS = [
    "transaction_hash", "block_timestamp", "from_address_hashed", "to_address_hashed",
    "value_eth", "risk_score", "hour",
]


def parse_saved_scores(raw: DataFrame) -> DataFrame:
    """Typed saved-score rows (row-local, so it also runs on streams)."""
    require_columns(raw, ["transaction_hash", "block_timestamp", "from_address_hashed",
                          "to_address_hashed", "value_eth", "risk_score"])
    ts = parse_utc_timestamp("block_timestamp")
    typed = raw.select(
        F.col("transaction_hash").cast("string").alias("transaction_hash"),
        ts.alias("block_timestamp"),
        normalize_address("from_address_hashed").alias("from_address_hashed"),
        normalize_address("to_address_hashed").alias("to_address_hashed"),
        parse_number("value_eth").alias("value_eth"),
        parse_number("risk_score").alias("risk_score"),
    ).withColumn("hour", F.hour("block_timestamp"))
    return typed.select(*SAVED_SCORE_COLUMNS)


def type_saved_scores(raw: DataFrame) -> DataFrame:
    """Typed saved scores: UTC instants, numbers, and normalized pseudonyms.

    One row per transaction hash; repeated hashes are promised to be copies,
    so any one of them may stand for the hash. De-duplicating by the hash
    alone (combined map-side) keeps column pruning: a job that needs only
    the risk reads only the hash and risk columns.
    """
    return parse_saved_scores(raw).dropDuplicates(["transaction_hash"])


def load_saved_scores(spark: SparkSession, path: str, fmt: str = "parquet", sender: str | None = None) -> DataFrame:
    """Read a saved scored-transactions report with proper types.

    With ``sender`` only what that wallet sent is kept, before copies are sought.
    """
    rows = parse_saved_scores(read_landed(spark, path, fmt))
    if sender is not None:
        rows = rows.where(F.col("from_address_hashed") == normalize_address(F.lit(sender)))
    return rows.dropDuplicates(["transaction_hash"])


def type_watchlist(raw: DataFrame) -> DataFrame:
    """Saved watchlist with normalized pseudonyms; repeats keep the largest count."""
    require_columns(raw, ["wallet_hash", "risky_tx_count"])
    return (raw.select(normalize_address("wallet_hash").alias("wallet_hash"),
                       F.col("risky_tx_count").cast("bigint").alias("risky_tx_count"))
            .where(F.col("wallet_hash").isNotNull())
            .groupBy("wallet_hash").agg(F.max("risky_tx_count").alias("risky_tx_count")))


def load_watchlist(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return type_watchlist(read_landed(spark, path, fmt))


def load_tags(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    raw = read_landed(spark, path, fmt)
    require_columns(raw, ["tag_id", "transaction_hash", "is_fraud", "tagged_at", "source"])
    return raw.select(
        F.col("tag_id").cast("bigint").alias("tag_id"),
        F.col("transaction_hash").cast("string").alias("transaction_hash"),
        F.col("is_fraud").cast("int").alias("is_fraud"),
        F.col("tagged_at").cast("timestamp").alias("tagged_at"),
        F.col("source").cast("string").alias("source"),
    )
