"""What wallets sent, kept between runs and laid out by wallet.

Every run adds the histories it found; nothing stored is read or rewritten for that. A
wallet's rows lie in a folder of its own, so opening it touches no other wallet's files,
however many there are. A transaction that several runs have scored counts as the
latest of them did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import normalize_address, wallet_key
from ledgerlens.sources.transactions import path_exists

STORED = "wallet_hash string, transaction_hash string, block_timestamp timestamp, value_eth double, risk_score double, run string"


def extend_histories(sent: DataFrame, store: str, run: str) -> None:
    """Add to the folder ``store`` what wallets sent, as scored by ``run``; names of later runs sort higher.

    ``sent`` holds wallet_hash and the columns of saved scores. Adding a run again changes nothing that is read.
    """
    (sent.select("wallet_hash", "transaction_hash", "block_timestamp", "value_eth", "risk_score", F.lit(run).alias("run"),
                 wallet_key("wallet_hash").alias("wallet_key"))
     .hint("rebalance", F.col("wallet_key")).write.mode("append").partitionBy("wallet_key").parquet(store))


def open_history(spark: SparkSession, store: str, wallet: str) -> DataFrame:
    """Everything the store knows of one wallet, one row per transaction; no rows for an unknown wallet.

    Case and outer white space of ``wallet`` do not matter.
    """
    key = spark.range(1).select(wallet_key(normalize_address(F.lit(wallet)))).first()[0]
    folder = f"{store.rstrip('/')}/wallet_key={key}"
    if key is None or not path_exists(spark, folder):
        return spark.createDataFrame([], STORED).drop("run")
    found = F.max_by(F.struct("wallet_hash", "block_timestamp", "value_eth", "risk_score"), "run")
    return (spark.read.schema(STORED).parquet(folder).groupBy("transaction_hash").agg(found.alias("found"))
            .select("found.wallet_hash", "transaction_hash", "found.block_timestamp", "found.value_eth", "found.risk_score"))
