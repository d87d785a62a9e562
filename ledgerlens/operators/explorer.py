"""Investigator queries over scored transactions: search, activity and wallet KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import normalize_address, wallet_key
from ledgerlens.operators.watchlist import RISK_THRESHOLD

SENDER = "from_address_hashed"
RECEIVER = "to_address_hashed"
SIDES = ("sent", "received", "both")


def wallet_rows(scored: DataFrame) -> DataFrame:
    """One row per (wallet, transaction) touching it; a self-transfer appears once.

    ``is_sender`` and ``is_receiver`` tell the wallet's roles in the row.
    """
    ends = F.explode(F.array_distinct(F.array(F.col(SENDER), F.col(RECEIVER))))
    return (scored.select("*", ends.alias("wallet_hash"))
            .where(F.col("wallet_hash").isNotNull())
            .withColumns({
                "is_sender": F.coalesce(F.col("wallet_hash") == F.col(SENDER), F.lit(False)),
                "is_receiver": F.coalesce(F.col("wallet_hash") == F.col(RECEIVER), F.lit(False)),
            }))


def wallet_prefix_search(scored: DataFrame, prefix: str) -> DataFrame:
    """Wallets whose pseudonym starts with ``prefix`` (trimmed, any case), with their counts.

    The prefix filter runs on the exploded wallets before the aggregate.
    """
    p = F.coalesce(normalize_address(F.lit(prefix or "")), F.lit(""))
    rows = wallet_rows(scored).where(F.col("wallet_hash").startswith(p))
    return (rows.groupBy("wallet_hash")
            .agg(F.sum(F.col("is_sender").cast("long")).alias("sent"),
                 F.sum(F.col("is_receiver").cast("long")).alias("received")))


def wallet_activity(scored: DataFrame, wallets: DataFrame, side: str = "both") -> DataFrame:
    """Rows of the chosen wallets on one side, each (wallet, transaction) once.

    ``wallets`` is a bounded table of chosen pseudonyms and is broadcast.
    ``side_hit`` is 'sent' when the wallet sent the row and side is not
    'received', else 'received'.
    """
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}, got {side!r}")
    rows = wallet_rows(scored).join(wallets.select("wallet_hash"), on="wallet_hash",
                                    how="left_semi")
    if side == "sent":
        rows = rows.where("is_sender")
    elif side == "received":
        rows = rows.where("is_receiver")
    hit = F.when(F.col("is_sender") & F.lit(side != "received"), "sent").otherwise("received")
    return rows.select("wallet_hash", "transaction_hash", hit.alias("side_hit"), "block_timestamp",
                       "value_eth", "risk_score")


def wallet_kpis(activity: DataFrame, wallets: DataFrame) -> DataFrame:
    """Per chosen wallet: transactions, mean and maximum risk, last seen time.

    A wallet without activity keeps its row with a count of 0.
    """
    agg = (activity.groupBy("wallet_hash")
           .agg(F.count(F.lit(1)).alias("tx_count"),
                F.avg("risk_score").alias("avg_risk"), F.max("risk_score").alias("max_risk"),
                F.max("block_timestamp").alias("last_seen")))
    return (wallets.select("wallet_hash").join(agg, on="wallet_hash", how="left")
            .select("wallet_hash", F.coalesce(F.col("tx_count"), F.lit(0)).cast("bigint").alias("tx_count"),
                    "avg_risk", "max_risk", "last_seen"))


def wallet_summary(scored: DataFrame) -> DataFrame:
    """Per wallet: sent and received counts and mean and maximum risk over its rows."""
    return (wallet_rows(scored).groupBy("wallet_hash")
            .agg(F.sum(F.col("is_sender").cast("long")).alias("sent"),
                 F.sum(F.col("is_receiver").cast("long")).alias("received"),
                 F.avg("risk_score").alias("avg_risk"), F.max("risk_score").alias("max_risk")))


def wallet_cases(scored: DataFrame, wallets: DataFrame) -> DataFrame:
    """Every transaction that each chosen wallet sent or received, once per wallet."""
    return (wallet_rows(scored).join(wallets.select("wallet_hash"), on="wallet_hash", how="left_semi")
            .withColumn("wallet_key", wallet_key("wallet_hash")))


def case_summaries(cases: DataFrame, wallets: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """One row per chosen wallet over its case: counts, ether sent and received, counterparties and times.

    A self-transfer counts as sent and as received, and a wallet is not its own
    counterparty. A wallet without transactions keeps its row, with zeros and no times.
    """
    other = F.when(F.col("is_sender"), F.col(RECEIVER)).otherwise(F.col(SENDER))
    found = cases.groupBy("wallet_hash").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count_if(F.col("risk_score") >= threshold).alias("high_risk_count"),
        F.sum(F.when(F.col("is_sender"), F.col("value_eth"))).alias("sent_eth"),
        F.sum(F.when(F.col("is_receiver"), F.col("value_eth"))).alias("received_eth"),
        F.count_distinct(F.when(other != F.col("wallet_hash"), other)).alias("counterparties"),
        F.min("block_timestamp").alias("first_seen"), F.max("block_timestamp").alias("last_seen"))
    return (wallets.select("wallet_hash").join(found, on="wallet_hash", how="left")
            .na.fill(0, ["tx_count", "high_risk_count", "sent_eth", "received_eth", "counterparties"])
            .select("wallet_hash", wallet_key("wallet_hash").alias("wallet_key"), "tx_count", "high_risk_count",
                    "sent_eth", "received_eth", "counterparties", "first_seen", "last_seen"))
