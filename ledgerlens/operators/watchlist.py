"""High-risk filters, wallet risk counts, watchlists, deep dives and histories.

A watchlist is bounded by its size parameter (50 by default), which makes it
safe to broadcast into joins against the full scored table. For saved watchlists
of unknown size, adaptive execution picks the join from their measured size, and rows that
no listed wallet can have touched are dropped before it by a Bloom filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import normalize_address, wallet_key
from ledgerlens.operators.membership import ListedValues
from ledgerlens.operators.ordering import ranked_top, time_sequence

RISK_THRESHOLD = 95.0
WATCHLIST_SIZE = 50
TOP_K = 100

SENDER = "from_address_hashed"
RECEIVER = "to_address_hashed"


def high_risk(scored: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Rows whose risk is at or above the threshold; NULL risk never qualifies."""
    return scored.where(F.col("risk_score") >= F.lit(float(threshold)))


def high_risk_flag(scored: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Add ``is_risky``: risk at or above the threshold, false for NULL risk."""
    return scored.withColumn(
        "is_risky", F.coalesce(F.col("risk_score") >= F.lit(float(threshold)), F.lit(False)))


def _endpoints(df: DataFrame) -> DataFrame:
    """One row per (transaction, end): the wallet and its role; NULL wallets dropped."""
    ends = F.explode(F.array(
        F.struct(F.col(SENDER).alias("wallet_hash"), F.lit("sender").alias("role")),
        F.struct(F.col(RECEIVER).alias("wallet_hash"), F.lit("receiver").alias("role"))))
    return (df.select(ends.alias("_e"))
            .select("_e.wallet_hash", "_e.role")
            .where(F.col("wallet_hash").isNotNull()))


def risky_counts_by_role(high: DataFrame) -> DataFrame:
    """High-risk rows per (wallet, role); a self-transfer counts once in each role."""
    return (_endpoints(high).groupBy("wallet_hash", "role")
            .agg(F.count(F.lit(1)).alias("risky_tx_count")))


def wallet_risk_counts(high: DataFrame) -> DataFrame:
    """High-risk rows sent plus received per wallet; a self-transfer counts twice.

    Counting both ends in one aggregate is the sum over roles; the partial
    aggregate runs map-side, so a hot wallet costs one row per task.
    """
    return (_endpoints(high).groupBy("wallet_hash")
            .agg(F.count(F.lit(1)).alias("risky_tx_count")))


def build_watchlist(counts: DataFrame, size: int = WATCHLIST_SIZE) -> DataFrame:
    """The ``size`` wallets with the most high-risk rows, ties by hash, ranked from 1."""
    order = [F.col("risky_tx_count").desc(), F.col("wallet_hash").asc()]
    return ranked_top(counts, size, order).select("wallet_hash", "risky_tx_count", "rank")


def risk_levels(watchlist: DataFrame) -> DataFrame:
    """Label each listed wallet Low, Medium or High by three equal-width count bins.

    With ``d = count - min`` and ``r = max - min`` over the list: Medium if
    ``r = 0``; else Low if ``3d <= r``, Medium if ``3d <= 2r``, else High.
    The bins are right-closed, and the window covers the bounded list only.
    """
    whole = Window.partitionBy(F.lit(0))
    d = F.col("risky_tx_count") - F.min("risky_tx_count").over(whole)
    r = F.max("risky_tx_count").over(whole) - F.min("risky_tx_count").over(whole)
    level = (F.when(r == 0, "Medium").when(3 * d <= r, "Low")
             .when(3 * d <= 2 * r, "Medium").otherwise("High"))
    return watchlist.withColumn("risk_level", level)


def watchlist_with_levels(scored: DataFrame, threshold: float = RISK_THRESHOLD,
                          size: int = WATCHLIST_SIZE) -> DataFrame:
    """Counts, top ``size`` and risk levels in one plan."""
    wl = build_watchlist(wallet_risk_counts(high_risk(scored, threshold)), size)
    return risk_levels(wl).select("wallet_hash", "risky_tx_count", "risk_level")


def deep_dive(scored: DataFrame, watchlist: DataFrame, listed_small: bool = True) -> DataFrame:
    """Every row whose sender or receiver is listed, once, with direction and sender count.

    ``direction`` is 'sent' when the sender is listed (also when both are),
    else 'received'; ``risky_tx_count`` is the sender's listed count or 0.
    Two equi-joins replace the ``OR`` condition, which would plan as a
    nested-loop join.
    """
    wl = watchlist.select("wallet_hash", "risky_tx_count")
    senders = wl.select(F.col("wallet_hash").alias(SENDER),
                        F.col("risky_tx_count").alias("_sender_count"), F.lit(True).alias("_as_sender"))
    receivers = wl.select(F.col("wallet_hash").alias(RECEIVER), F.lit(True).alias("_as_receiver"))
    if listed_small:
        senders, receivers = F.broadcast(senders), F.broadcast(receivers)
    else:
        listed = ListedValues(wl, "wallet_hash")
        scored = scored.where(listed.may_hold(SENDER) | listed.may_hold(RECEIVER))
    joined = (scored.join(senders, on=SENDER, how="left")
              .join(receivers, on=RECEIVER, how="left")
              .where(F.col("_as_sender") | F.col("_as_receiver")))
    out = joined.withColumns({
        "direction": F.when(F.col("_as_sender"), F.lit("sent")).otherwise(F.lit("received")),
        "risky_tx_count": F.coalesce(F.col("_sender_count"), F.lit(0)).cast("bigint"),
    })
    return out.select(*scored.columns, "direction", "risky_tx_count")


def sent_by_listed(scored: DataFrame, watchlist: DataFrame, listed_small: bool = True) -> DataFrame:
    """Rows whose sender is listed, with the sender as ``wallet_hash``."""
    wl = watchlist.select(F.col("wallet_hash").alias(SENDER)).distinct()
    if listed_small:
        wl = F.broadcast(wl)
    else:
        scored = scored.where(ListedValues(wl, SENDER).may_hold(SENDER))
    return scored.join(wl, on=SENDER, how="left_semi").withColumn("wallet_hash", F.col(SENDER))


def wallet_history(scored: DataFrame, watchlist: DataFrame, listed_small: bool = True) -> DataFrame:
    """Everything each listed wallet sent, keyed by the wallet's safe storage key.

    Times are rendered in UTC as ``yyyy-MM-dd HH:mm:ss+0000``.
    """
    sent = sent_by_listed(scored, watchlist, listed_small)
    return sent.select(
        "wallet_hash",
        wallet_key("wallet_hash").alias("wallet_key"),
        "transaction_hash",
        F.date_format("block_timestamp", "yyyy-MM-dd HH:mm:ssxx").alias("block_timestamp"),
        "value_eth", "risk_score")


def watchlist_avg_risk(scored: DataFrame, watchlist: DataFrame, listed_small: bool = True) -> DataFrame:
    """Per listed wallet: sent rows with a risk, their mean risk (0.0 if none) and the listed count."""
    sent = sent_by_listed(scored, watchlist, listed_small)
    agg = (sent.groupBy("wallet_hash")
           .agg(F.count("risk_score").alias("sent_count"), F.avg("risk_score").alias("avg_risk")))
    return (watchlist.select("wallet_hash", "risky_tx_count").join(agg, on="wallet_hash", how="left")
            .select("wallet_hash", "risky_tx_count",
                    F.coalesce(F.col("sent_count"), F.lit(0)).cast("bigint").alias("sent_count"),
                    F.coalesce(F.col("avg_risk"), F.lit(0.0)).alias("avg_risk")))


def flag_risky_history(scored: DataFrame, watchlist: DataFrame, threshold: float = RISK_THRESHOLD,
                       listed_small: bool = True) -> DataFrame:
    """Each row sent by a listed wallet, flagged risky at the threshold."""
    sent = high_risk_flag(sent_by_listed(scored, watchlist, listed_small), threshold)
    return sent.select("transaction_hash", "wallet_hash", "risk_score", "is_risky")


def top_risky(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    """The alerts table: ``k`` highest risks, ties by hash, NULL risk left out, ranked."""
    order = [F.col("risk_score").desc(), F.col("transaction_hash").asc()]
    top = ranked_top(scored.where(F.col("risk_score").isNotNull()), k, order)
    return top.select("transaction_hash", "value_eth", "risk_score", "block_timestamp", SENDER, "rank")


def top_senders_by_avg_risk(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders with the highest mean risk, rounded to 2 decimals before ranking."""
    from ledgerlens.functions import round2_half_even

    per_sender = (scored.where(F.col(SENDER).isNotNull() & F.col("risk_score").isNotNull())
                  .groupBy(SENDER)
                  .agg(round2_half_even(F.avg("risk_score")).alias("avg_risk"),
                       F.count(F.lit(1)).alias("n_tx")))
    order = [F.col("avg_risk").desc(), F.col(SENDER).asc()]
    return ranked_top(per_sender, k, order).select(SENDER, "avg_risk", "n_tx", "rank")


def compare_watchlists(saved: DataFrame, current: DataFrame, counts: DataFrame, fraud: DataFrame) -> DataFrame:
    """Every wallet of a saved or the current watchlist: whether it stays, joins or leaves, with its latest figures.

    ``counts`` holds high-risk rows per wallet, ``fraud`` the scored rows tagged as fraud; a
    self-transfer among those counts once.
    """
    ends = F.array_distinct(F.array(SENDER, RECEIVER))
    tagged = fraud.select(F.explode(ends).alias("wallet_hash")).groupBy("wallet_hash").agg(F.count("*").alias("tagged_fraud"))
    lists = (saved.select("wallet_hash", F.col("risky_tx_count").alias("saved_count"), F.lit(True).alias("_saved"))
             .join(current.select("wallet_hash", F.lit(True).alias("_current")), "wallet_hash", "full"))
    status = F.when(F.col("_current").isNull(), "dropped").when(F.col("_saved").isNull(), "added").otherwise("kept")
    return (lists.join(counts, "wallet_hash", "left").join(tagged, "wallet_hash", "left")
            .select("wallet_hash", status.alias("status"), "saved_count",
                    F.coalesce("risky_tx_count", F.lit(0)).cast("bigint").alias("current_count"),
                    F.coalesce("tagged_fraud", F.lit(0)).cast("bigint").alias("tagged_fraud")))


def wallet_set(spark, wallets: list[str]) -> DataFrame:
    """A one-column table of chosen wallets, normalized like stored pseudonyms."""
    rows = [(str(w),) for w in wallets if w is not None]
    df = spark.createDataFrame(rows, "wallet_hash string")
    return (df.select(normalize_address("wallet_hash").alias("wallet_hash"))
            .where(F.col("wallet_hash").isNotNull()).distinct())


def wallet_timeline(scored: DataFrame, wallet: str) -> DataFrame:
    """One wallet's sent rows, oldest first, with a 1-based ``seq``."""
    target = normalize_address(F.lit(wallet))
    return time_sequence(scored.where(F.col(SENDER) == target)).select(
        "transaction_hash", "block_timestamp", "value_eth", "risk_score", "seq")
