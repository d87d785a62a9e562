"""Where money can have gone: wallets reached from listed ones through chains of transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.explorer import RECEIVER, SENDER
from ledgerlens.session import materialize


def trace_funds(scored: DataFrame, listed: DataFrame) -> DataFrame:
    """(wallet_hash, hops, first_reached) of every wallet that listed wallets' money could reach.

    Each transfer of a chain happens at the time of the one before it or later.
    ``hops`` is the fewest transfers of such a chain and ``first_reached`` the
    earliest time at which one ends. Listed wallets are not reported, and
    transfers without a sender, receiver or time are in no chain.

    Round ``k`` knows the earliest time each wallet is reached within ``k`` transfers.
    A wallet reached earlier than before passes on only the transfers that this
    makes possible, so each transfer is followed at most once over all rounds. The
    rounds end when no time improves.
    """
    wallets = materialize(listed.select("wallet_hash").where(F.col("wallet_hash").isNotNull()).distinct())
    transfers = materialize(
        scored.select(F.col(SENDER).alias("sender"), F.col(RECEIVER).alias("receiver"), F.col("block_timestamp").alias("at"))
        .dropna().distinct()
        .join(wallets, F.col("receiver") == F.col("wallet_hash"), "left_anti"))
    never = F.lit(None).cast("timestamp")
    # A listed wallet can send at any time; ``since`` and ``until`` bound the transfers newly possible.
    changed = wallets.select("wallet_hash", never.alias("since"), never.alias("until"))
    reached = changed.limit(0).select("wallet_hash", F.lit(0).alias("hops"), F.col("since").alias("first_reached"))
    hops = 0
    while not changed.isEmpty():
        hops += 1
        found = (transfers.join(changed, F.col("sender") == F.col("wallet_hash"))
                 .where((F.col("since").isNull() | (F.col("at") >= F.col("since")))
                        & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
                 .groupBy(F.col("receiver").alias("wallet_hash")).agg(F.min("at").alias("found")))
        merged = materialize(reached.join(found, "wallet_hash", "full").select(
            "wallet_hash", F.coalesce("hops", F.lit(hops)).alias("hops"),
            F.least("first_reached", "found").alias("first_reached"), F.col("first_reached").alias("before")))
        changed = (merged.where(F.col("before").isNull() | (F.col("first_reached") < F.col("before")))
                   .select("wallet_hash", F.col("first_reached").alias("since"), F.col("before").alias("until")))
        reached = merged.drop("before")
    return reached
