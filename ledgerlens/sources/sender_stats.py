"""Value statistics of senders, kept between merges of new deliveries.

The first update sums up the whole table. Later ones add what new transactions
change: a sender's statistics are merged with those of its new transactions, and only senders
of which a stored transaction was corrected are summed up again. Every update appends
rows for the senders it touched; a sender's latest row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.features import SENDER, sender_value_stats
from ledgerlens.session import materialize
from ledgerlens.sources.transactions import latest_delivery, path_exists

STORED = f"{SENDER} string, n_values bigint, sender_mean double, sender_std double, version bigint"
STATS = ["n_values", "sender_mean", "sender_std"]


def kept_stats(spark: SparkSession, store: str, before: int | None = None, senders: DataFrame | None = None) -> DataFrame:
    """Per sender: count, mean and sample deviation of its values, as of the last update.

    ``before`` leaves out that version and later ones; ``senders`` names the senders to look up.
    Senders left without any transaction by corrections are absent.
    """
    if not path_exists(spark, store):
        return spark.createDataFrame([], STORED).select(SENDER, *STATS)
    rows = spark.read.schema(STORED).parquet(store)
    if before is not None:
        rows = rows.where(F.col("version") < before)
    if senders is not None:
        rows = rows.join(senders, SENDER, "left_semi")
    latest = F.max_by(F.struct(*STATS), "version").alias("latest")
    return rows.groupBy(SENDER).agg(latest).where("latest.n_values IS NOT NULL").select(SENDER, "latest.*")


def _squares(n: str, std: str):
    """Sum of squared distances from the mean."""
    return F.coalesce(F.col(std) * F.col(std) * (F.col(n) - 1), F.lit(0.0))


def _merged(kept: DataFrame, new: DataFrame) -> DataFrame:
    """Statistics of two sets of values together, for the senders of ``new``."""
    old = kept.select(SENDER, *[F.col(c).alias(f"_{c}") for c in STATS])
    both = new.join(old, SENDER, "left").withColumn("_n", F.coalesce("_n_values", F.lit(0)))
    n = F.col("n_values") + F.col("_n")
    apart = F.coalesce(F.col("sender_mean") - F.col("_sender_mean"), F.lit(0.0))
    mean = F.when(F.col("n_values") == 0, F.col("_sender_mean")).when(F.col("_n") == 0, F.col("sender_mean")).otherwise(
        F.col("_sender_mean") + apart * F.col("n_values") / n)
    squares = _squares("n_values", "sender_std") + _squares("_n", "_sender_std") + F.try_divide(apart * apart * F.col("n_values") * F.col("_n"), n)
    return both.select(SENDER, n.alias("n_values"), mean.alias("sender_mean"),
                       F.when(n >= 2, F.sqrt(squares / (n - 1))).alias("sender_std"))


def update_stats(store: str, before: DataFrame, delivered: DataFrame, version: int) -> None:
    """Bring the statistics in the folder ``store`` up to date with newly delivered rows.

    ``before`` holds the transactions, one row per hash, that the last update knew, and
    ``delivered`` the rows merged since; both have transaction_hash, ingested_at, the sender's pseudonym
    and value_eth. ``version`` grows from update to update; an update repeated under its
    version changes nothing.
    """
    spark = before.sparkSession
    columns = ["transaction_hash", "ingested_at", SENDER, "value_eth"]
    before, delivered = before.select(*columns), delivered.select(*columns)
    if kept_stats(spark, store, version).isEmpty():
        changed = sender_value_stats(latest_delivery(before.unionByName(delivered)))
    else:
        changed = _changes(store, before, latest_delivery(delivered), version)
    changed.select("*", F.lit(version).cast("bigint").alias("version")).write.mode("append").parquet(store)


def _changes(store: str, before: DataFrame, added: DataFrame, version: int) -> DataFrame:
    """New statistics of the senders that ``added`` touches; all NULL for those left without transactions."""
    spark = before.sparkSession
    # Only stored rows that were delivered again are joined, so the stored table is not shuffled for few deliveries.
    old = (before.join(added.select("transaction_hash"), "transaction_hash", "left_semi")
           .select("transaction_hash", F.struct("ingested_at", SENDER, "value_eth").alias("old")))
    met = materialize(added.join(old, "transaction_hash", "left"))
    fresh = met.where("old IS NULL").drop("old")
    same = F.col(SENDER).eqNullSafe(F.col(f"old.{SENDER}")) & F.col("value_eth").eqNullSafe(F.col("old.value_eth"))
    corrected = met.where(F.col("old").isNotNull() & (F.struct("ingested_at") > F.struct("old.ingested_at")) & ~same)
    again = (corrected.select(F.explode(F.array(SENDER, f"old.{SENDER}")).alias(SENDER))
             .where(F.col(SENDER).isNotNull()).distinct())

    new = sender_value_stats(fresh.join(again, SENDER, "left_anti"))
    merged = _merged(kept_stats(spark, store, version, new.select(SENDER)), new)
    unchanged = before.join(again, SENDER, "left_semi").join(corrected.select("transaction_hash"), "transaction_hash", "left_anti")
    rows = unchanged.unionByName(corrected.drop("old")).unionByName(fresh.join(again, SENDER, "left_semi"))
    return merged.unionByName(again.join(sender_value_stats(rows), SENDER, "left"))
