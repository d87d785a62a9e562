"""Global order numbers without a single-task window.

A 1-based position over a whole table is usually written as ``row_number``
over an unpartitioned window, which moves every row into one task. Here the
table is range-partitioned and sorted instead; each partition's row count
gives its offset, and a row's position is its partition offset plus its
place inside the partition. The per-partition table is bounded by the
partition count, so it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def global_sequence(df: DataFrame, order: list[Column], out: str = "seq") -> DataFrame:
    """Add ``out``, the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key); then the
    numbering is a permutation of 1..n that does not depend on input order
    or partitioning.
    """
    tagged = materialize(df.orderBy(*order)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_pid")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_pid", "_first", "_offset"))
    return (tagged.join(F.broadcast(offsets), on="_pid")
            .withColumn(out, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
            .drop("_pid", "_mid", "_first", "_offset"))


def time_order(ts: str = "block_timestamp", key: str = "transaction_hash") -> list[Column]:
    """The scored output's order: block time ascending, missing last, hash breaking ties."""
    return [F.col(ts).asc_nulls_last(), F.col(key).asc()]


def time_sequence(df: DataFrame, ts: str = "block_timestamp", key: str = "transaction_hash", out: str = "seq") -> DataFrame:
    """``global_sequence`` in time order, without storing anything.

    Rows are numbered within each hour, which adds the number of rows in the hours before it. Rows
    without a time come last and are split by the start of their key instead.
    """
    hour = F.coalesce(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(2**62)).alias("_hour")
    start = F.when(F.col(ts).isNull(), F.substring(key, 1, 5)).otherwise("").alias("_start")
    parted = df.select("*", hour, start)
    before = Window.orderBy("_hour", "_start").rowsBetween(Window.unboundedPreceding, -1)
    # A row per hour with data.
    offsets = (parted.groupBy("_hour", "_start").agg(F.count("*").alias("_n"))
               .select("_hour", "_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    place = F.row_number().over(Window.partitionBy("_hour", "_start").orderBy(*time_order(ts, key)))
    return (parted.join(offsets, ["_hour", "_start"])
            .withColumn(out, (F.col("_offset") + place).cast("bigint")).drop("_hour", "_start", "_offset"))


def ranked_top(df: DataFrame, k: int, order: list[Column], out: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    The limit plans as a bounded top-k (``TakeOrderedAndProject``), and the
    rank window then sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(int(k))
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def running_sums(df: DataFrame, order: list[Column], cols: list[str], prefix: str = "_cum_") -> DataFrame:
    """Add inclusive running sums of ``cols`` over a total ``order`` without an unbounded single task.

    The table is range-partitioned and stored once; sums run inside each range
    partition, and each partition adds the totals of the partitions before
    it (a table with one row per partition, broadcast).
    """
    tagged = materialize(df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()))
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = tagged.groupBy("_pid").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                                      for c in cols])
    out = tagged.join(F.broadcast(offsets), on="_pid")
    return (out.withColumns({f"{prefix}{c}": F.sum(c).over(inside) + F.col(f"_off_{c}") for c in cols})
            .drop("_pid", *[f"_off_{c}" for c in cols]))
