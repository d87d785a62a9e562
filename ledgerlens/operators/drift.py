"""How far the distributions of features have moved since a model was trained.

The measure is the largest difference between two cumulative distributions (the two-sample
Kolmogorov-Smirnov statistic). Values are counted before they are ordered, and running
counts come from range-partitioned sums, so no feature and no period is one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import running_sums

DAY_MICROS = 86_400_000_000


def feature_drift(values: DataFrame, features: list[str], start: str, days: int = 7, at: str = "block_timestamp") -> DataFrame:
    """Per feature and span of ``days`` from ``start`` (UTC) on: its drift from all that came before ``start``.

    ``values`` holds the features as doubles, none NULL, and the time ``at``; rows without a time
    take no part. Without anything before ``start`` the drift is NULL.
    """
    since = F.unix_micros(at) - F.unix_micros(F.lit(start).cast("timestamp"))
    period = F.when(since < 0, -1).otherwise(F.floor(since / F.lit(days * DAY_MICROS))).cast("int").alias("period")
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("feature"), F.col(c).alias("x")) for i, c in enumerate(features)]))
    counted = (values.where(F.col(at).isNotNull()).select(period, each.alias("v"))
               .groupBy("v.feature", "v.x", "period").agg(F.count("*").alias("n")))
    base = F.coalesce(F.sum(F.when(F.col("period") < 0, F.col("n"))), F.lit(0)).alias("base")
    later = F.collect_list(F.when(F.col("period") >= 0, F.struct("period", "n"))).alias("later")  # at most one entry per period
    by_value = running_sums(counted.groupBy("feature", "x").agg(base, later), [F.col("feature"), F.col("x")], ["base"])
    points = by_value.select("feature", "x", "base", "_cum_base", F.inline("later"))
    summed = running_sums(points, [F.col("feature"), F.col("period"), F.col("x")], ["n"])

    # Running counts go on from one feature and period to the next; what came before is taken off again.
    totals = summed.groupBy("feature", "period").agg(F.sum("n").alias("n_period"))
    before = Window.orderBy("feature", "period").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_before", F.coalesce(F.sum("n_period").over(before), F.lit(0)))
    n_base = values.where(F.unix_micros(at) < F.unix_micros(F.lit(start).cast("timestamp"))).count()
    base_to = F.col("_cum_base") - F.col("feature") * F.lit(n_base)
    period_to = F.col("_cum_n") - F.col("_before")

    def apart(b, p):
        return F.abs(F.try_divide(b, F.lit(n_base)) - p / F.col("n_period"))

    largest = F.max(F.greatest(apart(base_to, period_to), apart(base_to - F.col("base"), period_to - F.col("n"))))
    names = F.array(*[F.lit(c) for c in features])
    return (summed.join(offsets, ["feature", "period"]).groupBy("feature", "period", "n_period").agg(largest.alias("drift"))
            .select(F.date_add(F.lit(start).cast("timestamp").cast("date"), F.col("period") * days).alias("period_start"),
                    F.get(names, F.col("feature")).alias("feature"), F.lit(n_base).cast("bigint").alias("n_baseline"),
                    F.col("n_period").alias("n"), "drift"))
