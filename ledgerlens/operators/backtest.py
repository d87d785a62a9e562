"""Weekly alert runs replayed without hindsight.

All weeks are replayed together. A delivery counts in every run from its week until a later
one replaces it, so each is stored once with these two weeks. It is spread over the runs it
counts in only where their results are summed up at once; what is shuffled grows with the
deliveries, not with deliveries times weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.features import SENDER, add_row_features, pseudonymize, value_z_score
from ledgerlens.operators.scoring import heuristic_raw, heuristic_scale
from ledgerlens.operators.watchlist import TOP_K
from ledgerlens.session import materialize, temporary_stages
from ledgerlens.sources.transactions import REQUIRED_COLUMNS, latest_delivery

RESULT = "week_start date, new_txs bigint, alerts bigint, lowest_risk double, caught bigint, false_alarms bigint, missed bigint"
IS_NEW = "week = first_week"


def replay_weekly_alerts(typed: DataFrame, labels: DataFrame, salt: str, k: int = TOP_K) -> DataFrame:
    """Per week with new transactions: the alerts it would have raised, and how much tagged fraud they caught.

    ``typed`` holds every delivery, ``labels`` one is_fraud label per tagged transaction. A week's run
    scores all that had landed by its end and alerts on the ``k`` riskiest transactions that landed
    first in that week.
    """
    spark = typed.sparkSession
    with temporary_stages(spark):
        versions = materialize(_versions(typed, salt).join(labels.select("transaction_hash", "is_fraud"), "transaction_hash", "left"))
        arrived = versions.where(IS_NEW).groupBy("week").agg(F.count("*").alias("new_txs"), F.count_if(F.col("is_fraud") == 1).alias("fraud"))
        weeks = [r.week for r in arrived.select("week").orderBy("week").collect()]
        if not weeks:
            return spark.createDataFrame([], RESULT)
        alerts = _alerts(versions, weeks, k).groupBy("week").agg(
            F.count("*").alias("alerts"), F.min("risk_score").alias("lowest_risk"),
            F.count_if(F.col("is_fraud") == 1).alias("caught"), F.count_if(F.col("is_fraud") == 0).alias("false_alarms"))
        rows = (arrived.join(alerts, "week").orderBy("week")
                .select("week", "new_txs", "alerts", "lowest_risk", "caught", "false_alarms", F.col("fraud") - F.col("caught")).collect())
    return spark.createDataFrame(rows, RESULT)


def _versions(typed: DataFrame, salt: str) -> DataFrame:
    """Each transaction as known from ``week`` on, until the week ``replaced`` (NULL: to the end)."""
    rows = add_row_features(pseudonymize(typed.where("ingested_at IS NOT NULL").select(*REQUIRED_COLUMNS, "ingested_at"), salt))
    week = F.date_trunc("week", "ingested_at").cast("date").alias("week")
    # Digests take half the room of their hexadecimal text.
    sent = rows.select("transaction_hash", week, F.unhex(SENDER).alias(SENDER), "value_eth", F.coalesce("tx_fee", F.lit(0.0)).alias("fee"), "ingested_at")
    deliveries = Window.partitionBy("transaction_hash")
    return latest_delivery(sent, "transaction_hash", "week").drop("ingested_at").withColumns({
        "first_week": F.min("week").over(deliveries),
        "replaced": F.lead("week").over(deliveries.orderBy("week")),
    })


def _runs(weeks: list) -> Column:
    """The runs in which a version counts."""
    return F.filter(F.array(*map(F.lit, weeks)), lambda w: (w >= F.col("week")) & (F.col("replaced").isNull() | (w < F.col("replaced"))))


def _sender_stats(versions: DataFrame, weeks: list) -> DataFrame:
    """Per sender, an array with the statistics of its values in each run."""
    value = F.col("value_eth")
    parts = (versions.where(F.col(SENDER).isNotNull()).groupBy(SENDER, "week", "replaced")
             .agg(F.count(value).alias("n"), F.sum(value).alias("total"), F.avg(value).alias("part_mean"),
                  F.var_pop(value).alias("variance"), F.min(value).alias("lowest"), F.max(value).alias("highest")))
    # Dealt out by sender once; all that follows stays where it is.
    by_run = parts.repartition(SENDER).withColumn("run", F.explode(_runs(weeks)))
    run = Window.partitionBy(SENDER, "run")
    spread = F.col("n") * (F.col("variance") + F.pow(F.col("part_mean") - F.col("mean"), 2))
    merged = (by_run.withColumn("mean", F.try_divide(F.sum("total").over(run), F.sum("n").over(run)))
              .groupBy(SENDER, "run").agg(F.first("mean").alias("mean"), F.sum("n").alias("n"), F.sum(spread).alias("m2"),
                                          F.min("lowest").alias("lowest"), F.max("highest").alias("highest")))
    std = F.when(F.col("n") >= 2, F.sqrt(F.col("m2") / (F.col("n") - 1))).alias("std")
    return merged.groupBy(SENDER).agg(F.collect_list(F.struct("run", "mean", std, "lowest", "highest")).alias("stats"))


def _alerts(versions: DataFrame, weeks: list, k: int) -> DataFrame:
    """The ``k`` riskiest new transactions of each week, as its run scores them."""
    fees = (versions.groupBy("week", "replaced").agg(F.min("fee").alias("lo"), F.max("fee").alias("hi"))
            .select(F.explode(_runs(weeks)).alias("run"), "lo", "hi")
            .groupBy("run").agg(F.min("lo").alias("lowest_fee"), F.max("hi").alias("highest_fee")))
    fees = F.broadcast(materialize(fees.coalesce(1)))
    stats = _sender_stats(versions, weeks)

    def raw(rows: DataFrame, runs: Column) -> DataFrame:
        """Rows with the raw risk they have in each of ``runs``."""
        known = rows.where(F.col(SENDER).isNotNull()).join(stats, SENDER).withColumn(
            "s", F.explode(F.filter("stats", lambda s: F.array_contains(runs, s["run"])))).drop("stats")
        z = value_z_score(F.col("value_eth"), *(F.col(f"s.{c}") for c in ("mean", "std", "lowest", "highest")))
        known = known.select(*rows.columns, F.col("s.run").alias("run"), z.alias("z"))
        unknown = rows.where(F.col(SENDER).isNull()).select("*", F.explode(runs).alias("run"), F.lit(0.0).alias("z"))
        return known.unionByName(unknown).join(fees, "run").withColumn("raw", heuristic_raw(*map(F.col, ("z", "fee", "lowest_fee", "highest_fee"))))

    counted = versions.select(SENDER, "value_eth", "fee", "week", "replaced")
    ranges = raw(counted, _runs(weeks)).groupBy("run").agg(F.min("raw").alias("lowest_raw"), F.max("raw").alias("highest_raw"))
    ranges = F.broadcast(materialize(ranges.coalesce(1)))
    new = raw(versions.where(IS_NEW).drop("first_week", "replaced"), F.array("week")).join(ranges, "run")
    scored = new.select("week", "transaction_hash", "is_fraud", heuristic_scale(*map(F.col, ("raw", "lowest_raw", "highest_raw"))).alias("risk_score"))
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("risk_score"), "transaction_hash"))
    return scored.withColumn("place", place).where(F.col("place") <= k)
