"""Quantiles, pseudo-labels, evaluation samples, ROC AUC and average precision.

Nothing here relies on scores having few distinct values: exact quantiles narrow
down ranges over a few passes, and the ranking metrics reduce rows to label
counts per score before they are ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.selection import quantiles
from ledgerlens.session import materialize

EVAL_SEED = 42
NEGATIVE_RATIO = 5
# Negatives are ranked by a seeded 64-bit hash; its top bits split them into
# this many buckets so that only one bucket is ever ranked row by row.
SAMPLE_BUCKET_BITS = 20


def exact_quantile(df: DataFrame, col: str, q: float) -> DataFrame:
    """One row: q, n and the linearly interpolated quantile (position (n - 1) q), NULL without values."""
    n, (threshold,) = quantiles(df, col, [q]).get(None, (0, [None]))
    return df.sparkSession.createDataFrame([(float(q), n, threshold)], "q double, n bigint, threshold double")


def pseudo_labels(scored: DataFrame, q: float = 0.99, score: str = "risk_score") -> DataFrame:
    """Label rows 1 when their score reaches the q-quantile of all scores, else 0."""
    used = scored.where(F.col(score).isNotNull())
    threshold = exact_quantile(used, score, q).first()["threshold"]
    label = F.when(F.col(score) >= F.lit(threshold), 1).otherwise(0).cast("int")
    return used.withColumn("is_simulated_anomaly", label)


def _seeded_hash(key: str, seed: int):
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def sample_negatives(negatives: DataFrame, k: int, seed: int = EVAL_SEED,
                     key: str = "transaction_hash") -> DataFrame:
    """Exactly ``min(k, n)`` rows drawn uniformly without replacement.

    Rows are ranked by a seeded hash of the key. The hash's top bits bucket
    them; whole buckets are kept up to the one where the k-th row falls, and
    only that bucket is ranked, so no task sees more than one bucket.
    """
    if k <= 0:
        return negatives.limit(0)
    h = _seeded_hash(key, seed)
    tagged = negatives.withColumn("_h", h).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h"), 64 - SAMPLE_BUCKET_BITS))
    from ledgerlens.operators.ordering import running_sums

    per_bucket = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    counts = running_sums(per_bucket, [F.col("_b")], ["_n"]).withColumnRenamed("_cum__n", "_cum")
    boundary = counts.where(F.col("_cum") >= k).orderBy("_b").limit(1).first()
    if boundary is None:
        return negatives
    b, need = boundary["_b"], k - (boundary["_cum"] - boundary["_n"])
    inside = Window.partitionBy("_b").orderBy("_h", key)
    edge = (tagged.where(F.col("_b") == b)
            .withColumn("_r", F.row_number().over(inside))
            .where(F.col("_r") <= need).drop("_r"))
    return tagged.where(F.col("_b") < b).unionByName(edge).drop("_h", "_b")


def evaluation_sample(labelled: DataFrame, label: str = "is_simulated_anomaly",
                      ratio: int = NEGATIVE_RATIO, seed: int = EVAL_SEED) -> DataFrame:
    """All positives plus ``min(ratio * P, N)`` negatives drawn at random."""
    counts = labelled.agg(F.sum(label).alias("p"), F.count(F.lit(1)).alias("n")).first()
    p = int(counts["p"] or 0)
    negatives = labelled.where(F.col(label) == 0)
    return labelled.where(F.col(label) == 1).unionByName(
        sample_negatives(negatives, ratio * p, seed))


def ranking_metrics(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row: n, n_positive, ROC AUC (ties count half) and average precision.

    Rows are reduced to label counts per distinct score first; running
    counts over the scores, descending, come from a range-partitioned sum,
    so even a continuous score never lands in one task. AUC adds, per score,
    its positives times the negatives below it plus half the tied negatives;
    AP adds recall gained times precision at each score, descending. Both
    are NULL when a class is absent.
    """
    per = (df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
           .groupBy(score)
           .agg(F.sum(F.col(label).cast("long")).alias("_pos"),
                F.count(F.lit(1)).alias("_cnt"))
           .withColumn("_neg", F.col("_cnt") - F.col("_pos")))
    from ledgerlens.operators.ordering import running_sums

    totals = per.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N")).first()
    ranked = running_sums(per, [F.col(score).desc()], ["_pos", "_neg"])
    cum = ranked.select(
        "_pos", "_neg", F.col("_cum__pos").alias("_tp"), F.col("_cum__neg").alias("_fp"),
        F.lit(totals["_P"] or 0).cast("long").alias("_P"), F.lit(totals["_N"] or 0).cast("long").alias("_N"))
    neg_below = F.col("_N") - F.col("_fp")
    metrics = cum.agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("n"),
        F.sum("_pos").alias("n_positive"),
        F.first("_P").alias("_P"), F.first("_N").alias("_N"),
        F.sum(F.col("_pos") * neg_below + 0.5 * F.col("_pos") * F.col("_neg")).alias("_auc"),
        F.sum(F.try_divide(F.col("_pos"), F.col("_P")) * (F.col("_tp") / (F.col("_tp") + F.col("_fp")))).alias("_ap"))
    both = (F.col("_P") > 0) & (F.col("_N") > 0)
    return metrics.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("n_positive"), F.lit(0)).cast("bigint").alias("n_positive"),
        F.when(both, F.col("_auc") / (F.col("_P") * F.col("_N"))).alias("roc_auc"),
        F.when(both, F.col("_ap")).alias("average_precision"))


def latest_labels(tags: DataFrame) -> DataFrame:
    """One current label per transaction from its latest tag (by time, then tag id).

    ``conflicting`` marks transactions whose tags hold both labels.
    """
    latest = F.struct("tagged_at", "tag_id")
    return (tags.groupBy("transaction_hash")
            .agg(F.max_by("is_fraud", latest).cast("int").alias("is_fraud"),
                 F.count(F.lit(1)).alias("n_tags"),
                 (F.max("is_fraud") != F.min("is_fraud")).alias("conflicting"),
                 F.max_by("source", latest).alias("last_source"),
                 F.max("tagged_at").alias("last_tagged_at")))


def metrics_against_tags(scored: DataFrame, labels: DataFrame, score: str = "risk_score") -> DataFrame:
    """Ranking metrics of ``score`` over transactions present in both tables."""
    joined = (scored.where(F.col(score).isNotNull()).select("transaction_hash", score)
              .join(labels.select("transaction_hash", "is_fraud"), on="transaction_hash"))
    return ranking_metrics(joined, "is_fraud", score)


def threshold_curve(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """What every distinct risk score would do as the alert threshold.

    ``alerts`` counts all transactions at or above it; the four outcome counts,
    precision and recall cover labelled transactions only, and a ratio is NULL when
    its divisor is 0. Rows are reduced to counts per score before they are ordered.
    """
    from ledgerlens.operators.ordering import running_sums

    per = (scored.where(F.col("risk_score").isNotNull())
           .join(labels.select("transaction_hash", "is_fraud"), on="transaction_hash", how="left")
           .groupBy(F.col("risk_score").alias("threshold"))
           .agg(F.count(F.lit(1)).alias("_all"), F.count_if(F.col("is_fraud") == 1).alias("_pos"),
                F.count_if(F.col("is_fraud") == 0).alias("_neg")))
    summed = materialize(running_sums(per, [F.col("threshold").desc()], ["_all", "_pos", "_neg"]))
    totals = summed.agg(F.sum("_pos").alias("p"), F.sum("_neg").alias("n")).first()
    tp, fp = F.col("_cum__pos"), F.col("_cum__neg")
    fn, tn = F.lit(totals["p"]) - tp, F.lit(totals["n"]) - fp
    return summed.select(
        "threshold", F.col("_cum__all").alias("alerts"), tp.alias("true_positives"), fp.alias("false_positives"),
        fn.cast("bigint").alias("false_negatives"), tn.cast("bigint").alias("true_negatives"),
        F.try_divide(tp, tp + fp).alias("precision"), F.try_divide(tp, tp + fn).alias("recall"))
