"""Evaluation jobs: quantile thresholds, pseudo-labels, samples, and ranking metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import evaluation as E
from ledgerlens.operators.backtest import replay_weekly_alerts
from ledgerlens.plans.common import EXAMPLE_SALT, SAVED_CTE, landed, saved_scores, tags
from ledgerlens.session import materialize
from ledgerlens.sources.transactions import type_transactions

SAVED_WITH = f"WITH {SAVED_CTE}"


def risk_quantile(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """The interpolated 99th percentile of saved risk and the rows it is taken over."""
    return E.exact_quantile(saved_scores(spark, data_dir), "risk_score", q)


RISK_QUANTILE_SQL = f"""{SAVED_WITH}
SELECT CAST(0.99 AS DOUBLE) AS q, count(*) AS n, quantile_cont(risk_score, 0.99) AS threshold
FROM scores WHERE risk_score IS NOT NULL"""


def pseudo_labels(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """Label saved transactions 1 when their risk reaches the 99th percentile, else 0."""
    labelled = E.pseudo_labels(materialize(saved_scores(spark, data_dir)), q)
    return labelled.select("transaction_hash", "risk_score", "is_simulated_anomaly")


PSEUDO_LABELS_SQL = f"""{SAVED_WITH}, t AS (
  SELECT quantile_cont(risk_score, 0.99) AS threshold FROM scores WHERE risk_score IS NOT NULL)
SELECT transaction_hash, risk_score, CAST(CASE WHEN risk_score >= threshold THEN 1 ELSE 0 END AS INTEGER)
       AS is_simulated_anomaly
FROM scores, t WHERE risk_score IS NOT NULL"""


def _labelled_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = E.pseudo_labels(materialize(saved_scores(spark, data_dir)), 0.99)
    return E.evaluation_sample(labelled.select("transaction_hash", "risk_score", "is_simulated_anomaly"))


def evaluation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pseudo-positives plus five times as many negatives drawn at random (seed 42)."""
    return _labelled_sample(spark, data_dir)


def evaluate_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample size, positives, ROC AUC and AP of saved risk against its own pseudo-labels."""
    metrics = E.ranking_metrics(materialize(_labelled_sample(spark, data_dir)),
                                "is_simulated_anomaly", "risk_score")
    return metrics.withColumnsRenamed({"n": "n_samples"})


def latest_fraud_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current fraud label per tagged transaction, with tag count and disagreement."""
    return E.latest_labels(tags(spark, data_dir))


LATEST_FRAUD_TAGS_SQL = """
SELECT transaction_hash, CAST(arg_max(is_fraud, (tagged_at, tag_id)) AS INTEGER) AS is_fraud,
       count(*) AS n_tags, max(is_fraud) <> min(is_fraud) AS conflicting,
       (array_agg(source ORDER BY tagged_at DESC, tag_id DESC))[1] AS last_source,
       max(tagged_at) AS last_tagged_at
FROM tx_tags GROUP BY transaction_hash"""


def tag_auc_ap(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC and AP of saved risk against the latest fraud tags."""
    return E.metrics_against_tags(saved_scores(spark, data_dir), E.latest_labels(tags(spark, data_dir)))


def alert_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised and tagged fraud caught at every possible alert threshold, to choose one."""
    return E.threshold_curve(saved_scores(spark, data_dir), E.latest_labels(tags(spark, data_dir)))


ALERT_THRESHOLD_CURVE_SQL = f"""{SAVED_WITH}, lab AS ({LATEST_FRAUD_TAGS_SQL}), marked AS (
  SELECT s.risk_score, l.is_fraud FROM scores s LEFT JOIN lab l USING (transaction_hash)
  WHERE s.risk_score IS NOT NULL),
steps AS (SELECT DISTINCT risk_score AS threshold FROM marked),
counted AS (
  SELECT threshold, count(*) FILTER (risk_score >= threshold) AS alerts,
         count(*) FILTER (risk_score >= threshold AND is_fraud = 1) AS true_positives,
         count(*) FILTER (risk_score >= threshold AND is_fraud = 0) AS false_positives,
         count(*) FILTER (risk_score < threshold AND is_fraud = 1) AS false_negatives,
         count(*) FILTER (risk_score < threshold AND is_fraud = 0) AS true_negatives
  FROM steps, marked GROUP BY threshold)
SELECT *, true_positives / nullif(true_positives + false_positives, 0) AS precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM counted"""


def backtest_weekly_alerts(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """What each week's alert run would have raised from the data landed by then, and the tagged fraud it caught."""
    return replay_weekly_alerts(type_transactions(landed(spark, data_dir)), E.latest_labels(tags(spark, data_dir)), salt)


def metrics_sql(source: str) -> str:
    """Ranking metrics over ``source(score, label)`` (DuckDB), by pairwise counting."""
    return f"""m AS (SELECT * FROM {source}),
tot AS (SELECT sum(label) AS p, count(*) - sum(label) AS nn, count(*) AS n FROM m),
per AS (SELECT score, sum(label) AS pos, count(*) - sum(label) AS neg FROM m GROUP BY score),
cum AS (SELECT score, pos, neg,
          sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
          sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
        FROM per)
SELECT CAST(tot.n AS BIGINT) AS n, CAST(coalesce(tot.p, 0) AS BIGINT) AS n_positive,
  CASE WHEN tot.p > 0 AND tot.nn > 0 THEN
    (SELECT sum(pos * (tot.nn - fp) + 0.5 * pos * neg) FROM cum) / (tot.p * tot.nn) END AS roc_auc,
  CASE WHEN tot.p > 0 AND tot.nn > 0 THEN
    (SELECT sum(pos / tot.p * (tp / (tp + fp))) FROM cum) END AS average_precision
FROM tot"""


TAG_AUC_AP_SQL = f"""{SAVED_WITH}, lab AS ({LATEST_FRAUD_TAGS_SQL}),
src AS (SELECT s.risk_score AS score, l.is_fraud AS label FROM scores s JOIN lab l USING (transaction_hash)
        WHERE s.risk_score IS NOT NULL),
{metrics_sql('src')}"""


EVALUATE_PERFORMANCE_SQL = f"""{SAVED_WITH}, t AS (
  SELECT quantile_cont(risk_score, 0.99) AS threshold FROM scores WHERE risk_score IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE risk_score >= threshold) AS p,
             count(*) FILTER (WHERE risk_score < threshold) AS nn
      FROM scores, t WHERE risk_score IS NOT NULL)
SELECT CAST(p + least(5 * p, nn) AS BIGINT) AS n_samples, CAST(p AS BIGINT) AS n_positive,
       CASE WHEN p > 0 AND nn > 0 THEN CAST(1.0 AS DOUBLE) END AS roc_auc,
       CASE WHEN p > 0 AND nn > 0 THEN CAST(1.0 AS DOUBLE) END AS average_precision
FROM c"""
