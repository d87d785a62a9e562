"""Feature jobs over the landed transactions: counts, statistics, gaps, matrix, heuristic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.distributions import correlation_matrix
from ledgerlens.operators.drift import feature_drift
from ledgerlens.operators.features import (
    FEATURE_COLUMNS,
    add_row_features,
    feature_matrix as to_matrix,
    pseudonymize,
    sender_value_stats as value_stats,
)
from ledgerlens.operators.scoring import apply_scaler, fit_scaler, heuristic_risk
from ledgerlens.plans.common import (
    EXAMPLE_SALT,
    HEURISTIC_CTE,
    TRANSACTIONS_CTE,
    features,
    features_cte,
    landed,
    transactions,
)
from ledgerlens.session import materialize, scratch_path, temporary_stages
from ledgerlens.sources.sender_stats import kept_stats, update_stats
from ledgerlens.sources.transactions import latest_delivery, type_transactions

# Example models are trained on what happened before this instant (UTC).
DRIFT_START = "2025-11-01 00:00:00"

FEATURES_WITH = f"WITH {TRANSACTIONS_CTE}, {features_cte()}"


def wallet_tx_counts(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """Per transaction: timestamped transactions of its sender and of its receiver."""
    return features(spark, data_dir, salt).select(
        "transaction_hash", "from_address_hashed", "to_address_hashed",
        "from_address_hashed_tx_count", "to_address_hashed_tx_count")


WALLET_TX_COUNTS_SQL = f"""{FEATURES_WITH}
SELECT transaction_hash, from_address_hashed, to_address_hashed,
       from_address_hashed_tx_count, to_address_hashed_tx_count FROM feat"""


def sender_value_stats(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """Per sender: count, mean and sample deviation of its values in ether."""
    base = add_row_features(pseudonymize(transactions(spark, data_dir), salt))
    return value_stats(base)


SENDER_VALUE_STATS_SQL = f"""{FEATURES_WITH}
SELECT from_address_hashed, count(value_eth) AS n_values, avg(value_eth) AS sender_mean,
       stddev_samp(value_eth) AS sender_std
FROM feat WHERE from_address_hashed IS NOT NULL GROUP BY from_address_hashed"""


def refresh_sender_value_stats(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """``sender_value_stats`` kept up to date: rows landed on the last day are merged into the statistics of all before."""
    typed = add_row_features(pseudonymize(type_transactions(landed(spark, data_dir)), salt))
    last_day = typed.agg(F.date_trunc("day", F.max("ingested_at"))).first()[0]
    late = F.coalesce(F.col("ingested_at") >= F.lit(last_day), F.lit(False))
    store, known = scratch_path(spark, "sender_stats"), latest_delivery(typed.where(~late))
    with temporary_stages(spark):
        update_stats(store, known, typed.limit(0), version=1)
        update_stats(store, known, typed.where(late), version=2)
    return kept_stats(spark, store)


REFRESH_SENDER_VALUE_STATS_SQL = SENDER_VALUE_STATS_SQL


def sender_value_zscore(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """Per transaction: its value's z-score against the sender's whole history."""
    return features(spark, data_dir, salt).select(
        "transaction_hash", "from_address_hashed", "value_eth", "sender_mean", "sender_std",
        "value_z_score")


SENDER_VALUE_ZSCORE_SQL = f"""{FEATURES_WITH}
SELECT transaction_hash, from_address_hashed, value_eth, sender_mean, sender_std, value_z_score
FROM feat"""


def sender_time_gaps(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """Per transaction: seconds since the same sender's previous timestamped transaction."""
    return features(spark, data_dir, salt).select(
        "transaction_hash", "from_address_hashed", "block_timestamp", "time_since_last_sender_tx")


SENDER_TIME_GAPS_SQL = f"""{FEATURES_WITH}
SELECT transaction_hash, from_address_hashed, block_timestamp, time_since_last_sender_tx FROM feat"""


def feature_matrix(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """The nine model features of every transaction, NULL as 0, in the model's order."""
    return to_matrix(features(spark, data_dir, salt))


FEATURE_MATRIX_SELECT = ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}" for c in FEATURE_COLUMNS)
FEATURE_MATRIX_SQL = f"""{FEATURES_WITH}
SELECT transaction_hash, {FEATURE_MATRIX_SELECT} FROM feat"""


def standard_scale_features(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """The nine features standardized to mean 0 and population deviation 1.

    The fitted means and scales are stored as a small table for scoring
    other data with the same statistics.
    """
    matrix = materialize(to_matrix(features(spark, data_dir, salt)))
    scaler = fit_scaler(matrix)
    (spark.createDataFrame(scaler, "feature string, position int, mean double, scale double")
     .coalesce(1).write.parquet(scratch_path(spark, "scaler")))
    return apply_scaler(matrix, scaler)


def _scaled_select() -> str:
    parts = []
    for c in FEATURE_COLUMNS:
        parts.append(f"({c} - (SELECT avg({c}) FROM m)) / (SELECT CASE WHEN stddev_pop({c}) = 0 "
                     f"THEN 1.0 ELSE stddev_pop({c}) END FROM m) AS {c}")
    return ", ".join(parts)


STANDARD_SCALE_FEATURES_SQL = f"""{FEATURES_WITH}, m AS (
SELECT transaction_hash, {FEATURE_MATRIX_SELECT} FROM feat)
SELECT transaction_hash, {_scaled_select()} FROM m"""


def heuristic_scored(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """The feature table of the landed transactions with heuristic risk."""
    return heuristic_risk(features(spark, data_dir, salt))


def heuristic_risk_scores(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """Model-free risk 0..100 per transaction from its value z-score and fee."""
    return heuristic_scored(spark, data_dir, salt).select(
        "transaction_hash", "value_z_score", "tx_fee", "risk_score")


HEURISTIC_WITH = f"{FEATURES_WITH}, {HEURISTIC_CTE}"
HEURISTIC_RISK_SCORES_SQL = f"""{HEURISTIC_WITH}
SELECT transaction_hash, value_z_score, tx_fee, risk_score FROM heur"""


def feature_correlation(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """Pearson correlations among the nine features and heuristic risk (10 x 10)."""
    return correlation_matrix(heuristic_scored(spark, data_dir, salt))


def monitor_feature_drift(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT, trained_until: str = DRIFT_START) -> DataFrame:
    """Week by week, how far each model feature has moved from the transactions before ``trained_until``."""
    feats = features(spark, data_dir, salt)
    values = to_matrix(feats.withColumn("value_z_score", F.round("value_z_score", 6)), "block_timestamp")
    return feature_drift(values, FEATURE_COLUMNS, trained_until)


# A share of values up to x changes only at values that occur, so each period's own values and
# the points just below them are enough to find the largest difference.
MONITOR_FEATURE_DRIFT_SQL = f"""{FEATURES_WITH}, m AS (
  SELECT CASE WHEN block_timestamp >= '{DRIFT_START}+00'::TIMESTAMPTZ
              THEN (epoch_us(block_timestamp) - epoch_us('{DRIFT_START}+00'::TIMESTAMPTZ)) // (7 * 86400000000) ELSE -1 END AS period,
         {FEATURE_MATRIX_SELECT} FROM (SELECT * REPLACE (round(value_z_score, 6) AS value_z_score) FROM feat)
  WHERE block_timestamp IS NOT NULL
), v AS (
  UNPIVOT m ON {', '.join(FEATURE_COLUMNS)} INTO NAME feature VALUE x
), c AS (
  SELECT feature, period,
    count(*) FILTER (period = -1) OVER (PARTITION BY feature ORDER BY x RANGE UNBOUNDED PRECEDING) AS b,
    count(*) FILTER (period = -1) OVER (PARTITION BY feature, x) AS b_here,
    count(*) FILTER (period = -1) OVER (PARTITION BY feature) AS n_baseline,
    count(*) OVER (PARTITION BY feature, period ORDER BY x RANGE UNBOUNDED PRECEDING) AS p,
    count(*) OVER (PARTITION BY feature, period, x) AS p_here,
    count(*) OVER (PARTITION BY feature, period) AS n
  FROM v
)
SELECT CAST('{DRIFT_START}'::TIMESTAMP + to_days(CAST(7 * period AS INTEGER)) AS DATE) AS period_start, feature, n_baseline, n,
       max(greatest(abs(b / nullif(n_baseline, 0) - p / n), abs((b - b_here) / nullif(n_baseline, 0) - (p - p_here) / n))) AS drift
FROM c WHERE period >= 0 GROUP BY ALL"""


def _correlation_sql() -> str:
    from ledgerlens.operators.distributions import FEATURE_AND_RISK

    cols = FEATURE_AND_RISK
    parts = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            xa, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            stats = (f"regr_count({xb}, {xa}) AS n, regr_sxx({xb}, {xa}) AS xx, "
                     f"regr_syy({xb}, {xa}) AS yy, regr_sxy({xb}, {xa}) AS xy")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {1 if i == j else 0} AS diag, {stats} FROM heur")
            if i != j:
                parts.append(f"SELECT '{b}', '{a}', 0, {stats} FROM heur")
    body = "\nUNION ALL\n".join(parts)
    return f"""{HEURISTIC_WITH}, pairs AS ({body})
SELECT col_a, col_b, CASE WHEN n >= 2 AND xx > 0 AND yy > 0 THEN
  CASE WHEN diag = 1 THEN CAST(1.0 AS DOUBLE) ELSE greatest(CAST(-1.0 AS DOUBLE), least(CAST(1.0 AS DOUBLE), xy / sqrt(xx * yy))) END END AS corr
FROM pairs"""


FEATURE_CORRELATION_SQL = _correlation_sql()
