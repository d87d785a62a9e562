"""Model jobs: fit the scaler and forest, save and reload them, score and compare with tags."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.evaluation import latest_labels, metrics_against_tags, ranking_metrics
from ledgerlens.operators.features import FEATURE_COLUMNS, build_features, feature_matrix
from ledgerlens.operators.forest import Forest, anomaly_scores, decision_values, fit_forest_scored, grow_forest
from ledgerlens.operators.scoring import apply_scaler, fit_scaler, heuristic_risk, relative_risk
from ledgerlens.plans.common import EXAMPLE_SALT, features, tags, upload
from ledgerlens.session import materialize, scratch_path
from ledgerlens.sources.model_store import ModelError, RiskModel, load_model, save_model

log = logging.getLogger(__name__)


def train_model(feats: DataFrame, trees: int = 200, sample_size: int = 256,
                contamination: float = 0.01, seed: int = 42) -> tuple[RiskModel, DataFrame]:
    """Fit scaler and forest on a feature table; return the model and training decision values."""
    matrix = materialize(feature_matrix(feats))
    scaler = fit_scaler(matrix)
    scaled = apply_scaler(matrix, scaler)
    forest, raw = fit_forest_scored(scaled, trees=trees, sample_size=sample_size,
                                    contamination=contamination, seed=seed)
    return RiskModel(scaler, forest), raw.select("transaction_hash", "raw_score")


def model_decision_values(feats: DataFrame, model: RiskModel) -> DataFrame:
    """Decision values of a feature table under a saved model (scaled with its statistics)."""
    scaled = apply_scaler(feature_matrix(feats), model.scaler)
    return decision_values(scaled, model.forest).select("transaction_hash", "raw_score")


def score_with_model(feats: DataFrame, model: RiskModel, stored: bool = True) -> DataFrame:
    """The feature table with the forest's ``raw_score`` and relative ``risk_score``.

    Decision values are stored once: the risk scale needs their batch
    minimum and maximum before the rows can be written. Without ``stored`` they
    are computed for both passes and nothing is written.
    """
    raw = model_decision_values(feats, model)
    scored = feats.join(raw, on="transaction_hash")
    if stored:
        scored = materialize(scored)
    return relative_risk(scored)


def fit_isolation_forest(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """Train the forest on all scaled landed transactions; each row's decision value.

    The grown trees are kept as a reusable model in storage.
    """
    model, raw = train_model(features(spark, data_dir, salt))
    save_model(spark, model, scratch_path(spark, "model"))
    return raw


def train_risk_model(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT,
                     model_path: str | None = None) -> DataFrame:
    """Fit scaler and 200-tree forest, save them together, and return the scaler table."""
    model, _ = train_model(features(spark, data_dir, salt))
    path = model_path or scratch_path(spark, "model")
    save_model(spark, model, path)
    stored = load_model(spark, path)
    return spark.createDataFrame(stored.scaler, "feature string, position int, mean double, scale double")


def isolation_forest_risk(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """Forest risk 0..100 of every landed transaction under a model fitted on them.

    The rows scored are the training rows, so training's decision values are used as they are.
    """
    _, raw = train_model(features(spark, data_dir, salt))
    return relative_risk(raw)


def score_with_saved_model(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """Fit on the landed table, save, reload, and score the uploaded file with the reloaded model."""
    model, _ = train_model(features(spark, data_dir, salt))
    path = save_model(spark, model, scratch_path(spark, "model"))
    reloaded = load_model(spark, path)
    upload_feats = materialize(build_features(upload(spark, data_dir), salt))
    return score_with_model(upload_feats, reloaded).select("transaction_hash", "raw_score", "risk_score")


def score_or_fallback(feats: DataFrame, model_path: str | None, stored: bool = True) -> tuple[DataFrame, str]:
    """Score with the model at ``model_path`` if it loads and validates, else with the heuristic.

    The choice is made on the driver before any row is scored (plans are
    lazy, so a failure inside scoring could not be caught here). Returns the
    scored table and the scorer that ran.
    """
    spark = feats.sparkSession
    try:
        model = load_model(spark, model_path)
    except ModelError as exc:
        log.warning("no usable model (%s); scoring with the heuristic", exc)
        return heuristic_risk(feats), "heuristic"
    return score_with_model(feats, model, stored), "model"


def score_with_fallback(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT,
                        model_path: str | None = None) -> DataFrame:
    """Risk per landed transaction and which scorer ran.

    Without a model location (the default here), or when the location holds
    no valid model, the heuristic scores every row.
    """
    scored, scorer = score_or_fallback(features(spark, data_dir, salt), model_path)
    return scored.select("transaction_hash", "risk_score", F.lit(scorer).alias("scorer"))


def heuristic_vs_tags(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """ROC AUC and average precision of heuristic risk against the latest fraud tags."""
    scored = heuristic_risk(features(spark, data_dir, salt))
    return metrics_against_tags(scored, latest_labels(tags(spark, data_dir)))


def forest_vs_tags(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """ROC AUC and average precision of forest risk against the latest fraud tags."""
    scored = isolation_forest_risk(spark, data_dir, salt)
    return metrics_against_tags(scored, latest_labels(tags(spark, data_dir)))

def compare_forests(feats: DataFrame, labels: DataFrame, split: str, trees: tuple[int, ...] = (50, 100, 200),
                    sample_sizes: tuple[int, ...] = (64, 256, 1024), seed: int = 42) -> list[dict]:
    """Ranking metrics of forests of several sizes, trained before ``split`` and tested from then on.

    Test rows are those with a label. One entry per combination; ``best`` marks the highest
    average precision, ties going to fewer trees, then to smaller samples. Metrics are None
    when a class is absent or fewer than two rows can be trained on.
    """
    at = F.col("block_timestamp")
    early = materialize(feature_matrix(feats.where(at < F.lit(split).cast("timestamp"))))
    late = materialize(feature_matrix(feats.where(at >= F.lit(split).cast("timestamp")))
                       .join(labels.select("transaction_hash", "is_fraud"), on="transaction_hash"))
    n, positive = late.agg(F.count(F.lit(1)), F.coalesce(F.sum("is_fraud"), F.lit(0))).first()
    found = [{"trees": t, "sample_size": s, "n": n, "n_positive": positive, "roc_auc": None, "average_precision": None}
             for t in sorted(trees) for s in sorted(sample_sizes)]
    if early.count() >= 2:
        scaler = fit_scaler(early)
        scaled = materialize(apply_scaler(early, scaler))
        tested = apply_scaler(late, scaler)
        for i, size in enumerate(found):
            nodes, sample, depth = grow_forest(scaled, size["trees"], size["sample_size"], seed)
            forest = Forest.from_nodes(nodes, sample, depth, 0.0, seed, 0.0, size["trees"])
            tested = anomaly_scores(tested, forest, f"score_{i}")
        tested = materialize(tested.drop(*FEATURE_COLUMNS).join(late.select("transaction_hash", "is_fraud"), on="transaction_hash"))
        for i, size in enumerate(found):
            size |= ranking_metrics(tested, "is_fraud", f"score_{i}").select("roc_auc", "average_precision").first().asDict()
    best = max(found, key=lambda size: -1.0 if size["average_precision"] is None else size["average_precision"])
    return [size | {"best": size is best} for size in found]


def tune_risk_model(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT, split: str = "2025-11-01 00:00:00",
                    model_path: str | None = None) -> DataFrame:
    """Choose the forest's size by how well it ranks later fraud, and save the best one fitted on all rows."""
    feats = features(spark, data_dir, salt)
    found = compare_forests(feats, latest_labels(tags(spark, data_dir)), split)
    best = next(size for size in found if size["best"])
    if len(feats.take(2)) == 2:
        model, _ = train_model(feats, trees=best["trees"], sample_size=best["sample_size"])
        save_model(spark, model, model_path or scratch_path(spark, "model"))
    return spark.createDataFrame(found, "trees int, sample_size int, n bigint, n_positive bigint, "
                                        "roc_auc double, average_precision double, best boolean")


def _train_sql() -> str:
    from ledgerlens.plans.features import FEATURE_MATRIX_SELECT, FEATURES_WITH

    parts = [f"SELECT '{c}' AS feature, {i + 1} AS position, avg({c}) AS mean, "
             f"CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM m"
             for i, c in enumerate(FEATURE_COLUMNS)]
    return (f"{FEATURES_WITH}, m AS (SELECT transaction_hash, {FEATURE_MATRIX_SELECT} FROM feat) "
            + " UNION ALL ".join(parts))


TRAIN_RISK_MODEL_SQL = _train_sql()


def _heuristic_sql(select: str) -> str:
    from ledgerlens.plans.features import HEURISTIC_WITH

    return f"{HEURISTIC_WITH} {select}"


SCORE_WITH_FALLBACK_SQL = _heuristic_sql("SELECT transaction_hash, risk_score, 'heuristic' AS scorer FROM heur")


def _vs_tags_sql() -> str:
    from ledgerlens.plans.evaluation import LATEST_FRAUD_TAGS_SQL, metrics_sql
    from ledgerlens.plans.features import HEURISTIC_WITH

    return f"""{HEURISTIC_WITH}, lab AS ({LATEST_FRAUD_TAGS_SQL}),
src AS (SELECT h.risk_score AS score, l.is_fraud AS label FROM heur h JOIN lab l USING (transaction_hash)
        WHERE h.risk_score IS NOT NULL),
{metrics_sql('src')}"""


HEURISTIC_VS_TAGS_SQL = _vs_tags_sql()
