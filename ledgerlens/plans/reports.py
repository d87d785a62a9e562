"""Report jobs: score a batch and write the scored table, alerts, watchlist, deep dive, histories."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.explorer import wallet_summary
from ledgerlens.operators.features import FEATURE_TABLE_COLUMNS, build_features, narrowed, scored_in_time_order, widened
from ledgerlens.operators.scoring import heuristic_risk
from ledgerlens.operators.watchlist import (
    RISK_THRESHOLD,
    TOP_K,
    WATCHLIST_SIZE,
    deep_dive,
    sent_by_listed,
    top_risky,
    wallet_history,
    watchlist_with_levels,
)
from ledgerlens.plans.common import (
    EXAMPLE_SALT,
    SAVED_CTE,
    built_watchlist_cte,
    features,
    landed,
    saved_scores,
    upload,
)
from ledgerlens.plans.models import score_or_fallback, score_with_model, train_model
from ledgerlens.session import configure, materialize, scratch_path, temporary_stages
from ledgerlens.sources.history_store import extend_histories
from ledgerlens.sources.model_store import load_model, save_model
from ledgerlens.sources.runs import publish_run, read_run
from ledgerlens.sources.sinks import read_report, write_report, write_wallet_histories
from ledgerlens.sources.transactions import latest_required, read_typed_exports, type_transactions

log = logging.getLogger(__name__)

HEURISTIC_SCORED_COLUMNS = FEATURE_TABLE_COLUMNS + ["risk_score"]
MODEL_SCORED_COLUMNS = FEATURE_TABLE_COLUMNS + ["raw_score", "risk_score"]


def _with_extras(columns: list[str], scored: DataFrame) -> list[str]:
    """``columns``, then whatever else the scored table holds."""
    return columns + [c for c in scored.columns if c not in columns]


def _stored(scored: DataFrame) -> DataFrame:
    """``materialize`` for a scored table, which is stored in its narrow form."""
    return widened(materialize(narrowed(scored))).select(*[F.col(f"`{c}`") for c in scored.columns])


def write_reports(scored: DataFrame, landed: DataFrame, out_dir: str, columns: list[str], scorer: str, model: str | None = None,
                  threshold: float = RISK_THRESHOLD, size: int = WATCHLIST_SIZE, k: int = TOP_K, fmt: str = "parquet",
                  history_store: str | None = None) -> DataFrame:
    """Write the scored table (time order), top alerts, watchlist, deep dive and histories, then publish them together.

    ``scored`` holds features and risk; the scored table also gets the other columns of the typed
    transactions ``landed``, and is returned as read back. ``columns`` come first in it.
    With nothing at the threshold the watchlist and deep dive are written
    empty, keeping their full schemas, and no history is written. ``history_store``
    names a store of wallet histories kept between runs, which takes in this run's.
    """
    spark = scored.sparkSession
    full = scored_in_time_order(scored, landed)
    full = full.select(*[F.col(f"`{c}`") for c in _with_extras(columns, full)])
    write_report(full, f"{out_dir}/scored", fmt, compressed=True)
    full = read_report(spark, f"{out_dir}/scored", fmt, full.schema)
    wl = materialize(watchlist_with_levels(scored, threshold, size))
    alerts, dive = top_risky(scored, k), deep_dive(full, wl)
    write_report(alerts, f"{out_dir}/top_alerts", fmt, single_file=True)
    write_report(wl, f"{out_dir}/watchlist", fmt, single_file=True)
    write_report(dive, f"{out_dir}/deep_dive", fmt, compressed=True)
    write_wallet_histories(wallet_history(scored, wl), f"{out_dir}/histories", fmt)
    if history_store:
        extend_histories(sent_by_listed(scored, wl), history_store, run=datetime.now(timezone.utc).isoformat(timespec="microseconds"))
    reports = {"scored": full, "top_alerts": alerts, "watchlist": wl, "deep_dive": dive}
    publish_run(spark, out_dir, fmt, {name: report.schema for name, report in reports.items()}, scorer, model)
    return full


def score_and_report_batch(tx: DataFrame, model_path: str, out_dir: str, salt: str,
                           feats: DataFrame | None = None, **report_args) -> DataFrame:
    """Score typed transactions with a saved model (required) and write all reports.

    Of several deliveries of a transaction the latest counts.
    ``feats`` may pass the transactions' feature table when it is already built.
    """
    model = load_model(tx.sparkSession, model_path)
    if feats is None:
        feats = materialize(build_features(latest_required(tx), salt))
    scored = _stored(score_with_model(feats, model))
    return write_reports(scored, tx, out_dir, MODEL_SCORED_COLUMNS, "model", model_path, **report_args)


def heuristic_report_batch(tx: DataFrame, out_dir: str, salt: str, **report_args) -> DataFrame:
    """Score typed transactions with the heuristic and write all reports.

    Of several deliveries of a transaction the latest counts.
    """
    log.warning("scoring with the heuristic; no model is used")
    scored = heuristic_risk(_stored(build_features(latest_required(tx), salt)))
    return write_reports(scored, tx, out_dir, HEURISTIC_SCORED_COLUMNS, "heuristic", **report_args)


def score_csv_exports(spark: SparkSession, paths: list[str], out_dir: str, salt: str, **report_args) -> DataFrame:
    """Score CSV exports whose headers may differ, together and without a model, and write all reports as CSV.

    ``paths`` are files or folders. Every other column of the exports is kept in the scored table,
    NULL where a file lacks it, but for plain addresses. Returns the written scored table as read back.
    """
    configure(spark)
    with temporary_stages(spark):
        heuristic_report_batch(read_typed_exports(spark, paths), out_dir, salt, fmt="csv", **report_args)
    return read_run(spark, out_dir, "scored")


def score_and_report(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """Train and save a model on the landed table, then score it and write every report.

    The written scored table is returned as read back from storage.
    """
    out_dir = scratch_path(spark, "score_and_report")
    with temporary_stages(spark):
        feats = features(spark, data_dir, salt)
        model, _ = train_model(feats)
        model_path = save_model(spark, model, scratch_path(spark, "model"))
        score_and_report_batch(type_transactions(landed(spark, data_dir)), model_path, out_dir, salt, feats=feats)
    return read_run(spark, out_dir, "scored")


def heuristic_score_and_report(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """Without a model, score the landed table with the heuristic and write every report."""
    out_dir = scratch_path(spark, "heuristic_score_and_report")
    with temporary_stages(spark):
        heuristic_report_batch(type_transactions(landed(spark, data_dir)), out_dir, salt)
    return read_run(spark, out_dir, "scored")


def generate_watchlists(spark: SparkSession, data_dir: str, threshold: float = RISK_THRESHOLD,
                        size: int = WATCHLIST_SIZE, fmt: str = "parquet") -> DataFrame:
    """From saved scores: the leveled watchlist and its deep dive, both written.

    An empty watchlist still writes both reports with their full columns
    (a header-only file for CSV).
    """
    out_dir = scratch_path(spark, "generate_watchlists")
    with temporary_stages(spark):
        scores = materialize(saved_scores(spark, data_dir))
        wl = materialize(watchlist_with_levels(scores, threshold, size))
        write_report(wl, f"{out_dir}/watchlist", fmt, single_file=True)
        write_report(deep_dive(scores, wl), f"{out_dir}/deep_dive", fmt)
    return read_report(spark, f"{out_dir}/watchlist", fmt, schema=wl.schema)


def _levels_sql(threshold: float, size: int) -> str:
    return f"""WITH {SAVED_CTE}, {built_watchlist_cte(threshold, size)}, b AS (
  SELECT *, risky_tx_count - min(risky_tx_count) OVER () AS d,
         max(risky_tx_count) OVER () - min(risky_tx_count) OVER () AS r FROM wl)
SELECT wallet_hash, risky_tx_count,
  CASE WHEN r = 0 THEN 'Medium' WHEN 3 * d <= r THEN 'Low' WHEN 3 * d <= 2 * r THEN 'Medium'
       ELSE 'High' END AS risk_level
FROM b"""


GENERATE_WATCHLISTS_SQL = _levels_sql(95.0, 50)


def empty_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """At a threshold no risk reaches (101), header-only watchlist and deep-dive CSVs are written."""
    return generate_watchlists(spark, data_dir, threshold=101.0, fmt="csv")


EMPTY_REPORTS_SQL = _levels_sql(101.0, 50)


def _scored_upload(spark: SparkSession, data_dir: str, salt: str, model_path: str | None) -> DataFrame:
    feats = build_features(upload(spark, data_dir), salt, stored=False)
    scored, _ = score_or_fallback(feats, model_path, stored=False)
    return scored


def analyze_upload(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT,
                   model_path: str | None = None) -> DataFrame:
    """Map an upload's alias headers, score it (heuristic unless a valid model is given), top 100.

    Nothing is written, whatever the size of the upload.
    """
    return top_risky(_scored_upload(spark, data_dir, salt, model_path), TOP_K)


def upload_wallet_explorer(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT,
                           model_path: str | None = None) -> DataFrame:
    """Per wallet of a scored upload: sent and received counts, mean and maximum risk."""
    return wallet_summary(_scored_upload(spark, data_dir, salt, model_path))



def _heuristic_with(tx_cte: str) -> str:
    from ledgerlens.plans.common import HEURISTIC_CTE, features_cte

    return f"WITH {tx_cte}, {features_cte()}, {HEURISTIC_CTE}"


def _scored_sql() -> str:
    from ledgerlens.plans.common import TRANSACTIONS_CTE

    return f"{_heuristic_with(TRANSACTIONS_CTE)} SELECT {', '.join(HEURISTIC_SCORED_COLUMNS)} FROM heur"


HEURISTIC_SCORE_AND_REPORT_SQL = _scored_sql()


def _upload_sql(select: str) -> str:
    from ledgerlens.plans.common import UPLOAD_CTE

    return f"{_heuristic_with(UPLOAD_CTE)} {select}"


ANALYZE_UPLOAD_SQL = _upload_sql("""
SELECT transaction_hash, value_eth, risk_score, block_timestamp, from_address_hashed,
       CAST(row_number() OVER (ORDER BY risk_score DESC, transaction_hash) AS INTEGER) AS rank
FROM heur WHERE risk_score IS NOT NULL ORDER BY risk_score DESC, transaction_hash LIMIT 100""")

UPLOAD_WALLET_EXPLORER_SQL = _upload_sql("""
SELECT * FROM (WITH w AS (SELECT DISTINCT unnest([from_address_hashed, to_address_hashed]) AS wallet_hash, transaction_hash,
         from_address_hashed, to_address_hashed, risk_score FROM heur)
SELECT wallet_hash,
       CAST(sum(CASE WHEN wallet_hash = from_address_hashed THEN 1 ELSE 0 END) AS BIGINT) AS sent,
       CAST(sum(CASE WHEN wallet_hash = to_address_hashed THEN 1 ELSE 0 END) AS BIGINT) AS received,
       avg(risk_score) AS avg_risk, max(risk_score) AS max_risk
FROM w WHERE wallet_hash IS NOT NULL GROUP BY wallet_hash)""")


def riskiest_transactions(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """Which 100 landed transactions are riskiest? Heuristic scores over the whole table, top 100."""
    return top_risky(heuristic_risk(features(spark, data_dir, salt)), TOP_K)


def _riskiest_sql() -> str:
    from ledgerlens.plans.common import TRANSACTIONS_CTE

    return f"""{_heuristic_with(TRANSACTIONS_CTE)}
SELECT transaction_hash, value_eth, risk_score, block_timestamp, from_address_hashed,
       CAST(row_number() OVER (ORDER BY risk_score DESC, transaction_hash) AS INTEGER) AS rank
FROM heur WHERE risk_score IS NOT NULL ORDER BY risk_score DESC, transaction_hash LIMIT 100"""


RISKIEST_TRANSACTIONS_SQL = _riskiest_sql()
