"""Jobs over a saved scored-transactions report: alerts, watchlists, deep dives, explorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import explorer as X
from ledgerlens.operators import watchlist as W
from ledgerlens.operators.evaluation import latest_labels
from ledgerlens.operators.ordering import time_sequence
from ledgerlens.operators.tracing import trace_funds
from ledgerlens.plans.common import (
    SAVED_CTE,
    SAVED_WATCHLIST_CTE,
    built_watchlist_cte,
    saved_scores,
    saved_watchlist,
    tags,
)
from ledgerlens.session import materialize, scratch_path, temporary_stages
from ledgerlens.sources.history_store import extend_histories, open_history
from ledgerlens.sources.saved import SAVED_SCORE_COLUMNS
from ledgerlens.sources.sinks import HISTORY_SCHEMA, read_report, write_report, write_wallet_cases, write_wallet_histories

SAVED_WITH = f"WITH {SAVED_CTE}"
SCORE_COLS = ", ".join(SAVED_SCORE_COLUMNS)
S_COLS = ", ".join(f"s.{c}" for c in SAVED_SCORE_COLUMNS)


def _listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved watchlist, normalized."""
    return saved_watchlist(spark, data_dir)


def high_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved transactions at or above the alert threshold (95)."""
    return W.high_risk(saved_scores(spark, data_dir))


HIGH_RISK_TRANSACTIONS_SQL = f"{SAVED_WITH} SELECT * FROM scores WHERE risk_score >= 95"


def risky_counts_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk transactions per wallet, separately as sender and as receiver."""
    return W.risky_counts_by_role(W.high_risk(saved_scores(spark, data_dir)))


RISKY_COUNTS_BY_ROLE_SQL = f"""{SAVED_WITH}, ends AS (
  SELECT from_address_hashed AS wallet_hash, 'sender' AS role FROM scores WHERE risk_score >= 95
  UNION ALL
  SELECT to_address_hashed, 'receiver' FROM scores WHERE risk_score >= 95)
SELECT wallet_hash, role, count(*) AS risky_tx_count FROM ends WHERE wallet_hash IS NOT NULL
GROUP BY wallet_hash, role"""


def wallet_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk transactions per wallet over both ends (a self-transfer counts twice)."""
    return W.wallet_risk_counts(W.high_risk(saved_scores(spark, data_dir)))


WALLET_RISK_COUNTS_SQL = f"{SAVED_WITH}, {built_watchlist_cte()} SELECT * FROM counts"


def build_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 wallets with the most high-risk transactions, ranked."""
    return W.build_watchlist(W.wallet_risk_counts(W.high_risk(saved_scores(spark, data_dir))))


BUILD_WATCHLIST_SQL = f"{SAVED_WITH}, {built_watchlist_cte()} SELECT * FROM wl"


def _deep_dive_sql(listed: str) -> str:
    return f"""SELECT {S_COLS},
  CASE WHEN ls.wallet_hash IS NOT NULL THEN 'sent' ELSE 'received' END AS direction,
  CAST(coalesce(ls.risky_tx_count, 0) AS BIGINT) AS risky_tx_count
FROM scores s LEFT JOIN {listed} ls ON s.from_address_hashed = ls.wallet_hash
LEFT JOIN {listed} lr ON s.to_address_hashed = lr.wallet_hash
WHERE ls.wallet_hash IS NOT NULL OR lr.wallet_hash IS NOT NULL"""


def watchlist_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved transaction touching a built-watchlist wallet, with direction and sender count."""
    scores = materialize(saved_scores(spark, data_dir))
    wl = materialize(W.build_watchlist(W.wallet_risk_counts(W.high_risk(scores))))
    return W.deep_dive(scores, wl)


WATCHLIST_DEEP_DIVE_SQL = f"{SAVED_WITH}, {built_watchlist_cte()} {_deep_dive_sql('wl')}"


def saved_watchlist_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved transaction touching a wallet of the saved watchlist table."""
    return W.deep_dive(saved_scores(spark, data_dir), _listed(spark, data_dir), listed_small=False)


SAVED_WATCHLIST_DEEP_DIVE_SQL = f"{SAVED_WITH}, {SAVED_WATCHLIST_CTE} {_deep_dive_sql('listed')}"


def wallet_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each built-watchlist wallet sent, written as one partition per wallet key."""
    scores = materialize(saved_scores(spark, data_dir))
    wl = materialize(W.build_watchlist(W.wallet_risk_counts(W.high_risk(scores))))
    history = W.wallet_history(scores, wl)
    path = write_wallet_histories(history, scratch_path(spark, "wallet_histories"))
    stored = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    return stored.select("wallet_hash", "wallet_key", "transaction_hash", "block_timestamp",
                         "value_eth", "risk_score")


WALLET_HISTORY_EXPORT_SQL = f"""{SAVED_WITH}, {built_watchlist_cte()}
SELECT s.from_address_hashed AS wallet_hash,
       substr(s.from_address_hashed, 1, 16) || '_' || sha1(s.from_address_hashed) AS wallet_key,
       s.transaction_hash,
       strftime(s.block_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '+0000' AS block_timestamp,
       s.value_eth, s.risk_score
FROM scores s JOIN wl ON s.from_address_hashed = wl.wallet_hash"""


def watchlist_avg_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean risk of what each saved-watchlist wallet sent; 0.0 for wallets that sent nothing."""
    return W.watchlist_avg_risk(saved_scores(spark, data_dir), _listed(spark, data_dir),
                                listed_small=False)


WATCHLIST_AVG_RISK_SQL = f"""{SAVED_WITH}, {SAVED_WATCHLIST_CTE}, sent AS (
  SELECT from_address_hashed AS wallet_hash, count(risk_score) AS n, avg(risk_score) AS a
  FROM scores GROUP BY 1)
SELECT l.wallet_hash, l.risky_tx_count, CAST(coalesce(sent.n, 0) AS BIGINT) AS sent_count,
       coalesce(sent.a, 0.0) AS avg_risk
FROM listed l LEFT JOIN sent ON l.wallet_hash = sent.wallet_hash"""


def flag_risky_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction sent by a saved-watchlist wallet, flagged risky at 95."""
    return W.flag_risky_history(saved_scores(spark, data_dir), _listed(spark, data_dir),
                                listed_small=False)


FLAG_RISKY_HISTORY_SQL = f"""{SAVED_WITH}, {SAVED_WATCHLIST_CTE}
SELECT s.transaction_hash, s.from_address_hashed AS wallet_hash, s.risk_score,
       coalesce(s.risk_score >= 95, false) AS is_risky
FROM scores s JOIN listed l ON s.from_address_hashed = l.wallet_hash"""


def top_risky_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts table: the 100 highest-risk saved transactions, ranked."""
    return W.top_risky(saved_scores(spark, data_dir), W.TOP_K)


def _top_sql(source: str, k: int = 100) -> str:
    return f"""SELECT transaction_hash, value_eth, risk_score, block_timestamp, from_address_hashed,
       CAST(row_number() OVER (ORDER BY risk_score DESC, transaction_hash) AS INTEGER) AS rank
FROM {source} WHERE risk_score IS NOT NULL ORDER BY risk_score DESC, transaction_hash LIMIT {k}"""


TOP_RISKY_TRANSACTIONS_SQL = f"{SAVED_WITH} {_top_sql('scores')}"


def top_senders_by_avg_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 senders with the highest mean risk over their transactions."""
    return W.top_senders_by_avg_risk(saved_scores(spark, data_dir), 10)


TOP_SENDERS_BY_AVG_RISK_SQL = f"""{SAVED_WITH}, per AS (
  SELECT from_address_hashed, round_even(avg(risk_score) * 100, 0) / 100 AS avg_risk, count(*) AS n_tx
  FROM scores WHERE from_address_hashed IS NOT NULL AND risk_score IS NOT NULL GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY avg_risk DESC, from_address_hashed) AS INTEGER) AS rank
FROM per ORDER BY avg_risk DESC, from_address_hashed LIMIT 10"""


def _opened_wallet(scores: DataFrame) -> str | None:
    """The wallet whose row is opened: the first of the built watchlist."""
    first = W.build_watchlist(W.wallet_risk_counts(W.high_risk(scores)), 1).first()
    return first["wallet_hash"] if first else None


def wallet_timeline(spark: SparkSession, data_dir: str, wallet: str | None = None) -> DataFrame:
    """One wallet's sent transactions, oldest first; by default the top watchlist wallet. Nothing is written."""
    chosen = wallet if wallet is not None else _opened_wallet(saved_scores(spark, data_dir))
    return W.wallet_timeline(saved_scores(spark, data_dir, sender=chosen or ""), chosen or "")


WALLET_TIMELINE_SQL = f"""{SAVED_WITH}, {built_watchlist_cte(95.0, 1)}
SELECT s.transaction_hash, s.block_timestamp, s.value_eth, s.risk_score,
       row_number() OVER (ORDER BY s.block_timestamp ASC NULLS LAST, s.transaction_hash) AS seq
FROM scores s JOIN wl ON s.from_address_hashed = wl.wallet_hash"""


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist size, deep-dive size, mean risk and high-risk count over the saved scores."""
    scores = materialize(saved_scores(spark, data_dir))
    wl = materialize(W.watchlist_with_levels(scores))
    deep = W.deep_dive(scores, wl)
    overall = scores.agg(F.avg("risk_score").alias("avg_risk"),
                         F.count(F.when(F.col("risk_score") >= W.RISK_THRESHOLD, 1)).alias("high_risk_count"))
    figures = overall.first()
    return spark.createDataFrame(
        [(wl.count(), deep.count(), figures["avg_risk"], figures["high_risk_count"])],
        "watchlist_size bigint, deep_dive_size bigint, avg_risk double, high_risk_count bigint")


DASHBOARD_OVERVIEW_SQL = f"""{SAVED_WITH}, {built_watchlist_cte()}, deep AS ({_deep_dive_sql('wl')})
SELECT (SELECT count(*) FROM wl) AS watchlist_size, (SELECT count(*) FROM deep) AS deep_dive_size,
       (SELECT avg(risk_score) FROM scores) AS avg_risk,
       (SELECT count(*) FROM scores WHERE risk_score >= 95) AS high_risk_count"""


def wallet_prefix_search(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Wallets whose pseudonym starts with ``prefix``, any case; empty matches every wallet."""
    return X.wallet_prefix_search(saved_scores(spark, data_dir), prefix)


WALLET_PREFIX_SEARCH_SQL = f"""{SAVED_WITH}, w AS (
  SELECT from_address_hashed AS wallet_hash, 1 AS s, 0 AS r FROM scores WHERE from_address_hashed IS NOT NULL
  UNION ALL
  SELECT to_address_hashed, 0, 1 FROM scores WHERE to_address_hashed IS NOT NULL)
SELECT wallet_hash, CAST(sum(s) AS BIGINT) AS sent, CAST(sum(r) AS BIGINT) AS received
FROM w GROUP BY wallet_hash"""


def wallet_activity(spark: SparkSession, data_dir: str, side: str = "both") -> DataFrame:
    """All transactions of the saved-watchlist wallets on one side, ready for export."""
    listed = saved_watchlist(spark, data_dir).select("wallet_hash")
    activity = X.wallet_activity(saved_scores(spark, data_dir), listed, side)
    path = write_report(activity, scratch_path(spark, "wallet_activity"), fmt="csv")
    return read_report(spark, path, "csv", activity.schema)


WALLET_ACTIVITY_SQL = f"""{SAVED_WITH}, {SAVED_WATCHLIST_CTE}
SELECT l.wallet_hash, s.transaction_hash,
       CASE WHEN s.from_address_hashed = l.wallet_hash THEN 'sent' ELSE 'received' END AS side_hit,
       s.block_timestamp, s.value_eth, s.risk_score
FROM scores s JOIN listed l ON s.from_address_hashed = l.wallet_hash OR s.to_address_hashed = l.wallet_hash"""


def wallet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved-watchlist wallet: mean and maximum risk, last seen time, transaction count."""
    listed = saved_watchlist(spark, data_dir).select("wallet_hash")
    activity = X.wallet_activity(saved_scores(spark, data_dir), listed, "both")
    return X.wallet_kpis(activity, listed)


WALLET_KPIS_SQL = f"""{SAVED_WITH}, {SAVED_WATCHLIST_CTE}, a AS (
  SELECT l.wallet_hash, s.transaction_hash, s.risk_score, s.block_timestamp
  FROM scores s JOIN listed l ON s.from_address_hashed = l.wallet_hash OR s.to_address_hashed = l.wallet_hash)
SELECT l.wallet_hash, CAST(count(a.transaction_hash) AS BIGINT) AS tx_count, avg(a.risk_score) AS avg_risk,
       max(a.risk_score) AS max_risk, max(a.block_timestamp) AS last_seen
FROM listed l LEFT JOIN a ON l.wallet_hash = a.wallet_hash GROUP BY l.wallet_hash"""


def export_wallet_cases(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """A case for investigators per saved-watchlist wallet: transactions as CSV, a summary as JSON.

    The files go to the new folder ``out``, by default one in the checkpoint folder. Returns the summaries.
    """
    listed = materialize(saved_watchlist(spark, data_dir).select("wallet_hash"))
    cases = materialize(X.wallet_cases(saved_scores(spark, data_dir), listed))
    summaries = materialize(X.case_summaries(cases, listed))
    rows = cases.select("wallet_key", *SAVED_SCORE_COLUMNS)
    write_wallet_cases(rows, summaries, out or scratch_path(spark, "wallet_cases"))
    return summaries


EXPORT_WALLET_CASES_SQL = f"""{SAVED_WITH}, {SAVED_WATCHLIST_CTE}, a AS (
  SELECT l.wallet_hash, s.*, CASE WHEN s.from_address_hashed = l.wallet_hash THEN s.to_address_hashed
                             ELSE s.from_address_hashed END AS other
  FROM scores s JOIN listed l ON s.from_address_hashed = l.wallet_hash OR s.to_address_hashed = l.wallet_hash)
SELECT l.wallet_hash, substr(l.wallet_hash, 1, 16) || '_' || sha1(l.wallet_hash) AS wallet_key,
       count(a.transaction_hash) AS tx_count, count(*) FILTER (a.risk_score >= 95) AS high_risk_count,
       coalesce(sum(a.value_eth) FILTER (a.from_address_hashed = l.wallet_hash), 0.0) AS sent_eth,
       coalesce(sum(a.value_eth) FILTER (a.to_address_hashed = l.wallet_hash), 0.0) AS received_eth,
       count(DISTINCT a.other) FILTER (a.other <> l.wallet_hash) AS counterparties,
       min(a.block_timestamp) AS first_seen, max(a.block_timestamp) AS last_seen
FROM listed l LEFT JOIN a ON l.wallet_hash = a.wallet_hash GROUP BY l.wallet_hash"""


def trace_watchlist_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallets that money of saved-watchlist wallets could have reached, in how many transfers and when first."""
    return trace_funds(saved_scores(spark, data_dir), saved_watchlist(spark, data_dir))


def refresh_watchlist(spark: SparkSession, data_dir: str, new_list: str) -> DataFrame:
    """Bring the saved watchlist up to date with the saved scores and fraud tags of a folder.

    Writes the new watchlist as headered CSV to ``new_list`` and returns which wallets stay, join or
    leave. Fails when any of the three tables is missing.
    """
    saved, tagged = saved_watchlist(spark, data_dir), latest_labels(tags(spark, data_dir))
    with temporary_stages(spark):
        scores = materialize(saved_scores(spark, data_dir))
        counts = W.wallet_risk_counts(W.high_risk(scores))
        current = materialize(W.build_watchlist(counts))
        write_report(current, new_list, "csv", single_file=True)
        fraud = scores.join(tagged.where("is_fraud = 1"), "transaction_hash", "left_semi")
        changes = W.compare_watchlists(saved, current, counts, fraud)
        path = write_report(changes, scratch_path(spark, "watchlist_changes"))
    return read_report(spark, path, schema=changes.schema)


def csv_report_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed saved scores as a headered CSV report and read it back typed.

    Reading goes through the same lenient parsing as landed text, so the
    result equals the typed table: the CSV sink and scan lose nothing.
    """
    from ledgerlens.sources.saved import type_saved_scores
    from ledgerlens.sources.transactions import read_landed

    scores = saved_scores(spark, data_dir).drop("hour")
    path = write_report(scores, scratch_path(spark, "csv_report"), fmt="csv")
    return type_saved_scores(read_landed(spark, path, fmt="csv"))


CSV_REPORT_ROUND_TRIP_SQL = f"{SAVED_WITH} SELECT * FROM scores"


def saved_history_timeline(spark: SparkSession, data_dir: str, wallet: str | None = None) -> DataFrame:
    """One wallet's history from the store of histories, oldest first.

    The store takes in what the built watchlist's wallets sent; then the chosen wallet
    (by default the first of the watchlist) is opened by reading its files only.
    """
    scores = materialize(saved_scores(spark, data_dir))
    wl = materialize(W.build_watchlist(W.wallet_risk_counts(W.high_risk(scores))))
    store = scratch_path(spark, "history_store")
    extend_histories(W.sent_by_listed(scores, wl), store, run="1")
    history = open_history(spark, store, wallet if wallet is not None else _opened_wallet(scores) or "")
    return time_sequence(history).select(
        "transaction_hash", F.date_format("block_timestamp", "yyyy-MM-dd HH:mm:ssxx").alias("block_timestamp"), "value_eth", "risk_score", "seq")


SAVED_HISTORY_TIMELINE_SQL = f"""{SAVED_WITH}, {built_watchlist_cte(95.0, 1)}
SELECT s.transaction_hash,
       strftime(s.block_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '+0000' AS block_timestamp,
       s.value_eth, s.risk_score,
       row_number() OVER (ORDER BY s.block_timestamp ASC NULLS LAST, s.transaction_hash) AS seq
FROM scores s JOIN wl ON s.from_address_hashed = wl.wallet_hash"""
