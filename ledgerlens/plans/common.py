"""Shared table access for the named jobs, and SQL fragments for their references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.columns import NUMBER_PATTERN, TIMESTAMP_PATTERN, WHITESPACE_CHARS
from ledgerlens.operators.features import build_features
from ledgerlens.session import configure, materialize
from ledgerlens.sources.saved import load_saved_scores, load_tags, load_watchlist
from ledgerlens.sources.transactions import (
    ingest_transactions,
    path_exists,
    read_landed,
    resolve_header_aliases,
)

# The salt of the example jobs. Deployments pass their own secret salt.
EXAMPLE_SALT = "test-salt"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Path and format of a table: ``<name>.parquet``, or ``<name>.csv`` where only that exists."""
    configure(spark)
    path = table_path(data_dir, name)
    csv = path.removesuffix(".parquet") + ".csv"
    return (csv, "csv") if not path_exists(spark, path) and path_exists(spark, csv) else (path, "parquet")


def landed(spark: SparkSession, data_dir: str, name: str = "chain_txs") -> DataFrame:
    """A landed table, Parquet or CSV, as it is."""
    return read_landed(spark, *stored_table(spark, data_dir, name))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landed transactions, one row per hash (latest delivery)."""
    return ingest_transactions(landed(spark, data_dir))


def upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed uploaded transactions after header-alias mapping, one row per hash."""
    return ingest_transactions(resolve_header_aliases(landed(spark, data_dir, "upload_txs")))


def features(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """The feature table of all landed transactions, computed once and stored."""
    return materialize(build_features(transactions(spark, data_dir), salt))


def saved_scores(spark: SparkSession, data_dir: str, sender: str | None = None) -> DataFrame:
    """Typed saved scores, of one sending wallet if named."""
    return load_saved_scores(spark, *stored_table(spark, data_dir, "scored_txs"), sender=sender)


def saved_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_watchlist(spark, *stored_table(spark, data_dir, "watch_wallets"))


def tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_tags(spark, *stored_table(spark, data_dir, "tx_tags"))


# ---- SQL fragments (DuckDB) shared by the reference queries ----

def sql_strip(x: str) -> str:
    return f"trim({x}, {sql_literal(WHITESPACE_CHARS)})"


def sql_literal(text: str) -> str:
    """A DuckDB string literal for any text, built from code points."""
    return "(" + " || ".join(f"chr({ord(ch)})" for ch in text) + ")"


def sql_address(x: str) -> str:
    return f"nullif(lower({sql_strip(x)}), '')"


def sql_number(x: str) -> str:
    s = sql_strip(x)
    pat = NUMBER_PATTERN.strip("^$")
    return (f"CASE WHEN regexp_full_match({s}, '{pat}') AND isfinite(try_cast({s} AS DOUBLE)) "
            f"THEN try_cast({s} AS DOUBLE) END")


def sql_timestamp(x: str) -> str:
    s = sql_strip(x)
    pat = TIMESTAMP_PATTERN
    body = pat.strip("^$")
    zone = f"regexp_extract({s}, '{pat}', 3)"
    offset = (f"CASE WHEN {zone} IN ('', 'Z', ' UTC') THEN '+00:00' "
              f"WHEN length({zone}) = 5 THEN substr({zone}, 1, 3) || ':' || substr({zone}, 4, 2) "
              f"ELSE {zone} END")
    iso = f"regexp_extract({s}, '{pat}', 1) || 'T' || regexp_extract({s}, '{pat}', 2) || ({offset})"
    return f"CASE WHEN regexp_full_match({s}, '{body}') THEN try_cast({iso} AS TIMESTAMPTZ) END"


def sql_hour(x: str) -> str:
    return f"CAST(hour({x} AT TIME ZONE 'UTC') AS INTEGER)"


def sql_typed(source: str = "chain_txs", aliases: dict[str, str] | None = None) -> str:
    """SELECT of typed rows from a landed table (one row per landed row)."""
    a = {"transaction_hash": "transaction_hash", "block_timestamp": "block_timestamp",
         "from_address": "from_address", "to_address": "to_address", "value": "value"}
    a.update(aliases or {})
    extra = ("block_number, input_data, ingested_at, source_file" if source == "chain_txs" else
             "CAST(NULL AS BIGINT) AS block_number, CAST(NULL AS VARCHAR) AS input_data, "
             "CAST(NULL AS TIMESTAMPTZ) AS ingested_at, CAST(NULL AS VARCHAR) AS source_file")
    return f"""SELECT {a['transaction_hash']} AS transaction_hash,
       {sql_timestamp(a['block_timestamp'])} AS block_timestamp,
       {sql_address(a['from_address'])} AS from_address,
       {sql_address(a['to_address'])} AS to_address,
       {sql_number(a['value'])} AS value,
       {sql_number('gas')} AS gas,
       {sql_number('gas_price')} AS gas_price,
       {extra}
FROM {source}"""


TYPED_COLUMNS_SQL = ("transaction_hash, block_timestamp, from_address, to_address, value, gas, "
                     "gas_price, block_number, input_data, ingested_at, source_file")

# Typed landed transactions, one row per hash from its latest delivery.
TRANSACTIONS_CTE = f"""tx AS (
  SELECT {TYPED_COLUMNS_SQL} FROM ({sql_typed()})
  QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY ingested_at DESC) = 1
)"""

# The same for an uploaded file with alias headers.
UPLOAD_CTE = f"""tx AS (
  SELECT {TYPED_COLUMNS_SQL} FROM ({sql_typed('upload_txs', {'transaction_hash': 'tx_hash', 'block_timestamp': '"timestamp"', 'from_address': '"from"', 'to_address': '"to"', 'value': 'amount'})})
  QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY transaction_hash) = 1
)"""


def features_cte(salt: str = EXAMPLE_SALT) -> str:
    """CTEs ``feat`` (full feature table) over ``tx``."""
    return f"""hashed AS (
  SELECT *, sha256(from_address || '{salt}') AS from_address_hashed,
         sha256(to_address || '{salt}') AS to_address_hashed,
         value / 1e18 AS value_eth, gas * gas_price AS tx_fee,
         {sql_hour('block_timestamp')} AS hour
  FROM tx
), windowed AS (
  SELECT *,
    CASE WHEN from_address_hashed IS NOT NULL THEN count(block_timestamp) OVER (PARTITION BY from_address_hashed) END AS from_address_hashed_tx_count,
    CASE WHEN to_address_hashed IS NOT NULL THEN count(block_timestamp) OVER (PARTITION BY to_address_hashed) END AS to_address_hashed_tx_count,
    CASE WHEN from_address_hashed IS NOT NULL THEN avg(value_eth) OVER (PARTITION BY from_address_hashed) END AS sender_mean,
    CASE WHEN from_address_hashed IS NOT NULL THEN stddev_samp(value_eth) OVER (PARTITION BY from_address_hashed) END AS sender_std,
    min(value_eth) OVER (PARTITION BY from_address_hashed) AS _vmin,
    max(value_eth) OVER (PARTITION BY from_address_hashed) AS _vmax,
    lag(block_timestamp) OVER (PARTITION BY from_address_hashed, block_timestamp IS NULL
                               ORDER BY block_timestamp, transaction_hash) AS _prev_ts
  FROM hashed
), feat AS (
  SELECT transaction_hash, block_timestamp, value, gas, gas_price, block_number, input_data,
    ingested_at, source_file, from_address_hashed, to_address_hashed, value_eth, tx_fee, hour,
    from_address_hashed_tx_count, to_address_hashed_tx_count, sender_mean, sender_std,
    CASE WHEN value_eth IS NOT NULL AND sender_std IS NOT NULL AND sender_std <> 0 AND _vmin <> _vmax
              AND isfinite((value_eth - sender_mean) / sender_std)
         THEN (value_eth - sender_mean) / sender_std ELSE 0.0 END AS value_z_score,
    CASE WHEN from_address_hashed IS NOT NULL AND block_timestamp IS NOT NULL AND _prev_ts IS NOT NULL
         THEN (epoch_us(block_timestamp) - epoch_us(_prev_ts)) / 1e6 ELSE 0.0 END AS time_since_last_sender_tx
  FROM windowed
)"""


# CTE ``heur``: feature table plus the heuristic risk_score, over ``feat``.
HEURISTIC_CTE = """fee_range AS (
  SELECT min(coalesce(tx_fee, 0.0)) AS lo, max(coalesce(tx_fee, 0.0)) AS hi FROM feat
), raw AS (
  SELECT feat.*, CAST(0.6 AS DOUBLE) * abs(coalesce(value_z_score, 0.0))
         + CAST(0.4 AS DOUBLE) * ((coalesce(tx_fee, 0.0) - fee_range.lo) / (fee_range.hi - fee_range.lo + 1e-9)) AS _raw
  FROM feat, fee_range
), raw_range AS (
  SELECT min(_raw) AS lo, max(_raw) AS hi FROM raw
), heur AS (
  SELECT raw.* EXCLUDE (_raw),
    round_even((CAST(100.0 AS DOUBLE) * ((_raw - raw_range.lo) / (raw_range.hi - raw_range.lo + 1e-9))) * CAST(100.0 AS DOUBLE), 0) / CAST(100.0 AS DOUBLE) AS risk_score
  FROM raw, raw_range
)"""

# Typed saved scores, one row per hash.
SAVED_CTE = f"""saved AS (
  SELECT DISTINCT transaction_hash,
    {sql_timestamp('block_timestamp')} AS block_timestamp,
    {sql_address('from_address_hashed')} AS from_address_hashed,
    {sql_address('to_address_hashed')} AS to_address_hashed,
    {sql_number('value_eth')} AS value_eth,
    {sql_number('risk_score')} AS risk_score
  FROM scored_txs
), scores AS (
  SELECT *, {sql_hour('block_timestamp')} AS hour FROM saved
)"""

# Saved watchlist, normalized, repeats collapsed to the largest count.
SAVED_WATCHLIST_CTE = f"""listed AS (
  SELECT {sql_address('wallet_hash')} AS wallet_hash, max(risky_tx_count) AS risky_tx_count
  FROM watch_wallets WHERE {sql_address('wallet_hash')} IS NOT NULL GROUP BY 1
)"""


def built_watchlist_cte(threshold: float = 95.0, size: int = 50) -> str:
    """CTEs ``counts`` and ``wl`` (wallet_hash, risky_tx_count, rank) over ``scores``."""
    return f"""ends AS (
  SELECT from_address_hashed AS wallet_hash FROM scores WHERE risk_score >= {threshold}
  UNION ALL
  SELECT to_address_hashed FROM scores WHERE risk_score >= {threshold}
), counts AS (
  SELECT wallet_hash, count(*) AS risky_tx_count FROM ends WHERE wallet_hash IS NOT NULL GROUP BY 1
), wl AS (
  SELECT wallet_hash, risky_tx_count,
         CAST(row_number() OVER (ORDER BY risky_tx_count DESC, wallet_hash) AS INTEGER) AS rank
  FROM counts ORDER BY risky_tx_count DESC, wallet_hash LIMIT {size}
)"""
