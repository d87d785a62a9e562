"""Ingest jobs: scan, alias mapping, parsing, normalization, pseudonyms, quality, order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import normalize_address, parse_number, parse_utc_timestamp, pseudonym
from ledgerlens.operators.ordering import global_sequence, time_order
from ledgerlens.operators.quality import ingest_quality
from ledgerlens.plans.common import (
    EXAMPLE_SALT,
    SAVED_CTE,
    TRANSACTIONS_CTE,
    TYPED_COLUMNS_SQL,
    landed,
    sql_address,
    sql_hour,
    sql_number,
    sql_timestamp,
    table_path,
    transactions,
)
from ledgerlens.session import configure
from ledgerlens.sources.transactions import read_landed, scan_summary
from ledgerlens.sources.transactions import resolve_header_aliases as map_aliases


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and distinct hashes of the landed table, nothing removed or parsed."""
    return scan_summary(landed(spark, data_dir))


SCAN_TRANSACTIONS_SQL = """
SELECT count(*) AS row_count, CAST(11 AS INTEGER) AS column_count,
       count(DISTINCT transaction_hash) AS distinct_hashes
FROM chain_txs
"""


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed transaction table: parsed, normalized, one row per hash (latest delivery).

    The table is written to storage, its row and column counts are logged,
    and the stored table is returned.
    """
    import logging

    from ledgerlens.session import scratch_path
    from ledgerlens.sources.sinks import write_report

    path = write_report(transactions(spark, data_dir), scratch_path(spark, "typed_transactions"))
    stored = spark.read.parquet(path)
    logging.getLogger(__name__).warning("typed transactions at %s: %d rows, %d columns",
                                        path, stored.count(), len(stored.columns))
    return stored


INGEST_TRANSACTIONS_SQL = f"WITH {TRANSACTIONS_CTE} SELECT {TYPED_COLUMNS_SQL} FROM tx"


def resolve_header_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded file with canonical column names copied from the first alias present."""
    return map_aliases(landed(spark, data_dir, "upload_txs"))


RESOLVE_HEADER_ALIASES_SQL = """
SELECT tx_hash AS transaction_hash, "timestamp" AS block_timestamp, "from" AS from_address,
       "to" AS to_address, amount AS value, gas, gas_price,
       tx_hash, "timestamp", "time", "from", "to", amount, memo
FROM upload_txs
"""


def _distinct_deliveries(raw: DataFrame, cols: list[str]) -> DataFrame:
    """One row per (hash, ingested_at); such rows are promised to be copies."""
    return raw.select("transaction_hash", "ingested_at", *cols).distinct()


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block-time text to UTC instants and hours; unreadable text becomes NULL."""
    rows = _distinct_deliveries(landed(spark, data_dir), ["block_timestamp"])
    parsed = parse_utc_timestamp("block_timestamp")
    return rows.select("transaction_hash", "ingested_at", "block_timestamp",
                       parsed.alias("parsed"), F.hour(parsed).alias("hour"))


PARSE_TIMESTAMPS_SQL = f"""
WITH d AS (SELECT DISTINCT transaction_hash, ingested_at, block_timestamp FROM chain_txs),
p AS (SELECT *, {sql_timestamp('block_timestamp')} AS parsed FROM d)
SELECT transaction_hash, ingested_at, block_timestamp, parsed, {sql_hour('parsed')} AS hour FROM p
"""


def parse_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wei amounts, gas and gas prices to doubles, with ether value and fee."""
    rows = _distinct_deliveries(landed(spark, data_dir), ["value", "gas", "gas_price"])
    out = rows.select("transaction_hash", "ingested_at",
                      parse_number("value").alias("value_num"),
                      parse_number("gas").alias("gas_num"),
                      parse_number("gas_price").alias("gas_price_num"))
    return out.withColumns({
        "value_eth": F.col("value_num") / F.lit(1e18),
        "tx_fee": F.col("gas_num") * F.col("gas_price_num"),
    })


PARSE_NUMERICS_SQL = f"""
WITH d AS (SELECT DISTINCT transaction_hash, ingested_at, value, gas, gas_price FROM chain_txs),
p AS (SELECT transaction_hash, ingested_at, {sql_number('value')} AS value_num,
             {sql_number('gas')} AS gas_num, {sql_number('gas_price')} AS gas_price_num FROM d)
SELECT *, value_num / 1e18 AS value_eth, gas_num * gas_price_num AS tx_fee FROM p
"""


def normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw addresses beside their normalized form (stripped, lower-cased, empty as NULL)."""
    rows = _distinct_deliveries(landed(spark, data_dir), ["from_address", "to_address"])
    return rows.select("transaction_hash", "ingested_at", "from_address", "to_address",
                       normalize_address("from_address").alias("from_norm"),
                       normalize_address("to_address").alias("to_norm"))


NORMALIZE_ADDRESSES_SQL = f"""
WITH d AS (SELECT DISTINCT transaction_hash, ingested_at, from_address, to_address FROM chain_txs)
SELECT transaction_hash, ingested_at, from_address, to_address,
       {sql_address('from_address')} AS from_norm, {sql_address('to_address')} AS to_norm FROM d
"""


def pseudonymize_wallets(spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """Each distinct normalized address, its salted pseudonym and its role counts.

    Counts are distinct transaction hashes over all landed rows. Each row
    contributes its two ends, distinct per (address, role, hash) map-side.
    """
    raw = landed(spark, data_dir)
    ends = raw.select("transaction_hash", F.explode(F.array(
        F.struct(normalize_address("from_address").alias("address"), F.lit(True).alias("s")),
        F.struct(normalize_address("to_address").alias("address"), F.lit(False).alias("s")))).alias("e"))
    per_role = (ends.select("transaction_hash", "e.address", "e.s")
                .where(F.col("address").isNotNull()).distinct())
    counts = per_role.groupBy("address").agg(
        F.sum(F.col("s").cast("long")).alias("as_sender"),
        F.sum((~F.col("s")).cast("long")).alias("as_receiver"))
    return counts.select("address", pseudonym("address", salt).alias("wallet_hash"),
                         "as_sender", "as_receiver")


PSEUDONYMIZE_WALLETS_SQL = f"""
WITH ends AS (
  SELECT {sql_address('from_address')} AS address, transaction_hash, true AS s FROM chain_txs
  UNION ALL
  SELECT {sql_address('to_address')}, transaction_hash, false FROM chain_txs
)
SELECT address, sha256(address || '{EXAMPLE_SALT}') AS wallet_hash,
       count(DISTINCT CASE WHEN s THEN transaction_hash END) AS as_sender,
       count(DISTINCT CASE WHEN NOT s THEN transaction_hash END) AS as_receiver
FROM ends WHERE address IS NOT NULL GROUP BY address
"""


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: missing, unreadable and usable values over every landed row."""
    return ingest_quality(landed(spark, data_dir))


def _quality_sql() -> str:
    parts = []
    checks = {
        "block_timestamp": f"{sql_timestamp('block_timestamp')} IS NOT NULL",
        "from_address": f"coalesce(regexp_full_match({sql_address('from_address')}, '0x[0-9a-f]{{40}}'), false)",
        "to_address": f"coalesce(regexp_full_match({sql_address('to_address')}, '0x[0-9a-f]{{40}}'), false)",
        "value": f"{sql_number('value')} IS NOT NULL",
        "gas": f"{sql_number('gas')} IS NOT NULL",
        "gas_price": f"{sql_number('gas_price')} IS NOT NULL",
    }
    from ledgerlens.plans.common import sql_strip
    for c, ok in checks.items():
        missing = f"({c} IS NULL OR {sql_strip(c)} = '')"
        parts.append(f"""SELECT '{c}' AS column_name,
  CAST(sum(CASE WHEN {missing} THEN 1 ELSE 0 END) AS BIGINT) AS missing,
  CAST(sum(CASE WHEN NOT {missing} AND NOT ({ok}) THEN 1 ELSE 0 END) AS BIGINT) AS invalid,
  CAST(sum(CASE WHEN NOT {missing} AND ({ok}) THEN 1 ELSE 0 END) AS BIGINT) AS valid
FROM chain_txs""")
    return "\nUNION ALL\n".join(parts)


INGEST_QUALITY_REPORT_SQL = _quality_sql()


def time_ordered_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction's 1-based place in time order (missing times last, hash ties)."""
    tx = transactions(spark, data_dir).select("transaction_hash", "block_timestamp")
    return global_sequence(tx, time_order()).select("transaction_hash", "block_timestamp", "seq")


TIME_ORDERED_TRANSACTIONS_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT transaction_hash, block_timestamp,
       row_number() OVER (ORDER BY block_timestamp ASC NULLS LAST, transaction_hash) AS seq
FROM tx
"""


def load_saved_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved scored-transactions report with proper types and normalized pseudonyms."""
    from ledgerlens.plans.common import saved_scores

    return saved_scores(spark, data_dir)


LOAD_SAVED_SCORES_SQL = f"WITH {SAVED_CTE} SELECT * FROM scores"


def wallet_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wallet pseudonym in the saved scores with its storage key and preview label."""
    from ledgerlens.functions import wallet_key, wallet_label

    configure(spark)
    raw = read_landed(spark, table_path(data_dir, "scored_txs"))
    w = (raw.select(F.explode(F.array(normalize_address("from_address_hashed"),
                                      normalize_address("to_address_hashed"))).alias("wallet_hash"))
         .where(F.col("wallet_hash").isNotNull()).distinct())
    return w.select("wallet_hash", wallet_key("wallet_hash").alias("wallet_key"),
                    wallet_label("wallet_hash").alias("label"))


WALLET_KEYS_SQL = f"""
WITH w AS (
  SELECT {sql_address('from_address_hashed')} AS wallet_hash FROM scored_txs
  UNION SELECT {sql_address('to_address_hashed')} FROM scored_txs
)
SELECT wallet_hash, substr(wallet_hash, 1, 16) || '_' || sha1(wallet_hash) AS wallet_key,
       substr(wallet_hash, 1, 16) || '...' AS label
FROM w WHERE wallet_hash IS NOT NULL
"""
