"""Report writers and readers: tables, bounded single-file reports and wallet histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import COMPRESSION
from ledgerlens.sources.csv_files import CSV_OPTIONS, CSV_TIMESTAMP_FORMAT, read_csv
from ledgerlens.sources.transactions import path_exists

HISTORY_SCHEMA = ("wallet_hash string, transaction_hash string, block_timestamp string, "
                  "value_eth double, risk_score double, wallet_key string")


def write_report(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False, compressed: bool = False) -> str:
    """Write a report to a new folder ``path``; an existing path is an error.

    ``single_file`` is for bounded reports (top alerts, watchlist): they are
    coalesced to one file. An empty report still writes its header and schema.
    ``compressed`` is for CSV reports as long as the input: their files are gzipped, which all readers here accept.
    """
    out = df.coalesce(1) if single_file else df
    w = out.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        w = w.options(**CSV_OPTIONS, compression="gzip" if compressed else "none")
    elif fmt == "parquet":
        w = w.option("compression", COMPRESSION)
    w.save(path)
    return path


def read_report(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"report does not exist: {path}")
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return (spark.read.schema(schema) if schema else spark.read).format(fmt).load(path)


def write_wallet_histories(history: DataFrame, path: str, fmt: str = "parquet") -> str:
    """One partition per wallet key, written by a single job (no per-wallet scans)."""
    w = history.write.mode("errorifexists").format(fmt).partitionBy("wallet_key")
    if fmt == "csv":
        w = w.options(**CSV_OPTIONS)
    w.save(path)
    return path


def write_wallet_cases(cases: DataFrame, summaries: DataFrame, path: str) -> str:
    """Each wallet's transactions as headered CSV and its summary as JSON, in folders by wallet key.

    A busy wallet's transactions may fill several files. A wallet without any has a summary only.
    """
    (cases.hint("rebalance", F.col("wallet_key")).write.mode("errorifexists").partitionBy("wallet_key")
     .options(**CSV_OPTIONS).csv(f"{path}/transactions"))
    (summaries.write.mode("errorifexists").partitionBy("wallet_key")
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT).json(f"{path}/summaries"))
    return path
