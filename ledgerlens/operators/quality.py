"""Validation of landed rows: missing, unreadable and usable values per raw column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import normalize_address, parse_number, parse_utc_timestamp, strip_whitespace

ADDRESS_PATTERN = r"^0x[0-9a-f]{40}$"
CHECKED_COLUMNS = ["block_timestamp", "from_address", "to_address", "value", "gas", "gas_price"]


def _usable(name: str):
    if name == "block_timestamp":
        return parse_utc_timestamp(name).isNotNull()
    if name in ("from_address", "to_address"):
        return F.coalesce(normalize_address(name).rlike(ADDRESS_PATTERN), F.lit(False))
    return parse_number(name).isNotNull()


def ingest_quality(raw: DataFrame, columns: list[str] = CHECKED_COLUMNS) -> DataFrame:
    """One row per raw column: missing (NULL or blank), invalid and valid counts.

    All columns are checked in a single aggregate pass over every row,
    repeats included; the three counts add up to the row count.
    """
    exprs = []
    for c in columns:
        missing = F.col(c).isNull() | (strip_whitespace(c) == "")
        exprs.append(F.sum(F.when(missing, 1).otherwise(0)).alias(f"m_{c}"))
        exprs.append(F.sum(F.when(~missing & ~_usable(c), 1).otherwise(0)).alias(f"i_{c}"))
        exprs.append(F.sum(F.when(~missing & _usable(c), 1).otherwise(0)).alias(f"v_{c}"))
    totals = raw.agg(*exprs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.coalesce(F.col(f"m_{c}"), F.lit(0)).cast("bigint").alias("missing"),
                     F.coalesce(F.col(f"i_{c}"), F.lit(0)).cast("bigint").alias("invalid"),
                     F.coalesce(F.col(f"v_{c}"), F.lit(0)).cast("bigint").alias("valid"))
            for c in columns]
    return totals.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
