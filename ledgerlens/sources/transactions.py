"""Landed transaction tables: scan, header aliases, typing and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import pack_hex, strip_whitespace, unpack_hex
from ledgerlens.functions.columns import (
    nonempty_lower,
    parse_stripped_number,
    parse_stripped_timestamp,
)
from ledgerlens.sources.csv_files import read_csv, read_exports

# Canonical transaction columns and, for each, the alias headers accepted in
# uploaded files, highest priority first.
HEADER_ALIASES: dict[str, list[str]] = {
    "transaction_hash": ["tx_hash", "hash"],
    "block_timestamp": ["timestamp", "time"],
    "from_address": ["from"],
    "to_address": ["to"],
    "value": ["value_wei", "amount"],
    "gas": [],
    "gas_price": [],
}
REQUIRED_COLUMNS = list(HEADER_ALIASES)
# Headers of plain addresses, which are kept only until they are hashed.
ADDRESS_HEADERS = {c for name in ("from_address", "to_address") for c in (name, *HEADER_ALIASES[name])}

# Columns of the typed transaction table, in order.
TYPED_COLUMNS = [
    "transaction_hash", "block_timestamp", "from_address", "to_address", "value",
    "gas", "gas_price", "block_number", "input_data", "ingested_at", "source_file",
]


def _located(spark: SparkSession, path: str):
    """The file system of ``path`` (local, HDFS or object store), and the path as it knows it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the existing ``path`` is a folder."""
    fs, hpath = _located(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def read_landed(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Read landed rows as they are; fail when the path is missing.

    CSV is read with every column as text: a user schema would bind by
    position rather than by header, so parsing happens afterwards by name.
    ``multi_line`` allows line breaks inside quoted values; each CSV file is then one task.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input path does not exist: {path}")
    return read_csv(spark, path, multi_line=multi_line) if fmt == "csv" else spark.read.format(fmt).load(path)


def scan_summary(df: DataFrame) -> DataFrame:
    """Rows, columns and distinct transaction hashes of a landed table, as one row."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.count_distinct("transaction_hash").alias("distinct_hashes"),
    )


def resolve_header_aliases(df: DataFrame) -> DataFrame:
    """Copy the first alias present to each missing canonical column.

    The choice depends on which columns exist, never on row values; alias
    columns stay as they are. Fails when a required name has no column.
    """
    present = set(df.columns)
    added = {}
    for canonical, aliases in HEADER_ALIASES.items():
        if canonical in present:
            continue
        source = next((a for a in aliases if a in present), None)
        if source is None:
            raise ValueError(
                f"no column or alias for required column {canonical!r} (aliases: {aliases})")
        added[canonical] = F.col(f"`{source}`")
    out = df.withColumns(added) if added else df
    rest = [c for c in df.columns if c not in REQUIRED_COLUMNS]
    return out.select(*[F.col(f"`{c}`") for c in REQUIRED_COLUMNS + rest])


def require_columns(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {missing}")


def type_transactions(raw: DataFrame, extras: bool = False) -> DataFrame:
    """Parse times and numbers and normalize addresses; bad text becomes NULL.

    Columns that the landed table lacks (block number, call data, ingest
    metadata) are added as NULL so every source yields one typed schema.
    With ``extras`` all other columns follow as they are, but for plain addresses.
    """
    require_columns(raw, REQUIRED_COLUMNS)
    cols = set(raw.columns)
    others = [c for c in raw.columns if extras and c not in TYPED_COLUMNS and c not in ADDRESS_HEADERS]

    def passthrough(name: str, sql_type: str):
        return (F.col(name).try_cast(sql_type) if name in cols else F.lit(None).cast(sql_type)).alias(name)

    text = ["block_timestamp", "from_address", "to_address", "value", "gas", "gas_price"]
    stripped = raw.withColumns({f"_s_{c}": strip_whitespace(c) for c in text})
    return stripped.select(
        F.col("transaction_hash").cast("string").alias("transaction_hash"),
        parse_stripped_timestamp(F.col("_s_block_timestamp")).alias("block_timestamp"),
        nonempty_lower(F.col("_s_from_address")).alias("from_address"),
        nonempty_lower(F.col("_s_to_address")).alias("to_address"),
        parse_stripped_number(F.col("_s_value")).alias("value"),
        parse_stripped_number(F.col("_s_gas")).alias("gas"),
        parse_stripped_number(F.col("_s_gas_price")).alias("gas_price"),
        passthrough("block_number", "bigint"),
        passthrough("input_data", "string"),
        passthrough("ingested_at", "timestamp"),
        passthrough("source_file", "string"),
        *[F.col(f"`{c}`") for c in others],
    )


def latest_delivery(df: DataFrame, *key: str, order: str = "ingested_at") -> DataFrame:
    """One row per key (the transaction's hash unless named): the delivery with the greatest ``order`` value.

    A grouped ``max_by`` combines repeats on the map side, so a hash
    delivered many times never piles up in one task. Deliveries tied on
    ``order`` are copies, so which one wins does not matter, and each column
    can be taken by its own ``max_by``: a job that needs few columns then
    reads and aggregates only those. A row without ``order`` yields to any that has it.
    """
    key = key or ("transaction_hash",)
    others = [c for c in df.columns if c not in (*key, order)]
    latest = F.struct(F.col(order))  # never NULL itself, and least when it holds NULL
    return (df.groupBy(*key)
            .agg(*[F.max_by(F.col(f"`{c}`"), latest).alias(c) for c in others],
                 F.max(order).alias(order))
            .select(*key, *[F.col(f"`{c}`") for c in df.columns if c not in key]))


def latest_required(df: DataFrame) -> DataFrame:
    """The required columns of each typed transaction's latest delivery.

    All are taken at once, and hexadecimal text is packed, which halves the room they take in the shuffle.
    """
    texts = ["transaction_hash", "from_address", "to_address"]
    packed = df.withColumns({c: pack_hex(c) for c in texts})
    values = [c for c in REQUIRED_COLUMNS if c != "transaction_hash"]
    latest = packed.groupBy("transaction_hash").agg(F.max(F.struct("ingested_at", *values)).alias("_row"))
    return latest.select("transaction_hash", *[f"_row.{c}" for c in values]).withColumns({c: unpack_hex(c) for c in texts})


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per key where repeated keys are promised to be exact copies."""
    return df.dropDuplicates([key])


def ingest_transactions(raw: DataFrame, extras: bool = False) -> DataFrame:
    """Typed transactions, one row per hash, holding its latest delivery; ``extras`` keeps all other columns."""
    typed = type_transactions(raw, extras)
    if "ingested_at" not in raw.columns:
        return distinct_rows(typed, "transaction_hash")
    # Addresses and call data are hexadecimal, which is shuffled in half its room.
    texts = ["from_address", "to_address", "input_data"]
    latest = latest_delivery(typed.withColumns({c: pack_hex(c) for c in texts}))
    return latest.withColumns({c: unpack_hex(c) for c in texts})


def load_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read, alias-map, type and deduplicate a transaction table."""
    return ingest_transactions(resolve_header_aliases(read_landed(spark, path, fmt)))


def read_typed_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Typed rows of several CSV exports together, with every other column they hold and all deliveries.

    Header aliases are resolved for each file by its own header. Fails when a file
    lacks a required column and all its aliases.
    """
    return type_transactions(_exported(spark, paths), extras=True)


def load_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``read_typed_exports`` with one row per hash, holding its latest delivery."""
    return ingest_transactions(_exported(spark, paths), extras=True)


def _exported(spark: SparkSession, paths: list[str]) -> DataFrame:
    for path in paths:
        if not path_exists(spark, path):
            raise FileNotFoundError(f"input path does not exist: {path}")
    return read_exports(spark, paths, resolve_header_aliases)
