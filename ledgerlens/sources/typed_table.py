"""A stored typed transaction table keyed by transaction hash, updated by merges.

The table keeps every merged delivery as it came, and reading it gives, per hash,
the delivery with the latest ``ingested_at``. A merge only adds files: it neither
reads nor rewrites stored rows, needs no shuffle, and may be interrupted at any
point or applied twice without changing what the table reads as. Batches may
be applied in any order or grouped. A log of applied batch names beside the data
lets a stopped run resume.

``compact`` stores the current rows as a new version, so that later reads look for
repeats only among what was merged since. A version counts once its record is written, as the
last step; until then readers see the one before it. Merges and compactions of one
table take turns. Files of older versions stay, for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.transactions import TYPED_COLUMNS, latest_delivery, path_exists


VERSION_SCHEMA = "version int, folder string"


def _current_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the latest finished version; 0 and None before the first."""
    if not path_exists(spark, f"{path}/versions"):
        return 0, None
    last = spark.read.schema(VERSION_SCHEMA).json(f"{path}/versions").orderBy(F.desc("version")).first()
    return (last.version, last.folder) if last else (0, None)


def _deliveries(path: str, version: int) -> str:
    """The folder of the rows merged since ``version``."""
    return f"{path}/data-{version}" if version else f"{path}/data"


def current_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table's current row per hash (empty before the first merge).

    ``schema`` is that of typed transactions; naming it lets a table be read whose first
    merge was interrupted before it had written anything.
    """
    version, folder = _current_version(spark, path)
    data = _deliveries(path, version)
    added = spark.read.schema(schema).parquet(data).select(*TYPED_COLUMNS) if path_exists(spark, data) else None
    if folder is None:
        return spark.createDataFrame([], schema).select(*TYPED_COLUMNS) if added is None else latest_delivery(added)
    rows = spark.read.schema(schema).parquet(f"{path}/{folder}").select(*TYPED_COLUMNS)
    return rows if added is None else _with_deliveries(rows, added)


def _with_deliveries(rows: DataFrame, added: DataFrame) -> DataFrame:
    """``rows``, one per hash, after the deliveries ``added``; only rows delivered again are compared with them."""
    again = added.select(F.col("transaction_hash").alias("_again")).distinct()
    same = F.col("transaction_hash").eqNullSafe(F.col("_again"))
    touched = rows.join(again, same, "left_semi")
    return rows.join(again, same, "left_anti").unionByName(latest_delivery(touched.unionByName(added)))


def compact(spark: SparkSession, path: str, schema) -> bool:
    """Store the current rows as a new version of the table.

    Returns False, and leaves the table as it was, if rows were merged in the meantime. An
    interrupted compaction changes nothing either.
    """
    version, _ = _current_version(spark, path)
    data = _deliveries(path, version)
    if not path_exists(spark, data):
        return True  # nothing was merged since the last version
    merged = spark.read.schema(schema).parquet(data).inputFiles()
    folder = f"compacted/{uuid.uuid4().hex}"
    current_rows(spark, path, schema).write.parquet(f"{path}/{folder}")
    if set(spark.read.schema(schema).parquet(data).inputFiles()) != set(merged):
        return False
    spark.createDataFrame([(version + 1, folder)], VERSION_SCHEMA).coalesce(1).write.mode("append").json(f"{path}/versions")
    return True


APPLIED_SCHEMA = "batch string"


def applied_log(spark: SparkSession, path: str) -> DataFrame:
    """The names of the batches already applied to the table at ``path``."""
    log = f"{path}/applied"
    if not path_exists(spark, log):
        return spark.createDataFrame([], APPLIED_SCHEMA)
    return spark.read.schema(APPLIED_SCHEMA).json(log)


def applied_batches(spark: SparkSession, path: str) -> set[str]:
    """The applied batch names as a set (for inspection; jobs use ``applied_log``)."""
    return {r["batch"] for r in applied_log(spark, path).collect()}


def record_applied(names: DataFrame, path: str) -> None:
    """Append the batch names in ``names`` (column ``batch``) to the applied log."""
    names.select("batch").distinct().coalesce(1).write.mode("append").json(f"{path}/applied")


def merge_into(path: str, typed: DataFrame) -> None:
    """Upsert typed rows: for reads, a row replaces the stored one for its hash only if it arrived later."""
    version, _ = _current_version(typed.sparkSession, path)
    typed.select(*TYPED_COLUMNS).write.mode("append").parquet(_deliveries(path, version))


def apply_batches(spark: SparkSession, path: str, landed: DataFrame, batch_col: str = "source_file",
                  batches_per_commit: int | None = None, max_commits: int | None = None) -> int:
    """Apply every not-yet-applied batch (rows sharing ``batch_col``) to the table at ``path``.

    Pending batches are the landed ones missing from the applied log (an
    anti-join, so no list of names passes through the driver). By default they
    are merged together in one pass over the landed rows and then logged as applied.
    With ``batches_per_commit`` they are merged about that many at a time, each
    group logged after its merge, which loses less to a stop and scans the landed
    rows once per group. Returns the commits made.
    """
    from ledgerlens.sources.transactions import type_transactions

    done = applied_log(spark, path)
    pending = landed.join(done, landed[batch_col] == done["batch"], "left_anti")
    n = pending.select(batch_col).distinct().count()
    groups = -(-n // (batches_per_commit or max(1, n)))
    commits = min(groups, groups if max_commits is None else max_commits)
    for g in range(commits):
        rows = pending.where(F.pmod(F.xxhash64(F.col(batch_col)), F.lit(groups)) == g)
        merge_into(path, type_transactions(rows))
        record_applied(rows.select(F.col(batch_col).alias("batch")), path)
    return commits
