"""Session helpers: settings the jobs rely on and reliable scratch storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


# Of stored tables; hashes, most of a row, take half the room that Spark's default needs.
COMPRESSION = "zstd"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session settings every job assumes.

    Instants are UTC everywhere, adaptive execution re-plans joins and
    partition counts at run time, and skewed join partitions are split.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables need a shared folder")
    return f"{root.rstrip('/')}/ledgerlens/{name}/{uuid.uuid4().hex}"


# Folders written by ``materialize`` inside the innermost ``temporary_stages`` block.
_stages: ContextVar[list[str] | None] = ContextVar("stages", default=None)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove at the end of the block whatever ``materialize`` stored inside it.

    For jobs that write their results within the block; tables that are still to be
    read afterwards must not rest on its stages.
    """
    made: list[str] = []
    token = _stages.set(made)
    try:
        yield
    finally:
        _stages.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later uses.

    It is written as a new Parquet table under the shared checkpoint folder and
    read back: the lineage is cut, the table survives the loss of executors,
    later reads prune columns, and no cached data is left behind in the session.
    It stays until the surrounding ``temporary_stages`` block ends, or for good without one.
    """
    path = scratch_path(df.sparkSession, "stage")
    stages = _stages.get()
    if stages is not None:
        stages.append(path)
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)
