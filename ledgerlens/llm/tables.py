"""Table access shared by the text and vector operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import configure, scratch_path

# Rows per Arrow batch: texts may be long, and a batch is held in memory at once.
BATCH_ROWS = 1024


def prepare(spark: SparkSession) -> None:
    """Sets the session up for batches of texts."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    The table outlives lost executors, and what is built on it does not run
    the steps before it again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold number of each document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` labelled documents, chosen by a hash of their id: (doc_id, text, label).

    Rows without an id or a label teach nothing and are left out; an id labelled
    more than once has its largest label. Only ids of documents are drawn from, so a
    small part of a corpus has its share of them, and the texts are read where they lie.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    known = staged(known, "labels")
    share = min(1.0, 1.2 * most / max(1, known.count()))
    order = F.xxhash64("doc_id")
    chosen = (known.where(F.pmod(order, F.lit(1_000_000)) < int(1_000_000 * share))
              .orderBy(order, "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
