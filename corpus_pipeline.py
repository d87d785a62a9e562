"""Prepares a corpus for training: drops toxic and poor documents and near-duplicates, then packs the rest.

Each stage takes the documents that the one before it kept. Every stage but the
last returns the columns of ``documents``; the last assigns documents to batches.
Null texts count as empty ones, rows without an id are documents of their own, and
empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import packing, quality, simhash, toxicity
from ledgerlens.llm.tables import prepare, staged, table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not score as toxic; all of them if no labels tell what is toxic."""
    model = toxicity.trained(spark, docs, data_dir)
    return docs.where(toxicity.toxicity(model, F.col("text"))["score"] < toxicity.THRESHOLD)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score as good ones; all of them if no labels tell good from poor."""
    weights = quality.trained(spark, docs, data_dir)
    if not weights.any():
        return docs
    return docs.where(quality.quality(weights, F.col("text")) >= quality.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    prepare(spark)
    return simhash.first_of_each_group(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The length bucket and batch of each document."""
    prepare(spark)
    return packing.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result is stored before the next stage reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
