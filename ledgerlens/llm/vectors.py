"""Vector tables as blocks: reading, bounded samples, and searches of query blocks against row blocks."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows of a block of candidates and of queries.
ROWS = 2048
QUERIES = 1024


def finite(x: Column) -> Column:
    """Whether a component is a number, neither null nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def usable(vectors: DataFrame, zero: bool) -> DataFrame:
    """(vec_id, embedding) of the rows that can take part in a search, once per id.

    Null vectors, empty ones and those holding null or non-finite components take
    no part, nor do zero vectors unless ``zero`` is set, nor rows without an id.
    If an id is repeated, its greatest vector counts.
    """
    kept = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite))
    if not zero:
        kept = kept.where(F.exists("embedding", lambda x: x != 0))
    return kept.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def banded(vectors: DataFrame, ratio: float) -> DataFrame:
    """``vectors`` with ``band``: lengths in one band differ by no more than the factor ``ratio``. The column ``length`` is needed."""
    return vectors.withColumn("band", F.coalesce(F.floor(F.log("length") / math.log(ratio) + 0.5), F.lit(-(2**40))))


def longest_of_bands(vectors: DataFrame) -> list[tuple[int, float]]:
    """Each band with its greatest length. Bands are few: even the whole range of doubles makes about two thousand at a factor of two."""
    return [(r.band, r.longest) for r in vectors.groupBy("band").agg(F.max("length").alias("longest")).orderBy("band").collect()]


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def chunk_counts(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """How many chunks of about ``size`` rows each key needs."""
    return rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).cast("int").alias("chunks"))


def best_pairs(scores: np.ndarray, queries: np.ndarray, ids: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each query's ``k`` best candidates in a block, ties at the end included.

    ``least`` is what a pair needs at least, per query; a query's own row is left out.
    """
    scores = np.where(queries[:, None] == ids[None, :], -np.inf, scores)
    if scores.shape[1] > k:
        kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        least = np.maximum(least, kth)
    slack = 1e-9 * np.maximum(1.0, np.abs(np.where(np.isfinite(least), least, 0)))
    return np.nonzero((scores >= (least - slack)[:, None]) & np.isfinite(scores))


def trimmed(row: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -score, row))
    sorted_rows = row[order]
    first = np.searchsorted(sorted_rows, sorted_rows)
    return order[np.arange(len(order)) - first < k]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest scores as (query_id, rank, vec_id, score); ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_blocks(queries: DataFrame, rows: DataFrame, keys: list[str], search: Callable[[pa.Table, pa.Table], pa.Table],
                  schema: str) -> DataFrame:
    """``search`` on every pair of a query block and a row block that share ``keys``.

    Both sides are cut into chunks of bounded size, so a key that holds a large
    share of the rows becomes many pairs of blocks, each its own group.
    """
    query_chunks, row_chunks = chunk_counts(queries, keys, QUERIES), chunk_counts(rows, keys, ROWS)
    grid = (query_chunks.withColumnRenamed("chunks", "query_chunks")
            .join(row_chunks.withColumnRenamed("chunks", "row_chunks"), keys))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        chunk = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_chunks")).cast("int")
        copies = F.sequence(F.lit(0), F.col(f"{other}_chunks") - 1)
        # The grid holds a row per key, and keys are few by construction.
        placed = side.join(F.broadcast(grid), keys).withColumn(f"{own}_chunk", chunk)
        return placed.withColumn(f"{other}_chunk", F.explode(copies)).drop("query_chunks", "row_chunks")

    group = [*keys, "query_chunk", "row_chunk"]
    return (dealt(queries, "query", "row").groupBy(*group)
            .cogroup(dealt(rows, "row", "query").groupBy(*group)).applyInArrow(search, schema))
