"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are made unit vectors and turned by pseudo-rotations, each three rounds
of random signs and a fast Hadamard transform (Andoni et al., "Practical and
Optimal LSH for Angular Distance"). A table files each vector under the signed
axis nearest to it. A query looks into the buckets of its nearest axes in each
table, and all candidates found there are ranked by their exact inner product.
Vectors of similar length form a band with buckets of its own, so that a few long
vectors do not blur the directions of the rest. The buckets of a query's very nearest axes give
a first k-th best score. To beat it, a vector of a band must lie within some angle of the query: that
angle says how many buckets of the band must be looked into, and bands too short for any are skipped.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.llm.tables import staged, table
from ledgerlens.llm.vectors import banded, best_pairs, longest_of_bands, matrix, ranked, search_blocks, trimmed, usable

TABLES = 4
#: Chance to find a vector that only just beats the first k-th best score; nearer ones are found more surely.
FOUND = 0.9
#: How many times as long as its shortest vector a band's longest may be.
BAND = 2.0
NEIGHBOURS = 20
SEED = 20_240_607
PAIRS = "query_id long, vec_id long, score double"


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row; the width is a power of two."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), width)
        half *= 2
    return rows / np.sqrt(width)


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """A table's pseudo-rotation of each vector, padded to a power of two."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    signs = np.random.default_rng([SEED, table]).choice([-1.0, 1.0], (3, width))
    rows = np.zeros((len(vectors), width))
    rows[:, :vectors.shape[1]] = vectors
    for sign in signs:
        rows = hadamard(rows * sign)
    return rows


def signed_axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """How far each vector points along each axis of a table's rotation, in either direction."""
    turned = rotated(vectors, table)
    return np.concatenate([turned, -turned], axis=1)


def probed_share(cosine: np.ndarray, axes: int) -> np.ndarray:
    """Share of a table's buckets to look into to find vectors at this cosine from the query with chance ``FOUND``.

    A vector's greatest coordinate is about ``peak`` deviations long; along the same axis the
    query reaches the share ``cosine`` of that, give or take a normal error.
    """
    normal = NormalDist()
    peak = normal.inv_cdf((1 + 0.5 ** (2 / axes)) / 2)
    once = 1 - (1 - FOUND) ** (1 / TABLES)
    least = cosine * peak - normal.inv_cdf(once) * np.sqrt(1 - np.minimum(cosine, 1) ** 2)
    return np.array([1 - normal.cdf(x) for x in least.ravel()]).reshape(least.shape)


def _filed_under(vector: Column, longest: Column) -> Column:
    """The nearest signed axis of a vector in each table.

    An extra component makes every vector as long as the longest of its band, so that
    the nearest direction is the largest inner product; a query has none of it.
    """

    @arrow_udf("array<int>")
    def of(vectors: pa.Array, longest: pa.Array) -> pa.Array:
        rows, most = matrix(vectors), longest.to_numpy(zero_copy_only=False)
        rows = rows / most[:, None]
        rows = np.column_stack([rows, np.sqrt(np.maximum(0, 1 - (rows**2).sum(axis=1)))])
        found = [signed_axes(rows, t) for t in range(TABLES)]
        return pa.array(list(np.stack([f.argmax(axis=1) + t * f.shape[1] for t, f in enumerate(found)], axis=1).astype(np.int32)), pa.list_(pa.int32()))

    return of(vector, longest)


def _looked_into(vector: Column, least: Column, bands: list[tuple[int, float]]) -> Column:
    """The buckets, as structs (band, bucket), that a query looks into to beat the score ``least``.

    Without a score yet these are the nearest axis of each table, in all bands.
    """

    @arrow_udf("array<struct<band: long, bucket: int>>")
    def of(vectors: pa.Array, least: pa.Array) -> pa.Array:
        rows, least = matrix(vectors), least.to_numpy(zero_copy_only=False)
        lengths = np.sqrt((rows**2).sum(axis=1))
        rows = np.column_stack([rows / lengths[:, None], np.zeros(len(rows))])
        nearest = [np.argsort(-signed_axes(rows, t), axis=1, kind="stable") for t in range(TABLES)]
        axes = nearest[0].shape[1]
        cosine = np.maximum(least / lengths, -1e300)[:, None] / np.array([longest for _, longest in bands])
        first = np.isneginf(least)[:, None]
        probes = np.where(first, 1, np.where(cosine > 1 + 1e-9, 0, np.ceil(axes * probed_share(np.clip(cosine, 0, 1), axes)))).astype(int)
        found = []
        for row, counts in enumerate(probes.tolist()):
            found.append([{"band": band, "bucket": int(axis) + t * axes} for (band, _), n in zip(bands, counts) for t in range(TABLES) for axis in nearest[t][row, :n]])
        return pa.array(found, pa.list_(pa.struct([("band", pa.int64()), ("bucket", pa.int32())])))

    return of(vector, least)


def exact_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products pair by pair: equal vectors score equally wherever they lie in a block."""
    return (queries * rows).sum(axis=1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest vectors found, by inner product.

    Both tables hold vec_id and embedding, of one width. A query's own id is no
    candidate, ties go to the smaller id, and rows that ``usable`` leaves out take no
    part. Every vector is filed in every table; only the buckets looked into are a
    choice. A query that meets fewer than ``k`` vectors there looks into all of a table.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    vectors = staged(banded(usable(vectors, zero=False).withColumn("length", length), BAND), "vectors")
    bands = longest_of_bands(vectors)
    if not bands:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    longest = F.element_at(F.create_map(*[F.lit(x) for band in bands for x in band]), F.col("band"))
    filed = staged(vectors.withColumn("buckets", _filed_under(F.col("embedding"), longest)), "vectors")
    asked = staged(usable(queries, zero=False), "queries")
    unbounded = F.lit(float("-inf"))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        asked, known = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        q, x = matrix(queries["embedding"]), matrix(rows["embedding"])
        i, j = best_pairs(q @ x.T, asked, known, queries["least"].to_numpy(), k)
        score = exact_scores(q[i], x[j])
        kept = trimmed(i, score, known[j], k)
        return pa.table({"query_id": asked[i[kept]], "vec_id": known[j[kept]], "score": score[kept]})

    def look(asked: DataFrame, probed: Column, filed_under: Column) -> DataFrame:
        ours = asked.select("vec_id", "embedding", "least", F.explode(probed).alias("p")).select("vec_id", "embedding", "least", "p.*")
        theirs = filed.select("vec_id", "embedding", "band", F.explode(filed_under).alias("bucket"))
        found = search_blocks(ours, theirs, ["band", "bucket"], search, PAIRS)
        return ranked(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)

    # The k-th best score of the nearest buckets bounds the others, so that these pass on few pairs however many they hold.
    probed = _looked_into(F.col("embedding"), F.col("least"), bands)
    first = look(asked.withColumn("least", unbounded), probed, F.col("buckets"))
    least = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    bounded = staged(asked.join(least, "vec_id", "left").withColumn("least", F.coalesce("least", unbounded)), "queries")
    found = staged(look(bounded.where(F.col("least") > unbounded), probed, F.col("buckets")), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = staged(asked.join(full, "vec_id", "left_anti").withColumn("least", unbounded), "queries")
    everything = F.array(*[F.struct(F.lit(band).cast("long").alias("band"), F.lit(0).alias("bucket")) for band, _ in bands])
    whole_table = look(short, everything, F.array(F.lit(0)))
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(whole_table)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
