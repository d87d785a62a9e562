"""Exact largest inner products of integer vectors, pruned by length and by partial sums.

Vectors are compared in descending order of length. They are turned by the
singular vectors of the whole table, so that the first components carry most of
each product; by Cauchy and Schwarz the rest adds no more than the product of the
remaining lengths. This bound is taken at several depths, and pairs that cannot reach a
query's k-th best score are dropped at each of them. Only what is left is multiplied in
full (Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems").
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import staged, table
from ledgerlens.llm.vectors import banded, longest_of_bands, matrix, ranked, search_blocks, trimmed, usable

SCALE = 256
BEST = 5
#: How many times as long as its shortest vector a band's longest may be.
BAND = 1.25
# Vectors of one step of the descent, and longest vectors that give the first bounds.
STEP = 512
HEAD = 2048
PAIRS = "query_id long, vec_id long, score long"
#: Shares of the components after which pairs are tested, and the share of pairs below which each is followed by itself.
DEPTHS = (0.25, 0.625, 0.75, 0.875)
FEW = 0.3
# Sums of whole numbers up to this are exact in doubles.
EXACT = 2.0**53
LONGEST = 2**63 - 1
# Share by which bounds are raised, many times the rounding error of partial sums.
SLACK = 1e-9


def whole(rows: np.ndarray) -> np.ndarray:
    """Each component as ``floor(256 * x)``, in doubles that hold whole numbers."""
    return np.floor(SCALE * rows)


def singular_vectors(vectors: DataFrame) -> np.ndarray:
    """Right singular vectors of the whole table, strongest first.

    Tasks sum their rows' products; one matrix of the vectors' width squared is collected.
    """

    def products(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = whole(matrix(batch["embedding"]))
                total = total + rows.T @ rows
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"i": np.arange(total.size), "x": total.ravel()})

    sums = vectors.select("embedding").mapInArrow(products, "i long, x double").groupBy("i").agg(F.sum("x").alias("x")).toPandas()
    width = round(len(sums) ** 0.5)
    return np.linalg.eigh(sums.sort_values("i")["x"].to_numpy().reshape(width, width))[1][:, ::-1] if width else np.eye(1)


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The exact inner product of each pair of whole-number rows; one too large for a long is held at its limit."""
    if len(rows) and np.sqrt((queries**2).sum(axis=1).max() * (rows**2).sum(axis=1).max()) >= EXACT:
        whole_numbers = np.frompyfunc(int, 1, 1)
        exact = (whole_numbers(queries) * whole_numbers(rows)).sum(axis=1)
        return np.array([min(max(x, -LONGEST), LONGEST) for x in exact.tolist()], np.int64)
    return (queries * rows).sum(axis=1).astype(np.int64)


class TurnedRows:
    """Vectors turned so that their first components weigh most, with the length that is left after each depth."""

    def __init__(self, rows: np.ndarray, turn: np.ndarray):
        self.turned = rows @ turn
        self.ends = [0, *sorted({max(1, round(d * rows.shape[1])) for d in DEPTHS})]
        squares = self.turned**2
        self.lengths = np.sqrt(squares.sum(axis=1))
        self.rest = {end: np.sqrt(squares[:, end:].sum(axis=1)) for end in self.ends}


def candidates(queries: TurnedRows, live: np.ndarray, rows: TurnedRows, step: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) of the given ones whose product may reach the query's ``least``."""
    i = j = sums = None
    partial = np.zeros((len(live), len(step)))
    for start, end in zip(queries.ends, queries.ends[1:]):
        if i is None:
            partial += queries.turned[live, start:end] @ rows.turned[step, start:end].T
            bound = partial + queries.rest[end][live, None] * rows.rest[end][step] + SLACK * queries.lengths[live, None] * rows.lengths[step]
            may = bound >= least[live, None]
            if may.mean() <= FEW or end == queries.ends[-1]:
                a, b = np.nonzero(may)
                i, j, sums = live[a], step[b], partial[a, b]
        else:
            sums = sums + np.einsum("ij,ij->i", queries.turned[i, start:end], rows.turned[j, start:end])
            may = sums + queries.rest[end][i] * rows.rest[end][j] + SLACK * queries.lengths[i] * rows.lengths[j] >= least[i]
            i, j, sums = i[may], j[may], sums[may]
    return i, j


def search(queries: np.ndarray, asked: np.ndarray, least: np.ndarray, rows: np.ndarray, ids: np.ndarray,
           turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(query position, row position, score) of each query's ``k`` best rows of a block, and how many pairs were multiplied in full.

    ``least`` is a score that each query's k-th best reaches for certain; it rises as the descent goes on.
    """
    turned_rows, turned = TurnedRows(rows, turn), TurnedRows(queries, turn)
    order = np.lexsort((ids, -turned_rows.lengths))
    i, j, score, multiplied = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for at in range(0, len(order), STEP):
        step = order[at:at + STEP]
        # Even the longest row left is too short for the other queries.
        live = np.flatnonzero(turned.lengths * turned_rows.lengths[step[0]] * (1 + SLACK) >= least)
        if not len(live):
            break
        a, b = candidates(turned, live, turned_rows, step, least)
        other = asked[a] != ids[b]
        a, b = a[other], b[other]
        multiplied += len(a)
        i, j, score = np.concatenate([i, a]), np.concatenate([j, b]), np.concatenate([score, products(queries[a], rows[b])])
        kept = trimmed(i, score, ids[j], k)
        i, j, score = i[kept], j[kept], score[kept]
        least = np.maximum(least, kth_best(i, score, len(queries), k))
    return i, j, score, multiplied


def kth_best(query: np.ndarray, score: np.ndarray, queries: int, k: int) -> np.ndarray:
    """The least of each query's ``k`` scores, or minus infinity if it has fewer."""
    worst = np.full(queries, np.inf)
    np.minimum.at(worst, query, score)
    return np.where(np.bincount(query, minlength=queries) == k, worst, -np.inf)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` largest integer inner products, exactly.

    Both tables hold vec_id and embedding, of one width. A query's own id is no
    candidate and ties go to the smaller id. Null vectors and those with null or
    non-finite components take no part. The longest vectors are searched first and bound the scores of
    the rest; a query then meets the bands of vectors that are long enough to reach its bound.
    """
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.pow(F.floor(x.cast("double") * SCALE).cast("double"), F.lit(2.0)))
    vectors = staged(banded(usable(vectors, zero=True).withColumn("length", F.sqrt(length)), BAND), "vectors")
    turn = singular_vectors(vectors)
    # A bounded number of the longest vectors; partitions pass on only what may be among them.
    floor = vectors.agg(F.percentile_approx("length", max(0.0, 1 - 2 * HEAD / max(1, vectors.count())))).first()[0] or 0.0
    head = vectors.where(F.col("length") >= floor).orderBy(F.desc("length"), "vec_id").limit(HEAD).toArrow()
    shared = vectors.sparkSession.sparkContext.broadcast((head["vec_id"].to_numpy(), matrix(head["embedding"]) if len(head) else None, turn))

    def first_bounds(batches):
        ids, rows, turn = shared.value
        for batch in batches:
            if batch.num_rows and rows is not None:
                asked = whole(matrix(batch["embedding"]))
                i, _, score, _ = search(asked, batch["vec_id"].to_numpy(), np.full(len(asked), -np.inf), whole(rows), ids, turn, k)
                least, length = kth_best(i, score, len(asked), k), np.sqrt((asked**2).sum(axis=1))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array(least), pa.array(length)],
                                                 names=["vec_id", "embedding", "least", "length"])

    queries = usable(queries, zero=True)
    kind = queries.schema["embedding"].dataType.simpleString()
    asked = staged(queries.mapInArrow(first_bounds, f"vec_id long, embedding {kind}, least double, length double"), "queries")

    def meet(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        asked, ids = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        i, j, score, _ = search(whole(matrix(queries["embedding"])), asked, queries["least"].to_numpy(),
                                whole(matrix(rows["embedding"])), ids, shared.value[2], k)
        return pa.table({"query_id": asked[i], "vec_id": ids[j], "score": score})

    bands = F.array(*[F.struct(F.lit(band).cast("long").alias("band"), F.lit(longest).alias("longest")) for band, longest in longest_of_bands(vectors)])
    if not len(head):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    reached = F.filter(bands, lambda b: F.col("length") * b.longest * (1 + SLACK) >= F.col("least"))
    placed = asked.select("vec_id", "embedding", "least", F.explode(F.transform(reached, lambda b: b.band)).alias("band"))
    return ranked(search_blocks(placed, vectors.select("vec_id", "embedding", "band"), ["band"], meet, PAIRS), k)


def largest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"))
