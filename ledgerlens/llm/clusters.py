"""Clusters of vectors around moving centroids, in exact whole numbers.

Every vector belongs to its nearest centroid, and every centroid moves to the mean of its
vectors, for a number of rounds. Most distances need not be computed: the distances
from each vector to a few fixed points, the pivots, are stored once. By Ptolemy's
inequality a pair of pivots ``p`` and ``s`` bounds the distance from a vector ``x`` to a centroid ``c``
(Hetland, "Ptolemaic Indexing")::

    |x c| >= | |x p| |c s| - |x s| |c p| | / |p s|

Centroids whose bound lies above the distance to another centroid are left out, the
others are checked exactly. Bounds are tight near the pivots, so once the centroids have moved
away too far, their present places become the pivots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import prepare, staged, table
from ledgerlens.llm.vectors import finite, matrix
from ledgerlens.session import checkpoint_root

SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
WIDTH = 64
#: Share of distances that may be computed before the pivots are renewed.
COMPUTED = 0.5
#: Share by which bounds are lowered, many times the rounding error of the distances behind them.
SLACK = 1e-9
#: Squared distances of whole numbers below this fit 64 bits, for up to 256 components.
EXACT = 2**27


def whole(rows: np.ndarray) -> np.ndarray:
    """Each component as ``floor(1024 * x)``: 64-bit integers, or Python's own where these are too small."""
    scaled = np.floor(SCALE * rows)
    if scaled.size and np.abs(scaled).max() >= EXACT:
        return np.frompyfunc(int, 1, 1)(scaled)
    return scaled.astype(np.int64)


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances in doubles from each row to each point."""
    return np.stack([np.sqrt(((rows - p) ** 2).sum(axis=1).astype(float)) for p in points], axis=1)


def best_pairs(reach: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid the nearest pivot, and the pivot that goes with it best.

    ``reach`` holds the distances from centroids to pivots, ``apart`` those between pivots.
    """
    first = reach.argmin(axis=1)
    gain = np.divide(reach - reach.min(axis=1)[:, None], apart[first], out=np.full(reach.shape, -np.inf), where=apart[first] > 0)
    return first, gain.argmax(axis=1)


def lower_bounds(near: np.ndarray, reach: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Ptolemy's bounds on the distance from each vector to each centroid; ``near`` holds its distances to the pivots."""
    p, s = best_pairs(reach, apart)
    centroid = np.arange(len(reach))
    one, other = near[:, p] * reach[centroid, s], near[:, s] * reach[centroid, p]
    over = np.abs(one - other) - SLACK * (one + other)
    return np.divide(over, apart[p, s], out=np.zeros(over.shape), where=apart[p, s] > 0) * (1 - SLACK)


@dataclass
class Centroids:
    """Centroids, the pivots in use, and the distances between them."""

    places: np.ndarray
    pivots: np.ndarray

    def assign(self, rows: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Number and squared distance of each row's nearest centroid, and how many distances were computed.

        Of equally near centroids the one with the smaller number counts.
        """
        places = self.places if rows.dtype != object else self.places.astype(object)
        bounds = lower_bounds(near, distances(self.places, self.pivots), distances(self.pivots, self.pivots))
        guess = bounds.argmin(axis=1)
        least = ((rows - places[guess]) ** 2).sum(axis=1)
        number, computed = guess.copy(), len(rows)
        for c, place in enumerate(places):
            open_rows = np.flatnonzero((bounds[:, c] <= np.sqrt(least.astype(float)) * (1 + SLACK)) & (guess != c))
            square = ((rows[open_rows] - place) ** 2).sum(axis=1)
            better = (square < least[open_rows]) | (square == least[open_rows]) & (c < number[open_rows])
            least[open_rows[better]], number[open_rows[better]] = square[better], c
            computed += len(open_rows)
        return number, least, computed


def _with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with their distances to the pivots in ``near``, kept in the shared checkpoint folder.

    Spark itself removes checkpoints that are no longer used, if told so by
    ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = distances(whole(matrix(batch["embedding"])), pivots) if batch.num_rows else np.zeros((0, len(pivots)))
            column = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel()), len(pivots)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], column], names=["vec_id", "embedding", "near"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    checkpoint_root(vectors.sparkSession)
    return vectors.select("vec_id", "embedding").mapInArrow(measure, f"vec_id long, embedding {kind}, near array<double>").checkpoint()


def _moved(vectors: DataFrame, now: Centroids) -> tuple[np.ndarray, float]:
    """The next places of the centroids, and the share of distances computed for them.

    Tasks add up their vectors by cluster; what is collected has the size of the centroids.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = now.places.shape
        sums, counts, computed = np.zeros((k, width), object), np.zeros(k, np.int64), 0
        for batch in batches:
            if batch.num_rows:
                rows = whole(matrix(batch["embedding"]))
                number, _, n = now.assign(rows, matrix(batch["near"]))
                sums += np.stack([rows[number == c].sum(axis=0) for c in range(k)]).astype(object)
                counts += np.bincount(number, minlength=k)
                computed += n
        values = [*sums.ravel().tolist(), *counts.tolist(), computed]
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(values)), "value": list(map(str, values))})

    found = (vectors.mapInArrow(add, "at long, value string")
             .groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).orderBy("at").collect())
    k, width = now.places.shape
    values = [int(r.value) for r in found]
    counts, places = values[k * width:-1], now.places.astype(object)
    for c, count in enumerate(counts):
        if count:
            places[c] = [total // count for total in values[c * width:(c + 1) * width]]
    narrow = all(abs(x) < EXACT for x in places.ravel().tolist())
    return places.astype(np.int64) if narrow else places, values[-1] / max(1, k * sum(counts))


def clustered(vectors: DataFrame, seed: str, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH) -> DataFrame:
    """(vec_id, cluster, distance, centroid): each vector's nearest centroid after ``rounds`` moves.

    ``distance`` is squared and, like ``centroid``, in whole numbers of ``floor(1024 * x)``.
    Vectors of another width than ``width`` and those that are null or hold null or non-finite components
    are left out. Repeated rows count each time, and rows without an id take part but
    start no cluster. The first centroids are the ``clusters`` vectors (all, if fewer) with the smallest
    SHA-256 of ``seed`` and their id. A centroid without vectors stays where it is.
    A distance too large for a long is null. Empty tables give an empty result.
    """
    prepare(vectors.sparkSession)
    kept = vectors.where((F.size("embedding") == width) & F.forall("embedding", finite)).select("vec_id", "embedding")
    order = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id IS NOT NULL").orderBy(order, "embedding").limit(clusters).toArrow()
    schema = "vec_id long, cluster int, distance long, centroid array<string>"
    if not len(first):
        return vectors.sparkSession.createDataFrame([], schema)
    places = whole(matrix(first["embedding"]))
    now = Centroids(places, places)
    measured = _with_distances(kept, now.pivots)
    for _ in range(rounds):
        places, computed = _moved(measured, now)
        if computed > COMPUTED:
            now = Centroids(places, places)
            measured = _with_distances(measured, now.pivots)
        else:
            now = Centroids(places, now.pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([[str(x) for x in place] for place in now.places.tolist()])
        for batch in batches:
            if batch.num_rows:
                number, square, _ = now.assign(whole(matrix(batch["embedding"])), matrix(batch["near"]))
                square = [x if x < 2**63 else None for x in square.tolist()] if square.dtype == object else square
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(number, pa.int32()), pa.array(square, pa.int64()), names.take(pa.array(number))],
                                                 names=["vec_id", "cluster", "distance", "centroid"])

    return measured.mapInArrow(assign, schema)


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the squared distances summed over its cluster and over all."""
    found = staged(clustered(table(spark, data_dir, "embeddings"), "3:").select(
        "vec_id", "cluster", "distance", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")), "clusters")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum"))
    # A row for each cluster, so the window over all of them is small.
    inertia = sums.select("cluster", F.expr("try_cast(sum AS long)").alias("cluster_inertia"), F.expr("try_cast(sum(sum) OVER () AS long)").alias("inertia"))
    return found.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
