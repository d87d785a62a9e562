"""A distributed isolation forest (Liu, Ting and Zhou, ICDM 2008).

Training draws one pool of rows by a seeded hash of the transaction hash (a
distributed top-k, bounded by trees x sample size), hands each tree its
sample in a grouped ``applyInPandas`` and stores the grown trees as a small
node table. Scoring broadcasts the trees and walks them level by level over
Arrow batches in a pandas UDF. Only model-sized data reaches the driver.

The forest follows the published algorithm with the usual conventions: each
tree sees ``min(256, n)`` rows drawn without replacement, a node splits on a
uniformly chosen non-constant feature at a uniform threshold within its
range (left when ``x <= threshold``), and growth stops at depth
``ceil(log2(sample))``, at one row, or when all rows are equal. A leaf's path
length is its depth plus ``c(rows)``; the anomaly score is
``2 ** (-mean path / c(sample))`` and the decision value is ``-score - offset``,
``offset`` being the contamination quantile of ``-score`` on the training rows.
"""

from __future__ import annotations

import math
import random
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.features import FEATURE_COLUMNS
from ledgerlens.operators.selection import quantiles

EULER_GAMMA = 0.5772156649
DEFAULT_TREES = 200
DEFAULT_SAMPLE = 256
DEFAULT_CONTAMINATION = 0.01
DEFAULT_SEED = 42

# Tree growing and walking run in Python workers, which need not have this
# package installed: its functions travel with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def average_path_length(n):
    """c(n): mean path length of an unsuccessful search in a binary search tree."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    out[n == 2] = 1.0
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


@dataclass
class Forest:
    """Grown trees as dense heap-numbered arrays, one row per tree."""

    feature: np.ndarray      # (trees, nodes) int: split feature, -1 at leaves and unused slots
    threshold: np.ndarray    # (trees, nodes) float: split threshold
    path: np.ndarray         # (trees, nodes) float: depth + c(rows) at leaves
    sample_size: int
    max_depth: int
    offset: float
    seed: int
    contamination: float
    nodes: pd.DataFrame | None = None
    features: tuple[str, ...] = tuple(FEATURE_COLUMNS)

    @property
    def trees(self) -> int:
        return int(self.feature.shape[0])

    @staticmethod
    def from_nodes(nodes: pd.DataFrame, sample_size: int, max_depth: int, offset: float,
                   seed: int, contamination: float, trees: int) -> "Forest":
        width = 2 ** (max_depth + 1) - 1
        feature = np.full((trees, width), -1, dtype=np.int32)
        threshold = np.zeros((trees, width))
        path = np.zeros((trees, width))
        t = nodes["tree_id"].to_numpy(int)
        n = nodes["node_id"].to_numpy(int)
        feature[t, n] = nodes["feature"].to_numpy(int)
        threshold[t, n] = nodes["threshold"].to_numpy(float)
        path[t, n] = nodes["path_length"].to_numpy(float)
        kept = nodes[["tree_id", "node_id", "feature", "threshold", "path_length"]]
        kept = kept.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
        return Forest(feature, threshold, path, sample_size, max_depth, offset, seed, contamination,
                      nodes=kept)


NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("path_length", T.DoubleType()),
])


def _grower(seed: int, max_depth: int, features: list[str]):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos", kind="mergesort")
        tree = int(pdf["tree_id"].iloc[0])
        x = pdf[features].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        out = []
        stack = [(0, 0, np.arange(len(x)))]
        while stack:
            node, depth, idx = stack.pop()
            sub = x[idx]
            if depth < max_depth and len(idx) > 1:
                lo, hi = sub.min(axis=0), sub.max(axis=0)
                usable = np.flatnonzero(hi > lo)
                if len(usable):
                    f = int(usable[rng.integers(len(usable))])
                    thr = float(rng.uniform(lo[f], hi[f]))
                    if thr >= hi[f]:
                        thr = float(lo[f])
                    left = sub[:, f] <= thr
                    out.append((tree, node, f, thr, 0.0))
                    stack.append((2 * node + 2, depth + 1, idx[~left]))
                    stack.append((2 * node + 1, depth + 1, idx[left]))
                    continue
            out.append((tree, node, -1, 0.0, float(depth + average_path_length([len(idx)])[0])))
        return pd.DataFrame(out, columns=["tree_id", "node_id", "feature", "threshold", "path_length"])
    return grow


def sample_pool(scaled: DataFrame, trees: int, sample_size: int, seed: int,
                key: str = "transaction_hash") -> tuple[DataFrame, int]:
    """The rows of all tree samples and each row's tree.

    A pool of ``M = min(n, trees * psi)`` rows is the M smallest seeded hashes
    of the key. Partitions pass on only rows whose hash is low enough to be
    among them. Each tree steps through the pool from a place and with a stride
    of its own, drawn from the seed and without a common factor with M, so no
    tree repeats a row and small tables still give the trees different samples.
    """
    n = scaled.count()
    if n < 2:
        raise ValueError("an isolation forest needs at least two training rows")
    psi = min(sample_size, n)
    pool_size = min(n, trees * psi)
    h = F.xxhash64(F.lit(seed), F.col(key))
    low = int(-2**63 + min(1.0, (1.2 * pool_size + 1000) / n) * (2**64 - 1))
    pool = (scaled.withColumn("_h", h).where(F.col("_h") <= F.lit(min(low, 2**63 - 1))).orderBy("_h", key).limit(pool_size)
            .withColumn("pos", (F.row_number().over(Window.orderBy("_h", key)) - 1).cast("int"))
            .drop("_h"))
    draw = random.Random(seed)
    strides = [s for s in range(1, pool_size + 1) if math.gcd(s, pool_size) == 1]
    walks = [(t, draw.randrange(pool_size), draw.choice(strides)) for t in range(trees)]
    slots = (scaled.sparkSession.createDataFrame(walks, "tree_id int, start long, stride long")
             .withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(psi - 1))))
             .select("tree_id", ((F.col("start") + F.col("j") * F.col("stride")) % pool_size).cast("int").alias("pos")))
    return slots.join(F.broadcast(pool), on="pos"), psi


def grow_forest(scaled: DataFrame, trees: int = DEFAULT_TREES, sample_size: int = DEFAULT_SAMPLE,
                seed: int = DEFAULT_SEED, features: list[str] = FEATURE_COLUMNS) -> tuple[pd.DataFrame, int, int]:
    """Grow the trees; returns the node table, the sample size and the depth limit."""
    samples, psi = sample_pool(scaled, trees, sample_size, seed)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 1
    tasks = max(1, min(trees, 2 * scaled.sparkSession.sparkContext.defaultParallelism))
    nodes = (samples.select("tree_id", "pos", *features)
             .repartition(tasks, "tree_id")
             .groupBy("tree_id").applyInPandas(_grower(seed, max_depth, list(features)), NODE_SCHEMA))
    return nodes.toPandas(), psi, max_depth


def _scorer(bc, features: list[str]):
    @F.pandas_udf(T.DoubleType())
    def anomaly_score(*cols: pd.Series) -> pd.Series:
        feature, threshold, path, c_psi, max_depth = bc.value
        x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        n, trees = len(x), feature.shape[0]
        tree_idx = np.arange(trees)[None, :]
        rows = np.arange(n)[:, None]
        node = np.zeros((n, trees), dtype=np.int64)
        for _ in range(max_depth):
            f = feature[tree_idx, node]
            split = f >= 0
            value = x[rows, np.maximum(f, 0)]
            right = value > threshold[tree_idx, node]
            node = np.where(split, 2 * node + 1 + right, node)
        mean_path = path[tree_idx, node].mean(axis=1)
        return pd.Series(np.power(2.0, -mean_path / c_psi))
    return anomaly_score


def anomaly_scores(scaled: DataFrame, forest: Forest, out: str = "_anomaly") -> DataFrame:
    """Add the anomaly score ``2 ** (-mean path / c(sample))`` of every row."""
    spark = scaled.sparkSession
    c_psi = float(average_path_length([forest.sample_size])[0]) or 1.0
    bc = spark.sparkContext.broadcast(
        (forest.feature, forest.threshold, forest.path, c_psi, forest.max_depth))
    udf = _scorer(bc, list(forest.features))
    return scaled.withColumn(out, udf(*[F.col(c) for c in forest.features]))


def decision_values(scaled: DataFrame, forest: Forest) -> DataFrame:
    """Add ``raw_score = -anomaly - offset``; lower is more anomalous."""
    return (anomaly_scores(scaled, forest)
            .withColumn("raw_score", -F.col("_anomaly") - F.lit(forest.offset))
            .drop("_anomaly"))


def fit_forest_scored(scaled: DataFrame, trees: int = DEFAULT_TREES,
                      sample_size: int = DEFAULT_SAMPLE,
                      contamination: float = DEFAULT_CONTAMINATION, seed: int = DEFAULT_SEED,
                      features: list[str] = FEATURE_COLUMNS) -> tuple[Forest, DataFrame]:
    """Grow the forest, set its offset, and return it with the training rows' decision values.

    The offset is the ``contamination`` quantile of ``-anomaly`` over the
    training rows, so about that share of them falls below 0. The anomaly
    scores are computed once and stored, then reused for the decision values.
    """
    from ledgerlens.session import materialize

    nodes, psi, max_depth = grow_forest(scaled, trees, sample_size, seed, features)
    forest = Forest.from_nodes(nodes, psi, max_depth, 0.0, seed, contamination, trees)
    scored = materialize(anomaly_scores(scaled, forest))
    found = quantiles(scored.select((-F.col("_anomaly")).alias("_value")), "_value", [contamination])
    forest.offset = found[None][1][0]
    raw = scored.withColumn("raw_score", -F.col("_anomaly") - F.lit(forest.offset)).drop("_anomaly")
    return forest, raw


def fit_forest(scaled: DataFrame, **kwargs) -> Forest:
    """Grow the forest and set its offset; see ``fit_forest_scored``."""
    return fit_forest_scored(scaled, **kwargs)[0]
