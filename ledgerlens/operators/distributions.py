"""The tables behind the risk charts: histogram, densities, box plots, scatter, series.

Each chart's table is an aggregate with a small, bounded result. Kernel
densities first reduce scores to per-value counts (risk has at most 10,001
distinct values), then expand each value over the fixed grid with a
generator and sum per grid point, so the work is linear in the data and the
grid never joins the rows.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.scoring import scalar_row
from ledgerlens.operators.selection import quantiles

FEATURE_AND_RISK = [
    "value_eth", "tx_fee", "hour", "from_address_hashed_tx_count",
    "to_address_hashed_tx_count", "value_z_score", "gas", "gas_price",
    "time_since_last_sender_tx", "risk_score",
]
SQRT_2PI = math.sqrt(2.0 * math.pi)

# Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def histogram(df: DataFrame, col: str = "risk_score", bins: int = 30,
              lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins; empty bins included with n = 0.

    Without a fixed range it runs from the observed minimum to maximum,
    widened by 0.5 on each side when they are equal. Bins are left-closed and
    the last also holds the upper end.
    """
    spark = df.sparkSession
    used = df.where(F.col(col).isNotNull())
    if lo is None or hi is None:
        r = scalar_row(used, lo=F.min(col), hi=F.max(col))
        if r["lo"] is None:
            return _empty(spark, "bin int, lo double, hi double, n bigint")
        lo, hi = float(r["lo"]), float(r["hi"])
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = used.where((F.col(col) >= lo) & (F.col(col) <= hi)).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), on="bin", how="left")
            .select("bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def _bandwidth_stats(values: DataFrame, col: str, keys: list[str]) -> DataFrame:
    n = F.count(F.lit(1))
    return (values.groupBy(*keys)
            .agg(n.alias("_n"), F.stddev_samp(col).alias("_s"), F.min(col).alias("_min"),
                 F.max(col).alias("_max"))
            .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
            .where((F.col("_n") >= 2) & F.col("_h").isNotNull() & (F.col("_h") > 0)))


def _density(values: DataFrame, col: str, keys: list[str], points: int, reach: float) -> DataFrame:
    stats = _bandwidth_stats(values, col, keys)
    counts = values.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_c"))
    start = F.col("_min") - F.lit(reach) * F.col("_h")
    stop = F.col("_max") + F.lit(reach) * F.col("_h")
    joined = counts.join(F.broadcast(stats), on=keys)
    expanded = joined.select(
        *keys, col, "_c", "_n", "_h", start.alias("_start"), stop.alias("_stop"),
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    x = F.col("_start") + (F.col("point") - 1) * ((F.col("_stop") - F.col("_start")) / F.lit(points - 1))
    u = (x - F.col(col)) / F.col("_h")
    kernel = F.col("_c") * F.exp(-(u * u) / 2.0) / (F.col("_n") * F.col("_h") * F.lit(SQRT_2PI))
    return (expanded.groupBy(*keys, "point")
            .agg(F.first(x).alias("x"), F.sum(kernel).alias("density"))
            .select(*keys, F.col("point").cast("int").alias("point"), "x", "density"))


def kernel_density(df: DataFrame, col: str = "risk_score", points: int = 200) -> DataFrame:
    """Gaussian KDE on ``points`` grid points from min - 3h to max + 3h.

    Bandwidth ``h = s * n ** (-1/5)`` with ``s`` the sample deviation. No rows
    when there are fewer than two values or ``h`` is 0.
    """
    keyed = df.where(F.col(col).isNotNull()).select(F.lit(0).alias("_k"), col)
    return _density(keyed, col, ["_k"], points, 3.0).drop("_k")


def kernel_density_by(df: DataFrame, key: str = "hour", col: str = "risk_score",
                      points: int = 100) -> DataFrame:
    """Gaussian KDE per key value on a grid from min - 2h to max + 2h (the violin)."""
    used = df.where(F.col(col).isNotNull() & F.col(key).isNotNull()).select(key, col)
    return _density(used, col, [key], points, 2.0)


def box_stats(df: DataFrame, key: str = "hour", col: str = "risk_score") -> DataFrame:
    """Per key: n, quartiles (linear interpolation), whiskers and outlier count.

    Whiskers are the furthest values within 1.5 IQR of the quartiles. The
    per-key quartile table is bounded by the number of keys (24 hours) and
    joins back by broadcast.
    """
    used = df.where(F.col(col).isNotNull() & F.col(key).isNotNull()).select(F.col(key).cast("int").alias(key), col)
    found = quantiles(used, col, [0.25, 0.5, 0.75], by=key)
    qs = df.sparkSession.createDataFrame([(part, n, *q) for part, (n, q) in found.items()],
                                         f"{key} int, n bigint, q1 double, median double, q3 double")
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - 1.5 * iqr
    hi_fence = F.col("q3") + 1.5 * iqr
    whiskers = (used.join(F.broadcast(qs), on=key)
                .groupBy(key)
                .agg(F.min(F.when(F.col(col) >= lo_fence, F.col(col))).alias("lo"),
                     F.max(F.when(F.col(col) <= hi_fence, F.col(col))).alias("hi")))
    outliers = (used.join(F.broadcast(whiskers), on=key)
                .groupBy(key)
                .agg(F.sum(F.when((F.col(col) < F.col("lo")) | (F.col(col) > F.col("hi")), 1)
                           .otherwise(0)).cast("bigint").alias("outliers")))
    return (qs.join(whiskers, on=key).join(outliers, on=key)
            .select(key, "n", "q1", "median", "q3", "lo", "hi", "outliers"))


def value_vs_risk(df: DataFrame) -> DataFrame:
    """Value and risk pairs of rows where both are known (the scatter)."""
    return (df.where(F.col("risk_score").isNotNull() & F.col("value_eth").isNotNull())
            .select("transaction_hash", "value_eth", "risk_score"))


def sampled(df: DataFrame, fraction: float = 0.01, seed: int = 42,
            key: str = "transaction_hash") -> DataFrame:
    """Keep each row with chance ``fraction`` by a seeded hash of its key.

    The draw for a row depends only on its key and the seed, so the sample is
    the same whatever the partitioning or order.
    """
    u = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), F.col(key)), 11) / F.lit(float(2 ** 53))
    return df.where(u < F.lit(float(fraction)))


def risk_over_time(df: DataFrame, bucket: str = "1 hour", ts: str = "block_timestamp",
                   col: str = "risk_score") -> DataFrame:
    """Per time bucket holding rows: start, count, mean and maximum risk."""
    used = df.where(F.col(col).isNotNull() & F.col(ts).isNotNull())
    return (used.groupBy(F.window(ts, bucket).start.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("avg_risk"),
                 F.max(col).alias("max_risk")))


def approx_quantiles(df: DataFrame, col: str = "risk_score",
                     qs: tuple[float, ...] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles with rank error at most n / accuracy; values occur in the data."""
    used = df.where(F.col(col).isNotNull())
    arr = used.agg(F.percentile_approx(col, F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return (arr.where(F.col("_v").isNotNull())
            .select(F.explode(pairs).alias("_p")).select("_p.q", "_p.value"))


class CoMoments:
    """Counts, means and co-moments of every ordered pair of columns, over rows where both are known.

    ``mean[a, b]`` and ``square[a, b]`` are the mean and the sum of squared deviations
    of ``a`` over the rows that also know ``b``; ``cross`` holds the sums of products.
    """

    def __init__(self, values: np.ndarray, known: np.ndarray):
        n = np.maximum(known.sum(axis=0), 1)
        means = np.where(known, values, 0).sum(axis=0) / n
        # Measured from the value nearest the mean, a constant column deviates by exactly nothing.
        nearest = np.where(known, np.abs(values - means), np.inf).argmin(axis=0)
        base = np.where(known.any(axis=0), values[nearest, np.arange(values.shape[1])], 0)
        off, known = np.where(known, values - base, 0), known.astype(float)
        self.n = known.T @ known
        sums, n = off.T @ known, np.maximum(self.n, 1)
        self.mean = base[:, None] + sums / n
        self.square = (off**2).T @ known - sums**2 / n
        self.cross = off.T @ off - sums * sums.T / n

    def add(self, other: CoMoments) -> None:
        """Takes in the rows of another part."""
        n = np.maximum(self.n + other.n, 1)
        apart, weight = np.where((self.n > 0) & (other.n > 0), other.mean - self.mean, 0), self.n * other.n / n
        self.mean = np.where(self.n > 0, self.mean + apart * other.n / n, other.mean)
        self.square += other.square + apart**2 * weight
        self.cross += other.cross + apart * apart.T * weight
        self.n += other.n


def correlation_matrix(df: DataFrame, cols: list[str] = FEATURE_AND_RISK) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are known.

    Each task reduces its rows to one small matrix of co-moments, and the matrices
    are merged per pair. A pair with fewer than two rows or a constant side gives
    NULL, never an error; the diagonal is exactly 1 where defined, and values are clamped to -1..1.
    """

    def reduce(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                known = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
                part = CoMoments(np.column_stack([c.fill_null(0).to_numpy(zero_copy_only=False) for c in batch.columns]), known)
                if total:
                    total.add(part)
                else:
                    total = part
        if total:
            a, b = np.triu_indices(len(cols))
            yield pa.RecordBatch.from_pydict({
                "a": a, "b": b, "n": total.n[a, b], "mean_a": total.mean[a, b], "mean_b": total.mean[b, a],
                "xx": total.square[a, b], "yy": total.square[b, a], "xy": total.cross[a, b]})

    parts = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInArrow(
        reduce, "a long, b long, n double, mean_a double, mean_b double, xx double, yy double, xy double").where("n > 0")
    # Means are merged as distances from that of the largest part, which are exactly 0 for constant columns.
    largest = lambda mean: F.max_by(mean, "n").over(Window.partitionBy("a", "b"))
    parts = parts.withColumns({"off_a": F.col("mean_a") - largest("mean_a"), "off_b": F.col("mean_b") - largest("mean_b")})

    def merged(inner: str, one: str, other: str):
        between = F.sum(F.col("n") * F.col(one) * F.col(other)) - F.sum(F.col("n") * F.col(one)) * F.sum(F.col("n") * F.col(other)) / F.sum("n")
        return (F.sum(inner) + between).alias(inner)

    moments = parts.groupBy("a", "b").agg(F.sum("n").alias("n"), merged("xx", "off_a", "off_a"), merged("yy", "off_b", "off_b"), merged("xy", "off_a", "off_b"))
    ok = (F.col("n") >= 2) & (F.col("xx") > 0) & (F.col("yy") > 0)
    corr = F.when(ok, F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("xy") / F.sqrt("xx") / F.sqrt("yy")))))
    # Every ordered pair has a row, also if no row of the data knows both.
    grid = df.sparkSession.createDataFrame([(min(i, j), max(i, j), a, b) for i, a in enumerate(cols) for j, b in enumerate(cols)],
                                           "a long, b long, col_a string, col_b string")
    return grid.join(moments.select("a", "b", corr.alias("corr")), ["a", "b"], "left").select("col_a", "col_b", "corr")
