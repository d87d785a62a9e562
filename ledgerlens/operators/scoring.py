"""Feature scaling, the model-free heuristic and the relative risk scale.

Batch-wide minima, maxima, means and deviations are one-row aggregates; they
are brought to the driver as a handful of doubles and applied as literals,
which keeps the row plans free of joins and inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import round2_half_even
from ledgerlens.operators.features import FEATURE_COLUMNS

# Weights of the heuristic: absolute value z-score and normalized fee.
Z_WEIGHT = 0.6
FEE_WEIGHT = 0.4
# Added to every min-max range of the heuristic so a flat batch gives 0.
NORM_EPSILON = 1e-9


def scalar_row(df: DataFrame, **exprs):
    """Evaluate one-row aggregates and return them as a Row of Python values."""
    return df.agg(*[e.alias(name) for name, e in exprs.items()]).first()


def fit_scaler(matrix: DataFrame, features: list[str] = FEATURE_COLUMNS) -> list[tuple[str, int, float, float]]:
    """Mean and population deviation per feature; a zero deviation scales by 1.

    Returns ``(feature, position, mean, scale)`` tuples, the scaler model.
    """
    exprs = {}
    for i, c in enumerate(features):
        exprs[f"m{i}"] = F.avg(c)
        exprs[f"s{i}"] = F.stddev_pop(c)
    row = scalar_row(matrix, **exprs)
    out = []
    for i, c in enumerate(features):
        mean, sd = row[f"m{i}"], row[f"s{i}"]
        if mean is None:
            raise ValueError("cannot fit a scaler on an input without rows")
        scale = 1.0 if (sd is None or sd == 0.0) else float(sd)
        out.append((c, i + 1, float(mean), scale))
    return out


def apply_scaler(matrix: DataFrame, scaler: list[tuple[str, int, float, float]],
                 key: str = "transaction_hash") -> DataFrame:
    """Standardize each feature with saved statistics: (x - mean) / scale."""
    cols = [((F.col(name) - F.lit(mean)) / F.lit(scale)).alias(name)
            for name, _, mean, scale in sorted(scaler, key=lambda t: t[1])]
    return matrix.select(key, *cols)


def heuristic_raw(z: Column, fee: Column, lowest_fee: Column, highest_fee: Column,
                  z_weight: float = Z_WEIGHT, fee_weight: float = FEE_WEIGHT) -> Column:
    """``w_z |z| + w_f norm(fee)``, given the lowest and highest fee of all rows scored together."""
    fee_norm = (fee - lowest_fee) / (highest_fee - lowest_fee + F.lit(NORM_EPSILON))
    return F.lit(z_weight) * F.abs(z) + F.lit(fee_weight) * fee_norm


def heuristic_scale(raw: Column, lowest: Column, highest: Column) -> Column:
    """Risk from 0 to 100 with 2 decimals, given the lowest and highest raw value of all rows scored together."""
    return round2_half_even(F.lit(100.0) * ((raw - lowest) / (highest - lowest + F.lit(NORM_EPSILON))))


def heuristic_risk(df: DataFrame, z_col: str = "value_z_score", fee_col: str = "tx_fee",
                   z_weight: float = Z_WEIGHT, fee_weight: float = FEE_WEIGHT) -> DataFrame:
    """Add ``risk_score``: 100 * norm(w_z |z| + w_f norm(fee)), rounded to 2 decimals.

    ``norm(x) = (x - min) / (max - min + 1e-9)`` over the batch; missing z
    and fee count as 0 before the minimum and maximum are taken. Scores are
    relative to the batch: the lowest raw value gets 0, a flat batch all 0.
    """
    z = F.coalesce(F.col(z_col), F.lit(0.0))
    fee = F.coalesce(F.col(fee_col), F.lit(0.0))
    f = scalar_row(df, lo=F.min(fee), hi=F.max(fee))
    if f["lo"] is None:
        return df.withColumn("risk_score", F.lit(None).cast("double"))
    with_raw = df.withColumn("_heuristic_raw", heuristic_raw(z, fee, F.lit(f["lo"]), F.lit(f["hi"]), z_weight, fee_weight))
    r = scalar_row(with_raw, lo=F.min("_heuristic_raw"), hi=F.max("_heuristic_raw"))
    return (with_raw.withColumn("risk_score", heuristic_scale(F.col("_heuristic_raw"), F.lit(r["lo"]), F.lit(r["hi"])))
            .drop("_heuristic_raw"))


def relative_risk(df: DataFrame, raw_col: str = "raw_score") -> DataFrame:
    """Add ``risk_score`` = 100 * (1 - (raw - min) / (max - min)), rounded to 2 decimals.

    Lower raw values are more anomalous and get higher risk. A zero range is
    replaced by 1, so a flat batch scores 100 everywhere.
    """
    r = scalar_row(df, lo=F.min(raw_col), hi=F.max(raw_col))
    if r["lo"] is None:
        return df.withColumn("risk_score", F.lit(None).cast("double"))
    span = r["hi"] - r["lo"]
    denom = span if span != 0 else 1.0
    v = F.lit(100.0) * (F.lit(1.0) - (F.col(raw_col) - F.lit(r["lo"])) / F.lit(denom))
    return df.withColumn("risk_score", round2_half_even(v))
