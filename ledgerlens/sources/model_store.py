"""Saving and loading a fitted risk model: scaler and forest together.

A model folder holds three small Parquet tables: ``scaler`` (feature,
position, mean, scale), ``forest`` (one row per tree node) and ``meta`` (one
row of forest settings). Loading validates all three, so a broken or partial
model is rejected up front rather than failing later inside a lazy plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from ledgerlens.operators.features import FEATURE_COLUMNS
from ledgerlens.operators.forest import Forest
from ledgerlens.sources.transactions import path_exists


class ModelError(RuntimeError):
    """A model location that holds no complete, valid model."""


@dataclass
class RiskModel:
    scaler: list[tuple[str, int, float, float]]
    forest: Forest


SCALER_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
])
META_SCHEMA = T.StructType([
    T.StructField("trees", T.IntegerType()),
    T.StructField("sample_size", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("offset", T.DoubleType()),
    T.StructField("seed", T.LongType()),
    T.StructField("contamination", T.DoubleType()),
])


def save_model(spark: SparkSession, model: RiskModel, path: str) -> str:
    """Write the model to a new folder ``path``; an existing folder is an error."""
    if path_exists(spark, path):
        raise FileExistsError(f"model path already exists: {path}")
    f = model.forest
    spark.createDataFrame(model.scaler, SCALER_SCHEMA).coalesce(1).write.parquet(f"{path}/scaler")
    from ledgerlens.operators.forest import NODE_SCHEMA
    spark.createDataFrame(f.nodes, NODE_SCHEMA).coalesce(1).write.parquet(f"{path}/forest")
    meta = [(f.trees, f.sample_size, f.max_depth, float(f.offset), int(f.seed), float(f.contamination))]
    spark.createDataFrame(meta, META_SCHEMA).coalesce(1).write.parquet(f"{path}/meta")
    return path


def load_model(spark: SparkSession, path: str | None) -> RiskModel:
    """Read and validate a saved model; raise ``ModelError`` if anything is off."""
    if not path:
        raise ModelError("no model location given")
    for part in ("scaler", "forest", "meta"):
        if not path_exists(spark, f"{path}/{part}"):
            raise ModelError(f"model at {path} lacks its {part}")
    try:
        scaler_rows = spark.read.schema(SCALER_SCHEMA).parquet(f"{path}/scaler").collect()
        meta = spark.read.schema(META_SCHEMA).parquet(f"{path}/meta").collect()
        from ledgerlens.operators.forest import NODE_SCHEMA
        nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/forest").toPandas()
    except Exception as exc:
        raise ModelError(f"model at {path} failed to load: {exc}") from exc
    scaler = sorted(((r.feature, r.position, r.mean, r.scale) for r in scaler_rows), key=lambda t: t[1])
    if [s[0] for s in scaler] != FEATURE_COLUMNS or any(s[2] is None or not s[3] for s in scaler):
        raise ModelError(f"model at {path} has an invalid scaler")
    if len(meta) != 1 or nodes.empty:
        raise ModelError(f"model at {path} has an invalid forest")
    m = meta[0]
    if nodes["tree_id"].nunique() != m.trees or nodes["node_id"].max() >= 2 ** (m.max_depth + 1) - 1:
        raise ModelError(f"model at {path} has an inconsistent forest")
    forest = Forest.from_nodes(nodes, m.sample_size, m.max_depth, m.offset, m.seed, m.contamination, m.trees)
    return RiskModel(scaler, forest)
