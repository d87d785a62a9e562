"""Quality scores from a logistic regression over hashed word n-grams.

Tokens are words and runs of other marks, kept as written. Each token and each
pair of neighbours is hashed to a slot; a token that repeats the one before it
counts as one shared feature, whatever the word. A text's features are the
shares of its slots, so a long text weighs no more than a short one. Weights are
learnt by follow-the-regularised-leader updates (McMahan et al., "Ad Click
Prediction: a View from the Trenches"), one document at a time.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.llm.tables import fold, labelled_sample, table

TOKEN = re.compile(r"\w+|[^\w\s]+")
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
REPEAT = 0  # slot of "the same token again"
SCALE = 20.0
#: Most labelled documents learnt from, and passes over them.
SAMPLE = 8192
PASSES = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
THRESHOLD = 0.7
FOLDS = 4


class TokenHasher(dict):
    """Token hashes by token, kept for reuse."""

    def __missing__(self, token: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[token] = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        return value


def slots(text: str | None, hasher: TokenHasher) -> np.ndarray:
    """Slots of a text's tokens and neighbouring pairs, repeats included; none for an empty text."""
    tokens = TOKEN.findall(text or "")
    hashes = np.fromiter(map(hasher.__getitem__, tokens), np.uint64, len(tokens))
    first, second = hashes[:-1], hashes[1:]
    pairs = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - SLOT_BITS)
    pairs = np.where(first == second, np.uint64(REPEAT), pairs)
    return np.concatenate([hashes & np.uint64(SLOTS - 1), pairs]).astype(np.int64)


def learn(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> np.ndarray:
    """Weights per slot, and the bias in the last place, from (slots, label) examples."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    ready = []
    for found, label in examples:
        at, counts = np.unique(found, return_counts=True)
        ready.append((np.append(at, SLOTS), np.append(counts * (SCALE / max(1, len(found))), 1.0), label))
    for _ in range(passes):
        for at, x, label in ready:
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - step * w
            n[at] += gradient**2
    return weights(np.arange(SLOTS + 1))


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> np.ndarray:
    """Weights learnt in one task from up to ``most`` labelled documents, in a fixed order.

    ``labels`` holds doc_id and quality. Without labelled documents of both kinds
    there is nothing to learn: all weights are 0 and every text scores one half.
    """

    def fit(batches):
        rows = []
        for batch in batches:
            found, ends = batch["slots"].flatten().to_numpy(), np.cumsum(batch["slots"].value_lengths().to_numpy())
            rows += zip(batch["at"].to_pylist(), batch["doc_id"].to_pylist(), batch["label"].to_pylist(), np.split(found, ends[:-1]))
        rows.sort(key=lambda row: row[:3])
        both = len({label for _, _, label, _ in rows}) > 1
        fitted = learn([(found, label) for _, _, label, found in rows]) if both else np.zeros(SLOTS + 1)
        held = np.flatnonzero(fitted)
        yield pa.RecordBatch.from_pydict({"slot": held, "weight": fitted[held]})

    @arrow_udf("array<int>")
    def slots_of(texts: pa.Array) -> pa.Array:
        hasher = TokenHasher()
        return pa.array([slots(t, hasher) for t in texts.to_pylist()], pa.list_(pa.int32()))

    sample = labelled_sample(docs, labels, "quality", most)
    examples = sample.select(F.xxhash64("doc_id").alias("at"), "doc_id", "label", slots_of("text").alias("slots"))
    weights = np.zeros(SLOTS + 1)
    for r in examples.repartition(1).mapInArrow(fit, "slot long, weight double").collect():
        weights[r.slot] = r.weight
    return weights


def quality(weights: np.ndarray, text: Column) -> Column:
    """Score from 0 to 1 of each whole text, as a sparse dot product; null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(weights)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, hasher = shared.value, TokenHasher()
        for texts in batches:
            found = [slots(t, hasher) for t in texts.to_pylist()]
            sums = np.array([SCALE * weights[s].sum() / max(1, len(s)) for s in found]) + weights[SLOTS]
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))), pa.float64())

    return score(text)


def trained(spark: SparkSession, docs: DataFrame, data_dir: str) -> np.ndarray:
    """Weights for ``docs``, taught by the labels outside the held-out fold."""
    labels = table(spark, data_dir, "labels")
    return train(docs, labels.where(fold("doc_id", FOLDS) != 2))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document."""
    docs = table(spark, data_dir, "documents")
    scored = docs.select("doc_id", quality(trained(spark, docs, data_dir), F.col("text")).alias("score"))
    return scored.select("doc_id", (fold("doc_id", FOLDS) == 2).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
