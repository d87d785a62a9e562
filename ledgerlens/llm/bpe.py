"""Byte-pair encoding and decoding of whole text columns."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.llm.merge_automaton import WordTokenizer, compile_merges, shared_rows
from ledgerlens.llm.tables import table

VOCABULARY = "word_bpe_49k.json"


@lru_cache(maxsize=2)
def _compiled(path: str) -> tuple[str, tuple]:
    """The vocabulary file's text and its automaton, compiled once per process."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    model = json.loads(text)["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return text, shared_rows(compile_merges(model["vocab"], merges, model["end_of_word_suffix"]))


@lru_cache(maxsize=1)
def _tokenizer(shared: Broadcast) -> WordTokenizer:
    """One tokenizer per worker process, so that tasks share what it has encoded."""
    text, rows = shared.value
    return WordTokenizer(json.loads(text), rows)


def _share(path: str | None) -> Broadcast:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return SparkSession.active().sparkContext.broadcast(_compiled(path))


def encode(text: Column, path: str | None = None) -> Column:
    """A struct of ``ids`` and ``decoded`` for each whole text.

    ``ids`` holds the token ids as 32-bit little-endian numbers; ``decoded`` is the
    text that they decode to. Null and blank texts have no tokens. ``path`` names
    the vocabulary file on the driver, by default the one in TOKENIZER_DIR.
    """
    shared = _share(path)

    @arrow_udf("ids binary, decoded string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(shared)
        for texts in batches:
            ids, decoded = [], []
            for text in texts.to_pylist():
                found = [p for p in tokenizer.pieces(text) if p[0]]
                ids.append(b"".join([p[0] for p in found]))
                decoded.append(" ".join([p[1] for p in found]))
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], names=["ids", "decoded"])

    return run(text)


def count_tokens(text: Column, path: str | None = None) -> Column:
    """Number of tokens of each whole text; 0 for null and blank ones."""
    shared = _share(path)

    @arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(shared)
        for texts in batches:
            yield pa.array([tokenizer.count(t) for t in texts.to_pylist()], pa.int64())

    return run(text)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text, for every document."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", encode(F.col("text")).alias("e")).select(
        "doc_id", (F.octet_length("e.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("e.ids", 256).alias("ids_sha256"), F.sha2("e.decoded", 256).alias("decoded_sha256"))
