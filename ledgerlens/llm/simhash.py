"""Near-duplicate documents by SimHash fingerprints, linked through Pigeonring filtering.

Two 64-bit fingerprints are linked if they differ in at most ``max_distance``
bits. The bits are cut into ``max_distance + 1`` segments in a ring. The
pigeonring principle (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded
Similarity Search") says that some segment then starts a chain in which every
prefix of ``n`` segments differs in at most its share of the budget,
``n * max_distance / segments`` bits. So the chain's first segment is equal and the
second differs in one bit at most, which makes the two together a join key; the
longer prefixes are checked on each match before the whole distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import staged, table

BITS = 64
SEED = 42
# Shingles hashed at a time, so that a very long text needs no more memory than a short one.
BLOCK = 65_536


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if over half of their hashes set it.

    ASCII letters are lower-cased, words end at ASCII white space, and a text of
    fewer words than a shingle is one shingle. A text without words (or null) is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    total = len(words) - width + 1
    counts = np.zeros(BITS, np.int64)
    for at in range(0, total, BLOCK):
        spans = zip(starts[at:min(at + BLOCK, total)].tolist(), ends[at + width - 1:at + width - 1 + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return of(text.cast("binary"))


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment of the ring."""
    n = max_distance + 1
    edges = [BITS * k // n for k in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(segments: list[tuple[int, int]]) -> int:
    """Bits of the given segments, as a signed 64-bit number."""
    bits = sum(((1 << width) - 1) << first for first, width in segments)
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b) of different fingerprints within ``max_distance`` bits.

    ``prints`` holds each fingerprint once, in column ``fingerprint``. Every link
    between two different fingerprints is found; copies of one need none.
    """
    if max_distance < 1:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    ring = _segments(max_distance)
    chains = [ring[i:] + ring[:i] for i in range(len(ring))]

    def segment(first: int, width: int) -> Column:
        return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))

    def key(chain: list) -> Column:
        return F.shiftleft(segment(*chain[0]), chain[1][1]).bitwiseOR(segment(*chain[1]))

    def near_keys(i: int, chain: list) -> Column:
        """Keys of the fingerprints whose second segment is equal or has one more bit set.

        Of two that differ in one bit there, one has it unset, so this finds the pair.
        """
        bits = F.array(*[F.lit(1 << b).cast("long") for b in range(chain[1][1])])
        unset = F.filter(bits, lambda bit: key(chain).bitwiseAND(bit) == 0)
        return F.transform(F.concat(F.array(F.lit(0).cast("long")), unset),
                           lambda bit: F.struct(F.lit(i).alias("chain"), key(chain).bitwiseOR(bit).alias("key")))

    near = F.concat(*[near_keys(i, chain) for i, chain in enumerate(chains)])
    own = F.array(*[F.struct(F.lit(i).alias("chain"), key(chain).alias("key")) for i, chain in enumerate(chains)])
    left = prints.select(F.col("fingerprint").alias("a"), F.explode(near).alias("k")).select("a", "k.*")
    right = prints.select(F.col("fingerprint").alias("b"), F.explode(own).alias("k")).select("b", "k.*")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.col("a") != F.col("b")
    for n in range(2, len(ring)):
        masks = F.array(*[F.lit(_mask(chain[:n])).cast("long") for chain in chains])
        within &= F.bit_count(differ.bitwiseAND(F.get(masks, F.col("chain")))) <= n * max_distance // len(ring)
    within &= F.bit_count(differ) <= max_distance
    return left.join(right, ["chain", "key"]).where(within).select("a", "b")


def _grouped(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id) for every row of ``docs``."""
    marked = staged(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint_column(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    prints = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(fingerprint_links(prints.select("fingerprint"), max_distance))
    # Stored on both sides, so that the join may split a group that holds a large share of all fingerprints.
    rooted = staged(prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .withColumn("root", F.coalesce("component", "fingerprint")), "fingerprints")
    least = staged(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "fingerprints")
    names = staged(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprints")
    return marked.join(names, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest document id that can be reached over links,
    the document's own included. Texts that are null or hold no word share
    fingerprint 0 and are linked like any other. A row without an id takes part,
    but never names a component. Other columns of ``docs`` do not matter.
    """
    return _grouped(docs, shingle, max_distance).drop("text_hash")


def first_of_each_group(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one document left of each group of near-duplicates: the one with the smallest id.

    If an id has several texts in different groups, each text counts in its own. If it has
    several in one group, or repeated rows, one of them stays. Rows without an id cannot be
    told apart as documents and stay.
    """
    found = staged(_grouped(docs, shingle, max_distance).where("doc_id IS NOT NULL"), "groups")
    repeats = found.where("doc_id != component_id").select("doc_id", "text_hash").distinct()
    first = (docs.withColumn("_text_hash", F.xxhash64("text"))
             .join(repeats.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")),
                   (F.col("doc_id") == F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left_anti").drop("_text_hash"))
    # All that is left of an id lies in the group it names. Few ids have more than one row there, and only those are shuffled.
    several = staged(found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"), "groups")
    return first.join(several, "doc_id", "left_anti").unionByName(first.join(several, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
