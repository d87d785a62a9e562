"""Length buckets that minimise padding, and batches of a token budget inside them.

Every document of a bucket is padded to the bucket's longest one. The histogram
of lengths over all documents decides where the buckets end: dynamic
programming finds the boundaries with the least padding in total.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.bpe import count_tokens
from ledgerlens.llm.tables import staged, table

BUCKETS = 16
TOKEN_BUDGET = 65_536
# Groups per bucket in which rows are numbered.
SPREAD = 1024


def bucket_bounds(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` buckets with the least padding.

    ``lengths`` are distinct and ascending. The best cost of the first ``j``
    lengths is a minimum over lines in the length ``j``, so a lower envelope of
    lines makes each bucket's pass linear in the number of distinct lengths.
    """
    if not lengths:
        return []
    n = len(lengths)
    docs = [0, *np.cumsum(np.array(counts, object)).tolist()]
    tokens = [0, *np.cumsum(np.array(counts, object) * np.array(lengths, object)).tolist()]
    cost = [0] + [None] * n
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut, hull, head = [None] * (n + 1), [0] * (n + 1), [], 0
        for j in range(1, n + 1):
            if cost[j - 1] is not None:  # a bucket may start after j - 1: a line of slope -docs
                line = (-docs[j - 1], cost[j - 1] + tokens[j - 1], j - 1)
                while len(hull) - head >= 2 and _useless(hull[-2], hull[-1], line):
                    hull.pop()
                hull.append(line)
            if len(hull) == head:
                continue
            x = lengths[j - 1]
            while len(hull) - head >= 2 and hull[head + 1][0] * x + hull[head + 1][1] <= hull[head][0] * x + hull[head][1]:
                head += 1
            slope, start, i = hull[head]
            new[j], cut[j] = x * docs[j] - tokens[j] + slope * x + start, i
        cost = new
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        if j:
            bounds.append(lengths[j - 1])
            j = cut[j]
    return bounds[::-1]


def _useless(a: tuple, b: tuple, c: tuple) -> bool:
    """Whether line ``b`` is nowhere below both ``a`` and ``c`` (slopes descend)."""
    return (c[1] - a[1]) * (a[0] - b[0]) <= (b[1] - a[1]) * (a[0] - c[0])


def pack(docs: DataFrame, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """(doc_id, n_tokens, bucket, padded_length, batch, position) for rows of (doc_id, n_tokens).

    Buckets count from 0 by length. A batch holds as many documents as fit into
    ``token_budget`` when padded, and at least one, so a document longer than the
    budget is a batch of its own. Batches count from 0 within their bucket and
    all but a bucket's last are full. A null length counts as 0. Repeated rows
    are packed as often as they occur.
    """
    rows = docs.select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"))
    histogram = rows.groupBy("n_tokens").count().collect()
    lengths = dict(sorted((r.n_tokens, r["count"]) for r in histogram))
    bounds = bucket_bounds(list(lengths), list(lengths.values()), buckets)
    ends = F.array(*map(F.lit, bounds)).cast("array<long>")
    # Rows are numbered in many small groups and the groups' sizes are summed, so a bucket that
    # holds a large share of all rows is not one task's work.
    placed = rows.withColumns({
        "bucket": F.size(F.filter(ends, lambda end: end < F.col("n_tokens"))),
        "spread": F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(SPREAD))})
    numbered = placed.withColumn("at", F.row_number().over(Window.partitionBy("bucket", "spread").orderBy("doc_id")))
    order = Window.partitionBy("bucket").orderBy("spread").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("bucket", "spread").count()
               .select("bucket", "spread", F.coalesce(F.sum("count").over(order), F.lit(0)).alias("offset")))
    length = F.get(ends, F.col("bucket"))
    held = F.greatest(F.lit(1), F.floor(token_budget / F.greatest(length, F.lit(1))))
    place = F.col("offset") + F.col("at") - 1
    # At most SPREAD rows per bucket are broadcast.
    return numbered.join(F.broadcast(offsets), ["bucket", "spread"]).select(
        "doc_id", "n_tokens", "bucket", length.alias("padded_length"),
        F.floor(place / held).alias("batch"), F.pmod(place, held).alias("position"))


def packed(docs: DataFrame) -> DataFrame:
    """Batches for whole documents, by their number of tokens."""
    return pack(staged(docs.select("doc_id", count_tokens(F.col("text")).alias("n_tokens")), "lengths"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length bucket and batch of every document."""
    return packed(table(spark, data_dir, "documents"))
