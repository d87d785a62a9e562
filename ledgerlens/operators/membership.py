"""A Bloom filter over listed values, tested on rows before they are shuffled.

It is built and tested with Spark's own expressions: the listed values' bits are gathered in
an array of a fixed number of words, which reaches the tasks as the result of a scalar subquery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**24 bits, 2 MB: of a million listed wallets' filter, one in 200 other wallets passes.
WORDS = 2**18
HASHES = 3


def _positions(value: Column, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed), value), F.lit(64 * words)) for seed in range(HASHES)]


def _word(position: Column) -> Column:
    return F.floor(position / 64).cast("int")


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), (position % 64).cast("int"))


class ListedValues:
    """Tells which values cannot be among those of a column; more listed values let more others pass."""

    def __init__(self, listed: DataFrame, col: str, words: int = WORDS):
        position = F.col("position")
        bits = (listed.where(F.col(col).isNotNull())
                .select(F.explode(F.array(*_positions(F.col(col), words))).alias("position"))
                .groupBy(_word(position).alias("word")).agg(F.bit_or(_bit(position)).alias("bits")))
        every = listed.sparkSession.range(words).select(F.col("id").cast("int").alias("word"))
        filled = every.join(bits, "word", "left").select(F.struct("word", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits")).alias("entry"))
        self.words = words
        self.bits = filled.agg(F.sort_array(F.collect_list("entry"))["bits"].alias("bits")).scalar()

    def may_hold(self, value: str) -> Column:
        """False for values that are certainly not listed, and for NULL."""
        tests = [F.get(self.bits, _word(p)).bitwiseAND(_bit(p)) != 0 for p in _positions(F.col(value), self.words)]
        return F.col(value).isNotNull() & reduce(lambda a, b: a & b, tests)
