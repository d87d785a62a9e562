"""Exact quantiles of any column, found by narrowing ranges over a few passes.

Each pass counts the values of a range in many small bins and goes on with the bins in
which the wanted positions lie, until every range holds a single value. Counts combine
map-side, so no task ever holds all distinct values, however many there are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

BINS = 4096


def _binned(values: DataFrame, ranges: list[tuple]) -> list:
    """The bins that hold a wanted position: (part, lo, hi, before), ``before`` counting the part's smaller values.

    ``ranges`` lists (part, lo, hi, before, wanted positions); those of one part do not overlap.
    """
    spark = values.sparkSession
    table = spark.createDataFrame(ranges, "part long, lo double, hi double, before long, wanted array<long>")
    half = lambda c: F.col(c) / 2  # the width of a range might be too large for a double, half of it is not
    along = F.coalesce(F.try_divide(half("value") - half("lo"), half("hi") - half("lo")), F.lit(0.0))
    bin_number = F.when(F.col("value") == F.col("hi"), BINS - 1).otherwise(F.least(F.floor(along * BINS), F.lit(BINS - 1)))
    counted = (values.join(F.broadcast(table), "part").where("value BETWEEN lo AND hi")
               .groupBy("part", F.col("lo").alias("from"), "before", "wanted", bin_number.alias("bin"))
               .agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count("*").alias("n")))
    # At most BINS rows for each range, of which there are two for each quantile.
    upto = F.sum("n").over(Window.partitionBy("part", "from").orderBy("bin")) + F.col("before")
    return (counted.withColumn("upto", upto).withColumn("start", F.col("upto") - F.col("n"))
            .where(F.exists("wanted", lambda p: (p >= F.col("start")) & (p < F.col("upto"))))
            .select("part", "lo", "hi", "start", "upto").collect())


def quantiles(df: DataFrame, col: str, qs: list[float], by: str | None = None) -> dict:
    """For each value of ``by`` (None without it) the number of values of ``col`` and their quantiles.

    Quantiles lie at position ``(n - 1) * q`` of the sorted values and are interpolated linearly
    between neighbours. NULL values and rows with a NULL ``by`` are left out. ``by`` must be a whole number with
    few different values, such as an hour: what is passed on per value is small, but not nothing.
    """
    part = F.col(by).cast("long") if by else F.lit(0).cast("long")
    values = materialize(df.select(part.alias("part"), F.col(col).cast("double").alias("value"))
                         .where("part IS NOT NULL AND value IS NOT NULL"))
    spans = values.groupBy("part").agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect()
    places = {s.part: [(s.n - 1) * q for q in qs] for s in spans}
    wanted = {s.part: sorted({f(p) for p in places[s.part] for f in (math.floor, math.ceil)}) for s in spans}
    known: dict[tuple[int, int], float] = {}
    ranges = [(s.part, s.lo, s.hi, 0, s.n) for s in spans]
    while ranges:
        open_ranges = []
        for part, lo, hi, start, upto in ranges:
            inside = []
            for place in (p for p in wanted[part] if start <= p < upto):
                # The ends of a range are values themselves.
                if place == start or lo == hi:
                    known[part, place] = lo
                elif place == upto - 1:
                    known[part, place] = hi
                else:
                    inside.append(place)
            if inside:
                open_ranges.append((part, lo, hi, start, inside))
        ranges = _binned(values, open_ranges) if open_ranges else []

    def between(part: int, place: float) -> float:
        low, high = known[part, math.floor(place)], known[part, math.ceil(place)]
        return low if low == high else low + (high - low) * (place - math.floor(place))

    return {s.part if by else None: (s.n, [between(s.part, p) for p in places[s.part]]) for s in spans}
