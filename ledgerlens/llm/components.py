"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import staged


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Links each node's neighbours to the least node of its neighbourhood.

    With ``larger`` only neighbours above the node move, else only those below
    it and the node itself. The least neighbour is a combined aggregate, stored so
    that the join with it may split a node with very many neighbours.
    """
    if larger:
        both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        around = both.toDF("node", "near")
    else:
        around = links.toDF("node", "near")
    least = staged(around.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least")), "links")
    moved = around.join(least, "node")
    if larger:
        moved = moved.where(F.col("near") > F.col("node")).select("near", "least")
    else:
        moved = moved.select("near", "least").union(least.select("node", "least"))
    return moved.toDF("high", "low").where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; the component is its least node.

    ``links`` holds two comparable columns; order, repeats and self-links do not
    matter, and links to null are ignored. Neighbourhoods are turned into stars
    by alternating steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond") until nothing changes, each round written to the shared folder.
    """
    a, b = (F.col(c) for c in links.columns)
    now = staged(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                 .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.hash("high", "low").cast("long"))).first()
        if mark == before:
            return now.toDF("node", "component").union(now.select("low", "low").distinct())
        before = mark
        now = staged(_stars(_stars(now, True), False), "links")
