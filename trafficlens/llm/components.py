"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import saved


def _pointed_down(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _to_smallest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Links each node's neighbours to the smallest node among them and itself.

    ``keep_larger`` re-links the neighbours above the node and looks at
    neighbours on both sides; otherwise only those below it take part.
    """
    if keep_larger:
        links = links.union(links.select("b", "a"))
    smallest = links.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))
    near = links.join(smallest, "a")
    if keep_larger:
        return _pointed_down(near.where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")))
    return _pointed_down(near.select(F.explode(F.array("a", "b")).alias("a"), F.col("_least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link; a component is named by its smallest node.

    ``links`` has bigint columns ``a`` and ``b``; repeated links, links in
    both directions and links of a node to itself are allowed. Each turn
    re-links larger and then smaller neighbours to the smallest one known,
    which keeps the number of links within that of the input and needs a
    number of turns that grows with the logarithm of the graph's size. Every
    turn is written to shared storage, so plans and lineage stay short.
    """
    current = saved(_pointed_down(links), "links")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not state[0] or state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        current = saved(_to_smallest(_to_smallest(current, True), False), "links")
