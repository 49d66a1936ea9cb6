"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.common import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("low", "high"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    ways = _both_ways(edges).toDF("node", "other")
    least = ways.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (
        ways.filter("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").filter("low > least").select(F.col("low").alias("high"), "least")
    return moved.union(least).toDF("high", "low").distinct()


def _state(edges: DataFrame) -> tuple:
    mark = F.xxhash64("high", "low")
    return tuple(edges.select(F.count(F.lit(1)), F.bit_xor(mark), F.sum(mark % 1_000_003)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for each node with a link.

    ``edges`` has two integer columns; direction, repeats and self-links do not
    matter.  Nodes that are their own root are left out.  Each pass roughly
    halves the longest chain and is stored, so lost executors repeat one pass.
    """
    a, b = edges.columns
    links = edges.filter(f"{a} <> {b}").select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = stored(links.distinct(), "components")
    before = _state(links)
    while before[0]:
        links = stored(_small_star(_large_star(links)), "components")
        now = _state(links)
        if now == before:
            break
        before = now
    return links.toDF("node", "root")
