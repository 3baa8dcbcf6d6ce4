"""Components and shortest paths in an undirected graph, given as a frame of links ``(a, b)``.

Neighbours are never gathered into lists, so a hub costs no more than its links. Every pass is
stored, which keeps plans short and means that a lost executor costs at most one pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    stack,
    struct,
    when,
)

from fillbook.operators.frames import union_all
from fillbook.operators.joins import lookup
from fillbook.sources.scratch import (
    AppendableScratchTable,
    materialize,
    materialize_with_metrics,
)

_FIRST_PRUNING = 4


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Each link as two rows ``(node, neighbour)``."""
    return links.select(stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour"))


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked ``node`` with the least node of its ``component``.

    Links are rewired by alternating large-star and small-star steps until each component is a star
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The links never grow in
    number, and a chain of length n takes about log n passes.
    """
    edges = links.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    moved = True
    while moved:
        edges, measured = materialize_with_metrics(
            _small_star(_large_star(edges)), any_moved=bool_or("moved")
        )
        moved = measured["any_moved"]
    return edges.select(
        explode(array("high", "low")).alias("node"), col("low").alias("component")
    ).distinct()


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Every ``node`` that can be reached from ``sources``, with the fewest ``hops`` and the least ``source`` that near.

    A breadth-first search from all sources at once. A neighbour of the newest level lies in that
    level, the one before or the next, so only two levels are consulted to tell new nodes from seen.
    The links stay partitioned by node from hop to hop, and lose those of settled nodes whenever
    the number of hops has doubled.
    """
    levels = AppendableScratchTable(links.sparkSession)
    adjacent = _cache_adjacency(symmetrize_edges(links))
    start = sources.select(
        "node", lit(0).alias("hops"), col("node").alias("source")
    ).distinct()
    frontier, measured = levels.add(start, nodes=count("*"))
    recent, hops = [frontier], 0
    try:
        while measured["nodes"]:
            hops += 1
            if hops >= _FIRST_PRUNING and hops.bit_count() == 1:
                settled = levels.read().select(col("node").alias("neighbour"))
                earlier, adjacent = adjacent, _cache_adjacency(
                    lookup(adjacent, settled, "neighbour", "left_anti")
                )
                earlier.unpersist()
            reached = adjacent.join(frontier, "node").selectExpr(
                "neighbour AS node", "hops + 1 AS hops", "source"
            )
            best = (
                union_all([reached, *recent])
                .groupBy("node")
                .agg(F.min(struct("hops", "source")).alias("path"))
            )
            frontier, measured = levels.add(
                best.select("node", "path.*").filter(f"hops = {hops}"), nodes=count("*")
            )
            recent = [recent[-1], frontier]
    finally:
        adjacent.unpersist()
    return levels.read()


def _cache_adjacency(adjacent: DataFrame) -> DataFrame:
    """The links cached in join order. They are stored first, so a lost executor's share is simply read again."""
    return (
        materialize(adjacent).repartition("node").sortWithinPartitions("node").persist()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Move each link's low end down to that node's own least neighbour."""
    least = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup(edges, least, "low").select(
        "high", coalesce("least", "low").alias("low"), isnotnull("least").alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's link to its least neighbour, and link its other lower neighbours to that one."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    is_other = col("low") != col("least")
    rewired = lookup(edges, least, "high").select(
        when(is_other, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        (col("moved") | is_other).alias("moved"),
    )
    return rewired.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
