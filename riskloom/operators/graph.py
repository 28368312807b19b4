"""Graph algorithms implemented as iterative joins and aggregations.

A graph is a DataFrame of edges ``(node, neighbour)`` with each edge stored in both directions. The
neighbours of a high-degree node are never collected or cross-joined, and joins on it are salted.
Each step is materialized to shared storage to truncate lineage, so losing an executor means
recomputing at most one step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import SaltedJoin
from riskloom.workspace import discard, materialize, materialize_with_count

# Completed BFS levels are materialized in batches of this size to keep the query plan small.
_BFS_LEVELS_PER_BATCH = 16


def to_undirected_graph(edges: DataFrame) -> DataFrame:
    """Convert a two-column edge list to a graph with each edge in both directions."""
    src_col, dst_col = edges.columns
    pairs = ((src_col, dst_col), (dst_col, src_col))
    directed = (
        F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour")) for a, b in pairs
    )
    return edges.select(F.inline(F.array(*directed)))


def connected_components(graph: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). The edge count never grows, and a path graph converges in a number of
    iterations logarithmic in its length.
    """
    # From here on each edge is stored once, directed from the larger node to the smaller.
    edges, edge_count = materialize_with_count(
        graph.where(F.col("node") > F.col("neighbour"))
    )
    changed_count = edge_count
    while changed_count:
        previous_edges = edges
        large_star_edges = materialize(_large_star(edges, edge_count))
        edges, changed_count = materialize_with_count(
            _small_star(large_star_edges, edge_count), F.col("moved")
        )
        discard(previous_edges, large_star_edges)
    component = F.col("neighbour").alias("component")
    return edges.select("node", component).union(
        edges.select("neighbour", component).distinct()
    )


def find_nearest_sources(graph: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources``, with its nearest ``source`` and hop ``distance``.

    Runs a multi-source breadth-first search with no depth limit, breaking ties by smallest source.
    Each level takes one iteration, so a long path needs one iteration per edge.
    """
    materialized_graph = materialize(graph)
    salted_edges = SaltedJoin(materialized_graph, "node", "neighbour")
    level_batches = []
    levels = [
        materialize(
            sources.select(
                "node", F.col("node").alias("source"), F.lit(0).alias("distance")
            )
        )
    ]
    while not levels[-1].isEmpty():
        neighbours = (
            salted_edges.join(levels[-1])
            .groupBy(F.col("neighbour").alias("node"))
            .agg(
                F.min("source").alias("source"),
                (F.min("distance") + 1).alias("distance"),
            )
        )
        # The graph is undirected, so any visited neighbour must be in one of the last two levels.
        levels.append(
            materialize(neighbours.join(_union(levels[-2:]), "node", "left_anti"))
        )
        if len(levels) == _BFS_LEVELS_PER_BATCH + 2:
            level_batches.append(materialize(_union(levels[:-2])))
            discard(*levels[:-2])
            levels = levels[-2:]
    discard(materialized_graph)
    return _union(level_batches + levels)


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if smaller than the node."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    return (
        SaltedJoin(edges, "neighbour", "node", edge_count)
        .join(min_neighbours, "left")
        .groupBy("node", F.coalesce("smallest", "neighbour").alias("neighbour"))
        .agg(F.bool_or(F.col("smallest").isNotNull()).alias("moved"))
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours there."""
    is_min_neighbour = F.col("neighbour") == F.col("smallest")
    larger_node = F.when(is_min_neighbour, F.col("node")).otherwise(F.col("neighbour"))
    return (
        SaltedJoin(edges, "node", "neighbour", edge_count)
        .join(_min_neighbours(edges))
        .groupBy(larger_node.alias("node"), F.col("smallest").alias("neighbour"))
        .agg(F.bool_or(F.col("moved") | ~is_min_neighbour).alias("moved"))
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
