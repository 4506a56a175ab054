"""Iterative graph algorithms. Unless stated otherwise, input edges have ``source`` and ``target`` columns.

Each iteration is checkpointed to a scratch table on shared storage, so losing an executor costs at most
one iteration. The previous checkpoint is then deleted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    try_divide,
)

from skyledger.scratch import Workspace, cached, materialise

DAMPING = 0.85
RANK_TOLERANCE = 1e-10
STEPS_PER_PASS = 6
JUMPS_PER_PASS = 3


def roots(forest: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``node`` that has a ``parent``. The input must be acyclic.

    Uses pointer jumping: each iteration quadruples the distance covered towards the root.
    """
    with Workspace() as workspace:
        ancestors = workspace.store(
            forest.select(
                "node", col("parent").alias("root"), lit(False).alias("is_final")
            )
        )
        while not ancestors.filter(~col("is_final")).isEmpty():
            next_ancestors, lookup = ancestors, ancestors.toDF(
                "root", "higher", "ends_there"
            )
            for _ in range(JUMPS_PER_PASS):
                next_ancestors = next_ancestors.join(lookup, "root", "left").select(
                    "node",
                    coalesce("higher", "root").alias("root"),
                    coalesce("ends_there", lit(True)).alias("is_final"),
                )
            ancestors = workspace.advance(ancestors, next_ancestors)
        return materialise(ancestors.drop("is_final"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with the minimum node of its ``component``. The minimum node itself is omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the number of iterations is logarithmic in the length of a chain.
    """
    oriented = edges.select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    with Workspace() as workspace:
        graph = workspace.store(oriented.filter(col("high") != col("low")).distinct())
        while not _is_star_forest(graph):
            shortcuts = _min_neighbours(graph).withColumnRenamed("high", "low")
            large_star = graph.join(shortcuts, "low", "left").select(
                "high", coalesce("least", "low").alias("low")
            )
            min_edges = _min_neighbours(large_star)
            siblings = (
                large_star.join(min_edges, "high")
                .filter(col("low") != col("least"))
                .select("low", "least")
            )
            graph = workspace.advance(
                graph, min_edges.union(siblings).toDF("high", "low").distinct()
            )
        return materialise(graph.toDF("node", "component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()


def page_rank(edges: DataFrame, tolerance: float = RANK_TOLERANCE) -> DataFrame:
    """Compute the converged PageRank ``score`` of each ``node``, with edges weighted by ``weight``.

    Every node starts with one unit of flow. Each step propagates the damped flow along the edges, and a
    node's rank is its cumulative flow. Normalising the ranks to sum to 1 is equivalent to distributing
    teleportation and the rank of dangling nodes uniformly. The edges are partitioned once, so a step shuffles
    only its partial sums. Iteration stops when the residual flow is at most ``tolerance`` times the total rank.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    damped_weight = (DAMPING * col("weight") / col("outgoing")).alias("share")
    out_edges = edges.join(out_weights, "source").select(
        col("source").alias("node"), "target", damped_weight
    )
    # Give each node a self-loop with a null share, which carries forward its rank instead of its flow.
    transitions = out_edges.unionByName(
        _nodes(edges).withColumn("target", col("node")), allowMissingColumns=True
    )
    inflow = F.sum(coalesce(col("flow") * col("share"), lit(0.0))).alias("flow")
    cumulative_rank = F.sum(coalesce(col("flow") * col("share"), "rank")).alias("rank")
    with Workspace() as workspace, cached(
        workspace.store(transitions).repartition("node").sortWithinPartitions("node")
    ) as transitions:
        state = workspace.store(
            _nodes(edges).withColumns({"flow": lit(1.0), "rank": lit(1.0)})
        )
        while True:
            residual, total_rank = state.agg(F.sum("flow"), F.sum("rank")).first()
            if not residual or residual <= tolerance * total_rank:
                return materialise(
                    state.select(
                        "node", try_divide("rank", lit(total_rank)).alias("score")
                    )
                )
            next_state = state
            for _ in range(STEPS_PER_PASS):
                next_state = (
                    transitions.join(next_state, "node")
                    .groupBy(col("target").alias("node"))
                    .agg(inflow, cumulative_rank)
                )
            state = workspace.advance(state, next_state)


def hop_counts(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the shortest path length, ``hops``, from any ``node`` in ``origins`` to each node; null if unreachable.

    Uses breadth-first search: each iteration follows only the outgoing edges of the current frontier.
    """
    out_edges = edges.select(col("source").alias("node"), "target")
    with Workspace() as workspace:
        visited, hops = (
            workspace.store(
                origins.select("node").distinct().withColumn("hops", lit(0))
            ),
            0,
        )
        while not (frontier := visited.filter(col("hops") == hops)).isEmpty():
            hops += 1
            neighbours = (
                out_edges.join(frontier, "node", "left_semi")
                .select(col("target").alias("node"))
                .distinct()
            )
            unvisited = neighbours.join(visited, "node", "left_anti").withColumn(
                "hops", lit(hops)
            )
            visited = workspace.advance(visited, visited.unionByName(unvisited))
        return materialise(_nodes(edges).join(visited, "node", "left"))


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("source", "target")).alias("node")).distinct()
