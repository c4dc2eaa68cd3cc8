"""Graph algorithms built on joins and aggregations, never collecting a node's adjacency list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from auditframe.operators.joins import broadcast_if_small, lookup
from auditframe.sources.scratch import pin, write_through

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its connected ``component``.

    ``edges`` has two columns. The large-star and small-star steps of Kiveris et al. (2014) are
    applied until every component is a star. They never increase the edge count, and a long path
    converges in a number of steps roughly logarithmic in its length.
    """
    oriented_edges = edges.select(greatest(*edges.columns), least(*edges.columns)).toDF(
        "high", "low"
    )
    star_edges = pin(oriented_edges.filter("high <> low"))
    while not _is_star_forest(star_edges):
        star_edges = write_through(_small_star(pin(_large_star(star_edges))))
    roots = star_edges.select("low", col("low").alias("centre")).distinct()
    return star_edges.union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbors, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    return (
        lookup(edges, _find_min_neighbours(edges), "high")
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, looks_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("looks_down") & (count("*") > 1)).alias("inner")
    )
    return nodes.filter(col("inner")).isEmpty()


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` in a fixed number of iterations. Scores sum to 1.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``weight``. Dangling nodes
    (those without outgoing edges) distribute their score uniformly. To avoid a global sum in every
    iteration, a virtual node with a null ID represents all dangling nodes: it receives a copy of
    their incoming contributions and links to every node.
    """
    edges = pin(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    nodes = pin(endpoints.groupBy("node").agg(F.sum("weight").alias("outflow")))
    node_count, dangling_count = nodes.agg(
        count("*"), count_if(isnull("outflow"))
    ).first()
    if not node_count:
        return nodes.select("node", lit(0.0).alias("score"))

    transitions = pin(_build_transition_edges(edges, nodes, node_count))
    uniform_score = when(isnull("source"), dangling_count).otherwise(1) / node_count
    scores = (
        transitions.selectExpr("target AS source")
        .distinct()
        .withColumn("score", uniform_score)
    )
    incoming_score = F.sum(col("score") * col("share")).alias("received")
    new_score = ((1 - damping) * uniform_score + damping * col("received")).alias(
        "score"
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = pin(scores)
        contributions = lookup(
            transitions,
            broadcast_if_small(scores, node_count),
            "source",
            null_is_key=True,
        )
        scores = (
            contributions.groupBy("target")
            .agg(incoming_score)
            .toDF("source", "received")
        )
        scores = scores.select("source", new_score)
    return scores.toDF("node", "score").filter(isnotnull("node"))


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Return the transition probability (``share``) from each ``source`` to each ``target``."""
    out_weights = broadcast_if_small(nodes, node_count)
    normalized_edges = lookup(
        edges, out_weights.withColumnRenamed("node", "source"), "source"
    ).select("source", "target", (col("weight") / col("outflow")).alias("share"))
    transitions = normalized_edges.union(
        nodes.select(lit(None), "node", lit(1 / node_count))
    )
    dangling_nodes = out_weights.filter(isnull("outflow")).select(
        col("node").alias("target")
    )
    edges_to_dangling = lookup(
        transitions, dangling_nodes, "target", "left_semi"
    ).select("source", "share")
    # Always give the virtual node a self-loop so it is retained in graphs without dangling nodes.
    self_loop = edges.sparkSession.range(1, numPartitions=1).select(lit(None), lit(0.0))
    edges_to_virtual = (
        edges_to_dangling.union(self_loop)
        .groupBy("source")
        .agg(F.sum("share").alias("share"))
    )
    return transitions.unionByName(edges_to_virtual, allowMissingColumns=True)
