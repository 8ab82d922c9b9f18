"""Iterative graph algorithms. Neighbours are always aggregated, never collected into a single row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from matchflow.operators.joins import lookup
from matchflow.session import RollingCheckpoint, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for a two-column edge list, where ``root`` is the smallest node in the component.

    Roots and isolated nodes are omitted. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so a path of n nodes
    converges in about log n iterations.
    """
    source, target = edge_list.columns
    edges = edge_list.select(
        F.greatest(source, target).alias("node"), F.least(source, target).alias("root")
    ).filter("node != root")
    checkpoint = RollingCheckpoint("components")
    edges = checkpoint.advance(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint.advance(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return (
        lookup(edges, min_neighbours, ["root"])
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        lookup(edges, min_neighbours, ["node"])
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(has_root) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over ``source, target`` edges, returning ``node, score`` with scores that sum to 1.

    Duplicate edges add weight. A node's score is the sum of its incoming contributions plus a uniform share
    of the remaining mass, which comes from teleportation and dangling nodes. That share is one scalar per
    iteration, derived from a metric observed while the iteration is checkpointed.
    """
    endpoints = edges.selectExpr("stack(2, source, 1, target, 0) AS (node, outgoing)")
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("outgoing").alias("degree")),
        "pagerank-nodes",
    )
    n_nodes = nodes.count()
    incoming_scores = nodes.select("node", F.lit(0.0).alias("score"))
    if n_nodes == 0:
        return incoming_scores

    edge_counts = lookup(
        edges.groupBy("source", "target").count(),
        nodes.toDF("source", "degree"),
        ["source"],
    )
    weight = (damping * F.col("count") / F.col("degree")).alias("weight")
    transitions = materialize(
        edge_counts.select(F.col("source").alias("node"), "target", weight),
        "pagerank-transitions",
    )
    checkpoint = RollingCheckpoint("pagerank-scores")
    base_score = 1 / n_nodes
    for _ in range(iterations):
        contribution = F.col("weight") * (F.zeroifnull("score") + base_score)
        observation = Observation()
        next_scores = lookup(transitions, incoming_scores, ["node"]).groupBy(
            F.col("target").alias("node")
        )
        next_scores = next_scores.agg(F.sum(contribution).alias("score")).observe(
            observation, F.sum("score").alias("score")
        )
        incoming_scores = checkpoint.advance(next_scores)
        base_score = (1 - observation.get["score"]) / n_nodes
    return nodes.join(incoming_scores, "node", "left").select(
        "node", (F.zeroifnull("score") + base_score).alias("score")
    )
