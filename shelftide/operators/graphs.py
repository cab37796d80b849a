"""Connected components and PageRank, computed with iterative joins regardless of graph size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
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
    struct,
    when,
    xxhash64,
)

from shelftide.sources.scratch import materialize

PAGERANK_TOLERANCE = 1e-11


def build_star_edges(members: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) from the minimum `node` of each `block` to its other nodes.

    This connects a block of n nodes with n - 1 edges instead of one edge per pair.
    """
    hubs = members.groupBy("block").agg(
        F.min("node").alias("a"), F.max("node").alias("_last")
    )
    hubs = materialize(hubs.filter(col("a") < col("_last")).drop("_last"))
    return (
        members.join(hubs, "block")
        .filter(col("node") != col("a"))
        .select("a", col("node").alias("b"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edges (`a`, `b`) with its `component` (the minimum node) and component `size`."""
    labels = component_labels(edges)
    components = materialize(
        labels.groupBy("label").agg(
            F.min("node").alias("component"), count("*").alias("size")
        )
    )
    return labels.join(components, "label").drop("label")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edges (`a`, `b`) with a `label`: its component's arbitrary representative node.

    The first pass contracts stars into their `a` endpoints. Later passes use randomised contraction (Bögeholz,
    Brand and Todor, 2020): each node merges into the neighbour with the lowest hash. Every pass
    shrinks the graph by a constant factor, so even a long chain needs few passes, and each pass
    is cheaper than the previous one.
    """
    mappings = []
    edges = materialize(edges)
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_choose_representatives(edges, pass_number=len(mappings)))
        )
        edges = materialize(_contract_edges(edges, mappings[-1]))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        # A label with no edges in the next pass represents a fully contracted component.
        final_labels = labels.select(
            col("node").alias("label"), col("label").alias("_final")
        )
        labels = materialize(
            mapping.join(final_labels, "label", "left").select(
                "node", coalesce("_final", "label").alias("label")
            )
        )
    return labels


def _choose_representatives(edges: DataFrame, pass_number: int) -> DataFrame:
    def build_candidate(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(pass_number)).alias("draw"),
            col(endpoint).alias("label"),
        )

    best_candidate = (
        least(build_candidate("a"), build_candidate("b"))
        if pass_number
        else build_candidate("a")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), best_candidate.alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["label"].alias("label"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("label", endpoint)
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each `node`'s PageRank `score` from distinct (`source`, `target`, `weight`) edges between the nodes.

    Each node distributes its damped score over its outgoing edges in proportion to their weights; dangling
    nodes distribute it uniformly over all nodes. Scores sum to 1. Each iteration is one join and one aggregation;
    the totals needed by the next iteration are collected as observed metrics during the write.
    """
    out_weights = materialize(
        edges.groupBy(col("source").alias("node")).agg(F.sum("weight").alias("outflow"))
    )
    transition_weight = (damping * col("weight") / col("outflow")).alias("share")
    out_edges = edges.withColumnRenamed("source", "node").join(out_weights, "node")
    transitions = materialize(out_edges.select("node", "target", transition_weight))
    node_weights = nodes.join(out_weights, "node", "left")
    scores = materialize(
        node_weights.select(
            "node", col("outflow").isNotNull().alias("passes"), lit(0.0).alias("score")
        )
    )
    node_count = scores.count()
    delta = float(node_count > 0)
    propagated_mass = 0.0
    while delta > PAGERANK_TOLERANCE:
        contributions = transitions.join(scores, "node").selectExpr(
            "target AS node", "share * score AS inflow"
        )
        uniform_contributions = scores.withColumn(
            "inflow", lit((1 - propagated_mass) / node_count)
        )
        updated = uniform_contributions.unionByName(
            contributions, allowMissingColumns=True
        ).groupBy("node")
        updated = updated.agg(
            F.max("passes").alias("passes"),
            F.sum("inflow").alias("score"),
            F.max("score").alias("old"),
        )
        metrics = Observation()
        delta_metric = F.sum(F.abs(col("score") - col("old"))).alias("change")
        mass_metric = F.sum(
            when(col("passes"), damping * col("score")).otherwise(0)
        ).alias("passed_on")
        scores = materialize(
            updated.observe(metrics, delta_metric, mass_metric).drop("old")
        )
        delta = metrics.get["change"]
        propagated_mass = metrics.get["passed_on"]
    return scores.drop("passes")
