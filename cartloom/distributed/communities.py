"""Community detection in a weighted graph, using the Louvain method (Blondel et al., 2008) with synchronous moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when, xxhash64

from cartloom.distributed.graphs import symmetrise_edges
from cartloom.distributed.joins import skew_join
from cartloom.functions.rules import sum_where
from cartloom.sources.scratch import materialize_to_parquet

_ROUNDING_TOLERANCE = 1e-9


def louvain(edges: DataFrame) -> DataFrame:
    """Return (node, label) for the nodes of (a, b, weight) edges. Nodes with the same label form a community.

    Each sweep moves every node to the neighbouring community with the highest modularity gain. Once modularity stops
    improving, the communities become the nodes of the next level; the algorithm ends at a level with no improvement.
    Weights must be integers, so that moves do not depend on summation order.
    """
    arcs = symmetrise_edges(materialize_to_parquet(edges))
    # A self-loop on every node makes its current community one of the candidates.
    self_loops = arcs.select(
        "node", col("node").alias("neighbour"), lit(0).alias("weight")
    ).distinct()
    arcs = materialize_to_parquet(arcs.unionByName(self_loops))
    total_weight = arcs.agg(F.sum("weight")).first()[0] or 1

    assignments = self_loops.select("node", col("node").alias("label"))
    while (labels := _move_nodes(arcs, total_weight)) is not None:
        community_arcs = _relabel(_relabel(arcs, "node", labels), "neighbour", labels)
        arcs = materialize_to_parquet(
            community_arcs.groupBy("node", "neighbour").agg(
                F.sum("weight").alias("weight")
            )
        )
        assignments = _relabel(assignments, "label", labels)
    return assignments.select("node", "label")


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(col("node").alias(column), col("label").alias("new_label"))
    return (
        skew_join(df, lookup, column)
        .withColumn(column, col("new_label"))
        .drop("new_label")
    )


def _move_nodes(arcs: DataFrame, total_weight: int) -> DataFrame | None:
    """Return the labels from the last sweep that improved modularity, or None if the first sweep does not."""
    nodes = (
        arcs.groupBy("node")
        .agg(F.sum("weight").alias("strength"))
        .withColumn("label", col("node"))
    )
    nodes, best_modularity = _run_louvain_sweep(arcs, nodes, total_weight)
    best_labels = None
    while True:
        updated_nodes, modularity = _run_louvain_sweep(arcs, nodes, total_weight)
        if modularity <= best_modularity + _ROUNDING_TOLERANCE:
            return best_labels
        best_labels = nodes
        best_modularity = modularity
        nodes = updated_nodes


def _run_louvain_sweep(
    arcs: DataFrame, nodes: DataFrame, total_weight: int
) -> tuple[DataFrame, float]:
    """Return the relabelled nodes and the modularity of the input labels, excluding the constant self-loop term."""
    label = col("label")
    volume = col("volume")
    strength = col("strength")
    is_current = label == col("own_label")
    # A singleton may only join a community with a larger volume; otherwise two singletons would just swap labels.
    # Ties are broken by hash so that labels don't simply shift along a chain of equal nodes.
    is_larger = (volume > strength) | (
        (volume == strength) & (xxhash64(label) < xxhash64("own_label"))
    )
    is_allowed = is_current | is_larger | (col("own_volume") > strength)
    gain = col("support") - strength / total_weight * when(
        is_current, volume - strength
    ).otherwise(volume)

    with_volumes = skew_join(
        nodes, nodes.groupBy("label").agg(F.sum("strength").alias("volume")), "label"
    )
    candidates = (
        skew_join(
            arcs,
            with_volumes.select(col("node").alias("neighbour"), "label", "volume"),
            "neighbour",
        )
        .groupBy("node", "label", "volume")
        .agg(sum_where(col("node") != col("neighbour"), "weight").alias("support"))
    )
    current_assignments = with_volumes.withColumnsRenamed(
        {"label": "own_label", "volume": "own_volume"}
    )
    updated_nodes = materialize_to_parquet(
        skew_join(candidates, current_assignments, "node")
        .where(is_allowed)
        .groupBy("node", "strength")
        .agg(
            min_by(label, struct(-gain, ~is_current, xxhash64(label))).alias("label"),
            F.sum(when(is_current, gain)).alias("present_gain"),
        )
    )
    return (
        updated_nodes.drop("present_gain"),
        (updated_nodes.agg(F.sum("present_gain")).first()[0] or 0) / total_weight,
    )
