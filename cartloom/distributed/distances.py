"""Multi-source shortest paths in an undirected graph with string node ids.

A join-based search takes one job per hop, which is slow on long chains. Components small enough for one task are
therefore searched in memory. Larger ones are first reduced by repeatedly pruning dead ends and contracting chains to
single edges. Only a large core with neither is searched hop by hop, and its paths have few hops.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from cartloom.distributed.graphs import symmetrise_edges, connected_components
from cartloom.distributed.joins import skew_join, union_all
from cartloom.session import rows_per_slice
from cartloom.sources.scratch import checkpoint, materialize_to_parquet

# Below this number of chain and dead-end nodes, traversing them takes fewer steps than contracting them.
_CONTRACTION_THRESHOLD = 12


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (node, distance, source) for every node reachable from ``sources`` (node) over (a, b) edges.

    Ties are broken by the smallest source id.
    """
    edges = checkpoint(edges.withColumn("length", lit(1)))
    sources = checkpoint(sources)
    components = checkpoint(connected_components(edges))
    labelled_sources = sources.join(components, "node")
    labelled_edges = skew_join(edges, components.withColumnRenamed("node", "a"), "a")
    reachable_components = checkpoint(
        labelled_edges.groupBy("component")
        .agg((count("*") <= rows_per_slice(edges.sparkSession)).alias("is_small"))
        .join(labelled_sources.select("component").distinct(), "component")
    )
    reachable_edges = materialize_to_parquet(
        skew_join(labelled_edges, reachable_components, "component")
    )
    connected_sources = materialize_to_parquet(
        skew_join(labelled_sources, reachable_components, "component")
    )
    is_small = col("is_small")
    return union_all(
        [
            _init_source_distances(sources.join(components, "node", "left_anti")),
            _search_each_component(
                reachable_edges.where(is_small), connected_sources.where(is_small)
            ),
            _search_by_contraction(
                reachable_edges.where(~is_small),
                connected_sources.where(~is_small).select("node"),
            ),
        ]
    )


def _init_source_distances(sources: DataFrame) -> DataFrame:
    return sources.select("node", lit(0).alias("distance"), col("node").alias("source"))


def _select_nearest_source(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy("node")
        .agg(F.min(struct("distance", "source")).alias("best"))
        .select("node", "best.*")
    )


def _propagate_distances(arcs: DataFrame, distances: DataFrame) -> DataFrame:
    """Return candidate distances by extending the known ``distances`` along (node, neighbour, length) arcs."""
    outgoing = skew_join(arcs, distances, "node")
    return outgoing.select("neighbour", col("distance") + col("length"), "source").toDF(
        "node", "distance", "source"
    )


def _search_by_contraction(edges: DataFrame, sources: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    edges = materialize_to_parquet(
        edges.where("a != b").groupBy(*endpoints).agg(F.min("length").alias("length"))
    )
    n_edges = edges.count()
    slice_size = rows_per_slice(edges.sparkSession)
    if n_edges <= slice_size:
        return _search_each_component(
            *(df.withColumn("component", lit("")) for df in (edges, sources))
        )

    # Never contract sources. Also keep a hash-based sample of nodes, to split long chains into task-sized segments.
    arcs = symmetrise_edges(edges)
    is_contractible = (col("count") <= 2) & (
        pmod(xxhash64("node", lit(n_edges)), lit(slice_size + 1)) > 0
    )
    chain_nodes = materialize_to_parquet(
        arcs.groupBy("node")
        .count()
        .where(is_contractible)
        .join(sources, "node", "left_anti")
        .select("node")
    )
    n_chain_nodes = chain_nodes.count()
    if n_chain_nodes < _CONTRACTION_THRESHOLD:
        return _search_by_frontier_expansion(arcs, sources)

    paths = materialize_to_parquet(
        _walk_chains(
            skew_join(arcs, chain_nodes, "node"),
            chain_nodes,
            n_chain_nodes // slice_size + 1,
        )
    )
    core_edges = skew_join(
        skew_join(edges, chain_nodes.toDF("a"), "a", "left_anti"),
        chain_nodes.toDF("b"),
        "b",
        "left_anti",
    )
    shortcuts = (
        paths.where(~col("is_thin"))
        .select("node", "neighbour", "length")
        .toDF(*edges.columns)
    )
    core_distances = materialize_to_parquet(
        _search_by_contraction(core_edges.unionByName(shortcuts), sources)
    )
    return core_distances.unionByName(
        _select_nearest_source(
            _propagate_distances(paths.where("is_thin"), core_distances)
        )
    )


def _walk_chains(
    chain_arcs: DataFrame, chain_nodes: DataFrame, n_tasks: int
) -> DataFrame:
    """Return (node, neighbour, length, is_thin) paths from each node adjacent to a chain to its nodes and other end."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def traverse_chains(arc_table: pa.Table) -> pa.Table:
        adjacency = defaultdict(dict)
        for arc in arc_table.to_pylist():
            adjacency[arc["node"]][arc["neighbour"]] = arc["length"]
        rows = []
        for node, start in [
            (node, end)
            for node, ends in adjacency.items()
            for end in ends
            if end not in adjacency
        ]:
            previous, length = start, adjacency[node][start]
            rows.append((start, node, length, True))
            while next_nodes := adjacency.get(node, {}).keys() - {previous}:
                previous, node = node, next_nodes.pop()
                length += adjacency[previous][node]
                rows.append((start, node, length, node in adjacency))
        fields = {
            "node": pa.string(),
            "neighbour": pa.string(),
            "length": pa.int32(),
            "is_thin": pa.bool_(),
        }
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))

    chain_arcs = materialize_to_parquet(chain_arcs)
    internal_arcs = skew_join(
        chain_arcs, chain_nodes.toDF("neighbour"), "neighbour"
    ).select("node", "neighbour")
    labelled_arcs = chain_arcs.join(
        connected_components(internal_arcs.toDF("a", "b")), "node", "left"
    )
    task_arcs = labelled_arcs.withColumn(
        "task", pmod(xxhash64(coalesce("component", "node")), lit(n_tasks))
    )
    return task_arcs.groupBy("task").applyInArrow(
        traverse_chains, "node string, neighbour string, length int, is_thin boolean"
    )


def _search_each_component(edges: DataFrame, sources: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors don't need this package installed.
    def run_dijkstra(edge_table: pa.Table, source_table: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        for a, b, length in zip(
            *(edge_table[name].to_pylist() for name in ("a", "b", "length")),
            strict=True,
        ):
            adjacency[a].append((b, length))
            adjacency[b].append((a, length))
        queue = [(0, node, node) for node in sorted(source_table["node"].to_pylist())]
        visited = {}
        while queue:
            distance, source, node = heappop(queue)
            if node not in visited:
                visited[node] = node, distance, source
                for neighbour, length in adjacency[node]:
                    heappush(queue, (distance + length, source, neighbour))
        fields = {"node": pa.string(), "distance": pa.int32(), "source": pa.string()}
        return pa.Table.from_struct_array(
            pa.array(list(visited.values()), pa.struct(fields))
        )

    cogrouped = edges.groupBy("component").cogroup(sources.groupBy("component"))
    return cogrouped.applyInArrow(
        run_dijkstra, "node string, distance int, source string"
    )


def _search_by_frontier_expansion(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Relax the outgoing arcs of nodes improved in the previous iteration, until no node improves."""
    frontiers = [_init_source_distances(sources)]
    while not frontiers[-1].isEmpty():
        known = _select_nearest_source(union_all(frontiers)).select(
            "node", struct("distance", "source").alias("known")
        )
        is_improvement = col("known").isNull() | (
            struct("distance", "source") < col("known")
        )
        candidates = _select_nearest_source(
            _propagate_distances(arcs, frontiers[-1])
        ).join(known, "node", "left")
        frontiers.append(
            materialize_to_parquet(candidates.where(is_improvement).drop("known"))
        )
    return _select_nearest_source(union_all(frontiers))
