"""Connected components using union-find."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from cartloom.distributed.graphs import connected_components
from cartloom.session import rows_per_slice
from cartloom.sources.scratch import materialize_to_parquet

EDGE_SCHEMA = "a bigint, b bigint"


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each endpoint of the (a, b) edges. A component's id is its smallest node id.

    Each task reduces a bounded slice of the edges to a forest. With multiple slices, joins merge trees sharing a node.
    """
    edges = materialize_to_parquet(edges)
    n_slices = edges.count() // rows_per_slice(edges.sparkSession) + 1
    sliced = edges.withColumn("slice", pmod(xxhash64("a", "b"), lit(n_slices))).groupBy(
        "slice"
    )
    forests = sliced.applyInArrow(
        lambda rows: union_find(rows["a"].to_numpy(), rows["b"].to_numpy()), EDGE_SCHEMA
    )
    return materialize_to_parquet(
        connected_components(forests)
        if n_slices > 1
        else forests.toDF("node", "component")
    )


def union_find(a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Return an edge from each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    parents = np.arange(len(nodes))
    roots = endpoints.reshape(2, -1)
    while roots.size:
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots = parents[roots]
        roots = roots[:, roots[0] != roots[1]]
    return pa.table({"a": nodes, "b": nodes[parents]})
