"""Connected components of undirected graphs given as (a, b) edge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from cartloom.distributed.joins import skew_join
from cartloom.sources.scratch import materialize_to_parquet


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge as two (node, neighbour) rows, one per direction, keeping its other columns."""
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(inline(array(*directed_edges)), *edges.drop("a", "b").columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node with a neighbour, using the smallest node as the component id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). Paths shrink geometrically, and a high-degree node's neighbours are aggregated by ``min``, never collected.
    """
    oriented_edges = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    current_edges = materialize_to_parquet(
        oriented_edges.where(col("high") != col("low")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize_to_parquet(_small_star(_large_star(current_edges)))
    roots = current_edges.select(col("low").alias("high"), "low").distinct()
    return current_edges.unionByName(roots).select(
        col("high").alias("node"), col("low").alias("component")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return skew_join(edges, min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        skew_join(edges, min_neighbours, "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        symmetrise_edges(edges.select(col("high").alias("a"), col("low").alias("b")))
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            bool_or(col("neighbour") < col("node")).alias("is_member"),
        )
    )
    return degrees.where(col("is_member") & (col("degree") > 1)).isEmpty()
