"""PageRank over the item co-occurrence graph, given as distinct (basket, item) rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from cartloom.distributed.baskets import split_skewed_baskets
from cartloom.distributed.hot_keys import estimate_partition_count
from cartloom.distributed.joins import skew_join, union_all
from cartloom.sources.scratch import materialize_to_parquet

# Larger blocks mean fewer copies of each score, but a task keeps the scores of its block's items in memory.
_SLICES_PER_BLOCK = 100
_CHECKPOINT_INTERVAL = 2


def page_rank(
    items: DataFrame, rows: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return (item, score) for all ``items``. An edge's weight is the number of baskets containing both items.

    Edges are never materialized. Contributions are summed per basket, and each member receives that sum minus its own
    contribution, so an iteration is linear in the number of rows.

    Rows are hash-partitioned by basket into cached blocks. An iteration shuffles one value each way per (item, block)
    pair, however many of the block's baskets contain the item. Only skewed baskets are aggregated across tasks.
    """
    n_items = max(1, items.count())
    n_blocks = estimate_partition_count(rows, _SLICES_PER_BLOCK)
    regular, skewed = split_skewed_baskets(rows)
    has_skew = not skewed.isEmpty()
    bucketed = regular.withColumn(
        "block", pmod(xxhash64("basket"), lit(n_blocks)).cast("int")
    )
    basket_window = Window.partitionBy("block", "basket")

    with _cache_eagerly(
        bucketed.repartitionById(n_blocks, "block").sortWithinPartitions(
            "block", "basket"
        )
    ) as members:
        multi_item_baskets = union_all(
            [members.withColumn("count", count("*").over(basket_window)), skewed]
        ).where(col("count") > 1)
        strengths = multi_item_baskets.groupBy("item", "block").agg(
            F.sum(col("count") - 1).alias("strength")
        )
        strengths = strengths.repartition(n_blocks, "item").groupBy("item")
        with _cache_eagerly(
            strengths.agg(
                F.sum("strength").alias("strength"),
                collect_set("block").alias("blocks"),
            )
        ) as linked_items:
            isolated_fraction = 1 - linked_items.count() / n_items
            # All isolated items have the base score. Every other item gets it on top of its incoming contributions.
            base_score = 1 / n_items
            scores = linked_items.select("item", lit(base_score).alias("amount"))
            for iteration in range(1, iterations + 1):
                base_score = (
                    1 - damping
                ) / n_items + damping * isolated_fraction * base_score
                contribs = linked_items.join(
                    scores.repartition(n_blocks, "item").hint("shuffle_hash"), "item"
                )
                contribs = contribs.select(
                    "item", "blocks", (col("amount") / col("strength")).alias("share")
                )
                basket_totals = _sum_contributions_within_blocks(
                    contribs, members, n_blocks
                )
                if has_skew:
                    basket_totals = basket_totals.union(
                        _sum_contributions_across_partitions(contribs, skewed)
                    )
                incoming_score = F.sum(col("pool") - col("share"))
                scores = basket_totals.groupBy("item").agg(
                    (base_score + damping * incoming_score).alias("amount")
                )
                if (
                    has_skew
                    or iteration % _CHECKPOINT_INTERVAL == 0
                    or iteration == iterations
                ):
                    scores = materialize_to_parquet(scores)
    return items.join(scores, "item", "left").select(
        "item", coalesce("amount", lit(base_score)).alias("score")
    )


def _sum_contributions_within_blocks(
    contribs: DataFrame, members: DataFrame, n_blocks: int
) -> DataFrame:
    """Return (item, share, pool) per basket member, where ``share`` is its contribution and ``pool`` the basket sum."""
    replicated = contribs.select(
        "item", "share", explode("blocks").alias("block")
    ).repartitionById(n_blocks, "block")
    total = F.sum("share").over(Window.partitionBy("block", "basket"))
    return members.join(replicated.hint("shuffle_hash"), ["block", "item"]).select(
        "item", "share", total.alias("pool")
    )


def _sum_contributions_across_partitions(
    contribs: DataFrame, members: DataFrame
) -> DataFrame:
    """Return (item, share, pool) per member of the baskets that are too large for a single task."""
    member_contribs = skew_join(members, contribs, "item")
    basket_totals = member_contribs.groupBy("basket").agg(F.sum("share").alias("pool"))
    return skew_join(member_contribs, basket_totals, "basket").select(
        "item", "share", "pool"
    )


@contextmanager
def _cache_eagerly(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows eagerly, as later plans only reuse the partitioning and sort order of a materialized cache."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
