"""Co-occurrence analysis on distinct (basket, item) rows, robust to skew from hot items and very large baskets."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cartloom.distributed.graphs import symmetrise_edges
from cartloom.distributed.hot_keys import HotKeys, estimate_partition_count
from cartloom.distributed.joins import (
    skew_join,
    repartition_for_fanout,
    tiled_join,
    union_all,
)
from cartloom.functions.rules import zero_if_null
from cartloom.session import rows_per_slice
from cartloom.sources.scratch import checkpoint, materialize_to_parquet

# Upper bound on the average number of items per tile. Each tile is stored as one row.
TILE_SIZE = 64


def generate_tiled_pairs(df: DataFrame, keys: Sequence[str] = ("basket",)) -> DataFrame:
    """Return (*keys, a, b) for all item pairs a < b in each basket. Callers should prune the baskets first.

    A large basket is never collected whole: its items are hashed into tiles, and each tile pair is processed separately.
    """
    n_tiles = coalesce(ceil(col("count") / TILE_SIZE), lit(1)).alias("n_tiles")
    tiles = checkpoint(
        skew_join(df, _find_large_baskets(df, keys), keys, "left")
        .groupBy(*keys, n_tiles, pmod(xxhash64("item"), n_tiles).alias("tile"))
        .agg(sort_array(collect_list("item")).alias("items"))
        .where((size("items") > 1) | (col("n_tiles") > 1))
    )
    intra_tile_pairs = tiles.select(
        *keys, "items", posexplode("items").alias("place", "a")
    ).select(
        *keys,
        "a",
        explode(F.slice("items", col("place") + 2, size("items"))).alias("b"),
    )
    replicated_tiles = tiles.where(col("tile") > 0).select(
        *keys,
        col("items").alias("later_items"),
        explode(sequence(lit(0), col("tile") - 1)).alias("tile"),
    )
    cross_tile_pairs = (
        repartition_for_fanout(replicated_tiles, *keys, "tile")
        .join(tiles, [*keys, "tile"])
        .select(*keys, "items", explode("later_items").alias("x"))
        .select(*keys, "x", explode("items").alias("y"))
        .select(*keys, least("x", "y").alias("a"), greatest("x", "y").alias("b"))
    )
    return intra_tile_pairs.unionByName(cross_tile_pairs)


def _find_large_baskets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return baskets larger than one tile with their ``count``, materialized so Spark has accurate size statistics."""
    return materialize_to_parquet(
        df.groupBy(*keys).count().where(col("count") > TILE_SIZE)
    )


def split_skewed_baskets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into regular and skewed baskets (over ten slices of pairs). Skewed rows get the basket's ``count``."""
    skew_threshold = isqrt(10 * rows_per_slice(df.sparkSession))
    skewed_baskets = materialize_to_parquet(
        df.groupBy("basket").count().where(col("count") > skew_threshold)
    )
    skewed_rows = skew_join(df, skewed_baskets, "basket")
    if skewed_baskets.isEmpty():
        return df, skewed_rows.limit(0)
    return skew_join(df, skewed_baskets, "basket", "left_anti"), materialize_to_parquet(
        skewed_rows
    )


def find_frequent_pairs(df: DataFrame, min_support: int) -> DataFrame:
    """Return (a, b, n_baskets) with exact counts for items a < b that co-occur in at least ``min_support`` baskets.

    A frequent pair must also occur outside either item's ``min_support - 1`` largest baskets. Skewed baskets among
    those are therefore not expanded into pairs for that item, only probed for candidate pairs found elsewhere. The cost
    of a skewed basket is thus linear in its size, unless enough other baskets overlap it to make the output itself huge.

    Probing scans all candidate pairs, however rare, which costs more than expanding a regular basket.
    """
    _, skewed_rows = split_skewed_baskets(df)
    if skewed_rows.isEmpty():
        pair_counts = (
            generate_tiled_pairs(df)
            .groupBy("a", "b")
            .agg(count("*").alias("n_baskets"))
        )
        return materialize_to_parquet(
            pair_counts.where(col("n_baskets") >= min_support)
        )

    size_window = Window.partitionBy("item").orderBy(desc("count"), "basket")
    ranked = skewed_rows.withColumn("rank", row_number().over(size_window))
    deferred = materialize_to_parquet(
        ranked.where(col("rank") < min_support).select("basket", "item")
    )

    to_expand = skew_join(df, deferred, ["basket", "item"], "left_anti")
    candidates = checkpoint(
        generate_tiled_pairs(to_expand)
        .groupBy("a", "b")
        .agg(count("*").alias("n_expanded"))
    )
    probes = skew_join(
        symmetrise_edges(candidates.select("a", "b")),
        deferred.withColumnRenamed("item", "node"),
        "node",
    )
    probe_counts = (
        probes.join(
            skewed_rows.select("basket", col("item").alias("neighbour")),
            ["basket", "neighbour"],
            "left_semi",
        )
        .groupBy(
            least("node", "neighbour").alias("a"),
            greatest("node", "neighbour").alias("b"),
        )
        .agg(count_distinct("basket").alias("n_probed"))
    )
    return (
        candidates.join(probe_counts, ["a", "b"], "left")
        .select(
            "a", "b", (col("n_expanded") + zero_if_null("n_probed")).alias("n_baskets")
        )
        .where(col("n_baskets") >= min_support)
    )


def find_frequent_itemsets(df: DataFrame, min_support: int) -> DataFrame:
    """Return (items, n_baskets) for every sorted itemset of two or more items found in at least ``min_support`` baskets.

    Itemsets grow by one item per level. Within a basket, two frequent itemsets are combined only if they differ in just
    their last item (Zaki, "Scalable Algorithms for Association Mining", 2000), so the cost scales with the output size.
    """
    frequent_items = df.groupBy("item").count().where(col("count") >= min_support)
    pairs = find_frequent_pairs(
        checkpoint(skew_join(df, frequent_items, "item", "left_semi")), min_support
    )
    paired_items = pairs.select(explode(array("a", "b")).alias("item")).distinct()
    empty_prefix = array().cast("array<bigint>")
    occurrences = materialize_to_parquet(
        skew_join(df, paired_items, "item", "left_semi").withColumn(
            "stem", empty_prefix
        )
    )
    levels = []
    while not levels or not occurrences.isEmpty():
        candidates = generate_tiled_pairs(occurrences, ["basket", "stem"]).select(
            "basket",
            array_append("stem", col("a")).alias("stem"),
            col("b").alias("item"),
        )
        levels.append(
            materialize_to_parquet(
                candidates.groupBy("stem", "item")
                .count()
                .where(col("count") >= min_support)
            )
        )
        occurrences = materialize_to_parquet(
            skew_join(candidates, levels[-1], ["stem", "item"], "left_semi")
        )
    return union_all(levels).select(
        array_append("stem", col("item")).alias("items"),
        col("count").alias("n_baskets"),
    )


def count_neighbours(df: DataFrame) -> DataFrame:
    """Return (item, n_neighbours), the number of other items sharing a basket with each item. Items must be integers.

    Each basket is collected into an array, and the arrays are merged per item. Only hot items, whose arrays would be
    too large for one row, are exploded into pairs and spread across tasks. Skewed baskets are never collected.
    """
    regular_rows, skewed_rows = split_skewed_baskets(df)
    n_partitions = estimate_partition_count(df)
    baskets = (
        regular_rows.repartition(n_partitions, "basket")
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
    )
    neighbours = materialize_to_parquet(baskets.select("items")).withColumn(
        "item", explode("items")
    )
    hot_keys = HotKeys(neighbours, "item", weight=size("items"))
    neighbours = neighbours.select(
        "item", array_remove("items", col("item")).alias("others")
    )
    n_distinct = size(array_distinct(flatten(collect_list("others")))).cast("bigint")
    cold_counts = (
        hot_keys.omit(neighbours)
        .repartition(n_partitions, "item")
        .groupBy("item")
        .agg(n_distinct.alias("n_neighbours"))
    )
    hot_pairs = hot_keys.pick(neighbours).select(
        "item", explode_outer("others").alias("other")
    )
    counts = cold_counts.union(hot_pairs.groupBy("item").agg(count_distinct("other")))
    if skewed_rows.isEmpty():
        return counts
    return counts.join(skewed_rows, "item", "left_anti").union(
        _count_skewed_basket_neighbours(df, skewed_rows)
    )


def _count_skewed_basket_neighbours(df: DataFrame, skewed_rows: DataFrame) -> DataFrame:
    """Return (item, n_neighbours) for the items in skewed baskets.

    An item's largest basket is counted from its size alone. Its other baskets are merged as bitsets of 64 ids per row
    and contribute only the items missing from the largest one.
    """
    largest_baskets = checkpoint(
        skewed_rows.groupBy("item").agg(
            F.max(struct(col("count").alias("size"), "basket")).alias("home")
        )
    )
    bitsets = checkpoint(
        df.groupBy("basket", shiftright("item", 6).alias("word")).agg(
            bit_or(expr("shiftleft(1L, cast(item & 63 AS int))")).alias("bits")
        )
    )
    other_baskets = checkpoint(
        skew_join(df, largest_baskets, "item").where(
            col("basket") != col("home.basket")
        )
    )
    other_neighbours = (
        tiled_join(other_baskets, bitsets, "basket")
        .groupBy("item", col("home.basket").alias("basket"), "word")
        .agg(bit_or("bits").alias("met"))
    )
    extra_counts = (
        skew_join(other_neighbours, bitsets, ["basket", "word"], "left")
        .groupBy("item")
        .agg(
            F.sum(
                bit_count(col("met").bitwiseAND(bitwise_not(zero_if_null("bits"))))
            ).alias("n_added")
        )
    )
    return largest_baskets.join(extra_counts, "item", "left").select(
        "item", (col("home.size") - 1 + zero_if_null("n_added")).alias("n_neighbours")
    )
