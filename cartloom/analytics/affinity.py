"""Market basket analysis. A basket is the set of catalog products in an existing order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    count,
    lit,
    lower,
    size,
    sqrt,
)

from cartloom.distributed.baskets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    count_neighbours,
)
from cartloom.distributed.communities import louvain
from cartloom.distributed.joins import skew_join
from cartloom.distributed.page_rank import page_rank
from cartloom.distributed.similarity import find_similar_items
from cartloom.functions.rules import zero_if_null
from cartloom.operators.reports import ordered_items
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop

_WEIGHT_SCALE = 1_000_000


def get_basket_items(shop: Shop) -> DataFrame:
    """Return order and product ids as (basket, item) rows, regardless of order status or quantity."""
    return checkpoint(
        shop.order_items.join(shop.products, "product_id", "left_semi")
        .join(shop.shop_orders, "order_id", "left_semi")
        .select(col("order_id").alias("basket"), col("product_id").alias("item"))
    )


def get_distinct_purchases(shop: Shop) -> DataFrame:
    """Return distinct (email, product_id) pairs for existing orders and products, with emails lower-cased."""
    purchases = (
        ordered_items(shop)
        .select(lower("email").alias("email"), "product_id")
        .distinct()
    )
    return purchases.join(shop.products, "product_id", "left_semi")


def find_co_purchased_pairs(shop: Shop, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with lift and confidence in both directions.

    ``confidence_ab`` is the fraction of orders containing a that also contain b. ``lift`` is the ratio of observed
    co-occurrences to those expected if the products were independent.
    """
    basket_items = get_basket_items(shop)
    n_baskets = float(basket_items.select("basket").distinct().count())
    item_counts = checkpoint(basket_items.groupBy("item").count())
    pairs = find_frequent_pairs(basket_items, min_orders)
    for side in "ab":
        pairs = skew_join(pairs, item_counts.toDF(side, f"n_{side}"), side)
    pair_count = col("n_baskets")
    return pairs.select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        pair_count.alias("n_orders"),
        (pair_count / col("n_a")).alias("confidence_ab"),
        (pair_count / col("n_b")).alias("confidence_ba"),
        (pair_count * n_baskets / (col("n_a").cast("double") * col("n_b"))).alias(
            "lift"
        ),
    )


def frequent_product_sets(
    shop: Shop, min_orders: int = 10, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find itemsets of two or more products in at least ``min_orders`` baskets and ``min_support`` of all baskets."""
    basket_items = get_basket_items(shop)
    min_baskets = max(
        min_orders,
        math.ceil(basket_items.select("basket").distinct().count() * min_support),
    )
    return find_frequent_itemsets(basket_items, min_baskets).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("n_products"),
        col("n_baskets").alias("n_orders"),
    )


def product_centrality(
    shop: Shop, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank and degree in the co-purchase graph.

    Each edge is weighted by the number of orders containing both products. The scores sum to 1.
    """
    basket_items = get_basket_items(shop)
    scores = page_rank(
        shop.products.select(col("product_id").alias("item")),
        basket_items,
        iterations,
        damping,
    )
    return scores.join(count_neighbours(basket_items), "item", "left").select(
        col("item").alias("product_id"),
        "score",
        zero_if_null("n_neighbours").alias("n_neighbours"),
    )


def product_communities(
    shop: Shop, min_orders: int = 3, min_lift: float = 2.0
) -> DataFrame:
    """Assign every product to a Louvain community, returning (product_id, name, community_id, community_size).

    Only pairs with a lift of at least ``min_lift`` get an edge, and its weight grows with the overlap of their orders.
    This prevents a best seller from merging the whole catalog into one community. Products with no edges form
    singleton communities.
    """
    cosine_similarity = sqrt(col("confidence_ab") * col("confidence_ba"))
    edges = (
        find_co_purchased_pairs(shop, min_orders)
        .where(col("lift") >= min_lift)
        .select(
            col("product_a").alias("a"),
            col("product_b").alias("b"),
            ceil(cosine_similarity * (col("n_orders") - 1) * _WEIGHT_SCALE).alias(
                "weight"
            ),
        )
    )
    labels = checkpoint(louvain(edges).withColumnRenamed("node", "product_id"))
    communities = labels.groupBy("label").agg(
        F.min("product_id").alias("first_id"), count("*").alias("size")
    )
    return shop.products.join(
        skew_join(labels, communities, "label"), "product_id", "left"
    ).select(
        "product_id",
        "name",
        coalesce("first_id", "product_id").alias("community_id"),
        coalesce("size", lit(1)).alias("community_size"),
    )


def approx_similar_products(
    shop: Shop, min_buyers: int = 5, min_similarity: Fraction = Fraction(3, 10)
) -> DataFrame:
    """Find product pairs whose buyer sets meet the Jaccard similarity threshold, comparing buyers by 64-bit hash."""
    buyers = get_distinct_purchases(shop).select(
        col("product_id").alias("item"), col("email").alias("member")
    )
    return find_similar_items(buyers, min_buyers, min_similarity).toDF(
        "product_a", "product_b", "similarity"
    )
