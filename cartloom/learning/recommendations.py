"""Per-customer product recommendations based on association rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
)

from cartloom.analytics.affinity import get_basket_items, get_distinct_purchases
from cartloom.distributed.baskets import find_frequent_pairs
from cartloom.distributed.graphs import symmetrise_edges
from cartloom.distributed.hot_keys import HotKeys, estimate_partition_count
from cartloom.distributed.joins import skew_join, union_all
from cartloom.distributed.ordering import with_row_numbers
from cartloom.functions.rules import zero_if_null
from cartloom.learning.order_features import as_of
from cartloom.sources.scratch import checkpoint, materialize_to_parquet
from cartloom.sources.shop import Shop

_MIN_SHARED_ORDERS = 3
_PRIOR_ORDERS = 10
# Kept low because each purchase explodes into several candidate rows.
_SLICES_PER_TASK = 2


def recommend_products(
    shop: Shop, cutoff: date, top_n: int = 10, min_confidence: float = 0.02
) -> DataFrame:
    """Recommend products not yet purchased to every customer who ordered before the cut-off.

    Returns (email, position, product_id, score).

    A candidate's score is the summed confidence of the rules linking it to the customer's purchases. A product's
    confidences sum to less than its average basket size, so few rules reach ``min_confidence`` and no customer is
    scored against the whole catalog. Lists shorter than ``top_n`` are padded with best sellers at score 0.
    """
    history = as_of(shop, cutoff)
    purchases = checkpoint(get_distinct_purchases(history))
    rules = _find_co_purchased_products(history, min_confidence)
    hot_customers = HotKeys(purchases, "email")
    n_partitions = estimate_partition_count(purchases, _SLICES_PER_TASK)
    # Aggregation and ranking share one shuffle by customer. Only hot keys are aggregated across partitions.
    purchases_with_rules = [
        skew_join(
            hot_customers.omit(purchases), rules, "product_id", "left"
        ).repartition(n_partitions, "email"),
        skew_join(hot_customers.pick(purchases), rules, "product_id", "left"),
    ]
    recommendations = checkpoint(
        union_all(
            _top_n_per_customer(
                _score_candidates(df), top_n, desc("score"), "product_id"
            )
            for df in purchases_with_rules
        )
    )
    candidates = union_all(
        [
            recommendations,
            _get_fallback_best_sellers(
                recommendations, purchases, shop.products, top_n
            ),
        ]
    )
    ranked = _top_n_per_customer(
        candidates, top_n, desc("score"), "sales_rank", "product_id"
    )
    return ranked.select("email", "position", "product_id", "score")


def _find_co_purchased_products(shop: Shop, min_confidence: float) -> DataFrame:
    """Find products frequently ordered together, returning (product_id, companion_ids, n_shared, n_orders).

    A rule's confidence is its ``n_shared`` entry divided by ``n_orders``. Counts take less storage than the ratios.
    """
    basket_items = get_basket_items(shop)
    frequencies = basket_items.groupBy(col("item").alias("node")).agg(
        (count("*") + _PRIOR_ORDERS).alias("n_orders")
    )
    return materialize_to_parquet(
        skew_join(
            symmetrise_edges(find_frequent_pairs(basket_items, _MIN_SHARED_ORDERS)),
            frequencies,
            "node",
        )
        .where(col("n_baskets") / col("n_orders") >= min_confidence)
        .groupBy("node", "n_orders")
        .agg(sort_array(collect_list(struct("n_baskets", "neighbour"))).alias("rules"))
        .select("node", "rules.neighbour", "rules.n_baskets", "n_orders")
        .toDF("product_id", "companion_ids", "n_shared", "n_orders")
    )


def _score_candidates(purchases_with_rules: DataFrame) -> DataFrame:
    """Sum rule confidences into (email, product_id, score), excluding products the customer already purchased."""
    candidate_ids = concat(array("product_id"), coalesce("companion_ids", array()))
    confidence = get("n_shared", col("place") - 1) / col("n_orders")
    return (
        purchases_with_rules.select(
            "email",
            "n_shared",
            "n_orders",
            posexplode(candidate_ids).alias("place", "candidate"),
        )
        .groupBy("email", col("candidate").alias("product_id"))
        .agg(
            F.round(F.sum(confidence), 9).alias("score"),
            bool_or(col("place") == 0).alias("is_bought"),
        )
        .where(~col("is_bought") | (col("email").isNull() & col("score").isNotNull()))
        .drop("is_bought")
    )


def _get_fallback_best_sellers(
    recommendations: DataFrame, purchases: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return best sellers to pad incomplete lists, drawn from the first ``top_n`` plus one extra per purchase."""
    buyer_counts = products.join(
        purchases.groupBy("product_id").count(), "product_id", "left"
    ).select("product_id", "count")
    best_sellers = with_row_numbers(
        buyer_counts, "sales_rank", [-zero_if_null("count"), "product_id"]
    )
    underfilled = checkpoint(
        skew_join(
            purchases,
            recommendations.where(col("position") == top_n),
            "email",
            "left_anti",
        )
    )
    sales_rank = explode(sequence(lit(1), lit(top_n)))
    top_ranks = (
        underfilled.select("email").distinct().withColumn("sales_rank", sales_rank)
    )
    extra_ranks = with_row_numbers(
        underfilled, "sales_rank", ["product_id"], ["email"], first=top_n + 1
    ).drop("product_id")
    return (
        skew_join(top_ranks.unionByName(extra_ranks), best_sellers, "sales_rank")
        .join(
            union_all([underfilled, recommendations]),
            ["email", "product_id"],
            "left_anti",
        )
        .select("email", "product_id", "sales_rank", lit(0.0).alias("score"))
    )


def _top_n_per_customer(
    df: DataFrame, top_n: int, *order_by: Column | str
) -> DataFrame:
    """Return each customer's top rows with their ``position``. Spark applies the limit per task before shuffling."""
    position = row_number().over(Window.partitionBy("email").orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= top_n)
