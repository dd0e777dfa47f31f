"""Quick answers from sketches and samples, where the exact ones would shuffle far more."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    lower,
    pmod,
    sequence,
    sqrt,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from cartloom.analytics.searches import get_searches_with_name_term
from cartloom.distributed.joins import skew_join
from cartloom.functions.dates import format_month, utc_date, utc_month
from cartloom.functions.rules import zero_if_null
from cartloom.operators.reports import ordered_items
from cartloom.operators.search import category_id_lists
from cartloom.schemas import MONEY
from cartloom.sources.shop import Shop
from cartloom.terms import COMPLETE

# Theta sketches of 2^14 hashes take 128 KiB and have a standard error of 0.8 percent. Unlike HyperLogLog, their
# estimate depends only on the set of values, not on repeats or on the order of the rows.
_SKETCH_BITS = 14
_ROLLING_WINDOW_DAYS = (1, 7, 30)
# A KLL sketch of this size errs by about 0.04 percent in rank.
_QUANTILE_SKETCH_SIZE = 8192
_PERCENTILES = (50, 90, 99)
_MAX_TRACKED_TERMS = 10_000


def approx_category_buyers(shop: Shop) -> DataFrame:
    """(category_id, buyers): an estimate of the distinct customers who ordered from each category."""
    orders = shop.shop_orders.select(
        "order_id", xxhash64(lower("email")).alias("customer")
    )
    estimates = (
        skew_join(
            shop.order_items.join(orders, "order_id"),
            category_id_lists(shop),
            "product_id",
        )
        .select(explode("category_ids").alias("category_id"), "customer")
        .groupBy("category_id")
        .agg(
            theta_sketch_estimate(theta_sketch_agg("customer", _SKETCH_BITS)).alias(
                "buyers"
            )
        )
    )
    return shop.categories.join(estimates, "category_id", "left").select(
        "category_id", zero_if_null("buyers").alias("buyers")
    )


def daily_customer_sketches(shop: Shop) -> DataFrame:
    """(day, sketch): a summary of bounded size of each day's customers."""
    return shop.shop_orders.groupBy(utc_date("created_at").alias("day")).agg(
        theta_sketch_agg(xxhash64(lower("email")), _SKETCH_BITS).alias("sketch")
    )


def estimate_rolling_customers(sketches: DataFrame) -> DataFrame:
    """For every day, estimates of the distinct customers of the last 1, 7 and 30 days, from the daily sketches."""

    def customers(n_days: int) -> Column:
        merged = theta_union_agg(
            when(col("days_later") < n_days, col("sketch")), _SKETCH_BITS
        )
        return theta_sketch_estimate(merged).alias(f"customers_{n_days}d")

    estimates = (
        sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(max(_ROLLING_WINDOW_DAYS) - 1)))
        )
        .groupBy(date_add("day", "days_later").alias("day"))
        .agg(*map(customers, _ROLLING_WINDOW_DAYS))
    )
    calendar = sketches.select(
        explode(sequence(F.min("day"), F.max("day"))).alias("day")
    )
    return calendar.join(estimates, "day", "left").fillna(0)


def approx_order_value_quantiles(shop: Shop) -> DataFrame:
    """The median and upper percentiles of order totals per month and status, each a stored total of nearly that rank.

    The sketch holds whole cents, because ``percentile_approx`` would pass large totals through a double.
    """
    sketch = kll_sketch_agg_bigint(
        (col("total") * 100).cast("bigint"), _QUANTILE_SKETCH_SIZE
    )

    def percentile(percent: int) -> Column:
        cents = kll_sketch_get_quantile_bigint("sketch", lit(percent / 100))
        return (cents * lit(Decimal("0.01"))).cast(MONEY).alias(f"p{percent}")

    return (
        shop.shop_orders.groupBy(utc_month("created_at").alias("month"), "status")
        .agg(count("*").alias("n_orders"), sketch.alias("sketch"))
        .select(
            format_month("month").alias("month"),
            "status",
            "n_orders",
            *map(percentile, _PERCENTILES),
        )
    )


def approx_frequent_search_terms(shop: Shop, min_share: float = 0.005) -> DataFrame:
    """The terms of at least ``min_share`` of all searches with a term, from one frequent-items sketch.

    Its counts err by less than 0.04 percent of the searches. The bar is lowered by that much, so none is missed.
    """
    lowered_share = min_share - 4 / _MAX_TRACKED_TERMS
    top_terms = expr(
        f"approx_top_k(term, {math.ceil(2 / lowered_share)}, {_MAX_TRACKED_TERMS})"
    )
    return (
        get_searches_with_name_term(shop.search_requests)
        .agg(top_terms.alias("top_terms"), count("*").alias("all_searches"))
        .select("all_searches", inline("top_terms"))
        .where(col("count") >= lowered_share * col("all_searches"))
        .select(col("item").alias("term"), col("count").alias("n_searches"))
    )


def approx_category_statistics(shop: Shop, one_in: int = 10) -> DataFrame:
    """Delivered units per category, scaled up from a sample of whole orders, with the estimate's standard error.

    A hash of the order id picks the sample, so it is repeatable and thins out both sides of the join at the scan.
    """
    is_sampled = pmod(xxhash64("order_id"), lit(one_in)) == 0
    sampled_items = ordered_items(shop).where(is_sampled & (col("status") == COMPLETE))
    links = shop.product_categories.join(shop.products, "product_id", "left_semi")
    sums = (
        skew_join(sampled_items, links, "product_id")
        .groupBy("category_id", "order_id")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("category_id")
        .agg(F.sum("units").alias("units"), F.sum(col("units") ** 2).alias("squares"))
    )
    return shop.categories.join(sums, "category_id", "left").select(
        "category_id",
        (one_in * zero_if_null("units")).alias("estimate"),
        sqrt(one_in * (one_in - 1) * zero_if_null("squares")).alias("standard_error"),
    )
