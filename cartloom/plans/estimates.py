"""Approximate analytics jobs for metrics that are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.analytics import affinity, estimates
from cartloom.sources.shop import Source, open_shop
from cartloom.sources.store import Store


def approx_category_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct customers per category."""
    return estimates.approx_category_buyers(open_shop(spark, source))


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and status."""
    return estimates.approx_order_value_quantiles(open_shop(spark, source))


def approx_frequent_search_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Find the most frequent search terms, with approximate counts."""
    return estimates.approx_frequent_search_terms(open_shop(spark, source))


def approx_category_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the category report from a deterministic 10% sample of orders."""
    return estimates.approx_category_statistics(open_shop(spark, source))


def approx_similar_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of products bought by largely the same customers."""
    return affinity.approx_similar_products(open_shop(spark, source))


def approx_rolling_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish daily customer sketches and use them to estimate daily, weekly and monthly active customers."""
    sketches = estimates.daily_customer_sketches(open_shop(spark, source, verify=True))
    return estimates.estimate_rolling_customers(
        Store(spark, target).publish("daily_customer_sketches", sketches)
    )
