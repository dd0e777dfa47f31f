"""The owner's product and category sales reports, and the joins they share with other jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartloom.distributed.joins import skew_join
from cartloom.distributed.ordering import with_row_numbers
from cartloom.functions.money import line_amount
from cartloom.functions.rules import zero_if_null, sum_where
from cartloom.sources.shop import Shop
from cartloom.terms import COMPLETE, CREATED


def ordered_items(shop: Shop) -> DataFrame:
    """Join order items to their stored orders. Products are joined later, after aggregation."""
    return shop.order_items.join(shop.shop_orders, "order_id")


def delivered_sales(shop: Shop) -> DataFrame:
    """Return (product_id, name, sold, revenue) for the stored products in completed orders."""
    return (
        ordered_items(shop)
        .where(col("status") == COMPLETE)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("sold"), F.sum(line_amount()).alias("revenue"))
        .join(shop.products.select("product_id", "name"), "product_id")
    )


def product_units(shop: Shop) -> DataFrame:
    """Return (product_id, sold, waiting) for every product id that was ever ordered.

    Units of an order in delivery count in neither column, but the product must still appear in the report, so orders
    must not be filtered by status.
    """
    status = col("status")
    return (
        ordered_items(shop)
        .groupBy("product_id")
        .agg(
            sum_where(status == COMPLETE, "quantity").alias("sold"),
            sum_where(status == CREATED, "quantity").alias("waiting"),
        )
    )


def product_statistics(shop: Shop, units: DataFrame | None = None) -> DataFrame:
    """Return (name, sold, waiting) for every product ever ordered, using precomputed ``product_units`` if provided."""
    return units_by_name(product_units(shop) if units is None else units, shop.products)


def units_by_name(units: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate (product_id, sold, waiting) by product name, dropping ids that are missing from ``products``."""
    return (
        units.join(products, "product_id")
        .groupBy("name")
        .agg(F.sum("sold").alias("sold"), F.sum("waiting").alias("waiting"))
    )


def compute_unit_deltas(status_changes: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute the report's (product_id, sold, waiting) deltas from (order_id, old_status, status) changes."""

    def compute_delta(status: str) -> Column:
        added_units = sum_where(col("status") == status, "quantity")
        return added_units - sum_where(col("old_status") == status, "quantity")

    return (
        skew_join(order_items, status_changes, "order_id")
        .groupBy("product_id")
        .agg(
            compute_delta(COMPLETE).alias("sold"),
            compute_delta(CREATED).alias("waiting"),
        )
    )


def category_units(shop: Shop, units: DataFrame | None = None) -> DataFrame:
    """Return (category_id, name, delivered_count) for every category. A product's units count in full for each link."""
    sales = (
        delivered_sales(shop)
        if units is None
        else units.join(shop.products, "product_id")
    )
    delivered_counts = (
        skew_join(
            shop.product_categories, sales.select("product_id", "sold"), "product_id"
        )
        .groupBy("category_id")
        .agg(F.sum("sold").alias("delivered_count"))
    )
    return shop.categories.join(delivered_counts, "category_id", "left").select(
        "category_id", "name", zero_if_null("delivered_count").alias("delivered_count")
    )


def rank_categories(units: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Add a ``position`` column, ranking by delivered units descending, then name in code point order, then id."""
    return with_row_numbers(
        units, "position", [-col("delivered_count"), "name", "category_id"], group_by
    )


def category_statistics(shop: Shop, units: DataFrame | None = None) -> DataFrame:
    """Return (category_id, position, name, delivered_count), ranking all categories, including those without sales.

    Pass precomputed ``product_units`` as ``units`` to avoid scanning orders and items.
    """
    return rank_categories(category_units(shop, units)).select(
        "category_id", "position", "name", "delivered_count"
    )
