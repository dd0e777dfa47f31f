"""Views of the stored orders: nested order history, the delivery queue and denormalized order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    sort_array,
    struct,
    transform,
)

from cartloom.distributed.joins import skew_join
from cartloom.distributed.key_sets import KeySet
from cartloom.functions.dates import format_month, utc_date, format_utc_timestamp
from cartloom.functions.money import line_amount
from cartloom.functions.rules import first_match
from cartloom.operators.search import product_category_lists
from cartloom.sources.scratch import materialize_to_parquet
from cartloom.sources.shop import Shop
from cartloom.terms import CREATED


def order_history(shop: Shop, email: str | None = None) -> DataFrame:
    """Return one nested row per order, optionally for one customer, with products sorted by name at the prices paid."""
    orders, items = shop.shop_orders, shop.order_items
    if email is not None:
        orders = orders.where(lower("email") == lower(lit(email)))
        items = materialize_to_parquet(items.join(orders, "order_id", "left_semi"))
        product_ids = KeySet(items.select("product_id"))
        shop = shop.replace(
            **{
                name: product_ids.pick(shop[name])
                for name in ("products", "product_categories")
            }
        )
    catalog = product_category_lists(shop).select("product_id", "name", "categories")
    sorted_items = sort_array(
        collect_list(
            struct("name", "product_id", "categories", "unit_price", "quantity")
        )
    )
    products = transform(
        sorted_items,
        lambda item: struct(
            item["categories"].alias("categories"),
            item["name"].alias("name"),
            item["unit_price"].alias("price"),
            item["quantity"].alias("quantity"),
        ),
    )
    products_by_order = (
        skew_join(items, catalog, "product_id")
        .groupBy("order_id")
        .agg(products.alias("products"))
    )
    return orders.join(products_by_order, "order_id", "left").select(
        "order_id",
        coalesce("products", array()).alias("products"),
        col("total").alias("price"),
        "status",
        format_utc_timestamp("created_at").alias("timestamp"),
    )


def orders_to_deliver(orders: DataFrame) -> DataFrame:
    """Return (order_id, email) for orders that have not been picked up, regardless of payment."""
    return orders.where(col("status") == CREATED).select("order_id", "email")


def order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Join items to their order and product attributes, dropping items for which either is missing."""
    return skew_join(items.join(orders, "order_id"), products, "product_id").select(
        "order_id",
        "product_id",
        "name",
        "email",
        "status",
        "created_at",
        "unit_price",
        "quantity",
        line_amount().alias("amount"),
        format_month(utc_date("created_at")).alias("order_month"),
    )


def orphaned_items(shop: Shop) -> DataFrame:
    """Return the items that ``order_lines`` drops, with a ``reason`` column."""
    orders = shop.shop_orders.select("order_id", lit(True).alias("has_order"))
    products = shop.products.select("product_id", lit(True).alias("has_product"))
    reason = first_match(
        (col("has_order").isNull(), "missing_order"),
        (col("has_product").isNull(), "missing_product"),
    )
    return (
        shop.order_items.join(products, "product_id", "left")
        .join(orders, "order_id", "left")
        .select(*shop.order_items.columns, reason.alias("reason"))
        .where(col("reason").isNotNull())
    )
