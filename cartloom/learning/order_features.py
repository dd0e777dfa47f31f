"""Order features shared by several models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cartloom.functions.dates import utc_date, utc_midnight
from cartloom.learning.models import log_size
from cartloom.sources.shop import Shop


def as_of(shop: Shop, cutoff: date) -> Shop:
    """Return the shop with only the orders created before the cut-off date."""
    return shop.replace(
        shop_orders=shop.shop_orders.where(col("created_at") < utc_midnight(cutoff))
    )


def with_order_sizes(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Add ``n_items`` and ``units``, which are null for orders without items."""
    sizes = order_items.groupBy("order_id").agg(
        count("*").alias("n_items"), F.sum("quantity").alias("units")
    )
    return orders.join(sizes, "order_id", "left")


def size_features() -> list[Column]:
    return [log_size("total"), log_size("n_items"), log_size("units")]


def weekday_features(timestamp_column: str) -> list[Column]:
    """One-hot encode the day of the week, dropping Monday as the reference category."""
    return [F.weekday(utc_date(timestamp_column)) == weekday for weekday in range(1, 7)]
