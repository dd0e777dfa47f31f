"""Order ingestion and export jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartloom.functions.dates import utc_midnight
from cartloom.operators import intake, orders
from cartloom.plans import steps
from cartloom.sources.shop import Source, open_shop
from cartloom.sources.store import Store


def order_request_items(spark: SparkSession, source: Source) -> DataFrame:
    """Explode order requests into items with their positions, distinguishing missing, null and mistyped values."""
    return intake.request_items(
        intake.decode_requests(open_shop(spark, source).order_requests)
    )


def order_request_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first validation error for each order request, or null if it is accepted."""
    return intake.decided_log(open_shop(spark, source)).select("seq", "error")


def price_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Price the items of every accepted order request from the current catalog."""
    shop = open_shop(spark, source)
    return intake.price_items(intake.decided_log(shop), shop.products)


def place_orders(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Create orders, items and escrows from order requests, publish the three tables, and return the new orders.

    Orders are assigned the next available ids in ``seq`` order and use current prices. Invalid requests are written
    to ``rejected_order_requests`` with their body and error message.
    """
    shop = open_shop(spark, source, verify=True)
    store = Store(spark, target)
    with store.commit() as commit:
        steps.place_orders(shop.order_requests, shop, commit)

    accepted_requests = store.read("accepted_order_requests")
    is_new = col("order_id") >= accepted_requests.agg(F.min("order_id")).first()[0]
    new_orders, new_items, new_escrows = (
        store.read(name, where=is_new)
        for name in ("shop_orders", "order_items", "escrows")
    )
    return (
        intake.with_totals(
            accepted_requests.join(new_orders, "order_id"), new_items, "order_id"
        )
        .join(new_escrows, "order_id")
        .select(
            "order_id",
            "seq",
            "created_at",
            "email",
            "status",
            "n_items",
            "total",
            "customer_address",
            "amount_wei",
        )
    )


def order_history(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    email: str | None = None,
) -> DataFrame:
    """Publish one nested JSON document per order, optionally filtered by customer email."""
    history = orders.order_history(open_shop(spark, source, verify=True), email)
    return Store(spark, target).publish("order_history", history, "json")


def orders_to_deliver(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the delivery queue as JSON records of ``id`` and ``email``, overwriting the previous queue."""
    queue = orders.orders_to_deliver(open_shop(spark, source, verify=True).shop_orders)
    published = Store(spark, target).publish(
        "orders_to_deliver", queue.withColumnRenamed("order_id", "id"), "json"
    )
    return published.withColumnRenamed("id", "order_id")


def order_lines_table(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Publish denormalized order lines partitioned by month, and orphaned items with no matching order or product.

    If ``month`` is given (e.g. 2024-03), only that partition is rebuilt.
    """
    shop = open_shop(spark, source, verify=True)
    store = Store(spark, target)
    with store.commit() as commit:
        if month is None:
            selected_orders = shop.shop_orders
            commit.replace("rejected_order_items", orders.orphaned_items(shop))
        else:
            start = datetime.strptime(month, "%Y-%m").date()
            end = (start + timedelta(days=31)).replace(day=1)
            month, created_at = f"{start:%Y-%m}", col("created_at")
            selected_orders = shop.shop_orders.where(
                (created_at >= utc_midnight(start)) & (created_at < utc_midnight(end))
            )
        lines = orders.order_lines(shop.order_items, selected_orders, shop.products)
        commit.replace_partitions("order_lines", lines, "order_month", only=month)
    return store.read("order_lines")
