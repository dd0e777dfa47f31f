"""Streaming jobs for order requests: intake, category demand and live product statistics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit

from cartloom.distributed.joins import skew_join, union_all
from cartloom.distributed.key_sets import KeySet
from cartloom.functions.dates import period_start
from cartloom.functions.money import line_amount, to_wei
from cartloom.operators import intake, lifecycle, reports
from cartloom.operators.search import category_id_lists
from cartloom.plans import steps
from cartloom.sources.scratch import checkpoint, materialize_to_parquet
from cartloom.sources.shop import Shop, Source, open_shop
from cartloom.sources.store import Commit, Store
from cartloom.streaming.feeds import Feeds, demultiplex_batch, multiplex_streams
from cartloom.streaming.tracking import track_orders


def stream_order_intake(
    spark: SparkSession, source: Source, feeds: Feeds, target: str | None = None
) -> DataFrame:
    """Validate and price order requests as they arrive, routing them to accepted and rejected tables."""
    shop = open_shop(spark, source, verify=True)
    store = Store(spark, target)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        validated, products = _validate_requests(
            steps.pending_requests(batch, store, "orders"), shop.products
        )
        validated = checkpoint(validated)
        items = checkpoint(intake.price_items(validated, products))
        accepted = intake.with_totals(
            validated.where(col("error").isNull()), items, "seq"
        ).select(
            "seq",
            "ts",
            "email",
            "customer_address",
            "n_items",
            "total",
            to_wei(col("total")).alias("amount_wei"),
        )
        commit.append("accepted_orders", accepted)
        commit.append("accepted_order_items", items)
        commit.append("rejected_orders", intake.rejected_requests(validated, batch))

    feeds.follow(
        "order_intake", feeds.read(spark, "order_requests"), store, process_batch
    )
    processed_orders = union_all(
        [store.read("accepted_orders"), store.read("rejected_orders")]
    )
    return processed_orders.select("seq", "error", "n_items", "total", "amount_wei")


def stream_hourly_category_demand(
    spark: SparkSession, source: Source, feeds: Feeds, target: str | None = None
) -> DataFrame:
    """Aggregate accepted orders, units and amount per category and hour, using a catalog snapshot taken at startup."""
    shop = open_shop(spark, source, verify=True)
    store = Store(spark, target)
    catalog = materialize_to_parquet(
        category_id_lists(shop).drop("name").orderBy("product_id")
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        requests = store.unseen(batch, "seq", "counted_requests")
        validated, products = _validate_requests(requests, catalog)
        demand = (
            skew_join(
                intake.accepted_entries(validated),
                products.withColumnRenamed("price", "unit_price"),
                "product_id",
            )
            .withColumn("category_id", explode("category_ids"))
            .groupBy(
                period_start("ts", timedelta(hours=1)).alias("hour_start"),
                "category_id",
            )
            .agg(
                count_distinct("seq").alias("n_orders"),
                F.sum("quantity").alias("units"),
                F.sum(line_amount()).alias("amount"),
            )
        )
        commit.add("hourly_category_demand", demand, ["hour_start", "category_id"])
        commit.append("counted_requests", requests.select("seq").distinct())

    feeds.follow(
        "hourly_category_demand",
        feeds.read(spark, "order_requests"),
        store,
        process_batch,
    )
    return store.read("hourly_category_demand")


def stream_product_statistics(
    spark: SparkSession, source: Source, feeds: Feeds, target: str | None = None
) -> DataFrame:
    """Incrementally update the units sold and waiting per product from new order requests and commands."""
    shop = open_shop(spark, source, verify=True)
    store = Store(spark, target)
    # For a catch-up run over a few files, it is cheaper to skip the full scan of orders.
    lookup_shop = (
        _materialize_open_orders(shop)
        if feeds.interval is not None or "product_totals" not in store
        else shop
    )
    steps.seed_product_statistics(shop, store)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        tracked = track_orders(
            checkpoint(lifecycle.decode_commands(demultiplex_batch(batch, "commands"))),
            lookup_shop,
            commit,
        )
        requests = checkpoint(
            store.unseen(
                demultiplex_batch(batch, "requests"), "seq", "counted_requests"
            )
        )
        validated, _ = _validate_requests(requests, shop.products)
        request_deltas = (
            intake.accepted_entries(validated)
            .groupBy("product_id")
            .agg(lit(0).alias("sold"), F.sum("quantity").alias("waiting"))
        )
        status_deltas = steps.recount_orders(
            tracked.progress, lookup_shop, commit, tracked.orders
        )
        deltas = materialize_to_parquet(status_deltas.unionByName(request_deltas))
        affected_products = KeySet(deltas.select("product_id")).pick(shop.products)
        commit.add(
            "product_totals", reports.units_by_name(deltas, affected_products), ["name"]
        )
        commit.append("counted_requests", requests.select("seq").distinct())

    stream = multiplex_streams(
        commands=feeds.read(spark, "order_commands"),
        requests=feeds.read(spark, "order_requests"),
    )
    feeds.follow("product_statistics", stream, store, process_batch)
    return store.read("product_totals")


def _materialize_open_orders(shop: Shop) -> Shop:
    """Filter the shop to orders that can still change state and materialize them, so batches skip all other orders."""
    escrows = materialize_to_parquet(
        shop.escrows.where(lifecycle.can_advance("escrows"))
    )

    def filter_to_open_orders(df: DataFrame, *columns: str) -> DataFrame:
        return materialize_to_parquet(
            skew_join(df.select("order_id", *columns), escrows, "order_id", "left_semi")
        )

    return shop.replace(
        escrows=escrows,
        shop_orders=filter_to_open_orders(shop.shop_orders, "status"),
        order_items=filter_to_open_orders(shop.order_items, "product_id", "quantity"),
    )


def _validate_requests(
    requests: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a micro-batch's requests with their validation results, and the catalog rows they reference."""
    decoded = checkpoint(intake.decode_requests(requests))
    products = KeySet(intake.request_items(decoded).select("product_id")).pick(catalog)
    return intake.decide_requests(decoded, products), products
