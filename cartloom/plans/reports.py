"""Product and category reporting jobs for the shop owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartloom.operators import lifecycle, reports
from cartloom.plans import steps
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Source, open_shop
from cartloom.sources.store import Store


def product_statistics(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish sold and pending units per product as JSON, overwriting the previous report."""
    report = reports.product_statistics(open_shop(spark, source, verify=True))
    return Store(spark, target).publish("product_statistics", report, "json")


def category_statistics(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish all categories, ranked by delivered units, as JSON sorted by rank within and across files."""
    report = reports.category_statistics(open_shop(spark, source, verify=True))
    return Store(spark, target).publish(
        "category_statistics", report.orderBy("position"), "json"
    )


def refresh_product_statistics(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the target's product report from the command log, rewriting only changed products.

    Returns the products that now differ from the source's report, with their updated totals and deltas.
    """
    shop = open_shop(spark, source, verify=True)
    store = Store(spark, target)
    steps.seed_product_statistics(shop, store)
    has_changed = (col("sold") != 0) | (col("waiting") != 0)
    with store.commit() as commit:
        unit_deltas = steps.recount_orders(
            checkpoint(lifecycle.replay_log(shop)), shop, commit
        )
        product_deltas = checkpoint(
            reports.units_by_name(unit_deltas, shop.products).where(has_changed)
        )
        commit.add("product_totals", product_deltas, ["name"])
        commit.append("product_total_changes", product_deltas)
    net_deltas = (
        store.read("product_total_changes")
        .groupBy("name")
        .agg(F.sum("sold").alias("sold"), F.sum("waiting").alias("waiting"))
        .where(has_changed)
    )
    return store.read("product_totals").join(
        net_deltas.toDF("name", "sold_change", "waiting_change"), "name"
    )
