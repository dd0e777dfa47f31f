"""Revenue, rankings and prices over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    lag,
    lit,
    log,
    make_ym_interval,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from cartloom.analytics.days import fill_missing_days, trailing_days_window
from cartloom.distributed.hot_keys import SALT_COLUMN, HotKeys, estimate_partition_count
from cartloom.distributed.joins import skew_join, union_all
from cartloom.distributed.ordering import (
    last_before,
    sum_before,
    with_preceding_aggregates,
)
from cartloom.functions.dates import format_month, utc_date, utc_month
from cartloom.functions.money import line_amount, to_money_total
from cartloom.functions.rules import first_match, zero_if_null, sum_where
from cartloom.operators.lifecycle import replay_log
from cartloom.operators.reports import (
    category_units,
    delivered_sales,
    ordered_items,
    rank_categories,
)
from cartloom.operators.search import category_id_lists, category_links
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop
from cartloom.terms import COMPLETE, DELIVER

ALL = "ALL"
UNCATEGORISED = "NONE"


def daily_revenue(shop: Shop) -> DataFrame:
    """Compute daily order counts and revenue, with 7-day rolling and cumulative revenue.

    Every day between the first and last order has a row. Revenue is the sum of stored order totals regardless of
    status; ``completed_revenue`` includes only delivered orders.
    """
    daily_totals = shop.shop_orders.groupBy(utc_date("created_at").alias("day")).agg(
        count("*").alias("n_orders"),
        F.sum("total").alias("revenue"),
        sum_where(col("status") == COMPLETE, "total").alias("completed_revenue"),
    )
    return fill_missing_days(daily_totals).select(
        "day",
        zero_if_null("n_orders").alias("n_orders"),
        to_money_total("revenue").alias("revenue"),
        to_money_total("completed_revenue").alias("completed_revenue"),
        to_money_total(F.sum("revenue").over(trailing_days_window(7))).alias(
            "revenue_7d"
        ),
        to_money_total(F.sum("revenue").over(trailing_days_window())).alias(
            "revenue_to_date"
        ),
    )


def category_sales_rollup(shop: Shop) -> DataFrame:
    """Aggregate delivered units, revenue and orders by category and month, with subtotals labelled ``ALL``.

    ``category`` is the category id as a string, or ``NONE`` for uncategorised products. An item counts in full towards
    each of its product's distinct categories.

    Categories overlap, so ``ALL`` is aggregated from the items as an extra category to avoid double counting. Each
    order belongs to one month, so subtotals across months are simple sums. Labelled items are repartitioned by order
    id, which keeps the per-order aggregation local to each partition and avoids skew from best sellers.
    """
    category_ids = col("category_ids")
    base_labels = when(
        size(category_ids) > 0, category_ids.cast("array<string>")
    ).otherwise(lit([UNCATEGORISED]))
    labels = category_id_lists(shop).select(
        "product_id", array_append(base_labels, ALL).alias("labels")
    )
    hot_keys = HotKeys(shop.order_items, "product_id")
    n_partitions = estimate_partition_count(shop.order_items)
    join_keys = ["product_id", SALT_COLUMN]
    salted_items = hot_keys.scatter(shop.order_items, "order_id").repartition(
        n_partitions, *join_keys
    )
    labelled_items = salted_items.join(
        hot_keys.replicate(labels).repartition(n_partitions, *join_keys), join_keys
    )
    repartitioned_shop = shop.replace(
        order_items=labelled_items.repartition(n_partitions, "order_id"),
        shop_orders=shop.shop_orders.repartition(n_partitions, "order_id"),
    )
    monthly_totals = (
        ordered_items(repartitioned_shop)
        .where(col("status") == COMPLETE)
        .withColumn("month", utc_month("created_at"))
        .withColumn("category", explode("labels"))
        .groupBy("category", "month", "order_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("revenue"))
        .groupBy("category", "month")
        .agg(
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
            count("*").alias("n_orders"),
        )
    )
    return (
        monthly_totals.groupingSets(
            [["category", "month"], ["category"]], "category", "month"
        )
        .agg(*[F.sum(name).alias(name) for name in ("units", "revenue", "n_orders")])
        .withColumn("month", coalesce(format_month("month"), lit(ALL)))
    )


def top_products_per_category(shop: Shop, places: int = 5) -> DataFrame:
    """Return each category's top products by delivered units. Spark applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy("category_id").orderBy(desc("sold"), "product_id")
    return (
        skew_join(
            category_links(shop),
            delivered_sales(shop).where(col("sold") > 0),
            "product_id",
        )
        .select(
            "category_id",
            row_number().over(rank_window).alias("position"),
            "product_id",
            "name",
            "sold",
        )
        .where(col("position") <= places)
    )


def product_revenue_classes(
    shop: Shop, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class, ranking by delivered revenue and breaking ties by id.

    A product is class A if higher-ranked products account for less than ``a_percent`` of revenue, B if less than
    ``b_percent``, and C otherwise. Products with no revenue are always C.
    """
    revenues = checkpoint(
        shop.products.join(delivered_sales(shop), "product_id", "left").select(
            "product_id", to_money_total("revenue").alias("revenue")
        )
    )
    total_revenue = revenues.agg(F.sum("revenue")).scalar()
    revenue_class = first_match(
        (col("revenue") <= 0, "C"),
        (col("earlier_revenue") * 100 < total_revenue * a_percent, "A"),
        (col("earlier_revenue") * 100 < total_revenue * b_percent, "B"),
    ).otherwise("C")
    ranked = with_preceding_aggregates(
        revenues,
        [-col("revenue"), "product_id"],
        n_earlier=sum_before(lit(1)),
        earlier_revenue=sum_before("revenue"),
    )
    return ranked.select(
        "product_id",
        "revenue",
        (col("n_earlier") + 1).alias("position"),
        to_money_total(col("earlier_revenue") + col("revenue")).alias(
            "cumulative_revenue"
        ),
        revenue_class.alias("revenue_class"),
    )


def unsold_products(shop: Shop, min_idle_days: int = 90) -> DataFrame:
    """Find products never ordered, or last ordered at least ``min_idle_days`` before the shop's latest order.

    Unlike the product report, this includes never-ordered products, with null ``last_ordered_at`` and ``idle_days``.
    """
    as_of_date = shop.shop_orders.agg(utc_date(F.max("created_at"))).scalar()
    last_orders = (
        ordered_items(shop)
        .groupBy("product_id")
        .agg(F.max("created_at").alias("last_ordered_at"))
    )
    idle_days = datediff(as_of_date, utc_date("last_ordered_at"))
    return (
        shop.products.join(last_orders, "product_id", "left")
        .select("product_id", "name", "last_ordered_at", idle_days.alias("idle_days"))
        .where(col("idle_days").isNull() | (col("idle_days") >= min_idle_days))
    )


def product_price_history(shop: Shop) -> DataFrame:
    """Build an SCD Type 2 price history, with one row per product and run of consecutive orders at the same price.

    Order items are the only source of historical prices. Each period ends at the first order of the next, and the
    latest has a null ``valid_to``. ``price_gap`` is the period's price minus the current price.

    The first pass scans all items for price changes and the cumulative units sold before each. The second scans those
    changes plus one end marker per product, so that each row emits the period it closes.
    """
    sort_cols = ["created_at", "order_id"]
    items = checkpoint(
        ordered_items(shop).select("product_id", *sort_cols, "unit_price", "quantity")
    )
    price_changes = (
        with_preceding_aggregates(
            items,
            sort_cols,
            ["product_id"],
            price_before=last_before("unit_price"),
            units_before=sum_before("quantity"),
        )
        .where(~col("unit_price").eqNullSafe(col("price_before")))
        .select(
            "product_id",
            lit(False).alias("is_closing"),
            *sort_cols,
            "unit_price",
            "units_before",
        )
    )
    end_markers = items.groupBy("product_id").agg(
        lit(True).alias("is_closing"), F.sum("quantity").alias("units_before")
    )
    periods = with_preceding_aggregates(
        union_all([price_changes, end_markers]),
        ["is_closing", *sort_cols],
        ["product_id"],
        period=sum_before(lit(1)),
        opening=last_before(struct("unit_price", "created_at", "units_before")),
    ).where(col("period") > 0)
    return skew_join(periods, shop.products, "product_id").select(
        "product_id",
        "period",
        "opening.unit_price",
        col("opening.created_at").alias("valid_from"),
        col("created_at").alias("valid_to"),
        (col("units_before") - col("opening.units_before")).alias("units"),
        to_money_total(col("opening.unit_price") - col("price")).alias("price_gap"),
    )


def category_rank_history(shop: Shop) -> DataFrame:
    """Rank categories at the end of each month covered by the command log, with the month-over-month rank change.

    An order is included from the month in which its delivery is accepted. The first month is compared with the category
    report for the stored tables.
    """
    month_range = shop.order_commands.agg(
        utc_month(F.min("ts")), utc_month(F.max("ts"))
    ).first()
    first_month, last_month = (lit(month).cast("date") for month in month_range)
    deliveries = replay_log(shop).where(col(DELIVER).isNotNull())
    monthly_product_units = (
        skew_join(
            shop.order_items,
            deliveries.select("order_id", utc_month("deliver.ts").alias("month")),
            "order_id",
        )
        .groupBy("product_id", "month")
        .agg(F.sum("quantity").alias("units"))
        .join(shop.products, "product_id", "left_semi")
    )
    monthly_category_units = (
        monthly_product_units.join(shop.product_categories, "product_id")
        .groupBy("category_id", "month")
        .agg(F.sum("units").alias("units"))
    )
    # Use the report for the stored tables as a baseline, dated one month before the log starts.
    months = explode(
        sequence(
            add_months(first_month, -1), last_month, make_ym_interval(months=lit(1))
        )
    )
    category_window = Window.partitionBy("category_id").orderBy("month")
    cumulative_units = (
        category_units(shop)
        .withColumn("month", months)
        .join(monthly_category_units, ["category_id", "month"], "left")
        .withColumn(
            "delivered_count",
            col("delivered_count") + zero_if_null(F.sum("units").over(category_window)),
        )
    )
    rank_change = lag("position").over(category_window) - col("position")
    return (
        rank_categories(cumulative_units, ["month"])
        .withColumn("places_gained", rank_change)
        .where(col("places_gained").isNotNull())
        .select(
            format_month("month").alias("month"),
            "category_id",
            "delivered_count",
            "position",
            "places_gained",
        )
    )


def category_price_elasticity(
    shop: Shop, min_items: int = 30, min_variance: float = 1e-6
) -> DataFrame:
    """Fit a least-squares regression of log(quantity) on log(price paid / current price) for each category.

    The slope is the ``elasticity``. Categories with too few items or near-zero price variance are excluded.

    Items with the same product and price have the same x value, so they are pre-aggregated before the join.
    """
    price_totals = (
        shop.order_items.where((col("quantity") > 0) & (col("unit_price") > 0))
        .groupBy("product_id", "unit_price")
        .agg(count("*").alias("n"), F.sum(log("quantity")).alias("sum_y"))
    )
    n = col("n")
    x = log(col("unit_price").cast("double") / col("price").cast("double"))
    moments = {"x": n * x, "xx": n * x * x, "y": col("sum_y"), "xy": x * col("sum_y")}
    variance = col("mean_xx") - col("mean_x") ** 2
    slope = (col("mean_xy") - col("mean_x") * col("mean_y")) / variance
    return (
        skew_join(
            price_totals, category_id_lists(shop).where(col("price") > 0), "product_id"
        )
        .withColumn("category_id", explode("category_ids"))
        .groupBy("category_id")
        .agg(
            F.sum(n).alias("n_items"),
            *[
                (F.sum(moment) / F.sum(n)).alias(f"mean_{name}")
                for name, moment in moments.items()
            ],
        )
        .where((col("n_items") >= min_items) & (variance > min_variance))
        .select(
            "category_id",
            "n_items",
            F.round(slope, 6).alias("elasticity"),
            F.round(col("mean_y") - slope * col("mean_x"), 6).alias("intercept"),
        )
    )
