"""Read-only analytics jobs. Use ``cartloom.analytics`` to run the same analyses on an already opened ``Shop``."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from cartloom.analytics import (
    affinity,
    audits,
    customers,
    fulfilment,
    payments,
    sales,
    searches,
    setbacks,
    wallets,
)
from cartloom.sources.shop import Source, open_shop


def daily_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders and revenue per calendar day, with a rolling seven-day total and a running total."""
    return sales.daily_revenue(open_shop(spark, source))


def category_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up delivered sales by category and month without double-counting items in subtotals."""
    return sales.category_sales_rollup(open_shop(spark, source))


def top_products_per_category(
    spark: SparkSession, source: Source, places: int = 5
) -> DataFrame:
    """List the best-selling products in each category."""
    return sales.top_products_per_category(open_shop(spark, source), places)


def product_revenue_classes(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products by their cumulative share of delivered revenue (ABC analysis)."""
    return sales.product_revenue_classes(open_shop(spark, source), a_percent, b_percent)


def unsold_products(
    spark: SparkSession, source: Source, min_idle_days: int = 90
) -> DataFrame:
    """Find products that were never ordered or have had no orders for ``min_idle_days`` days."""
    return sales.unsold_products(open_shop(spark, source), min_idle_days)


def product_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild each product's price periods from the prices recorded on order items."""
    return sales.product_price_history(open_shop(spark, source))


def category_rank_history(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the categories as of the end of each month of the command log."""
    return sales.category_rank_history(open_shop(spark, source))


def category_price_elasticity(
    spark: SparkSession, source: Source, min_items: int = 30, min_variance: float = 1e-6
) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return sales.category_price_elasticity(
        open_shop(spark, source), min_items, min_variance
    )


def customer_value_scores(
    spark: SparkSession, source: Source, levels: int = 5
) -> DataFrame:
    """Score every customer from 1 to ``levels`` on recency, frequency and monetary value (RFM)."""
    return customers.customer_value_scores(open_shop(spark, source), levels)


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Count how many of each month's new customers order again in later months."""
    return customers.customer_cohort_retention(open_shop(spark, source))


def orders_without_account(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers who have orders but no longer have an account."""
    return customers.orders_without_account(open_shop(spark, source))


def order_total_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute every order's total from its items and flag mismatches with the stored total."""
    return audits.order_total_audit(open_shop(spark, source))


def escrow_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile orders against escrows and return the mismatches."""
    return audits.escrow_reconciliation(open_shop(spark, source))


def double_submitted_orders(
    spark: SparkSession, source: Source, within: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find order requests that a customer resubmitted within the given time window."""
    return audits.double_submitted_orders(open_shop(spark, source), within)


def log_delivery_audit(
    spark: SparkSession, source: Source, late_after: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Measure duplicate, late and out-of-order records in the request logs, to help choose a streaming watermark."""
    return audits.log_delivery_audit(open_shop(spark, source), late_after)


def escrow_daily_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily escrow inflows, outflows and balance."""
    return payments.escrow_daily_balance(open_shop(spark, source))


def wallet_net_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each wallet's payments, fees and receipts over the command log."""
    return payments.wallet_net_flows(open_shop(spark, source))


def courier_monthly_earnings(spark: SparkSession, source: Source) -> DataFrame:
    """Rank couriers by earnings within each month."""
    return payments.courier_monthly_earnings(open_shop(spark, source))


def orders_ready_for_pickup(spark: SparkSession, source: Source) -> DataFrame:
    """List the paid orders that are ready for pick-up, ranked by longest wait."""
    return fulfilment.orders_ready_for_pickup(open_shop(spark, source))


def courier_peak_load(spark: SparkSession, source: Source) -> DataFrame:
    """Find each courier's peak number of concurrent orders and when it occurred."""
    return fulfilment.courier_peak_load(open_shop(spark, source))


def order_funnel_weekly(spark: SparkSession, source: Source) -> DataFrame:
    """Count how many of each week's orders were paid, picked up and delivered."""
    return fulfilment.order_funnel_weekly(open_shop(spark, source))


def fulfilment_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact median and tail percentiles of the lead times to payment, pick-up and delivery, by month."""
    return fulfilment.fulfilment_lead_times(open_shop(spark, source))


def open_order_ageing(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the open order backlog by escrow state and age."""
    return fulfilment.open_order_ageing(open_shop(spark, source))


def command_rejections_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Count rejected commands by day, action and reason."""
    return fulfilment.command_rejections_daily(open_shop(spark, source))


def order_request_recovery(
    spark: SparkSession, source: Source, within: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Measure, per error type, how often a customer orders successfully within the given time after a rejection."""
    return setbacks.order_request_recovery(open_shop(spark, source), within)


def declined_payments(spark: SparkSession, source: Source) -> DataFrame:
    """List the orders whose payment was declined for insufficient funds, and whether they were paid later."""
    return setbacks.declined_payments(open_shop(spark, source))


def stranded_catalog_products(spark: SparkSession, source: Source) -> DataFrame:
    """List the valid lines of rejected uploads whose product was never added to the catalog."""
    return setbacks.stranded_catalog_products(open_shop(spark, source))


def search_log_results(spark: SparkSession, source: Source) -> DataFrame:
    """Run every logged search against the catalog and count its results."""
    return searches.search_log_results(open_shop(spark, source))


def search_conversion(
    spark: SparkSession, source: Source, within: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Measure, per search term, how often the user orders a matching product within the given time window."""
    return searches.search_conversion(open_shop(spark, source), within)


def search_spelling_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a catalog word for each one-word search that no product name contains."""
    return searches.search_spelling_suggestions(open_shop(spark, source))


def bought_together(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Find pairs of products that are ordered together, with confidence and lift."""
    return affinity.find_co_purchased_pairs(open_shop(spark, source), min_orders)


def frequent_product_sets(
    spark: SparkSession,
    source: Source,
    min_orders: int = 10,
    min_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find all frequent itemsets of products ordered together, as candidates for bundles."""
    return affinity.frequent_product_sets(
        open_shop(spark, source), min_orders, min_share
    )


def product_centrality(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return affinity.product_centrality(open_shop(spark, source), iterations, damping)


def product_communities(
    spark: SparkSession, source: Source, min_orders: int = 3, min_lift: float = 2.0
) -> DataFrame:
    """Cluster co-purchased products into candidates for new categories."""
    return affinity.product_communities(open_shop(spark, source), min_orders, min_lift)


def customer_wallet_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customers connected through shared wallets to identify households or possible fraud rings."""
    return wallets.customer_wallet_clusters(open_shop(spark, source))


def suspect_wallet_reach(
    spark: SparkSession, source: Source, min_orders: int = 5
) -> DataFrame:
    """Find all wallets connected to those that try to confirm other customers' deliveries."""
    return wallets.suspect_wallet_reach(open_shop(spark, source), min_orders)
