"""Customer value and retention. Customers are keyed by lower-cased email, and orders of any status are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    lower,
    months_between,
    sequence,
    when,
)

from cartloom.distributed.joins import skew_join
from cartloom.distributed.ordering import build_histogram
from cartloom.functions.dates import format_month, utc_date, utc_month
from cartloom.functions.money import to_money_total
from cartloom.functions.rules import zero_if_null, sum_where
from cartloom.operators.accounts import check_requests, holders, surviving_accounts
from cartloom.schemas import MONEY_SUM
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop
from cartloom.terms import COMPLETE


def compute_customer_rfm(orders: DataFrame) -> DataFrame:
    """Return (email, recency_days, n_orders, spend) per customer, with recency as of the latest order date overall."""
    as_of_date = orders.agg(utc_date(F.max("created_at"))).scalar()
    return (
        orders.groupBy(lower("email").alias("email"))
        .agg(
            F.max("created_at").alias("last_at"),
            count("*").alias("n_orders"),
            F.sum("total").alias("spend"),
        )
        .select(
            "email",
            datediff(as_of_date, utc_date("last_at")).alias("recency_days"),
            "n_orders",
            to_money_total("spend").alias("spend"),
        )
    )


def customer_value_scores(shop: Shop, n_buckets: int = 5) -> DataFrame:
    """Score recency, frequency and spend by the fraction of customers ranked strictly lower. Ties get equal scores."""
    customers = checkpoint(compute_customer_rfm(shop.shop_orders))
    metrics = {
        "recency_score": (-col("recency_days")).cast(MONEY_SUM),
        "frequency_score": col("n_orders").cast(MONEY_SUM),
        "spend_score": col("spend"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    score = (1 + floor(n_buckets * col("n_before") / customers.count())).cast("int")
    scores = checkpoint(
        build_histogram(metric_values, "merit", ["measure"]).withColumn("score", score)
    )
    for name, metric in metrics.items():
        lookup = scores.where(col("measure") == name).select(
            "merit", col("score").alias(name)
        )
        customers = skew_join(
            customers.withColumn("merit", metric), lookup, "merit"
        ).drop("merit")
    return customers


def customer_cohort_retention(shop: Shop) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts, grouped by month of first order.

    Each cohort has a row for every month through the shop's latest order month, including months with no activity.
    """
    activity = (
        shop.shop_orders.groupBy(
            lower("email").alias("email"), utc_month("created_at").alias("month")
        )
        .agg(F.sum("total").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("email")))
        .groupBy(
            "cohort",
            months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("n_active"), F.sum("revenue").alias("revenue"))
    )
    activity = checkpoint(activity)
    last_month = activity.agg(F.max(add_months("cohort", "months_since"))).scalar()
    cohort_spine = (
        activity.where(col("months_since") == 0)
        .withColumn("age", months_between(last_month, "cohort").cast("int"))
        .select(
            "cohort",
            col("n_active").alias("cohort_size"),
            explode(sequence(lit(0), "age")).alias("months_since"),
        )
    )
    return cohort_spine.join(activity, ["cohort", "months_since"], "left").select(
        format_month("cohort").alias("cohort"),
        "months_since",
        "cohort_size",
        zero_if_null("n_active").alias("n_active"),
        to_money_total("revenue").alias("revenue"),
        (zero_if_null("n_active") / col("cohort_size")).alias("retention"),
    )


def orders_without_account(shop: Shop) -> DataFrame:
    """Find customers who have orders but no account after the account requests are applied.

    Deleting an account orphans its orders, including open ones. ``reason`` is ``deleted`` if the account was removed,
    or ``not_stored`` if it was not in the original accounts table.
    """
    valid_requests = checkpoint(
        check_requests(shop.account_requests).where(col("error").isNull())
    )
    retained_accounts, new_accounts = surviving_accounts(valid_requests, shop.accounts)
    registered_emails = (
        holders(retained_accounts)
        .select("email_key")
        .union(new_accounts.select("email_key"))
    )
    is_open = col("status") != COMPLETE
    return (
        shop.shop_orders.groupBy(lower("email").alias("email_key"))
        .agg(
            count("*").alias("n_orders"),
            count_if(is_open).alias("n_open"),
            to_money_total(sum_where(is_open, "total")).alias("open_total"),
        )
        .join(registered_emails, "email_key", "left_anti")
        .join(holders(shop.accounts), "email_key", "left")
        .select(
            col("email_key").alias("email"),
            when(col("holder_id").isNull(), "not_stored")
            .otherwise("deleted")
            .alias("reason"),
            "n_orders",
            "n_open",
            "open_total",
        )
    )
