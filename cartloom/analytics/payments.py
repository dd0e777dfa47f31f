"""Escrow balances, wallet cash flows and courier earnings over the period covered by the command log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, lower

from cartloom.analytics.days import fill_missing_days, trailing_days_window
from cartloom.distributed.joins import skew_join, union_all
from cartloom.distributed.ordering import build_histogram
from cartloom.functions.dates import format_month, utc_date, utc_month
from cartloom.functions.money import (
    courier_share,
    owner_share,
    cast_wei_to_decimal,
    format_wei,
)
from cartloom.functions.rules import zero_if_null
from cartloom.operators.lifecycle import replay_log
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop
from cartloom.terms import DELIVER, IN_DELIVERY, PAID, PAY

OWNER_WALLET = "owner"
UNKNOWN_WALLET = "unknown"


def escrow_daily_balance(shop: Shop) -> DataFrame:
    """Compute escrow inflows, outflows and closing balance in wei for every day covered by the command log.

    Accepted payments are inflows and accepted deliveries are outflows. The opening balance is the sum of the stored
    escrows that are paid or in delivery.
    """
    progress = checkpoint(replay_log(shop))
    amount = cast_wei_to_decimal("amount_wei")
    opening_wei = (
        shop.escrows.where(col("state").isin(PAID, IN_DELIVERY))
        .agg(zero_if_null(F.sum(amount)))
        .scalar()
    )
    cash_flows = union_all(
        [
            shop.order_commands.select(utc_date("ts").alias("day")).distinct(),
            progress.select(utc_date("pay.ts").alias("day"), amount.alias("paid_in")),
            progress.select(
                utc_date("deliver.ts").alias("day"), amount.alias("paid_out")
            ),
        ]
    )
    daily_totals = (
        cash_flows.where(col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("paid_in").alias("paid_in"), F.sum("paid_out").alias("paid_out"))
    )
    return (
        fill_missing_days(daily_totals)
        .withColumn(
            "net_to_date",
            F.sum(zero_if_null("paid_in") - zero_if_null("paid_out")).over(
                trailing_days_window()
            ),
        )
        .select(
            "day",
            format_wei("paid_in").alias("paid_in_wei"),
            format_wei("paid_out").alias("paid_out_wei"),
            format_wei(opening_wei + col("net_to_date")).alias("held_wei"),
        )
    )


def wallet_net_flows(shop: Shop) -> DataFrame:
    """Aggregate payments, fees, receipts and net flow per wallet.

    A payment is debited from its sender, who may not be the order's customer, or from ``unknown`` if the sender is
    missing. A delivery credits the courier's share to the courier and the shop's share to ``owner``.
    """
    progress = checkpoint(replay_log(shop))
    amount = cast_wei_to_decimal("amount_wei")
    payments = progress.where(col(PAY).isNotNull()).select(
        coalesce("pay.wallet", lit(UNKNOWN_WALLET)).alias("wallet"),
        amount.alias("paid"),
        col("pay.fee_wei").alias("fees"),
        (~col("pay.is_customer")).alias("is_for_other"),
    )
    deliveries = progress.where(col(DELIVER).isNotNull())
    owner_payouts = deliveries.select(
        lit(OWNER_WALLET).alias("wallet"), owner_share(amount).alias("received")
    )
    courier_payouts = deliveries.select(
        lower("courier_address").alias("wallet"),
        courier_share(amount).alias("received"),
    )
    paid, fees, received = (
        zero_if_null(F.sum(name)) for name in ("paid", "fees", "received")
    )
    return (
        union_all([payments, owner_payouts, courier_payouts])
        .groupBy("wallet")
        .agg(
            format_wei(paid).alias("paid_wei"),
            format_wei(fees).alias("fees_wei"),
            format_wei(received).alias("received_wei"),
            format_wei(received - paid - fees).alias("net_wei"),
            count_if("is_for_other").alias("n_paid_for_others"),
        )
    )


def courier_monthly_earnings(shop: Shop) -> DataFrame:
    """Rank couriers by their delivery earnings in each month. Ties get the same rank."""
    earnings = checkpoint(
        replay_log(shop)
        .where(col(DELIVER).isNotNull())
        .groupBy(
            utc_month("deliver.ts").alias("month"),
            lower("courier_address").alias("courier_address"),
        )
        .agg(
            count("*").alias("n_deliveries"),
            F.sum(courier_share(cast_wei_to_decimal("amount_wei"))).alias("earned"),
        )
    )
    histogram = build_histogram(earnings, "earned", ["month"], descending=True)
    return skew_join(earnings, histogram, ["month", "earned"]).select(
        format_month("month").alias("month"),
        "courier_address",
        "n_deliveries",
        format_wei("earned").alias("earned_wei"),
        (col("n_before") + 1).alias("position"),
    )
