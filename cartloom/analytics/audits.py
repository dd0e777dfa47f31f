"""Data quality checks for cross-table consistency and request log integrity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    lit,
    lower,
    sha2,
    struct,
    when,
)

from cartloom.distributed.joins import skew_join, union_all
from cartloom.distributed.ordering import (
    last_before,
    min_before,
    sum_before,
    with_preceding_aggregates,
)
from cartloom.functions.dates import seconds_between, utc_date
from cartloom.functions.money import to_money_total, to_wei, format_wei
from cartloom.functions.rules import map_literal_values
from cartloom.operators.intake import with_totals
from cartloom.schemas import PRIMARY_KEYS, REQUEST_LOGS, WEI_SUM
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop
from cartloom.terms import (
    COMPLETE,
    CREATED,
    DELIVERED,
    IN_DELIVERY,
    NO_COURIER,
    PAID,
    PENDING,
    ROUNDING_ALLOWANCE,
    UNPAID,
    WEI_PER_UNIT,
)

_ORDER_STATUS_BY_ESCROW_STATE = {
    UNPAID: CREATED,
    PAID: CREATED,
    IN_DELIVERY: PENDING,
    DELIVERED: COMPLETE,
}


def order_total_audit(shop: Shop) -> DataFrame:
    """Recompute each order's total from its items and flag differences that exceed the rounding tolerance.

    ``difference`` is the stored total minus the item total. Items count even if their product no longer exists.
    """
    difference = to_money_total(col("total") - col("item_total"))
    return with_totals(shop.shop_orders, shop.order_items, "order_id").select(
        "order_id",
        "n_items",
        "item_total",
        difference.alias("difference"),
        (F.abs(difference) > lit(ROUNDING_ALLOWANCE)).alias("is_off"),
    )


def escrow_reconciliation(shop: Shop) -> DataFrame:
    """Reconcile stored orders with their escrows, returning one (order_id, problem) row per discrepancy.

    Orders and escrows live in separate systems and are not updated atomically. Either record may be missing, the status
    may not match the state, the courier may be set too early or not at all, or the amount may differ from the order
    total in wei.
    """
    status, state = col("status"), col("state")
    is_matched = status.isNotNull() & state.isNotNull()
    has_courier = lower("courier_address") != NO_COURIER
    actual_wei = format_wei("amount_wei")
    expected_wei = to_wei(col("total"))
    abs_diff = F.abs(actual_wei.try_cast(WEI_SUM) - expected_wei.try_cast(WEI_SUM))
    # Amounts that overflow the decimal type were computed by this library without rounding, so they must match exactly.
    is_amount_mismatch = coalesce(
        abs_diff > int(ROUNDING_ALLOWANCE * WEI_PER_UNIT), actual_wei != expected_wei
    )
    checks = {
        "no_escrow": state.isNull(),
        "no_order": status.isNull(),
        "state_mismatch": is_matched
        & ~status.eqNullSafe(map_literal_values(state, _ORDER_STATUS_BY_ESCROW_STATE)),
        "courier_mismatch": is_matched
        & (has_courier != state.isin(IN_DELIVERY, DELIVERED)),
        "amount_mismatch": is_matched & is_amount_mismatch,
    }
    failed_checks = explode(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    return (
        shop.shop_orders.join(shop.escrows, "order_id", "full")
        .select("order_id", failed_checks.alias("problem"))
        .where(col("problem").isNotNull())
    )


def double_submitted_orders(
    shop: Shop, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find order requests sent within ``max_gap`` of the same customer's previous request with an identical body.

    Each would create a duplicate order. Consecutive resubmissions form a chain: ``original_seq`` is its first request,
    and ``repeat_no`` numbers the resubmissions from 1. Duplicate log rows count as one request, not a resubmission.
    """
    # Hash the email and body to avoid shuffling full request bodies.
    digest = sha2(concat(sha2(lower("email"), 256), "body"), 256)
    requests = checkpoint(
        shop.order_requests.where(col("body").isNotNull())
        .select("seq", "ts", digest.alias("digest"))
        .distinct()
    )
    duplicate_digests = requests.groupBy("digest").count().where(col("count") > 1)
    with_previous = with_preceding_aggregates(
        skew_join(requests, duplicate_digests, "digest", "left_semi"),
        ["ts", "seq"],
        ["digest"],
        place=sum_before(lit(1)),
        previous=last_before(struct("seq", "ts")),
    )
    is_repeat = coalesce(
        seconds_between("previous.ts", "ts") <= max_gap.total_seconds(), lit(False)
    )
    with_original = with_preceding_aggregates(
        with_previous,
        ["place"],
        ["digest"],
        original=last_before(when(~is_repeat, struct("seq", "place"))),
    )
    return with_original.where(is_repeat).select(
        "seq",
        col("previous.seq").alias("previous_seq"),
        col("original.seq").alias("original_seq"),
        (col("place") - col("original.place")).alias("repeat_no"),
    )


def log_delivery_audit(
    shop: Shop, late_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Count duplicate, late and out-of-order requests per log and day.

    A request's delay is ``logged_at`` minus ``ts``. It is out of order (``n_overtaken``) if a request with a higher
    ``seq`` was logged before it. The maximum delay is a safe ``max_lateness`` for the streaming jobs.
    """
    requests = (
        union_all(
            shop[name].select(
                lit(name).alias("log_name"),
                col(PRIMARY_KEYS[name][0]).alias("seq"),
                "ts",
                "logged_at",
            )
            for name in REQUEST_LOGS
        )
        .groupBy("log_name", "seq", "ts", "logged_at")
        .count()
    )
    seq_desc = [bitwise_not("seq")]
    delay = seconds_between("ts", "logged_at")
    return (
        with_preceding_aggregates(
            requests,
            seq_desc,
            ["log_name"],
            first_later_arrival=min_before("logged_at"),
        )
        .groupBy("log_name", utc_date("ts").alias("day"))
        .agg(
            count("*").alias("n_requests"),
            F.sum(col("count") - 1).alias("n_repeats"),
            count_if(delay > late_threshold.total_seconds()).alias("n_late"),
            floor(F.max(delay)).alias("max_delay_seconds"),
            count_if(col("first_later_arrival") < col("logged_at")).alias(
                "n_overtaken"
            ),
        )
    )
