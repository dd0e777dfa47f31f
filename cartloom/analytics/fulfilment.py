"""Order fulfilment metrics, from placement to delivery, computed by replaying the command log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    greatest,
    inline,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from cartloom.distributed.joins import skew_join, union_all
from cartloom.distributed.ordering import (
    build_histogram,
    sum_before,
    with_row_numbers,
    with_preceding_aggregates,
)
from cartloom.functions.dates import (
    format_month,
    seconds_between,
    utc_date,
    utc_month,
    utc_week,
)
from cartloom.functions.money import courier_share, to_money_total, format_wei_share
from cartloom.functions.rules import first_match, zero_if_null
from cartloom.operators.lifecycle import (
    apply_progress,
    log_verdicts,
    order_states,
    replay_log,
)
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop
from cartloom.terms import (
    COMPLETE,
    CREATED,
    DELIVER,
    DELIVERED,
    IN_DELIVERY,
    NO_COURIER,
    PAID,
    PAY,
    PICK_UP,
)

# Start and end timestamp columns for each stage, and the inclusive upper bound in days for each age band.
_STAGES = {
    "payment": ("created_at", "pay.ts"),
    "pick_up": ("pay.ts", "pick_up.ts"),
    "delivery": ("pick_up.ts", "deliver.ts"),
    "whole": ("created_at", "deliver.ts"),
}
_AGE_BANDS = {"0-1": 1, "2-7": 7, "8-30": 30}
_OLDEST_BAND = "31+"


def orders_ready_for_pickup(shop: Shop) -> DataFrame:
    """Return the orders eligible for pick-up with their courier payout, ranked by longest wait first.

    The wait starts at payment, or at order creation if the payment predates the command log.
    """
    progress = checkpoint(replay_log(shop))
    is_ready = (
        (col("status") == CREATED)
        & (col("state") == PAID)
        & (lower("courier_address") == NO_COURIER)
    )
    ready = (
        apply_progress(
            shop.shop_orders.where(col("status") == CREATED).join(
                shop.escrows, "order_id"
            ),
            progress,
        )
        .where(is_ready)
        .join(progress.select("order_id", PAY), "order_id", "left")
        .select(
            "order_id",
            "email",
            coalesce("pay.ts", "created_at").alias("waiting_since"),
            format_wei_share(courier_share, "amount_wei").alias("courier_wei"),
        )
    )
    return with_row_numbers(ready, "position", ["waiting_since", "order_id"]).select(
        "position", *ready.columns
    )


def courier_peak_load(shop: Shop) -> DataFrame:
    """Compute each courier's peak number of concurrent deliveries and the time it was first reached.

    The opening load is the number of stored escrows in delivery. ``peak_at`` is null if the load never exceeds it.
    """
    load_deltas = [
        struct(f"{action}.seq", f"{action}.ts", lit(delta).alias("change"))
        for action, delta in ((PICK_UP, 1), (DELIVER, -1))
    ]
    events = (
        replay_log(shop)
        .select(
            lower("courier_address").alias("courier_address"),
            inline(array(*load_deltas)),
        )
        .where(col("seq").isNotNull())
    )
    cumulative_delta = col("gain_before") + col("change")
    load_stats = (
        with_preceding_aggregates(
            events, ["seq"], ["courier_address"], gain_before=sum_before("change")
        )
        .groupBy("courier_address")
        .agg(
            F.max(cumulative_delta).alias("peak_gain"),
            min_by("ts", struct(-cumulative_delta, "seq")).alias("peak_at"),
            F.sum("change").alias("final_gain"),
        )
    )
    opening_counts = (
        shop.escrows.where(col("state") == IN_DELIVERY)
        .groupBy(lower("courier_address").alias("courier_address"))
        .count()
    )
    opening_load = zero_if_null("count")
    return opening_counts.join(load_stats, "courier_address", "full").select(
        "courier_address",
        opening_load.alias("opening_load"),
        (opening_load + greatest("peak_gain", lit(0))).alias("peak_load"),
        when(col("peak_gain") > 0, col("peak_at")).alias("peak_at"),
        (opening_load + zero_if_null("final_gain")).alias("closing_load"),
    )


def order_funnel_weekly(shop: Shop) -> DataFrame:
    """Count how many of each week's orders were paid, picked up and delivered, based on escrow state."""
    state = col("state")
    return (
        apply_progress(order_states(shop), replay_log(shop))
        .groupBy(utc_week("created_at").alias("week"))
        .agg(
            count("*").alias("n_orders"),
            count_if(state.isin(PAID, IN_DELIVERY, DELIVERED)).alias("n_paid"),
            count_if(state.isin(IN_DELIVERY, DELIVERED)).alias("n_picked_up"),
            count_if(state == DELIVERED).alias("n_delivered"),
        )
        .withColumn("delivered_share", col("n_delivered") / col("n_orders"))
    )


def fulfilment_lead_times(shop: Shop) -> DataFrame:
    """Compute the exact p50, p90 and maximum duration of each stage, by order month.

    An order is included in a stage only if both its start and end timestamps are known. Percentiles use the
    nearest-rank method, in whole seconds.
    """
    group_cols = ["month", "stage"]
    duration_structs = [
        struct(
            lit(stage).alias("stage"),
            floor(seconds_between(start, end)).alias("seconds"),
        )
        for stage, (start, end) in _STAGES.items()
    ]
    durations = checkpoint(
        replay_log(shop)
        .join(shop.shop_orders.select("order_id", "created_at"), "order_id")
        .select(
            utc_month("created_at").alias("month"), inline(array(*duration_structs))
        )
        .where(col("seconds").isNotNull())
    )
    group_counts = durations.groupBy(*group_cols).agg(count("*").alias("n_orders"))

    def compute_percentile(percent: int) -> Column:
        reaches_rank = (col("n_before") + col("n_equal")) * 100 >= col(
            "n_orders"
        ) * percent
        return F.min(when(reaches_rank, col("seconds"))).alias(f"p{percent}_seconds")

    return (
        skew_join(
            build_histogram(durations, "seconds", group_cols), group_counts, group_cols
        )
        .groupBy(*group_cols, "n_orders")
        .agg(
            compute_percentile(50),
            compute_percentile(90),
            F.max("seconds").alias("max_seconds"),
        )
        .withColumn("month", format_month("month"))
    )


def open_order_ageing(shop: Shop) -> DataFrame:
    """Aggregate open orders by escrow state and age band, as of the date of the latest order or command."""
    timestamps = union_all(
        [
            shop.shop_orders.select(col("created_at").alias("ts")),
            shop.order_commands.select("ts"),
        ]
    )
    age_days = datediff(
        timestamps.agg(utc_date(F.max("ts"))).scalar(), utc_date("created_at")
    )
    age_band = first_match(
        *[(col("age") <= max_days, band) for band, max_days in _AGE_BANDS.items()]
    )
    return (
        apply_progress(
            order_states(shop).where(col("status") != COMPLETE), replay_log(shop)
        )
        .where(col("status") != COMPLETE)
        .withColumn("age", age_days)
        .groupBy(
            coalesce("state", lit("none")).alias("state"),
            age_band.otherwise(_OLDEST_BAND).alias("age_band"),
        )
        .agg(
            count("*").alias("n_orders"),
            to_money_total(F.sum("total")).alias("total"),
            min_by("order_id", struct("created_at", "order_id")).alias(
                "oldest_order_id"
            ),
        )
    )


def command_rejections_daily(shop: Shop) -> DataFrame:
    """Compute the count and share of each command outcome per day and action.

    The outcome is the error message for a rejected command, or ``accepted``.
    """
    # Window partitions stay small: each (day, action) has at most one row per distinct outcome.
    total_commands = F.sum("n_commands").over(Window.partitionBy("day", "action"))
    return (
        log_verdicts(shop)
        .groupBy(
            utc_date("ts").alias("day"),
            "action",
            coalesce("error", lit("accepted")).alias("outcome"),
        )
        .agg(count("*").alias("n_commands"))
        .withColumn("share", col("n_commands") / total_commands)
    )
