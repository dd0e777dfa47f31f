"""Streaming jobs for payment, pick-up and delivery commands."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from cartloom.distributed.key_sets import KeySet
from cartloom.functions.dates import to_micros, period_index
from cartloom.operators import lifecycle
from cartloom.session import configure_session
from cartloom.sources.shop import Source, open_shop
from cartloom.sources.store import Commit, Store
from cartloom.streaming.feeds import Feeds
from cartloom.streaming.tracking import CANDIDATES_TABLE, track_orders
from cartloom.terms import NO_COURIER, PAY

_BURST_PERIOD = timedelta(minutes=5)


def stream_command_outcomes(
    spark: SparkSession, source: Source, feeds: Feeds, target: str | None = None
) -> DataFrame:
    """Maintain a table of command outcomes, correcting any that a late-arriving command changes."""
    shop = open_shop(spark, source, verify=True)
    store = Store(spark, target)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        tracked = track_orders(batch, shop, commit)
        # A command can only change the outcomes of commands with a higher seq, so skip most of the history.
        seq_filter = col("seq") > batch.agg(F.min("seq")).first()[0]
        affected = store.with_earlier(
            tracked.checked, "checked_commands", tracked.orders, seq_filter
        ).distinct()
        outcomes = lifecycle.command_verdicts(affected, tracked.progress)
        commit.upsert(
            "command_outcomes", outcomes.select("seq", "order_id", "error"), ["seq"]
        )
        commit.append("checked_commands", tracked.checked.where(col("error").isNull()))

    feeds.follow(
        "command_outcomes",
        feeds.read(spark, "order_commands"),
        store,
        process_batch,
        lifecycle.decode_commands,
    )
    return store.read("command_outcomes")


def stream_order_states(
    spark: SparkSession, source: Source, feeds: Feeds, target: str | None = None
) -> DataFrame:
    """Maintain a table of each order's current status, escrow state and courier."""
    shop = open_shop(spark, source, verify=True)
    store = Store(spark, target)
    columns = ["order_id", "status", "state", "courier_address"]
    if "order_states" not in store:
        with store.commit() as initial_commit:
            initial_commit.upsert(
                "order_states",
                lifecycle.order_states(shop).select(columns),
                ["order_id"],
            )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        progress = track_orders(batch, shop, commit).progress
        commit.upsert("order_states", progress.select(columns), ["order_id"])

    feeds.follow(
        "order_states",
        feeds.read(spark, "order_commands"),
        store,
        process_batch,
        lifecycle.decode_commands,
    )
    return store.read("order_states")


def stream_settlements(
    spark: SparkSession, source: Source, feeds: Feeds, target: str | None = None
) -> DataFrame:
    """Record each confirmed delivery in the payout ledger once. A late pick-up event can update or retract an entry."""
    shop = open_shop(spark, source, verify=True)
    store = Store(spark, target)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        tracked = track_orders(batch, shop, commit)
        payouts = lifecycle.new_payouts(tracked.progress).drop(
            "settled_at", "amount_wei"
        )
        if "settlements" in store:
            payouts = payouts.join(
                store.read("settlements", tracked.orders), payouts.columns, "left_anti"
            )
        undeliverable = tracked.progress.where(col("pick_up.wallet") == NO_COURIER)
        commit.upsert("settlements", payouts, ["order_id"], retract=undeliverable)

    feeds.follow(
        "settlements",
        feeds.read(spark, "order_commands"),
        store,
        process_batch,
        lifecycle.decode_commands,
    )
    return store.read("settlements")


def stream_overdue_pickups(
    spark: SparkSession,
    source: Source,
    feeds: Feeds,
    target: str | None = None,
    hours: int = 48,
) -> DataFrame:
    """Alert on paid orders not picked up within ``hours``, retracting alerts that a late-arriving pick-up invalidates.

    Event time is the maximum ``ts`` seen. As it advances, orders can become overdue without receiving new commands.
    """
    shop = open_shop(spark, source, verify=True)
    store = Store(spark, target)
    timeout = to_micros(timedelta(hours=hours))

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        prev_time = lit(store.notes.get("clock")).cast("bigint")
        commit.notes["clock"] = batch.agg(
            greatest(unix_micros(F.max("ts")), prev_time)
        ).first()[0]
        now = lit(commit.notes["clock"]).cast("bigint")
        newly_due = None
        if CANDIDATES_TABLE in store:
            in_range = col("ts").between(
                timestamp_micros(prev_time - timeout), timestamp_micros(now - timeout)
            )
            newly_due = store.read(
                CANDIDATES_TABLE, where=(col("action") == PAY) & in_range
            ).select("order_id")
        tracked = track_orders(batch, shop, commit, newly_due)

        deadlines = tracked.progress.select(
            "order_id",
            timestamp_micros(unix_micros("pay.ts") + timeout).alias("due_at"),
            col("pick_up.ts").alias("picked_at"),
        )
        is_missed = col("picked_at").isNull() | (col("picked_at") > col("due_at"))
        alerts = deadlines.where((col("due_at") < timestamp_micros(now)) & is_missed)
        existing_alerts = (
            store.read("overdue_pickups", tracked.orders)
            if "overdue_pickups" in store
            else None
        )
        commit.upsert("overdue_pickups", alerts, ["order_id"], retract=existing_alerts)

    feeds.follow(
        "overdue_pickups",
        feeds.read(spark, "order_commands"),
        store,
        process_batch,
        lifecycle.decode_commands,
    )
    return store.read("overdue_pickups")


def stream_wallet_bursts(
    spark: SparkSession, feeds: Feeds, target: str | None = None, min_commands: int = 10
) -> DataFrame:
    """Alert on wallets that send at least ``min_commands`` in a ten-minute window that slides every five minutes.

    Commands are stored in the target by wallet and five-minute period. Each micro-batch reloads its own and the
    adjacent periods, regardless of age, and recomputes the affected windows.
    """
    store = Store(spark, target)
    period = col("period")

    def decode(batch: DataFrame) -> DataFrame:
        commands = lifecycle.decode_commands(
            batch.where(col("actor_address").isNotNull())
        )
        event_period = period_index("ts", _BURST_PERIOD).alias("period")
        return commands.select(
            event_period, col("actor").alias("wallet"), "seq", "order_id"
        ).distinct()

    def explode_periods(df: DataFrame, *offsets: int) -> DataFrame:
        return df.withColumn(
            "period", explode(array(*(period + offset for offset in offsets)))
        )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        # Each window is keyed by the first of its two periods.
        batch_keys = batch.select("period", "wallet")
        window_commands = store.with_earlier(
            batch, "wallet_commands", KeySet(explode_periods(batch_keys, -1, 0, 1))
        )
        bursts = (
            explode_periods(window_commands, -1, 0)
            .groupBy("period", "wallet")
            .agg(
                count_distinct("seq").alias("n_commands"),
                count_distinct("order_id").alias("n_orders"),
            )
            .where(col("n_commands") >= min_commands)
            .join(explode_periods(batch_keys, -1, 0).distinct(), batch_keys.columns)
        )
        window_start = timestamp_micros(period * to_micros(_BURST_PERIOD)).alias(
            "window_start"
        )
        alerts = bursts.select("wallet", window_start, "n_commands", "n_orders")
        commit.upsert("wallet_bursts", alerts, ["wallet", "window_start"])
        commit.append("wallet_commands", batch, lookup_by=["period"])

    feeds.follow(
        "wallet_bursts",
        feeds.read(configure_session(spark), "order_commands"),
        store,
        process_batch,
        decode,
    )
    return store.read("wallet_bursts")
