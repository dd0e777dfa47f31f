"""Jobs that validate, replay and settle the log of payment, pickup and delivery commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cartloom.operators import lifecycle
from cartloom.plans import steps
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Source, open_shop
from cartloom.sources.store import Store
from cartloom.terms import DELIVER, PAY, PICK_UP

_TIMESTAMP_COLUMN_BY_ACTION = {
    PAY: "paid_at",
    PICK_UP: "picked_at",
    DELIVER: "delivered_at",
}


def command_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each command's role, order id and courier address, regardless of order state."""
    shop = open_shop(spark, source)
    validated_commands = lifecycle.check_commands(
        lifecycle.decode_commands(shop.order_commands), shop
    )
    return validated_commands.select("seq", "order_id", "error", "address_error")


def replay_order_commands(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish each command's validation result as of its arrival, without modifying any order."""
    results = lifecycle.log_verdicts(open_shop(spark, source, verify=True))
    return Store(spark, target).publish(
        "command_verdicts", results.select("seq", "order_id", "error")
    )


def apply_order_commands(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the commands into orders and escrows, publish both, and return each order's state and timestamps.

    Rejected commands have no effect and are written to ``rejected_commands``. Subsequent runs replay the orders
    referenced by new commands, so late-arriving commands are applied in sequence. Only changed orders are written.
    """
    shop = open_shop(spark, source, verify=True)
    store = Store(spark, target)
    with store.commit() as commit:
        steps.apply_order_commands(shop.order_commands, shop, commit)
    timestamp_aggs = [
        F.max(when(col("action") == action, col("ts"))).alias(name)
        for action, name in _TIMESTAMP_COLUMN_BY_ACTION.items()
    ]
    order_timestamps = (
        store.read("accepted_commands").groupBy("order_id").agg(*timestamp_aggs)
    )
    states = lifecycle.order_states(shop.updated_by(store)).select(
        "order_id", "status", "state", "courier_address"
    )
    return states.join(order_timestamps, "order_id", "left")


def settlement_ledger(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Record each delivered order in the payout ledger exactly once, and return the full ledger.

    Subsequent runs are append-only, unless a late-arriving command corrects or invalidates an entry, in which case
    the ledger is overwritten.
    """
    shop = open_shop(spark, source, verify=True)
    store = Store(spark, target)
    if "settlement_ledger" not in store:
        return store.publish("settlement_ledger", lifecycle.settlement_ledger(shop))
    ledger = store.read("settlement_ledger")
    progress = checkpoint(lifecycle.replay_log(shop))
    invalidated_entries = checkpoint(lifecycle.invalidated_payouts(ledger, progress))
    valid_entries = ledger.join(invalidated_entries, "order_id", "left_anti")
    new_entries = lifecycle.settlement_ledger(shop, progress).join(
        valid_entries, "order_id", "left_anti"
    )
    with store.commit() as commit:
        if invalidated_entries.isEmpty():
            commit.append("settlement_ledger", new_entries)
        else:
            commit.replace("settlement_ledger", valid_entries.unionByName(new_entries))
    return store.read("settlement_ledger")
