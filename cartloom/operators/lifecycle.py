"""Replay payment, pick-up and delivery commands against the stored orders and escrows.

State transitions only go forward, so an order accepts at most one command per action: the first valid payment, the
first valid pick-up after that, and the first valid delivery after that. Finding those three avoids a sequential fold
over the order's commands. The outcome of every other command follows from comparing its ``seq`` with theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    lower,
    struct,
    when,
)

from cartloom import messages
from cartloom.distributed.hot_keys import SALT_COLUMN, HotKeys
from cartloom.distributed.joins import skew_join
from cartloom.distributed.ordering import SLICE_COLUMN, with_slice
from cartloom.functions.bodies import (
    get_json_field,
    parse_order_id,
    get_wallet_error,
    parse_wallet,
    with_parsed_document,
)
from cartloom.functions.large_bodies import with_parsable_bodies
from cartloom.functions.money import (
    courier_share,
    owner_share,
    format_wei_share,
    format_wei,
)
from cartloom.functions.rules import first_match, zero_if_null, map_literal_values
from cartloom.schemas import WEI_SUM
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop
from cartloom.terms import (
    COMMAND_ROLES,
    COMPLETE,
    CREATED,
    DELIVER,
    DELIVERED,
    IN_DELIVERY,
    NO_COURIER,
    PAID,
    PAY,
    PENDING,
    PICK_UP,
    UNPAID,
)

# Columns holding the seq of a group's accepted commands, keyed by the escrow state at the start of the group.
_STEPS_BY_STATE = {
    UNPAID: ("first_pay", "pick_up_after_pay", "deliver_after_both"),
    PAID: ("first_pick_up", "deliver_after_pick_up"),
    IN_DELIVERY: ("first_deliver",),
}
_FIRST_STEPS = [step for steps in _STEPS_BY_STATE.values() for step in steps]


def decode_commands(commands: DataFrame) -> DataFrame:
    """Parse each logged command's body and check whether the caller has the required role."""
    is_pick_up = col("action") == PICK_UP
    address = get_json_field("document", "address")
    has_role = array_contains(
        "caller_roles", map_literal_values(col("action"), COMMAND_ROLES)
    )
    return with_parsed_document(with_parsable_bodies(commands)).select(
        "seq",
        "ts",
        "action",
        coalesce(has_role, lit(False)).alias("is_authorized"),
        get_json_field("document", "id").isNotNull().alias("has_id"),
        parse_order_id("document").alias("order_id"),
        when(is_pick_up, parse_wallet(address)).alias("new_courier"),
        when(
            is_pick_up, get_wallet_error(address, messages.COURIER_ADDRESS_MISSING)
        ).alias("address_error"),
        lower("actor_address").alias("actor"),
        "balance_wei",
        "fee_wei",
    )


def check_commands(decoded_commands: DataFrame, shop: Shop) -> DataFrame:
    """Return each distinct command with its order's stored status and escrow, and its state-independent checks.

    ``error`` covers the action, the role and the order id. ``address_error`` covers a pick-up's courier address. It
    is a separate column because the order status check falls between the two in precedence.
    """
    error = first_match(
        (~col("action").isin(*COMMAND_ROLES), messages.UNKNOWN_ACTION),
        (~col("is_authorized"), messages.UNAUTHORIZED),
        (~col("has_id"), messages.ORDER_ID_MISSING),
        (col("state").isNull(), messages.INVALID_ORDER_ID),
    )
    # An amount that overflows the decimal type exceeds any balance.
    funds = col("balance_wei") - zero_if_null("fee_wei")
    amount_due = col("amount_wei")
    lacks_funds = coalesce(
        funds < amount_due.try_cast(WEI_SUM), funds.isNotNull() & amount_due.isNotNull()
    )
    return _with_stored_orders(decoded_commands, shop).select(
        "seq",
        "ts",
        "action",
        "order_id",
        error.alias("error"),
        "address_error",
        "new_courier",
        "actor",
        "fee_wei",
        col("actor").eqNullSafe(lower("customer_address")).alias("is_customer"),
        lacks_funds.alias("lacks_funds"),
        col("status").alias("stored_status"),
        col("state").alias("stored_state"),
        col("courier_address").alias("stored_courier"),
        amount_due.cast("string").alias("amount_wei"),
    )


def _with_stored_orders(decoded_commands: DataFrame, shop: Shop) -> DataFrame:
    """Deduplicate the commands and join each to its order's status and escrow.

    Deduplication and the join share one shuffle by order. Hot and null order ids are salted to avoid skew.
    """
    hot_keys = HotKeys(decoded_commands, "order_id")
    join_keys = ["order_id", SALT_COLUMN]
    stored_orders = hot_keys.replicate(
        shop.shop_orders.select("order_id", "status")
    ).join(hot_keys.replicate(shop.escrows), join_keys)
    return (
        hot_keys.scatter(decoded_commands, "seq")
        .repartition(*join_keys)
        .distinct()
        .join(stored_orders, join_keys, "left")
    )


def check_command_log(shop: Shop) -> DataFrame:
    """Check the shop's full command log and checkpoint the result for reuse."""
    return checkpoint(check_commands(decode_commands(shop.order_commands), shop))


def restore_initial_state(checked_commands: DataFrame, history: DataFrame) -> DataFrame:
    """Reset the stored order columns of newly checked commands to their values before earlier runs updated them."""
    stored_columns = ["stored_status", "stored_state", "stored_courier"]
    initial_states = history.select(
        "order_id", struct(*stored_columns).alias("origin")
    ).distinct()
    restored = skew_join(
        checked_commands, initial_states, "order_id", "left"
    ).withColumns({name: coalesce(f"origin.{name}", name) for name in stored_columns})
    return restored.select(checked_commands.columns)


def order_progress(checked_commands: DataFrame) -> DataFrame:
    """Return one row per order that has at least one accepted command.

    ``pay``, ``pick_up`` and ``deliver`` hold the accepted command for that action (seq, ts, wallet, fee_wei,
    is_customer), or null. ``status``, ``state`` and ``courier_address`` hold the order's resulting state.
    """
    candidates, is_sliced = with_slice(
        checked_commands.where(_is_eligible()), ["seq"], ["order_id"]
    )
    if is_sliced:
        # Prune each slice first: across all starting states, at most six of its commands can be accepted.
        sliced = _with_first_steps(
            candidates.where(col(SLICE_COLUMN).isNotNull()), "order_id", SLICE_COLUMN
        )
        pruned = sliced.where(col("seq").isin(*map(col, _FIRST_STEPS))).drop(
            *_FIRST_STEPS
        )
        candidates = candidates.where(col(SLICE_COLUMN).isNull()).unionByName(pruned)

    stored_state = col("stored_state")
    is_accepted = first_match(
        *[
            (stored_state == state, col("seq").isin(*map(col, steps)))
            for state, steps in _STEPS_BY_STATE.items()
        ]
    )
    command = struct(
        "seq",
        "ts",
        coalesce("new_courier", "actor").alias("wallet"),
        "fee_wei",
        "is_customer",
    )
    courier = coalesce("pick_up.wallet", "stored_courier")
    paid, picked_up, delivered = (
        col(action).isNotNull() for action in (PAY, PICK_UP, DELIVER)
    )
    return (
        _with_first_steps(candidates, "order_id")
        .where(is_accepted)
        .groupBy(
            "order_id", "stored_status", "stored_state", "stored_courier", "amount_wei"
        )
        .agg(
            *[
                F.max(when(col("action") == action, command)).alias(action)
                for action in COMMAND_ROLES
            ]
        )
        .withColumns(
            {
                "courier_address": courier,
                DELIVER: when(lower(courier) != NO_COURIER, col(DELIVER)),
            }
        )
        .where(paid | picked_up | delivered)
        .withColumns(
            {
                "status": _derive_order_status(picked_up, delivered),
                "state": _derive_escrow_state(paid, picked_up, delivered),
            }
        )
        .drop("stored_state", "stored_courier")
    )


def replay_log(shop: Shop) -> DataFrame:
    """Compute ``order_progress`` for the full command log. Delivered escrows are final, so they are skipped."""
    open_escrows = shop.escrows.where(col("state").isin(*_STEPS_BY_STATE))
    return order_progress(check_command_log(shop.replace(escrows=open_escrows)))


def can_advance(table_name: str) -> Column:
    """Return a condition matching the rows of ``shop_orders`` or ``escrows`` that are in a non-terminal state."""
    return {
        "shop_orders": col("status").isin(CREATED, PENDING),
        "escrows": col("state").isin(*_STEPS_BY_STATE),
    }[table_name]


def get_candidate_commands(
    checked_commands: DataFrame, progress: DataFrame
) -> DataFrame:
    """Return commands that are accepted, or could be once late commands arrive. Only these affect future progress.

    A late command can only make a transition earlier, so commands after the accepted one for their action are dropped.
    """
    accepted_seq = first_match(
        *[(col("action") == action, col(f"{action}.seq")) for action in COMMAND_ROLES]
    )
    return (
        skew_join(
            checked_commands.where(_is_eligible()),
            progress.select("order_id", *COMMAND_ROLES),
            "order_id",
            "left",
        )
        .where(accepted_seq.isNull() | (col("seq") <= accepted_seq))
        .select(checked_commands.columns)
    )


def _is_eligible() -> Column:
    """Return a condition matching commands that pass every rule independent of their position in the log."""
    action = col("action")
    status = col("stored_status")
    state = col("stored_state")
    awaits_courier = (
        (status == CREATED)
        & state.isin(UNPAID, PAID)
        & (lower("stored_courier") == NO_COURIER)
    )
    is_in_delivery = (status == PENDING) & (state == IN_DELIVERY)
    return col("error").isNull() & first_match(
        (action == PAY, (state == UNPAID) & ~col("lacks_funds")),
        (action == PICK_UP, awaits_courier & col("address_error").isNull()),
        (action == DELIVER, (awaits_courier | is_in_delivery) & col("is_customer")),
    )


def _with_first_steps(candidates: DataFrame, *group_by: str) -> DataFrame:
    window = Window.partitionBy(*group_by)

    def first_seq(action: str, after_column: str | None = None) -> Column:
        is_after_previous = (
            lit(True) if after_column is None else col("seq") > col(after_column)
        )
        return F.min(
            when((col("action") == action) & is_after_previous, col("seq"))
        ).over(window)

    return (
        candidates.withColumns(
            {
                "first_pay": first_seq(PAY),
                "first_pick_up": first_seq(PICK_UP),
                "first_deliver": first_seq(DELIVER),
            }
        )
        .withColumns(
            {
                "pick_up_after_pay": first_seq(PICK_UP, "first_pay"),
                "deliver_after_pick_up": first_seq(DELIVER, "first_pick_up"),
            }
        )
        .withColumn("deliver_after_both", first_seq(DELIVER, "pick_up_after_pay"))
    )


def _derive_order_status(picked_up: Column, delivered: Column) -> Column:
    return first_match((delivered, COMPLETE), (picked_up, PENDING)).otherwise(
        col("stored_status")
    )


def _derive_escrow_state(paid: Column, picked_up: Column, delivered: Column) -> Column:
    return first_match(
        (delivered, DELIVERED), (picked_up, IN_DELIVERY), (paid, PAID)
    ).otherwise(col("stored_state"))


def command_verdicts(checked_commands: DataFrame, progress: DataFrame) -> DataFrame:
    """Return (seq, ts, action, actor, order_id, error), validating each command against its order's state at the time."""
    transitions = progress.select(
        "order_id",
        col("pick_up.wallet").alias("picked_by"),
        *[col(f"{action}.seq").alias(f"{action}_seq") for action in COMMAND_ROLES],
    )
    paid, picked_up, delivered = (
        col(f"{action}_seq") < col("seq") for action in (PAY, PICK_UP, DELIVER)
    )
    status = _derive_order_status(picked_up, delivered)
    state = _derive_escrow_state(paid, picked_up, delivered)
    has_courier = (
        when(picked_up, col("picked_by")).otherwise(lower("stored_courier"))
        != NO_COURIER
    )
    rules_by_action = {
        PAY: [
            (state != UNPAID, messages.ALREADY_PAID),
            (col("lacks_funds"), messages.INSUFFICIENT_FUNDS),
        ],
        PICK_UP: [
            (status != CREATED, messages.INVALID_ORDER_ID),
            (col("address_error").isNotNull(), col("address_error")),
            (state != PAID, messages.NOT_PAID),
            (has_courier, messages.NOT_DELIVERABLE),
        ],
        DELIVER: [
            (status != PENDING, messages.INVALID_ORDER_ID),
            (~col("is_customer"), messages.WRONG_CUSTOMER),
            (state == UNPAID, messages.NOT_PAID),
            ((state != IN_DELIVERY) | ~has_courier, messages.NOT_DELIVERABLE),
        ],
    }
    state_error = first_match(
        *[
            (col("action") == action, first_match(*rules))
            for action, rules in rules_by_action.items()
        ]
    )
    return skew_join(checked_commands, transitions, "order_id", "left").select(
        "seq",
        "ts",
        "action",
        "actor",
        "order_id",
        coalesce("error", state_error).alias("error"),
    )


def log_verdicts(shop: Shop) -> DataFrame:
    """Compute ``command_verdicts`` for the shop's full command log."""
    checked_commands = check_command_log(shop)
    return command_verdicts(checked_commands, order_progress(checked_commands))


def apply_progress(df: DataFrame, progress: DataFrame) -> DataFrame:
    """Update the status, state and courier columns, where present, of a table keyed by ``order_id``."""
    update_columns = [
        name for name in ("status", "state", "courier_address") if name in df.columns
    ]
    updates = progress.select(
        "order_id", *[col(name).alias(f"new_{name}") for name in update_columns]
    )
    return (
        df.join(updates, "order_id", "left")
        .withColumns({name: coalesce(f"new_{name}", name) for name in update_columns})
        .select(df.columns)
    )


def order_states(shop: Shop) -> DataFrame:
    """Return every order with its escrow's ``state`` and ``courier_address``, both null if it has no escrow."""
    return shop.shop_orders.join(
        shop.escrows.select("order_id", "state", "courier_address"), "order_id", "left"
    )


def payouts(delivered_escrows: DataFrame, settled_at: Column) -> DataFrame:
    """Build ledger rows for delivered escrows, with the amount and the owner and courier shares as digit strings."""
    return delivered_escrows.select(
        "order_id",
        lower("courier_address").alias("courier_address"),
        settled_at.alias("settled_at"),
        format_wei("amount_wei").alias("amount_wei"),
        format_wei_share(owner_share, "amount_wei").alias("owner_wei"),
        format_wei_share(courier_share, "amount_wei").alias("courier_wei"),
    )


def new_payouts(progress: DataFrame) -> DataFrame:
    """Build ledger rows for the deliveries confirmed by the replayed commands."""
    return payouts(progress.where(col(DELIVER).isNotNull()), col("deliver.ts"))


def invalidated_payouts(ledger: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the ids of orders in the ledger whose courier or delivery time differs after the replay."""
    replayed = progress.select(
        "order_id",
        col("pick_up.wallet").alias("picked_by"),
        col("deliver.ts").alias("ts"),
    )
    has_changed = (col("picked_by") != col("courier_address")) | (
        col("ts") != col("settled_at")
    )
    return ledger.join(replayed, "order_id").where(has_changed).select("order_id")


def settlement_ledger(shop: Shop, progress: DataFrame | None = None) -> DataFrame:
    """Build the ledger of all delivered escrows after replay. ``settled_at`` is null for those stored as delivered."""
    existing_payouts = payouts(
        shop.escrows.where(col("state") == DELIVERED), lit(None).cast("timestamp")
    )
    return existing_payouts.unionByName(
        new_payouts(replay_log(shop) if progress is None else progress)
    )
