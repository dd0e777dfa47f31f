"""The batch jobs match the sequential reference model and can be safely stopped and rerun."""

from collections import defaultdict
from decimal import Decimal
from itertools import product as combinations_of
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from cartloom.analytics import audits
from cartloom.distributed.joins import union_all
from cartloom.operators import lifecycle
from cartloom.plans import accounts, analyses, commands, orders, sql
from cartloom.schemas import PRIMARY_KEYS, PUBLISHED_TABLES, SCHEMAS
from cartloom.sources.shop import open_shop
from cartloom.sources.store import Store
from tests.support.compare import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.support.rows import (
    ZERO_ADDRESS,
    PASSWORD,
    at,
    command,
    deletion,
    escrow,
    item,
    log_row,
    order,
    order_body,
    product,
    sign_up,
    wallet,
)
from tests.support.sequential import SequentialShop, parse_price


def test_stranded_catalog_products(spark, awkward, awkward_source):
    invalid_lines = {row[:2] for row in SequentialShop(awkward).line_errors()}
    model = SequentialShop(awkward).run_all()
    attempts = defaultdict(list)
    for upload_id, records in model.rejected_uploads.items():
        for line_no, fields in enumerate(records):
            if (upload_id, line_no) not in invalid_lines:
                category_field, name, price = fields
                attempts[name.lower()].append(
                    (
                        upload_id,
                        line_no,
                        category_field.split("|"),
                        name,
                        parse_price(price),
                    )
                )
    missing_names = attempts.keys() - {
        name.lower() for _, name, _ in model.rows("products")
    }
    expected = [(*attempts[name][-1], len(attempts[name])) for name in missing_names]
    assert_same_rows(
        analyses.stranded_catalog_products(spark, awkward_source), expected
    )


@pytest.mark.parametrize("slice_size", [3, 1_000_000])
def test_short_command_sequences_match_model_from_every_initial_state(
    make_shop, slices_of, slice_size
):
    slices_of(slice_size)
    command_specs = [
        ("pay", 1, None),
        ("pay", 1, 0),
        ("pick_up", 8, None),
        ("pick_up", ZERO_ADDRESS, None),
        ("deliver", 1, None),
    ]
    initial_states = combinations_of(
        ["CREATED", "PENDING", "COMPLETE"],
        ["Created", "Paid", "InDelivery", "Delivered"],
        [ZERO_ADDRESS, wallet(9)],
    )
    cases = [
        (initial, steps)
        for initial in initial_states
        for steps in combinations_of(command_specs, repeat=3)
    ]
    cases += [
        (("CREATED", "Created", ZERO_ADDRESS), steps)
        for steps in combinations_of(command_specs, repeat=5)
    ]
    tables = {"shop_orders": [], "escrows": [], "order_commands": []}
    for order_id, ((status, state, courier), steps) in enumerate(cases):
        tables["shop_orders"].append(order(order_id, status))
        tables["escrows"].append(escrow(order_id, state, courier=courier))
        for step_no, (action, party, balance) in enumerate(steps):
            tables["order_commands"].append(
                command(
                    step_no * len(cases) + order_id, action, order_id, party, balance
                )
            )
    verdicts = lifecycle.log_verdicts(make_shop(**tables)).select(
        "seq", "order_id", "error"
    )
    assert_same_rows(verdicts, SequentialShop(tables).run_commands())


def diff_versions(table_name, *versions):
    old, new = (
        {":".join(map(str, row[: len(PRIMARY_KEYS[table_name])])): row for row in rows}
        for rows in versions
    )
    for key in old.keys() ^ new.keys():
        yield table_name, key, "insert" if key in new else "delete", []
    for key in old.keys() & new.keys():
        columns = zip(SCHEMAS[table_name].names, old[key], new[key], strict=True)
        if changed_columns := sorted(
            column for column, before, after in columns if before != after
        ):
            yield table_name, key, "update", changed_columns


def test_account_ids_are_not_reused_across_incremental_runs(
    spark, make_source, tmp_path
):
    log = [
        sign_up(1, "a@shop.test"),
        sign_up(2, "b@shop.test"),
        deletion(3, "B@shop.test"),
        sign_up(4, "A@shop.test"),
    ]
    log += [
        sign_up(5, "b@shop.test"),
        deletion(6, "a@shop.test"),
        deletion(7, "a@shop.test"),
    ]
    accounts.apply_account_requests(
        spark, make_source(account_requests=log[:4]), tmp_path
    )
    verdicts = accounts.apply_account_requests(
        spark, make_source(account_requests=log), tmp_path
    )
    assert_same_rows(
        verdicts, SequentialShop({"account_requests": log}).run_account_requests()
    )
    assert_same_rows(
        Store(spark, tmp_path).read("accounts"), [(3, "b@shop.test", "Ann", "Lee", 2)]
    )
    assert not any(
        PASSWORD in str(pq.read_table(path).to_pylist())
        for path in tmp_path.rglob("*.parquet")
    )


def test_max_value_order_is_placed_and_settled_without_precision_loss_or_schema_change(
    spark, make_source, tmp_path
):
    tables = {"products": [product(1, price="9999999999999999.99")]}
    log = [
        log_row(1, "a@shop.test", order_body()),
        log_row(2, "a@shop.test", order_body(*[(1, 2**31 - 1)] * 100)),
    ]
    total = 999_999_999_999_999_999 * (2**31 - 1)
    wei = total * 620_000_000_000_000
    for log_snapshot in (log[:1], log):
        placed_orders = orders.place_orders(
            spark, make_source(**tables, order_requests=log_snapshot), tmp_path
        )
        for name in ("shop_orders", "order_items", "escrows"):
            assert Store(spark, tmp_path).read(name).schema == PUBLISHED_TABLES[name]
    assert_same_rows(
        placed_orders.select("order_id", "n_items", "total", "amount_wei"),
        [(1, 0, Decimal(0), "0"), (2, 1, Decimal(total), str(wei))],
    )

    steps = [
        command(1, "pay", 2, balance=10**30 - 1),
        command(2, "pay", 2),
        command(3, "pick_up", 2, 9),
    ]
    commands.apply_order_commands(
        spark, make_source(order_commands=[*steps, command(4, "deliver", 2)]), tmp_path
    )
    store = Store(spark, tmp_path)
    shop = open_shop(spark, make_source()).updated_by(store)
    assert_same_rows(
        store.read("rejected_commands").select("seq", "error"),
        [(1, "Insufficient funds")],
    )
    payouts = lifecycle.settlement_ledger(shop).select("owner_wei", "courier_wei")
    assert_same_rows(payouts, [(str(wei * 4 // 5), str(wei // 5))])
    assert audits.escrow_reconciliation(shop).isEmpty()


def simulate_late_arrivals(log, seed):
    """Return three cumulative snapshots of the log, one per run, in which any row may arrive late."""
    shuffled = Random(seed).sample(log, len(log))
    return [shuffled[: len(log) // 2], shuffled[: len(log) * 5 // 6], log]


def test_late_commands_match_in_order_processing(spark, awkward, make_source, tmp_path):
    for log_snapshot in simulate_late_arrivals(awkward["order_commands"], 0):
        previous_store = Store(spark, tmp_path)
        source = make_source(**awkward | {"order_commands": log_snapshot})
        states = commands.apply_order_commands(spark, source, tmp_path)
    assert_matches_sql(states, sql.build_query("apply_order_commands"), source)
    store = Store(spark, tmp_path)
    verdicts = union_all(
        store.read(f"{verdict}_commands") for verdict in ("accepted", "rejected")
    )
    assert_same_rows(
        verdicts.select("seq", "order_id", "error"),
        SequentialShop(awkward).run_commands(),
    )
    for name in ("shop_orders", "escrows"):
        changed_rows = set(to_sorted_rows(store.read(name))) - set(
            to_sorted_rows(previous_store.read(name))
        )
        assert changed_rows and pq.read_table(store.paths(name)[-1]).num_rows == len(
            changed_rows
        )


def test_late_account_requests_match_in_order_processing(
    spark, awkward, make_source, tmp_path
):
    seq_by_user_id = {}
    for log_snapshot in simulate_late_arrivals(awkward["account_requests"], 0):
        source = make_source(**awkward | {"account_requests": log_snapshot})
        verdicts = accounts.apply_account_requests(spark, source, tmp_path)
        sign_ups = (
            Store(spark, tmp_path)
            .read("accepted_account_requests")
            .where("action != 'delete'")
        )
        assert all(
            seq_by_user_id.setdefault(key, seq) == seq
            for key, seq in to_sorted_rows(sign_ups.select("user_id", "seq"))
        )

    # New accounts keep the ids assigned on arrival, so compare them by the seq of their sign-up request.
    model = SequentialShop(awkward)
    expected = [
        (seq, model.created_seqs.get(key, key), error)
        for seq, key, error in model.run_account_requests()
    ]
    assert_same_rows(
        [
            (seq, seq_by_user_id.get(key, key), error)
            for seq, key, error in to_sorted_rows(verdicts)
        ],
        expected,
    )
    assert_same_rows(
        [
            (seq_by_user_id.get(key, key), *rest)
            for key, *rest in to_sorted_rows(Store(spark, tmp_path).read("accounts"))
        ],
        [
            (model.created_seqs.get(key, key), *rest)
            for key, *rest in model.rows("accounts")
        ],
    )


def test_settlement_ledger_is_idempotent(spark, awkward_source, tmp_path):
    commands.settlement_ledger(spark, awkward_source, tmp_path)
    ledger = commands.settlement_ledger(spark, awkward_source, tmp_path)
    assert_matches_sql(ledger, sql.build_query("settlement_ledger"), awkward_source)


def test_order_lines_overwrites_only_the_target_month_partition(
    spark, make_source, tmp_path
):
    tables = {
        "products": [product(1)],
        "shop_orders": [
            order(1, when=at(seconds=-1)),
            order(2),
            order(3, when=at(days=30)),
        ],
    }
    items = [item(1, 1), item(2, 1), item(3, 1), item(3, 9), item(9, 1)]
    orders.order_lines_table(spark, make_source(**tables, order_items=items), tmp_path)
    previous_store = Store(spark, tmp_path)
    assert_same_rows(
        previous_store.read("rejected_order_items").select("order_id", "reason"),
        [(3, "missing_product"), (9, "missing_order")],
    )

    updated_source = make_source(**tables, order_items=[item(1, 1, 5), item(2, 1, 5)])
    orders.order_lines_table(spark, updated_source, tmp_path, month="2024-09")
    lines = orders.order_lines_table(spark, updated_source, tmp_path, month="2024-10")
    assert_same_rows(
        lines.select("order_month", "quantity"), [("2024-08", 1), ("2024-09", 5)]
    )
    (unchanged_partition,) = set(previous_store.paths("order_lines")) & set(
        Store(spark, tmp_path).paths("order_lines")
    )
    assert Path(unchanged_partition).name.endswith("=2024-08")
