"""Test user erasure and settlement ledger maintenance against hand-computed results."""

import shutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cartloom.plans import accounts, commands
from cartloom.sources.shop import open_shop
from cartloom.sources.store import Store
from tests.support.compare import assert_same_rows, to_sorted_rows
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
    sign_up,
    wallet,
)


def price_list(upload_id, hour, *lines):
    timestamp = at(hours=hour)
    return [
        (upload_id, n, timestamp, timestamp, key, price and Decimal(price))
        for n, (key, price) in enumerate(lines)
    ]


def test_erases_only_deleted_users_who_did_not_reregister(spark, make_source, tmp_path):
    deleted_email = "gone@shop.test"
    reregistered_email = "back@shop.test"
    guest_email = "guest@shop.test"
    source = make_source(
        accounts=[
            (1, "Gone@shop.test", "Gus", "Gone", 2),
            (2, reregistered_email, "Bea", "Back", 2),
        ],
        account_requests=[
            *(
                sign_up(1, deleted_email),
                deletion(2, deleted_email.upper()),
                sign_up(3, deleted_email, password="weak"),
            ),
            *(
                deletion(4, reregistered_email),
                sign_up(5, reregistered_email),
                sign_up(5, reregistered_email),
                deletion(6, guest_email),
                deletion(7, None),
            ),
        ],
        shop_orders=[
            order(1, email=deleted_email.upper(), total="4.20"),
            order(2, email=guest_email),
        ],
        order_requests=[log_row(1, deleted_email, "{}")] * 2,
        search_requests=[
            log_row(1, deleted_email, "lamp", None),
            log_row(2, reregistered_email, "desk", None),
        ],
    )
    for _ in range(2):
        assert_same_rows(
            accounts.erase_deleted_users(spark, source, tmp_path),
            [
                ("accounts", 3, reregistered_email),
                *(
                    ("account_requests", *row)
                    for row in [
                        (4, reregistered_email),
                        (5, reregistered_email),
                        (6, guest_email),
                        (7, None),
                    ]
                ),
                *(
                    ("shop_orders", 1, "erased"),
                    ("shop_orders", 2, guest_email),
                    ("order_requests", 1, "erased"),
                ),
                ("search_requests", 2, reregistered_email),
            ],
        )
    assert to_sorted_rows(open_shop(spark, tmp_path).shop_orders)[0] == order(
        1, email="erased", total="4.20"
    )
    parquet_contents = str(
        [pq.read_table(path).to_pylist() for path in tmp_path.rglob("*.parquet")]
    )
    assert "gone" not in parquet_contents.lower() and PASSWORD not in parquet_contents


def test_erasure_rejects_target_with_tables_from_other_jobs(
    spark, make_source, tmp_path
):
    Store(spark, tmp_path).publish("other", spark.range(1))
    with pytest.raises(ValueError, match="its own target"):
        accounts.erase_deleted_users(spark, make_source(), tmp_path)


def test_late_arriving_commands_update_or_delete_ledger_entries(
    spark, make_source, tmp_path
):
    order_ids = range(1, 5)
    steps = {10: ("pay", 1), 30: ("pick_up", 9), 50: ("deliver", 1)}
    tables = {
        "shop_orders": [order(key) for key in order_ids],
        "escrows": [escrow(key) for key in order_ids],
    }

    def update_ledger(log):
        rows = [command(seq, *rest, when=at(hours=seq)) for seq, *rest in log]
        ledger_df = commands.settlement_ledger(
            spark, make_source(**tables, order_commands=rows), tmp_path
        )
        return ledger_df.select("order_id", "courier_address", "settled_at")

    on_time_commands = [
        (seq + key, action, key, party)
        for seq, (action, party) in steps.items()
        for key in order_ids
    ]
    assert_same_rows(
        update_ledger(on_time_commands),
        [(key, wallet(9), at(hours=50 + key)) for key in order_ids],
    )
    late_commands = [
        (22, "pick_up", 2, 8),
        (23, "pick_up", 3, ZERO_ADDRESS),
        (44, "deliver", 4, 1),
    ]
    expected = [
        (1, wallet(9), at(hours=51)),
        (2, wallet(8), at(hours=52)),
        (4, wallet(9), at(hours=44)),
    ]
    assert_same_rows(update_ledger(on_time_commands + late_commands), expected)
    (ledger_path,) = Store(spark, tmp_path).paths("settlement_ledger")
    assert_same_rows(update_ledger(on_time_commands + late_commands), expected)
    assert ledger_path in Store(spark, tmp_path).paths("settlement_ledger")
