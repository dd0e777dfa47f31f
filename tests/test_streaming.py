"""Test that streaming jobs match batch results despite late data, duplicates, restarts and crashes."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartloom.sources.store import Commit, Store
from cartloom.streaming import catalog, commands, orders, searches
from cartloom.streaming.feeds import Feeds
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.rows import (
    ZERO_ADDRESS,
    at,
    command,
    write_feed_batches,
    escrow,
    item,
    log_row,
    order,
    order_body,
    product,
    wallet,
)
from tests.support.sequential import SequentialShop


@pytest.fixture
def feeds(tmp_path):
    return Feeds(tmp_path / "feeds", files_per_batch=1)


@pytest.fixture
def target(tmp_path):
    return tmp_path / "target"


@pytest.fixture
def source(make_source):
    return make_source(
        products=[
            product(1, "Lamp", "2.50"),
            product(2, "Desk", "10.00"),
            product(3, "Rug"),
        ],
        categories=[(1, "Home"), (2, "Light")],
        product_categories=[(1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 2, 1), (5, 2, 99)],
        shop_orders=[order(order_id) for order_id in range(1, 5)],
        escrows=[escrow(order_id, amount=7) for order_id in range(1, 5)],
        order_items=[item(1, 1, 3), item(2, 1, 4)],
    )


def search_row(seq, minutes, term, email="ann@shop.test"):
    return log_row(seq, email, term, None, when=at(minutes=minutes))


def order_request_row(seq, minutes, *line_items, email="ann@shop.test"):
    return log_row(seq, email, order_body(*line_items), when=at(minutes=minutes))


def test_command_outcomes_match_reference_model_with_late_data(
    spark, awkward, awkward_source, feeds, target
):
    command_rows = awkward["order_commands"]
    write_feed_batches(
        feeds.folder, "order_commands", command_rows[:300], command_rows[290:700]
    )
    commands.stream_command_outcomes(spark, awkward_source, feeds, target)
    write_feed_batches(
        feeds.folder, "order_commands", command_rows[700:] + command_rows[:20]
    )
    outcomes_df = commands.stream_command_outcomes(spark, awkward_source, feeds, target)
    assert_same_rows(outcomes_df, SequentialShop(awkward).run_commands())


def test_late_payment_validates_previously_received_pickup(
    spark, source, feeds, target
):
    write_feed_batches(
        feeds.folder,
        "order_commands",
        [command(2, "pick_up", 1, 9), command(3, "pick_up", 2, 9)],
    )
    write_feed_batches(
        feeds.folder, "order_commands", [command(1, "pay", 1), command(4, "pay", 2)]
    )
    assert to_sorted_rows(commands.stream_order_states(spark, source, feeds, target))[
        :3
    ] == [
        (1, "PENDING", "InDelivery", wallet(9)),
        (2, "CREATED", "Paid", ZERO_ADDRESS),
        (3, "CREATED", "Created", ZERO_ADDRESS),
    ]


def test_late_pickup_updates_or_retracts_settlement(spark, source, feeds, target):
    steps = {10: ("pay", 1), 30: ("pick_up", 9), 40: ("deliver", 1)}
    on_time_rows = [
        command(seq + key, action, key, party)
        for seq, (action, party) in steps.items()
        for key in (1, 2, 3)
    ]
    write_feed_batches(feeds.folder, "order_commands", on_time_rows)
    assert commands.stream_settlements(spark, source, feeds, target).count() == 3
    write_feed_batches(
        feeds.folder,
        "order_commands",
        [
            *on_time_rows,
            command(22, "pick_up", 2, 8),
            command(23, "pick_up", 3, ZERO_ADDRESS),
        ],
    )
    settlements_df = commands.stream_settlements(spark, source, feeds, target)
    assert_same_rows(
        settlements_df, [(1, wallet(9), "5", "2"), (2, wallet(8), "5", "2")]
    )


def test_pickups_become_overdue_as_event_time_advances(spark, source, feeds, target):
    payments = [command(key, "pay", key, when=at(hours=key)) for key in range(1, 5)]
    write_feed_batches(
        feeds.folder,
        "order_commands",
        payments,
        [command(20, "pay", 99, when=at(hours=52))],
    )
    assert [
        key
        for key, *_ in to_sorted_rows(
            commands.stream_overdue_pickups(spark, source, feeds, target)
        )
    ] == [1, 2, 3]
    late_pickups = [
        command(10, "pick_up", 1, 9, when=at(hours=49)),
        command(11, "pick_up", 2, 9, when=at(hours=51)),
    ]
    write_feed_batches(feeds.folder, "order_commands", late_pickups)
    alerts_df = commands.stream_overdue_pickups(spark, source, feeds, target)
    assert_same_rows(
        alerts_df, [(2, at(hours=50), at(hours=51)), (3, at(hours=51), None)]
    )


def test_late_command_counts_toward_burst_threshold(spark, feeds, target):
    burst = [
        command(
            seq, "pay", seq % 3 or "x", wallet(1).upper(), when=at(minutes=5 + seq / 2)
        )
        for seq in range(11)
    ]
    write_feed_batches(
        feeds.folder,
        "order_commands",
        burst[1:] + [command(99, "pay", 1, when=at(days=90))],
        burst[:5],
    )
    assert_same_rows(
        commands.stream_wallet_bursts(spark, feeds, target),
        [(wallet(1), at(minutes=0), 10, 2), (wallet(1), at(minutes=5), 11, 2)],
    )


def test_very_late_command_updates_only_affected_windows(spark, feeds, target):
    on_time_rows = [command(seq, "pay", 1, when=at(minutes=seq)) for seq in range(20)]
    later_batches = [[command(seq, "pay", 1, when=at(days=seq))] for seq in (98, 99)]
    write_feed_batches(
        feeds.folder,
        "order_commands",
        on_time_rows,
        *later_batches,
        [command(50, "pay", 2, when=at(minutes=7))],
    )
    assert_same_rows(
        commands.stream_wallet_bursts(spark, feeds, target).drop("wallet"),
        [(at(minutes=0), 11, 2), (at(minutes=5), 11, 2), (at(minutes=10), 10, 1)],
    )


def test_very_late_request_is_counted_once_in_hourly_window(
    spark, source, feeds, target
):
    first_request = order_request_row(1, 0, (2, 1))
    late_request = order_request_row(2, 59, (2, 5))
    later_batches = [[order_request_row(seq, 144_000, (2, 1))] for seq in (8, 9)]
    write_feed_batches(
        feeds.folder,
        "order_requests",
        [first_request],
        *later_batches,
        [first_request, late_request, late_request],
    )
    demand_df = orders.stream_hourly_category_demand(spark, source, feeds, target)
    assert_same_rows(demand_df, [(at(), 1, 2, 6, 60), (at(days=100), 1, 2, 2, 20)])


def test_intake_preserves_precision_at_max_price_and_quantity(
    spark, make_source, feeds, target
):
    write_feed_batches(
        feeds.folder,
        "order_requests",
        [order_request_row(1, 0, *[(1, 2**31 - 1)] * 100)],
    )
    source = make_source(products=[product(1, price="9999999999999999.99")])
    total = (10**18 - 1) * (2**31 - 1)
    expected = [(1, None, 1, Decimal(total), str(total * 620_000_000_000_000))]
    assert_same_rows(orders.stream_order_intake(spark, source, feeds, target), expected)


def test_intake_deduplicates_requests(spark, source, feeds, target):
    requests = [
        order_request_row(1, 0, (1, 1), (1, 2), (2, 0)),
        order_request_row(2, 0, (9, 1)),
        order_request_row(3, 0),
    ]
    write_feed_batches(feeds.folder, "order_requests", requests[:2] * 2, requests)
    assert_same_rows(
        orders.stream_order_intake(spark, source, feeds, target),
        [
            (1, None, 2, Decimal("7.50"), "4650000000000000"),
            (2, "Invalid product for request number 0.", None, None, None),
            (3, None, 0, Decimal(0), "0"),
        ],
    )
    assert Store(spark, target).read("accepted_order_items").count() == 2


def test_empty_feed_returns_empty_result(spark, source, feeds, target):
    write_feed_batches(feeds.folder, "order_requests")
    assert orders.stream_order_intake(spark, source, feeds, target).isEmpty()


def test_polling_stream_publishes_while_running(spark, feeds, target):
    write_feed_batches(feeds.folder, "search_requests", [search_row(1, 0, "lamp")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            searches.stream_search_sessions,
            spark,
            replace(feeds, interval=timedelta(seconds=1)),
            target,
        )
        while not (future.done() or "search_sessions" in Store(spark, target)):
            time.sleep(0.2)
        (query,) = spark.streams.active
        query.processAllAvailable()
        query.stop()
    assert future.result().count() == 1
    with pytest.raises(ValueError, match="its own target"):
        feeds.follow(
            "another", feeds.read(spark, "search_requests"), Store(spark, target), print
        )


@pytest.mark.parametrize(
    ("owner", "last_step"), [(Commit, "write_all"), (Store, "_publish")]
)
def test_demand_is_counted_exactly_once_after_crash(
    spark, source, feeds, target, monkeypatch, owner, last_step
):
    first_request = order_request_row(1, 59, (1, 2), (2, 1))
    write_feed_batches(
        feeds.folder,
        "order_requests",
        [first_request, order_request_row(3, 60, (1, 0), (3, 5))],
        [first_request, order_request_row(2, 0, (2, 1))],
    )
    original_method = getattr(owner, last_step)

    def call_then_crash(*args):
        original_method(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, last_step, call_then_crash)
        orders.stream_hourly_category_demand(spark, source, feeds, target)
    assert_same_rows(
        orders.stream_hourly_category_demand(spark, source, feeds, target),
        [
            (at(), 1, 2, 4, 25),
            (at(), 2, 1, 2, 5),
            (at(hours=1), 1, 1, 0, 0),
            (at(hours=1), 2, 1, 0, 0),
        ],
    )


def test_product_statistics_update_from_both_feeds(spark, source, feeds, target):
    command_rows = [
        command(1, "pay", 1),
        command(3, "pick_up", 1, 9),
        command(4, "deliver", 1),
    ]
    write_feed_batches(feeds.folder, "order_commands", command_rows)
    write_feed_batches(
        feeds.folder, "order_requests", [order_request_row(1, 0, (1, 10), (2, 0))]
    )
    assert_same_rows(
        orders.stream_product_statistics(spark, source, feeds, target),
        [("Desk", 0, 0), ("Lamp", 3, 14)],
    )
    write_feed_batches(
        feeds.folder,
        "order_commands",
        [*command_rows, command(2, "pick_up", 1, ZERO_ADDRESS)],
    )
    write_feed_batches(
        feeds.folder,
        "order_requests",
        [
            order_request_row(1, 0, (1, 10), (2, 0)),
            order_request_row(2, 0, (3, 1), (9, 1)),
        ],
    )
    assert_same_rows(
        orders.stream_product_statistics(spark, source, feeds, target),
        [("Desk", 0, 0), ("Lamp", 0, 14)],
    )


def test_uploads_are_checked_against_names_from_earlier_batches(
    spark, awkward, awkward_source, feeds, target
):
    uploads = sorted(awkward["catalog_uploads"], key=lambda row: row[0])
    model = SequentialShop(awkward)
    expected_rejections = [outcome for outcome in model.run_uploads() if outcome[2]]
    write_feed_batches(feeds.folder, "catalog_uploads", uploads[:30], uploads[20:])
    imported_df = catalog.stream_catalog_uploads(spark, awkward_source, feeds, target)
    assert_same_rows(
        imported_df.select(
            "product_id", "upload_id", "line_no", "name", "price", "categories"
        ),
        model.imported,
    )
    assert_same_rows(Store(spark, target).read("rejected_uploads"), expected_rejections)


def test_late_search_merges_two_sessions(spark, feeds, target):
    initial_rows = [
        search_row(1, 0, "Lamp"),
        search_row(2, 1, ""),
        search_row(4, 61, "lamp"),
        search_row(5, 91.001, None),
    ]
    write_feed_batches(
        feeds.folder,
        "search_requests",
        [*initial_rows, search_row(6, 31, "rug", "bo@shop.test")],
    )
    assert searches.stream_search_sessions(spark, feeds, target).count() == 4
    write_feed_batches(
        feeds.folder,
        "search_requests",
        [initial_rows[0], search_row(3, 31, "lamp ", "ANN@shop.test")],
    )
    assert_same_rows(
        searches.stream_search_sessions(spark, feeds, target),
        [
            ("ann@shop.test", at(), at(minutes=61), 4, 2),
            ("ann@shop.test", at(minutes=91.001), at(minutes=91.001), 1, 0),
            ("bo@shop.test", at(minutes=31), at(minutes=31), 1, 1),
        ],
    )


def test_searches_join_to_requests_regardless_of_arrival_order(spark, feeds, target):
    write_feed_batches(
        feeds.folder,
        "order_requests",
        [order_request_row(1, 30), order_request_row(3, 200)],
        [order_request_row(2, 40), order_request_row(1, 30)],
    )
    write_feed_batches(
        feeds.folder,
        "search_requests",
        [search_row(1, -0.001, "early"), search_row(3, 30, "tied")],
        [
            search_row(2, 0, "edge", "ANN@shop.test"),
            search_row(3, 30, "tied"),
            search_row(4, 30, None),
            search_row(5, 35, "Rug"),
        ],
    )
    attribution_df = searches.stream_search_attribution(spark, feeds, target)
    assert_same_rows(
        attribution_df, [(1, 3, 4, None), (2, 3, 5, "Rug"), (3, 0, None, None)]
    )
