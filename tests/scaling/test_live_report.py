"""Tests that micro-batches of the streaming product report do not rescan orders in a terminal state."""

from cartloom.streaming.feeds import Feeds
from cartloom.streaming.orders import stream_product_statistics
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    command,
    write_feed_batches,
    escrow,
    item,
    log_row,
    order,
    order_body,
    product,
)
from tests.support.usage import measured


def test_completed_orders_are_scanned_only_at_startup(spark, make_source, tmp_path):
    completed_ids = range(2, 20_000)
    source = make_source(
        products=[product(1, "Lamp")],
        shop_orders=[
            order(1),
            *(order(order_id, "COMPLETE") for order_id in completed_ids),
        ],
        escrows=[
            escrow(1),
            *(escrow(order_id, "Delivered") for order_id in completed_ids),
        ],
        order_items=[item(1, 1, 5), *(item(order_id, 1) for order_id in completed_ids)],
    )
    write_feed_batches(
        tmp_path,
        "order_commands",
        [command(1, "pay", 1), command(2, "pick_up", 1)],
        [command(3, "deliver", 1)],
    )
    write_feed_batches(
        tmp_path, "order_requests", [log_row(1, "ann@shop.test", order_body((1, 2)))]
    )
    with measured(spark) as metrics:
        report = stream_product_statistics(
            spark, source, Feeds(tmp_path, files_per_batch=1)
        )
    assert_same_rows(report, [("Lamp", len(completed_ids) + 5, 2)])
    assert metrics.scanned_rows < 6 * len(completed_ids)


def test_handles_nulls_and_duplicates_in_open_orders(spark, make_source, tmp_path):
    source = make_source(
        products=[product(1, "Lamp"), (2, None, None)],
        shop_orders=[
            order(1),
            order(1),
            order(2, None),
            order(3),
            order(4),
            order(5),
            order(None),
        ],
        escrows=[
            escrow(1),
            escrow(1),
            escrow(2),
            escrow(3, None),
            escrow(4, "Delivered"),
            escrow(None),
        ],
        order_items=[
            *[
                item(1, 1),
                item(1, 1),
                item(1, None),
                item(1, 1, None),
                item(None, 1),
                item(5, 2, 7),
            ],
            *[item(2, 1, 10), item(3, 1, 100), item(4, 1, 1000), item(5, 1, 10_000)],
        ],
    )
    steps = [
        (action, order_id)
        for action in ("pay", "pick_up", "deliver")
        for order_id in (1, 2, 3, 4, 5, None)
    ]
    write_feed_batches(
        tmp_path,
        "order_commands",
        [command(seq, *step) for seq, step in enumerate(steps)] * 2,
    )
    write_feed_batches(tmp_path, "order_requests", [log_row(1, "ann@shop.test", None)])
    report = stream_product_statistics(spark, source, Feeds(tmp_path))
    assert_same_rows(report, [("Lamp", 2, 11_102), (None, 0, 7)])
