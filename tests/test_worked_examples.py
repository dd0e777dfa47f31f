"""Test analytics jobs on small datasets against hand-calculated results.

Each example is named after its job and returns the input tables and expected rows. The examples cover edge cases:
ties, orphan records, duplicate links and rows, inclusive bounds and days with no data.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from math import log

import pytest

from cartloom.jobs import JOBS
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    ZERO_ADDRESS,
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
    write_tables,
)

EXAMPLES = {}
UNIT = 620_000_000_000_000


def example(build):
    EXAMPLES[build.__name__] = build()
    return build


def september(day):
    return date(2024, 9, day)


def make_fulfilled_order_commands(
    order_id, payment_seconds, pickup_seconds, delivery_seconds, courier=9
):
    """Build an order's pay, pick_up and deliver commands at the given offsets in seconds from the start time."""
    return [
        command(payment_seconds, "pay", order_id),
        command(pickup_seconds, "pick_up", order_id, courier),
        command(delivery_seconds, "deliver", order_id),
    ]


@example
def daily_revenue():
    orders = [
        order(1, "COMPLETE", total="1", when=at(days=1, seconds=-1)),
        order(2, "complete", total="2", when=at(days=1)),
        order(3, total="4", when=at(days=7)),
    ]
    days_without_orders = [(september(day), 0, 0, 0, 3, 3) for day in range(3, 8)]
    days_with_orders = [
        (september(1), 1, 1, 1, 1, 1),
        (september(2), 1, 2, 0, 3, 3),
        (september(8), 1, 4, 0, 6, 7),
    ]
    return {"shop_orders": orders}, days_without_orders + days_with_orders


@example
def category_sales_rollup():
    tables = {
        "products": [product(1), product(2)],
        "categories": [(1, "A"), (2, "B")],
        "product_categories": [(1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 2, 99)],
        "shop_orders": [
            order(1, "COMPLETE"),
            order(2, "COMPLETE", when=at(seconds=-1)),
            order(3),
        ],
        "order_items": [
            item(1, 1, 2, "5"),
            item(1, 2, 1),
            item(1, 99),
            item(2, 2, 0),
            item(3, 1),
            item(99, 1),
        ],
    }
    return tables, [
        *(
            (category, month, 2, 10, 1)
            for category in "12"
            for month in ("2024-09", "ALL")
        ),
        *(
            ("NONE", "2024-08", 0, 0, 1),
            ("NONE", "2024-09", 1, 1, 1),
            ("NONE", "ALL", 1, 1, 2),
        ),
        *(
            ("ALL", "2024-08", 0, 0, 1),
            ("ALL", "2024-09", 3, 11, 1),
            ("ALL", "ALL", 3, 11, 2),
        ),
    ]


@example
def top_products_per_category():
    units_sold = {1: 2, 2: 2, 3: 9, 4: 2, 5: 2, 6: 2, 7: 0, 99: 50}
    tables = {
        "products": [product(key) for key in range(1, 8)],
        "categories": [(1, "A"), (2, "B")],
        "product_categories": [
            *((key, key, 1) for key in units_sold),
            (20, 3, 1),
            (21, 6, 2),
            (22, 7, 2),
            (23, 3, 77),
        ],
        "shop_orders": [order(1, "COMPLETE"), order(2, "PENDING")],
        "order_items": [
            *(item(1, *entry) for entry in units_sold.items()),
            item(2, 6, 30),
        ],
    }
    top_products = [
        (1, rank, key, f"Thing {key}", units_sold[key])
        for rank, key in enumerate([3, 1, 2, 4, 5], 1)
    ]
    return tables, [*top_products, (2, 1, 6, "Thing 6", 2)]


@example
def product_revenue_classes():
    tables = {
        "products": [product(key) for key in range(1, 6)],
        "shop_orders": [order(1, "COMPLETE"), order(2)],
        "order_items": [
            item(1, 3, 40),
            item(1, 2, 40),
            item(1, 4, 15),
            item(1, 5, 5),
            item(1, 99, 70),
            item(2, 1, 9),
        ],
    }
    class_a_rows = [(2, 40, 1, 40, "A"), (3, 40, 2, 80, "A")]
    return tables, [
        *class_a_rows,
        (4, 15, 3, 95, "B"),
        (5, 5, 4, 100, "C"),
        (1, 0, 5, 100, "C"),
    ]


@example
def unsold_products():
    end_of_day = at(days=1, seconds=-1)
    tables = {
        "products": [product(key) for key in range(1, 4)],
        "shop_orders": [
            order(1, when=end_of_day),
            order(2, when=at(days=1)),
            order(3, when=at(days=90)),
        ],
        "order_items": [item(1, 1, 0), item(1, 2), item(2, 2, 0), item(99, 3)],
    }
    return tables, [(1, "Thing 1", end_of_day, 90), (3, "Thing 3", None, None)]


@example
def product_price_history():
    tables = {
        "products": [product(1, price="4"), product(2)],
        "shop_orders": [
            order(4),
            order(1, when=at(days=1)),
            order(2, when=at(days=2)),
            order(3, when=at(days=2)),
        ],
        "order_items": [
            item(4, 1, 2, "5"),
            item(1, 1, 3, "5"),
            item(2, 1, 0, "3"),
            item(3, 1, 1, "5"),
            item(99, 2),
        ],
    }
    return tables, [
        (1, 1, 5, at(), at(days=2), 5, 1),
        (1, 2, 3, at(days=2), at(days=2), 0, -1),
        (1, 3, 5, at(days=2), None, 1, 1),
    ]


@example
def category_rank_history():
    tables = {
        "products": [product(1)],
        "categories": [(1, "a"), (2, "B")],
        "product_categories": [(1, 1, 1), (2, 1, 1)],
        "shop_orders": [order(1, "PENDING")],
        "escrows": [escrow(1, "InDelivery", courier=wallet(9))],
        "order_items": [item(1, 1, 3)],
        "order_commands": [
            command(1, "deliver", 1, party=2),
            command(2, "deliver", 1, when=at(days=61)),
        ],
    }
    unchanged_ranks = [
        (month, key, 0, 3 - key, 0)
        for month in ("2024-09", "2024-10")
        for key in (1, 2)
    ]
    return tables, [*unchanged_ranks, ("2024-11", 1, 6, 1, 1), ("2024-11", 2, 0, 2, -1)]


@example
def category_price_elasticity():
    # Product 1's quantity drops from 4 to 1 at double the price. Product 2 is one sample short; 3 has only one price.
    sales = {
        1: [(4, "1"), (1, "2")] * 15 + [(0, "1"), (5, "0")],
        2: [(4, "1")] + [(1, "2")] * 28,
        3: [(2, "3")] * 30,
    }
    tables = {
        "products": [product(key) for key in sales],
        "categories": [(key, str(key)) for key in sales],
        "product_categories": [(0, 1, 1), *((key, key, key) for key in sales)],
        "order_items": [
            item(n, key, *sale)
            for key, samples in sales.items()
            for n, sale in enumerate(samples)
        ],
    }
    return tables, [(1, 30, -2.0, round(log(4), 6))]


@example
def customer_value_scores():
    orders = [
        order(1, email="a", total="1"),
        order(2, email="A", total="1", when=at(days=2)),
        order(3, email="b", total="2", when=at(days=2, seconds=-1)),
        order(4, email="a ", total="9"),
    ]
    return {"shop_orders": orders}, [
        ("a", 0, 2, 2, 4, 4, 1),
        ("b", 1, 1, 2, 2, 1, 1),
        ("a ", 2, 1, 9, 1, 1, 4),
    ]


@example
def customer_cohort_retention():
    november = at(days=61)
    orders = [order(1, email="a"), order(2, email="b"), order(3, email="b")]
    orders += [
        order(4, email="A", total="7", when=november),
        order(5, email="c", when=november),
    ]
    first_cohort = [
        ("2024-09", 0, 2, 2, 3, 1.0),
        ("2024-09", 1, 2, 0, 0, 0.0),
        ("2024-09", 2, 2, 1, 7, 0.5),
    ]
    return {"shop_orders": orders}, [*first_cohort, ("2024-11", 0, 1, 1, 1, 1.0)]


@example
def orders_without_account():
    deleted, recreated, transient = (
        f"{name}@shop.test" for name in ("left", "back", "brief")
    )
    tables = {
        "accounts": [(1, deleted.upper(), "L", "L", 2), (2, recreated, "B", "B", 2)],
        "account_requests": [
            *(deletion(1, deleted), deletion(2, recreated), sign_up(3, recreated)),
            *(sign_up(4, transient), deletion(5, transient)),
        ],
        "shop_orders": [
            *(order(1, "PENDING", deleted, "3"), order(2, "COMPLETE", deleted.title())),
            *(order(3, email=recreated), order(4, "COMPLETE", transient)),
        ],
    }
    return tables, [(deleted, "deleted", 2, 1, 3), (transient, "not_stored", 1, 0, 0)]


@example
def order_total_audit():
    tables = {
        "shop_orders": [
            order(1, total="3.10"),
            order(2, total="0.89"),
            order(3, total="0"),
        ],
        "order_items": [item(1, 1, 3), item(1, 2, 0), item(2, 1), item(99, 1)],
    }
    return tables, [
        (1, 2, 3, Decimal("0.10"), False),
        (2, 1, 1, Decimal("-0.11"), True),
        (3, 0, 0, 0, False),
    ]


@example
def escrow_reconciliation():
    tables = {
        "shop_orders": [
            order(1),
            order(2, "COMPLETE"),
            order(3),
            order(5, total="20000"),
        ],
        "escrows": [
            escrow(1, "Paid", amount=UNIT * 11 // 10),
            escrow(2, "InDelivery", amount=UNIT),
            escrow(4, "Delivered"),
            escrow(5, courier=wallet(9), amount=20_000 * UNIT - UNIT // 10 - 1),
        ],
    }
    mismatches = [
        (2, "state_mismatch"),
        (2, "courier_mismatch"),
        (5, "courier_mismatch"),
        (5, "amount_mismatch"),
    ]
    return tables, [*mismatches, (3, "no_escrow"), (4, "no_order")]


@example
def double_submitted_orders():
    duplicate_chain = [
        log_row(0, "a", "x"),
        log_row(60, "A", "x"),
        log_row(60, "A", "x"),
        log_row(120, "a", "x"),
    ]
    non_duplicates = [
        log_row(181, "a", "x"),
        log_row(1, "a", "x "),
        log_row(2, "b", "x"),
    ]
    non_duplicates += [log_row(3, "a", None), log_row(4, "a", None)]
    return {"order_requests": duplicate_chain + non_duplicates}, [
        (60, 0, 0, 1),
        (120, 60, 0, 2),
    ]


@example
def log_delivery_audit():
    def search_row(seq, delay):
        return (seq, at(seconds=seq), at(seconds=seq + delay), "a", None, None)

    # Request 0 is logged after 1, which ties with 601. Day 1's last request is logged after day 2's first.
    log_rows = [
        search_row(0, 601.9),
        search_row(1, 600),
        search_row(1, 600),
        search_row(601, 0),
        search_row(86_399, 2),
        search_row(86_400, 0),
    ]
    daily_stats = [(september(1), 4, 1, 1, 601, 2), (september(2), 1, 0, 0, 0, 0)]
    return {"search_requests": log_rows}, [
        ("search_requests", *stats) for stats in daily_stats
    ]


@example
def escrow_daily_balance():
    tables = {
        "shop_orders": [order(1)],
        "escrows": [
            escrow(1, amount=2**64),
            escrow(2, "Paid", amount=5),
            escrow(3, "Delivered", amount=70),
        ],
        "order_commands": [
            *make_fulfilled_order_commands(1, 0, 1, 2 * 86_400) * 2,
            command(3 * 86_400, "pay", 1),
        ],
    }
    large_amount = str(2**64)
    peak_balance = str(2**64 + 5)
    flows = [
        (large_amount, "0", peak_balance),
        ("0", "0", peak_balance),
        ("0", large_amount, "5"),
        ("0", "0", "5"),
    ]
    return tables, [(september(day), *flow) for day, flow in enumerate(flows, 1)]


@example
def wallet_net_flows():
    def payment_row(seq, payer, fee):
        return log_row(seq, "pay", ["customer"], f'{{"id": {seq}}}', payer, None, fee)

    tables = {
        "shop_orders": [order(key) for key in (1, 2, 3)],
        "escrows": [escrow(1, amount=7), escrow(2, amount=10), escrow(3, amount=0)],
        "order_commands": [
            *make_fulfilled_order_commands(1, 1, 5, 6),
            payment_row(2, wallet(9).upper(), 3),
            payment_row(3, None, None),
        ],
    }
    return tables, [
        (wallet(1), "7", "0", "0", "-7", 0),
        (wallet(9), "10", "3", "2", "-11", 1),
        ("owner", "0", "0", "5", "5", 0),
        ("unknown", "0", "0", "0", "0", 1),
    ]


@example
def courier_monthly_earnings():
    # Payouts are rounded per order, so two 6-wei orders earn the same as one 20-wei order.
    deliveries = {1: (7, 6), 2: (7, 6), 3: (8, 20), 4: (9, 15)}
    tables = {
        "shop_orders": [order(key) for key in deliveries],
        "escrows": [escrow(key, amount=wei) for key, (_, wei) in deliveries.items()],
        "order_commands": [
            row
            for n, (courier, _) in deliveries.items()
            for row in make_fulfilled_order_commands(n, n, 10 + n, 20 + n, courier)
        ],
    }
    tables["escrows"].append(escrow(5, "Delivered", courier=wallet(9)))
    rankings = [(wallet(7), 2, "4", 1), (wallet(8), 1, "4", 1), (wallet(9), 1, "3", 3)]
    return tables, [("2024-09", *ranking) for ranking in rankings]


@example
def courier_peak_load():
    tables = {
        "shop_orders": [order(1), order(2), order(3), order(4, "PENDING"), order(5)],
        "escrows": [
            escrow(1),
            escrow(2),
            escrow(3),
            escrow(4, "InDelivery", courier=wallet(8).upper()),
            escrow(5),
        ],
        "order_commands": [
            *(
                make_fulfilled_order_commands(1, 1, 10, 30)
                + make_fulfilled_order_commands(2, 2, 20, 50)
                + make_fulfilled_order_commands(3, 3, 40, 60)[:2]
            ),
            *(
                command(4, "deliver", 4),
                *make_fulfilled_order_commands(5, 5, 6, 7, courier=8),
            ),
        ],
    }
    return tables, [(wallet(9), 0, 2, at(seconds=20), 1), (wallet(8), 1, 1, None, 0)]


@example
def order_funnel_weekly():
    monday = at(days=1)
    tables = {
        "shop_orders": [
            order(1, "COMPLETE"),
            *(order(key, when=monday) for key in range(2, 6)),
        ],
        "escrows": [escrow(2), escrow(3), escrow(4, "InDelivery"), escrow(5)],
        "order_commands": [
            *make_fulfilled_order_commands(2, 1, 2, 3),
            command(4, "pay", 3),
        ],
    }
    return tables, [
        (date(2024, 8, 26), 1, 0, 0, 0, 0.0),
        (september(2), 4, 3, 2, 1, 0.25),
    ]


@example
def fulfilment_lead_times():
    delays = [-0.5, 1, 2, 3, 3, 5, 6, 7, 8.9, 9]
    tables = {
        "shop_orders": [order(key) for key in range(11)],
        "escrows": [*(escrow(key) for key in range(10)), escrow(10, "Paid")],
        "order_commands": [
            command(key, "pay", key, when=at(seconds=delay))
            for key, delay in enumerate(delays)
        ],
    }
    tables["order_commands"] += make_fulfilled_order_commands(10, 15, 20, 50)
    stages = [
        ("payment", 10, 3, 8, 9),
        ("delivery", 1, 30, 30, 30),
        ("whole", 1, 50, 50, 50),
    ]
    return tables, [("2024-09", *stage) for stage in stages]


@example
def open_order_ageing():
    ages = {1: 1, 2: 2, 4: 7, 3: 7, 5: 8, 6: 30, 7: 31, 8: 31, 9: 40}
    tables = {
        "shop_orders": [
            order(key, when=at(days=-age, hours=23)) for key, age in ages.items()
        ],
        "escrows": [escrow(8), escrow(9)],
        "order_commands": [
            command(1, "pay", 8),
            *make_fulfilled_order_commands(9, 2, 3, 4),
        ],
    }
    age_buckets = [
        ("0-1", 1, 1, 1),
        ("2-7", 3, 3, 3),
        ("8-30", 2, 2, 6),
        ("31+", 1, 1, 7),
    ]
    return tables, [
        *(("none", *bucket) for bucket in age_buckets),
        ("Paid", "31+", 1, 1, 8),
    ]


@example
def command_rejections_daily():
    late_refund = (9, at(hours=23), at(days=3), "refund", None, None, None, None, None)
    payments = [
        command(1, "pay", 1),
        command(1, "pay", 1),
        *(command(seq, "pay", 1) for seq in (2, 3, 4)),
    ]
    tables = {
        "shop_orders": [order(1)],
        "escrows": [escrow(1)],
        "order_commands": [*payments, late_refund],
    }
    return tables, [
        (september(1), "pay", "accepted", 1, 0.25),
        (september(1), "pay", "Transfer already complete.", 3, 0.75),
        (september(1), "refund", "Unknown action.", 1, 1.0),
    ]


@example
def orders_ready_for_pickup():
    tables = {
        "shop_orders": [order(key, email="a") for key in range(1, 7)],
        "escrows": [
            *(escrow(1, amount=7), escrow(2, "Paid"), escrow(3, "Paid")),
            *(escrow(4), escrow(5, "Paid"), escrow(6, "Paid", courier=wallet(9))),
        ],
        "order_commands": [
            command(5, "pay", 1),
            command(6, "pick_up", 5, ZERO_ADDRESS),
        ],
    }
    return tables, [
        (1, 2, "a", at(), "20"),
        (2, 3, "a", at(), "20"),
        (3, 1, "a", at(seconds=5), "2"),
    ]


@example
def order_request_recovery():
    seconds_per_day = 86_400
    log_rows = [
        *(
            log_row(0, "a", order_body((9, 1))),
            log_row(1, "a", order_body((1, 1), (9, 1))),
            log_row(2, "b", "{}"),
        ),
        *(
            log_row(seconds_per_day + 1, "A", order_body()),
            log_row(seconds_per_day + 2, "a", "{}"),
        ),
    ]
    expected = [
        ("Invalid product for request number N.", 2, 1, 0.5),
        ("Field requests is missing.", 2, 0, 0.0),
    ]
    return {"products": [product(1)], "order_requests": log_rows * 2}, expected


@example
def declined_payments():
    attempts = [(1, 99), (1, 0), (1, 100), (1, 0), (2, 5), (3, 100), (99, 0)]
    tables = {
        "shop_orders": [order(key) for key in (1, 2, 3)],
        "escrows": [escrow(key, amount=100) for key in (1, 2, 3)],
        "order_commands": [
            command(seq, "pay", key, balance=funds)
            for seq, (key, funds) in enumerate(attempts)
        ]
        * 2,
    }
    return tables, [
        (1, 2, at(), "100", at(seconds=2)),
        (2, 1, at(seconds=4), "100", None),
    ]


@example
def search_log_results():
    expected_by_terms = {
        (None, ""): (3, 2, 1),
        ("LAMP", None): (2, 2, 1),
        ("", "l_ght"): (1, 1, 1),
        ("__%__", "home"): (2, 1, 1),
        ("_" * 8, "%"): (1, 1, 2),
        ("_" * 9, None): (0, 0, None),
        ("0\\%", "h%e"): (1, 1, 2),
        ("rug", "light"): (0, 0, None),
    }
    tables = {
        "products": [
            product(1, "Lamp"),
            product(2, "Lamp 50%"),
            product(3, "Rug"),
            product(4, "Lamp without links"),
        ],
        "categories": [(1, "Home"), (2, "Light"), (3, "Unused")],
        "product_categories": [
            (1, 1, 1),
            (2, 1, 1),
            (3, 1, 2),
            (4, 2, 1),
            (5, 3, 1),
            (6, 4, 99),
            (7, 99, 3),
        ],
        "search_requests": [
            log_row(seq, "a", *terms) for seq, terms in enumerate(expected_by_terms)
        ]
        * 2,
    }
    return tables, [
        (seq, *expected) for seq, expected in enumerate(expected_by_terms.values())
    ]


@example
def search_conversion():
    searches = [
        (0, "a", "lamp"),
        (1, "A", "LAMP"),
        (3601, "a", "lamp"),
        (3602, "a", "lamp"),
    ]
    searches += [(5, "a", "d_sk"), (6, "b", "d_sk"), (7, "a", ""), (8, "c", "amp")]
    tables = {
        "products": [product(1, "Lamp"), product(2, "Desk")],
        "shop_orders": [order(key, email="a", when=at(seconds=3601)) for key in (1, 2)],
        "order_items": [item(1, 1, 0), item(2, 1)],
        "order_requests": [
            log_row(10, "B", order_body((2, 1))),
            log_row(11, "c", order_body((1, 1), (9, 1))),
        ],
        "search_requests": [log_row(*search, None) for search in searches],
    }
    return tables, [("lamp", 4, 2, 0.5), ("d_sk", 2, 1, 0.5), ("amp", 1, 0, 0.0)]


@example
def search_spelling_suggestions():
    terms = ["Xook", "xook", "dask", "ketl", "kxxxle", "ettl", "lmp", "xook2"]
    product_names = ["Book book book", "Hook", "Hook desk", "Disk", "Kettle", "xoo1"]
    tables = {
        "products": [product(key, name) for key, name in enumerate(product_names)],
        "search_requests": [
            log_row(seq, "a", term, None) for seq, term in enumerate(terms)
        ]
        * 2,
    }
    return tables, [
        ("xook", 2, "hook", 1),
        ("dask", 1, "desk", 1),
        ("ketl", 1, "kettle", 2),
        ("kxxxle", 1, None, None),
    ]


@example
def constraint_violations():
    tables = {
        "products": [
            product(1, "Lamp"),
            product(2, "LAMP"),
            product(3, "🌿" * 256),
            product(4, "x" * 257),
        ],
        "categories": [(1, "A"), (1, "A"), (2, None)],
        "product_categories": [(1, 1, 1), (2, 1, 1), (3, 9, 9)],
        "shop_orders": [order(1)],
        "order_items": [item(1, 1), item(1, 9), item(8, 1)],
        "escrows": [escrow(8)],
        "accounts": [
            (1, "a", "A", "A", 4),
            (2, "A", "A", "A", 1),
            (3, "a ", "A", "A", 3),
        ],
    }
    violations_by_table = {
        "products": [
            ("duplicate_name", "1"),
            ("duplicate_name", "2"),
            ("too_long", "4"),
        ],
        "categories": [("duplicate_key", "1"), ("null_value", "2")],
        "product_categories": [("missing_product", "3"), ("missing_category", "3")],
        "order_items": [("missing_product", "1:9"), ("missing_order", "8:1")],
        "escrows": [("missing_order", "8")],
        "accounts": [
            ("missing_role", "1"),
            ("duplicate_email", "1"),
            ("duplicate_email", "2"),
        ],
    }
    return tables, [
        (name, *violation)
        for name, violations in violations_by_table.items()
        for violation in violations
    ]


@example
def account_profiles():
    roles = {1: ["owner"], 2: ["customer"], 3: ["courier"], 4: []}
    tables = {
        "accounts": [(key, f"E{key}", "F", "S", key) for key in roles],
        "account_requests": [deletion(1, "E1")],
    }
    return tables, [
        (key, f"E{key}", "F", "S", role_names) for key, role_names in roles.items()
    ]


@example
def customer_wallet_clusters():
    email_wallets = [("d", 1), ("C", 1), ("c", 2), ("b", 2), ("a", 3)]
    tables = {
        "shop_orders": [
            *(order(key, email=email) for key, (email, _) in enumerate(email_wallets)),
            order(9, email="e"),
        ],
        "escrows": [
            escrow(key, customer=wallet_id)
            for key, (_, wallet_id) in enumerate(email_wallets)
        ][1:],
    }
    tables["escrows"] += [
        (0, "Paid", wallet(1).upper(), ZERO_ADDRESS, Decimal(1)),
        escrow(99, customer=3),
    ]
    return tables, [
        ("a", "a", 1),
        ("b", "b", 3),
        ("c", "b", 3),
        ("d", "b", 3),
        ("e", "e", 1),
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all example jobs concurrently, since a single small job leaves most cores idle."""
    sources = {
        name: write_tables(tmp_path_factory.mktemp(name), tables)
        for name, (tables, _) in EXAMPLES.items()
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda job: JOBS[job](spark, sources[job]).toArrow(), name
            )
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
