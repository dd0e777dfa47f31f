"""Test that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

from pytest import approx

from cartloom.plans import estimates
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.rows import at, item, log_row, order, product

# Exceeds the number of values a sketch can represent exactly.
LARGE_CARDINALITY = 50_000


def test_category_buyers(spark, make_source):
    tables = {
        "products": [product(1), product(2)],
        "categories": [(1, "All"), (2, "Few"), (3, "None")],
        "product_categories": [(1, 1, 1), (2, 2, 2), (3, 2, 2), (4, 9, 3)],
        "shop_orders": [
            order(
                key,
                email=f"{'Aa'[key // LARGE_CARDINALITY]}{key % LARGE_CARDINALITY}@shop.test",
            )
            for key in range(LARGE_CARDINALITY + 900)
        ],
    }
    items = [item(key, 1) for key in range(LARGE_CARDINALITY)] + [
        item(0, 2),
        item(LARGE_CARDINALITY, 2),
        item(1, 2),
        item(1, 9),
    ]
    actual = to_sorted_rows(
        estimates.approx_category_buyers(
            spark, make_source(**tables, order_items=items)
        )
    )
    assert actual == [(1, approx(LARGE_CARDINALITY, rel=0.03)), (2, 2), (3, 0)]
    repeat_purchases = [
        item(key, 1) for key in range(LARGE_CARDINALITY, LARGE_CARDINALITY + 900)
    ]
    reordered_source = make_source(**tables, order_items=repeat_purchases + items[::-1])
    assert (
        to_sorted_rows(estimates.approx_category_buyers(spark, reordered_source))
        == actual
    )


def test_rolling_customers(spark, make_source):
    customers_by_day = {
        0: range(LARGE_CARDINALITY),
        1: range(LARGE_CARDINALITY - 5, LARGE_CARDINALITY + 5),
        7: range(3),
        45: range(1),
    }
    visits = [
        (day, customer)
        for day, customers in customers_by_day.items()
        for customer in customers
    ]
    orders = [
        order(key, email=f"{customer}@shop.test", when=at(days=day))
        for key, (day, customer) in enumerate(visits)
    ]

    def expected_count(day, window_days):
        return approx(
            len(
                {
                    key
                    for lag in range(window_days)
                    for key in customers_by_day.get(day - lag, [])
                }
            ),
            rel=0.03,
        )

    actual = to_sorted_rows(
        estimates.approx_rolling_customers(spark, make_source(shop_orders=orders))
    )
    assert actual == [
        (
            at().date() + timedelta(day),
            expected_count(day, 1),
            expected_count(day, 7),
            expected_count(day, 30),
        )
        for day in range(46)
    ]


def test_order_value_quantiles(spark, make_source):
    rng = Random(0)
    orders = [
        order(key, total=f"{rng.lognormvariate(4, 1.5) * (key % 5 > 0):.2f}")
        for key in range(LARGE_CARDINALITY)
    ]
    totals = sorted(row[2] for row in orders)
    largest_order = order(LARGE_CARDINALITY, "PENDING", total="9999999999999999.99")
    created_row, pending_row = to_sorted_rows(
        estimates.approx_order_value_quantiles(
            spark, make_source(shop_orders=[*orders, largest_order])
        )
    )
    assert pending_row == (
        "2024-09",
        "PENDING",
        1,
        largest_order[2],
        largest_order[2],
        largest_order[2],
    )
    assert created_row[:3] == ("2024-09", "CREATED", LARGE_CARDINALITY)
    for quantile, value in zip((0.5, 0.9, 0.99), created_row[3:], strict=True):
        assert value in totals
        assert (
            bisect_left(totals, value) - LARGE_CARDINALITY / 1000
            <= quantile * LARGE_CARDINALITY
            <= bisect_right(totals, value) + LARGE_CARDINALITY / 1000
        )


def test_frequent_search_terms(spark, make_source):
    terms = ["Lamp", "lamp"] * 5000 + ["just in"] * 250 + ["just out"] * 199
    terms += [f"rare {i}" for i in range(LARGE_CARDINALITY - len(terms))] + [
        "",
        None,
    ] * 500
    Random(0).shuffle(terms)
    log = [log_row(seq, "ann@shop.test", term, None) for seq, term in enumerate(terms)]
    duplicates = [row for row in log if row[4] == "just out"]
    actual = to_sorted_rows(
        estimates.approx_frequent_search_terms(
            spark, make_source(search_requests=log + duplicates)
        )
    )
    assert actual == [
        ("just in", approx(250, abs=20)),
        ("lamp", approx(10_000, abs=20)),
    ]


def test_sampled_category_statistics(spark, make_source):
    tables = {
        "products": [product(1), product(2)],
        "categories": [(1, "Sold"), (2, "Unsold")],
        "product_categories": [(1, 1, 1), (2, 1, 1), (3, 2, 1), (4, 9, 2)],
        "shop_orders": [
            order(key, "COMPLETE" if key < 4000 else "CREATED") for key in range(6000)
        ],
        "order_items": [
            item(key, product_id) for key in range(6000) for product_id in (1, 2, 9)
        ],
    }
    actual = to_sorted_rows(
        estimates.approx_category_statistics(spark, make_source(**tables))
    )
    (_, estimate, standard_error), unsold_row = actual
    assert unsold_row == (2, 0, 0.0)
    assert standard_error == approx((90 * 3**2 * estimate / 30) ** 0.5)
    assert estimate == approx(3 * 4000, abs=3 * standard_error)
    reversed_source = make_source(**{name: rows[::-1] for name, rows in tables.items()})
    assert_same_rows(
        estimates.approx_category_statistics(spark, reversed_source), actual
    )


def test_similar_products(spark, awkward, awkward_source):
    emails = {row[0]: row[4].lower() for row in awkward["shop_orders"]}
    product_ids = {row[0] for row in awkward["products"]}
    buyers = defaultdict(set)
    for order_id, product_id, *_ in awkward["order_items"]:
        if order_id in emails and product_id in product_ids:
            buyers[product_id].add(emails[order_id])
    pairs = combinations(sorted(key for key in buyers if len(buyers[key]) >= 5), 2)
    exact_similarities = {
        (a, b, len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b]))
        for a, b in pairs
    }
    expected = {row for row in exact_similarities if row[2] >= 0.3}
    actual = set(
        to_sorted_rows(estimates.approx_similar_products(spark, awkward_source))
    )
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 0
