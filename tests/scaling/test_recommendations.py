"""Tests that the recommender shuffles purchases rather than the candidate scores they expand into."""

from collections import Counter
from datetime import date
from itertools import combinations
from random import Random

from cartloom.distributed.baskets import find_frequent_pairs
from cartloom.learning.recommendations import recommend_products
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.rows import make_df, item, order, product
from tests.support.usage import measured


def test_candidate_scores_are_aggregated_within_customer_partition(make_shop, spark):
    # 60 products co-occur in three orders. Each remaining customer buys one of them, which yields 59 candidate scores.
    n_customers, product_ids = 3000, range(60)
    shop = make_shop(
        products=[product(product_id) for product_id in product_ids],
        shop_orders=[
            order(order_id, email=f"{max(order_id, -1)}@shop.test")
            for order_id in range(-3, n_customers)
        ],
        order_items=[
            item(order_id, product_id)
            for order_id in range(-3, 0)
            for product_id in product_ids
        ]
        + [item(order_id, order_id % 60) for order_id in range(n_customers)],
    )
    expected = [
        (f"{customer}@shop.test", rank, product_id, round(3 / 63, 9))
        for customer in range(n_customers)
        for rank, product_id in enumerate(
            [product_id for product_id in product_ids if product_id != customer % 60][
                :10
            ],
            1,
        )
    ]
    with measured(spark) as metrics:
        assert_same_rows(recommend_products(shop, date(2025, 1, 1)), expected)
    assert metrics.shuffled_rows < 59 * n_customers


def test_customer_skew_handling_does_not_change_recommendations(make_shop, slices_of):
    rng = Random(0)
    shop = make_shop(
        products=[product(product_id) for product_id in range(25)],
        shop_orders=[
            order(order_id, email=f"{rng.randrange(60)}@shop.test")
            for order_id in range(150)
        ],
        order_items=[
            item(order_id, product_id)
            for order_id in range(150)
            for product_id in rng.sample(range(25), 4)
        ],
    )
    expected = to_sorted_rows(recommend_products(shop, date(2025, 1, 1)))
    slices_of(10)
    assert_same_rows(recommend_products(shop, date(2025, 1, 1)), expected)


def test_frequent_pair_counts_are_exact_with_large_baskets(spark, slices_of):
    slices_of(10)
    rng = Random(0)
    baskets = [
        sorted(rng.sample(range(90), size)) for size in [*[4] * 80, 20, 40, 70, 70, 80]
    ]
    basket_items = [
        (basket_id, item_id)
        for basket_id, basket in enumerate(baskets)
        for item_id in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    result_df = find_frequent_pairs(
        make_df(spark, basket_items, "basket bigint, item bigint"), 3
    )
    assert_same_rows(
        result_df, [(*pair, count) for pair, count in pair_counts.items() if count >= 3]
    )
