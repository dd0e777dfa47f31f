"""Test product and wallet graph analyses on synthetic shops with known structure."""

from random import Random

from pytest import approx

from cartloom.analytics import affinity
from cartloom.plans import analyses
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.rows import command, escrow, item, order, product, wallet


def make_shop_from_baskets(baskets, product_ids):
    """Build shop tables from baskets, omitting the last basket's order so that its items are orphaned."""
    return {
        "products": [product(key) for key in product_ids],
        "shop_orders": [order(key) for key in range(len(baskets) - 1)],
        "order_items": [
            item(key, product_id, quantity=0)
            for key, basket in enumerate(baskets)
            for product_id in basket
        ],
    }


def test_frequent_itemsets_ignore_orphaned_order_items(spark, make_source):
    baskets = [{2, 10, 3, 99}] * 10 + [{2, 10}] + [{4, 5}] * 10
    assert_same_rows(
        analyses.frequent_product_sets(
            spark, make_source(**make_shop_from_baskets(baskets, range(1, 11)))
        ),
        [("2,3", 2, 10), ("2,10", 2, 11), ("3,10", 2, 10), ("2,3,10", 3, 10)],
    )


def test_centrality_after_one_iteration(make_shop):
    shop = make_shop(
        **make_shop_from_baskets([{1, 2}, {1, 2}, {1, 3}, {4, 99}, {3, 4}], range(1, 5))
    )
    base_score = 0.15 / 4 + 0.85 / 16
    assert to_sorted_rows(affinity.product_centrality(shop, iterations=1)) == [
        (1, approx(base_score + 0.85 / 2), 2),
        (2, approx(base_score + 0.85 / 6), 1),
        (3, approx(base_score + 0.85 / 12), 1),
        (4, approx(base_score), 0),
    ]


def test_detects_communities_when_one_product_is_in_every_basket(spark, make_source):
    rng = Random(0)
    groups = [range(start, start + 8) for start in range(10, 70, 10)]
    baskets = [
        {1, *rng.sample(rng.choice(groups), 3), rng.choice(rng.choice(groups))}
        for _ in range(600)
    ]
    tables = make_shop_from_baskets(
        baskets, [1, 2, *(key for group in groups for key in group)]
    )
    actual = analyses.product_communities(spark, make_source(**tables)).drop("name")
    assert_same_rows(
        actual,
        [
            (1, 1, 1),
            (2, 2, 1),
            *((key, group[0], 8) for group in groups for key in group),
        ],
    )


def test_suspect_wallet_reach_traverses_shared_customers(spark, make_source):
    # Customer n orders with wallets n and n + 1. Wallets 0, 12 and 77 act on five orders they don't own, wallet 5 on four.
    customer_wallets = [
        (f"{'Cc'[offset]}{customer}@shop.test", customer + offset)
        for customer in range(14)
        for offset in (0, 1)
    ]
    attempts = [(suspect, key) for suspect in (0, 12, 77) for key in range(12, 17)]
    attempts += [(5, key) for key in (1, 2, 3, 4, 4, 9, 99)]
    source = make_source(
        shop_orders=[
            order(key, email=email) for key, (email, _) in enumerate(customer_wallets)
        ],
        escrows=[
            escrow(key, customer=wallet_id)
            for key, (_, wallet_id) in enumerate(customer_wallets)
        ],
        order_commands=[
            command(seq, "deliver", key, suspect)
            for seq, (suspect, key) in enumerate(attempts)
        ],
    )
    expected_chain = [
        (
            wallet(wallet_id),
            *min((wallet_id, wallet(0)), (abs(wallet_id - 12), wallet(12))),
        )
        for wallet_id in range(15)
    ]
    assert_same_rows(
        analyses.suspect_wallet_reach(spark, source),
        [*expected_chain, (wallet(77), 0, wallet(77))],
    )
