"""Search log evaluation does not shuffle a row per combination of term pair and category set."""

import pytest

from cartloom.analytics.searches import search_log_results
from tests.support.compare import assert_same_rows
from tests.support.rows import log_row, product
from tests.support.usage import measured


def links(categories_by_product):
    pairs = [
        (key, category)
        for key, categories in categories_by_product.items()
        for category in categories
    ]
    return [(link_id, *pair) for link_id, pair in enumerate(pairs)]


def test_name_matches_are_not_reshuffled_per_category_term(spark, make_shop):
    name = "folding lantern of brushed copper"
    category = "lighting for garden and terrace"
    product_ids = range(1, 201)
    term_pairs = [
        (name[:name_len], category[:category_len])
        for name_len in range(1, 31)
        for category_len in range(1, 31)
    ]
    shop = make_shop(
        products=[product(key, name) for key in product_ids],
        categories=[(0, category), *((key, f"{key}") for key in product_ids)],
        product_categories=links({key: [0, key] for key in product_ids}),
        search_requests=[
            log_row(seq, "ann@shop.test", *terms)
            for seq, terms in enumerate(term_pairs)
        ],
    )
    with measured(spark) as usage:
        assert_same_rows(
            search_log_results(shop),
            [(seq, len(product_ids), 1, 1) for seq in range(len(term_pairs))],
        )
    assert usage.shuffled_rows < len(term_pairs) * len(product_ids) / 2


@pytest.mark.parametrize("unnamed", [[], [(7, None)]])
def test_narrow_broad_and_empty_category_terms_with_nulls_and_duplicates(
    make_shop, slices_of, unnamed
):
    slices_of(1)
    shelf_ids = [100 * number for number in range(1, 151)]
    expected = {
        ("lamp", None): (3, 153, 1),
        ("lamp", "shelf"): (2, 150, 1),
        ("lamp", "HOME"): (2, 2, 1),
        ("rug", "shelf"): (1, 1, 4),
        ("rug", "home"): (0, 0, None),
        (None, "garden"): (2, 1, 3),
        (None, None): (5, 153, 1),
        ("lamp", "attic"): (0, 0, None),
    }
    product_names = {
        1: "Lamp",
        2: "Tall lamp",
        3: "Lamp post",
        4: "Rug",
        5: "Stray lamp",
        None: "Lamp without id",
    }
    named_categories = [
        (-(2**63), "Home"),
        (2**63 - 1, "Home"),
        (3, "Garden"),
        (None, "Attic"),
    ]
    categories_by_product = {
        1: [-(2**63), 100, 7],
        2: shelf_ids,
        3: [2**63 - 1, 3, 3],
        4: [200],
        5: [7, None],
        6: [3],
    }
    shop = make_shop(
        products=[
            *(product(key, name) for key, name in product_names.items()),
            (6, None, None),
        ],
        categories=[*named_categories, *unnamed, *((key, "Shelf") for key in shelf_ids)]
        * 2,
        product_categories=links(categories_by_product),
        search_requests=[
            log_row(seq, "ann@shop.test", *terms) for seq, terms in enumerate(expected)
        ]
        * 2,
    )
    assert_same_rows(
        search_log_results(shop),
        [(seq, *result) for seq, result in enumerate(expected.values())],
    )
