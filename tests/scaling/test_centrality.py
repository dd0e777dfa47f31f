"""Tests that centrality jobs neither reshuffle the baskets on every iteration nor shuffle all item pairs."""

from itertools import permutations

import pytest
from pyspark.sql.functions import array, col, explode, expr

from cartloom.distributed.baskets import count_neighbours
from cartloom.distributed.page_rank import page_rank
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.rows import make_df
from tests.support.usage import measured


def test_extra_iterations_do_not_reshuffle_baskets(spark):
    n_rows = 60_000
    items_df = spark.range(20).toDF("item")
    baskets_df = spark.range(n_rows).select(
        expr("id div 3").alias("basket"), (col("id") % 20).alias("item")
    )
    shuffled_row_counts = []
    for iterations in (1, 4):
        with measured(spark) as metrics:
            assert_same_rows(
                page_rank(items_df, baskets_df, iterations, 0.85),
                [(item, 0.05) for item in range(20)],
            )
        shuffled_row_counts.append(metrics.shuffled_rows)
    assert shuffled_row_counts[1] - shuffled_row_counts[0] < n_rows / 4


def test_counts_neighbours_without_shuffling_pairs(spark):
    # Sparse item ids on a 30x30 grid, with one basket per grid row and one per grid column.
    basket_col = explode(array(expr("id div 30"), col("id") % 30 + 30))
    baskets_df = spark.range(900).select(
        basket_col.alias("basket"), (col("id") * 1000).alias("item")
    )
    with measured(spark) as metrics:
        assert_same_rows(
            count_neighbours(baskets_df), [(i * 1000, 58) for i in range(900)]
        )
    assert metrics.shuffled_rows < 5 * 1800


@pytest.mark.parametrize("slice_size", [2, 10, 100_000])
def test_results_match_reference_with_hot_items_and_large_baskets(
    spark, slices_of, slice_size
):
    baskets = (
        [{0, item_id, item_id + 1} for item_id in range(1, 12)]
        + [set(range(5, 20))]
        + [{30}] * 12
        + [{0}]
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    baskets_df = make_df(spark, basket_items, "basket bigint, item bigint")
    items = [*range(20), 30]
    edges = [pair for basket in baskets for pair in permutations(basket, 2)]
    adjacency = {item: [dst for src, dst in edges if src == item] for item in items}
    scores = dict.fromkeys(items, 1 / 21)
    for _ in range(2):
        contributions = {
            item: sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in adjacency[item]
            )
            for item in items
        }
        scores = {
            item: 0.15 / 21 + 0.85 * (contributions[item] + scores[30] / 21)
            for item in items
        }

    slices_of(slice_size)
    assert_same_rows(
        page_rank(baskets_df.select("item").distinct(), baskets_df, 2, 0.85),
        scores.items(),
    )
    assert to_sorted_rows(count_neighbours(baskets_df)) == [
        (item, len(set(adjacency[item]))) for item in items
    ]
