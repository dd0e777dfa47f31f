"""Tests that no task in the sales rollup receives more than a few slices of the order items."""

from cartloom.analytics.sales import category_sales_rollup
from tests.support.compare import assert_same_rows
from tests.support.rows import item, order, product
from tests.support.usage import measured


def test_rollup_distributes_skewed_product_across_tasks(spark, make_shop, slices_of):
    slices_of(100)
    order_ids = range(3000)
    shop = make_shop(
        products=[product(product_id) for product_id in (1, 2, 3)],
        categories=[(5, "Lamps")],
        product_categories=[(1, 1, 5), (2, 2, 5)],
        shop_orders=[order(order_id, "COMPLETE") for order_id in order_ids],
        order_items=[
            item(0, 3),
            *(
                item(order_id, product_id)
                for order_id in order_ids
                for product_id in (1, 2)
            ),
        ],
    )
    totals = {"5": (6000, 6000, 3000), "NONE": (1, 1, 1), "ALL": (6001, 6001, 3000)}
    expected = [
        (category, month, *sums)
        for category, sums in totals.items()
        for month in ("2024-09", "ALL")
    ]
    with measured(spark) as metrics:
        assert_same_rows(category_sales_rollup(shop), expected)
    assert metrics.most_rows_into_a_task < len(order_ids) / 2
