"""Tests that no task in the constraint audit receives more than a few slices of a table."""

from cartloom.operators.constraints import constraint_violations
from tests.support.compare import assert_same_rows
from tests.support.rows import item, order, product
from tests.support.usage import measured


def test_audit_distributes_skewed_product_across_tasks(spark, make_shop, slices_of):
    slices_of(100)
    order_ids = range(3000)
    shop = make_shop(
        products=[product(1)],
        shop_orders=[order(order_id) for order_id in order_ids],
        order_items=[
            item(7, 1),
            item(-1, None),
            *(
                item(order_id, product_id)
                for order_id in order_ids
                for product_id in (1, 2)
            ),
        ],
    )
    expected = [("missing_product", f"{order_id}:2") for order_id in order_ids] + [
        ("duplicate_key", "7:1")
    ]
    expected += [
        (rule, "-1:null") for rule in ("null_value", "missing_product", "missing_order")
    ]
    with measured(spark) as metrics:
        assert_same_rows(
            constraint_violations(shop), [("order_items", *row) for row in expected]
        )
    assert metrics.most_rows_into_a_task < len(order_ids) / 2
