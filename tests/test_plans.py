"""Test that the physical plans of the main reports minimise scanned data and run entirely in the JVM."""

import re

import pytest

from cartloom.analytics import estimates, sales
from cartloom.operators import lifecycle, orders, reports, search
from cartloom.sources.shop import open_shop


@pytest.fixture
def plan_of(spark, awkward_source, configure, capsys, monkeypatch):
    """Return a function that captures an operator's plans, including checkpoints and writes, with auto-broadcast off."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: df.explain("formatted") or original_checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: df.explain("formatted") or original_write(df)),
    )

    def explain(operator):
        operator(open_shop(spark, awkward_source)).explain("formatted")
        return capsys.readouterr().out

    return explain


def columns_read(plan):
    return sorted(
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    )


def test_product_statistics_prunes_unused_columns(plan_of):
    assert columns_read(plan_of(reports.product_statistics)) == [
        ["order_id", "product_id", "quantity"],
        ["order_id", "status"],
        ["product_id", "name"],
    ]


def test_category_statistics_pushes_down_status_filter(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(status,COMPLETE\)",
        plan_of(reports.category_statistics),
    )


def test_single_customer_order_history_pushes_down_product_id_filters(plan_of, awkward):
    plan = plan_of(
        lambda shop: orders.order_history(shop, email=awkward["shop_orders"][0][-1])
    )
    scans = re.findall(
        r"Location: .*/product(?:s|_categories)\.parquet]\nPushedFilters: (.*)", plan
    )
    assert len(scans) == 2 and all(
        "LessThanOrEqual(product_id" in filters for filters in scans
    )


def test_sampling_filter_applies_to_both_orders_and_items(plan_of):
    assert (
        plan_of(estimates.approx_category_statistics).count("pmod(xxhash64(order_id")
        == 2
    )


def test_top_products_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(sales.top_products_per_category)
    )


@pytest.mark.parametrize(
    "operator",
    [
        reports.product_statistics,
        reports.category_statistics,
        search.search_products,
        orders.order_history,
        lifecycle.log_verdicts,
    ],
)
def test_plan_avoids_python_udfs_nested_loop_joins_and_single_partition(
    plan_of, operator
):
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition", plan_of(operator)
    )
