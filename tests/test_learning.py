"""Test that models outperform naive baselines on held-out data, with no leakage from after the cutoff."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pytest import approx

from cartloom.learning import (
    category_suggestions,
    demand,
    repeat_purchases,
    unpaid_orders,
)
from cartloom.learning.order_features import as_of
from cartloom.plans import predictions, sql
from cartloom.sources.shop import open_shop
from tests.support.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.support.rows import at, command, escrow, item, order, product, wallet


@pytest.fixture
def source(sample_data):
    return str(sample_data / "sf0.01")


def run_query(source, query):
    """Run a query with the ``lines``, ``links`` and ``steps`` CTEs available and return its sorted rows."""
    cte_queries = {
        "lines": "stored_lines",
        "links": "stored_links",
        "steps": "order_steps",
    }
    ctes = ", ".join(
        f"{alias} AS ({sql.build_query(name)})" for alias, name in cte_queries.items()
    )
    return to_sorted_rows(run_sql(f"WITH {ctes} {query}", source))


def area_under_roc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_unpaid_orders(spark, source):
    scored = predictions.predict_unpaid_orders(spark, source).toPandas()
    date_filter = (
        "created_at >= '2024-05-01 00:00:00Z' AND created_at < '2024-08-01 00:00:00Z'"
    )
    labels = run_query(
        source,
        f"SELECT order_id, state = 'Created' FROM shop_orders JOIN escrows USING (order_id) WHERE {date_filter}",
    )
    assert sorted(zip(scored.order_id, scored.is_unpaid, strict=True)) == labels
    assert area_under_roc(scored.is_unpaid, scored.probability) >= 0.65
    assert scored.probability.mean() == approx(scored.is_unpaid.mean(), abs=0.04)


def test_repeat_purchases(spark, source):
    scored = predictions.predict_repeat_purchase(spark, source).toPandas()
    labels = run_query(
        source,
        "SELECT lower(email), bool_or(created_at >= '2024-10-01 00:00:00Z' AND created_at < '2024-12-30 00:00:00Z') "
        "FROM shop_orders GROUP BY 1 HAVING min(created_at) < '2024-10-01 00:00:00Z'",
    )
    assert sorted(zip(scored.email, scored.ordered_again, strict=True)) == labels
    assert area_under_roc(scored.ordered_again, scored.probability) >= 0.8
    assert scored.probability.mean() == approx(scored.ordered_again.mean(), abs=0.08)


def test_delivery_hours(spark, source):
    scored = predictions.predict_delivery_hours(spark, source).toPandas()
    hours_expr = "(epoch_us(delivered_at) - epoch_us(picked_at)) / 3600e6"
    ((median,),) = run_query(
        source,
        f"SELECT median({hours_expr}) FROM steps WHERE delivered_at < '2024-12-01 00:00:00Z'",
    )
    labels = run_query(
        source,
        f"SELECT order_id, {hours_expr} AS h FROM steps WHERE picked_at >= '2024-12-01 00:00:00Z' AND h NOTNULL",
    )
    assert_same_rows(zip(scored.order_id, scored.actual_hours, strict=True), labels)
    baseline_mae = (median - scored.actual_hours).abs().mean()
    assert (
        scored.predicted_hours - scored.actual_hours
    ).abs().mean() <= 0.8 * baseline_mae


def test_category_suggestions(spark, source):
    links = set(run_query(source, "SELECT product_id, category_id FROM links"))
    ((majority_category, _),) = Counter(
        category for key, category in links if key % 5
    ).most_common(1)
    suggestions = to_sorted_rows(predictions.suggest_product_category(spark, source))
    held_out = [
        (key, category)
        for key, is_uncategorised, category in suggestions
        if not is_uncategorised
    ]
    assert {key for key, _ in held_out} == {key for key, _ in links if key % 5 == 0}
    assert all(category is not None for *_, category in suggestions)
    baseline_accuracy = np.mean(
        [(key, majority_category) in links for key, _ in held_out]
    )
    assert np.mean([pair in links for pair in held_out]) >= 0.4 + baseline_accuracy


@pytest.mark.parametrize("cutoff", [date(2024, 6, 3), date(2024, 11, 4)])
def test_demand_forecast(spark, source, cutoff):
    week = "date_trunc('week', timezone('UTC', created_at))::DATE"
    weekly_sales = run_query(
        source,
        f"SELECT category_id, {week}, sum(quantity)::INT FROM lines JOIN links USING (product_id) GROUP BY ALL",
    )
    units = Counter({(category, week): count for category, week, count in weekly_sales})
    model_error = baseline_error = 0
    for category, week, actual, forecast in to_sorted_rows(
        predictions.forecast_category_demand(spark, source, cutoff)
    ):
        assert actual == units[category, week] and forecast >= 0
        recent_units = [
            units[category, cutoff - timedelta(weeks=lag)] for lag in range(1, 9)
        ]
        model_error = model_error + abs(forecast - actual)
        baseline_error = baseline_error + abs(np.mean(recent_units) - actual)
    assert model_error < baseline_error


@pytest.mark.parametrize("cutoff", [date(2024, 6, 1), date(2024, 10, 1)])
def test_recommendations_outperform_popularity_baseline(spark, source, cutoff):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    filtered_lines = (
        f"lines WHERE created_at < '{cutoff + timedelta(days=92)} 00:00:00Z'"
    )
    for email, key, is_before_cutoff in run_query(
        source,
        f"SELECT lower(email), product_id, created_at < '{cutoff} 00:00:00Z' FROM {filtered_lines}",
    ):
        (train_purchases if is_before_cutoff else test_purchases)[email].add(key)
    for email, position, key, score in to_sorted_rows(
        predictions.recommend_products(spark, source, cutoff=cutoff)
    ):
        recommendations[email].append((position, key, score))
    best_sellers = [
        key
        for key, _ in Counter(
            key for keys in train_purchases.values() for key in keys
        ).most_common()
    ]

    hits = baseline_hits = 0
    assert recommendations.keys() == train_purchases.keys()
    for email, purchased in train_purchases.items():
        positions, keys, scores = zip(*recommendations[email], strict=True)
        assert positions == tuple(range(1, 11)) and len(set(keys) - purchased) == 10
        assert list(scores) == sorted(scores, reverse=True)
        hits += not test_purchases[email].isdisjoint(keys)
        baseline_hits += not test_purchases[email].isdisjoint(
            [key for key in best_sellers if key not in purchased][:10]
        )
    assert hits > 1.15 * baseline_hits


def test_recommendations_fill_top_k_unless_candidates_are_exhausted(spark, make_source):
    source = make_source(
        products=[product(key) for key in range(1, 15)],
        shop_orders=[
            order(1, email="Most@shop.test"),
            order(2, email="one@shop.test"),
            order(3, when=at(days=30)),
        ],
        order_items=[
            *(item(1, key) for key in range(1, 13)),
            item(2, 14),
            item(2, 99),
            item(3, 13),
        ],
    )
    recommendations_df = predictions.recommend_products(spark, source).drop("score")
    expected = [
        ("most@shop.test", 1, 14),
        ("most@shop.test", 2, 13),
        *(("one@shop.test", key, key) for key in range(1, 11)),
    ]
    assert_same_rows(recommendations_df, expected)


def test_segments_have_lower_inertia_than_spend_quintiles(spark, source):
    customers = predictions.customer_segments(spark, source).toPandas()
    customers = customers.merge(
        run_sql(sql.build_query("customer_value_scores"), source).to_pandas(),
        validate="1:1",
        how="outer",
    )
    assert not customers.isna().any(axis=None)
    features = np.log1p(customers[["recency_days", "n_orders", "spend"]].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers.segment).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.spend.is_monotonic_increasing
    )
    assert (nearest_centroid == customers.segment).mean() >= 0.98
    assert compute_inertia(customers.segment) <= 0.8 * compute_inertia(
        customers.spend_score
    )


@pytest.mark.parametrize("n_kinds", [1, 5])
def test_few_distinct_customer_profiles_get_separate_segments(
    spark, make_source, n_kinds
):
    totals = ["-1.00"] * 40 + ["5.00", "5.01", "5.02", "9000.00"][: n_kinds - 1]
    source = make_source(
        shop_orders=[
            order(key, email=f"{key}@shop.test", total=total)
            for key, total in enumerate(totals)
        ]
    )
    segments_df = (
        predictions.customer_segments(spark, source)
        .select("spend", "segment")
        .distinct()
    )
    assert [segment for _, segment in to_sorted_rows(segments_df)] == list(
        range(n_kinds)
    )


def test_wallets_with_foreign_orders_or_rejected_commands_rank_most_anomalous(
    spark, make_source
):
    owners = {key: key // 3 + key % 2 * 100 for key in range(300)}
    log = [
        command(key, "pay", key, owner, when=at(hours=key))
        for key, owner in owners.items()
    ]
    log += [
        command(1000 + key, "deliver", key, 900, when=at(days=20)) for key in range(12)
    ]
    log += [
        command(2000 + attempt, "pay", 0, owners[0], when=at(days=21, hours=attempt))
        for attempt in range(80)
    ]
    source = make_source(
        shop_orders=[
            order(key, email=f"{owner}@shop.test") for key, owner in owners.items()
        ],
        escrows=[escrow(key, customer=owner) for key, owner in owners.items()],
        order_commands=log,
    )
    ranking = to_sorted_rows(
        predictions.wallet_anomaly_scores(spark, source).select(
            "position", "wallet", "reason"
        )
    )
    assert [position for position, *_ in ranking] == list(range(1, 202))
    assert {row[1:] for row in ranking[:2]} == {
        (wallet(900), "n_foreign_orders"),
        (wallet(0), "n_rejected"),
    }


def test_held_out_data_does_not_leak_into_predictions(spark, sample_data):
    shop = open_shop(spark, str(sample_data / "sf0.001"))
    cutoff = date(2024, 10, 7)
    horizon = timedelta(days=60)
    is_after_cutoff = (
        col("order_id")
        > as_of(shop, cutoff).shop_orders.agg(F.max("order_id")).first()[0]
    )
    relabelled = shop.replace(
        escrows=shop.escrows.withColumn(
            "state", when(is_after_cutoff, "Paid").otherwise(col("state"))
        )
    )
    unlinked = shop.replace(
        product_categories=shop.product_categories.where("product_id % 5 > 0")
    )

    def predict_unpaid(data):
        return unpaid_orders.score(
            unpaid_orders.fit(data, cutoff), data, cutoff, cutoff + horizon
        ).drop("is_unpaid")

    def predict_repeats(data):
        model = repeat_purchases.fit(data, cutoff, horizon)
        return repeat_purchases.score(model, data, cutoff, horizon).drop(
            "ordered_again"
        )

    def forecast_demand(data):
        return demand.forecast_category_demand(data, cutoff).drop("actual_units")

    def suggest_categories(data):
        return category_suggestions.score(
            category_suggestions.fit(data, 5), data, 5
        ).drop("is_uncategorised")

    snapshot = as_of(shop, cutoff)
    for predict, modified_shop in (
        (predict_unpaid, relabelled),
        (predict_repeats, snapshot),
        (forecast_demand, snapshot),
        (suggest_categories, unlinked),
    ):
        assert_same_rows(predict(modified_shop), predict(shop))
