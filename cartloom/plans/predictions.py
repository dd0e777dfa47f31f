"""Model training and scoring jobs. Models saved to the target are reloaded before scoring."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartloom.learning import (
    anomalies,
    category_suggestions,
    delivery_times,
    demand,
    recommendations,
    repeat_purchases,
    segments,
    unpaid_orders,
)
from cartloom.learning.models import Model
from cartloom.sources.shop import Source, open_shop
from cartloom.sources.store import Store


def recommend_products(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = date(2024, 10, 1),
) -> DataFrame:
    """Publish ten product recommendations per customer, based on orders before the cutoff."""
    recommended_products = recommendations.recommend_products(
        open_shop(spark, source, verify=True), cutoff
    )
    return Store(spark, target).publish("recommendations", recommended_products)


def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(open_shop(spark, source))


def predict_unpaid_orders(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = date(2024, 5, 1),
    end: date = date(2024, 8, 1),
) -> DataFrame:
    """Train a non-payment classifier on orders before ``cutoff``, and score orders from ``cutoff`` until ``end``."""
    shop = open_shop(spark, source, verify=True)
    model = _save_and_reload(
        unpaid_orders.fit(shop, cutoff), Store(spark, target), "unpaid_orders_model"
    )
    return unpaid_orders.score(model, shop, cutoff, end)


def predict_repeat_purchase(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = date(2024, 10, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Predict which customers will order again within the horizon, based on orders before the cutoff."""
    shop = open_shop(spark, source, verify=True)
    horizon = timedelta(days=horizon_days)
    model = _save_and_reload(
        repeat_purchases.fit(shop, cutoff, horizon),
        Store(spark, target),
        "repeat_purchase_model",
    )
    return repeat_purchases.score(model, shop, cutoff, horizon)


def predict_delivery_hours(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = date(2024, 12, 1),
) -> DataFrame:
    """Train on deliveries before the cutoff, and predict the duration of those picked up on or after it."""
    deliveries = delivery_times.get_completed_deliveries(
        open_shop(spark, source, verify=True)
    )
    model = _save_and_reload(
        delivery_times.fit(deliveries, cutoff),
        Store(spark, target),
        "delivery_hours_model",
    )
    return delivery_times.score(model, deliveries, cutoff)


def forecast_category_demand(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 11, 4)
) -> DataFrame:
    """Forecast units ordered per category for the four weeks starting at the cutoff, which must be a Monday."""
    return demand.forecast_category_demand(open_shop(spark, source), cutoff)


def suggest_product_category(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    held_out_every: int = 5,
) -> DataFrame:
    """Predict a category from the product name for uncategorised products and a holdout set for evaluation."""
    shop = open_shop(spark, source, verify=True)
    model = _save_and_reload(
        category_suggestions.fit(shop, held_out_every),
        Store(spark, target),
        "category_model",
    )
    return category_suggestions.score(model, shop, held_out_every)


def wallet_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank wallets by anomaly score."""
    return anomalies.wallet_anomaly_scores(open_shop(spark, source))


def _save_and_reload(model: Model, store: Store, name: str) -> Model:
    model.save(store, name)
    return Model.load(store, name)
