"""Predict, at order creation, the probability that an order is never paid."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, lower, sin

from cartloom.functions.dates import utc_hour_of_day, utc_midnight
from cartloom.learning import models
from cartloom.learning.order_features import as_of, size_features, with_order_sizes
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop
from cartloom.terms import UNPAID

_PRIOR_ORDERS = 5


def fit(shop: Shop, cutoff: date) -> models.Model:
    """Fit a logistic regression on order size, hour and customer payment history, using orders before the cut-off."""
    orders = checkpoint(
        _build_labelled_orders(as_of(shop, cutoff)).withColumn(
            "label", col("is_unpaid").cast("double")
        )
    )
    customer_encodings, train_df = models.fit_target_encoding(
        orders, "email", _PRIOR_ORDERS
    )
    return models.Model(
        models.fit_pipeline(
            LogisticRegression(regParam=1e-3), train_df, _build_features()
        ),
        customer_encodings,
    )


def score(model: models.Model, shop: Shop, start: date, end: date) -> DataFrame:
    """Return (order_id, is_unpaid, probability) for orders created in ``[start, end)`` that have an escrow."""
    orders = _build_labelled_orders(as_of(shop, end)).where(
        col("created_at") >= utc_midnight(start)
    )
    scored = models.with_prediction(
        models.with_target_encoding(orders, model.table, "email"),
        model,
        _build_features(),
    )
    return scored.select("order_id", "is_unpaid", models.positive_probability())


def _build_labelled_orders(shop: Shop) -> DataFrame:
    orders = shop.shop_orders.join(shop.escrows, "order_id").select(
        "order_id",
        "created_at",
        "total",
        lower("email").alias("email"),
        (col("state") == UNPAID).alias("is_unpaid"),
    )
    return with_order_sizes(orders, shop.order_items)


def _build_features() -> list[Column]:
    angle = utc_hour_of_day("created_at") * (math.tau / 24)
    fourier_terms = [
        trig_fn(harmonic * angle) for harmonic in (1, 2) for trig_fn in (sin, cos)
    ]
    return [col("effect"), *size_features(), *fourier_terms]
