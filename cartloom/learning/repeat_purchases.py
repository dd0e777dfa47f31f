"""Predict the probability that a customer orders again within a given horizon."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    lower,
    when,
)

from cartloom.functions.dates import utc_date
from cartloom.learning import models
from cartloom.learning.order_features import as_of
from cartloom.sources.shop import Shop

_LOOKBACK_DAYS = (30, 90, 180)


def fit(shop: Shop, cutoff: date, horizon: timedelta) -> models.Model:
    """Fit a logistic regression with features as of ``cutoff - horizon`` and labels from then until the cut-off."""
    train_df = _build_labelled_customers(shop, cutoff - horizon, horizon).withColumn(
        "label", col("ordered_again").cast("double")
    )
    return models.Model(
        models.fit_pipeline(
            LogisticRegression(regParam=1e-3), train_df, _build_features()
        )
    )


def score(
    model: models.Model, shop: Shop, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Return (email, ordered_again, probability) for every customer who ordered before the cut-off."""
    scored = models.with_prediction(
        _build_labelled_customers(shop, cutoff, horizon), model, _build_features()
    )
    return scored.select("email", "ordered_again", models.positive_probability())


def _build_labelled_customers(
    shop: Shop, as_of_date: date, horizon: timedelta
) -> DataFrame:
    """Aggregate each customer's orders before ``as_of_date`` and label whether they reorder in the next ``horizon``."""
    days_ago = datediff(lit(as_of_date), utc_date("created_at"))
    past_days_ago = when(days_ago > 0, days_ago)
    return (
        as_of(shop, as_of_date + horizon)
        .shop_orders.groupBy(lower("email").alias("email"))
        .agg(
            bool_or(days_ago <= 0).alias("ordered_again"),
            count(past_days_ago).alias("n_orders"),
            F.min(past_days_ago).alias("recency_days"),
            F.max(past_days_ago).alias("tenure_days"),
            *[
                count_if(past_days_ago <= days).alias(f"n_orders_{days}d")
                for days in _LOOKBACK_DAYS
            ],
        )
        .where(col("n_orders") > 0)
    )


def _build_features() -> list[Column]:
    # Expected number of orders since the customer's last one, at their historical order rate.
    expected_orders = col("recency_days") * col("n_orders") / col("tenure_days")
    recent_counts = [f"n_orders_{days}d" for days in _LOOKBACK_DAYS]
    return list(
        map(
            models.log_size,
            [
                "n_orders",
                "recency_days",
                "tenure_days",
                expected_orders,
                *recent_counts,
            ],
        )
    )
