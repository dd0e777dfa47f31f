"""Predict delivery duration in hours at pick-up time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expm1, greatest, lit

from cartloom.functions.dates import seconds_between, utc_midnight
from cartloom.learning import models
from cartloom.learning.order_features import (
    size_features,
    weekday_features,
    with_order_sizes,
)
from cartloom.operators.lifecycle import replay_log
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop
from cartloom.terms import DELIVER, PICK_UP

_PRIOR_DELIVERIES = 1


def get_completed_deliveries(shop: Shop) -> DataFrame:
    """Return orders picked up and delivered in the command log, with courier, order sizes and ``actual_hours``."""
    deliveries = (
        replay_log(shop)
        .where(col(PICK_UP).isNotNull() & col(DELIVER).isNotNull())
        .select(
            "order_id",
            "courier_address",
            col("pick_up.ts").alias("picked_at"),
            col("deliver.ts").alias("delivered_at"),
            (seconds_between("pick_up.ts", "deliver.ts") / 3600).alias("actual_hours"),
        )
        .join(shop.shop_orders.select("order_id", "total"), "order_id")
    )
    return checkpoint(with_order_sizes(deliveries, shop.order_items))


def fit(deliveries: DataFrame, cutoff: date) -> models.Model:
    """Fit a linear regression on courier, order size and weekday, using deliveries completed before the cut-off.

    The target is log hours, so effects are multiplicative and the prediction is a median, minimising absolute error.
    """
    completed = deliveries.where(col("delivered_at") < utc_midnight(cutoff))
    labelled = completed.withColumn("label", models.log_size("actual_hours"))
    courier_encodings, train_df = models.fit_target_encoding(
        labelled, "courier_address", _PRIOR_DELIVERIES
    )
    return models.Model(
        models.fit_pipeline(
            LinearRegression(regParam=1e-3), train_df, _build_features()
        ),
        courier_encodings,
    )


def score(model: models.Model, deliveries: DataFrame, cutoff: date) -> DataFrame:
    """Return (order_id, actual_hours, predicted_hours) for deliveries picked up on or after the cut-off."""
    test_df = deliveries.where(col("picked_at") >= utc_midnight(cutoff))
    scored = models.with_prediction(
        models.with_target_encoding(test_df, model.table, "courier_address"),
        model,
        _build_features(),
    )
    return scored.select(
        "order_id",
        "actual_hours",
        greatest(expm1("prediction"), lit(0.0)).alias("predicted_hours"),
    )


def _build_features() -> list[Column]:
    return [col("effect"), *size_features(), *weekday_features("picked_at")]
