"""Detect and rank anomalous wallets for fraud review."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    lower,
    sqrt,
)

from cartloom.distributed.joins import union_all
from cartloom.distributed.ordering import with_row_numbers
from cartloom.functions.dates import period_index
from cartloom.functions.rules import zero_if_null
from cartloom.learning.models import log_size, standardise_features
from cartloom.operators.lifecycle import (
    check_command_log,
    command_verdicts,
    order_progress,
)
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop

BEHAVIOUR_METRICS = (
    "n_orders",
    "n_customers",
    "n_commands",
    "n_rejected",
    "n_foreign_orders",
    "peak_commands",
)

_BURST_PERIOD = timedelta(minutes=10)
# Added to the correlation matrix's diagonal to keep it invertible when metrics are collinear.
_RIDGE = 0.05


def compute_wallet_behaviour(shop: Shop) -> DataFrame:
    """Compute ``BEHAVIOUR_METRICS`` for every wallet that has placed an order or sent a command.

    The metrics count the wallet's orders, the distinct customers sharing it, its total and rejected commands, other
    customers' orders it acted on, and its peak commands per ten-minute window.
    """
    checked_commands = check_command_log(shop)
    wallet = col("actor").alias("wallet")
    order_metrics = (
        shop.shop_orders.join(shop.escrows, "order_id")
        .groupBy(lower("customer_address").alias("wallet"))
        .agg(
            count("*").alias("n_orders"),
            count_distinct(lower("email")).alias("n_customers"),
        )
    )
    command_metrics = (
        command_verdicts(checked_commands, order_progress(checked_commands))
        .groupBy(wallet, period_index("ts", _BURST_PERIOD))
        .agg(count("*").alias("n_commands"), count("error").alias("n_rejected"))
        .groupBy("wallet")
        .agg(
            F.sum("n_commands").alias("n_commands"),
            F.sum("n_rejected").alias("n_rejected"),
            F.max("n_commands").alias("peak_commands"),
        )
    )
    foreign_order_metrics = (
        checked_commands.where(col("error").isNull() & ~col("is_customer"))
        .groupBy(wallet)
        .agg(count_distinct("order_id").alias("n_foreign_orders"))
    )
    return (
        union_all([order_metrics, command_metrics, foreign_order_metrics])
        .where(col("wallet").isNotNull())
        .groupBy("wallet")
        .agg(
            *[zero_if_null(F.max(metric)).alias(metric) for metric in BEHAVIOUR_METRICS]
        )
    )


def wallet_anomaly_scores(shop: Shop) -> DataFrame:
    """Return each wallet's metrics with an anomaly ``score``, ``position`` (most anomalous first) and ``reason``.

    The score is the Mahalanobis distance from the mean of the log-scaled metrics. It accounts for correlation, so a
    high command count adds little for a frequent customer but a lot for a wallet without orders. The reason is the
    metric with the highest z-score.
    """
    behaviour = checkpoint(compute_wallet_behaviour(shop))
    scaled = behaviour.withColumn(
        "z",
        array(
            *standardise_features(
                behaviour, [log_size(name) for name in BEHAVIOUR_METRICS]
            )
        ),
    )
    z = col("z")
    indices = range(len(BEHAVIOUR_METRICS))
    correlations = scaled.agg(
        *[zero_if_null(avg(z[i] * z[j])) for i in indices for j in indices]
    ).first()
    precision = np.linalg.inv(
        np.reshape(correlations, (len(BEHAVIOUR_METRICS), -1))
        + _RIDGE * np.eye(len(BEHAVIOUR_METRICS))
    ).tolist()

    squared_distance = sum(
        z[i] * sum(precision[i][j] * z[j] for j in indices) for i in indices
    )
    scored = scaled.select(
        "wallet",
        F.round(sqrt(greatest(squared_distance, lit(0.0))), 6).alias("score"),
        lit(list(BEHAVIOUR_METRICS))[array_position(z, array_max(z)) - 1].alias(
            "reason"
        ),
        *BEHAVIOUR_METRICS,
    )
    return with_row_numbers(scored, "position", [-col("score"), "wallet"]).select(
        "wallet", "position", "score", "reason", *BEHAVIOUR_METRICS
    )
