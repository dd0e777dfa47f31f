"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cartloom.analytics.customers import compute_customer_rfm
from cartloom.functions.rules import map_literal_values
from cartloom.learning.models import (
    assemble_feature_vector,
    log_size,
    standardise_features,
)
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop

_RFM_COLUMNS = ("recency_days", "n_orders", "spend")


def customer_segments(shop: Shop, n_segments: int = 5) -> DataFrame:
    """Return each customer's RFM metrics and ``segment``, numbered from 0 in ascending order of centroid spend."""
    customers = checkpoint(compute_customer_rfm(shop.shop_orders))
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    feature_vector = assemble_feature_vector(
        standardise_features(customers, [log_size(metric) for metric in _RFM_COLUMNS])
    )
    features_df = checkpoint(customers.withColumn("features", feature_vector))
    model = KMeans(
        k=n_segments, initSteps=n_segments, maxIter=50, tol=0.01, seed=0
    ).fit(features_df)
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)),
        key=lambda cluster: centroids[cluster][_RFM_COLUMNS.index("spend")],
    )
    segment = map_literal_values(
        col("prediction"),
        {cluster: rank for rank, cluster in enumerate(clusters_by_spend)},
    )
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )
