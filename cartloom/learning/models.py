"""Shared model utilities: persistence, feature vectors and target encoding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from cartloom.distributed.joins import skew_join
from cartloom.functions.rules import zero_if_null
from cartloom.sources.scratch import checkpoint
from cartloom.sources.store import Store

_PRIOR_WEIGHT = 1e-3
_MIN_STDDEV = 1e-12


@dataclass(frozen=True)
class Model:
    """A fitted pipeline, a fitted lookup table, or both. The table grows with the data, so it stays a DataFrame."""

    pipeline: PipelineModel | None = None
    table: DataFrame | None = None

    def save(self, store: Store, name: str) -> None:
        """Save the pipeline and table in a single commit as the current version of the named model."""
        with store.commit() as commit:
            commit.notes[name] = None
            if self.pipeline is not None:
                commit.notes[name] = f"{name}_coefficients/{uuid4().hex[:8]}"
                self.pipeline.save(f"{store.folder}/{commit.notes[name]}")
            if self.table is not None:
                commit.replace(name, self.table)

    @classmethod
    def load(cls, store: Store, name: str) -> Model:
        pipeline = (
            PipelineModel.load(f"{store.folder}/{store.notes[name]}")
            if store.notes[name]
            else None
        )
        return cls(pipeline, store.read(name) if name in store else None)


def assemble_feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*[feature.cast("double") for feature in features]))


def log_size(amount: Column | str) -> Column:
    """Return ln(1 + amount), treating null and negative amounts as 0."""
    return log1p(greatest(amount, lit(0)))


def standardise_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale the features to zero mean and unit variance over ``df``. Constant features become 0."""
    stats = df.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    return [
        (feature - mean) / stddev if stddev and stddev > _MIN_STDDEV else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]


def fit_pipeline(
    estimator: Estimator, train_df: DataFrame, features: Sequence[Column]
) -> PipelineModel:
    """Fit an estimator to the ``label`` column of the training data.

    Two low-weight rows with all-zero features, labelled 0 and 1, act as a very weak prior. They keep the fit defined
    for a new shop whose training data is empty or contains only one class.
    """
    observed = train_df.select(
        assemble_feature_vector(features).alias("features"),
        "label",
        lit(1.0).alias("weight"),
    )
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        assemble_feature_vector([lit(0)] * len(features)),
        col("id").cast("double"),
        lit(_PRIOR_WEIGHT),
    )
    return PipelineModel(
        [estimator.setWeightCol("weight").fit(checkpoint(observed.union(prior)))]
    )


def with_prediction(
    df: DataFrame, model: Model, features: Sequence[Column]
) -> DataFrame:
    """Add the model's output columns."""
    return model.pipeline.transform(
        df.withColumn("features", assemble_feature_vector(features))
    )


def positive_probability() -> Column:
    """Extract the positive-class probability from a binary classifier's output."""
    return vector_to_array("probability")[1].alias("probability")


def fit_target_encoding(
    train_df: DataFrame, key: str, smoothing: float
) -> tuple[DataFrame, DataFrame]:
    """Encode each key as its labels' mean deviation from the global mean, shrunk towards 0 for rare keys.

    Returns the (key, effect) table for scoring, and the training data with a leave-one-out ``effect`` column, which
    prevents target leakage.
    """
    centred = train_df.withColumn(
        "excess", col("label") - train_df.agg(zero_if_null(avg("label"))).first()[0]
    )
    key_stats = checkpoint(
        centred.groupBy(key).agg(
            F.sum("excess").alias("key_excess"), count("*").alias("n_of_key")
        )
    )
    smoothed_count = col("n_of_key") + smoothing
    encodings = key_stats.select(
        key, (col("key_excess") / smoothed_count).alias("effect")
    )
    leave_one_out = (col("key_excess") - col("excess")) / (smoothed_count - 1)
    return encodings, skew_join(centred, key_stats, key).withColumn(
        "effect", leave_one_out
    )


def with_target_encoding(df: DataFrame, encodings: DataFrame, key: str) -> DataFrame:
    """Add the target encoding of each row's key as ``effect``, using 0 for keys not seen in training."""
    return skew_join(df, encodings, key, "left").withColumn(
        "effect", zero_if_null("effect")
    )
