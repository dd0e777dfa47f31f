"""Joins, unions and repartitioning shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cartloom.session import configure_session, rows_per_slice
from cartloom.sources.scratch import materialize_to_parquet


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table, with a plan that allows Spark's skew join optimization.

    Adaptive query execution (AQE) broadcasts a lookup that is small at runtime, and otherwise splits skewed partitions
    across tasks. Splitting requires both sides to come directly from a shuffle, which isn't the case for a lookup just
    grouped or joined on the same key. Wrapping its join key in an identity expression forces that shuffle.
    """
    configure_session(df.sparkSession)
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup.withColumns({key: greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may have many rows on both sides. Both sides should be cheap to read twice.

    AQE detects skew by input size, which is small here. Keys that produce many pairs are therefore salted on both
    sides, and each pair of salts (a tile) becomes a separate unit of work.
    """
    rows_per_salt = isqrt(10 * rows_per_slice(left.sparkSession))
    tagged_keys = left.select(key, lit(0).alias("side")).union(
        right.select(key, lit(1))
    )
    n_salts = [ceil(count_if(col("side") == side) / rows_per_salt) for side in (0, 1)]
    salt_counts = tagged_keys.groupBy(key).agg(array(*n_salts).alias("_n_lanes"))
    hot_keys = materialize_to_parquet(
        salt_counts.where("_n_lanes[0] * _n_lanes[1] > 1")
    )
    if hot_keys.isEmpty():
        return repartition_for_fanout(left, key).join(right, key)
    join_keys = [key, "_lane_0", "_lane_1"]

    def add_salts(df: DataFrame, side: int) -> DataFrame:
        n_own_salts, n_other_salts = (
            coalesce(col("_n_lanes")[i], lit(1)) for i in (side, 1 - side)
        )
        return (
            skew_join(df, hot_keys, key, "left")
            .withColumn(f"_lane_{side}", pmod(xxhash64(*df.columns), n_own_salts))
            .withColumn(
                f"_lane_{1 - side}", explode(sequence(lit(0), n_other_salts - 1))
            )
            .drop("_n_lanes")
        )

    return (
        repartition_for_fanout(add_salts(left, 0), *join_keys)
        .join(repartition_for_fanout(add_salts(right, 1), *join_keys), join_keys)
        .drop(*join_keys[1:])
    )


def repartition_for_fanout(
    df: DataFrame, *keys: str, expected_rows: int | None = None
) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, since sizing by input would give too few.

    If ``expected_rows``, the row count after the fan-out, is small, one partition per core is enough.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if expected_rows is not None:
        target_partitions = max(
            spark.sparkContext.defaultParallelism,
            expected_rows // rows_per_slice(spark),
        )
        n_partitions = min(n_partitions, target_partitions)
    return df.repartition(n_partitions, *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
