"""Hot key detection and salting, so that all other keys can be processed unsplit in evenly sized tasks.

Adaptive query execution (AQE) sizes tasks by compressed bytes, but narrow rows need many times that in a sort or a hash
table. Also, once AQE has split a hot key, all rows must be reshuffled for the next operation on the same key.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cartloom.session import rows_per_slice
from cartloom.sources.scratch import materialize_to_parquet

SALT_COLUMN = "_lane"

_SLICES_PER_TASK = 5
_MAX_BROADCAST_KEYS = 100_000


class HotKeys:
    """The values of a key column whose row count, or total ``weight``, exceeds one slice. Null is never a hot key."""

    def __init__(self, df: DataFrame, key: str, weight: Column | None = None) -> None:
        total_weight = F.sum(
            when(col(key).isNotNull(), 1 if weight is None else weight)
        )
        slice_size = rows_per_slice(df.sparkSession)
        slice_counts = df.groupBy(key).agg(
            F.ceil(total_weight / slice_size).alias("_n_slices")
        )
        self._key, self._count = key, 0
        if weight is not None or df.count() > slice_size:
            self._keys = materialize_to_parquet(
                slice_counts.where(col("_n_slices") > 1)
            )
            self._count = self._keys.count()

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return self._join(df, "left_semi") if self._count else df.limit(0)

    def omit(self, df: DataFrame) -> DataFrame:
        """Return the rows that don't have a hot key."""
        return self._join(df, "left_anti") if self._count else df

    def scatter(self, df: DataFrame, *hash_columns: str) -> DataFrame:
        """Add ``SALT_COLUMN`` to split hot and null keys. A key's rows with equal ``hash_columns`` share a salt."""
        row_hash = xxhash64(*hash_columns)
        salt = lit(0)
        if self._count:
            df = self._join(df, "left")
            salt = coalesce(pmod(row_hash, "_n_slices"), salt)
        return df.withColumn(
            SALT_COLUMN, when(col(self._key).isNull(), row_hash).otherwise(salt)
        ).drop("_n_slices")

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once per ``SALT_COLUMN`` value of its key, for joining to salted rows on key and salt."""
        max_salt = lit(0).cast("bigint")
        if self._count:
            lookup = self._join(lookup, "left")
            max_salt = coalesce(col("_n_slices") - 1, max_salt)
        return lookup.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt))).drop(
            "_n_slices"
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys = (
            broadcast(self._keys) if self._count <= _MAX_BROADCAST_KEYS else self._keys
        )
        return df.join(keys, self._key, how)


def estimate_partition_count(
    df: DataFrame, slices_per_task: int = _SLICES_PER_TASK
) -> int:
    """Return a partition count that uses every core and bounds rows per partition. ``df`` should be cheap to count."""
    spark = df.sparkSession
    min_partitions = ceil(df.count() / (slices_per_task * rows_per_slice(spark)))
    return max(spark.sparkContext.defaultParallelism, min_partitions)
