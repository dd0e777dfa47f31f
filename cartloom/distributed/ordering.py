"""Running totals, previous values and consecutive row numbers over groups of any size.

A plain window processes a whole group in one task. Here, split points sampled from the rows range-partition large
groups into consecutive slices. Each slice is scanned by its own task, then combined with the aggregate of the preceding
slices, taken from a summary of one row per slice. Sampling only affects load balancing, never the results.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    get,
    last,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cartloom.distributed.joins import union_all
from cartloom.functions.rules import zero_if_null
from cartloom.session import rows_per_slice
from cartloom.sources.scratch import checkpoint

SLICE_COLUMN = "_slice"

# Limits the split points embedded in the plan, and caps the broadcast summary at twice as many rows.
MAX_SPLIT_POINTS = 32_767
_SAMPLES_PER_SPLIT_POINT = 16
_SORT_KEY_COLUMN = "_position"
_LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}

Key = Column | str


def with_slice(
    df: DataFrame, order_by: Sequence[Key], group_by: Sequence[str] = ()
) -> tuple[DataFrame, bool]:
    """Add ``SLICE_COLUMN``, non-decreasing in each group's sort order, and also return whether any group was split.

    If any was, the slice is null for unsplit groups. ``df`` is counted and sampled first, so it should be cheap to
    read again.
    """
    keyed = df.withColumn(
        _SORT_KEY_COLUMN, _build_sort_key([xxhash64(lit(0), *group_by), *order_by])
    )
    splits = _sample_split_points(keyed.select(_SORT_KEY_COLUMN))
    splits_type = ArrayType(keyed.schema[_SORT_KEY_COLUMN].dataType)

    # Binary search over the split points, with one projection per step so that it runs as generated code.
    sliced = keyed.withColumn(SLICE_COLUMN, lit(0))
    slice_id = col(SLICE_COLUMN)
    for stride in [
        2**power for power in range(max(1, len(splits).bit_length()), 0, -1)
    ]:
        midpoints = from_json(
            lit(f"[{','.join(splits[stride // 2 - 1 :: stride])}]"),
            splits_type,
            _LOSSLESS_JSON_OPTIONS,
        )
        in_upper_half = coalesce(
            get(midpoints, slice_id) <= col(_SORT_KEY_COLUMN), lit(False)
        )
        sliced = sliced.withColumn(
            SLICE_COLUMN, 2 * slice_id + in_upper_half.cast("int")
        )

    if splits:
        split_group_hashes = ", ".join(
            {str(json.loads(split)["key0"]) for split in splits}
        )
        slice_id = when(
            expr(f"{_SORT_KEY_COLUMN}.key0 IN ({split_group_hashes})"), slice_id
        )
    # The explode blocks predicate pushdown: a filter on the slice would inline the search, doubling in size per step.
    return sliced.select(
        *df.columns, explode(array(slice_id)).alias(SLICE_COLUMN)
    ), bool(splits)


def _build_sort_key(keys: Sequence[Key]) -> Column:
    return struct(*[_to_column(key).alias(f"key{i}") for i, key in enumerate(keys)])


def _to_column(key: Key) -> Column:
    return col(key) if isinstance(key, str) else key


def _sample_split_points(sort_keys: DataFrame) -> list[str]:
    """Sample up to ``MAX_SPLIT_POINTS`` evenly spaced sort keys, ascending, as JSON so many fit in one plan literal."""
    n_rows = sort_keys.count()
    n_splits = min(n_rows // rows_per_slice(sort_keys.sparkSession), MAX_SPLIT_POINTS)
    if n_splits == 0:
        return []
    stride = max(1, min(_SAMPLES_PER_SPLIT_POINT, n_rows // (n_splits + 1)))
    sample = sort_keys.sample(min(1.0, stride * (n_splits + 1) / n_rows), seed=0)
    splits = F.filter(
        sort_array(collect_list(_SORT_KEY_COLUMN)),
        lambda _, i: i % stride == stride - 1,
    )
    return sample.agg(
        transform(
            F.slice(splits, 1, MAX_SPLIT_POINTS),
            lambda split: to_json(split, _LOSSLESS_JSON_OPTIONS),
        )
    ).first()[0]


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate of a value over the rows preceding the current row."""

    value: Column
    running: Callable[[Column], Column]
    of_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Key) -> PrecedingAggregate:
    """Build an aggregate for the sum over the preceding rows; 0 for the first row."""
    return PrecedingAggregate(
        _to_column(value),
        F.sum,
        lambda x, _: F.sum(x),
        lambda acc, x: zero_if_null(acc) + zero_if_null(x),
    )


def min_before(value: Key) -> PrecedingAggregate:
    """Build an aggregate for the minimum over the preceding rows; null for the first row."""
    return PrecedingAggregate(_to_column(value), F.min, lambda x, _: F.min(x), least)


def last_before(value: Key) -> PrecedingAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    return PrecedingAggregate(
        _to_column(value),
        lambda x: last(x, ignorenulls=True),
        lambda x, sort_key: max_by(x, when(x.isNotNull(), sort_key)),
        lambda acc, x: coalesce(x, acc),
    )


def with_preceding_aggregates(
    df: DataFrame,
    order_by: Sequence[Key],
    group_by: Sequence[str] = (),
    **aggregates: PrecedingAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows of the same group.

    ``order_by`` is ascending and must be unique within a group. Group columns must not be null.
    """
    sliced, is_split = with_slice(checkpoint(df), order_by, group_by)
    slice_key = [*group_by, SLICE_COLUMN]
    preceding_rows = (
        Window.partitionBy(*slice_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partials = sliced.withColumns(
        {
            name: agg.running(agg.value).over(preceding_rows)
            for name, agg in aggregates.items()
        }
    )
    if not is_split:
        return partials.select(
            *df.columns,
            *[
                agg.combine(lit(None), col(name)).alias(name)
                for name, agg in aggregates.items()
            ],
        )

    preceding_slices = (
        Window.partitionBy(*group_by)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_summary = (
        sliced.where(col(SLICE_COLUMN).isNotNull())
        .groupBy(*slice_key)
        .agg(
            *[
                agg.of_slice(agg.value, _build_sort_key(order_by)).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        .select(
            *slice_key,
            *[
                agg.running(col(name)).over(preceding_slices).alias(f"_far_{name}")
                for name, agg in aggregates.items()
            ],
        )
    )
    return partials.join(broadcast(slice_summary), slice_key, "left").select(
        *df.columns,
        *[
            agg.combine(col(f"_far_{name}"), col(name)).alias(name)
            for name, agg in aggregates.items()
        ],
    )


def with_row_numbers(
    df: DataFrame,
    name: str,
    order_by: Sequence[Key],
    group_by: Sequence[str] = (),
    first: int = 1,
) -> DataFrame:
    """Number each group's rows in order, without gaps, starting at ``first``."""
    numbered = with_preceding_aggregates(
        df, order_by, group_by, **{name: sum_before(lit(1))}
    )
    return numbered.withColumn(name, col(name) + lit(first))


def build_histogram(
    df: DataFrame, value: str, group_by: Sequence[str] = (), descending: bool = False
) -> DataFrame:
    """Count the rows equal to (``n_equal``) and preceding (``n_before``) each distinct numeric value in each group.

    Exact ranks and percentiles can be derived from the result without sorting tied rows.
    """
    counts = df.groupBy(*group_by, value).agg(count("*").alias("n_equal"))
    return with_preceding_aggregates(
        counts,
        [-col(value) if descending else value],
        group_by,
        n_before=sum_before("n_equal"),
    )


def get_next_id(column: str, *dfs: DataFrame) -> int:
    """Return the maximum id across the DataFrames plus one, or 1 if they are empty."""
    ids = union_all(df.select(column) for df in dfs)
    return ids.agg(zero_if_null(F.max(column))).first()[0] + 1
