"""Filtering of large tables by the keys of a small batch, using semi-joins and predicate pushdown."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, expr, floor, left, lit

from cartloom.schemas import LONG, TEXT
from cartloom.sources.scratch import materialize_to_parquet

_MAX_RANGES = 16
# Ids are bucketed on a logarithmic scale. At this resolution, 64-bit ids fall into fewer than 20,000 buckets.
_BUCKETS_PER_LOG_UNIT = 200
# Strings don't cluster as ids do, so ranges wouldn't help. Up to this many prefixes are pushed down individually.
_MAX_PREFIXES = 128
_PREFIX_LENGTH = 32


class KeySet:
    """A batch's distinct keys, used to filter tables that have the same key columns.

    The keys are materialized so Spark knows their actual size: below the broadcast threshold the table isn't shuffled,
    and above it a regular join is used. If the first column is an id or a string, a compact predicate covering its
    values is also pushed down, so that the scan skips files without any of the keys.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._keys = materialize_to_parquet(keys.dropna().distinct())
        first_field = self._keys.schema[0]
        build_filter = {LONG: covering_ranges, TEXT: _build_prefix_filter}.get(
            first_field.dataType
        )
        self._may_match = (
            build_filter(self._keys, first_field.name) if build_filter else lit(True)
        )

    def pick(self, df: DataFrame) -> DataFrame:
        return (
            df.where(self._may_match)
            .join(self._keys, self._keys.columns, "left_semi")
            .select(df.columns)
        )


def covering_ranges(keys: DataFrame, name: str) -> Column:
    """Build a range predicate that matches all the ids and excludes the widest gaps between them."""
    bucket = floor(asinh(name) * _BUCKETS_PER_LOG_UNIT)
    bounds = sorted(
        keys.groupBy(bucket.alias("band"))
        .agg(F.min(name), F.max(name))
        .drop("band")
        .dropna()
        .collect()
    )
    if not bounds:
        return lit(False)
    gaps = [(end, start) for (_, end), (start, _) in pairwise(bounds)]
    widest = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1])
    starts = [bounds[0][0], *(start for _, start in widest)]
    ends = [*(end for end, _ in widest), bounds[-1][1]]
    ranges = zip(starts, ends, strict=True)
    return expr(
        " OR ".join(f"{name} >= {low}L AND {name} <= {high}L" for low, high in ranges)
    )


def _build_prefix_filter(keys: DataFrame, name: str) -> Column:
    prefixes = keys.select(left(name, lit(_PREFIX_LENGTH))).take(_MAX_PREFIXES + 1)
    if len(prefixes) > _MAX_PREFIXES:
        return lit(True)
    return _any_of(
        [col(name).startswith(prefix) for (prefix,) in sorted(set(prefixes))]
    )


def _any_of(conditions: list[Column]) -> Column:
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:])
        if mid
        else next(iter(conditions), lit(False))
    )
