"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cartloom.schemas import SCHEMAS

Rows = DataFrame | pa.Table | Iterable[Any]


def to_sorted_rows(result: Rows) -> list[tuple]:
    """Convert a result to a sorted list of tuples, converting nested values to tuples as well."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*map(_column_to_list, result.columns), strict=True)
    return sorted(map(_normalize_value, result), key=_sort_key)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that both results have the same rows, including duplicates, within floating-point tolerance."""
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected, strict=False)
        if not _is_close(got, wanted)
    ]
    assert (
        not mismatches
    ), f"got {mismatches[0][0]}, wanted {mismatches[0][1]} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"unmatched rows: {(actual[len(expected) :] + expected[len(actual) :])[:3]}"


def run_sql(query: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{Path(source_dir, name)}.parquet')"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, query: str, source_dir: str) -> None:
    expected = run_sql(query, source_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def _column_to_list(column: pa.ChunkedArray) -> list:
    if not pa.types.is_timestamp(column.type):
        return column.to_pylist()
    # Attach UTC manually to avoid Arrow's per-value time zone lookup.
    return [
        ts and ts.replace(tzinfo=UTC)
        for ts in column.cast(pa.timestamp("us")).to_pylist()
    ]


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(value: Any) -> tuple:
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (
        (0,)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int | Decimal):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
