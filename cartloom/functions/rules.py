"""Column helpers for CASE WHEN expressions, null handling and conditional aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when


def first_match(*rules: tuple[Column, Column | str | int]) -> Column:
    """Return the result of the first (condition, result) pair whose condition is true, or null if none matches."""
    (condition, result), *remaining_rules = rules
    case_expr = when(condition, result)
    for condition, result in remaining_rules:
        case_expr = case_expr.when(condition, result)
    return case_expr


def map_literal_values(value: Column, mapping: Mapping[str | int, str | int]) -> Column:
    """Look up a value in a small constant mapping, returning null if it is missing."""
    return first_match(*[(value == key, result) for key, result in mapping.items()])


def is_blank(text: Column) -> Column:
    """Return true for null or empty strings. Input is not trimmed, so whitespace does not count as blank."""
    return text.isNull() | (text == "")


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows in the group that meet the condition, returning 0 if none does."""
    return F.sum(when(condition, col(column)).otherwise(0))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, e.g. after an outer join or an empty sum."""
    return coalesce(value, lit(0))


def row_key(key_columns: Sequence[str]) -> Column:
    """Concatenate the key columns into a colon-separated string."""
    return concat_ws(
        ":", *[coalesce(col(name).cast("string"), lit("null")) for name in key_columns]
    )
