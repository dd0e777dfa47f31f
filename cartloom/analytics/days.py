"""Helpers for daily time series. With one row per day, these are small enough to sort in a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, date_sub, explode, lead, sequence, when


def fill_missing_days(df: DataFrame) -> DataFrame:
    """Add a row of nulls for each missing ``day`` between the earliest and latest dates."""
    gap_end = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    value_cols = [
        when(col("filled") == col("day"), col(name)).alias(name)
        for name in df.drop("day").columns
    ]
    return (
        df.withColumn("last_of_gap", gap_end)
        .withColumn("filled", explode(sequence("day", "last_of_gap")))
        .select(col("filled").alias("day"), *value_cols)
    )


def trailing_days_window(n_days: int | None = None) -> WindowSpec:
    """Return a window of ``n_days`` ending on the current day, or a cumulative one if None. Assumes no missing days."""
    return Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding if n_days is None else 1 - n_days, 0
    )
