"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from cartloom.distributed.joins import skew_join

BROADCAST_ROWS_CONF = "spark.cartloom.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000


def sanitise_text(column: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def has_letter() -> Column:
    return sanitise_text().rlike(r"\p{L}")


def document_key() -> Column:
    """Build a composite key of ``doc_id`` and a text hash to distinguish rows with null or duplicate ids.

    Rows share a key only if both their id and text match.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def make_temp_column_name() -> str:
    return f"_{uuid4().hex}"


def flatten_struct(docs: DataFrame, struct_col: str) -> DataFrame:
    """Expand a struct column into top-level columns, replacing existing columns with the same names."""
    return (
        docs.drop(*docs.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def with_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings``, which must have at most one row per ``document`` key. Unmatched documents get nulls."""
    key_col = make_temp_column_name()
    struct_col = make_temp_column_name()
    packed = findings.select(
        col("document").alias(key_col),
        struct(*findings.drop("document").columns).alias(struct_col),
    )
    return flatten_struct(
        skew_join(
            docs.withColumn(key_col, document_key()), packed, key_col, "left"
        ).drop(key_col),
        struct_col,
    )


def join_index(df: DataFrame, index: DataFrame, on: str) -> DataFrame:
    """Join to a narrow index table, broadcasting it if its row count is within the limit and shuffling otherwise."""
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS))
    )
    return (
        df.join(broadcast(index), on)
        if index.count() <= broadcast_limit
        else skew_join(df, index, on)
    )
