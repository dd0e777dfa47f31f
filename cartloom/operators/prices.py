"""Validate price lists and build each product's price history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    struct,
    unix_micros,
    when,
)

from cartloom import messages
from cartloom.distributed.joins import skew_join, union_all
from cartloom.distributed.ordering import (
    last_before,
    with_row_numbers,
    with_preceding_aggregates,
)
from cartloom.functions.rules import first_match, zero_if_null
from cartloom.sources.scratch import checkpoint

_MIN_TIMESTAMP = -(2**63)


def validate_price_lists(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return (upload_id, line_no, error) per list: its first line lacking a known product or positive price, if any."""
    known_products = products.select("product_id", lit(True).alias("is_known"))
    error = first_match(
        (
            col("is_known").isNull(),
            format_string(messages.PRICED_PRODUCT_UNKNOWN, "line_no"),
        ),
        (zero_if_null("price") <= 0, format_string(messages.WRONG_PRICE, "line_no")),
    )
    return (
        skew_join(lines, known_products, "product_id", "left")
        .groupBy("upload_id")
        .agg(
            F.min(
                when(error.isNotNull(), struct("line_no", error.alias("error")))
            ).alias("fault")
        )
        .select("upload_id", "fault.*")
    )


def build_price_events(
    lines: DataFrame, accepted_lists: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Return (product_id, price, ts, upload_id, line_no) for accepted lines and for initial prices (null ``ts``)."""
    accepted_lines = skew_join(lines, accepted_lists, "upload_id", "left_semi").drop(
        "logged_at"
    )
    return union_all([new_products.select("product_id", "price"), accepted_lines])


def price_periods(price_events: DataFrame) -> DataFrame:
    """Build (product_id, period, price, valid_from, valid_to, upload_id) from each product's full set of price events.

    Only the last event per product and timestamp is used. An event that repeats the current price starts no new period.
    The first period has a null ``valid_from`` and the last has a null ``valid_to``.
    """
    event_time = coalesce(unix_micros("ts"), lit(_MIN_TIMESTAMP)).alias("moment")
    deduplicated = (
        price_events.groupBy("product_id", "ts")
        .agg(F.max(struct("upload_id", "line_no", "price")).alias("last"))
        .select(
            "product_id",
            event_time,
            col("ts").alias("valid_from"),
            "last.upload_id",
            "last.price",
        )
    )
    with_old_price = with_preceding_aggregates(
        deduplicated, ["moment"], ["product_id"], old_price=last_before("price")
    )
    changes = with_old_price.where(~col("price").eqNullSafe(col("old_price")))
    periods = checkpoint(
        with_row_numbers(changes, "period", ["moment"], ["product_id"])
    )
    period_ends = periods.select(
        "product_id",
        (col("period") - 1).alias("period"),
        col("valid_from").alias("valid_to"),
    )
    return periods.join(period_ends, ["product_id", "period"], "left").select(
        "product_id", "period", "price", "valid_from", "valid_to", "upload_id"
    )
