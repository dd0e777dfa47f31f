"""Recovery analytics for rejected order requests, declined payments and rejected catalog uploads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    lower,
    regexp_replace,
    struct,
    when,
)

from cartloom import messages
from cartloom.distributed.joins import skew_join
from cartloom.distributed.ordering import last_before, with_preceding_aggregates
from cartloom.functions.dates import seconds_between
from cartloom.functions.money import format_wei
from cartloom.operators import catalog, intake, lifecycle
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop
from cartloom.sources.uploads import uploads_from_log


def order_request_recovery(
    shop: Shop, within: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count, per error type, the rejected order requests followed in the window by the same customer's accepted one."""
    requests = intake.decided_log(shop).select(
        "seq", "ts", lower("email").alias("email"), "error"
    )
    is_rejected = col("error").isNotNull()
    newest_first = [bitwise_not("seq")]
    is_recovered = seconds_between("ts", "next_order_at") <= within.total_seconds()
    return (
        with_preceding_aggregates(
            requests,
            newest_first,
            ["email"],
            next_order_at=last_before(when(~is_rejected, col("ts"))),
        )
        .where(is_rejected)
        .groupBy(regexp_replace("error", "[0-9]+", "N").alias("error"))
        .agg(
            count("*").alias("n_rejected"), count_if(is_recovered).alias("n_recovered")
        )
        .withColumn("recovered_share", col("n_recovered") / col("n_rejected"))
    )


def declined_payments(shop: Shop) -> DataFrame:
    """Return orders with a payment declined for insufficient funds, with the amount and any eventual payment time."""
    checked_commands = lifecycle.check_command_log(shop)
    progress = checkpoint(lifecycle.order_progress(checked_commands))
    return (
        lifecycle.command_verdicts(checked_commands.where("lacks_funds"), progress)
        .where(col("error") == messages.INSUFFICIENT_FUNDS)
        .groupBy("order_id")
        .agg(count("*").alias("n_declined"), F.min("ts").alias("first_declined_at"))
        .join(
            shop.escrows.select(
                "order_id", format_wei("amount_wei").alias("amount_wei")
            ),
            "order_id",
        )
        .join(
            progress.select("order_id", col("pay.ts").alias("paid_at")),
            "order_id",
            "left",
        )
    )


def stranded_catalog_products(shop: Shop) -> DataFrame:
    """Return products missing from the catalog only because other lines caused their uploads to be rejected.

    Deduplicates by case-insensitive name, keeping the latest valid line, so the rows can be resubmitted unchanged.
    """
    decisions = catalog.decide_uploads(
        uploads_from_log(shop.catalog_uploads), catalog.name_keys(shop.products)
    )
    latest_line = F.max(struct("upload_id", "line_no", "categories", "name", "price"))
    return (
        skew_join(
            decisions.stranded_lines, decisions.accepted_lines, "name_key", "left_anti"
        )
        .groupBy("name_key")
        .agg(latest_line.alias("latest"), count("*").alias("n_uploads"))
        .select("latest.*", "n_uploads")
    )
