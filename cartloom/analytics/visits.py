"""Sessionisation of customer searches into visits, and attribution of orders to preceding searches.

All functions expect deduplicated searches (seq, ts, email, name_term) with lower-cased emails.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    max_by,
    sequence,
    struct,
    unix_micros,
    when,
)

from cartloom.distributed.joins import skew_join, union_all
from cartloom.distributed.ordering import (
    last_before,
    sum_before,
    with_preceding_aggregates,
)
from cartloom.functions.dates import to_micros, period_index, seconds_between
from cartloom.functions.rules import zero_if_null, sum_where

# Sort order for equal timestamps: a window opens before a search and closes after it, so both bounds are inclusive.
_OPENING, _SEARCH, _CLOSING = range(3)


def build_search_spans(searches: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate searches into one (email, started_at, ended_at, n_searches) span per period of length ``gap``.

    A span never crosses a visit boundary. Spans per customer are bounded by the number of periods, not of searches.
    """
    return (
        searches.groupBy("email", period_index("ts", gap).alias("period"))
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("n_searches"),
        )
        .drop("period")
    )


def merge_spans_into_visits(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's spans that are at most ``gap`` apart into visits, which have the same schema as spans."""
    window = Window.partitionBy("email").orderBy("started_at", "ended_at")
    idle_secs = seconds_between(
        F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "started_at",
    )
    return (
        spans.withColumn("follows_pause", idle_secs > gap.total_seconds())
        .withColumn("visit_no", count_if("follows_pause").over(window))
        .groupBy("email", "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_searches").alias("n_searches"),
        )
        .drop("visit_no")
    )


def with_term_counts(
    visits: DataFrame, searches: DataFrame, gap: timedelta
) -> DataFrame:
    """Add ``n_terms``, the number of distinct name terms per visit. A customer's visits never share a period."""
    periods = explode(
        sequence(period_index("started_at", gap), period_index("ended_at", gap))
    )
    terms = searches.select(
        "email",
        period_index("ts", gap).alias("period"),
        lower("name_term").alias("term"),
    )
    term_counts = (
        skew_join(
            terms.where(col("term") != ""),
            visits.withColumn("period", periods),
            ["email", "period"],
        )
        .groupBy("email", "started_at")
        .agg(count_distinct("term").alias("n_terms"))
    )
    return visits.join(term_counts, ["email", "started_at"], "left").withColumn(
        "n_terms", zero_if_null("n_terms")
    )


def attribute_orders(
    requests: DataFrame, searches: DataFrame, within: timedelta
) -> DataFrame:
    """Add the search count and last search in the lookback window to each (seq, ts, email) request.

    Each request adds an opening and a closing event to the customer's timeline. Its search count is the difference
    between the running counts at those two events, which avoids a range join of searches and requests.
    """
    request = struct("seq", "ts", "email").alias("request")
    ts_micros = unix_micros("ts")

    def build_events(
        df: DataFrame, kind: int, event_time: Column, payload: Column
    ) -> DataFrame:
        return df.select(
            "email", event_time.alias("at"), lit(kind).alias("kind"), "seq", payload
        )

    timeline = union_all(
        [
            build_events(requests, _OPENING, ts_micros - to_micros(within), request),
            build_events(
                searches, _SEARCH, ts_micros, struct("seq", "name_term").alias("search")
            ),
            build_events(requests, _CLOSING, ts_micros, request),
        ]
    )
    is_closing = col("kind") == _CLOSING
    last_search = when(col("n_searches") > 0, col("last_search"))
    return (
        with_preceding_aggregates(
            timeline,
            ["at", "kind", "seq"],
            ["email"],
            searches_so_far=sum_before((col("kind") == _SEARCH).cast("int")),
            last_search=last_before("search"),
        )
        .where(col("kind") != _SEARCH)
        .groupBy("request")
        .agg(
            (
                sum_where(is_closing, "searches_so_far")
                - sum_where(~is_closing, "searches_so_far")
            ).alias("n_searches"),
            max_by("last_search", "kind").alias("last_search"),
        )
        .select(
            "request.*",
            "n_searches",
            last_search["seq"].alias("last_search_seq"),
            last_search["name_term"].alias("last_name_term"),
        )
    )
