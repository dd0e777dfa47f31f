"""Streaming jobs for the search log: sessionization and search-to-order attribution.

Both store the search history in the target. Each micro-batch reloads only the history of its own customers, within
the time range that it can affect.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from cartloom.analytics import visits
from cartloom.distributed.key_sets import KeySet
from cartloom.functions.dates import to_micros
from cartloom.session import configure_session
from cartloom.sources.scratch import checkpoint
from cartloom.sources.store import Commit, Store
from cartloom.streaming.feeds import Feeds, demultiplex_batch, multiplex_streams


def stream_search_sessions(
    spark: SparkSession, feeds: Feeds, target: str | None = None, gap_minutes: int = 30
) -> DataFrame:
    """Group each customer's searches into sessions, including open ones. A late search may merge two sessions.

    Spark's session windows would only emit a session once it closes, and hold all a crawler's terms in one state entry.
    """
    store = Store(configure_session(spark), target)
    gap = timedelta(minutes=gap_minutes)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        new_searches = _record_new_searches(batch, commit)
        emails = KeySet(new_searches.select("email"))
        spans = visits.build_search_spans(new_searches, gap)
        existing = None
        if "search_sessions" in store:
            start, end = _time_range(new_searches, "ts", "ts", before=gap, after=gap)
            overlaps_range = (col("ended_at") >= start) & (col("started_at") <= end)
            existing = checkpoint(
                store.read("search_sessions", emails, overlaps_range).select(
                    spans.columns
                )
            )
            spans = spans.unionByName(existing)
        sessions = checkpoint(visits.merge_spans_into_visits(spans, gap))
        in_session_range = col("ts").between(
            *_time_range(sessions, "started_at", "ended_at")
        )
        searches = store.with_earlier(
            new_searches, "searches", emails, in_session_range
        )
        session_stats = checkpoint(visits.with_term_counts(sessions, searches, gap))
        commit.upsert(
            "search_sessions",
            session_stats,
            ["email", "started_at", "ended_at"],
            retract=existing,
        )

    feeds.follow(
        "search_sessions", feeds.read(spark, "search_requests"), store, process_batch
    )
    return store.read("search_sessions")


def stream_search_attribution(
    spark: SparkSession,
    feeds: Feeds,
    target: str | None = None,
    within_minutes: int = 30,
) -> DataFrame:
    """Attribute each order request to its customer's searches in the lookback window, regardless of arrival order."""
    store = Store(configure_session(spark), target)
    lookback = timedelta(minutes=within_minutes)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        new_searches = _record_new_searches(
            demultiplex_batch(batch, "searches"), commit
        )
        requests = demultiplex_batch(batch, "requests")
        emails = KeySet(new_searches.select("email").union(requests.select("email")))
        order_filter = col("ts").between(
            *_time_range(new_searches, "ts", "ts", after=lookback)
        )
        affected = checkpoint(
            store.with_earlier(
                requests, "search_attribution", emails, order_filter
            ).distinct()
        )
        search_filter = col("ts").between(
            *_time_range(affected, "ts", "ts", before=lookback)
        )
        searches = store.with_earlier(new_searches, "searches", emails, search_filter)
        commit.upsert(
            "search_attribution",
            visits.attribute_orders(affected, searches, lookback),
            ["seq"],
        )

    order_feed = feeds.read(spark, "order_requests").select(
        "seq", "ts", F.lower("email").alias("email")
    )
    stream = multiplex_streams(
        requests=order_feed, searches=feeds.read(spark, "search_requests")
    )
    feeds.follow("search_attribution", stream, store, process_batch)
    return store.read("search_attribution").drop("ts", "email")


def _record_new_searches(batch: DataFrame, commit: Commit) -> DataFrame:
    """Deduplicate searches within the batch and against earlier batches, then append and return the new ones."""
    searches = batch.select("seq", "ts", F.lower("email").alias("email"), "name_term")
    new_searches = checkpoint(
        commit.store.unseen(searches, "seq", "searches").distinct()
    )
    commit.append("searches", new_searches)
    return new_searches


def _time_range(
    df: DataFrame,
    start: str,
    end: str,
    before: timedelta = timedelta(),
    after: timedelta = timedelta(),
) -> tuple[Column, Column]:
    """Return the time bounds of ``df``, padded by ``before`` and ``after``, as literals that enable file skipping."""
    bounds = df.agg(
        unix_micros(F.min(start)) - to_micros(before),
        unix_micros(F.max(end)) + to_micros(after),
    )
    lower, upper = bounds.first()
    return timestamp_micros(lit(lower).cast("bigint")), timestamp_micros(
        lit(upper).cast("bigint")
    )
