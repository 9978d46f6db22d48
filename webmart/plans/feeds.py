"""Consolidate multiple feeds, each with its own landing area, into one raw table."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.models.sessions import session_metrics
from webmart.operators.dates import filter_dates
from webmart.plans.loading import LoadRefused
from webmart.sources.landing import LandingArea
from webmart.sources.tables import FCT_SESSIONS, FEED_EVENTS, REJECTED_EVENTS
from webmart.sources.warehouse import Warehouse


def load_feeds(
    feeds: Mapping[str, LandingArea],
    warehouse: Warehouse,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Replace the rows of ``feeds`` for ``days`` (default: all their dates) in a single write.

    Other feeds' rows are preserved, so loads are idempotent and order-independent. Any invalid
    landing folder fails the entire load. Returns the raw table, from which the marts can be built.
    """
    events_df = warehouse.read(FEED_EVENTS)
    affected_days = set()
    for feed, landing in feeds.items():
        feed_days = landing.dates() if days is None else list(days)
        if issues := landing.defects(feed_days):
            raise LoadRefused(issues)
        is_superseded = (F.col("feed") == feed) & F.col("event_date").isin(feed_days)
        landed_df = landing.scan_dates(feed_days).withColumn("feed", F.lit(feed))
        events_df = events_df.filter(~is_superseded).unionByName(landed_df)
        affected_days.update(feed_days)
    warehouse.replace_partitions(
        FEED_EVENTS, filter_dates(events_df, affected_days), affected_days
    )
    return warehouse.read(FEED_EVENTS)


def feed_report(warehouse: Warehouse, feeds: Sequence[str]) -> DataFrame:
    """Report each date's raw row count per feed, quarantined row count and session metrics."""
    feed_counts = (
        F.count_if(F.col("feed") == feed).alias(f"{feed}_rows") for feed in feeds
    )
    raw_counts_df = warehouse.read(FEED_EVENTS).groupBy("event_date").agg(*feed_counts)
    rejected_by_date = warehouse.read(REJECTED_EVENTS).groupBy("event_date")
    sessions_by_date = warehouse.read(FCT_SESSIONS).groupBy(
        F.col("session_date").alias("event_date")
    )
    return (
        raw_counts_df.join(
            rejected_by_date.agg(F.count("*").alias("quarantined")),
            "event_date",
            "left",
        )
        .join(sessions_by_date.agg(*session_metrics()), "event_date", "left")
        .fillna(0)
    )
