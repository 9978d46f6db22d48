"""Queries that replay a data directory's historical data through the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.runtime import create_scratch_dir
from webmart.schema import SESSION_ID_COLUMNS
from webmart.sources.inputs import raw_events, read_input
from webmart.sources.tables import RAW_EVENTS
from webmart.sources.warehouse import Warehouse
from webmart.streaming.activity import ActiveVisitorStream, CheckoutStream, VisitStream
from webmart.streaming.events import (
    CheckMonitorStream,
    EventFactStream,
    UniqueEventStream,
)
from webmart.streaming.job import StreamJob
from webmart.streaming.reloads import DateReloadStream
from webmart.streaming.replay import replay
from webmart.streaming.sessions import ChannelReportStream, SessionStream


def _replay_events(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_type(spark, create_scratch_dir(spark, "stream"))
    return replay(job, raw_events(spark, data_dir), F.unix_date("event_date"))


def stream_event_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event fact table by appending events as their files arrive."""
    return _replay_events(EventFactStream, spark, data_dir)


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream by event key."""
    return _replay_events(UniqueEventStream, spark, data_dir).select(
        "event_key",
        "session_key",
        "event_at",
        "event_name",
        *SESSION_ID_COLUMNS,
        "event_date",
        "page_location",
        "event_value",
    )


def stream_check_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected events per date, with a breakdown by failed check."""
    return _replay_events(CheckMonitorStream, spark, data_dir)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session fact table incrementally as events arrive."""
    return _replay_events(SessionStream, spark, data_dir)


def stream_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily channel report, restating it when a late event reassigns a session."""
    return _replay_events(ChannelReportStream, spark, data_dir)


def stream_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visitors, events and revenue over 30-minute windows that slide every 5 minutes."""
    return _replay_events(ActiveVisitorStream, spark, data_dir)


def stream_gap_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream into visits by inactivity gap."""
    return _replay_events(VisitStream, spark, data_dir)


def stream_checkout_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each checkout in the event stream to the purchase that completed it, if any."""
    return _replay_events(CheckoutStream, spark, data_dir)


def stream_date_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's state after replaying the load notifications in ``run_id`` order."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(RAW_EVENTS, raw_events(spark, data_dir))
    job = DateReloadStream(warehouse, read_input(spark, data_dir, "landing_events"))
    return replay(job, read_input(spark, data_dir, "load_runs"), F.col("run_id"))
