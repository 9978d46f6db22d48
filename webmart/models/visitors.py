"""The visitor dimension, attribute history, gap-based sessionization and sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmart.functions.clock import MINUTE, event_time, period_number
from webmart.functions.keys import weighted_choice
from webmart.models.sessions import get_reportable_sessions, session_metrics
from webmart.operators.rows import filter_not_null
from webmart.operators.sequences import Rows, Timeline, running_min, running_sum
from webmart.runtime import materialize
from webmart.schema import DEVICE_GEO_COLUMNS, TRAFFIC_SOURCE_COLUMNS, VISITOR_ID

VISIT_GAP = 30 * MINUTE


def dim_visitor(sessions: DataFrame) -> DataFrame:
    """Return one row per visitor, with their acquisition source, activity and revenue."""
    acquisition_cols = (*TRAFFIC_SOURCE_COLUMNS, "channel_group")
    return (
        get_reportable_sessions(sessions)
        .groupBy(VISITOR_ID)
        .agg(
            F.min(
                F.struct("session_start_at", "ga_session_id", *acquisition_cols)
            ).alias("first"),
            F.max("session_end_at").alias("last_seen_at"),
            F.count_distinct("session_date").alias("active_days"),
            F.sum("purchases").alias("purchases"),
            *session_metrics(),
        )
        .select(
            VISITOR_ID,
            F.col("first.session_start_at").alias("first_seen_at"),
            "last_seen_at",
            *(f"first.{name}" for name in acquisition_cols),
            "sessions",
            "engaged",
            "active_days",
            "purchases",
            "revenue",
        )
    )


def visitor_attribute_history(events: DataFrame) -> DataFrame:
    """Build a versioned, gapless SCD Type 2 history of each visitor's device and country."""
    timeline = Timeline([VISITOR_ID], "event_timestamp")
    states = (
        filter_not_null(events, VISITOR_ID, "event_timestamp")
        .groupBy(VISITOR_ID, "event_timestamp")
        .agg(F.min(F.struct(*DEVICE_GEO_COLUMNS)).alias("state"))
    )
    changes = (
        timeline.with_neighbours(states, previous=["state"])
        .filter(~F.col("state").eqNullSafe(F.col("previous_state")))
        .select(VISITOR_ID, "event_timestamp", "state.*", F.lit(1).alias("change"))
    )
    periods = timeline.with_running(
        changes,
        version=running_sum("change"),
        next_change=running_min("event_timestamp", Rows.AFTER),
    )
    return periods.select(
        VISITOR_ID,
        "version",
        *DEVICE_GEO_COLUMNS,
        event_time(F.col("event_timestamp")).alias("valid_from"),
        event_time(F.col("next_change")).alias("valid_to"),
    )


def aggregate_activity_periods(
    events: DataFrame, gap: int, *group_cols: str, **measures: Column
) -> DataFrame:
    """Aggregate events by visitor, ``group_cols`` and tumbling ``period`` of length ``gap``.

    Inactivity within a period is too short to end a visit, so sessionization needs only its
    ``started`` and ``ended`` timestamps, in microseconds. A visitor has at most one period per
    ``gap``, regardless of event volume.
    """
    period = period_number(F.col("event_timestamp"), gap).alias("period")
    return (
        filter_not_null(events, VISITOR_ID, "event_timestamp")
        .groupBy(VISITOR_ID, period, *group_cols)
        .agg(
            F.min("event_timestamp").alias("started"),
            F.max("event_timestamp").alias("ended"),
            F.count("*").alias("events"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )


def assign_visit_numbers(intervals: DataFrame, gap: int) -> DataFrame:
    """Add ``visit_number``, shared by intervals that overlap or are at most ``gap`` apart."""
    visitor_window = Window.partitionBy(VISITOR_ID).orderBy("started", "ended")
    last_active = F.max("ended").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.when(F.col("started") - last_active <= gap, 0).otherwise(1)
    return (
        intervals.withColumn("opens", is_new_visit)
        .withColumn("visit_number", F.sum("opens").over(visitor_window))
        .drop("opens")
    )


def sessionize_by_gap(events: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Group events into visits by inactivity, for when tracker session ids are missing or stuck."""
    session_periods = materialize(
        aggregate_activity_periods(events, gap, "ga_session_id")
    )
    periods = session_periods.groupBy(VISITOR_ID, "period").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended")
    )
    visit_numbers = assign_visit_numbers(periods, gap).select(
        VISITOR_ID, "period", "visit_number"
    )
    untracked_count = F.when(
        F.col("ga_session_id").isNull(), F.col("events")
    ).otherwise(0)
    return (
        session_periods.join(visit_numbers, [VISITOR_ID, "period"])
        .groupBy(VISITOR_ID, "visit_number")
        .agg(
            event_time(F.min("started")).alias("started_at"),
            event_time(F.max("ended")).alias("ended_at"),
            F.sum("events").alias("events"),
            F.count_distinct("ga_session_id").alias("tracker_sessions"),
            F.sum(untracked_count).alias("untracked_events"),
        )
    )


def sample_visitors(
    events: DataFrame, percent: int = 10, seed: str = "sample"
) -> DataFrame:
    """Deterministically sample ``percent`` of visitors by id and return all their events."""
    weights = [(F.lit(True), percent), (F.lit(False), 100 - percent)]
    return events.filter(weighted_choice(F.col(VISITOR_ID), weights, seed))
