"""Audits that reconcile the fact tables and validate events against the tracker's rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webmart.functions.money import purchase_revenue
from webmart.functions.payload import may_contain
from webmart.functions.traffic import TRAFFIC_DEFAULTS
from webmart.functions.urls import query_parameter
from webmart.models.staging import stg_events, with_page_location
from webmart.operators.rows import filter_not_null
from webmart.schema import SESSION_ID_COLUMNS, TRAFFIC_SOURCE_COLUMNS
from webmart.sources.tracker import MIN_ENGAGED_ACTIONS


def reconcile_facts(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return daily totals of both facts and the event counts carried over by multi-day sessions.

    When the facts reconcile, ``session_events = events - carried_in + carried_out``.
    """
    # A struct key makes ID matching null-safe. Each side has at most one row per session and date.
    session_key = F.struct(*SESSION_ID_COLUMNS).alias("session")
    event_totals = events.groupBy(session_key, "event_date").agg(
        F.count("*").alias("events"), F.sum(purchase_revenue()).alias("event_revenue")
    )
    session_totals = sessions.select(
        session_key,
        "session_date",
        F.col("session_date").alias("event_date"),
        F.col("event_count").alias("session_events"),
        F.col("revenue").alias("session_revenue"),
    )
    metrics = ("events", "event_revenue", "session_events", "session_revenue")
    totals_by_date_pair = (
        event_totals.unionByName(session_totals, allowMissingColumns=True)
        .withColumn(
            "session_date", F.min("session_date").over(Window.partitionBy("session"))
        )
        .groupBy("event_date", "session_date")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )

    day = F.col("day")
    event_date = F.col("event_date")
    carryover_events = F.when(F.col("session_date") < event_date, F.col("events"))
    return (
        totals_by_date_pair.withColumn(
            "day",
            F.explode(
                F.array_compact(F.array_distinct(F.array(event_date, "session_date")))
            ),
        )
        .groupBy(day)
        .agg(
            *(
                F.sum(F.when(day == event_date, F.col(name))).alias(name)
                for name in metrics
            ),
            F.sum(F.when(day == event_date, carryover_events)).alias("carried_in"),
            F.sum(F.when(day != event_date, carryover_events)).alias("carried_out"),
        )
        .fillna(0)
        .withColumnRenamed("day", "event_date")
    )


def session_integrity_audit(staged: DataFrame) -> DataFrame:
    """Return sessions lacking a single initial start event, one source or a valid engaged flag."""
    is_start = F.col("event_name") == "session_start"
    started_at = F.min(F.when(is_start, F.col("event_timestamp")))
    expected_flag = (F.count_if(~is_start) >= MIN_ENGAGED_ACTIONS).cast("bigint")
    return (
        filter_not_null(staged, *SESSION_ID_COLUMNS)
        .groupBy(*SESSION_ID_COLUMNS)
        .agg(
            F.count_if(is_start).alias("starts"),
            F.coalesce(F.min("event_timestamp") < started_at, F.lit(False)).alias(
                "late_start"
            ),
            F.count_distinct(*TRAFFIC_SOURCE_COLUMNS).alias("triples"),
            (~F.max("session_engaged").eqNullSafe(expected_flag)).alias("wrong_flag"),
        )
        .filter("starts != 1 OR triples > 1 OR late_start OR wrong_flag")
    )


def campaign_tag_audit(raw: DataFrame) -> DataFrame:
    """Count mismatches with the recorded traffic source for each set of UTM tags in page URLs."""
    staged = stg_events(raw.filter(may_contain(F.col("event_params"), "utm_")))
    url = F.col("page_location")
    tags = {
        f"tag_{name}": query_parameter(url, f"utm_{name}")
        for name in TRAFFIC_SOURCE_COLUMNS
    }
    is_mismatch = F.greatest(
        *(F.col(f"tag_{name}") != F.col(name) for name in TRAFFIC_SOURCE_COLUMNS)
    )
    return (
        with_page_location(staged)
        .withColumns(tags)
        .groupBy(*tags)
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_mismatch).alias("mismatched"),
            F.count_if(F.col("source") == TRAFFIC_DEFAULTS["source"]).alias(
                "recorded_direct"
            ),
        )
        .dropna(how="all", subset=list(tags))
    )
