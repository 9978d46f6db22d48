"""Sessions, engagement and revenue by marketing channel."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmart.functions.money import round_money
from webmart.functions.urls import strip_query_and_fragment
from webmart.models.sessions import (
    merge_partial_sessions,
    to_partial_sessions,
    finalize_sessions,
    get_reportable_sessions,
    session_metrics,
)
from webmart.operators.dates import get_date_span
from webmart.operators.groups import top_n_per_group
from webmart.operators.rows import filter_not_null
from webmart.runtime import materialize
from webmart.schema import TRAFFIC_SOURCE_COLUMNS, VISITOR_ID

_METRIC_COLUMNS = ("sessions", "engaged", "revenue")


def _sum_metrics() -> list[Column]:
    return [F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS]


def channel_report(sessions: DataFrame, traffic_source_dim: DataFrame) -> DataFrame:
    """Aggregate sessions, engaged sessions and revenue per channel, sorted by revenue descending.

    Sessions are pre-aggregated by the join key to avoid skew from high-volume traffic sources.
    """
    source_totals = sessions.groupBy("traffic_source_key").agg(
        F.count("*").alias("sessions"),
        F.sum("is_engaged").alias("engaged"),
        F.sum("revenue").alias("revenue"),
    )
    return (
        source_totals.join(traffic_source_dim, "traffic_source_key")
        .groupBy("channel_group")
        .agg(*_sum_metrics())
        .withColumn("revenue", round_money(F.col("revenue")))
        .orderBy(F.desc("revenue"), "channel_group")
    )


def daily_channel_totals(sessions: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate session metrics by date, channel and ``extra_keys``, without filling date gaps."""
    grouped = get_reportable_sessions(sessions).groupBy(
        "session_date", "channel_group", *extra_keys
    )
    return grouped.agg(*session_metrics())


def daily_channel_trend(sessions: DataFrame) -> DataFrame:
    """Return gap-filled daily channel metrics with 7-day totals and a week-over-week session ratio."""
    daily_totals = materialize(daily_channel_totals(sessions))
    date_spine = F.explode(get_date_span(daily_totals, "session_date").days())
    channel_window = Window.partitionBy("channel_group").orderBy("session_date")
    window_7d = channel_window.rowsBetween(-6, Window.currentRow)
    return (
        daily_totals.select("channel_group")
        .distinct()
        .withColumn("session_date", date_spine)
        .join(daily_totals, ["channel_group", "session_date"], "left")
        .fillna(0)
        .withColumns(
            {
                "sessions_7d": F.sum("sessions").over(window_7d),
                "revenue_7d": F.sum("revenue").over(window_7d),
                "week_ratio": F.try_divide(
                    "sessions", F.lag("sessions", 7).over(channel_window)
                ),
            }
        )
    )


def campaign_rollup(sessions: DataFrame) -> DataFrame:
    """Roll up session metrics at four levels: grand total, channel, source/medium and campaign."""
    dimensions = ("channel_group", *TRAFFIC_SOURCE_COLUMNS)
    grouping_sets = [dimensions[:depth] for depth in (0, 1, 3, 4)]
    level = (
        3 - F.grouping("channel_group") - F.grouping("source") - F.grouping("campaign")
    )
    return (
        get_reportable_sessions(sessions)
        .groupingSets(grouping_sets, *dimensions)
        .agg(
            level.cast("int").alias("level"),
            F.count("*").alias("sessions"),
            F.count_distinct(VISITOR_ID).alias("visitors"),
            F.count_if(F.col("purchases") > 0).alias("conversions"),
            F.sum("revenue").alias("revenue"),
        )
        .select("level", *dimensions, "sessions", "visitors", "conversions", "revenue")
    )


def device_country_cube(sessions: DataFrame) -> DataFrame:
    """Cube the output of ``sessions_with_device`` by channel, device and country.

    ``totalled`` is the grouping ID bitmask. It distinguishes subtotals from unknown values, since
    both appear as null.
    """
    dimensions = ("channel_group", "device_category", "country")
    # Pre-aggregate at the finest grain so the cube does not expand every session into eight rows.
    base_totals = (
        get_reportable_sessions(sessions).groupBy(*dimensions).agg(*session_metrics())
    )
    return (
        base_totals.cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("totalled"), *_sum_metrics())
        .select("totalled", *dimensions, *_METRIC_COLUMNS)
    )


def top_landing_pages(sessions: DataFrame, limit: int = 10) -> DataFrame:
    """Return each channel's top landing pages by sessions, with share, bounce rate and revenue."""
    page_totals = (
        filter_not_null(get_reportable_sessions(sessions), "landing_page")
        .withColumn("page", strip_query_and_fragment(F.col("landing_page")))
        .groupingSets(
            [["channel_group", "page"], ["channel_group"]], "channel_group", "page"
        )
        .agg(*session_metrics())
    )
    # The channel subtotal (null page) ranks first, so it is retained as the share's denominator.
    top_pages = top_n_per_group(
        page_totals, ["channel_group"], [F.desc("sessions"), "page"], limit + 1
    )
    channel_total = F.max("sessions").over(Window.partitionBy("channel_group"))
    return top_pages.select(
        "channel_group",
        (F.col("position") - 1).alias("position"),
        "page",
        "sessions",
        (F.col("sessions") / channel_total).alias("channel_share"),
        ((F.col("sessions") - F.col("engaged")) / F.col("sessions")).alias(
            "bounce_rate"
        ),
        "revenue",
    ).filter(F.col("position") > 0)


def report_restatement(
    staged: DataFrame, reloaded: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Return the daily channel metrics that change when ``dates`` are reloaded.

    ``reloaded`` holds the replacement staged events. The history is scanned once for both versions.
    """
    is_superseded = F.col("event_date").isin(list(dates))
    versions = F.when(is_superseded, F.lit(["before"])).otherwise(
        F.lit(["before", "after"])
    )
    partials = (
        to_partial_sessions(staged)
        .withColumn("version", F.explode(versions))
        .unionByName(to_partial_sessions(reloaded, version=F.lit("after")))
    )
    totals = daily_channel_totals(
        finalize_sessions(merge_partial_sessions(partials, "version")), "version"
    )

    def sum_for_version(metric: str, version: str) -> Column:
        value = F.when(F.col("version") == version, F.col(metric)).otherwise(0)
        return F.sum(value).alias(f"{metric}_{version}")

    pivoted = totals.groupBy("session_date", "channel_group").agg(
        *(
            sum_for_version(metric, version)
            for metric in _METRIC_COLUMNS
            for version in ("before", "after")
        )
    )
    before = F.col("revenue_before")
    after = F.col("revenue_after")
    # Use a tolerance: at half a cent, floating-point error can make equal sums round differently.
    revenue_changed = (round_money(before) != round_money(after)) & (
        F.abs(after - before) > 1e-6
    )
    return pivoted.filter(
        F.expr("sessions_before != sessions_after OR engaged_before != engaged_after")
        | revenue_changed
    ).withColumns(
        {"revenue_before": round_money(before), "revenue_after": round_money(after)}
    )
