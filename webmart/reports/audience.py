"""Audience reports: active visitors, cohort retention and traffic anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmart.functions.clock import HOUR, MINUTE, event_time, period_number, week_start
from webmart.functions.money import purchase_revenue
from webmart.operators.dates import DateSpan, get_date_span
from webmart.operators.rows import filter_not_null
from webmart.operators.sequences import Timeline
from webmart.runtime import materialize, scalar
from webmart.schema import VISITOR_ID

_HOURS_PER_WEEK = 7 * 24


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def weekly_cohort_retention(staged: DataFrame) -> DataFrame:
    """Compute weekly active visitors and cumulative revenue per cohort (week of first visit)."""

    def weeks_since_cohort(week: Column) -> Column:
        return (F.datediff(week, "cohort_week") / 7).cast("int")

    # Pre-aggregate to one row per visitor and week so heavy visitors cannot skew the window.
    activity = (
        filter_not_null(staged, VISITOR_ID)
        .groupBy(VISITOR_ID, week_start(F.col("event_date")).alias("week"))
        .agg(F.sum(purchase_revenue()).alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(VISITOR_ID)))
        .groupBy(
            "cohort_week", weeks_since_cohort(F.col("week")).alias("active_offset")
        )
        .agg(F.count("*").alias("visitors"), F.sum("revenue").alias("revenue"))
    )
    active_offset = F.col("active_offset")
    last_offset = weeks_since_cohort(week_start(get_date_span(staged).last))
    cohort_size = _sum_if(active_offset == 0, "visitors")
    active_visitors = _sum_if(active_offset == F.col("week_offset"), "visitors")
    return (
        activity.withColumn(
            "week_offset", F.explode(F.sequence(active_offset, last_offset))
        )
        .groupBy("cohort_week", "week_offset")
        .agg(
            cohort_size.alias("cohort_size"),
            active_visitors.alias("active_visitors"),
            (active_visitors / cohort_size).alias("retention"),
            F.sum("revenue").alias("cumulative_revenue"),
        )
    )


def rolling_active_visitors(events: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active visitors and new visitors for every date.

    For each date, only a visitor's most recent active day counts. This turns distinct counts into
    sums, so visitors can be aggregated before the rows are exploded across dates.
    """
    date_span, max_days = get_date_span(events), 28
    visitor_window = Window.partitionBy(VISITOR_ID).orderBy("event_date")
    days_until_next = F.datediff(
        F.lead("event_date").over(visitor_window), "event_date"
    )
    activity_intervals = (
        filter_not_null(events, VISITOR_ID)
        .select(VISITOR_ID, "event_date")
        .distinct()
        .select(
            "event_date",
            F.least(days_until_next, F.lit(max_days)).alias("days_latest"),
            F.lag("event_date").over(visitor_window).isNull().alias("is_new"),
        )
        .groupBy("event_date", "days_latest", "is_new")
        .count()
    )
    age = F.col("age")
    daily_counts = (
        activity_intervals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days_latest") - 1))
        )
        .groupBy(F.date_add("event_date", age).alias("event_date"))
        .agg(
            *(
                _sum_if(age < days, "count").alias(f"active_{days}d")
                for days in (1, 7, max_days)
            ),
            _sum_if(F.col("is_new") & (age == 0), "count").alias("new_visitors"),
        )
    )
    return (
        date_span.calendar(events.sparkSession, "event_date")
        .join(daily_counts, "event_date", "left")
        .fillna(0)
        .withColumn("stickiness", F.try_divide("active_1d", "active_28d"))
    )


def burst_visitors(
    events: DataFrame, min_events: int = 20, window_micros: int = MINUTE
) -> DataFrame:
    """Find likely crawlers: visitors with at least ``min_events`` distinct events in ``window_micros``."""
    distinct_events = (
        filter_not_null(events, VISITOR_ID, "event_timestamp")
        .select(VISITOR_ID, "event_timestamp", "event_name")
        .distinct()
        .select(VISITOR_ID, "event_timestamp", F.lit(1).alias("one"))
    )
    timeline = Timeline([VISITOR_ID], "event_timestamp")
    rolling_counts = timeline.with_trailing_sum(
        distinct_events, "one", window_micros, "burst"
    )
    peak = F.max(F.struct("burst", (-F.col("event_timestamp")).alias("earliness")))
    visitor_stats = materialize(
        rolling_counts.groupBy(VISITOR_ID).agg(
            peak["burst"].alias("peak_events"),
            event_time(-peak["earliness"]).alias("peak_at"),
            F.count("*").alias("events"),
        )
    )
    total_events = F.lit(scalar(visitor_stats, F.sum("events"))).cast("bigint")
    return visitor_stats.filter(F.col("peak_events") >= min_events).withColumn(
        "traffic_share", F.col("events") / total_events
    )


def traffic_anomalies(events: DataFrame) -> DataFrame:
    """Compare hourly visitor counts with the median for the same hour of the previous three weeks.

    An hour is flagged as a ``spike`` or ``drop`` if it deviates from this baseline by more than
    50% and by more than three Poisson standard deviations.
    """
    date_span = get_date_span(events)
    hourly_visitors = (
        filter_not_null(events, VISITOR_ID, "event_timestamp")
        .groupBy(period_number(F.col("event_timestamp"), HOUR).alias("hour"))
        .agg(F.count_distinct(VISITOR_ID).alias("visitors"))
    )
    weeks_back = F.col("weeks_back")
    current, *previous = (
        _sum_if(weeks_back == weeks, "visitors") for weeks in range(4)
    )
    hourly_with_baseline = (
        hourly_visitors.withColumn("weeks_back", F.explode(F.lit([0, 1, 2, 3])))
        .groupBy((F.col("hour") + weeks_back * _HOURS_PER_WEEK).alias("hour"))
        .agg(
            current.alias("visitors"),
            F.sort_array(F.array(*previous))[1].alias("baseline"),
        )
    )

    day_start_hour = F.unix_date("day").cast("bigint") * 24
    hour_spine = (
        DateSpan(F.date_add(date_span.first, 21), date_span.last)
        .calendar(events.sparkSession, "day")
        .select(
            F.explode(F.sequence(day_start_hour, day_start_hour + 23)).alias("hour")
        )
    )
    baseline = F.col("baseline")
    delta = F.col("visitors") - baseline
    is_anomaly = (2 * F.abs(delta) > baseline) & (
        delta**2 > 9 * F.greatest(baseline, F.lit(1))
    )
    anomaly_label = (
        F.when(~is_anomaly, "normal").when(delta > 0, "spike").otherwise("drop")
    )
    return (
        hour_spine.join(hourly_with_baseline, "hour", "left")
        .fillna(0)
        .select(
            event_time(F.col("hour") * HOUR).alias("hour_start"),
            "visitors",
            "baseline",
            anomaly_label.alias("verdict"),
        )
    )
