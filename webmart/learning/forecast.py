"""Forecasting of daily sessions per channel."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from webmart.operators.dates import DateSpan, get_date_span
from webmart.reports.channels import daily_channel_totals
from webmart.runtime import materialize

_DAYS_PER_WEEK = 7


def forecast_traffic(
    sessions_df: DataFrame, last_date: Column, half_life_weeks: float = 8
) -> DataFrame:
    """Forecast the week ending on ``last_date`` from all earlier dates, alongside the actuals.

    Each forecast is the channel's linear trend times a day-of-week seasonal factor shared by all
    channels. Both are fitted to medians for robustness to outliers such as sales or outages. The
    trend weights decay exponentially with age, halving every ``half_life_weeks``.
    """
    daily_df = materialize(daily_channel_totals(sessions_df).drop("engaged", "revenue"))
    holdout_start = F.date_sub(last_date, _DAYS_PER_WEEK - 1)
    date_span = DateSpan(get_date_span(daily_df, "session_date").first, last_date)
    day_offset = F.col("day")
    session_count = F.col("sessions")
    training_count = F.when(day_offset < 0, session_count)
    # The aggregated data is small: one row per channel and day, about 2,000 rows per year.
    date_spine_df = (
        daily_df.filter(F.col("session_date") < holdout_start)
        .select("channel_group")
        .distinct()
        .withColumn("session_date", F.explode(date_span.days()))
        .join(daily_df, ["channel_group", "session_date"], "left")
        .fillna(0)
        .withColumn("day", F.datediff("session_date", holdout_start))
        .withColumns(
            {
                "week": F.floor(day_offset / _DAYS_PER_WEEK),
                "weekday": F.pmod(day_offset, F.lit(_DAYS_PER_WEEK)),
            }
        )
    )

    def window_by(*columns: str) -> WindowSpec:
        return Window.partitionBy(*columns)

    seasonal_ratio = F.try_divide(
        F.avg(training_count).over(window_by("day")),
        F.avg(training_count).over(window_by("week")),
    )
    channel_window = window_by("channel_group")
    channel_week_window = window_by("channel_group", "week")
    level, midpoint = F.col("level"), F.col("middle")
    weight = F.when(level.isNotNull(), F.pow(2, F.col("week") / half_life_weeks))

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(channel_window),
            F.sum(weight).over(channel_window),
        )

    variance = weighted_mean(midpoint * midpoint) - weighted_mean(midpoint) ** 2
    slope = F.when(
        variance > 1e-6,
        (
            weighted_mean(midpoint * level)
            - weighted_mean(midpoint) * weighted_mean(level)
        )
        / variance,
    )
    trend = weighted_mean(level) + slope.otherwise(0.0) * (
        day_offset - weighted_mean(midpoint)
    )
    return (
        date_spine_df.withColumn("ratio", seasonal_ratio)
        .withColumn(
            "factor",
            F.coalesce(F.median("ratio").over(window_by("weekday")), F.lit(1.0)),
        )
        .withColumn(
            "level",
            F.median(F.try_divide(training_count, "factor")).over(channel_week_window),
        )
        .withColumn("middle", F.avg(day_offset).over(channel_week_window))
        .withColumn("forecast", F.greatest(trend * F.col("factor"), F.lit(0.0)))
        .filter(day_offset >= 0)
        .select(
            "channel_group", "session_date", session_count.alias("actual"), "forecast"
        )
    )
