"""Profiles of the raw events for detecting broken or late deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webmart.functions.clock import utc_date
from webmart.functions.money import is_purchase
from webmart.operators.rows import filter_not_null
from webmart.schema import FILE_COLUMNS, VISITOR_ID


def date_profile(raw: DataFrame) -> DataFrame:
    """Return the ``row_count``, distinct ``visitors`` and ``last_timestamp`` for each date."""
    return raw.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(VISITOR_ID).alias("visitors"),
        F.max("event_timestamp").alias("last_timestamp"),
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Return null, empty, distinct and top-value counts and the max length per column and date."""
    value, row_count = F.col("value"), F.col("count")
    return (
        raw.select("event_date", *(F.col(name).cast("string") for name in FILE_COLUMNS))
        .unpivot("event_date", list(FILE_COLUMNS), "column_name", "value")
        .groupBy("event_date", "column_name", "value")
        .count()
        .groupBy("event_date", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("nulls"),
            F.sum(F.when(value == "", row_count).otherwise(0)).alias("empties"),
            F.count(value).alias("distinct_values"),
            F.max(F.when(value.isNotNull(), row_count).otherwise(0)).alias("top_count"),
            F.max(F.length(value)).cast("bigint").alias("max_length"),
        )
    )


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Return each day's distribution of the lag in days from event time to partition date."""
    occurred_date = utc_date(F.col("event_timestamp"))
    date_window = Window.partitionBy("occurred_date")
    return (
        filter_not_null(raw, "event_timestamp")
        .groupBy(
            occurred_date.alias("occurred_date"),
            F.datediff("event_date", occurred_date).alias("lag_days"),
        )
        .agg(F.count("*").alias("events"), F.count_if(is_purchase()).alias("purchases"))
        .withColumn(
            "complete_share",
            F.sum("events").over(date_window.orderBy("lag_days"))
            / F.sum("events").over(date_window),
        )
    )
