"""The session fact table.

A session is built from *partial sessions*: partial aggregates that can be merged in any order and
grouping. A partial session can cover one event, one day of a session or everything a stream has
seen so far. Full builds, incremental merges and streams therefore share one definition, and even
an unbounded session is reduced to one row per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.functions.keys import session_key, traffic_source_key
from webmart.functions.money import is_purchase, purchase_revenue
from webmart.functions.traffic import channel_group
from webmart.operators.rows import filter_not_null
from webmart.schema import SESSION_ID_COLUMNS, TRAFFIC_SOURCE_COLUMNS

# The aggregate that merges each column of partial sessions. Unlisted columns default to min.
_SESSION_AGGREGATES = {
    "event_date": F.min,
    "session_start_at": F.min,
    "session_end_at": F.max,
    "event_count": F.sum,
    "is_engaged": F.max,
    "first_page": F.min,
    "first_touch": F.min,
    "purchases": F.sum,
    "revenue": F.sum,
}


def timestamped_struct(*columns: str) -> Column:
    """Return a struct of ``event_at`` and ``columns``, or null if ``event_at`` is null.

    The timestamp comes first, so taking the minimum selects the earliest event.
    """
    return F.when(F.col("event_at").isNotNull(), F.struct("event_at", *columns))


def timestamped_value(column: str) -> Column:
    """Like ``timestamped_struct``, but also null when ``column`` is null."""
    return F.when(F.col(column).isNotNull(), timestamped_struct(column))


def to_partial_sessions(staged_df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Convert each staged event to a partial session, adding ``extra_cols``."""
    return staged_df.select(
        *SESSION_ID_COLUMNS,
        "event_date",
        F.col("event_at").alias("session_start_at"),
        F.col("event_at").alias("session_end_at"),
        F.lit(1).alias("event_count"),
        F.col("session_engaged").alias("is_engaged"),
        timestamped_value("page_location").alias("first_page"),
        timestamped_struct(*TRAFFIC_SOURCE_COLUMNS).alias("first_touch"),
        is_purchase().cast("int").alias("purchases"),
        purchase_revenue().alias("revenue"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def merge_partial_sessions(partial_df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge to one partial session per session and ``group_cols``. Null ids group like any value."""
    # The aggregate is sort-based, and a leading numeric key sorts faster than ids sharing a prefix.
    keys = (*reversed(SESSION_ID_COLUMNS), *group_cols)
    return partial_df.groupBy(*keys).agg(
        *(
            _SESSION_AGGREGATES.get(name, F.min)(name).alias(name)
            for name in partial_df.columns
            if name not in keys
        )
    )


def finalize_sessions(merged_df: DataFrame) -> DataFrame:
    """Project merged sessions to the fact schema and add its keys. Extra columns pass through."""
    extra_cols = [
        name
        for name in merged_df.columns
        if name not in (*SESSION_ID_COLUMNS, *_SESSION_AGGREGATES)
    ]
    return merged_df.select(
        session_key().alias("session_key"),
        *SESSION_ID_COLUMNS,
        F.col("event_date").alias("session_date"),
        "session_start_at",
        "session_end_at",
        "event_count",
        "is_engaged",
        F.col("first_page.page_location").alias("landing_page"),
        *(f"first_touch.{field}" for field in TRAFFIC_SOURCE_COLUMNS),
        "purchases",
        "revenue",
        *extra_cols,
    ).withColumn("traffic_source_key", traffic_source_key())


def fct_sessions(staged_df: DataFrame, **least: Column) -> DataFrame:
    """Return one row per session, across dates, attributed to its first-touch traffic source.

    Each keyword argument adds a column with the expression's minimum value in the session.
    """
    return finalize_sessions(
        merge_partial_sessions(to_partial_sessions(staged_df, **least))
    )


def sessions_with_device(staged_df: DataFrame) -> DataFrame:
    """Build the session fact with each session's first non-null device category and country."""
    attribute_cols = ("device_category", "country")
    sessions = fct_sessions(
        staged_df, **{name: timestamped_value(name) for name in attribute_cols}
    )
    return sessions.withColumns({name: F.col(name)[name] for name in attribute_cols})


def get_reportable_sessions(sessions: DataFrame) -> DataFrame:
    """Keep sessions that have both ids and a start time, and add ``channel_group``."""
    valid_df = filter_not_null(sessions, *SESSION_ID_COLUMNS, "session_start_at")
    return valid_df.withColumn("channel_group", channel_group())


def session_metrics() -> list[Column]:
    """Return the aggregates used by most reports: ``sessions``, ``engaged`` and ``revenue``."""
    return [
        F.count("*").alias("sessions"),
        F.count_if(F.col("is_engaged") == 1).alias("engaged"),
        F.sum("revenue").alias("revenue"),
    ]
