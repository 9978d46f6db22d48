"""The traffic-source dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.functions.keys import traffic_source_key
from webmart.functions.traffic import channel_group
from webmart.operators.joins import lookup_join
from webmart.schema import SESSION_ID_COLUMNS, TRAFFIC_SOURCE_COLUMNS


def with_traffic_key_and_channel(traffic_sources: DataFrame) -> DataFrame:
    """Add the surrogate key and channel to rows with a cleaned source, medium and campaign."""
    return traffic_sources.select(
        traffic_source_key().alias("traffic_source_key"),
        "*",
        channel_group().alias("channel_group"),
    )


def dim_traffic_source(staged_df: DataFrame) -> DataFrame:
    """Return one row per distinct source, medium and campaign in the staged events."""
    return with_traffic_key_and_channel(
        staged_df.select(*TRAFFIC_SOURCE_COLUMNS).distinct()
    )


def sessions_with_channel(sessions: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Inner join sessions to the dimension on ``traffic_source_key`` to add ``channel_group``.

    Referrer cardinality is unbounded, so the materialized ``dim_df`` is broadcast only if its
    measured size is small. Otherwise hot keys, such as direct traffic, are spread across tasks.
    """
    channels = dim_df.select("traffic_source_key", "channel_group")
    return lookup_join(
        sessions,
        channels,
        "traffic_source_key",
        "inner",
        spread_by=F.struct(*SESSION_ID_COLUMNS),
    )
