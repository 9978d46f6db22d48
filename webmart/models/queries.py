"""Build the models from a data directory's raw events, writing tables to a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.models import (
    events,
    identities,
    pages,
    params,
    sessions,
    traffic,
    visitors,
)
from webmart.models.staging import read_staged, read_staged_for_revenue
from webmart.runtime import run_concurrently, materialize
from webmart.schema import SESSION_ID_COLUMNS, TRAFFIC_SOURCE_COLUMNS, VISITOR_ID
from webmart.sources import tables
from webmart.sources.inputs import raw_events
from webmart.sources.warehouse import Table, Warehouse


def _write_temp_table(table: Table, rows: DataFrame) -> DataFrame:
    return Warehouse.temporary(rows.sparkSession).replace(table, rows)


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cleaned events as the temp view ``stg_events`` and return them."""
    staged_df = read_staged(spark, data_dir)
    staged_df.createOrReplaceTempView("stg_events")
    return staged_df


def fct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the event fact table."""
    return _write_temp_table(
        tables.FCT_EVENTS, events.fct_events(read_staged(spark, data_dir))
    )


def fct_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the flattened payloads, with one typed row per leaf."""
    fact_df = params.fct_event_params(raw_events(spark, data_dir))
    return _write_temp_table(tables.FCT_EVENT_PARAMS, fact_df).drop(VISITOR_ID)


def fct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the session fact table."""
    return _write_temp_table(
        tables.FCT_SESSIONS, sessions.fct_sessions(read_staged(spark, data_dir))
    )


def dim_traffic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the traffic-source dimension."""
    dim_df = traffic.dim_traffic_source(read_staged(spark, data_dir))
    return _write_temp_table(tables.DIM_TRAFFIC_SOURCE, dim_df)


def sessions_with_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a wide table of sessions with their channel, device and country, for analysts."""
    staged_df = read_staged_for_revenue(spark, data_dir)
    # Materialize so the size is known: broadcasting a small dimension avoids reshuffling sessions.
    dim_df = materialize(traffic.dim_traffic_source(staged_df))
    return traffic.sessions_with_channel(
        sessions.sessions_with_device(staged_df), dim_df
    ).select(
        *SESSION_ID_COLUMNS,
        "session_date",
        *TRAFFIC_SOURCE_COLUMNS,
        "channel_group",
        "device_category",
        "country",
        "is_engaged",
        "purchases",
        "revenue",
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated events, quarantining those without an event key."""
    fact_df = events.fct_events(read_staged(spark, data_dir))
    warehouse = Warehouse.temporary(spark)
    deduped_df, _ = run_concurrently(
        spark,
        [
            lambda: warehouse.replace(
                tables.FCT_UNIQUE_EVENTS, events.dedupe_events(fact_df)
            ),
            lambda: warehouse.replace(
                tables.UNKEYED_EVENTS, fact_df.filter(~events.has_event_key())
            ),
        ],
    )
    return deduped_df


def dim_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the visitor dimension."""
    fact_df = sessions.fct_sessions(read_staged_for_revenue(spark, data_dir))
    return _write_temp_table(tables.DIM_VISITOR, visitors.dim_visitor(fact_df))


def dim_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the page dimension."""
    return _write_temp_table(
        tables.DIM_PAGE, pages.dim_page(read_staged(spark, data_dir))
    )


def visitor_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each visitor's device and country."""
    return visitors.visitor_attribute_history(raw_events(spark, data_dir))


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events into visits that end after more than 30 minutes of inactivity."""
    return visitors.sessionize_by_gap(raw_events(spark, data_dir))


def stitch_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each visitor id to a person."""
    return identities.stitch_identities(raw_events(spark, data_dir))


def sample_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events for 10% of visitors and return event and session counts per visitor."""
    sample_df = _write_temp_table(
        tables.SAMPLED_EVENTS, visitors.sample_visitors(raw_events(spark, data_dir))
    )
    return sample_df.groupBy(VISITOR_ID).agg(
        F.count("*").alias("events"),
        F.count_distinct("ga_session_id").alias("sessions"),
    )
