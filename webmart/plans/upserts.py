"""Upserts of deliveries into stored tables, for feeds that insert and update but never delete.

All runs are merged in one pass. Conflicts are resolved by run order, so the result is the same as
merging the runs sequentially.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.models.events import dedupe_events, fct_events
from webmart.models.staging import stg_events
from webmart.models.traffic import with_traffic_key_and_channel
from webmart.schema import TRAFFIC_SOURCE_COLUMNS
from webmart.sources.deliveries import Deliveries
from webmart.sources.tables import DIM_TRAFFIC_HISTORY, FCT_MERGED_EVENTS
from webmart.sources.warehouse import Warehouse


def _stage_deliveries(deliveries: Deliveries) -> DataFrame:
    return stg_events(deliveries.events(deliveries.landed), "run_id", "run_order")


def _key_time_bucket() -> Column:
    """Return the leading digits of the event key's timestamp, a bucket of roughly 15 minutes.

    The timestamp is located from the end of the key's hash input, so equal keys share a bucket
    even if event names contain dashes.
    """
    key_suffix = F.concat_ws("-", F.unix_micros("event_at"), "event_name")
    return F.substring(F.substring_index(key_suffix, "-", -2), 1, 7)


def start_event_fact(staged: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the fact table that deliveries are upserted into, with one row per event key."""
    events = dedupe_events(fct_events(staged)).withColumn(
        "last_run_id", F.lit(None).cast("bigint")
    )
    # Unlike merge output, these rows are still clustered by date.
    warehouse.replace(replace(FCT_MERGED_EVENTS, from_scan=True), events)


def upsert_event_fact(deliveries: Deliveries, warehouse: Warehouse) -> DataFrame:
    """Upsert events by key, matching across date partitions, and return the updated fact."""
    delivered = fct_events(_stage_deliveries(deliveries), "run_id", "run_order")
    latest_run_first = -F.col("run_order")
    latest = dedupe_events(delivered, latest_run_first).withColumnRenamed(
        "run_id", "last_run_id"
    )
    warehouse.upsert(
        FCT_MERGED_EVENTS, ["event_key"], latest, locality=_key_time_bucket()
    )
    return warehouse.read(FCT_MERGED_EVENTS)


def _aggregate_traffic_history(staged: DataFrame, added_by_run: Column) -> DataFrame:
    return staged.groupBy(*TRAFFIC_SOURCE_COLUMNS).agg(
        F.min("event_date").alias("first_seen"),
        F.max("event_date").alias("last_seen"),
        added_by_run.alias("added_by_run"),
    )


def start_traffic_dimension(staged: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the traffic dimension with each source's first and last seen dates."""
    history = _aggregate_traffic_history(
        staged, added_by_run=F.lit(None).cast("bigint")
    )
    warehouse.replace(DIM_TRAFFIC_HISTORY, with_traffic_key_and_channel(history))


def upsert_traffic_dimension(deliveries: Deliveries, warehouse: Warehouse) -> DataFrame:
    """Insert new traffic sources, extend existing date ranges and return the dimension."""
    history_columns = ("first_seen", "last_seen", "added_by_run")
    stored = warehouse.read(DIM_TRAFFIC_HISTORY).select(
        *TRAFFIC_SOURCE_COLUMNS, F.struct(*history_columns).alias("known")
    )
    existing = F.col("known")
    changed = (
        _aggregate_traffic_history(
            _stage_deliveries(deliveries), added_by_run=F.min_by("run_id", "run_order")
        )
        .join(stored, list(TRAFFIC_SOURCE_COLUMNS), "left")
        .withColumns(
            {
                "first_seen": F.least("first_seen", existing["first_seen"]),
                "last_seen": F.greatest("last_seen", existing["last_seen"]),
                "added_by_run": F.nvl2(
                    existing, existing["added_by_run"], "added_by_run"
                ),
            }
        )
        .filter(~existing.eqNullSafe(F.struct(*history_columns)))
        .drop("known")
    )
    warehouse.upsert(
        DIM_TRAFFIC_HISTORY,
        TRAFFIC_SOURCE_COLUMNS,
        with_traffic_key_and_channel(changed),
    )
    return warehouse.read(DIM_TRAFFIC_HISTORY)
