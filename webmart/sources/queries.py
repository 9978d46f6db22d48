"""Landing, export and import jobs for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from webmart.models.staging import stg_events
from webmart.runtime import materialize, create_scratch_dir
from webmart.schema import SESSION_ID_COLUMNS
from webmart.sources import csv_files, tracker
from webmart.sources.deliveries import Deliveries, get_run_dates
from webmart.sources.inputs import raw_events, read_input
from webmart.sources.landing import LandingArea
from webmart.sources.partitions import rebalance
from webmart.sources.warehouse import Warehouse


def land_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the event history, overwrite the latest delivery's partition and return all events."""
    landing = LandingArea.temporary(spark)
    landing.land(raw_events(spark, data_dir))
    deliveries = Deliveries.read(spark, data_dir)
    latest_runs = deliveries.landed[-1:]
    landing.land_dates(deliveries.events(latest_runs), get_run_dates(latest_runs))
    return landing.scan()


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event history as CSV for external tools and read the export back."""
    export_dir = create_scratch_dir(spark, "export")
    csv_files.export_csv(raw_events(spark, data_dir), export_dir)
    return csv_files.read_csv_export(spark, export_dir)


def restore_csv_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived CSV dumps to a landing area and return each parsed line with its status."""
    lines_df = read_input(spark, data_dir, "dump_lines")
    return csv_files.restore_csv_dump(
        lines_df, LandingArea.temporary(spark), Warehouse.temporary(spark)
    )


def flag_engaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each tracker hit with whether its session was engaged."""
    flagged_df = tracker.flag_engaged(read_input(spark, data_dir, "tracker_hits"))
    return flagged_df.select(
        "hit_id", *SESSION_ID_COLUMNS, "event_name", "session_engaged"
    )


def pack_tracker_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the tracker feed as raw events and return the payload fields parsed by staging."""
    hits_df = read_input(spark, data_dir, "tracker_hits")
    events_df = materialize(
        rebalance(tracker.hits_to_raw_events(hits_df), "event_date")
    )
    LandingArea.temporary(spark).land(events_df)
    return stg_events(events_df, "hit_id", "event_params").select(
        "hit_id",
        "event_date",
        "event_timestamp",
        "event_params",
        "page_location",
        "page_title",
        "event_value",
        "currency",
    )
