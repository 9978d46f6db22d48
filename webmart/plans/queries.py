"""Run the load and build jobs on a data directory's input tables in a temporary warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.functions.clock import HOUR, period_number
from webmart.functions.money import purchase_revenue
from webmart.models.events import fct_events
from webmart.models.staging import read_staged, stg_events
from webmart.plans import (
    build,
    compaction,
    daily,
    erasure,
    feeds,
    loading,
    refresh,
    schedule,
    session_merge,
    staleness,
    upserts,
)
from webmart.runtime import (
    run_concurrently,
    collect_bounded,
    create_literal_df,
    materialize,
)
from webmart.sources import csv_files, tracker
from webmart.sources.deliveries import Deliveries, LoadRun, get_run_dates
from webmart.sources.inputs import raw_events, read_input
from webmart.sources.landing import LandingArea
from webmart.sources.partitions import rebalance
from webmart.sources.tables import CHECK_RESULTS, FCT_EVENTS, RAW_EVENTS
from webmart.sources.warehouse import Warehouse


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(RAW_EVENTS, raw_events(spark, data_dir))
    return warehouse


def _create_warehouse_with_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_warehouse_with_history(spark, data_dir)
    build.build_marts(warehouse.read(RAW_EVENTS), warehouse)
    return warehouse


def _land_runs(deliveries: Deliveries, runs: list[LoadRun]) -> LandingArea:
    landing = LandingArea.temporary(deliveries.rows.sparkSession)
    landing.land_dates(deliveries.events(runs), get_run_dates(runs))
    return landing


def _backfill(warehouse: Warehouse, data_dir: str) -> list[date]:
    """Land and load the latest delivery for each delivered date, and return those dates."""
    deliveries = Deliveries.read(warehouse.spark, data_dir)
    days = get_run_dates(deliveries.in_force)
    loading.backfill_dates(days, _land_runs(deliveries, deliveries.in_force), warehouse)
    return days


def _run_latest_day(
    deliveries: Deliveries, warehouse: Warehouse
) -> daily.DailyRunResult:
    """Run the daily job for the latest delivered date, or just build the marts if there is none."""
    if not deliveries.in_force:
        build.build_marts(warehouse.read(RAW_EVENTS), warehouse)
        results_df = warehouse.read(CHECK_RESULTS)
        comparison_df = daily.compare_check_results(results_df, results_df)
        return daily.DailyRunResult(daily.read_channel_report(warehouse), comparison_df)
    latest_run = max(deliveries.in_force, key=lambda run: run.run_date)
    landing = LandingArea.temporary(warehouse.spark)
    return daily.run_day(
        deliveries.events_of(latest_run), latest_run.run_date, landing, warehouse
    )


def run_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for the latest delivered date and return the channel report."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    return _run_latest_day(Deliveries.read(spark, data_dir), warehouse).report


def run_day_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from historical events, run the latest delivered date and compare the check results."""
    warehouse = _create_warehouse_with_marts(spark, data_dir)
    return _run_latest_day(Deliveries.read(spark, data_dir), warehouse).checks


def load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest delivery, retry the load and compare row counts per date before and after."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    deliveries = Deliveries.read(spark, data_dir)
    latest_runs = deliveries.landed[-1:]
    landing = _land_runs(deliveries, latest_runs)
    days = get_run_dates(latest_runs)
    for day in days:
        loading.load_date(day, landing, warehouse)
        loading.load_date(day, landing, warehouse)
    return loading.load_report(
        raw_events(spark, data_dir), warehouse.read(RAW_EVENTS), days
    )


def backfill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every delivered date from its latest delivery and return the raw table."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    _backfill(warehouse, data_dir)
    return warehouse.read(RAW_EVENTS)


def resume_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply half of the load schedule, resume from the stored files alone and return the log."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    deliveries = Deliveries.read(spark, data_dir)
    schedule.apply_load_runs(deliveries, warehouse, max_runs=len(deliveries.runs) // 2)
    # Simulate a restart: under a new warehouse name, the tables have no catalog entries.
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.name}_resumed")
    return schedule.apply_load_runs(deliveries, reopened)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the star schema, quarantining invalid events, and summarize each table."""
    return build.build_marts(raw_events(spark, data_dir), Warehouse.temporary(spark))


def build_marts_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gated build and return the status of every model and check."""
    return build.build_marts_gated(
        raw_events(spark, data_dir), Warehouse.temporary(spark)
    ).nodes


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, backfill deliveries, refresh incrementally and return the channel report."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    refresh.refresh_marts(warehouse)
    _backfill(warehouse, data_dir)
    refresh.refresh_marts(warehouse)
    return daily.read_channel_report(warehouse)


def merge_session_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store historical sessions, backfill the deliveries and return the merged changes."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    _, days = run_concurrently(
        spark,
        [
            lambda: session_merge.store_sessions(
                read_staged(spark, data_dir), warehouse
            ),
            lambda: _backfill(warehouse, data_dir),
        ],
    )
    staged_df = stg_events(warehouse.read(RAW_EVENTS))
    return session_merge.merge_session_changes(staged_df, days, warehouse)


def upsert_event_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deduplicated historical events, upsert all deliveries and return the fact table."""
    warehouse = Warehouse.temporary(spark)
    upserts.start_event_fact(read_staged(spark, data_dir), warehouse)
    return upserts.upsert_event_fact(Deliveries.read(spark, data_dir), warehouse)


def upsert_traffic_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store historical traffic sources, upsert all deliveries and return the dimension table."""
    warehouse = Warehouse.temporary(spark)
    upserts.start_traffic_dimension(read_staged(spark, data_dir), warehouse)
    return upserts.upsert_traffic_dimension(Deliveries.read(spark, data_dir), warehouse)


def reopen_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, backfill without rebuilding, and check for stale dates in a new session."""
    warehouse = _create_warehouse_with_marts(spark, data_dir)
    _backfill(warehouse, data_dir)
    # A new session has no views, and under a new warehouse name the tables have no catalog entries.
    reopened = build.open_warehouse(
        spark.newSession(), warehouse.root, f"{warehouse.name}_later"
    )
    staleness_df = staleness.check_staleness(reopened)
    return create_literal_df(
        spark, collect_bounded(staleness_df), dict(staleness_df.dtypes)
    )


def consolidate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one star schema from the main feed, the archived dumps and the second tracker."""
    warehouse = Warehouse.temporary(spark)
    landing_areas = {
        feed: LandingArea.temporary(spark) for feed in ("main", "archive", "tracker")
    }
    lines_df, hits_df = (
        read_input(spark, data_dir, name) for name in ("dump_lines", "tracker_hits")
    )
    run_concurrently(
        spark,
        [
            lambda: landing_areas["main"].land(raw_events(spark, data_dir)),
            lambda: csv_files.restore_csv_dump(
                lines_df, landing_areas["archive"], warehouse
            ),
            lambda: landing_areas["tracker"].land(
                rebalance(tracker.hits_to_raw_events(hits_df), "event_date")
            ),
        ],
    )
    build.build_marts(feeds.load_feeds(landing_areas, warehouse), warehouse)
    return feeds.feed_report(warehouse, list(landing_areas))


def erase_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events and build the marts, erase opted-out visitors and compare counts before and after."""
    raw_df = raw_events(spark, data_dir)
    landing = LandingArea.temporary(spark)
    warehouse, _ = run_concurrently(
        spark,
        [
            lambda: _create_warehouse_with_marts(spark, data_dir),
            lambda: landing.land(raw_df),
        ],
    )
    before_df = materialize(erasure.count_rows_and_visitors(landing, warehouse))
    erasure.erase_visitors(erasure.get_opted_out_visitors(raw_df), landing, warehouse)
    after_df = erasure.count_rows_and_visitors(landing, warehouse)
    return before_df.join(after_df, "table_name").select(
        "table_name",
        before_df["rows"].alias("rows_before"),
        after_df["rows"].alias("rows_after"),
        before_df["visitors"].alias("visitors_before"),
        after_df["visitors"].alias("visitors_after"),
    )


def compact_event_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the event fact table in six-hour batches, compact it and report stats per date."""
    warehouse = Warehouse.temporary(spark)
    fact_df = fct_events(read_staged(spark, data_dir))
    quarter_of_day = F.pmod(
        period_number(F.unix_micros("event_at"), 6 * HOUR), F.lit(4)
    )
    for batch in range(4):
        warehouse.append(
            FCT_EVENTS, fact_df.filter(F.coalesce(quarter_of_day, F.lit(0)) == batch)
        )
    stats_before = compaction.get_partition_file_stats(warehouse, FCT_EVENTS)
    compaction.compact(warehouse, FCT_EVENTS)
    stats_after = compaction.get_partition_file_stats(warehouse, FCT_EVENTS)

    stats_schema = dict.fromkeys(
        ("files_before", "files_after", "bytes_after"), "bigint"
    )
    stats_rows = [(day, stats_before[day][0], *stats_after[day]) for day in stats_after]
    return (
        warehouse.read(FCT_EVENTS)
        .groupBy("event_date")
        .agg(
            (F.col("event_date") < F.lit(max(stats_after, default=None))).alias(
                "closed"
            ),
            F.count("*").alias("row_count"),
            F.count_distinct("event_key").alias("event_keys"),
            F.sum(purchase_revenue()).alias("revenue"),
        )
        .join(
            create_literal_df(
                spark, stats_rows, {"event_date": "date", **stats_schema}
            ),
            "event_date",
        )
    )
