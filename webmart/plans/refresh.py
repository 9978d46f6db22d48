"""Incrementally refresh the marts, processing only reloaded dates instead of the full history."""

from datetime import date
from functools import partial

from webmart.models.events import fct_events
from webmart.models.traffic import dim_traffic_source
from webmart.operators.dates import filter_dates
from webmart.plans.build import stage_valid_events
from webmart.plans.rechecking import get_partition_versions, recheck
from webmart.plans.session_merge import merge_session_changes, store_sessions
from webmart.quality.rules import fails_staging
from webmart.runtime import run_concurrently, transient_steps
from webmart.schema import TRAFFIC_SOURCE_COLUMNS
from webmart.sources import tables
from webmart.sources.warehouse import Warehouse


def _refresh_dates(days: list[date], warehouse: Warehouse, from_scratch: bool) -> None:
    raw_df = filter_dates(warehouse.read(tables.RAW_EVENTS), days)
    staged_df = stage_valid_events(raw_df)
    replace_partitions = partial(warehouse.replace_partitions, values=days)
    write_table = warehouse.replace if from_scratch else replace_partitions

    def refresh_sessions() -> None:
        if from_scratch:
            store_sessions(staged_df, warehouse)
        else:
            merge_session_changes(staged_df, days, warehouse)

    def refresh_dimension() -> None:
        # Track sources per date so that any with no remaining events are dropped from the dimension.
        write_table(
            tables.TRAFFIC_DAYS,
            staged_df.select("event_date", *TRAFFIC_SOURCE_COLUMNS).distinct(),
        )
        dimension_df = dim_traffic_source(warehouse.read(tables.TRAFFIC_DAYS))
        warehouse.replace(tables.DIM_TRAFFIC_SOURCE, dimension_df)

    run_concurrently(
        warehouse.spark,
        [
            refresh_sessions,
            refresh_dimension,
            lambda: write_table(tables.FCT_EVENTS, fct_events(staged_df)),
            lambda: write_table(tables.REJECTED_EVENTS, raw_df.filter(fails_staging())),
        ],
    )


def refresh_marts(warehouse: Warehouse) -> list[date]:
    """Update the marts and check results to match a full build, and return the processed dates.

    A file listing identifies the raw partitions changed since the last refresh. They stay pending
    until the refresh completes, so a retry after a failure reprocesses only those dates. All dates
    are processed on the first refresh and on the one following a full build.
    """
    current_versions = get_partition_versions(warehouse, tables.RAW_EVENTS)
    refreshed_versions = dict(warehouse.fetch(tables.REFRESHED_DATES))
    changed_days = sorted(
        {day for day, _ in current_versions.items() ^ refreshed_versions.items()}
    )
    if refreshed_versions:
        if not changed_days:
            return changed_days
        warehouse.record(
            tables.REFRESHED_DATES,
            (refreshed_versions | dict.fromkeys(changed_days)).items(),
        )
    with transient_steps(warehouse.spark):
        _refresh_dates(changed_days, warehouse, from_scratch=not refreshed_versions)
    recheck(warehouse)
    warehouse.record(tables.REFRESHED_DATES, current_versions.items())
    return changed_days
