"""Run the daily pipeline, from landing one day's events to building the channel report."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.plans.build import build_marts
from webmart.plans.loading import load_date
from webmart.quality.rules import ALL_CHECKS
from webmart.reports.channels import channel_report
from webmart.runtime import run_concurrently
from webmart.sources import tables
from webmart.sources.landing import LandingArea
from webmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyRunResult:
    """A daily run's channel ``report`` and its ``checks`` compared with the previous build."""

    report: DataFrame
    checks: DataFrame

    @property
    def failed_checks(self) -> DataFrame:
        """The checks that have failures."""
        return self.checks.filter(F.col("status") != "pass")

    @property
    def failed(self) -> bool:
        """Whether any check failed. The marts and the report are fully built either way."""
        return not self.failed_checks.isEmpty()


def read_channel_report(warehouse: Warehouse) -> DataFrame:
    """Return the channel report for the most recently built marts."""
    return channel_report(
        *map(warehouse.read, (tables.FCT_SESSIONS, tables.DIM_TRAFFIC_SOURCE))
    )


def compare_check_results(previous_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Compare the stored check results of two builds, including failures in quarantined rows.

    The status is ``pass``, ``fail``, or ``worse`` than before. A missing previous result counts as 0.
    """
    join_keys = ["model", "column_name", "check_name"]
    failures = F.col("failures")
    total_failures = F.col("failures") + F.col("quarantined")
    status = (
        F.when(failures == 0, "pass")
        .when(failures > F.col("failures_before"), "worse")
        .otherwise("fail")
    )
    return (
        previous_df.select(*join_keys, total_failures.alias("failures_before"))
        .join(
            latest_df.select(*join_keys, total_failures.alias("failures")),
            join_keys,
            "right",
        )
        .fillna(0)
        .withColumn("status", status)
    )


def _snapshot_previous_results(day: date, warehouse: Warehouse) -> None:
    """Snapshot the last build's check results, unless an earlier attempt for ``day`` already did."""
    snapshot = warehouse.fetch(tables.CHECK_RESULTS_HISTORY)
    if not snapshot or snapshot[0].before_run != day:
        default_results = [
            (check.model, check.column, check.name, 0, 0) for check in ALL_CHECKS
        ]
        results = warehouse.fetch(tables.CHECK_RESULTS) or default_results
        warehouse.record(
            tables.CHECK_RESULTS_HISTORY, [(*result, day) for result in results]
        )


def run_day(
    events_df: DataFrame, day: date, landing: LandingArea, warehouse: Warehouse
) -> DailyRunResult:
    """Land and load ``events_df`` for ``day``, rebuild and validate the marts, and build the report.

    Every step overwrites its own output, so the job is safe to rerun after an interruption.
    """
    land_events = partial(landing.land_date, events_df, day)
    run_concurrently(
        warehouse.spark,
        [land_events, partial(_snapshot_previous_results, day, warehouse)],
    )
    load_date(day, landing, warehouse)
    build_marts(warehouse.read(tables.RAW_EVENTS), warehouse)
    result_dfs = map(
        warehouse.read, (tables.CHECK_RESULTS_HISTORY, tables.CHECK_RESULTS)
    )
    return DailyRunResult(
        read_channel_report(warehouse), compare_check_results(*result_dfs)
    )
