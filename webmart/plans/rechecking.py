"""Compute data quality results for the full marts incrementally, from the changed partitions.

Counts of candidate violations are stored per date. For unique keys, only duplicate values are
stored. A Bloom filter pass finds them among the changed partitions and the rows of other
partitions that could share a key with them.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmart.functions.clock import DAY, SECOND, event_time
from webmart.operators.rows import get_covering_ranges, in_ranges, union_by_name
from webmart.operators.sieves import build_duplicate_bloom_filter, split_by_bloom_filter
from webmart.plans.build import register_models
from webmart.quality.checks import Unique, count_candidate_values
from webmart.quality.rules import BUILD_CHECKS, build_results
from webmart.runtime import run_concurrently, materialize, transient_steps
from webmart.sources import tables
from webmart.sources.warehouse import Table, Warehouse

# Maps each date-partitioned model to the table that determines its partitions.
_DATE_PARTITIONED_TABLES = {
    "stg_events": tables.RAW_EVENTS,
    "quarantine": tables.REJECTED_EVENTS,
    "fct_events": tables.FCT_EVENTS,
    "fct_sessions": tables.FCT_SESSIONS,
}


def get_partition_versions(warehouse: Warehouse, table: Table) -> dict[date, int]:
    """Return the version of each date partition of ``table``, based on its listing."""
    return {
        date.fromisoformat(day): version
        for day, version in warehouse.partition_versions(table).items()
    }


def _merge_ranges(ranges: list[tuple], max_gap: int) -> list[tuple]:
    """Merge ranges at most ``max_gap`` apart, since a scan tests each row against every range."""
    merged = []
    for low, high in sorted(bounds for bounds in ranges if None not in bounds):
        if merged and low - merged[-1][1] <= max_gap:
            low, _ = merged.pop()
        merged.append((low, high))
    return merged + [bounds for bounds in ranges if None in bounds]


def _event_time_filter(events: DataFrame) -> Column:
    """Build a time range filter for rows that could share an event key with ``events``.

    Rows with the same event key have the same timestamp.
    """
    ranges = _merge_ranges(
        get_covering_ranges(events, F.unix_micros("event_at"), DAY), DAY
    )
    timestamp_ranges = (
        [event_time(F.lit(bound)) for bound in bounds] for bounds in ranges
    )
    return in_ranges(F.col("event_at"), timestamp_ranges)


def _session_id_filter(sessions: DataFrame) -> Column:
    """Build a session ID filter for rows that could share a session key with ``sessions``.

    Rows with the same session key have the same ID up to sign, because a minus sign in the key
    could also be the last character of the visitor ID.
    """
    session_id = F.col("ga_session_id")
    ranges = _merge_ranges(
        get_covering_ranges(sessions, session_id, DAY // SECOND), DAY // SECOND
    )
    negated_ranges = [
        [min(-bound, 2**63 - 1) for bound in reversed(bounds)] for bounds in ranges
    ]
    return in_ranges(session_id, ranges + negated_ranges)


# Per uniqueness check, builds a filter keeping all stored rows that could duplicate the given rows.
_UNIQUE_CHECK_FILTERS: dict[Unique, Callable[[DataFrame], Column]] = {
    Unique("fct_events", "event_key"): _event_time_filter,
    Unique("fct_sessions", "session_key"): _session_id_filter,
}


def _update_check_counts(
    previous_counts: DataFrame,
    models: dict[str, DataFrame],
    changed_partitions: set[tuple[str, date]],
    incremental_models: set[str],
) -> DataFrame:
    def is_changed(model: str) -> Column:
        return F.col("day").isin(
            [day for name, day in changed_partitions if name == model]
        )

    tagged_dfs = {
        model: models[model].withColumns(
            {"model": F.lit(model), "day": F.col(table.partition_by)}
        )
        for model, table in _DATE_PARTITIONED_TABLES.items()
    }
    changed_dfs = {
        model: df.filter(is_changed(model)) for model, df in tagged_dfs.items()
    }
    for model in tagged_dfs:
        previous_counts = previous_counts.filter(
            (F.col("model") != model) | ~is_changed(model)
        )

    def count_duplicate_candidates(check: Unique) -> DataFrame:
        keyed_df = tagged_dfs[check.model].filter(check.suspect())
        scan_filter = is_changed(check.model)
        if check.model in incremental_models:
            scan_filter |= _UNIQUE_CHECK_FILTERS[check](keyed_df.filter(scan_filter))
        keyed_df = keyed_df.filter(scan_filter)
        candidates_df, _ = split_by_bloom_filter(
            keyed_df, check.column, build_duplicate_bloom_filter(keyed_df, check.column)
        )
        return count_candidate_values(
            {check.model: candidates_df}, [check], "model", "day"
        )

    other_checks = [
        check for check in BUILD_CHECKS if check not in _UNIQUE_CHECK_FILTERS
    ]
    count_dfs = [
        previous_counts,
        count_candidate_values(changed_dfs, other_checks, "model", "day"),
    ]
    count_dfs += run_concurrently(
        previous_counts.sparkSession,
        [partial(count_duplicate_candidates, check) for check in _UNIQUE_CHECK_FILTERS],
    )

    # A value has at most one row per date here.
    occurs_once = F.sum("rows").over(Window.partitionBy("check", "value")) == 1
    return (
        union_by_name(count_dfs)
        .repartition("check", "value")
        .distinct()
        .withColumn("harmless", F.col("check").endswith(Unique.name) & occurs_once)
        .filter(~F.col("harmless"))
    )


def recheck(warehouse: Warehouse) -> None:
    """Incrementally update the stored check results to match a full scan of the warehouse."""
    current_versions = {
        (model, day, version)
        for model, table in _DATE_PARTITIONED_TABLES.items()
        for day, version in get_partition_versions(warehouse, table).items()
    }
    counted_versions = set(map(tuple, warehouse.fetch(tables.COUNTED_DATES)))
    changed_partitions = {
        (model, day) for model, day, _ in current_versions ^ counted_versions
    }
    incremental_models = {model for model, _, _ in current_versions & counted_versions}
    models = register_models(warehouse)
    previous_counts = warehouse.read(tables.CHECK_COUNTS).filter(
        F.lit(bool(counted_versions))
    )
    with transient_steps(warehouse.spark):
        check_counts = materialize(
            _update_check_counts(
                previous_counts, models, changed_partitions, incremental_models
            )
        )
        # If the job stops while the counts are being replaced, the next run recounts all dates.
        warehouse.clear(tables.COUNTED_DATES)
        check_counts = warehouse.replace(tables.CHECK_COUNTS, check_counts)
    warehouse.record(tables.COUNTED_DATES, current_versions)
    dimension_models = {"dim_traffic_source": models["dim_traffic_source"]}
    warehouse.record(
        tables.CHECK_RESULTS, build_results(dimension_models, check_counts)
    )
