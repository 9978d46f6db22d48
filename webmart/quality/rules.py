"""The data quality checks that run on every build."""

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.quality.checks import (
    AcceptedValues,
    Check,
    Models,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from webmart.runtime import collect_bounded
from webmart.schema import EVENT_NAMES

EVENT_NAME_CHECK = AcceptedValues("stg_events", "event_name", EVENT_NAMES)
EVENT_SOURCE_CHECK = Relationship(
    "fct_events", "traffic_source_key", "dim_traffic_source", "traffic_source_key"
)
SESSION_SOURCE_CHECK = Relationship(
    "fct_sessions", "traffic_source_key", "dim_traffic_source", "traffic_source_key"
)

# Row-level checks on columns that staging passes through unchanged.
STAGING_CHECKS = (
    NotNull("stg_events", "user_pseudo_id"),
    NotNull("stg_events", "ga_session_id"),
    NotNull("stg_events", "event_name"),
    EVENT_NAME_CHECK,
)
MART_CHECKS = (
    Unique("fct_events", "event_key"),
    NotNull("fct_events", "event_key"),
    NotNull("fct_events", "session_key"),
    EVENT_SOURCE_CHECK,
    Unique("fct_sessions", "session_key"),
    NotNull("fct_sessions", "session_key"),
    SESSION_SOURCE_CHECK,
    Unique("dim_traffic_source", "traffic_source_key"),
    NotNull("dim_traffic_source", "traffic_source_key"),
)
ALL_CHECKS = STAGING_CHECKS + MART_CHECKS
# Builds also check quarantined rows, so that quarantining does not hide failures.
BUILD_CHECKS = ALL_CHECKS + tuple(
    replace(check, model="quarantine") for check in STAGING_CHECKS
)


def build_results(models: Models, tallies: DataFrame | None = None) -> list[tuple]:
    """Return ``(model, column, name, failures, quarantine failures)`` for each check."""
    failures = {
        row[:3]: row[3]
        for row in collect_bounded(run_checks(models, BUILD_CHECKS, tallies))
    }

    def get_result(check: Check) -> tuple:
        check_key = (check.column, check.name)
        quarantine_failures = (
            failures[("quarantine", *check_key)] if check in STAGING_CHECKS else 0
        )
        return (
            check.model,
            *check_key,
            failures[(check.model, *check_key)],
            quarantine_failures,
        )

    return [get_result(check) for check in ALL_CHECKS]


def fails_staging() -> Column:
    """Return whether a raw or staged event fails any staging check; never null."""
    return reduce(or_, (check.suspect() for check in STAGING_CHECKS))


def failed_staging_checks() -> Column:
    """Return an array of ``column:check`` labels for the staging checks an event fails."""
    labels = (F.when(check.suspect(), check.label) for check in STAGING_CHECKS)
    return F.array_compact(F.array(*labels))
