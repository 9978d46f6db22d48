"""Incremental updates of the stored session fact without rescanning the raw history.

Sessions span dates, so a reloaded date cannot be rebuilt in isolation. Daily aggregates of each
session are stored alongside the fact. A reload overwrites the aggregates for its dates, and the
affected sessions are recomputed from the daily aggregates.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.functions.clock import DAY, SECOND, period_number
from webmart.models.sessions import (
    merge_partial_sessions,
    to_partial_sessions,
    finalize_sessions,
)
from webmart.operators.dates import filter_dates
from webmart.operators.rows import (
    get_covering_ranges,
    filter_not_null,
    in_ranges,
    null_safe_filter_join,
    prefilter_by_locality,
)
from webmart.runtime import materialize, release
from webmart.schema import SESSION_ID_COLUMNS
from webmart.sources.tables import FCT_SESSIONS, PENDING_SESSIONS, SESSION_DAYS
from webmart.sources.warehouse import Warehouse

# Smaller revenue differences are stored but not reported as changes.
REVENUE_TOLERANCE = 0.005


def _build_daily_sessions(staged: DataFrame) -> DataFrame:
    return merge_partial_sessions(to_partial_sessions(staged), "event_date")


def store_sessions(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fully rebuild the session fact and the daily aggregates used by incremental merges."""
    daily_sessions = warehouse.replace(SESSION_DAYS, _build_daily_sessions(staged))
    return warehouse.replace(
        FCT_SESSIONS, finalize_sessions(merge_partial_sessions(daily_sessions))
    )


def _make_session_filter(sessions: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the session IDs in ``sessions``.

    Trackers use the start time in seconds as the session ID, so range filters skip most of the
    history and little data is shuffled. Other ID schemes are slower but still correct.
    """
    session_id = F.col("ga_session_id")
    in_id_ranges = in_ranges(
        session_id, get_covering_ranges(sessions, session_id, DAY // SECOND)
    )

    def filter_sessions(df: DataFrame) -> DataFrame:
        candidates = prefilter_by_locality(
            df.filter(in_id_ranges), sessions, period_number(session_id, 600)
        )
        return null_safe_filter_join(candidates, sessions, SESSION_ID_COLUMNS, "semi")

    return filter_sessions


def _diff_sessions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return changed sessions as ``old`` and ``new`` structs, with null for a missing side."""

    def to_structs(sessions: DataFrame, side: str) -> DataFrame:
        return sessions.select(
            F.struct(*SESSION_ID_COLUMNS).alias("session"),
            F.struct(*FCT_SESSIONS.columns).alias(side),
        )

    joined = to_structs(old, "old").join(to_structs(new, "new"), "session", "full")
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).drop("session")


def _classify_changes(differences: DataFrame) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old.dropFields("revenue") != new.dropFields("revenue"), "update")
        .when(F.abs(new["revenue"] - old["revenue"]) >= REVENUE_TOLERANCE, "update")
    )
    changes = differences.withColumns(
        {"change_type": change_type, "row": F.coalesce(new, old)}
    )
    return filter_not_null(changes, "change_type").select("change_type", "row.*")


def merge_session_changes(
    staged: DataFrame, dates: Collection[date], warehouse: Warehouse
) -> DataFrame:
    """Merge the reloaded ``dates`` of ``staged`` into the stored fact and return the changes.

    The fact must have been built by ``store_sessions``. Each returned row is an ``insert`` or
    ``update`` with the new values, or a ``delete`` with the old ones.
    """
    daily_sessions = warehouse.read(SESSION_DAYS)
    is_reloaded = F.col("event_date").isin(list(dates))
    new_daily_sessions = materialize(_build_daily_sessions(filter_dates(staged, dates)))
    # Record the affected sessions first, so a retry repairs them even if their dates changed again.
    warehouse.append(
        PENDING_SESSIONS,
        daily_sessions.filter(is_reloaded).unionByName(new_daily_sessions),
    )
    filter_affected = _make_session_filter(warehouse.read(PENDING_SESSIONS))

    retained_daily_sessions = filter_affected(daily_sessions.filter(~is_reloaded))
    differences = materialize(
        _diff_sessions(
            old=filter_affected(warehouse.read(FCT_SESSIONS)),
            new=finalize_sessions(
                merge_partial_sessions(
                    retained_daily_sessions.unionByName(new_daily_sessions)
                )
            ),
        )
    )
    warehouse.merge(
        FCT_SESSIONS,
        SESSION_ID_COLUMNS,
        outgoing=filter_not_null(differences, "old").select("old.*"),
        incoming=filter_not_null(differences, "new").select("new.*"),
    )
    warehouse.replace_partitions(SESSION_DAYS, new_daily_sessions, dates)
    warehouse.clear(PENDING_SESSIONS)
    release(new_daily_sessions)
    return _classify_changes(differences)
