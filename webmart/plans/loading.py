"""Load landed data into the raw table. Date partitions are always overwritten, never appended to."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.operators.dates import filter_dates
from webmart.operators.rows import union_by_name
from webmart.quality.profiles import date_profile
from webmart.runtime import collect_bounded, create_literal_df
from webmart.sources.landing import Defect, LandingArea
from webmart.sources.tables import RAW_EVENTS
from webmart.sources.warehouse import Warehouse


class LoadRefused(Exception):
    """Raised when landing folders are missing or have the wrong schema. Nothing is loaded."""

    def __init__(self, issues: dict[date, Defect]):
        super().__init__(
            "; ".join(f"{day}: {issue}" for day, issue in sorted(issues.items()))
        )
        self.defects = issues


def count_rows_by_date(events_df: DataFrame) -> dict[date, int]:
    """Return the row count for each date present in ``events_df``."""
    return dict(collect_bounded(events_df.groupBy("event_date").count()))


def get_stored_row_counts(
    warehouse: Warehouse, days: Collection[date]
) -> dict[date, int]:
    """Return the raw table's row count for each of ``days``."""
    row_counts = count_rows_by_date(filter_dates(warehouse.read(RAW_EVENTS), days))
    return {day: row_counts.get(day, 0) for day in days}


def backfill_dates(
    days: Collection[date], landing: LandingArea, warehouse: Warehouse
) -> dict[date, int]:
    """Overwrite the raw partitions for ``days`` in a single write and return their row counts.

    All folders are validated first: a missing folder or schema drift raises ``LoadRefused``
    and leaves the table unchanged. An empty folder clears its partition.
    """
    if issues := landing.defects(days):
        raise LoadRefused(issues)
    warehouse.replace_partitions(RAW_EVENTS, landing.scan_dates(days), days)
    return get_stored_row_counts(warehouse, days)


def load_date(day: date, landing: LandingArea, warehouse: Warehouse) -> int:
    """Overwrite the raw partition for ``day`` and return its row count. Safe to retry."""
    return backfill_dates([day], landing, warehouse)[day]


def load_report(
    before_df: DataFrame, after_df: DataFrame, days: Collection[date]
) -> DataFrame:
    """Report each date's row counts before and after reloading ``days``, and its latest timestamp."""
    reloaded_dates_df = create_literal_df(
        after_df.sparkSession, zip(days), {"event_date": "date"}
    )
    snapshot_dfs = [
        before_df.select("event_date", F.lit(True).alias("before")),
        after_df.select("event_date", F.lit(True).alias("after"), "event_timestamp"),
    ]
    return (
        union_by_name([*snapshot_dfs, reloaded_dates_df])
        .groupBy("event_date")
        .agg(
            F.count("before").alias("rows_before"),
            F.count("after").alias("rows_after"),
            F.max("event_timestamp").alias("last_timestamp"),
            F.col("event_date").isin(list(days)).alias("reloaded"),
        )
    )


def load_valid_dates(
    days: Collection[date], landing: LandingArea, warehouse: Warehouse
) -> DataFrame:
    """Load the ``days`` whose folders pass validation, skip the rest and report each status."""
    issues = landing.defects(days)
    valid_days = [day for day in days if day not in issues]
    warehouse.replace_partitions(RAW_EVENTS, landing.scan_dates(valid_days), valid_days)

    status_df = create_literal_df(
        warehouse.spark,
        [(day, "loaded", None, None) for day in valid_days]
        + [
            (day, "rejected", issue.problem, issue.column_name)
            for day, issue in issues.items()
        ],
        {
            "event_date": "date",
            "status": "string",
            "problem": "string",
            "column_name": "string",
        },
    )
    stored_counts_df = date_profile(
        filter_dates(warehouse.read(RAW_EVENTS), days)
    ).select("event_date", F.col("row_count").alias("rows_stored"), "visitors")
    return status_df.join(stored_counts_df, "event_date", "left").fillna(0)
