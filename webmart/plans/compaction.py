"""Compact the small files that appends leave in a date-partitioned table.

Replacing a partition is not atomic, so compacted data is first written to a temporary table and
verified against the original. A journal records the dates for which that copy is authoritative.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.functions.keys import content_hash
from webmart.operators.dates import filter_dates
from webmart.runtime import collect_bounded, create_literal_df
from webmart.sources.partitions import written_through
from webmart.sources.warehouse import Table, Warehouse

TARGET_FILE_BYTES = 128 * 2**20


def get_partition_file_stats(
    warehouse: Warehouse, table: Table
) -> dict[date, tuple[int, int]]:
    """Return the file count and total bytes of each date partition without opening any files."""
    warehouse.open(table)
    files_df = warehouse.spark.read.format("binaryFile").load(warehouse.path(table))
    partition_date = F.regexp_extract("path", "=([^/]+)/[^/]+$", 1).cast("date")
    stats_df = files_df.groupBy(partition_date).agg(F.count("*"), F.sum("length"))
    return {day: (count, size) for day, count, size in collect_bounded(stats_df)}


def _collect_fingerprints(
    warehouse: Warehouse, table: Table, days: list[date]
) -> set[tuple]:
    df = filter_dates(warehouse.read(table), days, table.partition_by)
    fingerprints_df = df.groupBy(table.partition_by).agg(
        F.count("*"), content_hash(table.columns)
    )
    return set(map(tuple, collect_bounded(fingerprints_df)))


def _copy_and_verify(
    warehouse: Warehouse,
    source: Table,
    target: Table,
    days: list[date],
    apply_layout: Callable[[DataFrame], DataFrame],
) -> None:
    """Copy date partitions and verify that their row counts and content hashes match."""
    source_df = filter_dates(warehouse.read(source), days, source.partition_by)
    warehouse.replace_partitions(target, source_df, days, apply_layout)
    if _collect_fingerprints(warehouse, source, days) != _collect_fingerprints(
        warehouse, target, days
    ):
        raise RuntimeError(f"{target.name} differs from {source.name} after copying.")


def _copy_compacted(
    warehouse: Warehouse, source: Table, target: Table, file_counts: dict[date, int]
) -> None:
    """Copy date partitions, compacting each to its target number of files in ``file_counts``."""
    partition_col = source.partition_by
    counts_df = create_literal_df(
        warehouse.spark,
        file_counts.items(),
        {partition_col: "date", "_files": "bigint"},
    )

    def repartition_for_write(df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*source.columns), "_files")
        repartitioned_df = df.join(F.broadcast(counts_df), partition_col).repartition(
            partition_col, bucket
        )
        return written_through(repartitioned_df.select(*source.columns))

    _copy_and_verify(
        warehouse, source, target, list(file_counts), repartition_for_write
    )


def _copy_back(
    warehouse: Warehouse, temp_table: Table, table: Table, file_counts: dict[date, int]
) -> None:
    """Copy compacted partitions back, reshuffling only those whose files were split by the scan."""
    _copy_and_verify(warehouse, temp_table, table, list(file_counts), written_through)
    stats = get_partition_file_stats(warehouse, table)
    if split_partitions := {
        day: count for day, count in file_counts.items() if stats[day][0] > count
    }:
        _copy_compacted(warehouse, temp_table, table, split_partitions)


def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Compact each partition into files of about ``target_bytes`` and return the rewritten dates.

    Skips the latest partition, which is still open, and any that are already compact. If
    interrupted, rerun this before anything else writes to the closed partitions.
    """
    temp_table = replace(table, layer="compaction", name=f"{table.layer}_{table.name}")
    journal = Table(
        "compaction", f"{temp_table.name}_journal", {"day": "date", "files": "bigint"}
    )

    def plan_compaction() -> dict[date, int]:
        closed_partitions = sorted(get_partition_file_stats(warehouse, table).items())[
            :-1
        ]
        candidates = (
            (day, count, 1 + size // target_bytes)
            for day, (count, size) in closed_partitions
        )
        return {
            day: target_count
            for day, count, target_count in candidates
            if count > target_count
        }

    rewritten_days = set()
    pending_copy_back = dict(warehouse.fetch(journal))
    # Compaction also shrinks a partition, so another pass may fit it into even fewer files.
    while file_counts := pending_copy_back or plan_compaction():
        if not pending_copy_back:
            _copy_compacted(warehouse, table, temp_table, file_counts)
            warehouse.record(journal, file_counts.items())
        _copy_back(warehouse, temp_table, table, file_counts)
        warehouse.clear(journal)
        rewritten_days = rewritten_days.union(file_counts)
        pending_copy_back = {}
    warehouse.clear(temp_table)
    return sorted(rewritten_days)
