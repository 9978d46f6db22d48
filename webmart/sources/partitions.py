"""Helpers for writing datasets partitioned by a single column."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from webmart.runtime import (
    collect_distinct_values,
    estimate_size_bytes,
    create_literal_df,
    scalar,
    with_isolated_conf,
)

# Rebalance a write only if both its task count and its files per task exceed these thresholds.
_TASK_COUNT_THRESHOLD = 32
_FILES_PER_TASK_THRESHOLD = 8
# Writes up to this size sort in memory, regardless of how rows are distributed across tasks.
_SMALL_WRITE_BYTES = 16 * 2**20
_MAX_OPEN_FILES = 16


def rebalance(rows: DataFrame, column: str, *sort_columns: str) -> DataFrame:
    """Rebalance rows so small partitions produce one file and large ones several full-size files.

    Sorting by ``sort_columns`` enables data skipping for scans that filter on those columns.
    """
    balanced_df = rows.hint("rebalance", column)
    return (
        balanced_df.sortWithinPartitions(column, *sort_columns)
        if sort_columns
        else balanced_df
    )


def written_through(rows: DataFrame) -> DataFrame:
    """Enable concurrent output writers for large inputs whose tasks each write few partitions.

    By default, each task first sorts its rows by partition and spills to disk if they exceed its
    memory. With concurrent writers, it keeps several files open and sorts only if it needs more.
    """
    if estimate_size_bytes(rows) <= _SMALL_WRITE_BYTES:
        return rows
    return with_isolated_conf(
        rows, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
    )


def rebalance_if_fragmented(scan: DataFrame, column: str) -> DataFrame:
    """Rebalance a file scan only if its tasks would each write many small files.

    Event files usually contain one or two dates each, so checking just the partition column
    often avoids a full shuffle whose only purpose is to improve the file layout.
    """
    task_values_df = scan.select(column, F.spark_partition_id().alias("task"))
    num_tasks = task_values_df.rdd.getNumPartitions()
    file_count = F.approx_count_distinct(F.xxhash64("task", column))
    if (
        num_tasks > _TASK_COUNT_THRESHOLD
        and scalar(task_values_df, file_count) > _FILES_PER_TASK_THRESHOLD * num_tasks
    ):
        return rebalance(scan, column)
    return written_through(scan)


def partition_writer(
    rows: DataFrame, column: str, keep_others: bool
) -> DataFrameWriter:
    """Return a writer using dynamic partition overwrite if ``keep_others``, otherwise static."""
    mode = "dynamic" if keep_others else "static"
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(column)
    )


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    values: Collection,
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Overwrite the Parquet partitions in ``values`` with their matching ``rows``, if any.

    New files replace old ones only when the write commits, so a failed job changes nothing and
    ``rows`` may be read from ``path`` itself.
    """
    if not values:
        return
    rows = rows.filter(F.col(column).isin(*values))
    if len(values) == 1:
        nonempty_partitions = set() if rows.isEmpty() else set(values)
    else:
        nonempty_partitions = set(collect_distinct_values(rows, column))
    if nonempty_partitions:
        output_df = repartition_fn(rows) if repartition_fn else written_through(rows)
        partition_writer(output_df, column, keep_others=True).parquet(path)
    # Dynamic overwrite skips partitions without rows, so write a schema-only file to each.
    for value in set(values) - nonempty_partitions:
        empty_df = create_literal_df(
            rows.sparkSession, [], dict(rows.drop(column).dtypes)
        )
        empty_df.write.mode("overwrite").parquet(f"{path}/{column}={value}")
