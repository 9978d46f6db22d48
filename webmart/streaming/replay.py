"""Backfill a streaming job by replaying historical data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.runtime import create_scratch_dir, setting
from webmart.streaming.job import StreamJob

_ROWS_PER_PARTITION = 20_000_000


def replay(job: StreamJob, history: DataFrame, arrival_order: Column) -> DataFrame:
    """Replay all of ``history`` through a new ``job`` and return the job's result.

    The rows are written unchanged in two chunks, split at the midpoint of the integer column
    ``arrival_order``. The job stops after the first and resumes from its checkpoint for the second.
    """
    input_dir = create_scratch_dir(job.spark, "inbox")
    min_order, max_order, row_count = history.agg(
        F.min(arrival_order), F.max(arrival_order), F.count("*")
    ).first()
    in_first_chunk = arrival_order <= ((min_order or 0) + (max_order or 0)) // 2
    # AQE cannot repartition streaming state, so size it for the full history up front.
    num_partitions = max(
        job.spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_PARTITION
    )
    with setting(job.spark, "spark.sql.shuffle.partitions", num_partitions):
        for chunk in (history.filter(in_first_chunk), history.filter(~in_first_chunk)):
            chunk.write.mode("append").parquet(input_dir)
            job.run(input_dir)
    return job.result()
