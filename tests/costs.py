"""Measure the cost of the Spark jobs in a code block using stage metrics."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of shuffle write ``rows`` and ``bytes``, populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    shuffle_metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield shuffle_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in map(
        status_store.lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        shuffle_metrics.update(
            rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
        )
