"""Simulate executor loss for jobs running in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession, jobs_apart: int) -> Iterator[None]:
    """Unregister all shuffle output every ``jobs_apart`` jobs.

    Downstream tasks then hit fetch failures and Spark retries the map stages. Fails on exit if no
    stage was retried, since the test would not have exercised recovery.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    done = Event()

    def inject_failures() -> list[int]:
        affected_job_ids, next_job_id = [], 0
        while not done.wait(0.002):
            if (
                job_id := max(status_tracker.getActiveJobsIds(), default=-1)
            ) >= next_job_id:
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_job_ids.append(job_id)
                next_job_id = job_id + jobs_apart
        return affected_job_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            done.set()
    jobs = filter(None, map(status_tracker.getJobInfo, future.result()))
    stages = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        ),
    )
    assert any(
        stage.currentAttemptId > 0 for stage in stages
    ), "No stage had to run again."
