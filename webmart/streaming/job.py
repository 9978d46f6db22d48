"""Base class and helpers for streaming jobs: file source, root directory and checkpointing."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from webmart.runtime import setting, transient_steps
from webmart.schema import RAW_COLUMNS, to_ddl
from webmart.streaming.batch_log import BatchLog, DayRange, MergeFn

# By default, Spark ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
# Late events are never dropped, so state never expires and must be stored off-heap.
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoints under ``root``."""

    source_columns: Mapping[str, str] = RAW_COLUMNS

    def __init__(self, spark: SparkSession, root: str, batches_per_snapshot: int = 100):
        self.spark = spark
        self.root = root
        self._batches_per_snapshot = batches_per_snapshot

    @abstractmethod
    def sinks(self, source: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the writers for ``source``, keyed by checkpoint name. Names must not change."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of its last committed batch."""

    def start(
        self, input_dir: str, interval: str | None = None, files_per_batch: int = 10_000
    ) -> list[StreamingQuery]:
        """Stream Parquet files from ``input_dir`` every ``interval``, or until caught up if unset."""
        reader = self.spark.readStream.format("parquet").schema(
            to_ddl(self.source_columns)
        )
        source = reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        ).load(input_dir)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A query copies the session config on start, so the original values can then be restored.
        with (
            _START_LOCK,
            setting(
                self.spark,
                f"{_STATE_STORE_CONF_PREFIX}.providerClass",
                _ROCKSDB_PROVIDER,
            ),
            setting(
                self.spark,
                f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled",
                "true",
            ),
        ):
            return [
                sink.trigger(**trigger).start(
                    checkpointLocation=f"{self.root}/progress/{name}"
                )
                for name, sink in self.sinks(source).items()
            ]

    def run(
        self, input_dir: str, interval: str | None = None, files_per_batch: int = 10_000
    ) -> None:
        """Start the queries and await termination. If one fails, stop the others and raise."""
        queries = self.start(input_dir, interval, files_per_batch)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def _log(
        self,
        name: str,
        columns: Mapping[str, str],
        merge_fn: MergeFn | None = None,
        days: DayRange | None = None,
        sort_by: Sequence[str] = (),
    ) -> BatchLog:
        path = f"{self.root}/{name}"
        return BatchLog(
            self.spark,
            path,
            columns,
            merge_fn,
            self._batches_per_snapshot,
            days,
            sort_by,
        )

    def _each_batch(
        self, stream: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with transient_steps(self.spark):
                batch_fn(batch_df, batch_id)

        return stream.writeStream.outputMode("update").foreachBatch(
            process_with_cleanup
        )


def dedupe_keys(keys: DataFrame) -> DataFrame:
    """Emit each distinct row of the ``keys`` stream once, flagged ``is_new``. Requires update mode.

    ``dropDuplicates`` would send all duplicates of a hot key to one task, whereas an aggregation
    combines them before the shuffle. ``current_timestamp`` is constant within a micro-batch, so a
    key is new exactly when its minimum and maximum batch timestamps are equal.
    """
    grouped = keys.withColumn("batch_time", F.current_timestamp()).groupBy(
        *keys.columns
    )
    return grouped.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    ).filter("is_new")
