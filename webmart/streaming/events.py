"""Event-level streaming jobs: fact ingestion, deduplication and validation."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from webmart.models.events import fct_events, has_event_key
from webmart.models.staging import stg_events
from webmart.operators.rows import union_by_name
from webmart.quality.rules import STAGING_CHECKS, failed_staging_checks, fails_staging
from webmart.runtime import run_concurrently
from webmart.schema import RAW_COLUMNS, to_ddl
from webmart.sources.tables import FCT_EVENTS
from webmart.streaming.batch_log import BatchLog, sum_by
from webmart.streaming.job import StreamJob, dedupe_keys


class EventFactStream(StreamJob):
    """Appends each incoming event to the event fact table, exactly once and without a shuffle."""

    def sinks(self, source: DataFrame) -> Mapping[str, DataStreamWriter]:
        writer = fct_events(stg_events(source)).writeStream.partitionBy("event_date")
        return {
            "fact": writer.format("parquet").option("path", f"{self.root}/fct_events")
        }

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(FCT_EVENTS.columns))
        return reader.parquet(f"{self.root}/fct_events").select(*FCT_EVENTS.columns)


class UniqueEventStream(StreamJob):
    """Deduplicates events by event key, no matter how far apart the duplicates arrive.

    Only keys are kept in the state store. Events without a key are written to ``quarantine``.
    """

    @cached_property
    def _events(self) -> BatchLog:
        return self._log("events", FCT_EVENTS.columns)

    @cached_property
    def quarantine(self) -> BatchLog:
        """The fact rows that have no event key."""
        return self._log("quarantine", FCT_EVENTS.columns)

    def sinks(self, source: DataFrame) -> Mapping[str, DataStreamWriter]:
        events = fct_events(stg_events(source))
        keyed_events = events.filter(has_event_key())
        payloads = keyed_events.select(
            "event_key", F.struct(*events.columns[1:]).alias("copy")
        )
        payloads_and_new_keys = union_by_name(
            [payloads, dedupe_keys(keyed_events.select("event_key"))]
        )
        return {
            "events": self._each_batch(payloads_and_new_keys, self._store_new),
            "quarantine": self._each_batch(
                events.filter(~has_event_key()), self.quarantine.write
            ),
        }

    def _store_new(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_events = batch_df.groupBy("event_key").agg(
            F.max("copy").alias("copy"), F.max("is_new").alias("is_new")
        )
        self._events.write(
            deduped_events.filter("is_new").select("event_key", "copy.*"), batch_id
        )

    def result(self) -> DataFrame:
        return self._events.read()


class CheckMonitorStream(StreamJob):
    """Accepts or rejects events using the staging checks and counts failures per date."""

    _FAILURES = dict(
        zip(
            ("null_user", "null_session", "null_name", "unknown_name"),
            STAGING_CHECKS,
            strict=True,
        )
    )

    @cached_property
    def accepted(self) -> BatchLog:
        """The raw events that pass every check."""
        return self._log("accepted", RAW_COLUMNS)

    @cached_property
    def rejected(self) -> BatchLog:
        """The raw events that fail at least one check, with their ``failed_checks``."""
        return self._log("rejected", {**RAW_COLUMNS, "failed_checks": "array<string>"})

    @cached_property
    def _counts(self) -> BatchLog:
        count_columns = dict.fromkeys(
            ("accepted", "rejected", *self._FAILURES), "bigint"
        )
        return self._log(
            "counts", {"event_date": "date", **count_columns}, sum_by(["event_date"])
        )

    def sinks(self, source: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"monitor": self._each_batch(source, self._route)}

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        rejected_events = batch_df.filter(fails_staging()).withColumn(
            "failed_checks", failed_staging_checks()
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.accepted.write(
                    batch_df.filter(~fails_staging()), batch_id
                ),
                lambda: self.rejected.write(rejected_events, batch_id),
            ],
        )
        written_events = union_by_name(
            [self.accepted.written_by(batch_id), self.rejected.written_by(batch_id)]
        )
        counts = written_events.groupBy("event_date").agg(
            F.count_if(F.isnull("failed_checks")).alias("accepted"),
            F.count("failed_checks").alias("rejected"),
            *(
                F.count_if(F.array_contains("failed_checks", check.label)).alias(name)
                for name, check in self._FAILURES.items()
            ),
        )
        self._counts.write(counts, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()
