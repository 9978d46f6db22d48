"""Reload partitions of the raw table from a stream of load notifications."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from webmart.operators.rows import union_by_name
from webmart.quality.profiles import date_profile
from webmart.runtime import materialize
from webmart.sources.deliveries import Deliveries, get_run_dates
from webmart.sources.inputs import INPUT_TABLES
from webmart.sources.tables import RAW_EVENTS
from webmart.sources.warehouse import Warehouse
from webmart.streaming.batch_log import BatchLog, keep_latest_by
from webmart.streaming.job import StreamJob


class DateReloadStream(StreamJob):
    """Overwrites a date partition with a run's events, unless a later run is already applied."""

    source_columns = INPUT_TABLES["load_runs"]

    def __init__(self, warehouse: Warehouse, landing_events: DataFrame):
        super().__init__(warehouse.spark, f"{warehouse.root}/streams/date_reloads")
        self.warehouse = warehouse
        self.delivered = landing_events

    @cached_property
    def _in_force(self) -> BatchLog:
        return self._log(
            "runs_in_force", self.source_columns, keep_latest_by(["run_date"])
        )

    def sinks(self, source: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"reloads": self._each_batch(source.filter("landed"), self._reload)}

    def _reload(self, batch_df: DataFrame, batch_id: int) -> None:
        applied_runs = self._in_force.read(before=batch_id).withColumn(
            "applied", F.lit(True)
        )
        pending_runs = materialize(
            union_by_name([applied_runs, batch_df.withColumn("applied", F.lit(False))])
            .groupBy("run_date")
            .agg(
                F.max(F.struct("started_at", "run_id", "landed", "applied")).alias(
                    "run"
                )
            )
            .select("run_date", "run.*")
            .filter(~F.col("applied"))
        )
        deliveries = Deliveries.of(pending_runs, self.delivered)
        runs = deliveries.runs
        self.warehouse.replace_partitions(
            RAW_EVENTS, deliveries.events(runs), get_run_dates(runs)
        )
        self._in_force.write(pending_runs, batch_id)

    def result(self) -> DataFrame:
        """Return the latest applied run and the raw table's row and visitor counts per date."""
        runs = self._in_force.read().select(
            F.col("run_date").alias("event_date"), "run_id"
        )
        return (
            runs.join(
                date_profile(self.warehouse.read(RAW_EVENTS)), "event_date", "full"
            )
            .select("event_date", "run_id", "row_count", "visitors")
            .fillna(0, ["row_count", "visitors"])
        )
