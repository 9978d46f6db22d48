"""The load run schedule and the events delivered for each run."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.runtime import collect_bounded, create_literal_df
from webmart.sources.inputs import read_input


class LoadRun(NamedTuple):
    """One attempt to load a date. ``landed`` is true if the date's landing partition existed."""

    run_id: int
    run_date: date
    landed: bool


@dataclass(frozen=True)
class Deliveries:
    """Load ``runs`` ordered by start time and their event ``rows``, linked by ``run_id``."""

    runs: Sequence[LoadRun]
    rows: DataFrame

    @classmethod
    def of(cls, load_runs_df: DataFrame, events_df: DataFrame) -> "Deliveries":
        """Collect the run schedule, which has a few rows per date regardless of event volume."""
        sorted_runs_df = load_runs_df.orderBy("started_at", "run_id").select(
            *LoadRun._fields
        )
        return cls(
            [LoadRun(*run) for run in collect_bounded(sorted_runs_df)], events_df
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Deliveries":
        """Read the load runs and their events from ``data_dir``."""
        return cls.of(
            read_input(spark, data_dir, "load_runs"),
            read_input(spark, data_dir, "landing_events"),
        )

    @property
    def landed(self) -> list[LoadRun]:
        """The runs whose landing partition existed, ordered by start time."""
        return [run for run in self.runs if run.landed]

    @property
    def in_force(self) -> list[LoadRun]:
        """The latest landed run for each date, which supersedes that date's earlier runs."""
        return list({run.run_date: run for run in self.landed}.values())

    def events_of(self, run: LoadRun) -> DataFrame:
        """Return the raw events for ``run``, with ``event_date`` set to the run date."""
        events_df = self.rows.filter(F.col("run_id") == run.run_id)
        return events_df.withColumn("event_date", F.lit(run.run_date))

    def events(self, runs: Sequence[LoadRun]) -> DataFrame:
        """Return the raw events for ``runs``, with ``run_id`` and its index as ``run_order``."""
        schedule_df = create_literal_df(
            self.rows.sparkSession,
            [(run.run_id, run.run_date, index) for index, run in enumerate(runs)],
            {"run_id": "bigint", "event_date": "date", "run_order": "int"},
        )
        events_df = self.rows.filter(F.col("run_id").isin([run.run_id for run in runs]))
        return events_df.join(F.broadcast(schedule_df), "run_id")


def get_run_dates(runs: Sequence[LoadRun]) -> list[date]:
    """Return the distinct run dates in ascending order."""
    return sorted({run.run_date for run in runs})
