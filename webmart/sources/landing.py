"""The landing area: raw events as delivered, stored as Parquet and partitioned by date."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.paths import list_data_files, footer_column_count, glob_paths, path_exists
from webmart.runtime import run_concurrently, create_literal_df, create_scratch_dir
from webmart.schema import FILE_COLUMNS, RAW_COLUMNS, to_ddl
from webmart.sources.partitions import (
    overwrite_partitions,
    partition_writer,
    rebalance_if_fragmented,
)


@dataclass(frozen=True)
class Defect:
    """The reason a date partition cannot be loaded.

    ``problem`` is ``absent`` for the partition, or ``missing``, ``extra`` or ``type`` for a column.
    """

    problem: str
    column_name: str | None = None


def find_schema_mismatch(dtypes: dict[str, str]) -> Defect | None:
    """Compare ``dtypes`` to the expected schema by name and return the first mismatch, if any."""
    for name, expected_type in FILE_COLUMNS.items():
        if dtypes.get(name) != expected_type:
            return Defect("type" if name in dtypes else "missing", name)
    return next(
        (Defect("extra", name) for name in dtypes if name not in FILE_COLUMNS), None
    )


@dataclass(frozen=True)
class LandingArea:
    """``event_date=YYYY-MM-DD`` partitions under ``root``. The files omit the date column."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "LandingArea":
        """Create an empty landing area in a scratch directory, deleted on application exit."""
        return cls(spark, create_scratch_dir(spark, "landing"))

    def folder(self, day: date) -> str:
        """Return the partition directory for ``day``."""
        return f"{self.root}/event_date={day}"

    def dates(self) -> list[date]:
        """List the existing partition dates in ascending order."""
        partition_dirs = glob_paths(self.spark, f"{self.root}/event_date=????-??-??")
        return sorted(
            date.fromisoformat(path.rpartition("=")[2]) for path in partition_dirs
        )

    def land(self, events_df: DataFrame) -> None:
        """Overwrite the date partitions present in ``events_df``, leaving the others unchanged."""
        raw_df = rebalance_if_fragmented(events_df.select(*RAW_COLUMNS), "event_date")
        partition_writer(raw_df, "event_date", keep_others=True).parquet(self.root)

    def land_dates(self, events_df: DataFrame, days: Collection[date]) -> None:
        """Overwrite only the partitions for ``days``; a day without events gets an empty one."""
        overwrite_partitions(
            events_df.select(*RAW_COLUMNS), self.root, "event_date", days
        )

    def land_date(self, events_df: DataFrame, day: date) -> None:
        """Overwrite the partition for ``day`` with all events, regardless of their timestamps."""
        self.land_dates(events_df.withColumn("event_date", F.lit(day)), [day])

    def scan(self) -> DataFrame:
        """Read all landed events, deriving ``event_date`` from the partition directory names."""
        return self.spark.read.schema(to_ddl(RAW_COLUMNS)).parquet(self.root)

    def scan_dates(self, days: Collection[date]) -> DataFrame:
        """List and read only the partitions for ``days``, which must pass the ``defects`` check."""
        if not days:
            return create_literal_df(self.spark, [], RAW_COLUMNS)
        reader = self.spark.read.schema(to_ddl(RAW_COLUMNS)).option(
            "basePath", self.root
        )
        return reader.parquet(*map(self.folder, set(days)))

    def defects(self, days: Collection[date]) -> dict[date, Defect]:
        """Validate the partitions for ``days`` from file footers only; return issues by date."""
        issues = run_concurrently(
            self.spark, [partial(self._defect, day) for day in days]
        )
        return {day: issue for day, issue in zip(days, issues, strict=True) if issue}

    def _defect(self, day: date) -> Defect | None:
        if not path_exists(self.spark, self.folder(day)):
            return Defect("absent")
        try:
            df = self.spark.read.option("mergeSchema", "true").parquet(self.folder(day))
        except AnalysisException as error:
            # A partition without files is a valid, empty delivery.
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" in str(error):
                return Defect("type")
            raise
        return find_schema_mismatch(dict(df.dtypes)) or self._narrow_file(
            list_data_files(df)
        )

    def _narrow_file(self, paths: list[str]) -> Defect | None:
        """Detect a column missing from only some files, which schema merging would read as null."""
        count_jobs = [partial(footer_column_count, self.spark, path) for path in paths]
        min_column_count, path = min(
            zip(run_concurrently(self.spark, count_jobs), paths)
        )
        if min_column_count == len(FILE_COLUMNS):
            return None
        return find_schema_mismatch(dict(self.spark.read.parquet(path).dtypes))
