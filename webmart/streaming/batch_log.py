"""An exactly-once sink on plain Parquet for results that later batches update."""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.paths import glob_paths, path_exists, read_text, resolve_path, write_text
from webmart.runtime import collect_bounded, collect_distinct_values, create_literal_df
from webmart.schema import to_ddl
from webmart.sources.partitions import partition_writer, rebalance

MergeFn = Callable[[DataFrame], DataFrame]
# The first and last day that a row spans, in days since the Unix epoch.
DayRange = tuple[Column, Column]

# Days are clamped to the years 1970-2069 to bound the number of partitions.
_MAX_EPOCH_DAY = 36_524


def keep_latest_by(keys: Sequence[str]) -> MergeFn:
    """Return a merge function that upserts on ``keys``, keeping the row from the latest batch."""

    def merge(entries: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*entries.drop(*keys).columns), "batch_id")
        return (
            entries.groupBy(*keys).agg(latest_row.alias("row")).select(*keys, "row.*")
        )

    return merge


def sum_by(keys: Sequence[str]) -> MergeFn:
    """Return a merge function that treats rows as increments and sums them by ``keys``."""

    def merge(entries: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in entries.drop(*keys, "batch_id").columns
        )
        return entries.groupBy(*keys).agg(*sums, F.max("batch_id").alias("batch_id"))

    return merge


def single_day_range(day: Column) -> DayRange:
    """Return a range that starts and ends on ``day``."""
    return day, day


def _clamp_day(day: Column) -> Column:
    return F.least(F.greatest(day, F.lit(0)), F.lit(_MAX_EPOCH_DAY)).cast("int")


def get_affected_days(df: DataFrame, days: DayRange) -> list[int]:
    """Return the distinct epoch days spanned by the rows of ``df``."""
    return collect_distinct_values(df, F.explode(F.sequence(*map(_clamp_day, days))))


def _batch_dir_name(batch_id: int, kind: str) -> str:
    return f"{batch_id:012d}-{kind}"


def _manifest_path(batch_id: int) -> str:
    return f"manifests/{batch_id:012d}"


class _DayPartition(NamedTuple):
    """A partition of a batch directory. Its rows start on ``day`` and end by ``until``."""

    folder: str
    day: int
    until: int

    @property
    def name(self) -> str:
        return f"{self.folder}/day={self.day}"


@dataclass(frozen=True)
class BatchLog:
    """A merge-on-read table where each micro-batch writes its changes to a separate directory.

    ``fold`` merges the log entries into the current rows; without it, the table is append-only.
    Rows are partitioned by the start of their ``days`` range, so lookups can prune partitions.
    Each day is compacted independently once ``batches_per_snapshot`` batches have written to it.

    A batch commits by writing a manifest of the active partitions, the only source of truth for
    readers. A retried batch overwrites its own files. Superseded files are deleted only if this
    run wrote them.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    fold: MergeFn | None = None
    batches_per_snapshot: int = 100
    days: DayRange | None = None
    sort_by: Sequence[str] = ()
    _made_here: set[str] = field(default_factory=set, init=False)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Write and commit one batch's changes, compacting partitions as needed."""
        df = changes.select(
            *self.columns, F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        previous_parts = self._live_parts(before=batch_id)
        new_parts = self._store(df, batch_id, "changes")
        active_parts = previous_parts + new_parts
        parts_per_day = Counter(part.day for part in active_parts)
        parts_to_compact = [
            part
            for part in active_parts
            if parts_per_day[part.day] >= self.batches_per_snapshot
        ]
        if self.fold and parts_to_compact:
            compacted_parts = self._store(
                self.fold(self._read(parts_to_compact)), batch_id, "snapshot"
            )
            active_parts = sorted(
                set(active_parts).difference(parts_to_compact).union(compacted_parts)
            )

        write_text(
            self.spark,
            f"{self.path}/{_manifest_path(batch_id)}",
            json.dumps(active_parts) + "\n",
        )
        self._made_here.add(_manifest_path(batch_id))
        # Retain the previous state in case this batch is retried.
        retained_paths = {
            name
            for part in previous_parts + new_parts + active_parts
            for name in (part.folder, part.name)
        }
        retained_paths |= {
            _manifest_path(batch_id - 1),
            _manifest_path(batch_id),
            _batch_dir_name(batch_id, "changes"),
        }
        for stale_path in self._made_here - retained_paths:
            file_system, location = resolve_path(
                self.spark, f"{self.path}/{stale_path}"
            )
            file_system.delete(location, True)
            self._made_here.remove(stale_path)

    def written_by(self, batch_id: int) -> DataFrame:
        """Read back the changes of ``batch_id``, which must be the most recently written batch."""
        return self._scan([_batch_dir_name(batch_id, "changes")])

    def entries(
        self, before: int | None = None, days: Collection[int] | None = None
    ) -> DataFrame:
        """Return the unmerged rows with their ``batch_id``, optionally from ``before`` a batch.

        If ``days`` is given, read only the partitions that overlap those days.
        """
        return self._read(
            part
            for part in self._live_parts(before)
            if days is None or any(part.day <= day <= part.until for day in days)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the table's current rows, or its rows as they were ``before`` the last batch."""
        entries = self.entries(before)
        return (self.fold(entries) if self.fold else entries).select(*self.columns)

    def _store(self, df: DataFrame, batch_id: int, kind: str) -> list[_DayPartition]:
        batch_dir = _batch_dir_name(batch_id, kind)
        if self.days is None:
            parts = [_DayPartition(batch_dir, 0, _MAX_EPOCH_DAY)]
            df.write.parquet(f"{self.path}/{parts[0].name}", "overwrite")
        else:
            start_day, end_day = map(_clamp_day, self.days)
            rebalanced_df = rebalance(
                df.withColumn("day", start_day), "day", *self.sort_by
            )
            partition_writer(rebalanced_df, "day", keep_others=False).parquet(
                f"{self.path}/{batch_dir}"
            )
            day_ranges = self._scan([batch_dir]).groupBy(start_day).agg(F.max(end_day))
            parts = [
                _DayPartition(batch_dir, *day_range)
                for day_range in collect_bounded(day_ranges)
            ]
        self._made_here.update([batch_dir, *(part.name for part in parts)])
        return parts

    def _live_parts(self, before: int | None) -> list[_DayPartition]:
        if before and path_exists(
            self.spark, previous_manifest := f"{self.path}/{_manifest_path(before - 1)}"
        ):
            manifests = [previous_manifest]
        else:
            manifests = sorted(glob_paths(self.spark, f"{self.path}/manifests/[0-9]*"))[
                ::-1
            ]
        for manifest in manifests:
            # A manifest with no trailing newline was truncated by an interrupted write.
            is_earlier = before is None or int(manifest[-12:]) < before
            if is_earlier and (text := read_text(self.spark, manifest)).endswith("\n"):
                return [_DayPartition(*part) for part in json.loads(text)]
        return []

    def _read(self, parts: Iterable[_DayPartition]) -> DataFrame:
        return self._scan([part.name for part in parts])

    def _scan(self, subdirs: Sequence[str]) -> DataFrame:
        columns = {**self.columns, "batch_id": "bigint"}
        if not subdirs:
            return create_literal_df(self.spark, [], columns)
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(f"{self.path}/{subdir}" for subdir in subdirs))
