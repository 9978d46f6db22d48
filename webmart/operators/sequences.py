"""Skew-resistant window functions that avoid shuffling all rows of a key to one task.

A regular window sorts all rows of a key in one task, and one shared terminal can account for a
third of all events. Here each key's rows are split into consecutive time slices. Windows run within
each slice, and only one or two rows per slice enter a second window that propagates values across
slice boundaries. The results are identical to those of a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from webmart.functions.clock import MINUTE, period_number
from webmart.operators.joins import find_hot_keys
from webmart.runtime import materialize

# 35,040 slices per year: enough to parallelize across a cluster, few enough to merge in one task.
SLICE_LENGTH = 15 * MINUTE
_SKEWED_SLICE_SPLITS = 4_096


def assign_time_slices(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    slice_length: int = SLICE_LENGTH,
) -> DataFrame:
    """Materialize ``rows`` and add ``_slice``, which increases with time within each key.

    A single-pass sketch detects slices where a burst from one key would overload a task, and
    those are split into much shorter slices.
    """
    materialized_df = materialize(rows)
    period = period_number(F.col(time_column), slice_length)
    slice_key = F.struct(*keys, period.alias("period"))
    hot_slice_hashes, _ = find_hot_keys(
        materialized_df.select(slice_key.alias("slice")), "slice"
    )
    period_offset = F.pmod(time_column, F.lit(slice_length))
    subslice = period_number(period_offset, 1 + slice_length // _SKEWED_SLICE_SPLITS)
    slice_offset = F.when(
        F.xxhash64(slice_key).isin(hot_slice_hashes), subslice
    ).otherwise(0)
    return materialized_df.withColumn(
        "_slice", period * _SKEWED_SLICE_SPLITS + slice_offset
    )


class Rows(Enum):
    """The rows of a key that a running aggregate covers, relative to the current row."""

    BEFORE = auto()
    UP_TO_HERE = auto()
    FROM_HERE = auto()
    AFTER = auto()


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``column`` over the frame ``rows``; ``merge`` combines partial results."""

    column: Column | str
    rows: Rows
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]

    def frame(
        self, partition_by: Sequence[str], order_by: Sequence[str], skip_own: bool
    ) -> WindowSpec:
        """Build the aggregate's window spec, excluding the current row if ``skip_own`` is set."""
        # Spark recomputes an unbounded following frame for each row; reversing the order is linear.
        direction = F.desc if self.rows in (Rows.FROM_HERE, Rows.AFTER) else F.asc
        frame_end = (
            -1
            if skip_own or self.rows in (Rows.BEFORE, Rows.AFTER)
            else Window.currentRow
        )
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        between = window.rangeBetween if len(order_by) == 1 else window.rowsBetween
        return between(Window.unboundedPreceding, frame_end)


def running_sum(column: Column | str, rows: Rows = Rows.UP_TO_HERE) -> RunningAggregate:
    """Define a running sum of ``column``, which is null if the frame has no non-null values."""
    return RunningAggregate(column, rows, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def running_min(column: Column | str, rows: Rows = Rows.UP_TO_HERE) -> RunningAggregate:
    """Define a running minimum of ``column``, ignoring nulls."""
    return RunningAggregate(column, rows, F.min, F.least)


def running_max(column: Column | str, rows: Rows = Rows.UP_TO_HERE) -> RunningAggregate:
    """Define a running maximum of ``column``, ignoring nulls."""
    return RunningAggregate(column, rows, F.max, F.greatest)


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and ordered by ``time`` (epoch microseconds), then ``ties``.

    Keys and time must not be null, and ``ties`` must uniquely order rows with equal key and time.
    Without ``ties``, running aggregates treat such rows as peers: none precedes another.
    """

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()
    slice_length: int = SLICE_LENGTH

    @property
    def _order(self) -> tuple[str, ...]:
        return (self.time, *self.ties)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        return assign_time_slices(rows, self.keys, self.time, self.slice_length)

    def with_neighbours(
        self,
        rows: DataFrame,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
    ) -> DataFrame:
        """Add ``previous_<column>`` and ``next_<column>``, equivalent to ``lag`` and ``lead``."""
        slice_window = Window.partitionBy("_slice", *self.keys).orderBy(*self._order)
        key_window = Window.partitionBy(*self.keys).orderBy(*self._order)
        neighbour_specs = [
            (f"previous_{name}", F.lag(name), "_opens") for name in previous
        ]
        neighbour_specs += [
            (f"next_{name}", F.lead(name), "_closes") for name in following
        ]

        flagged = self._sliced(rows).select(
            *rows.columns,
            *(
                neighbour.over(slice_window).alias(name)
                for name, neighbour, _ in neighbour_specs
            ),
            F.lag(self.time).over(slice_window).isNull().alias("_opens"),
            F.lead(self.time).over(slice_window).isNull().alias("_closes"),
        )
        is_boundary = F.col("_opens") | F.col("_closes")
        boundary_rows = flagged.filter(is_boundary).withColumns(
            {
                name: F.when(
                    F.col(boundary_flag), neighbour.over(key_window)
                ).otherwise(F.col(name))
                for name, neighbour, boundary_flag in neighbour_specs
            }
        )
        return (
            flagged.filter(~is_boundary)
            .unionByName(boundary_rows)
            .drop("_opens", "_closes")
        )

    def with_running(self, rows: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate."""
        sliced = self._sliced(rows)
        slice_keys = ["_slice", *self.keys]

        def aggregate_other_slices(name: str, measure: RunningAggregate) -> Column:
            frame = measure.frame(self.keys, ["_slice"], skip_own=True)
            return measure.aggregate(name).over(frame).alias(name)

        def merge_partials(name: str, measure: RunningAggregate) -> Column:
            frame = measure.frame(slice_keys, self._order, skip_own=False)
            slice_partial = measure.aggregate(measure.column).over(frame)
            return measure.merge(F.col("_carried")[name], slice_partial)

        slice_aggregates = sliced.groupBy(*slice_keys).agg(
            *(
                measure.aggregate(measure.column).alias(name)
                for name, measure in measures.items()
            )
        )
        carryover = slice_aggregates.select(
            *slice_keys,
            F.struct(
                *(aggregate_other_slices(*entry) for entry in measures.items())
            ).alias("_carried"),
        )
        return (
            sliced.join(carryover, slice_keys)
            .withColumns(
                {
                    name: merge_partials(name, measure)
                    for name, measure in measures.items()
                }
            )
            .select(*rows.columns, *measures)
        )

    def with_trailing_sum(
        self, rows: DataFrame, column: str, duration: int, name: str
    ) -> DataFrame:
        """Add the rolling sum of ``column`` over the interval ``(time - duration, time]``.

        Each row is offset by a negated copy ``duration`` later, so one running sum is enough.
        """
        time = F.col(self.time)
        is_expiry = F.col("_leaves")
        deltas = rows.withColumn(
            "_leaves", F.explode(F.lit([False, True]))
        ).withColumns(
            {
                self.time: F.when(is_expiry, time + duration).otherwise(time),
                column: F.when(is_expiry, -F.col(column)).otherwise(F.col(column)),
            }
        )
        totals = replace(self, ties=()).with_running(
            deltas, **{name: running_sum(column)}
        )
        return totals.filter(~is_expiry).drop("_leaves").fillna(0, name)
