"""Declarative data quality checks. Each can list its failures; a suite counts them in one pass."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.operators.joins import Salted
from webmart.operators.rows import union_by_name

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on one column of a model."""

    model: str
    column: str
    name: ClassVar[str]

    @property
    def label(self) -> str:
        """The label that identifies this check within its model in reports."""
        return f"{self.column}:{self.name}"

    def suspect(self) -> Column:
        """Return a predicate for candidate rows, i.e. those that could fail the check."""
        return F.col(self.column).isNotNull()

    @abstractmethod
    def offenders(self, models: Models) -> DataFrame:
        """Return one row per failure, or an empty DataFrame if the check passes."""

    @abstractmethod
    def failures(self, row_count: Column, parent_count: Column) -> Column:
        """Return the failure count for a value, given its candidate and parent row counts."""

    def _suspects(self, models: Models) -> DataFrame:
        return models[self.model].filter(self.suspect())


@dataclass(frozen=True)
class NotNull(Check):
    """Report one failure per row where the column is null."""

    name = "not_null"

    def suspect(self) -> Column:
        return F.col(self.column).isNull()

    def offenders(self, models: Models) -> DataFrame:
        return self._suspects(models)

    def failures(self, row_count: Column, parent_count: Column) -> Column:
        return row_count


@dataclass(frozen=True)
class Unique(Check):
    """Report one failure per duplicated non-null value."""

    name = "unique"

    def offenders(self, models: Models) -> DataFrame:
        counts = (
            self._suspects(models)
            .groupBy(self.column)
            .agg(F.count("*").alias("n_records"))
        )
        return counts.filter(F.col("n_records") > 1)

    def failures(self, row_count: Column, parent_count: Column) -> Column:
        return F.when(row_count > 1, 1)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Report one failure per distinct non-null value that is not in ``values``."""

    values: Sequence[str]
    name = "accepted_values"

    def suspect(self) -> Column:
        return F.col(self.column).isNotNull() & ~F.col(self.column).isin(*self.values)

    def offenders(self, models: Models, *extra_aggs: Column) -> DataFrame:
        """Return one row per unexpected value, with its count and any ``extra_aggs``."""
        grouped = self._suspects(models).groupBy(self.column)
        return grouped.agg(F.count("*").alias("n_records"), *extra_aggs)

    def failures(self, row_count: Column, parent_count: Column) -> Column:
        return F.lit(1)


@dataclass(frozen=True)
class Relationship(Check):
    """Report one failure per row whose non-null foreign key is not in ``field`` of ``parent``."""

    parent: str
    field: str
    name = "relationships"

    def offenders(self, models: Models) -> DataFrame:
        join_key = F.col(self.field).alias(self.column)
        parent_keys = (
            models[self.parent].select(join_key, F.lit(True).alias("_known")).distinct()
        )
        joined = Salted(self._suspects(models), self.column).join(parent_keys, "left")
        return joined.filter(F.col("_known").isNull()).drop("_known")

    def failures(self, row_count: Column, parent_count: Column) -> Column:
        return F.when(parent_count == 0, row_count)


def get_failing_rows(
    df: DataFrame, checks: Sequence[NotNull | AcceptedValues]
) -> DataFrame:
    """Return each row once per failed check, with the check's ``column_name``, in one scan."""
    failed_columns = F.array(
        *(F.when(check.suspect(), check.column) for check in checks)
    )
    failing_rows = df.filter(reduce(or_, (check.suspect() for check in checks)))
    return failing_rows.withColumn(
        "column_name", F.explode(F.array_compact(failed_columns))
    )


def _get_candidate_values(
    models: Models, checks: Sequence[Check], *extra_columns: str
) -> DataFrame:
    """Return each candidate ``value`` with its check index (``number``), scanning each model once.

    The parent keys of relationship checks are included and flagged with ``in_parent``.
    """

    def make_entry(check_index: int, column: str, in_parent: bool) -> Column:
        return F.struct(
            F.lit(check_index).alias("number"),
            F.col(column).cast("string").alias("value"),
            F.lit(in_parent).alias("in_parent"),
        )

    entries = defaultdict(list)
    for check_index, check in enumerate(checks):
        entries[check.model].append(
            F.when(check.suspect(), make_entry(check_index, check.column, False))
        )
        if isinstance(check, Relationship):
            entries[check.parent].append(make_entry(check_index, check.field, True))
    return union_by_name(
        df.select(*extra_columns, F.inline(F.array(*entries[model])))
        for model, df in models.items()
        if model in entries
    ).filter(F.col("number").isNotNull())


def _count_failures(values: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Count the failures per check from candidate values weighted by their ``rows`` column."""

    def build_result(check_index: int, check: Check) -> Column:
        check_failures = F.when(
            F.col("number") == check_index,
            check.failures(F.col("rows"), F.col("parents")),
        )
        return F.struct(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            F.coalesce(F.sum(check_failures), F.lit(0)).alias("failures"),
        )

    results = F.array(
        *(build_result(check_index, check) for check_index, check in enumerate(checks))
    )
    return (
        values.groupBy("number", "value")
        .agg(
            F.sum(F.when(F.col("in_parent"), 0).otherwise(F.col("rows"))).alias("rows"),
            F.count_if("in_parent").alias("parents"),
        )
        .agg(results.alias("results"))
        .select(F.inline("results"))
    )


def _qualified_check_names(checks: Sequence[Check]) -> Column:
    return F.lit([f"{check.model}:{check.label}" for check in checks])


def count_candidate_values(
    models: Models, checks: Sequence[Check], *group_columns: str
) -> DataFrame:
    """Count the ``rows`` in ``models`` for each ``check`` and candidate ``value``.

    Counts are also grouped by ``group_columns``, so individual groups can be replaced later.
    """
    return (
        _get_candidate_values(models, checks, *group_columns)
        .filter(~F.col("in_parent"))
        .groupBy(*group_columns, "number", "value")
        .agg(F.count("*").alias("rows"))
        .select(
            *group_columns,
            _qualified_check_names(checks)[F.col("number")].alias("check"),
            "value",
            "rows",
        )
    )


def run_checks(
    models: Models, checks: Sequence[Check], value_counts: DataFrame | None = None
) -> DataFrame:
    """Return one row per check with its ``failures`` count, using one shuffle for all checks.

    If precomputed ``value_counts`` are given, their source models must be omitted from ``models``.
    """
    values = _get_candidate_values(models, checks).withColumn("rows", F.lit(1))
    if value_counts is not None:
        check_index = (
            F.array_position(_qualified_check_names(checks), F.col("check")) - 1
        )
        values = values.union(
            value_counts.select(check_index, "value", F.lit(False), "rows")
        )
    elif missing := {check.model for check in checks}.difference(models):
        raise ValueError(f"There is no model named {min(missing)}.")
    return _count_failures(values, checks)
