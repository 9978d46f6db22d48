"""Helpers for filtering by date and finding the date range of a table."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def filter_dates(
    df: DataFrame, dates: Collection[date], column: str = "event_date"
) -> DataFrame:
    """Filter ``df`` to ``dates``. For a stored table, only the matching partitions are read."""
    return df.filter(F.col(column).isin(list(dates)))


@dataclass(frozen=True)
class DateSpan:
    """The first and last date of a table as literals. Both are null for an empty table."""

    first: Column
    last: Column

    def days(self) -> Column:
        """Return an array of every date in the span, or null if the span is empty."""
        return F.when(self.first <= self.last, F.sequence(self.first, self.last))

    def calendar(self, spark: SparkSession, column: str) -> DataFrame:
        """Return one row per date in the span, with the date in ``column``."""
        return spark.range(1, numPartitions=1).select(
            F.explode(self.days()).alias(column)
        )


def get_date_span(df: DataFrame, column: str = "event_date") -> DateSpan:
    """Return the min and max of ``column`` as literals, so they can prune later scans."""
    min_date, max_date = df.agg(F.min(column), F.max(column)).first()
    return DateSpan(F.lit(min_date).cast("date"), F.lit(max_date).cast("date"))
