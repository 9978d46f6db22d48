"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def event_time(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, preserving fractional seconds."""
    return F.timestamp_micros(micros)


def epoch_micros(day: Column, seconds: Column) -> Column:
    """Return the epoch microseconds for ``seconds`` after midnight UTC on ``day``."""
    return F.unix_date(day).cast("bigint") * DAY + seconds.cast("bigint") * SECOND


def period_number(micros: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing ``micros``; negative before 1970."""
    return F.call_function("div", micros, F.lit(period_micros)) - (
        micros % period_micros < 0
    ).cast("bigint")


def utc_date(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date(period_number(micros, DAY).cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")
