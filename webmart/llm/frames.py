"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def digest(text: Column) -> Column:
    """Hash text to a 16-byte MD5 join key. An 8-byte hash would collide in a large corpus."""
    return F.unhex(F.md5(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nest_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unnest_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse ``nest_columns`` and add ``result_cols``, replacing columns of the same name."""
    original_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.select("row.*").columns
    }
    return df.select(
        *(original_cols | {name: F.col(name) for name in result_cols}).values()
    )
