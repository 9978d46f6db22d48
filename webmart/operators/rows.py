"""Row filtering and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCALITY_BUCKETS = 2**17
_MAX_RANGES = 64


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this is pushed down to the scan."""
    return reduce(lambda acc, column: acc.filter(F.isnotnull(column)), columns, df)


def null_safe_filter_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a ``semi`` or ``anti`` join on ``keys`` using null-safe equality."""
    renamed = other.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    return df.join(
        renamed, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys], how
    )


def prefilter_by_locality(
    df: DataFrame, other: DataFrame, locality: Column
) -> DataFrame:
    """Prefilter ``df`` for a join, dropping rows whose ``locality`` bucket is not in ``other``.

    ``locality`` must depend only on the join key, and works best when ``other`` has few distinct
    values of it. It is hashed into a fixed number of buckets to bound the broadcast size.
    """
    bucket = F.pmod(F.xxhash64(locality), F.lit(_LOCALITY_BUCKETS))
    other_buckets = other.select(bucket.alias("_bucket")).distinct()
    return df.join(F.broadcast(other_buckets), bucket == F.col("_bucket"), "semi")


def get_covering_ranges(
    df: DataFrame, column: Column, width: int
) -> list[tuple[int, int]]:
    """Return inclusive ranges that cover every value of the integer ``column`` in ``df``.

    Each range spans at most ``width``, which is increased as needed to return no more than
    ``_MAX_RANGES`` ranges. Nulls produce the range ``(None, None)``.
    """
    while True:
        bounds = df.groupBy(F.floor(column / float(width))).agg(
            F.min(column), F.max(column)
        )
        ranges = bounds.limit(_MAX_RANGES + 1).collect()
        if len(ranges) <= _MAX_RANGES:
            return [(low, high) for _, low, high in ranges]
        width *= _MAX_RANGES // 4


def in_ranges(column: Column, ranges: Iterable[tuple]) -> Column:
    """Test whether ``column`` is in any of ``ranges``, in a form that allows row group skipping."""
    predicates = (
        column.isNull() if low is None else column.between(low, high)
        for low, high in ranges
    )
    return reduce(or_, predicates, F.lit(False))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
