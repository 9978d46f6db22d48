"""Joins that handle data skew by salting hot keys.

Adaptive query execution (AQE) splits a hot key only when both join sides come directly from a
shuffle. In iterative algorithms one side is the previous step's aggregate, so all rows of a
high-degree node would go to one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.runtime import estimate_size_bytes

MAX_BROADCAST_BYTES = 16 * 2**20
MAX_BROADCAST_ROWS = 500_000
# Skip skew detection below this size, since the join is fast even in a single task.
_HARMLESS_BYTES = 2**20
_MAX_HOT_KEYS = 1_000


def find_hot_keys(rows: DataFrame, key: str) -> tuple[list[int], int]:
    """Return the hashes of keys that would skew a shuffle, and the number of salts they need."""
    if estimate_size_bytes(rows) < _HARMLESS_BYTES:
        return [], 1
    top_keys = F.call_function("approx_top_k", F.xxhash64(key), F.lit(_MAX_HOT_KEYS))
    total_rows, key_counts = rows.agg(F.count("*"), top_keys).first()
    rows_per_salt = 1 + total_rows // (
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    hot_key_counts = {
        key_hash: count for key_hash, count in key_counts if count > rows_per_salt
    }
    return (
        list(hot_key_counts),
        1 + max(hot_key_counts.values(), default=0) // rows_per_salt,
    )


class Salted:
    """The reusable large side of a salted join on ``key``.

    ``rows`` must be materialized and distinct. A single-pass sketch detects the hot keys. Their
    rows are distributed over several salts, and only the matching rows on the other side are
    replicated. The join key must have the same type on both sides. A row's salt is derived from
    ``spread_by`` if given, otherwise from all of its columns.
    """

    def __init__(
        self, rows: DataFrame, key: str, spread_by: Column | str | None = None
    ):
        self._rows = rows
        self._key = key
        self._spread_by = spread_by
        self._hot, self._salts = find_hot_keys(rows, key)

    def join(
        self, other: DataFrame, how: str = "inner", rows: DataFrame | None = None
    ) -> DataFrame:
        """Inner or left join with ``other``.

        If given, ``rows`` replaces the left side and should have the same keys.
        """
        rows = self._rows if rows is None else rows
        if not self._hot:
            return rows.join(other, self._key, how)
        num_salts = F.when(
            F.xxhash64(self._key).isin(self._hot), self._salts
        ).otherwise(1)
        row_hash = (
            F.hash(*rows.columns)
            if self._spread_by is None
            else F.hash(self._spread_by)
        )
        salted = rows.withColumn("_salt", F.pmod(row_hash, num_salts))
        replicated = other.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [self._key, "_salt"], how).drop("_salt")


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table's file size and row count are within the broadcast limits."""
    return (
        estimate_size_bytes(df) <= MAX_BROADCAST_BYTES
        and df.count() <= MAX_BROADCAST_ROWS
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    spread_by: Column | str,
    keys_of_rows: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` with a materialized ``lookup`` that has few rows per ``key``.

    The lookup table is broadcast if both its file size and row count are within the limits.
    Otherwise both sides are shuffled, and rows with a hot key are salted by ``spread_by``.
    Detecting hot keys takes one pass over ``rows``, or over the narrower ``keys_of_rows`` if given.
    """
    if can_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    keys_df = rows if keys_of_rows is None else keys_of_rows
    return Salted(keys_df, key, spread_by).join(lookup, how, rows)
