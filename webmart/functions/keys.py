"""Surrogate keys and deterministic sampling.

Each surrogate key is a hash of the natural key, so facts and dimensions match without a lookup.
"""

from collections.abc import Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from webmart.schema import SESSION_ID_COLUMNS, TRAFFIC_SOURCE_COLUMNS


def surrogate_key(*columns: Column) -> Column:
    """Return the MD5 of ``columns`` joined by ``-``. Nulls propagate so quality checks catch them."""
    concat_args = [
        arg for column in columns for arg in (F.lit("-"), column.cast("string"))
    ]
    return F.md5(F.concat(*concat_args[1:]))


def session_key() -> Column:
    """Build a surrogate key from the visitor ID and session ID."""
    return surrogate_key(*map(F.col, SESSION_ID_COLUMNS))


def event_key() -> Column:
    """Build a surrogate key from the session ID columns, event timestamp and event name."""
    return surrogate_key(
        *map(F.col, (*SESSION_ID_COLUMNS, "event_timestamp", "event_name"))
    )


def traffic_source_key() -> Column:
    """Build a surrogate key from the cleaned source, medium and campaign."""
    return surrogate_key(*map(F.col, TRAFFIC_SOURCE_COLUMNS))


def content_hash(columns: Collection[str]) -> Column:
    """Aggregate rows into an order-independent checksum that accounts for duplicates and nulls."""
    return F.sum(F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28,0)"))


def hex_prefix_to_int(digest: Column, num_digits: int) -> Column:
    """Parse the first ``num_digits`` (at most 15) hex digits as a non-negative integer."""
    return F.conv(F.substring(digest, 1, num_digits), 16, 10).cast("bigint")


def weighted_choice(
    key: Column, choices: Sequence[tuple[Column, int]], seed: str
) -> Column:
    """Select one of the (value, positive weight) ``choices`` by hashing ``seed`` and ``key``.

    Unlike random sampling, the result is deterministic across runs, partitionings and task retries.
    Returns null for a null key.
    """
    hash_value = hex_prefix_to_int(surrogate_key(F.lit(seed), key), 8)
    values, weights = zip(*choices, strict=True)
    total_weight = sum(weights)
    thresholds = [
        (cum_weight * 16**8 + total_weight - 1) // total_weight
        for cum_weight in accumulate(weights)
    ]
    return F.coalesce(
        *(
            F.when(hash_value < threshold, value)
            for value, threshold in zip(values, thresholds)
        )
    )
