"""Sums, ranks and exact quantiles over groups that may be too large for one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmart.runtime import collect_bounded, create_literal_df, materialize

NUM_SALTS = 4096
# Histogram buckets per factor of e, which makes each bucket about 0.1% wide.
_BUCKET_DENSITY = 1024


def with_group_sum(
    df: DataFrame, keys: Sequence[str], value: Column, spread_by: Column, name: str
) -> DataFrame:
    """Add the sum of ``value`` over each row's group, or null if any key is null.

    Groups are salted by ``spread_by``, so only their partial sums are shuffled to a single task.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))
    sums = (
        salted.groupBy(*keys, "_salt")
        .agg(F.sum(value).alias(name))
        .withColumn(name, F.sum(name).over(Window.partitionBy(*keys)))
    )
    return salted.join(sums, [*keys, "_salt"], "left").select(*df.columns, name)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position``.

    Spark applies a limit of up to 1,000 before the shuffle, so large groups are truncated early.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a global 1-based row number, ``position``, without shuffling to a single partition."""
    # A global sort yields ordered partitions with consecutive ids, so each only needs an offset.
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_chunk": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        collect_bounded(sorted_df.groupBy("_chunk").agg(F.min("_id"), F.count("*")))
    )
    starts = accumulate((row_count for _, _, row_count in partition_stats), initial=1)
    offsets = create_literal_df(
        df.sparkSession,
        [
            (partition, start - first_id)
            for (partition, first_id, _), start in zip(partition_stats, starts)
        ],
        {"_chunk": "int", "_offset": "bigint"},
    )
    position = (F.col("_id") + F.col("_offset")).alias("position")
    return sorted_df.join(F.broadcast(offsets), "_chunk").select(*df.columns, position)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``column`` for each group with non-null values.

    ``percentile`` would hold each group's values in one task's memory. Instead, a histogram finds
    the narrow buckets containing the target positions, and only their distinct values are sorted.
    ``df`` is scanned twice and its keys must not be null.
    """
    value = F.col(column)
    count = F.col("_count")
    preceding_count = F.col("_before")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKET_DENSITY)
    bucketed = df.filter(value.isNotNull()).select(
        *keys, column, bucket.alias("_bucket")
    )
    contains_position = F.col("_position").between(
        preceding_count, preceding_count + count - 1
    )

    group_window = Window.partitionBy(*keys)
    exact_position = F.col("_quantile") * (F.col("_size") - 1)
    target_buckets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.count("*").alias("_count"))
        .withColumn("_size", F.sum(count).over(group_window))
        .withColumn(
            "_before", F.sum(count).over(group_window.orderBy("_bucket")) - count
        )
        .withColumn("_quantile", F.explode(F.lit(sorted(set(quantiles.values())))))
        .withColumn("_fraction", exact_position - F.floor(exact_position))
        .withColumn(
            "_position",
            F.explode(F.sequence(F.floor(exact_position), F.ceil(exact_position))),
        )
        .filter(contains_position)
    )

    bucket_window = Window.partitionBy(*keys, "_quantile", "_position").orderBy(column)
    bounding_values = (
        bucketed.join(target_buckets, [*keys, "_bucket"])
        .groupBy(*keys, "_quantile", "_position", "_fraction", "_before", column)
        .agg(F.count("*").alias("_count"))
        .withColumn(
            "_before", preceding_count + F.sum(count).over(bucket_window) - count
        )
        .filter(contains_position)
    )

    def interpolate(quantile: float) -> Column:
        is_target = F.col("_quantile") == quantile
        low = F.min(F.when(is_target, value))
        high = F.max(F.when(is_target, value))
        return low + (high - low) * F.max(F.when(is_target, F.col("_fraction")))

    return bounding_values.groupBy(*keys).agg(
        *(interpolate(quantile).alias(name) for name, quantile in quantiles.items())
    )
