"""Count shared groups with a tiled sparse matrix product that emits only selected item pairs."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.operators.rows import union_by_name

# Target number of membership rows per task from each side.
BLOCK_ROWS = 1_000_000

# Takes an item's size and its partners' sizes and shared group counts, ordered by partner id.
# Returns an index array or boolean mask of the partners to keep.
OverlapSelector = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def find_overlaps(
    queries: DataFrame, targets: DataFrame, selector: OverlapSelector
) -> DataFrame:
    """Count ``shared`` groups between each query ``id`` and its selected targets (``other_id``).

    Both inputs must be materialized, with one row per ``id`` and numeric ``group``, plus the item's
    ``size``. ``selector`` sees one block of targets at a time. Intermediate counts stay local to
    the task, and each tile receives only the groups present in both of its blocks.
    """

    def multiply_tile(tile: pa.Table) -> pa.Table:
        query_rows = tile.filter(tile["asks"]).sort_by("id")
        target_rows = tile.filter(tile["asks"].is_null()).sort_by("group")
        target_ids, first_indices, target_indices = np.unique(
            target_rows["id"], return_index=True, return_inverse=True
        )
        target_indices, target_sizes = (
            target_indices.astype(np.int32),
            target_rows["size"].to_numpy()[first_indices],
        )
        spans = np.column_stack(
            [
                np.searchsorted(target_rows["group"], query_rows["group"], side)
                for side in ("left", "right")
            ]
        )
        query_ids, offsets = np.unique(query_rows["id"], return_index=True)
        query_items = zip(
            query_ids,
            query_rows["size"].to_numpy()[offsets],
            np.split(spans, offsets[1:]),
        )
        overlaps = []
        for query_id, query_size, group_spans in query_items:
            matches = np.concatenate(
                [target_indices[start:stop] for start, stop in group_spans.tolist()]
            )
            partners, shared = np.unique(matches, return_counts=True)
            selected = selector(query_size, target_sizes[partners], shared)
            overlaps.append(
                np.broadcast_arrays(
                    query_id, target_ids[partners[selected]], shared[selected]
                )
            )
        return pa.table(list(np.hstack(overlaps)), ["id", "other_id", "shared"])

    def assign_blocks(df: DataFrame, name: str, min_blocks: int) -> DataFrame:
        num_blocks = max(min_blocks, math.ceil(df.count() / BLOCK_ROWS))
        return df.select(
            "group", "id", "size", F.pmod(F.xxhash64("id"), num_blocks).alias(name)
        )

    def replicate_to_tiles(df: DataFrame, other: DataFrame) -> DataFrame:
        return df.join(other.drop("id", "size").distinct(), "group")

    spark = queries.sparkSession
    tile_keys = ("query_block", "target_block")
    # Tiles are small but CPU-intensive, so AQE must not coalesce the partitions.
    num_partitions = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    left = assign_blocks(queries, "query_block", spark.sparkContext.defaultParallelism)
    right = assign_blocks(targets, "target_block", 1)
    return (
        union_by_name(
            [
                replicate_to_tiles(left, right).withColumn("asks", F.lit(True)),
                replicate_to_tiles(right, left),
            ]
        )
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(multiply_tile, "id bigint, other_id bigint, shared bigint")
    )
