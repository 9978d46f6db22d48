"""Balanced, consistent sharding with a lookup table (Maglev hashing; Eisenbud et al., 2016).

Each shard has its own permutation of the table's slots, and shards take turns claiming their first
unassigned slot. Slot counts of equally weighted shards therefore differ by at most one, and adding
or removing a shard moves few rows between the others.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.llm.frames import nest_columns, unnest_columns
from webmart.llm.primes import next_prime
from webmart.runtime import create_literal_df

TABLE_SIZE = 65_537
# Caps the broadcast size while still allowing 100 slots each for 20,000 shards.
MAX_TABLE_SIZE = 2**21

Shards = Sequence[str] | Mapping[str, float]


def make_shard_names(count: int) -> list[str]:
    """Generate ``count`` shard names. Existing names stay stable when the count changes."""
    return [f"shard-{index:05d}" for index in range(count)]


def preferences(shard: str, table_size: int) -> Iterator[int]:
    """Return all slots in the preference order of ``shard``. ``table_size`` must be prime."""
    offset = xxhash.xxh64_intdigest(shard.encode(), seed=1) % table_size
    skip = xxhash.xxh64_intdigest(shard.encode(), seed=2) % (table_size - 1) + 1
    return ((offset + i * skip) % table_size for i in range(table_size))


def build_lookup_table(shards: Shards, table_size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard lookup table.

    ``shards`` is a sequence of names or a mapping of names to weights. Slots are assigned in
    proportion to weight. Ties are broken by name, so the result does not depend on input order.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not weights or len(weights) < len(shards) or min(weights.values()) <= 0:
        raise ValueError("Shards need different names and positive weights.")
    if (
        not len(weights) <= table_size <= MAX_TABLE_SIZE
        or next_prime(table_size) != table_size
    ):
        raise ValueError(
            f"The table size must be a prime from {len(weights)} to {MAX_TABLE_SIZE}."
        )

    slot_preferences = {shard: preferences(shard, table_size) for shard in weights}
    heap = [(0.0, shard) for shard in sorted(weights)]
    table = [None] * table_size
    for _ in range(table_size):
        priority, shard = heap[0]
        table[next(slot for slot in slot_preferences[shard] if table[slot] is None)] = (
            shard
        )
        heapq.heapreplace(heap, (priority + 1 / weights[shard], shard))
    return table


def assign_shards(
    docs: DataFrame, shards: Shards, table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    The slot is a hash of ``doc_id``, so editing a document's text does not change its shard. Rows
    with duplicate ids are all kept and go to the same shard. If the id is null, the full text is
    hashed instead, even when null or empty. Existing ``slot`` and ``shard`` columns are overwritten
    and all others are preserved. Keep ``table_size`` fixed when the shards change, or nearly all
    rows will be reassigned.
    """
    slots = enumerate(build_lookup_table(shards, table_size))
    lookup = create_literal_df(
        docs.sparkSession, slots, {"slot": "bigint", "shard": "string"}
    )
    shard_key = F.coalesce(F.col("doc_id").cast("string"), F.col("text"))
    hashed = nest_columns(docs, slot=F.pmod(F.xxhash64(shard_key), F.lit(table_size)))
    return unnest_columns(
        hashed.join(F.broadcast(lookup), "slot", "left"), "slot", "shard"
    )


def write_shards(
    docs: DataFrame, path: str, shards: Shards, table_size: int = TABLE_SIZE
) -> DataFrame:
    """Write the output of ``assign_shards`` to the new directory ``path`` and read it back.

    Each non-empty shard becomes a ``shard=<name>`` partition. Large shards are split across tasks,
    with one file per task. Empty input produces an empty directory.
    """
    sharded = assign_shards(docs, shards, table_size)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
