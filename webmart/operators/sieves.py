"""Bloom filters that isolate the few rows needing a shuffle, so the rest can skip it.

Each filter is a bitmap of key hashes, stored as a table of 64-bit words. It has no false negatives,
and its size is bounded, so it can be broadcast. More keys only raise the false positive rate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.operators.joins import MAX_BROADCAST_ROWS
from webmart.runtime import materialize

_WORDS = MAX_BROADCAST_ROWS


def _word(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 6), F.lit(_WORDS))


def _bit_position(key_hash: Column) -> Column:
    return F.pmod(key_hash, F.lit(64)).cast("int")


def _build_filter_from_hashes(hashes: DataFrame) -> DataFrame:
    key_hash = F.col("hashed")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit_position(key_hash))
    words = hashes.groupBy(_word(key_hash).alias("_word"))
    return materialize(words.agg(F.bit_or(bit).alias("_bits")))


def build_bloom_filter(rows: DataFrame, key: str) -> DataFrame:
    """Build a materialized Bloom filter of the values of ``key``."""
    return _build_filter_from_hashes(rows.select(F.xxhash64(key).alias("hashed")))


def build_duplicate_bloom_filter(rows: DataFrame, key: str) -> DataFrame:
    """Build a materialized Bloom filter of duplicate ``key`` values. Only hashes are shuffled."""
    counts = rows.groupBy(F.xxhash64(key).alias("hashed")).count()
    return _build_filter_from_hashes(counts.filter(F.col("count") > 1))


def split_by_bloom_filter(
    rows: DataFrame, key: str, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` on ``key`` into possible matches and definite non-matches of the filter."""
    key_hash = F.xxhash64(key)
    words = F.broadcast(bloom_filter)
    same_word = _word(key_hash) == F.col("_word")
    is_set = F.getbit(F.coalesce("_bits", F.lit(0)), _bit_position(key_hash)) == 1
    # A semi join is pushed down to the scan, so other columns are computed only for matching rows.
    candidates = rows.join(words, same_word & is_set, "semi")
    return candidates, rows.join(words, same_word, "left").filter(~is_set).select(
        *rows.columns
    )
