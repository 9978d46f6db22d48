"""Near-duplicate detection: MinHash LSH, a sequential Bayesian test, then exact verification.

Candidate pairs are generated only within a task, one bounded tile of a bucket at a time. The first
pass filters on signatures alone. Text is joined only to documents that still have a candidate
match. The second pass verifies pairs on their full shingle sets and emits just enough edges to span
each group.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.llm.batches import (
    bounded_ranges,
    group_ends,
    apply_text_udf,
    concat_ranges,
    text_ranges,
    rebatch_by_group,
)
from webmart.llm.frames import nest_columns, digest, unnest_columns, sanitize_text
from webmart.llm.linking import (
    TILE_KEYS,
    distinct_texts,
    link_buckets,
    drop_singleton_buckets,
    text_groups,
    add_component_id,
)
from webmart.llm.minhash import MinHasher, SimilarityConfig, shingle_sets
from webmart.operators.joins import lookup_join
from webmart.runtime import materialize, release, transient_steps

_PAIR_BATCH_SIZE = 32_768
# When sizing blocks, a document counts as one member per this many shingles.
_MEMBER_SHINGLES = 4_096

Batches = Iterator[pa.RecordBatch]


def _compute_sketches(docs: DataFrame, hasher: MinHasher) -> DataFrame:
    """Materialize each document's ``doc_id``, ``node``, ``n_shingles`` and ``signature``."""

    def sketch_batch(texts: pa.Array) -> pa.StructArray:
        shingles = shingle_sets(texts, hasher.width)
        sizes = pa.array(map(len, shingles), pa.int64())
        signatures = pa.array(map(hasher.signature, shingles), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(
            [sizes, signatures], ["n_shingles", "signature"]
        )

    sketch = apply_text_udf(
        sketch_batch, "n_shingles bigint, signature array<bigint>", sanitize_text()
    )
    sketches = docs.select(
        "doc_id", digest(sanitize_text()).alias("node"), sketch.alias("sketch")
    )
    return materialize(sketches.select("doc_id", "node", "sketch.*"))


def _encode_labels(tiles: pa.RecordBatch) -> np.ndarray:
    return tiles["label"].dictionary_encode().indices.to_numpy().copy()


def _candidate_pairs(
    hasher: MinHasher, tiles: pa.RecordBatch, labels: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs that share a tile, differ in ``labels`` and pass the sequential test.

    A pair is emitted only for its first matching band. Callers may merge ``labels`` in place while
    iterating.
    """
    signatures = (
        tiles["signature"].flatten().to_numpy().reshape(len(tiles), hasher.bands)
    )
    band, size, first_block, second_block = (
        tiles[column].to_numpy()
        for column in ("band", "n_shingles", "first_block", "second_block")
    )
    rows = np.arange(len(tiles))
    right_starts = np.where(
        first_block == second_block, rows + 1, group_ends(tiles, (*TILE_KEYS, "block"))
    )
    pair_counts = group_ends(tiles, TILE_KEYS) - right_starts
    for chunk in bounded_ranges(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(rows[chunk], pair_counts[chunk])
        right = concat_ranges(right_starts[chunk], pair_counts[chunk])
        smaller = np.minimum(size[left], size[right])
        larger = np.maximum(size[left], size[right])
        is_candidate = (labels[left] != labels[right]) & hasher.reaches(smaller, larger)
        left = left[is_candidate]
        right = right[is_candidate]
        is_first_band = (signatures[left] == signatures[right]).argmax(axis=1) == band[
            left
        ]
        yield hasher.plausible(signatures, left[is_first_band], right[is_first_band])


def _filter_candidates(hasher: MinHasher, batches: Batches) -> Batches:
    for tiles in rebatch_by_group(batches, TILE_KEYS):
        has_candidate = np.zeros(len(tiles), bool)
        for left, right in _candidate_pairs(hasher, tiles, _encode_labels(tiles)):
            has_candidate[left] = has_candidate[right] = True
        yield tiles.filter(has_candidate)


def _verify_candidates(hasher: MinHasher, batches: Batches) -> Batches:
    for tiles in rebatch_by_group(batches, TILE_KEYS):
        texts, labels, edges = tiles["text"], _encode_labels(tiles), []
        shingles = [
            s
            for rows in text_ranges(texts)
            for s in shingle_sets(texts[rows], hasher.width)
        ]
        for left, right in _candidate_pairs(hasher, tiles, labels):
            for i, j in zip(left.tolist(), right.tolist()):
                if labels[i] != labels[j] and hasher.is_link(shingles[i], shingles[j]):
                    labels[labels == labels[j]] = labels[i]
                    edges.append((i, j))
        endpoints = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            [tiles["label"].take(idx) for idx in endpoints], ["src", "dst"]
        )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "block", "node")


def _join_by_text(
    docs: DataFrame, sketches: DataFrame, lookup: DataFrame, how: str
) -> DataFrame:
    keyed = nest_columns(docs, node=digest(sanitize_text()))
    return lookup_join(
        keyed, lookup, "node", how, spread_by="row.doc_id", keys_of_rows=sketches
    )


def _find_duplicate_groups(
    docs: DataFrame, sketches: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return the materialized ``text_groups`` of exact and near duplicates."""
    with transient_steps(docs.sparkSession) as keep:
        nodes = distinct_texts(
            sketches.filter(F.col("n_shingles") > 0), "n_shingles", "signature"
        )
        bands = nodes.select(
            "node", "n_shingles", F.posexplode("signature").alias("band", "key")
        )
        members = drop_singleton_buckets(
            bands.withColumn("bucket", F.xxhash64("band", "key")).drop("key")
        )
        candidate_nodes = materialize(members.select("node").distinct())
        signatures = materialize(
            lookup_join(
                nodes.select("node", "signature"),
                candidate_nodes,
                "node",
                "inner",
                spread_by="node",
            )
        )
        candidate_docs = _join_by_text(docs, sketches, candidate_nodes, "inner")
        texts = materialize(
            candidate_docs.select(
                "node", sanitize_text("row.text").alias("text")
            ).distinct()
        )

        def verify(tiles: DataFrame) -> DataFrame:
            with_signatures = _repartition_by_tile(tiles.join(signatures, "node"))
            filtered = with_signatures.mapInArrow(
                partial(_filter_candidates, hasher), with_signatures.schema
            )
            with_text = _repartition_by_tile(filtered.join(texts, "node"))
            return with_text.mapInArrow(
                partial(_verify_candidates, hasher), "src binary, dst binary"
            )

        labels = link_buckets(
            members, verify, F.ceil(F.col("n_shingles") / _MEMBER_SHINGLES)
        )
        return keep(text_groups(nodes, labels))


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the document's connected component, and rows with that id
    are kept. Every match is verified on the full shingle sets of the untruncated texts.

    Null texts and texts without words never match. All rows are returned. Matching uses only the
    text, even for rows that share an id, and duplicate rows get the same result. A row with a null
    id is kept only if all ids in its group are null. Other columns are not read.
    """
    hasher = MinHasher(config)
    sketches = _compute_sketches(docs, hasher)
    labelled = add_component_id(
        sketches, _find_duplicate_groups(docs, sketches, hasher)
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return labelled.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one unchanged row per ``find_near_duplicates`` group.

    The row with the smallest id is kept. Ties, including groups with only null ids, are broken by a
    hash of the row. Texts without words belong to no group, so all such rows are kept.
    """
    hasher = MinHasher(config)
    sketches = _compute_sketches(docs, hasher)
    groups = _find_duplicate_groups(docs, sketches, hasher)
    is_canonical = (F.col("node") == F.col("first_node")) & F.expr(
        "row.doc_id <=> component_id"
    )
    is_ungrouped = F.col("first_node").isNull()
    joined = _join_by_text(docs, sketches, groups, "left")
    duplicate_keys = (
        sketches.groupBy("node", "doc_id").count().filter(F.col("count") > 1)
    )
    has_duplicate_keys = not duplicate_keys.isEmpty()
    release(sketches)
    if not has_duplicate_keys:
        return unnest_columns(joined.filter(is_ungrouped | is_canonical))

    # A filter cannot distinguish rows with the same id and text, so deduplicate in a second pass.
    canonical_row = F.min_by("row", digest(F.to_json("row"))).alias("row")
    deduplicated = joined.filter(is_canonical).groupBy("node").agg(canonical_row)
    return unnest_columns(joined.filter(is_ungrouped)).union(
        unnest_columns(deduplicated)
    )
