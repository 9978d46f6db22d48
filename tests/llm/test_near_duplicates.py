"""Test near-duplicate groups against brute force, and check the sequential test's error rates."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    replace_random_words,
    brute_force_components,
    make_numbered_docs,
    prose,
    read_texts_by_id,
)
from webmart.llm import linking, queries
from webmart.llm.minhash import (
    MinHasher,
    SimilarityConfig,
    posterior_above,
    shingle_sets,
)
from webmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def reference_duplicate_groups(
    texts: dict[int, str], width: int, percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^ \t-\r]+", text.encode().lower())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {b" ".join(words[start : start + width]) for start in starts}
    components = brute_force_components(
        shingles, lambda intersection, union: 100 * intersection >= percent * union
    )
    return [(n, len(shingles[n]), components[n], components[n] == n) for n in shingles]


def test_posterior_matches_numerical_integration():
    grid = np.linspace(0, 1, 200_001)
    for num_matches in (10, 24, 32):
        density = grid**num_matches * (1 - grid) ** (32 - num_matches)
        expected = density[grid >= 0.8].sum() / density.sum()
        assert posterior_above(0.8, 32)[num_matches] == pytest.approx(
            expected, rel=1e-3
        )


@pytest.mark.parametrize(("shared", "least", "most"), [(160, 0.99, 1), (110, 0, 0.01)])
def test_sequential_test_keeps_similar_pairs_and_prunes_dissimilar_pairs(
    shared, least, most
):
    hasher = MinHasher(SimilarityConfig(threshold=0.8, miss_probability=1e-3))
    unions = np.random.default_rng(8).integers(0, 2**64, (500, 200), np.uint64)
    size = (200 + shared) // 2
    signatures = np.array(
        [hasher.signature(s) for u in unions for s in (u[:size], u[-size:])]
    )
    candidates, _ = hasher.plausible(
        signatures, np.arange(0, 1_000, 2), np.arange(1, 1_000, 2)
    )
    assert least <= len(candidates) / 500 <= most


def test_similarity_threshold_is_inclusive():
    hasher = MinHasher(SimilarityConfig(width=1, threshold=0.85))
    texts = [" ".join(map(str, range(num_words))) for num_words in (20, 17, 16)]
    original, at_threshold, below_threshold = shingle_sets(pa.array(texts), 1)
    assert hasher.is_link(original, at_threshold) and not hasher.is_link(
        original, below_threshold
    )


def test_corpus_groups_match_brute_force(spark, store_dir):
    expected = reference_duplicate_groups(
        read_texts_by_id(store_dir), width=3, percent=85
    )
    assert_same_rows(queries.near_duplicates(spark, store_dir), expected)


def test_finds_all_near_duplicates_in_large_buckets(
    spark, monkeypatch, settings, without_broadcasts
):
    monkeypatch.setattr(linking, "PIVOTS", 1)
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 16)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    texts = [replace_random_words(prose(1, 150), n % 7, seed=n) for n in range(300)]
    # Build a chain in which only adjacent texts match, so its ends are linked only transitively.
    for seed in range(30):
        texts.append(replace_random_words(texts[-1], 3, seed=-seed))
    expected = reference_duplicate_groups(dict(enumerate(texts)), width=5, percent=80)
    assert_same_rows(find_near_duplicates(make_numbered_docs(spark, texts)), expected)


def test_linking_one_duplicate_group_scales_linearly(spark):
    tile_sizes = []

    def link_all(tiles):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy(*linking.TILE_KEYS).count().collect()
        )
        return tiles.select(
            F.col("label").alias("src"), F.lit(0).cast("long").alias("dst")
        )

    postings = spark.range(20_000).select(
        F.col("id").alias("node"), F.lit(1).alias("bucket")
    )
    labels = linking.link_buckets(
        linking.drop_singleton_buckets(postings), link_all, F.lit(1)
    )
    assert [row["count"] for row in labels.groupBy("label").count().collect()] == [
        20_000
    ]
    assert (
        sum(tile_sizes) < 1.2 * 20_000 and max(tile_sizes) < 2 * linking.BLOCK_MEMBERS
    )


def test_assigns_group_to_every_edge_case_row(odd_docs):
    components = [1, 2, 3, 4, 4, 6, 7, 7, 7, 7, None, None, -8, 2**62]
    assert_same_rows(
        find_near_duplicates(odd_docs).drop("n_shingles"),
        [
            (row[0], min_id, row[0] == min_id)
            for row, min_id in zip(EDGE_CASE_ROWS, components, strict=True)
        ],
    )


def test_deduplication_keeps_one_row_per_group(odd_docs, without_broadcasts):
    rows = drop_near_duplicates(odd_docs).collect()
    assert_conflicting_columns_preserved(rows)
    expected = [
        row for index, row in enumerate(EDGE_CASE_ROWS) if index not in (4, 7, 9)
    ]
    assert_same_rows([(row.doc_id, row.text, row.source) for row in rows], expected)


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
