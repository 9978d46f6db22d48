"""Test spot signature extraction, and check matching against brute-force pairwise comparison."""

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
    add_conflicting_columns,
)
from webmart.llm import linking, queries
from webmart.llm.spot_signatures import (
    SpotSignatureConfig,
    fingerprint_documents,
    jaccard_similarity,
    match_fingerprints,
)
from webmart.llm.tables import read_corpus


def collect_signature_sets(docs, config=SpotSignatureConfig()) -> dict[int, set]:
    return {
        row.doc_id: set(row.signatures)
        for row in fingerprint_documents(docs, config).collect()
    }


def hash_chains(spark, *chains: str) -> set:
    return set(
        spark.range(1)
        .select(*(F.xxhash64(*map(F.lit, c.split())) for c in chains))
        .first()
    )


def test_chains_start_at_anchors_and_skip_stopwords(spark):
    docs = make_numbered_docs(
        spark, ["Rain fell on the old barn, and a dog of Tom barked."]
    )
    assert collect_signature_sets(docs) == {
        0: hash_chains(spark, "the old barn", "a dog tom", "of tom barked")
    }
    wide_config = SpotSignatureConfig(anchors=["on"], chain_length=3, distance=2)
    assert collect_signature_sets(docs, wide_config) == {
        0: hash_chains(spark, "on old and dog")
    }


def test_signatures_ignore_boilerplate_but_cover_long_tables(spark):
    article = prose(1) + " last words"
    table = " | ".join(f"cell{n}" for n in range(400))
    texts = [
        article,
        f"Home | Shop | Login\n{article.upper()}\nImprint",
        table,
        f"{table} end",
    ]
    signatures = collect_signature_sets(make_numbered_docs(spark, texts))
    assert signatures[0] == signatures[1]
    assert len(signatures[2]) > 50 and len(signatures[2] ^ signatures[3]) <= 3


def test_jaccard_similarity_applies_length_filter(spark):
    left, right = F.lit([1, 2]), F.lit([2, 3, 4, 5])
    actual = (
        spark.range(1)
        .select(*(jaccard_similarity(left, right, t) for t in (0, 0.5, 0.6)))
        .first()
    )
    assert tuple(actual) == (0.2, 0.2, 0.0)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_components_match_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(linking, "PIVOTS", 2)
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 8)
    texts = [replace_random_words(prose(n % 3), n % 17, seed=n) for n in range(150)]
    texts += [prose(5, word_count) for word_count in range(10, 200, 23)]
    docs = make_numbered_docs(spark, texts)
    expected = brute_force_components(
        collect_signature_sets(docs),
        lambda intersection, union: intersection / union >= threshold,
    )
    assert_same_rows(
        match_fingerprints(docs, threshold).drop("n_signatures"), expected.items()
    )


def test_corpus_components_match_brute_force(spark, store_dir):
    signatures = collect_signature_sets(read_corpus(spark, store_dir))
    components = brute_force_components(
        signatures, lambda intersection, union: 5 * intersection >= 4 * union
    )
    expected = [
        (doc_id, len(signatures[doc_id]), components[doc_id]) for doc_id in signatures
    ]
    assert_same_rows(queries.fingerprint_matches(spark, store_dir), expected)


def test_edge_case_fingerprints_depend_only_on_text(odd_docs):
    rows = fingerprint_documents(
        add_conflicting_columns(odd_docs, "signatures")
    ).collect()
    assert_conflicting_columns_preserved(rows)
    pairs = {((row.text or "").lower(), row.fingerprint) for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


def test_matching_handles_edge_case_rows(odd_docs):
    components = [1, 1, 3, 4, 4, 6, 7, 7, 7, 7, None, 1, -8, 2**62]
    assert_same_rows(
        match_fingerprints(odd_docs).drop("n_signatures"),
        [
            (row[0], component)
            for row, component in zip(EDGE_CASE_ROWS, components, strict=True)
        ],
    )


def test_empty_input_returns_no_matches(no_docs):
    assert match_fingerprints(no_docs).collect() == []
