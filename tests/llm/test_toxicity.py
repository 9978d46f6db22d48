"""Test maximal segments against brute force, toxic passage detection and held-out accuracy.

The insults are nonsense words made up for the test.
"""

import math
import random
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    make_numbered_docs,
    prose,
    add_conflicting_columns,
)
from webmart.llm import queries, toxicity
from webmart.llm.segments import Gumbel, maximal_segments
from webmart.llm.tables import read_corpus
from webmart.runtime import create_literal_df

INSULTS = ["grolk", "snerd", "blarg"]


def reference_segments(scores: list[int], start: int, stop: int) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(start, stop) for b in range(a, stop)]
    best = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1] + 1]), s[0] - s[1]), default=None
    )
    if not best or (total := sum(scores[best[0] : best[1] + 1])) <= 0:
        return []
    left_segments = reference_segments(scores, start, best[0])
    return [
        *left_segments,
        (*best, total),
        *reference_segments(scores, best[1] + 1, stop),
    ]


def make_labels_df(spark, labels):
    return create_literal_df(spark, labels, {"doc_id": "bigint", "toxic": "int"})


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(6)
    toxic_texts = [
        " ".join(f"{prose(rng.random(), 20)} {rng.choice(INSULTS)}" for _ in range(3))
        for _ in range(40)
    ]
    near_duplicates = [
        replace_random_words(toxic_texts[0], 1, seed) + " dear gardener"
        for seed in range(20)
    ]
    texts = [*toxic_texts, *near_duplicates, *map(prose, range(300))]
    labels = [(n, int(n < 60)) for n in range(len(texts))] + [
        (None, 1),
        (70, None),
        (0, 0),
    ]
    return make_numbered_docs(spark, texts), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.fit_toxicity(*examples)


@given(st.lists(st.integers(-6, 6).filter(bool), max_size=14))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = maximal_segments(
        (prefix_sums[i], prefix_sums[i + 1]) for i in positive_indices
    )
    assert [
        (positive_indices[a], positive_indices[b], s) for a, b, s in segments
    ] == reference_segments(scores, 0, len(scores))


def test_surprise_is_negative_log_of_gumbel_tail_probability(spark):
    gumbel = Gumbel.fit(elements=99_999, segments=99, total_score=49)
    surprisal_df = spark.range(1).select(
        *(gumbel.surprise(F.lit(s), F.lit(1_000)) for s in (1, 900))
    )
    assert surprisal_df.first() == pytest.approx(
        (-math.log(1 - math.exp(-math.exp(-2))), 1_800)
    )


def test_near_duplicates_do_not_bias_lexicon(model):
    scores = dict(zip(model.lexicon.tokens.to_pylist(), model.lexicon.scores))
    assert set(sorted(scores, key=scores.get)[-3:]) == set(INSULTS)
    assert "gardener" not in scores and model.lexicon.neutral_score < 0


def test_finds_all_toxic_passages_in_long_text(spark, model):
    passages = ["GROLK, you snerd-blarg", "snerd and blarg, grolk"]
    clean_text = "İ 🌿 quiet words here. " * 5_000
    docs = make_numbered_docs(
        spark, [clean_text, f"{clean_text}{passages[0]}! {clean_text}{passages[1]}"]
    )
    clean, toxic = sorted(toxicity.score_toxicity(docs, model).collect())
    assert clean.score < 0.1 and clean.passages == []
    assert toxic.score > 0.9
    assert [
        toxic.text[passage.start : passage.end] for passage in toxic.passages
    ] == passages


def test_drops_toxic_row_and_keeps_edge_case_rows(spark, odd_docs, model):
    docs = add_conflicting_columns(odd_docs, "score", "scan")
    toxic_df = add_conflicting_columns(
        make_numbered_docs(spark, ["grolk snerd blarg"]), "score", "scan"
    )
    assert_same_rows(toxicity.drop_toxic(docs.union(toxic_df), model), docs)
    rows = toxicity.score_toxicity(docs, model).collect()
    assert_conflicting_columns_preserved(rows)
    (empty_text_score,) = {row.score for row in rows if not row.text}
    assert 0 < empty_text_score < 0.5


def test_fit_respects_max_labels(examples):
    assert len(toxicity.fit_toxicity(*examples, max_labels=1).lexicon.tokens) == 0


def test_model_without_labels_flags_nothing(spark, odd_docs, no_docs):
    empty_model = toxicity.fit_toxicity(no_docs, make_labels_df(spark, []))
    assert_same_rows(toxicity.drop_toxic(odd_docs, empty_model), odd_docs)
    assert toxicity.score_toxicity(no_docs, empty_model).collect() == []


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_precision_and_recall_exceed_90_percent(spark, busy_store_dir):
    rows = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, busy_store_dir).collect()
    }
    assert all(
        row.held_out == is_held_out(n) and 0 <= row.score <= 1
        for n, row in rows.items()
    )
    outcomes = [
        (label["toxic"], rows[label["doc_id"]].predicted)
        for label in pq.read_table(f"{busy_store_dir}/labels.parquet").to_pylist()
        if is_held_out(label["doc_id"])
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert true_pos > 0.9 * (true_pos + false_neg) and true_pos > 0.9 * (
        true_pos + false_pos
    )


def test_held_out_labels_do_not_leak_into_training(spark, store_dir, tmp_path):
    labels = pq.read_table(f"{store_dir}/labels.parquet").to_pylist()
    flipped = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    docs = read_corpus(spark, store_dir)
    models = (
        queries.train_toxicity_model(docs, data_dir)
        for data_dir in (store_dir, str(tmp_path))
    )
    assert_same_rows(
        *(toxicity.score_toxicity(docs, m).select("doc_id", "score") for m in models)
    )
