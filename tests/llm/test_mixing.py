"""Test the mixing exponent against its targets, and sampled mixtures against token budgets."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    read_texts_by_id,
    add_conflicting_columns,
)
from webmart.llm import mixing, queries
from webmart.llm.vocabulary import load_vocabulary
from webmart.runtime import create_literal_df

TOKENS = np.array([9_000, 900, 100])


def entropy(weights: np.ndarray) -> float:
    return -weights @ np.log(weights)


@pytest.fixture(scope="module")
def sizes(spark):
    rng = random.Random(4)
    sources = ["web"] * 3_000 + ["books"] * 400 + [None] * 100
    rows = [(key, source, rng.randint(1, 40)) for key, source in enumerate(sources)]
    return create_literal_df(
        spark, rows, {"key": "bigint", "source": "string", "n_tokens": "bigint"}
    )


def collect_mixture_sample(sizes, **options) -> list:
    sampled_df = mixing.sample_mixture(
        sizes, mixing.plan_mixture(sizes, **options), F.col("key")
    )
    return sorted(sampled_df.collect(), key=lambda row: row.position)


def tokens_by_source(rows) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row.source] += row.n_tokens
    return totals


@pytest.mark.parametrize("flattening", [0, 0.3, 1])
def test_exponent_achieves_target_entropy(flattening):
    exponent = mixing.solve_exponent(TOKENS, 10_000, flattening, max_epochs=100)
    target = (1 - flattening) * entropy(TOKENS / 10_000) + flattening * np.log(3)
    assert entropy(mixing.tempered_weights(TOKENS, exponent)) == pytest.approx(target)


def test_max_epochs_constrains_exponent():
    weights = mixing.tempered_weights(
        TOKENS, mixing.solve_exponent(TOKENS, 10_000, 1, 2.5)
    )
    assert (10_000 * weights / TOKENS).max() == pytest.approx(2.5)
    with pytest.raises(ValueError, match="does not fit"):
        mixing.solve_exponent(TOKENS, 30_000, 1, 2.5)


def test_sources_meet_token_budgets_with_balanced_epochs(sizes):
    rows = collect_mixture_sample(sizes, token_budget=50_000)
    available_tokens = tokens_by_source(sizes.collect())
    token_counts = np.array(list(available_tokens.values()))
    exponent = mixing.solve_exponent(token_counts, 50_000, 0.75, 4)
    budgets = dict(
        zip(available_tokens, 50_000 * mixing.tempered_weights(token_counts, exponent))
    )
    assert tokens_by_source(rows) == pytest.approx(budgets, abs=21)

    epochs_by_doc = defaultdict(list)
    for row in rows:
        epochs_by_doc[row.source, row.key].append(row.epoch)
    for (source, _), epochs in epochs_by_doc.items():
        assert epochs == list(range(len(epochs)))
        assert (
            abs(len(epochs) - budgets[source] / available_tokens[source]) <= 1
            and len(epochs) <= 4
        )

    first_half = tokens_by_source(row for row in rows if row.position < 0.5)
    assert first_half == pytest.approx(
        {s: budget / 2 for s, budget in budgets.items()}, rel=0.15
    )
    first_epoch, second_epoch = (
        [r.key for r in rows if (r.source, r.epoch) == (None, n)] for n in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_sample_depends_on_seed_but_not_partitioning(sizes):
    assert (
        collect_mixture_sample(sizes.repartition(7))
        == collect_mixture_sample(sizes)
        != collect_mixture_sample(sizes, seed=1)
    )


def test_corpus_mixture_flattens_weights_and_preserves_token_total(
    spark, store_dir, plain_encoder
):
    encode = plain_encoder(queries.TRAINING_VOCABULARY)
    token_counts = {
        doc_id: len(encode(text)) + 1
        for doc_id, text in read_texts_by_id(store_dir).items()
    }
    rows = queries.source_mixture(spark, store_dir).collect()
    assert all(row.n_tokens == token_counts[row.doc_id] for row in rows)
    assert 0 < rows[0].exponent < 1 and any(row.epoch for row in rows)
    budgets = {row.source: row.weight * sum(token_counts.values()) for row in rows}
    assert tokens_by_source(rows) == pytest.approx(
        budgets, abs=max(token_counts.values()) / 2 + 1
    )


def test_two_epochs_without_flattening_sample_each_edge_case_row_twice(odd_docs):
    docs = add_conflicting_columns(odd_docs, "epoch", "blocks")
    sizes = mixing.document_sizes(docs, load_vocabulary(queries.TRAINING_VOCABULARY))
    budget = 2 * sum(row.n_tokens for row in sizes.collect())
    rows = mixing.sample_mixture(
        docs, mixing.plan_mixture(sizes, budget, flattening=0)
    ).collect()
    assert_conflicting_columns_preserved(rows)
    assert_same_rows(
        [(row.doc_id, row.text, row.source, row.epoch) for row in rows],
        [(*row, epoch) for row in EDGE_CASE_ROWS for epoch in (0, 1)],
    )


def test_empty_input_returns_empty_mixture(no_docs):
    sizes = mixing.document_sizes(no_docs, load_vocabulary(queries.TRAINING_VOCABULARY))
    assert mixing.sample_mixture(no_docs, mixing.plan_mixture(sizes)).collect() == []
