"""Test chunked token counts against encoding each text in a single pass."""

import random

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_numbered_docs, prose, read_texts_by_id
from webmart.llm import queries
from webmart.llm.token_counts import count_tokens
from webmart.llm.vocabulary import load_vocabulary

PIECES = queries.COUNTING_VOCABULARY


@pytest.mark.parametrize(
    "name", [PIECES, "byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "word_bpe_49k.json"]
)
def test_chunked_counts_match_full_text_counts(spark, plain_encoder, name):
    rng = random.Random(5)
    fragments = [
        *" \n\ta1'é🌿𝔘語▁-",
        "e\u0301",
        "ab",
        " the",
        "'ll",
        "<|endoftext|>",
        "</s>",
    ]
    texts = [
        "".join(
            rng.choice(fragments) * rng.choice([1, 1, 1, 2, 7, 40]) for _ in range(60)
        )
        for _ in range(300)
    ]
    texts += [prose(1)[:length] for length in range(60, 200)]
    counts_df = count_tokens(
        make_numbered_docs(spark, texts), load_vocabulary(name), 64, overlap_chars=48
    )
    encode = plain_encoder(name.replace(".tiktoken", ".json"))
    assert [row.n_tokens for row in sorted(counts_df.collect())] == [
        len(encode(t)) for t in texts
    ]


def test_overlap_grows_only_when_chunks_cannot_be_merged(spark, plain_encoder):
    texts = ["short", prose(1), "x" + " " * 3_000]
    rows = sorted(
        count_tokens(
            make_numbered_docs(spark, texts), load_vocabulary(PIECES), 99, 32
        ).collect()
    )
    assert [row.n_tokens for row in rows] == [
        len(plain_encoder(PIECES)(text)) for text in texts
    ]
    assert rows[0].overlap == 0 and rows[1].overlap == 32 and rows[2].overlap > 32


def test_corpus_counts_match_reference_tokenizer(spark, store_dir, plain_encoder):
    texts = read_texts_by_id(store_dir)
    encode = plain_encoder(PIECES)
    counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.token_counts(spark, store_dir).drop("overlap"),
        [(*row, row[2] > 4_096) for row in counts],
    )


def test_counts_every_edge_case_row(odd_docs, plain_encoder):
    encode = plain_encoder(PIECES)
    texts = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS]
    assert_same_rows(
        count_tokens(odd_docs.union(odd_docs), load_vocabulary(PIECES)).drop("overlap"),
        [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts] * 2,
    )


def test_empty_input_returns_no_counts(no_docs):
    assert count_tokens(no_docs, load_vocabulary(PIECES)).collect() == []
