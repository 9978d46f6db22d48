"""Test packing against a best-fit reference, and tokenization against the tokenizer's library."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    read_texts_by_id,
    add_conflicting_columns,
)
from webmart.llm import packing, queries, vocabulary
from webmart.runtime import create_literal_df


@pytest.fixture(scope="module")
def words():
    return vocabulary.load_vocabulary(queries.TRAINING_VOCABULARY)


@pytest.fixture(scope="module")
def encode(plain_encoder):
    return plain_encoder(queries.TRAINING_VOCABULARY)


def encode_texts(tokenizer: vocabulary.Vocabulary, texts: list[str]) -> list[list[int]]:
    return pa.chunked_array(tokenizer.encode(pa.array(texts))).to_pylist()


def reference_best_fit(lengths, capacity, max_open_bins):
    bin_loads, open_bins = [], []
    for length in lengths:
        candidates = [
            bin_id for bin_id in open_bins if bin_loads[bin_id] + length <= capacity
        ]
        if candidates:
            bin_id = max(candidates, key=bin_loads.__getitem__)
            open_bins.remove(bin_id)
        else:
            if len(open_bins) == max_open_bins and length < capacity:
                open_bins.remove(max(open_bins, key=bin_loads.__getitem__))
            bin_id = len(bin_loads)
            bin_loads.append(0)
        yield bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += length
        if bin_loads[bin_id] < capacity:
            open_bins.append(bin_id)


def reference_pieces(doc_id, text, encode, capacity=2_048):
    token_ids = np.array([*encode(text or ""), 0], "<u4")
    for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
        piece_tokens = token_ids[start : start + capacity]
        yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def sequence_lengths(packed_pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    return list(end_offsets.values())


@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 4))
def test_open_bins_match_reference_best_fit(lengths, limit):
    bins = packing.OpenBins(12, limit)
    assert [bins.place(length) for length in lengths] == list(
        reference_best_fit(lengths, 12, limit)
    )


def test_closes_fullest_bin_first():
    bins = packing.OpenBins(10, limit=2)
    assert [bins.place(n) for n in (6, 9, 7, 1, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
    ]


edge_case_fragments = st.sampled_from(
    [*" \t\n\r'sΣİ1\u0301\u00a0\x1c", "<|endoftext|>", "<|", "word"]
)


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(edge_case_fragments | st.text(max_size=3)).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(words, encode, texts):
    assert encode_texts(words, texts) == [encode(text) for text in texts]


def test_latin_character_tokenization_matches_library(words, encode):
    texts = [f"{c} a{c}b 1{c}. '{c}{c}s" for c in map(chr, range(0x300))]
    assert encode_texts(words, texts) == [encode(text) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_whitespace_preserving_tokenizers_encode_full_texts(plain_encoder, name):
    texts = ["", " two  words\n", "🌿"]
    actual = encode_texts(vocabulary.load_vocabulary(name), texts)
    assert actual == [plain_encoder(name)(text) for text in texts]


def test_corpus_packing_is_lossless_and_near_optimal(spark, store_dir, encode):
    packed_pieces = queries.packed_sequences(spark, store_dir).collect()
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for doc_id, text in read_texts_by_id(store_dir).items()
        for *metadata, token_bytes in reference_pieces(doc_id, text, encode)
    ]
    assert_same_rows([piece[:5] for piece in packed_pieces], expected)
    lengths = sequence_lengths(packed_pieces)
    assert max(lengths) <= 2_048
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 2_048)


def test_edge_case_documents_round_trip_through_packing(odd_docs, words, encode):
    pieces_df = add_conflicting_columns(
        packing.split_into_pieces(odd_docs, words, capacity=64), "stream", "offset"
    )
    packed_df = packing.pack_pieces(
        pieces_df, capacity=64, open_bins=3, stream_pieces=500
    )
    packed_pieces = packed_df.collect()
    assert_conflicting_columns_preserved(packed_pieces)

    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        sequence_lengths(packed_pieces)
    )
    assert_same_rows(
        [
            (*p[:4], bytes(sequences[p.sequence_id][4 * p.offset :][: 4 * p.length]))
            for p in packed_pieces
        ],
        [
            piece
            for doc_id, text, _ in EDGE_CASE_ROWS
            for piece in reference_pieces(doc_id, text, encode, 64)
        ],
    )


def test_packs_in_input_order_without_lookahead(spark):
    lengths = random.Random(1).choices(range(1, 21), k=300)
    pieces_df = create_literal_df(
        spark, enumerate(lengths), {"number": "int", "length": "bigint"}
    )
    packed_pieces = sorted(
        packing.pack_pieces(pieces_df, capacity=20, open_bins=4, lookahead=1).collect()
    )
    assert [piece[2:] for piece in packed_pieces] == list(
        reference_best_fit(lengths, 20, 4)
    )


def test_rejects_oversized_piece(spark):
    with pytest.raises(Exception, match="length 9 cannot be packed"):
        packing.pack_pieces(
            create_literal_df(spark, [(9,)], {"length": "int"}), capacity=8
        ).collect()


def test_empty_input_returns_no_sequences(no_docs):
    assert queries.build_packing_plan(no_docs).collect() == []
