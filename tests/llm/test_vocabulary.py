"""Test a tiktoken rank file against the same vocabulary loaded with the tokenizers library."""

import pickle

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from webmart.llm.vocabulary import load_vocabulary

MARKERS = ["[INST]", "</s>", "«turn»"]
PIECES = [*MARKERS, "<|endoftext|>", *" \n\t\0 é語🌿'.7", "  ", "'s", "word", " the"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=30).map("".join)


@pytest.fixture(scope="module")
def ranks():
    return load_vocabulary("byte_bpe_50k.tiktoken").with_special_strings(MARKERS)


@pytest.fixture(scope="module")
def tracked():
    return load_vocabulary("byte_bpe_50k.json").with_special_strings(MARKERS)


def tokens(encoding) -> list[tuple[int, int, int]]:
    return list(
        zip(encoding.ids.tolist(), encoding.starts.tolist(), encoding.ends.tolist())
    )


@settings(deadline=None, max_examples=500, database=None)
@given(TEXTS)
def test_rank_file_offsets_match_tokenizers_library(ranks, tracked, text):
    actual = ranks.encode_with_offsets(text)
    expected = tracked.encode_with_offsets(text)
    assert tokens(actual) == tokens(expected)
    assert expected.unbound[actual.unbound].all()
    assert ranks.decode(actual.ids.tolist()) == text
    assert next(ranks.encode(pa.array([text]))).to_pylist() == [expected.ids.tolist()]


@pytest.mark.parametrize("length", [1_023, 1_024, 1_025, 1_026, 2_048, 2_049])
@pytest.mark.parametrize("after", ["", "x", " x"])
def test_whitespace_tokens_match_at_stride_boundaries(ranks, tracked, length, after):
    text = "a" + "\n" * length + after
    assert tokens(ranks.encode_with_offsets(text)) == tokens(
        tracked.encode_with_offsets(text)
    )


@pytest.mark.parametrize("unit", [" ", "a", "7", "-"])
def test_long_character_run_round_trips(ranks, unit):
    text = unit * 1_100_000 + "x"
    encoding = ranks.encode_with_offsets(text)
    assert (
        encoding.ends[-1] == len(text) and ranks.decode(encoding.ids.tolist()) == text
    )


def test_multilingual_rank_file_provides_offsets():
    encoding = load_vocabulary("byte_bpe_multi_50k.tiktoken").encode_with_offsets(
        "für 語 🌿"
    )
    assert (encoding.starts[0], encoding.ends[-1]) == (0, 7)


def test_special_tokens_survive_pickling_without_duplicates(ranks):
    unpickled = pickle.loads(pickle.dumps(ranks.with_special_strings(MARKERS)))
    assert unpickled.special_strings() == ["<|endoftext|>", *MARKERS]


def test_rejects_unknown_file_extension():
    with pytest.raises(ValueError, match="ends in"):
        load_vocabulary("vocabulary.txt")
