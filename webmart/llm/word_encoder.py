"""Encode each distinct word in a batch once, for tokenizers that discard whitespace.

For these tokenizers, a text's ids are the concatenated ids of its words, and most words in a batch
are duplicates.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from webmart.llm.batches import Words, counts_to_offsets, text_ranges

# Bytes of text whose words are deduplicated together. Larger chunks have a higher duplicate rate.
_WORD_DEDUP_BYTES = 18 * 2**20
_ENCODE_BATCH_SIZE = 32_768
_WHITESPACE_PROBE_TEXT = " It's  one\tWörd,\n\nthen 12 3 more . \r\n"
# Visible Latin characters, which all regex engines assign to the same character classes.
_LATIN_CHAR_RANGES = "!-~¡-ɏ"


def _encode_by_word(
    batches: Iterable[pa.Array], encode: Callable[[pa.Array], pa.LargeListArray]
) -> Iterator[pa.LargeListArray]:
    """Yield token ids for each batch of texts, passing each distinct word to ``encode`` once."""
    word_batches = [Words.of_texts(texts) for texts in batches]
    if not word_batches:
        return
    word_index = pa.concat_arrays(
        [words.distinct for words in word_batches]
    ).dictionary_encode()
    pa.default_memory_pool().release_unused()
    ids_by_word = encode(word_index.dictionary)
    start = 0
    for words in word_batches:
        ids = ids_by_word.take(word_index.indices.take(start + words.codes))
        offsets = ids.offsets.take(counts_to_offsets(words.per_text))
        yield pa.LargeListArray.from_arrays(offsets, ids.values)
        start += len(words.distinct)


def _iter_batches(strings: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
        yield strings[start : start + _ENCODE_BATCH_SIZE].to_numpy(zero_copy_only=False)


def encode_strings(
    encode: Callable[[str], list[int]], strings: pa.Array
) -> pa.LargeListArray:
    """Encode each string, collecting the ids in a typed array rather than as Python ints."""
    ids, offsets = array("I"), array("q", [0])
    for string in chain.from_iterable(_iter_batches(strings)):
        ids.fromlist(encode(string))
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


class _ByteLevelMapping(dict):
    """A lazily filled translation table from code points to their byte-level representation."""

    def __missing__(self, code_point: int) -> str:
        pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return self.setdefault(
            code_point, pre_tokenizer.pre_tokenize_str(chr(code_point))[0][0]
        )


class WordEncoder:
    """Produces the same ids as ``tokenizer``, whose pre-tokens are the matches of ``pattern``.

    The library spends far longer tracking a word's offsets than applying BPE merges. Latin words
    are therefore pre-tokenized here with the same pattern, and each distinct pre-token is passed
    directly to the BPE model.
    """

    def __init__(self, tokenizer: Tokenizer, pattern: str):
        self._tokenizer = tokenizer
        self._pattern = pattern
        special_patterns = (
            re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()
        )
        self._unusual = "|".join([f"[^{_LATIN_CHAR_RANGES}]", *special_patterns])

    @classmethod
    def if_suitable(cls, tokenizer: Tokenizer) -> "WordEncoder | None":
        """Return an encoder for ``tokenizer``, or None if it is unsupported.

        The tokenizer must pre-tokenize with a simple regex, and both must agree on a probe text.
        """
        if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
            return None
        match json.loads(tokenizer.pre_tokenizer.__getstate__()).get("pretokenizers"):
            case [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if (
                "(?" not in pattern
            ):
                encoder = cls(tokenizer, pattern)
                (probe_ids,) = next(
                    encoder.encode(pa.array([_WHITESPACE_PROBE_TEXT]))
                ).to_pylist()
                return (
                    encoder
                    if probe_ids == tokenizer.encode(_WHITESPACE_PROBE_TEXT).ids
                    else None
                )
        return None

    def _spaced_pieces(self, words: np.ndarray) -> pa.Array:
        normalized_text = self._tokenizer.normalizer.normalize_str(" ".join(words))
        normalized_words = pc.split_pattern(pa.array([normalized_text]), " ").flatten()
        return pc.replace_substring_regex(normalized_words, self._pattern, r"\0 ")

    def _merge(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        tokenize = self._tokenizer.model.tokenize
        byte_mapping = _ByteLevelMapping()

        def encode_pre_token(pre_token: str) -> list[int]:
            translated = (
                pre_token if pre_token.isascii() else pre_token.translate(byte_mapping)
            )
            return [token.id for token in tokenize(translated)]

        return encode_strings(encode_pre_token, pre_tokens)

    def _encode_distinct(self, words: pa.Array) -> pa.LargeListArray:
        needs_fallback = pc.match_substring_regex(words, self._unusual)
        latin_batches = _iter_batches(words.filter(pc.invert(needs_fallback)))
        latin_ids = _encode_by_word(
            map(self._spaced_pieces, latin_batches), self._merge
        )
        fallback_ids = encode_strings(
            lambda w: self._tokenizer.encode(w).ids, words.filter(needs_fallback)
        )
        inverse_order = np.argsort(
            pc.sort_indices(needs_fallback).to_numpy(), kind="stable"
        )
        return pa.concat_arrays([*latin_ids, fallback_ids]).take(inverse_order)

    def encode(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        """Yield the token ids of each text, one batch of texts at a time."""
        for row_range in text_ranges(texts, _WORD_DEDUP_BYTES):
            chunk = texts[row_range]
            yield from _encode_by_word(
                (chunk[batch] for batch in text_ranges(chunk)), self._encode_distinct
            )
