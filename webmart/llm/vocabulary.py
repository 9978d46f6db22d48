"""A common interface for pretrained sentencepiece, tokenizers and tiktoken files.

The tokenizer file is read on the driver and serialized with the job. Each task loads it once. Texts
are encoded in full, without BOS/EOS tokens, truncation or padding.
"""

import base64
import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column

from webmart.llm.batches import counts_to_offsets, apply_batch_udf, text_ranges
from webmart.llm.word_encoder import WordEncoder, encode_strings

# Pre-tokenization pattern for byte-level vocabularies. The second-to-last alternative is equivalent
# to \s+(?!\S), but matches in chunks so that a very long whitespace run cannot overflow the stack.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{1024})*\s{1,1024}(?!\S)|\s+"
)


@dataclass(frozen=True)
class Encoding:
    """The token ids of one text, with their offsets in code points.

    ``unbound`` flags the tokens at pre-tokenization boundaries, from which word splitting does not
    depend on the preceding text.
    """

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    unbound: np.ndarray

    @classmethod
    def of(
        cls, ids: list[int], spans: list[tuple[int, int]], is_boundary: np.ndarray
    ) -> "Encoding":
        return cls(
            np.array(ids, np.int32),
            *np.array(spans, np.int64).reshape(-1, 2).T,
            is_boundary,
        )


def _encode_full_texts(
    encode: Callable[[str], list[int]], texts: pa.Array
) -> Iterator[pa.Array]:
    return (
        encode_strings(encode, texts[row_range]) for row_range in text_ranges(texts)
    )


class Vocabulary(ABC):
    """A picklable tokenizer that can be sent to executors."""

    def __init__(self, content: bytes):
        self._content = content
        self._loaded = None

    def __reduce__(self):
        return type(self), (self._content,)

    @property
    def _tokenizer(self):
        if self._loaded is None:
            self._loaded = self._load()
        return self._loaded

    @abstractmethod
    def _load(self):
        """Load the underlying library's tokenizer."""

    @abstractmethod
    def encode(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        """Yield the token ids of each text, one batch of texts at a time."""

    @abstractmethod
    def encode_with_offsets(self, text: str) -> Encoding:
        """Return the token ids of a text with their character offsets."""

    @abstractmethod
    def special_strings(self) -> list[str]:
        """Return the strings that are encoded as special tokens wherever they occur."""

    def over_ids(
        self,
        func: Callable[[pa.LargeListArray], pa.Array],
        return_type: str,
        text: Column,
    ) -> Column:
        """Tokenize ``text`` and apply ``func`` to each batch of token ids."""
        return apply_batch_udf(
            lambda texts: map(func, self.encode(texts)), return_type, text
        )

    def count(self, text: Column) -> Column:
        """Count the tokens in each ``text``."""
        return self.over_ids(lambda ids: ids.value_lengths(), "bigint", text)


class ExtensibleVocabulary(Vocabulary):
    """A tokenizer that supports adding special tokens and decoding them."""

    @abstractmethod
    def with_special_strings(self, strings: Sequence[str]) -> "ExtensibleVocabulary":
        """Return a copy with a new id for each of ``strings`` that is not already present."""

    @abstractmethod
    def decode(self, ids: Sequence[int]) -> str:
        """Decode ``ids`` to text, including special tokens."""


class SentencePieceVocabulary(Vocabulary):
    """A vocabulary backed by a sentencepiece model."""

    def _load(self):
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def encode(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        return _encode_full_texts(self._tokenizer.encode, texts)

    def encode_with_offsets(self, text: str) -> Encoding:
        encoded = self._tokenizer.encode_as_offset_mapping(text)
        return Encoding.of(
            encoded["ids"], encoded["offsets"], np.ones(len(encoded["ids"]), bool)
        )

    def special_strings(self) -> list[str]:
        return []


class JsonVocabulary(ExtensibleVocabulary):
    """A vocabulary backed by a Hugging Face tokenizers JSON file."""

    def _load(self):
        # Disable parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # The post-processor only adds BOS/EOS tokens and trims whitespace from the offsets.
        overrides = dict.fromkeys(("truncation", "padding", "post_processor"))
        return tokenizers.Tokenizer.from_str(
            json.dumps(json.loads(self._content) | overrides)
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        if word_encoder := WordEncoder.if_suitable(self._tokenizer):
            return word_encoder.encode(texts)
        return _encode_full_texts(lambda text: self._tokenizer.encode(text).ids, texts)

    def encode_with_offsets(self, text: str) -> Encoding:
        encoded = self._tokenizer.encode(text)
        return Encoding.of(
            encoded.ids, encoded.offsets, np.diff(encoded.word_ids, prepend=-1) != 0
        )

    def special_strings(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def with_special_strings(self, strings: Sequence[str]) -> "JsonVocabulary":
        tokenizer = self._load()
        tokenizer.add_special_tokens(list(strings))
        return JsonVocabulary(tokenizer.to_str().encode())

    def decode(self, ids: Sequence[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=False)


class RankVocabulary(ExtensibleVocabulary):
    """A vocabulary backed by a tiktoken rank file, with ``special_tokens`` after the last rank.

    The tokens reproduce the text byte for byte, so offsets are cumulative sums of token lengths.
    This is much cheaper than tracking offsets through the BPE merges.
    """

    def __init__(
        self, content: bytes, special_tokens: Sequence[str] = ("<|endoftext|>",)
    ):
        super().__init__(content)
        self._specials = list(dict.fromkeys(special_tokens))

    def __reduce__(self):
        return type(self), (self._content, self._specials)

    def _load(self):
        lines = map(bytes.split, self._content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        special_ids = {
            text: n for n, text in enumerate(self._specials, max(ranks.values()) + 1)
        }
        return tiktoken.Encoding(
            "ranks",
            pat_str=_BYTE_LEVEL_WORD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )

    @cached_property
    def _shapes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lookup arrays by token id: code points started, starts mid-character, starts a word."""
        tokens = self._tokenizer.decode_tokens_bytes(range(self._tokenizer.n_vocab))
        byte_offsets = counts_to_offsets([len(token) for token in tokens])
        is_continuation_byte = np.frombuffer(b"".join(tokens), np.uint8) >> 6 == 0b10
        char_counts = np.diff(counts_to_offsets(~is_continuation_byte)[byte_offsets])
        starts_word = np.array([b" !" <= token[:2] <= b" ~" for token in tokens])
        return char_counts, is_continuation_byte[byte_offsets[:-1]], starts_word

    def _ids(self, text: str) -> np.ndarray:
        return self._tokenizer.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        return _encode_full_texts(lambda text: self._ids(text).tolist(), texts)

    def encode_with_offsets(self, text: str) -> Encoding:
        ids = self._ids(text)
        char_counts, starts_mid_char, starts_word = (
            lookup[ids] for lookup in self._shapes
        )
        ends = char_counts.cumsum()
        return Encoding(ids, ends - char_counts - starts_mid_char, ends, starts_word)

    def special_strings(self) -> list[str]:
        return list(self._specials)

    def with_special_strings(self, strings: Sequence[str]) -> "RankVocabulary":
        return RankVocabulary(self._content, [*self._specials, *strings])

    def decode(self, ids: Sequence[int]) -> str:
        return self._tokenizer.decode(ids)


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load the tokenizer file ``name`` from ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    class_by_suffix = {
        ".model": SentencePieceVocabulary,
        ".json": JsonVocabulary,
        ".tiktoken": RankVocabulary,
    }
    path = Path(directory, name)
    if path.suffix not in class_by_suffix:
        raise ValueError(
            f"Expected a file that ends in {' or '.join(class_by_suffix)}, not {name}."
        )
    return class_by_suffix[path.suffix](path.read_bytes())
