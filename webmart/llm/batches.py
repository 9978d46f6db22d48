"""Helpers for processing Arrow batches in slices to bound worker memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20


def bounded_ranges(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(ends.searchsorted(ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def text_ranges(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of ``texts`` of about ``max_bytes`` each, without splitting any text."""
    return bounded_ranges(pc.binary_length(texts).to_numpy(), max_bytes)


def counts_to_offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of ``starts`` and ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def apply_batch_udf(
    func: Callable[[pa.Array], Iterable[pa.Array]], return_type: str, text: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a batch and yields one value per text, in slices."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from func(texts)
        # Python workers are reused and would otherwise retain this memory across later jobs.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(text)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to size-bounded slices of ``text``, producing one value per text."""
    return apply_batch_udf(
        lambda texts: (func(texts[row_slice]) for row_slice in text_ranges(texts)),
        return_type,
        text,
    )


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal integer ``keys``."""
    key_changed = [np.diff(batch[key].to_numpy()) != 0 for key in keys]
    return np.flatnonzero(np.concatenate(([True], np.any(key_changed, axis=0))))


def group_ends(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal integer ``keys``."""
    bounds = np.append(group_starts(batch, keys), len(batch))
    return np.repeat(bounds[1:], np.diff(bounds))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans a batch boundary."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = group_starts(combined, keys)[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = combined[last_group_start:]
    if pending is not None and len(pending):
        yield pending


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words of several texts; ``codes`` index into ``distinct``."""

    codes: np.ndarray
    distinct: pa.Array
    per_text: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Build from one list of strings per text, dropping empty strings."""
        strings = word_lists.flatten()
        is_nonempty = pc.greater(pc.binary_length(strings), 0)
        text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        encoded = strings.filter(is_nonempty).dictionary_encode()
        word_counts = np.bincount(text_indices, minlength=len(word_lists))
        return cls(encoded.indices.to_numpy(), encoded.dictionary, word_counts)

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Words":
        """Build by splitting each text on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @property
    def text_index(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer ``values`` for each text."""
        return np.diff(counts_to_offsets(values)[counts_to_offsets(self.per_text)])

    def first_uses(self) -> np.ndarray:
        """Return the flat index of each word's first occurrence in each text."""
        return np.unique(
            self.text_index * len(self.distinct) + self.codes, return_index=True
        )[1]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word that is stable across machines."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]
