"""Shingle sets, their MinHash signatures, and a sequential Bayesian test on those signatures.

A signature stores one byte per MinHash value, so a band of eight fits in one 64-bit integer. The
test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from webmart.llm.batches import Words, counts_to_offsets, concat_ranges

HASHES_PER_BAND = 8
_BATCH_HASHES = 32
_SHINGLE_BATCH_SIZE = 256
# Odd constants derived from the golden ratio. Multiplying mixes every input bit into the high bits.
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    words = Words.of_texts(pc.ascii_lower(texts))
    hashes = np.append(words.hashes(), np.uint64(0))
    offsets = counts_to_offsets(words.per_text)
    counts = np.minimum(words.per_text, np.maximum(words.per_text - width + 1, 1))
    starts = concat_ranges(offsets[:-1], counts)
    ends = np.repeat(offsets[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(width):
        shingles = (
            shingles + hashes[np.where(starts + step < ends, starts + step, -1)]
        ) * _MIX_64
        shingles ^= shingles >> 29
    sorted_shingles = map(np.sort, np.split(shingles, counts.cumsum()[:-1]))
    return [
        np.concatenate((arr[:1], arr[1:][arr[1:] != arr[:-1]]))
        for arr in sorted_shingles
    ]


def posterior_above(threshold: float, num_hashes: int) -> np.ndarray:
    """Return P(similarity >= ``threshold``) for each match count from 0 to ``num_hashes``.

    The prior is uniform, so the tail of the beta posterior is a sum of binomial terms. Different
    MinHash values can collide in their single byte, which only biases towards keeping a pair.
    """
    matches = np.arange(num_hashes + 1)
    if threshold == 1:
        return (matches == num_hashes).astype(float)
    log_binom = np.array(
        [math.log(math.comb(num_hashes + 1, k)) for k in range(num_hashes + 1)]
    )
    log_prob = matches * math.log(threshold) + (num_hashes + 1 - matches) * math.log1p(
        -threshold
    )
    return np.exp(log_binom + log_prob).cumsum()


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by a Jaccard ``threshold`` on their ``width``-word shingles.

    A pair exactly at the threshold shares no band with probability at most ``miss_probability``,
    and the sequential test has an additional error budget of the same size. The false negative
    rate is far lower for more similar pairs.
    """

    width: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5

    def __post_init__(self):
        if (
            self.width < 1
            or not 0.5 <= self.threshold <= 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "Expected a width, a threshold from 0.5 to 1 and a probability."
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to stay within ``miss_probability``."""
        band_miss = 1 - self.threshold**HASHES_PER_BAND
        return math.ceil(math.log(self.miss_probability, band_miss)) if band_miss else 1


class MinHasher:
    """Compute MinHash signatures and run similarity tests for a ``SimilarityConfig``."""

    def __init__(self, config: SimilarityConfig):
        self.width = config.width
        self.bands = config.bands
        self._threshold = Fraction(config.threshold).limit_denominator()
        num_hashes = self.bands * HASHES_PER_BAND
        seeds = (xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(num_hashes))
        self._multipliers = np.fromiter(seeds, np.uint32)

        batch_ends = [*range(_BATCH_HASHES, num_hashes, _BATCH_HASHES), num_hashes]
        batch_error_budget = config.miss_probability / len(batch_ends)
        self._least_equal = {
            end: int(
                posterior_above(config.threshold, end).searchsorted(batch_error_budget)
            )
            for end in batch_ends
        }

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a shingle set as one 64-bit integer per band."""
        odd_hashes = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None]
                * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes * _MIX_32 >> 24).astype(np.uint8).view("<i8")

    def reaches(
        self, overlap: np.ndarray | int, total: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether ``overlap / total`` is at least the threshold, using exact arithmetic."""
        return (
            overlap * self._threshold.denominator >= total * self._threshold.numerator
        )

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of row indices into ``signatures`` that pass the sequential test.

        Hashes are compared in batches. A pair is pruned as soon as its posterior probability of
        meeting the threshold falls below that batch's share of the miss probability.
        """
        hashes = signatures.view(np.uint8)
        matches = np.zeros(len(left), np.int64)
        start = 0
        for end, min_matches in self._least_equal.items():
            matches += (hashes[left, start:end] == hashes[right, start:end]).sum(axis=1)
            mask = matches >= min_matches
            left = left[mask]
            right = right[mask]
            matches = matches[mask]
            start = end
        return left, right

    def is_link(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return self.reaches(overlap, len(left) + len(right) - overlap)
