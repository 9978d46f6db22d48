"""Maximal scoring segments of a sequence and their statistical significance."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class _Candidate(NamedTuple):
    first: int
    last: int
    low: float
    high: float
    nearest_lower: int


def maximal_segments(
    prefix_sums: Iterable[tuple[float, float]],
) -> list[tuple[int, int, float]]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    ``prefix_sums`` holds the running total before and after each positive score in a sequence. Each
    segment is returned as ``(first, last, score)``, with inclusive indices into ``prefix_sums``.
    """
    stack = []
    for last, (low, high) in enumerate(prefix_sums):
        first, lower_idx = last, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx].low >= low:
                lower_idx = stack[lower_idx].nearest_lower
            if lower_idx < 0 or stack[lower_idx].high >= high:
                break
            candidate = stack[lower_idx]
            del stack[lower_idx:]
            first = candidate.first
            low = candidate.low
            lower_idx = candidate.nearest_lower
        stack.append(_Candidate(first, last, low, high, lower_idx))
    return [
        (segment.first, segment.last, segment.high - segment.low) for segment in stack
    ]


@dataclass(frozen=True)
class Gumbel:
    """Null distribution of the maximum segment score (Karlin and Altschul, 1990).

    The expected number of segments per element that reach ``score`` by chance is
    ``rate * exp(-decay * score)``.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, elements: int, segments: int, total_score: float) -> "Gumbel":
        """Fit to background segments by maximum likelihood, with one pseudo-segment of score 1."""
        return cls((segments + 1) / (elements + 1), (segments + 1) / (total_score + 1))

    def surprise(self, score: Column, elements: Column) -> Column:
        """Return the negative log p-value of ``score`` in a sequence of length ``elements``."""
        normalised = self.decay * score - F.log(self.rate * elements)
        # In the far tail the exact formula would underflow, so use the normalised score, its limit.
        exact = -F.log(-F.expm1(-F.exp(-normalised)))
        return F.when(normalised > 30, normalised).otherwise(exact)
