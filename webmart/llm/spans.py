"""Native column expressions for text spans. Offsets are in code points and ends are exclusive.

Spark stores strings as UTF-8, so taking a substring scans from the start of the string. These
expressions avoid one such scan per span, which keeps them fast on large texts with many matches.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from webmart.llm.frames import let

_CONTEXT_CHARS = 64
_BLOCK_CHARS = 256


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative numbers.

    Uses O(log n) passes, since appending to a growing array would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda total, i: combine(
                total, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def run_scan(array: Column) -> Column:
        last_step = F.floor(F.log2(F.size(array) + 1))
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return let(values.cast("array<int>"), run_scan)


def _running_max_end(spans: Column) -> Column:
    return prefix_scan(spans["end"], F.greatest)


def regex_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``.

    Each match has ``start``, ``end`` and ``value`` fields, plus ``before`` and ``after`` context.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        end_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(end_deltas, lambda a, b: a + b),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: build_spans(values, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def drop_overlapping(spans: Column, always_keep: Callable[[Column], Column]) -> Column:
    """Drop overlapping spans unless ``always_keep`` holds. ``spans`` must be sorted by start."""

    def filter_spans(ordered: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            no_prev_overlap = F.coalesce(
                F.get(max_ends, i - 1) <= span["start"], F.lit(True)
            )
            no_next_overlap = F.coalesce(
                span["end"] <= F.get(ordered, i + 1)["start"], F.lit(True)
            )
            return always_keep(span) | (no_prev_overlap & no_next_overlap)

        return F.filter(ordered, should_keep)

    return let(
        spans,
        lambda ordered: let(
            _running_max_end(ordered), lambda max_ends: filter_spans(ordered, max_ends)
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans`` in ``text``. The spans must be sorted by start offset.

    Overlapping spans are merged and use the replacement of the first span.
    """

    def slice_text(blocks: Column, start: Column, end: Column) -> Column:
        first, last = (
            F.floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
        )
        block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substring(block_text, start % _BLOCK_CHARS + 1, end - start)

    def rebuild_text(blocks: Column, max_ends: Column) -> Column:
        def build_fragment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            fragment = F.concat(
                slice_text(blocks, prev_end, span["start"]), replacement(span)
            )
            return F.when(span["start"] >= prev_end, fragment)

        suffix = F.substr(text, F.array_max(max_ends) + 1)
        return F.concat(F.array_join(F.transform(spans, build_fragment), ""), suffix)

    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    replaced = let(
        text_blocks,
        lambda blocks: let(
            _running_max_end(spans), lambda max_ends: rebuild_text(blocks, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
