"""Tokenize conversations and build their loss masks.

Each conversation is rendered in full and encoded once, with offsets, so its tokens match what the
model will see. Binary search then locates the tokens of each target turn. Template markers are
special tokens, so no token crosses a turn boundary.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.llm.batches import counts_to_offsets, text_ranges
from webmart.llm.chat_template import BOS_TOKEN, ROLE_MARKERS, ChatTemplate
from webmart.llm.frames import sanitize_text
from webmart.llm.vocabulary import Encoding, ExtensibleVocabulary
from webmart.operators.joins import lookup_join
from webmart.operators.rows import union_by_name
from webmart.operators.sequences import Timeline, running_sum
from webmart.runtime import materialize

# Estimated per-turn overhead of markers and metadata, in characters.
_TURN_OVERHEAD = 32
_TURNS_PER_SLICE = 8_192


class ChatFormat:
    """A chat template paired with a vocabulary extended with a special token for each marker."""

    def __init__(
        self,
        vocabulary: ExtensibleVocabulary,
        roles: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
    ):
        self.template = ChatTemplate(roles, reserved=vocabulary.special_strings())
        self.vocabulary = vocabulary.with_special_strings(self.template.markers)

    def masked_texts(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """Decode and unescape each contiguous span of tokens selected by the loss mask."""
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        decoded = (
            self.vocabulary.decode(ids[start:end].tolist()) for start, end in spans
        )
        return [self.template.unescape(text) for text in decoded]


def span_mask(encoding: Encoding, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap any span from ``starts`` to ``ends``."""
    is_nonempty = ends > starts
    token_starts = encoding.ends.searchsorted(starts[is_nonempty], "right")
    token_ends = encoding.starts.searchsorted(ends[is_nonempty], "left")
    num_bins = len(encoding.ids) + 1
    deltas = np.bincount(token_starts, minlength=num_bins) - np.bincount(
        token_ends, minlength=num_bins
    )
    return deltas.cumsum()[:-1] > 0


def _assign_parts(turns: DataFrame, max_part_chars: int) -> DataFrame:
    """Add each turn's ``part`` index and an ``is_whole`` flag for unsplit conversations.

    Parts come from a distributed running character count, avoiding a single-task bottleneck.
    """
    turn_size = F.length("text") + _TURN_OVERHEAD
    unsplit_cols = {"part": F.lit(0).cast("long"), "is_whole": F.lit(True)}
    # Wrap the id in a struct to get a null-safe join key.
    keyed = turns.withColumn("conversation", F.struct("conv_id"))
    conversation_sizes = keyed.groupBy("conversation").agg(
        F.sum(turn_size).alias("chars")
    )
    oversized = materialize(conversation_sizes.filter(F.col("chars") > max_part_chars))
    if oversized.isEmpty():
        return turns.withColumns(unsplit_cols)

    with_size = lookup_join(keyed, oversized, "conversation", "left", spread_by="text")
    sort_key = F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63)))
    timeline = Timeline(
        ["conversation"], "place", ["role", "text"], slice_length=_TURNS_PER_SLICE
    )
    with_offsets = timeline.with_running(
        with_size.filter(F.col("chars").isNotNull()).withColumn("place", sort_key),
        until=running_sum(turn_size),
    )
    part = F.floor((F.col("until") - turn_size) / max_part_chars)
    split_turns = with_offsets.withColumns({"part": part, "is_whole": F.lit(False)})
    return union_by_name(
        [
            with_size.filter(F.col("chars").isNull()).withColumns(unsplit_cols),
            split_turns,
        ]
    )


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat,
    target_roles: Sequence[str] = ("assistant",),
    learn_closing: bool = False,
    max_part_chars: int = 500_000,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``part``, the rendered ``text``, its ``input_ids`` and their ``loss_mask``.
    The mask selects the text of ``target_roles``, plus their end markers if ``learn_closing``.

    A conversation normally yields one row, with part 0 and ``is_whole`` set. One that exceeds
    ``max_part_chars`` is split at turn boundaries into parts encoded by separate tasks.
    Concatenating the parts in order exactly reproduces the unsplit result.

    A null text or role is treated as empty. Rows with a null ``conv_id`` form one conversation.
    Null turns sort first, ties are broken by role and then text, and duplicate rows are kept as
    repeated turns. Other columns are ignored, and empty input gives an empty result.
    """
    vocabulary = chat_format.vocabulary

    def encode_example(text: str, lengths: list[int], learned: list[bool]) -> tuple:
        # Each turn contributes three lengths: prefix, body and suffix.
        offsets = counts_to_offsets(lengths)
        offsets += len(text) - offsets[-1]
        starts = offsets[1::3]
        ends = offsets[3::3] if learn_closing else offsets[2::3]
        encoding = vocabulary.encode_with_offsets(text)
        return encoding.ids, span_mask(encoding, starts[learned], ends[learned])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_ranges(batch["text"]):
                inputs = (
                    batch[row_slice].select(["text", "lengths", "learned"]).to_pylist()
                )
                ids, masks = zip(
                    *(encode_example(**conversation) for conversation in inputs)
                )
                yield (
                    batch[row_slice]
                    .select(["conv_id", "part", "is_whole", "text"])
                    .append_column("input_ids", pa.array(ids, pa.list_(pa.int32())))
                    .append_column("loss_mask", pa.array(masks, pa.list_(pa.bool_())))
                )

    cleaned = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    pieces = F.transform(
        "turns", lambda t: chat_format.template.render_turn(t["role"], t["text"])
    )
    bos_prefix = F.when(F.col("part") == 0, BOS_TOKEN).otherwise("")
    rendered = (
        _assign_parts(cleaned, max_part_chars)
        .groupBy("conv_id", "part", "is_whole")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
                "turns"
            )
        )
        .withColumn("pieces", F.flatten(pieces))
        .select(
            "conv_id",
            "part",
            "is_whole",
            F.concat(bos_prefix, F.array_join("pieces", "")).alias("text"),
            F.transform("pieces", lambda piece: F.length(piece)).alias("lengths"),
            F.transform("turns", lambda t: t["role"].isin(list(target_roles))).alias(
                "learned"
            ),
        )
    )
    passthrough_ddl = rendered.drop("lengths", "learned").schema.toDDL()
    return rendered.mapInArrow(
        encode_batches,
        f"{passthrough_ddl}, input_ids array<int>, loss_mask array<boolean>",
    )
