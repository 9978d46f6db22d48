"""Pack documents into fixed-length sequences, splitting only those that exceed that length.

The packer uses bounded-space online best fit (Csirik and Johnson, 2001). Pieces are hash
partitioned into fixed-size streams that are packed independently, so neither task memory nor
padding depends on the size of the corpus or on how it is partitioned.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webmart.llm.frames import nest_columns, unnest_columns, sanitize_text
from webmart.llm.vocabulary import Vocabulary
from webmart.runtime import materialize

SEQUENCE_LENGTH = 2_048


class OpenBins:
    """Track up to ``limit`` open bins. Bit ``n`` of a mask is set if a bin has ``n`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity = capacity
        self._limit = limit
        self._by_free = defaultdict(deque)
        self._bits = 0
        self._open = 0
        self._started = 0

    def _take(self, free_slots: int) -> int:
        bins = self._by_free[free_slots]
        if len(bins) == 1:
            self._bits ^= 1 << free_slots
        self._open -= 1
        return bins.popleft()

    def _least_free(self, min_slots: int) -> int | None:
        fit_mask = self._bits >> min_slots
        return min_slots + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else None

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin it fits in. Return the bin id and the item's offset."""
        free_slots = self._least_free(length)
        if free_slots is not None:
            bin_id = self._take(free_slots)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(self._least_free(0))
            bin_id, free_slots = self._started, self._capacity
            self._started += 1
        if free_slots > length:
            self._by_free[free_slots - length].append(bin_id)
            self._bits |= 1 << (free_slots - length)
            self._open += 1
        return bin_id, self._capacity - free_slots


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``capacity`` tokens.

    The last piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length``
    and ``ids``, encoded as little-endian uint32 bytes. A null or empty text yields only ``end_id``.
    Each row is split independently, including duplicates and rows with a null id. Other columns are
    not read.
    """

    def split_batch(encodings: pa.LargeListArray) -> pa.Array:
        pieces = []
        for ids in encodings:
            tokens = np.append(ids.values.to_numpy(), np.uint32(end_id)).astype(
                "<u4", copy=False
            )
            starts = range(0, len(tokens), capacity)
            pieces.append(
                [tokens[start : start + capacity].tobytes() for start in starts]
            )
        return pa.array(pieces, pa.list_(pa.binary()))

    pieces_col = vocabulary.over_ids(split_batch, "array<binary>", sanitize_text())
    encoded = docs.select("doc_id", pieces_col.alias("pieces"))
    return encoded.select(
        "doc_id", F.posexplode_outer("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = 2_048,
    lookahead: int = 4_096,
    stream_pieces: int = 16_384,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Each stream holds about ``stream_pieces`` rows in input order. Rows are packed in windows of
    ``lookahead``, longest first with ties in input order; a lookahead of 1 preserves input order.
    Each piece is assigned immediately and permanently to the fullest of the ``open_bins`` open
    sequences it fits in, with ties going to the oldest. If it fits in none, the fullest is closed
    and a new one is opened.

    Duplicate rows are packed once per occurrence, and empty input yields an empty result. The job
    fails if a ``length`` is null, non-positive or above ``capacity``; ``split_into_pieces`` never
    produces such rows. All columns pass through, but existing ``sequence_id`` and ``offset``
    columns are overwritten.
    """
    if min(capacity, open_bins, lookahead, stream_pieces) < 1:
        raise ValueError("All sizes must be positive.")
    # Materialize row ids to distinguish duplicate rows and keep task retries deterministic.
    indexed = materialize(
        nest_columns(
            pieces, length=F.col("length"), arrival=F.monotonically_increasing_id()
        )
    )
    num_streams = max(1, math.ceil(indexed.count() / stream_pieces))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, bins = None, None
        for batch in batches:
            assignments = []
            for stream, length in zip(
                batch["stream"].to_pylist(), batch["length"].to_pylist()
            ):
                if not 0 < (length or 0) <= capacity:
                    raise ValueError(f"A piece of length {length} cannot be packed.")
                if stream != current_stream:
                    current_stream = stream
                    bins = OpenBins(capacity, open_bins)
                bin_id, offset = bins.place(length)
                assignments.append((bin_id * num_streams + stream, offset))
            sequence_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
            output = batch.select(["row"]).append_column(
                "sequence_id", pa.array(sequence_ids)
            )
            yield output.append_column("offset", pa.array(offsets))

    row_index = F.row_number().over(Window.partitionBy("stream").orderBy("arrival")) - 1
    schema = (
        StructType([indexed.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = (
        indexed.withColumn("stream", F.pmod(F.xxhash64("arrival"), F.lit(num_streams)))
        .withColumn("window", F.floor(row_index / lookahead))
        .sortWithinPartitions("stream", "window", F.desc("length"), "arrival")
        .mapInArrow(pack_partition, schema)
    )
    return unnest_columns(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with unpadded ``ids`` and each piece's doc id and offset."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
