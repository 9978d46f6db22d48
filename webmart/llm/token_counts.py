"""Exact token counts, with large documents tokenized as overlapping chunks across executors.

Tokenization can be wrong near chunk boundaries, so adjacent chunks are spliced at a token that both
have at the same offset. This is provably exact for byte-pair encoding: no merge crosses the token's
left edge in the left chunk or its right edge in the right chunk, and the first merge to cross
either in the full text would also have occurred in that chunk. If adjacent chunks share no such
token (e.g. in a long run of one character), the document is re-chunked with a larger overlap.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from webmart.llm.batches import text_ranges
from webmart.llm.frames import sanitize_text
from webmart.llm.vocabulary import Encoding, Vocabulary
from webmart.runtime import materialize

_WIDENING_FACTOR = 8
# Candidate splice tokens for one side of a chunk overlap. Each count is the number of tokens before
# the candidate in its chunk: positive for the left chunk and negated for the right chunk.
_OVERLAP_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "seam": pa.int32(),
        "tokens": pa.list_(pa.string()),
        "counts": pa.list_(pa.int64()),
    }
)


def _split_into_chunks(text: Column, stride: int, overlap: int) -> Column:
    """Split ``text`` into chunks in one pass. ``stride`` and ``overlap`` are in code points."""
    size = stride + overlap
    pattern = (
        rf"(?s)\G(?=(\A.{{1,{size}}}+|.{{{overlap + 1},{size}}}+)).{{1,{stride}}}+"
    )
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def _find_splice_points(
    encoding: Encoding, start: int, end: int
) -> tuple[list[str], np.ndarray]:
    """Return the keys and indices of candidate splice tokens between ``start`` and ``end``.

    Continuation bytes of a split character have no span of their own and are excluded.
    """
    starts, ends = encoding.starts, encoding.ends
    has_own_span = np.diff(starts, prepend=0) > 0
    indices = np.flatnonzero(
        encoding.unbound & has_own_span & (starts >= start) & (ends <= end)
    )
    spans = zip(encoding.ids[indices], starts[indices] - start, ends[indices] - start)
    return [
        f"{token_id}:{rel_start}:{rel_end}" for token_id, rel_start, rel_end in spans
    ], indices


def _tokenize_chunk_overlaps(
    chunks: DataFrame, vocabulary: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    # A special token truncated by a chunk boundary must not extend into the compared region.
    margin = 4 + max(map(len, vocabulary.special_strings()), default=0)

    def encode_chunk(row: int, chunk: int, is_last: bool, text: str) -> Iterator[dict]:
        encoding = vocabulary.encode_with_offsets(text)
        if chunk:
            tokens, indices = _find_splice_points(encoding, margin, overlap - margin)
            yield {"row": row, "seam": chunk, "tokens": tokens, "counts": -indices}
        if is_last:
            tokens, indices = ["end"], [len(encoding.ids)]
        else:
            tokens, indices = _find_splice_points(
                encoding, stride + margin, stride + overlap - margin
            )
        yield {"row": row, "seam": chunk + 1, "tokens": tokens, "counts": indices}

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_ranges(batch["text"]):
                sides = [
                    side
                    for chunk in batch[rows].to_pylist()
                    for side in encode_chunk(**chunk)
                ]
                yield pa.RecordBatch.from_pylist(sides, _OVERLAP_SCHEMA)

    return chunks.mapInArrow(encode_batches, from_arrow_schema(_OVERLAP_SCHEMA))


def _count_chunked_tokens(
    texts: DataFrame, vocabulary: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``row``, or null if any two adjacent chunks share no splice token."""
    chunks = (
        texts.select(
            "row", _split_into_chunks(F.col("text"), stride, overlap).alias("chunks")
        )
        .select("row", F.size("chunks").alias("n"), "chunks")
        .select("row", "n", F.posexplode_outer("chunks").alias("chunk", "text"))
        .select(
            "row", "chunk", (F.col("chunk") + 1 == F.col("n")).alias("is_last"), "text"
        )
        .repartition("row", "chunk")
    )
    first_side = F.element_at("sides", 1)
    last_side = F.element_at("sides", -1)
    splice_token = F.array_min(
        F.array_intersect(first_side["tokens"], last_side["tokens"])
    )

    def add_side_count(acc: Column, side: Column) -> Column:
        position = F.array_position(side["tokens"], F.col("joint")).cast("int")
        return acc + F.get(side["counts"], position - 1)

    return (
        _tokenize_chunk_overlaps(chunks, vocabulary, stride, overlap)
        .groupBy("row", "seam")
        .agg(F.collect_list(F.struct("tokens", "counts")).alias("sides"))
        .withColumn("joint", splice_token)
        .select(
            "row",
            F.aggregate("sides", F.lit(0).cast("long"), add_side_count).alias(
                "n_tokens"
            ),
        )
        .groupBy("row")
        .agg(
            F.when(F.count("n_tokens") == F.count("*"), F.sum("n_tokens")).alias(
                "n_tokens"
            )
        )
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Compute ``n_bytes`` and ``n_tokens`` for each full text using a BPE ``vocabulary``.

    Only texts longer than ``chunk_chars`` code points are chunked and shuffled. The ``overlap``
    column holds the overlap at which all chunks were spliced, or 0 for unchunked texts. Chunk and
    overlap sizes never affect the counts.

    Null and empty texts have zero bytes and tokens. Every row is returned with its ``doc_id``,
    including duplicates and rows with null ids. Other columns are not read, and empty input
    produces an empty result.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps must be at least one character long.")
    text = F.col("text")
    needs_chunking = F.length(text) > chunk_chars
    unchunked_count = vocabulary.count(F.when(needs_chunking, "").otherwise(text))
    rows = materialize(
        docs.select("doc_id", sanitize_text().alias("text")).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.octet_length(text).cast("long").alias("n_bytes"),
            unchunked_count.alias("n_tokens"),
            F.when(needs_chunking, text).alias("text"),
        )
    )
    columns = ("doc_id", "n_bytes", "n_tokens")
    result = rows.where(text.isNull()).select(*columns, F.lit(0).alias("overlap"))
    pending = rows.where(text.isNotNull()).drop("n_tokens")
    overlap = overlap_chars
    while not pending.isEmpty():
        counts = _count_chunked_tokens(
            pending, vocabulary, max(chunk_chars, overlap), overlap
        )
        resolved = materialize(counts.where(F.col("n_tokens").isNotNull()))
        result = result.union(
            pending.join(resolved, "row").select(*columns, F.lit(overlap))
        )
        pending = materialize(pending.join(resolved, "row", "anti"))
        overlap = overlap * _WIDENING_FACTOR
    return result
