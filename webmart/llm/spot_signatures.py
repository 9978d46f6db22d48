"""Document fingerprints from spot signatures (SpotSigs; Theobald, Siddharth and Paepcke, 2008).

A signature is a stop word plus the chain of content words that follows it. Stop words are frequent
in prose but rare in menus and banners, so a fingerprint captures a page's main content rather than
its boilerplate. The implementation uses only native DataFrame operations.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.llm.frames import digest, let, sanitize_text
from webmart.llm.linking import (
    TILE_KEYS,
    distinct_texts,
    link_buckets,
    drop_singleton_buckets,
    text_groups,
    add_component_id,
)
from webmart.operators.joins import lookup_join
from webmart.runtime import materialize, transient_steps

# Articles, forms of "to be", prepositions and conjunctions of English, German, French and Spanish.
COMMON_WORDS = tuple("""
    the a an is are was were be it this that of to in on at by for from with as and or
    der die das den dem des ein eine ist sind war nicht sich zu von mit auf für als und
    le la les un une est sont pas qui que de du au dans pour sur par avec en et
    el los las una es son se lo su del al por para con y
    """.split())
_SEPARATORS = r"[^\p{L}\p{N}\p{M}]+"
# Where there are no stop words, one in this many content words starts a chain, sampled by hash.
_UNANCHORED_SHARE = 4
# Prevents floating-point error from pruning a pair that is exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Settings for extracting signatures from a text's lowercased alphanumeric tokens.

    The last word in a run of ``anchors`` starts a chain of ``chain_length`` content words, taken
    with a stride of ``distance``. After ``max_gap`` words without an anchor (e.g. in a table or
    another language), chains start without one, so every long section of the text is covered.
    """

    anchors: Sequence[str] = COMMON_WORDS
    chain_length: int = 2
    distance: int = 1
    max_gap: int = 24

    def _content_words(self, words: Column, is_anchor: Column) -> Column:
        """Return each content ``word`` with its ``anchor``, which is null if it starts no chain."""

        def annotate_word(word: Column, i: Column) -> Column:
            recent_flags = F.slice(is_anchor, i - self.max_gap + 1, self.max_gap)
            anchor = (
                F.when(F.get(is_anchor, i - 1), F.get(words, i - 1))
                .when(
                    (i < self.max_gap) | (F.hash(word) % _UNANCHORED_SHARE != 0), None
                )
                .when(~F.array_contains(recent_flags, True), "")
            )
            is_content = ~is_anchor[i] & (word != "")
            return F.when(
                is_content, F.struct(word.alias("word"), anchor.alias("anchor"))
            )

        return F.array_compact(F.transform(words, annotate_word))

    def _chains(self, content_words: Column) -> Column:
        def hash_chain(start: Column, i: Column) -> Column:
            offsets = (
                self.distance * position - 1
                for position in range(1, self.chain_length + 1)
            )
            chain_words = (
                F.get(content_words, i + offset)["word"] for offset in offsets
            )
            return F.when(
                start["anchor"].isNotNull(), F.xxhash64(start["anchor"], *chain_words)
            )

        return F.array_compact(F.transform(content_words, hash_chain))

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct signatures of the full text as 64-bit hashes.

        If the text is empty or too short to form a chain, its own hash is the only signature.
        """

        def extract_signatures(words: Column) -> Column:
            is_anchor = F.transform(words, lambda word: word.isin(*self.anchors))
            content_words = let(
                is_anchor, lambda flags: self._content_words(words, flags)
            )
            return F.sort_array(F.array_distinct(let(content_words, self._chains)))

        def fall_back_to_text_hash(hashes: Column) -> Column:
            return F.when(F.size(hashes) > 0, hashes).otherwise(
                F.array(F.xxhash64(F.lower(text)))
            )

        return let(
            let(F.split(F.lower(text), _SEPARATORS), extract_signatures),
            fall_back_to_text_hash,
        )


def fingerprint(signatures: Column) -> Column:
    """Concatenate signatures into one string, with 16 hex digits per signature."""
    return F.lower(
        F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 16, "0")), "")
    )


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Compute the Jaccard similarity of two signature sets.

    Returns 0 without intersecting the sets if their sizes alone rule out reaching ``threshold``.
    """
    sizes = F.size(left), F.size(right)
    jaccard = let(
        F.size(F.array_intersect(left, right)), lambda n: n / (sizes[0] + sizes[1] - n)
    )
    return F.when(F.least(*sizes) / F.greatest(*sizes) >= threshold, jaccard).otherwise(
        0.0
    )


def fingerprint_documents(
    docs: DataFrame, config: SpotSignatureConfig = SpotSignatureConfig()
) -> DataFrame:
    """Add ``signatures`` and ``fingerprint`` columns from the full text, without a shuffle.

    Identical texts have identical fingerprints, and null text is treated as empty. All rows and
    columns are preserved, except that existing columns with the output names are overwritten.
    """
    with_signatures = docs.withColumn("signatures", config.signatures(sanitize_text()))
    return with_signatures.withColumn("fingerprint", fingerprint(F.col("signatures")))


def _build_postings(nodes: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of each set's rarest signatures, partitioned by set size.

    Prefix filter: with signatures sorted rarest first, similar sets must share one while at least
    a ``threshold`` fraction of each set remains (``left`` is the remaining count).

    Length filter: set sizes grow by a factor of ``1 / threshold`` per partition, so similar sets
    are in the same or adjacent partitions. Each set is indexed in its own partition and replicated
    to the next, where it is flagged ``is_guest``.
    """
    length = F.col("length")
    postings = nodes.select(
        "node", F.size("signatures").alias("length"), "signatures"
    ).select("node", length, F.explode("signatures").alias("signature"))
    shared_signatures = materialize(
        postings.groupBy("signature").count().filter(F.col("count") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "signature")))[
        "signature"
    ]
    partition = F.floor(F.log(length) / -math.log(threshold - _EPSILON))
    return (
        lookup_join(postings, shared_signatures, "signature", "inner", spread_by="node")
        .groupBy("node", "length")
        .agg(rarest_first.alias("shared"), F.count("*").alias("n_shared"))
        .select(
            "node",
            length,
            "n_shared",
            F.posexplode("shared").alias("place", "signature"),
        )
        .withColumn("left", F.col("n_shared") - F.col("place"))
        .filter(F.col("left") / length >= threshold)
        .withColumn("is_guest", F.explode(F.lit([False, True])))
        .withColumn(
            "bucket", F.xxhash64("signature", partition + F.col("is_guest").cast("int"))
        )
        .select("node", "bucket", "length", "left", "is_guest")
    )


def _link_similar_sets(
    tiles: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return edges between the labels of similar sets within each tile."""
    lhs, rhs = F.col("one"), F.col("other")
    member = F.struct("node", "label", "block", "length", "left", "is_guest")
    lhs_members, rhs_members = (
        tiles.filter(F.col("block") == F.col(block_col)).select(
            *TILE_KEYS, member.alias(side)
        )
        for block_col, side in (("first_block", "one"), ("second_block", "other"))
    )
    max_overlap = F.least(lhs["left"], rhs["left"])
    candidate_pairs = (
        lhs_members.join(rhs_members, list(TILE_KEYS))
        .filter((lhs["block"] < rhs["block"]) | (lhs["node"] < rhs["node"]))
        .filter((lhs["label"] != rhs["label"]) & ~(lhs["is_guest"] & rhs["is_guest"]))
        .filter(
            max_overlap / (lhs["length"] + rhs["length"] - max_overlap) >= threshold
        )
        .select(lhs["node"], rhs["node"], lhs["label"], rhs["label"])
        .toDF("one", "other", "src", "dst")
        .distinct()
    )
    for side in ("one", "other"):
        sets = nodes.select(
            F.col("node").alias(side), F.col("signatures").alias(f"{side}_set")
        )
        candidate_pairs = candidate_pairs.join(sets, side)
    is_similar = (
        jaccard_similarity(F.col("one_set"), F.col("other_set"), threshold) >= threshold
    )
    return candidate_pairs.filter(is_similar).select("src", "dst")


def match_fingerprints(
    docs: DataFrame,
    threshold: float = 0.8,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Cluster documents, returning each row's ``doc_id``, ``n_signatures`` and ``component_id``.

    Documents are linked if their ``jaccard_similarity`` is at least ``threshold``. ``component_id``
    is the smallest id in the connected component. Pruning is exact, with no false negatives.

    Null and empty texts are treated as duplicates of each other. Matching uses only the text, and
    every row is returned, including duplicates and rows with null ids. Other columns are not read.
    """
    if not _EPSILON < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    sketches = materialize(
        fingerprint_documents(docs.select("doc_id", "text"), config).select(
            "doc_id",
            digest(F.col("fingerprint")).alias("node"),
            F.size("signatures").cast("long").alias("n_signatures"),
            "signatures",
        )
    )
    with transient_steps(docs.sparkSession) as keep:
        nodes = distinct_texts(sketches, "signatures")
        postings = drop_singleton_buckets(
            materialize(_build_postings(nodes, threshold))
        )
        labels = link_buckets(
            postings,
            lambda tiles: _link_similar_sets(tiles, nodes, threshold),
            F.lit(1),
        )
        groups = keep(text_groups(nodes, labels))
    return add_component_id(sketches, groups).select(
        "doc_id", "n_signatures", "component_id"
    )
