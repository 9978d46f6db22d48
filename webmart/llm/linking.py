"""Cluster similar texts from candidate buckets without comparing every pair of duplicates.

A ``node`` is the digest of a text, so exact duplicates already share a node. Each bucket is
processed in two phases. First, its members are compared with a few pivots, which links most near
duplicates in linear time. Then only members outside the bucket's largest component are compared
with the rest. A pair is skipped only if it is already connected, so the resulting components match
those of an all-pairs comparison.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.operators.graphs import connected_components, relabel
from webmart.operators.joins import lookup_join
from webmart.runtime import replace_checkpoint, materialize, transient_steps

PIVOTS = 16
BLOCK_MEMBERS = 256
TILE_KEYS = ("bucket", "first_block", "second_block")


def distinct_texts(sketches: DataFrame, *columns: str) -> DataFrame:
    """Materialize one row per ``node`` with its minimum ``doc_id``, ``copies`` and ``columns``."""
    return materialize(
        sketches.groupBy("node").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(F.first(column).alias(column) for column in columns),
        )
    )


def drop_singleton_buckets(postings: DataFrame) -> DataFrame:
    """Materialize the (``node``, ``bucket``) rows of multi-member buckets, with bucket ``size``."""
    sizes = postings.groupBy("bucket").agg(F.count("*").alias("size"))
    buckets = materialize(sizes.filter(F.col("size") > 1))
    return replace_checkpoint(
        buckets, lookup_join(postings, buckets, "bucket", "inner", spread_by="node")
    )


def _assign_tiles(members: DataFrame, load: Column) -> DataFrame:
    """Hash each bucket's members into blocks and replicate them to their tiles (block pairs).

    Probe blocks are numbered first and are paired with themselves and all later blocks. Non-probe
    blocks are never paired with each other.
    """
    is_probe, block = F.col("probe"), F.col("block")
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    capped_load = F.least(load, F.lit(BLOCK_MEMBERS))

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, capped_load).otherwise(0)) / BLOCK_MEMBERS
        )

    block_counts = members.groupBy("bucket").agg(
        count_blocks(is_probe).alias("probe_blocks"),
        count_blocks(~is_probe).alias("other_blocks"),
    )
    member_hash = F.xxhash64("node", "bucket")
    block_id = F.when(is_probe, F.pmod(member_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(member_hash, other_blocks)
    )
    num_partners = probe_blocks + F.when(is_probe, other_blocks).otherwise(0)
    return (
        lookup_join(
            members,
            materialize(block_counts.filter(probe_blocks > 0)),
            "bucket",
            "inner",
            "node",
        )
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumn("first_block", F.least(block, "partner"))
        .withColumn("second_block", F.greatest(block, "partner"))
        .drop("size", "probe", "partner", "probe_blocks", "other_blocks")
    )


def _unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, flagging those outside the largest as probes."""
    labelled = materialize(
        members.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
    )
    largest_components = materialize(
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("largest"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
        .drop("n")
    )
    unresolved = lookup_join(
        labelled, largest_components, "bucket", "inner", spread_by="node"
    )
    return unresolved.withColumn("probe", F.col("label") != F.col("largest")).drop(
        "largest"
    )


def link_buckets(
    members: DataFrame, verify: Callable[[DataFrame], DataFrame], load: Column
) -> DataFrame:
    """Return the component ``label`` of each ``node`` linked to another in one of its buckets.

    ``members`` is the output of ``drop_singleton_buckets``. Each node counts as ``load`` members
    towards the block size, which keeps tiles bounded even for long texts. ``verify`` receives the
    members with their ``TILE_KEYS``, ``block`` and current ``label``. It compares the two blocks of
    each tile and returns the labels to merge as ``src`` and ``dst``.
    """

    def find_components(candidates: DataFrame) -> DataFrame:
        with transient_steps(members.sparkSession) as keep:
            edges = materialize(verify(_assign_tiles(candidates, load)).distinct())
            if edges.isEmpty():
                return keep(edges.toDF("node", "label"))
            return keep(connected_components(edges))

    bucket_size = F.col("size")
    is_pivot = F.pmod(F.xxhash64("bucket", "node"), F.ceil(bucket_size / PIVOTS)) == 0
    labels = find_components(
        members.withColumns({"label": F.col("node"), "probe": is_pivot})
    )

    large_bucket_members = members.filter(bucket_size > PIVOTS)
    if large_bucket_members.isEmpty():
        return labels
    updates = find_components(_unresolved_members(large_bucket_members, labels))
    return relabel(labels, updates, "label").unionByName(
        updates.join(labels, "node", "anti")
    )


def text_groups(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Map each ``distinct_texts`` row in a duplicate group to the group's canonical document.

    The canonical document has the smallest id (``component_id``); ``first_node`` is its text
    digest. Null ids sort last, and ties are broken by the smallest digest.
    """
    duplicates = materialize(
        texts.select("node", "doc_id", "copies")
        .join(labels, "node", "left")
        .filter(F.col("label").isNotNull() | (F.col("copies") > 1))
        .withColumn("label", F.coalesce("label", "node"))
    )
    canonical = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node"))
    canonical_docs = duplicates.groupBy("label").agg(
        canonical["doc_id"].alias("component_id"), canonical["node"].alias("first_node")
    )
    joined = lookup_join(
        duplicates, materialize(canonical_docs), "label", "inner", spread_by="node"
    )
    return joined.select("node", "component_id", "first_node")


def add_component_id(sketches: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``component_id`` from materialized ``text_groups``, defaulting to ``doc_id``."""
    joined = lookup_join(sketches, groups, "node", "left", spread_by="doc_id")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))
