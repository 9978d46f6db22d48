"""Exact co-occurrence counts for item pairs, such as the sessions that viewed two pages.

Pairing the items of a group is quadratic, and a crawler's session contains nearly every page. So
only narrow groups generate candidate pairs, whose overlap in wide groups is counted with bitmasks.
Items that could still qualify with a partner from wide groups alone need an additional search.
Items in the same wide groups form an equivalence class, so that search runs once per class.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.operators.groups import top_n_per_group
from webmart.operators.joins import Salted
from webmart.operators.overlaps import OverlapSelector, find_overlaps
from webmart.operators.rows import union_by_name
from webmart.runtime import replace_checkpoint, materialize

# Groups with more items than this are wide. This bounds the pairs generated per input row.
NARROW_ITEMS = 64
_MASK_BITS = 64


def _add_other_prefix(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.withColumnsRenamed({column: f"other_{column}" for column in columns})


class Cooccurrence:
    """An index of which ``item`` occurs in which ``group``. The input may contain duplicates.

    ``items`` holds each item's ``id`` and ``size`` (its number of groups). Items in fewer than
    ``min_groups`` groups are excluded. Results use ids; ``described`` joins the items back in.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_keys: Sequence[str],
        item: str,
        min_groups: int = 1,
        narrow_items: int = NARROW_ITEMS,
    ):
        members = materialize(
            rows.select(
                F.struct(*group_keys).alias("key"), F.col(item).alias("item")
            ).distinct()
        )
        group_sizes = materialize(members.groupBy("key").count())
        self.group_count = group_sizes.count()
        # Only wide groups are assigned a numeric ``group`` id.
        wide_groups = group_sizes.filter(F.col("count") > narrow_items).select("key")
        wide_groups = replace_checkpoint(
            group_sizes,
            wide_groups.withColumn("group", F.monotonically_increasing_id()),
        )
        members = replace_checkpoint(
            members, Salted(members, "key").join(wide_groups, "left")
        )

        is_wide = F.col("group").isNotNull()
        class_hashes = (
            F.bit_xor(F.when(is_wide, F.xxhash64(F.lit(seed), "group")))
            for seed in (1, 2)
        )
        # Ids preserve the item sort order, so pairs can be shuffled and ranked as integers.
        self.items = materialize(
            members.groupBy("item")
            .agg(
                F.count("*").alias("size"),
                F.count("group").alias("wide"),
                F.array(*class_hashes).alias("class"),
            )
            .filter(F.col("size") >= min_groups)
            .orderBy("item")
            .withColumn("id", F.monotonically_increasing_id())
        )
        members_with_ids = (
            Salted(members, "item").join(self.items).drop("item", "class")
        )
        self._members = replace_checkpoint(members, members_with_ids)
        self._wide = self._members.filter(is_wide).select("group", "id", "size")

    def top_partners(self, limit: int) -> DataFrame:
        """Return the top ``limit`` ``other_id`` values for each ``id`` by ``shared`` group count.

        The rank is in ``position``. Ties are broken by the lowest ``other_id``.
        """

        def top_pairs(pairs: DataFrame, n: int) -> DataFrame:
            return top_n_per_group(pairs, ["id"], [F.desc("shared"), "other_id"], n)

        def select_top_overlaps(
            size: int, partner_sizes: np.ndarray, shared: np.ndarray
        ) -> np.ndarray:
            top_indices = np.flatnonzero(shared >= np.sort(shared)[-limit - 1 :][0])
            return top_indices[
                np.argsort(-shared[top_indices], kind="stable")[: limit + 1]
            ]

        # The narrow-group count at rank ``limit`` is a lower bound for every pair in the result.
        narrow_pairs = materialize(self._narrow_pairs(F.col("a.id") != F.col("b.id")))
        last_ranked = top_pairs(narrow_pairs, limit).filter(F.col("position") == limit)
        cutoff = F.coalesce("shared", F.lit(1)).alias("bar")
        cutoffs = materialize(
            self.items.join(last_ranked, "id", "left").select(
                "id", "wide", "class", cutoff
            )
        )
        candidates = (
            Salted(narrow_pairs, "id")
            .join(cutoffs)
            .filter(F.expr("shared + wide >= bar"))
        )

        # An item may appear in the top results of its own class, so fetch one extra.
        search_items = self._with_delegate(
            cutoffs.filter(F.col("wide") >= F.col("bar")), "class"
        )
        targets = top_n_per_group(
            self.items.filter(F.col("wide") > 0), ["class"], ["id"], limit + 1
        )
        overlaps = top_pairs(
            self._search(search_items, targets, select_top_overlaps), limit + 1
        )
        wide_pairs = Salted(search_items, "delegate").join(
            overlaps.withColumnRenamed("id", "delegate")
        )
        return top_pairs(self._counted_in_full(candidates, wide_pairs), limit)

    def similar_pairs(self, threshold: float) -> DataFrame:
        """Return ``described`` pairs with Jaccard ``similarity >= threshold``, lower id first."""

        def is_similar(
            size: int, partner_sizes: np.ndarray, shared: np.ndarray
        ) -> np.ndarray:
            return shared / (size + partner_sizes - shared) >= threshold

        size_ratio = F.least("a.size", "b.size") / F.greatest("a.size", "b.size")
        narrow_pairs = self._narrow_pairs(
            (F.col("a.id") < F.col("b.id")) & (size_ratio >= threshold)
        )

        mostly_wide = self.items.filter(F.col("wide") / F.col("size") >= threshold)
        search_items = self._with_delegate(mostly_wide, "class", "size")
        overlaps = self._search(
            search_items, search_items.filter("id = delegate"), is_similar
        )
        # Every pair of items from two similar classes belongs in the result.
        wide_pairs = (
            overlaps.toDF("delegate", "other_delegate", "shared")
            .join(search_items, "delegate")
            .join(_add_other_prefix(search_items, "id", "delegate"), "other_delegate")
            .filter(F.col("id") < F.col("other_id"))
        )
        similarity = F.col("shared") / (
            F.col("size") + F.col("other_size") - F.col("shared")
        )
        pairs = self.described(self._counted_in_full(narrow_pairs, wide_pairs))
        return pairs.withColumn("similarity", similarity).filter(
            similarity >= threshold
        )

    def described(self, pairs: DataFrame) -> DataFrame:
        """Add the ``item`` and ``size`` of each ``id``, and the same for ``other_id``."""
        pairs = materialize(pairs)
        lookup = self.items.select("id", "item", "size")
        enriched = Salted(pairs, "id").join(lookup)
        return Salted(pairs, "other_id").join(
            _add_other_prefix(lookup, *lookup.columns), rows=enriched
        )

    def _narrow_pairs(self, condition: Column) -> DataFrame:
        """Count ``shared`` narrow groups for item pairs (``a``, ``b``) matching ``condition``."""
        return (
            self._members.filter(F.col("group").isNull())
            .groupBy("key")
            .agg(F.sort_array(F.collect_list(F.struct("id", "size"))).alias("basket"))
            .filter(F.size("basket") > 1)
            .groupBy("basket")
            .count()
            .withColumn("a", F.explode("basket"))
            .withColumn("b", F.explode("basket"))
            .filter(condition)
            .groupBy("a.id", F.col("b.id").alias("other_id"))
            .agg(F.sum("count").alias("shared"))
        )

    @staticmethod
    def _with_delegate(items: DataFrame, *columns: str) -> DataFrame:
        """Map each ``id`` to its ``delegate``, the lowest id with equal values in ``columns``."""
        keyed = items.select("id", F.struct(*columns).alias("kind"))
        delegates = keyed.groupBy("kind").agg(F.min("id").alias("delegate"))
        return materialize(Salted(keyed, "kind").join(delegates).drop("kind"))

    def _search(
        self, search_items: DataFrame, targets: DataFrame, selector: OverlapSelector
    ) -> DataFrame:
        """Find wide-group overlaps between the delegates of ``search_items`` and ``targets``."""
        wide_members = Salted(self._wide, "id")
        sides = (search_items.filter("id = delegate"), targets)
        return find_overlaps(
            *(materialize(wide_members.join(df.select("id"))) for df in sides), selector
        )

    def _counted_in_full(
        self, narrow_pairs: DataFrame, wide_pairs: DataFrame
    ) -> DataFrame:
        """Total ``shared`` for each pair: its wide-group count plus any narrow-group count."""
        pair_keys = ("id", "other_id")
        pairs = materialize(
            union_by_name(
                [
                    narrow_pairs.select(*pair_keys, "shared"),
                    wide_pairs.select(*pair_keys),
                ]
            )
            .filter(F.col("id") != F.col("other_id"))
            .groupBy(*pair_keys)
            .agg(F.max("shared").alias("shared"))
        )
        word = F.expr(f"`group` div {_MASK_BITS}").alias("word")
        bit = F.expr(f"shiftleft(1L, int(`group` % {_MASK_BITS}))")
        masks = materialize(
            self._wide.groupBy("id", word).agg(F.bit_or(bit).alias("mask"))
        )
        wide_counts = (
            Salted(pairs, "id")
            .join(masks)
            .join(_add_other_prefix(masks, "id", "mask"), ["other_id", "word"])
            .select(
                *pair_keys, F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask")))
            )
        )
        return (
            pairs.union(wide_counts)
            .groupBy(*pair_keys)
            .agg(F.sum("shared").alias("shared"))
        )
