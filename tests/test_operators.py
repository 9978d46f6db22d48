"""Test skew-resistant operators against native Spark or brute-force equivalents."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, permutations
from operator import ge, gt, le, lt

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from webmart.operators import groups, overlaps
from webmart.operators.cooccurrence import Cooccurrence
from webmart.operators.joins import Salted
from webmart.operators.rows import get_covering_ranges, in_ranges
from webmart.operators.sequences import (
    Rows,
    Timeline,
    assign_time_slices,
    running_max,
    running_min,
    running_sum,
)
from webmart.runtime import create_literal_df, materialize


def full_key_window():
    return Window.partitionBy("key").orderBy("time", "tie")


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(7)
    rows = [
        (
            rng.choice("hhhhabc"),
            rng.randint(-60, 60),
            tiebreaker,
            rng.choice([None, *range(-3, 4)]),
        )
        for tiebreaker in range(300)
    ]
    schema = {"key": "string", "time": "bigint", "tie": "int", "value": "bigint"}
    return create_literal_df(spark, [*rows, ("alone", 5, 0, None)], schema)


@pytest.fixture(params=[1, 7, 1_000], ids="slices-of-{}".format)
def timeline(request):
    return Timeline(["key"], "time", ["tie"], slice_length=request.param)


def test_with_neighbours_matches_lag_and_lead(series, timeline):
    expected_df = series.select(
        "*", *(fn("value").over(full_key_window()) for fn in (F.lag, F.lead))
    )
    assert_same_rows(
        timeline.with_neighbours(series, ["value"], ["value"]), expected_df
    )


def test_running_aggregates_match_native_windows(series, timeline):
    frame_bounds = {
        Rows.BEFORE: (Window.unboundedPreceding, -1),
        Rows.UP_TO_HERE: (Window.unboundedPreceding, 0),
        Rows.FROM_HERE: (0, Window.unboundedFollowing),
        Rows.AFTER: (1, Window.unboundedFollowing),
    }
    aggregates, window_exprs = {}, {}
    for frame, bounds in frame_bounds.items():
        for running_fn, native_fn in (
            (running_sum, F.sum),
            (running_min, F.min),
            (running_max, F.max),
        ):
            name = f"{running_fn.__name__}_{frame.name}"
            aggregates[name] = running_fn("value", frame)
            window_exprs[name] = native_fn("value").over(
                full_key_window().rowsBetween(*bounds)
            )
    assert_same_rows(
        timeline.with_running(series, **aggregates), series.withColumns(window_exprs)
    )


def test_equal_timestamps_are_window_peers_without_tiebreaker(series):
    rows = series.fillna(0).collect()

    def frame_sum(row, in_frame):
        values = [
            other.value
            for other in rows
            if other.key == row.key and in_frame(other.time)
        ]
        return sum(values) if values else None

    actual_df = Timeline(["key"], "time", slice_length=7).with_running(
        series.fillna(0), **{frame.name: running_sum("value", frame) for frame in Rows}
    )
    expected = [
        (
            *row,
            *(
                frame_sum(row, partial(compare, row.time))
                for compare in (gt, ge, le, lt)
            ),
        )
        for row in rows
    ]
    assert_same_rows(actual_df, expected)


def test_trailing_sum_matches_sliding_window(series, timeline):
    window = Window.partitionBy("key").orderBy("time").rangeBetween(-9, 0)
    expected_df = series.withColumn(
        "total", F.coalesce(F.sum("value").over(window), F.lit(0))
    )
    assert_same_rows(
        timeline.with_trailing_sum(series, "value", 10, "total"), expected_df
    )


def test_time_slicing_splits_hot_key_burst_and_preserves_results(spark, salting):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    time = F.pmod(F.xxhash64("id"), F.lit(900_000_000))
    df = spark.range(6_000).select(
        key.alias("key"), time.alias("time"), F.col("id").alias("tie")
    )
    slices = (
        assign_time_slices(df, ["key"], "time")
        .groupBy("key", "_slice")
        .count()
        .collect()
    )
    assert (
        max(row["count"] for row in slices) < 20
        and sum(row.key >= 0 for row in slices) == 500
    )

    timeline = Timeline(["key"], "time", ["tie"])
    actual_df = timeline.with_running(
        timeline.with_neighbours(df, ["tie"]), total=running_sum("tie")
    )
    window_exprs = (fn("tie").over(full_key_window()) for fn in (F.lag, F.sum))
    assert_same_rows(actual_df, df.select("*", *window_exprs))


@pytest.mark.parametrize("step", [1, 10**15])
def test_covering_ranges_include_all_values_within_range_limit(spark, step):
    values = [None, -(2**63), *range(0, 500 * step, step)]
    df = create_literal_df(spark, zip(values), {"n": "bigint"})
    ranges = get_covering_ranges(df, F.col("n"), width=100)
    out_of_range_df = create_literal_df(spark, [(-5,), (2**62,)], {"n": "bigint"})
    assert len(ranges) <= 64
    assert_same_rows(
        df.union(out_of_range_df).filter(in_ranges(F.col("n"), ranges)), df
    )


def test_salted_group_sum_matches_window_sum(series):
    actual_df = groups.with_group_sum(
        series, ["key"], F.col("value"), F.col("tie"), "total"
    )
    expected_df = series.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(actual_df, expected_df)


def test_salted_join_distributes_hot_key_and_preserves_results(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key = F.when(F.col("id") < 150_000, 0).when(F.col("id") > 150_009, F.col("id"))
    df = materialize(
        spark.range(300_000).select(key.alias("key"), F.xxhash64("id").alias("row"))
    )
    lookup_df = spark.range(200_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )

    actual_df = Salted(df, "key").join(lookup_df, "left")
    expected_df = df.join(lookup_df, "key", "left")
    assert (
        actual_df.exceptAll(expected_df).isEmpty()
        and actual_df.count() == expected_df.count()
    )
    assert Salted(df.filter("key < 0"), "key").join(lookup_df).isEmpty()
    partition_counts_df = (
        actual_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 75_000


def test_global_row_number_is_consecutive_across_partitions(series, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sort_cols = [F.desc("time"), "tie", "key"]
    expected = [
        (*row, i) for i, row in enumerate(series.orderBy(*sort_cols).collect(), 1)
    ]
    assert_same_rows(groups.with_global_row_number(series, sort_cols), expected)


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    values_by_key = {
        "one": [4.0],
        "two": [-1e9, 1e-9],
        "equal": [2.5] * 10,
        "crowded": [1000 + rng.random() / 1e3 for _ in range(101)],
        "spread": [
            rng.choice([-1, 0, 1]) * rng.lognormvariate(2, 2) // 1 for _ in range(500)
        ],
    }
    rows = [
        (key, value)
        for key, values in values_by_key.items()
        for value in [*values, None]
    ]
    df = create_literal_df(
        spark, [*rows, ("none", None)], {"key": "string", "value": "double"}
    )
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    expected = [
        (key, *np.quantile(values, list(quantiles.values())).tolist())
        for key, values in values_by_key.items()
    ]
    assert_same_rows(groups.exact_quantiles(df, ["key"], "value", quantiles), expected)


@pytest.fixture(scope="module")
def baskets():
    """Return baskets ranging in size from a single item to nearly all items."""
    rng = random.Random(11)
    items = [f"item {i}" for i in range(60)] + ["", "～", "🌿"]
    sizes = [60, 55, 40, 30, 12, 9, 9, *(rng.randint(1, 4) for _ in range(25))]
    return {basket_id: rng.sample(items, size) for basket_id, size in enumerate(sizes)}


@pytest.fixture(scope="module", params=[1, 9, 64], ids="narrow-up-to-{}".format)
def index(spark, baskets, request):
    rows = [
        (basket_id, item) for basket_id, items in baskets.items() for item in items
    ] * 2
    df = create_literal_df(spark, rows, {"basket": "int", "article": "string"})
    return Cooccurrence(df, ["basket"], "article", narrow_items=request.param)


def test_top_partners_match_brute_force(baskets, index, monkeypatch):
    monkeypatch.setattr(overlaps, "BLOCK_ROWS", 70)
    cooccurrence_counts = defaultdict(Counter)
    for items in baskets.values():
        for item, other in permutations(items, 2):
            cooccurrence_counts[item][other] += 1
    expected = [
        (item, position, other, counts[other])
        for item, counts in cooccurrence_counts.items()
        for position, other in enumerate(
            sorted(counts, key=lambda o: (-counts[o], o))[:4], 1
        )
    ]
    actual_df = index.described(index.top_partners(4))
    assert_same_rows(
        actual_df.select("item", "position", "other_item", "shared"), expected
    )


@pytest.mark.parametrize("threshold", [0.25, 0.6])
def test_similar_pairs_match_brute_force(baskets, index, threshold):
    item_baskets = defaultdict(set)
    for basket_id, items in baskets.items():
        for item in items:
            item_baskets[item].add(basket_id)
    jaccard_scores = [
        (
            a,
            b,
            len(item_baskets[a] & item_baskets[b])
            / len(item_baskets[a] | item_baskets[b]),
        )
        for a, b in combinations(sorted(item_baskets), 2)
    ]
    actual_df = index.similar_pairs(threshold).select(
        "item", "other_item", "similarity"
    )
    assert_same_rows(
        actual_df, [pair for pair in jaccard_scores if pair[2] >= threshold]
    )


def test_cooccurrence_avoids_pair_explosion_for_large_groups(spark):
    # Self-joining these 20 groups of 20,000 items would produce 8 billion rows.
    crawler_id = F.col("id") % 20
    page_offset = F.floor(F.col("id") / 20)
    views_df = (
        spark.range(400_000)
        .select(crawler_id, page_offset + 500 * crawler_id)
        .toDF("crawler", "page")
    )
    index = Cooccurrence(views_df, ["crawler"], "page")
    actual_df = index.described(index.top_partners(2)).filter("item = 15000")
    assert_same_rows(
        actual_df.select("other_item", "shared"), [(9_500, 20), (9_501, 20)]
    )
