"""Split (A/B) tests: arm assignment and per-arm performance."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmart.functions.keys import weighted_choice
from webmart.functions.money import is_purchase, purchase_revenue
from webmart.operators.rows import filter_not_null
from webmart.runtime import collect_bounded
from webmart.schema import VISITOR_ID

# Arms are manually configured and inlined into the query plan, so their number is capped.
MAX_ACTIVE_ARMS = 10_000


def _filter_active_arms(arms: DataFrame) -> DataFrame:
    return arms.filter(F.col("weight") > 0)


def _assigned_arm_ids(arms: DataFrame) -> Column:
    """Build a generator expression that emits the visitor's assigned ``arm_id`` for each split."""
    splits = defaultdict(list)
    for arm in collect_bounded(
        _filter_active_arms(arms).orderBy("arm_id"), MAX_ACTIVE_ARMS
    ):
        splits[arm.split_name].append((F.lit(arm.arm_id), arm.weight))
    arm_ids = (
        weighted_choice(F.col(VISITOR_ID), choices, split)
        for split, choices in splits.items()
    )
    return F.explode(F.array(*arm_ids).cast("array<bigint>")).alias("arm_id")


def assign_weighted(events: DataFrame, arms: DataFrame) -> DataFrame:
    """Assign each visitor one arm per split, deterministically by visitor ID and arm weights."""
    visitors = filter_not_null(events, VISITOR_ID).select(VISITOR_ID).distinct()
    return (
        visitors.select(VISITOR_ID, _assigned_arm_ids(arms))
        .join(F.broadcast(_filter_active_arms(arms)), "arm_id")
        .select("split_name", VISITOR_ID, "arm_id", "arm_name")
    )


def split_test_readout(staged: DataFrame, arms: DataFrame) -> DataFrame:
    """Compute conversion and revenue per arm, with a two-proportion z-test against the first arm."""
    arm_metrics = (
        filter_not_null(staged, VISITOR_ID)
        .groupBy(VISITOR_ID)
        .agg(
            F.bool_or(is_purchase()).alias("bought"),
            F.sum(purchase_revenue()).alias("revenue"),
        )
        .select("bought", "revenue", _assigned_arm_ids(arms))
        .groupBy("arm_id")
        .agg(
            F.count("*").alias("visitors"),
            F.count_if("bought").alias("buyers"),
            F.avg("revenue").alias("revenue_per_visitor"),
        )
    )

    window = Window.partitionBy("split_name").orderBy("arm_id")
    visitors = F.col("visitors")
    buyers = F.col("buyers")
    control_visitors = F.first(visitors).over(window)
    control_buyers = F.first(buyers).over(window)
    rate = F.try_divide(buyers, visitors)
    pooled_rate = F.try_divide(buyers + control_buyers, visitors + control_visitors)
    variance = pooled_rate * (1 - pooled_rate)
    std_error = F.sqrt(
        F.try_divide(variance, visitors) + F.try_divide(variance, control_visitors)
    )
    z_score = F.try_divide(
        rate - F.try_divide(control_buyers, control_visitors), std_error
    )
    return (
        _filter_active_arms(arms)
        .join(arm_metrics, "arm_id", "left")
        .fillna(0, ["visitors", "buyers"])
        .select(
            "arm_id",
            "split_name",
            "arm_name",
            "visitors",
            "buyers",
            rate.alias("conversion_rate"),
            "revenue_per_visitor",
            F.when(F.row_number().over(window) > 1, z_score).alias("z_score"),
        )
    )
