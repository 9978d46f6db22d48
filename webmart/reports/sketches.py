"""Approximate reports built on mergeable sketches, whose size is bounded regardless of traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.functions.clock import SECOND, week_start
from webmart.functions.traffic import channel_group
from webmart.models.sessions import get_reportable_sessions
from webmart.models.staging import with_page_location
from webmart.operators.rows import filter_not_null
from webmart.schema import VISITOR_ID

# 2^14 HyperLogLog registers: a standard error of 0.8% in about 16 KB.
_HLL_LG_CONFIG_K = 14
# 2^16 retained hashes: a standard error of 0.4% of the union in at most 1 MB.
_THETA_LG_NOM_ENTRIES = 16
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# With this many counters a frequent-items sketch overcounts by at most 0.05% of its input.
_MAX_TRACKED_URLS = 5_000

PERCENTILES = (50, 90, 99)


def _visitor_hash() -> Column:
    """Hash the visitor ID, because sketches ignore empty strings, which are valid IDs."""
    return F.xxhash64(VISITOR_ID)


def daily_reach(staged: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of visitors per date and channel."""
    return (
        filter_not_null(staged, VISITOR_ID)
        .groupBy("event_date", channel_group().alias("channel_group"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg(_visitor_hash(), _HLL_LG_CONFIG_K).alias("audience"),
        )
    )


def weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors per week and channel from ``daily_reach``; null marks a total."""
    return (
        daily_sketches.withColumn("week_start", week_start(F.col("event_date")))
        .cube("week_start", "channel_group")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("visitors"),
        )
    )


def audience_overlap(staged: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of visitors for each pair of channels."""
    channel_sketches = (
        filter_not_null(staged, VISITOR_ID)
        .groupBy(channel_group().alias("channel"))
        .agg(F.theta_sketch_agg(_visitor_hash(), _THETA_LG_NOM_ENTRIES).alias("sketch"))
        # There are six channels, so their sketches fit in one row.
        .agg(F.collect_list(F.struct("channel", "sketch")).alias("audiences"))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.sketch", "b.sketch", _THETA_LG_NOM_ENTRIES)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.sketch", "b.sketch")
    )
    return (
        channel_sketches.withColumn("a", F.explode("audiences"))
        .select("a", F.explode("audiences").alias("b"))
        .filter(F.col("a.channel") < F.col("b.channel"))
        .select(
            F.col("a.channel").alias("channel_a"),
            F.col("b.channel").alias("channel_b"),
            union_size.alias("in_either"),
            F.least(intersection_size, union_size).alias("in_both"),
        )
    )


def session_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate percentiles of session duration, event count and revenue per channel.

    Revenue percentiles include only sessions with a purchase.
    """
    metrics = {
        "seconds": (F.unix_micros("session_end_at") - F.unix_micros("session_start_at"))
        / SECOND,
        "events": F.col("event_count").cast("double"),
        "revenue": F.when(F.col("purchases") > 0, F.col("revenue")),
    }
    metric_values = (
        get_reportable_sessions(sessions)
        .withColumns(metrics)
        .unpivot("channel_group", list(metrics), "metric", "value")
    )
    estimates = F.percentile_approx(
        "value", [p / 100 for p in PERCENTILES], _PERCENTILE_ACCURACY
    )
    by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    return (
        filter_not_null(metric_values, "value")
        .groupBy("channel_group", "metric")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select("*", F.explode(by_percentile).alias("percentile", "estimate"))
        .select("channel_group", "metric", "percentile", "n", "estimate")
    )


def frequent_urls(staged: DataFrame) -> DataFrame:
    """Find the full URLs that account for about 0.5% or more of each week's page views.

    The threshold is 0.45%, so sketch error can neither exclude a URL with a 0.5% share nor include
    one below 0.4%. At most 250 URLs can reach that share.
    """
    views = with_page_location(staged.filter(F.col("event_name") == "page_view"))
    top_urls = F.call_function(
        "approx_top_k", F.col("page_location"), F.lit(250), F.lit(_MAX_TRACKED_URLS)
    )
    return (
        views.groupBy(week_start(F.col("event_date")).alias("week_start"))
        .agg(F.count("*").alias("week_views"), top_urls.alias("leaders"))
        .select(
            "week_start",
            F.inline("leaders").alias("page_location", "views"),
            "week_views",
        )
        .filter(F.col("views") >= 0.0045 * F.col("week_views"))
    )
