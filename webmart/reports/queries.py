"""Entry points that compute each report directly from the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from webmart.models.events import dedupe_events, fct_events
from webmart.models.sessions import fct_sessions, sessions_with_device
from webmart.models.staging import read_staged, read_staged_for_revenue, stg_events
from webmart.models.traffic import dim_traffic_source
from webmart.reports import (
    attribution,
    audience,
    channels,
    conversion,
    experiments,
    navigation,
    products,
    site_structure,
    sketches,
)
from webmart.sources.deliveries import Deliveries, get_run_dates
from webmart.sources.inputs import raw_events, read_input
from webmart.sources.tables import DAILY_REACH
from webmart.sources.warehouse import Warehouse


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions for reports that do not need the landing page."""
    return fct_sessions(read_staged_for_revenue(spark, data_dir)).drop("landing_page")


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, engaged sessions and revenue per marketing channel."""
    staged = read_staged_for_revenue(spark, data_dir)
    return channels.channel_report(fct_sessions(staged), dim_traffic_source(staged))


def daily_channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily channel metrics with rolling 7-day totals and week-over-week growth."""
    return channels.daily_channel_trend(_sessions(spark, data_dir))


def campaign_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up session metrics from individual campaigns to the grand total."""
    return channels.campaign_rollup(_sessions(spark, data_dir))


def device_country_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session metrics for every combination of channel, device and country."""
    staged = read_staged_for_revenue(spark, data_dir)
    return channels.device_country_cube(sessions_with_device(staged))


def top_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's top 10 landing pages by session count."""
    return channels.top_landing_pages(fct_sessions(read_staged(spark, data_dir)))


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily channel metrics that would change if the delivered dates were reloaded."""
    deliveries = Deliveries.read(spark, data_dir)
    return channels.report_restatement(
        read_staged_for_revenue(spark, data_dir),
        stg_events(deliveries.events(deliveries.in_force), payloads_of="purchase"),
        get_run_dates(deliveries.in_force),
    )


def attribution_last_non_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each conversion to the last non-direct session in a 30-day lookback window."""
    return attribution.attribute_last_non_direct(_sessions(spark, data_dir))


def attribution_multi_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions and revenue to channels under four attribution models."""
    return attribution.attribute_multi_touch(_sessions(spark, data_dir))


def attribution_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the conversion loss from removing each channel from visitor journeys."""
    return attribution.compute_removal_effect(_sessions(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per channel at each funnel step, from page view to purchase."""
    return conversion.purchase_funnel(read_staged(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carts with no purchase within a day, for win-back campaigns."""
    return conversion.abandoned_carts(read_staged(spark, data_dir))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the hours and sessions to first purchase by acquisition channel."""
    return conversion.time_to_first_purchase(read_staged(spark, data_dir))


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchases, revenue and median purchase value per day and currency."""
    return conversion.revenue_by_currency(read_staged(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, cart additions and sales per product from deduplicated events."""
    return products.product_performance(
        dedupe_events(fct_events(read_staged(spark, data_dir)))
    )


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue for each weekly cohort of new visitors."""
    return audience.weekly_cohort_retention(read_staged_for_revenue(spark, data_dir))


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 1-, 7- and 28-day active visitors for every date."""
    return audience.rolling_active_visitors(raw_events(spark, data_dir))


def burst_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors who send 20 or more events within a minute."""
    return audience.burst_visitors(raw_events(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly visitors and flag spikes and drops relative to previous weeks."""
    return audience.traffic_anomalies(raw_events(spark, data_dir))


def assign_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each visitor to an arm in each traffic split."""
    arms = read_input(spark, data_dir, "split_arms")
    return experiments.assign_weighted(raw_events(spark, data_dir), arms)


def split_test_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each arm's conversion rate with the control arm of its traffic split."""
    arms = read_input(spark, data_dir, "split_arms")
    return experiments.split_test_readout(
        read_staged_for_revenue(spark, data_dir), arms
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from each page to the next page viewed."""
    return navigation.page_transitions(read_staged(spark, data_dir))


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, entrances, exits and time spent per page."""
    return navigation.page_engagement(read_staged(spark, data_dir))


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common three-page paths."""
    return navigation.top_page_paths(read_staged(spark, data_dir))


def pages_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five pages that most often co-occur with each page in a session."""
    return navigation.pages_viewed_together(read_staged(spark, data_dir))


def similar_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page pairs whose visitor sets have a Jaccard similarity of at least 0.25."""
    return navigation.similar_pages(read_staged(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank over observed transitions."""
    return site_structure.page_importance(read_staged(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from a home page, to identify hard-to-reach content."""
    return site_structure.click_depth(read_staged(spark, data_dir))


def page_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pages into site areas using community detection on page transitions."""
    return site_structure.page_communities(read_staged(spark, data_dir))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a visitor sketch per date and channel, then estimate weekly reach from the sketches."""
    daily_sketches = sketches.daily_reach(read_staged(spark, data_dir))
    return sketches.weekly_reach(
        Warehouse.temporary(spark).replace(DAILY_REACH, daily_sketches)
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the visitor overlap between each pair of channels."""
    return sketches.audience_overlap(read_staged(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of session duration, event count and revenue per channel."""
    return sketches.session_quantiles(_sessions(spark, data_dir))


def approx_frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's most viewed full URLs, with estimated view counts."""
    return sketches.frequent_urls(read_staged(spark, data_dir))
