"""Queries that train and apply the ML models on the raw events in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from webmart.learning import forecast, outliers, propensity, recommendations, segments
from webmart.models.sessions import fct_sessions
from webmart.models.staging import read_staged, read_staged_for_revenue
from webmart.operators.dates import get_date_span


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase probability at session start for sessions in the last two weeks."""
    return propensity.predict_purchase_propensity(read_staged(spark, data_dir))


def visitor_return_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each visitor known as of two weeks ago has since returned."""
    return propensity.predict_return_propensity(read_staged(spark, data_dir))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each visitor to one of five behavioural segments."""
    return segments.segment_visitors(read_staged_for_revenue(spark, data_dir))


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen product pages to each visitor who has viewed products."""
    return recommendations.recommend_pages(read_staged(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample forecasts and actual sessions per channel for the last week."""
    staged = read_staged(spark, data_dir)
    return forecast.forecast_traffic(fct_sessions(staged), get_date_span(staged).last)


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every session for anomalies so reports can exclude crawlers and faulty trackers."""
    return outliers.score_session_anomalies(read_staged(spark, data_dir))
