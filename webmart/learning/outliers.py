"""Anomaly scoring to detect bot sessions and tracking errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.functions.clock import MINUTE
from webmart.functions.urls import strip_query_and_fragment
from webmart.runtime import materialize
from webmart.schema import SESSION_ID_COLUMNS

# Each feature is low for correctly tracked human traffic and high for bots or tracking errors.
SESSION_FEATURES = (
    "events",
    "pages",
    "minutes",
    "events_per_minute",
    "untimed_events",
    "start_errors",
)
# Lower bound on the log-scale spread between median and p99, for near-constant features.
_MIN_SPREAD = 0.5
# These indicate faults regardless of frequency, so they use a fixed weight instead of a fitted
# scale. A missing id, or a session with no timestamps, gets a scaled value of _FAULT_EXCESS.
FAULT_INDICATORS = ("missing_ids", "untimed_share")
_FAULT_EXCESS = 3.0


def _compute_session_features(staged: DataFrame) -> DataFrame:
    timestamp = F.col("event_timestamp")
    minutes = F.coalesce((F.max(timestamp) - F.min(timestamp)) / MINUTE, F.lit(0.0))
    return staged.groupBy(*SESSION_ID_COLUMNS).agg(
        F.count("*").alias("events"),
        F.count_distinct(strip_query_and_fragment(F.col("page_location"))).alias(
            "pages"
        ),
        minutes.alias("minutes"),
        (F.count("*") / F.greatest(minutes, F.lit(1.0))).alias("events_per_minute"),
        F.count_if(timestamp.isNull()).alias("untimed_events"),
        F.abs(F.count_if(F.col("event_name") == "session_start") - 1).alias(
            "start_errors"
        ),
        sum(F.isnull(name).cast("int") for name in SESSION_ID_COLUMNS).alias(
            "missing_ids"
        ),
        F.avg(timestamp.isNull().cast("int")).alias("untimed_share"),
    )


def _scale_features(sessions: DataFrame) -> dict[str, Column]:
    """Scale each log feature to 0 at or below the median and 1 at p99; add the weighted faults."""
    quantile_exprs = (
        F.percentile_approx(F.log1p(feature), [0.5, 0.99], 1_000)
        for feature in SESSION_FEATURES
    )
    scaled = {
        indicator: _FAULT_EXCESS * F.col(indicator) for indicator in FAULT_INDICATORS
    }
    for feature, quantiles in zip(
        SESSION_FEATURES, sessions.agg(*quantile_exprs).first(), strict=True
    ):
        median, p99 = quantiles or (0.0, 0.0)
        spread = max(p99 - median, _MIN_SPREAD)
        scaled[feature] = F.greatest((F.log1p(feature) - median) / spread, F.lit(0.0))
    return scaled


def score_session_anomalies(staged: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Return every session with its features and an anomaly ``score``.

    Covers the same sessions as the session fact table, including those with a null id.

    The baseline is fitted from session quantiles, which are robust to a few extreme sessions.
    The score is the Euclidean norm of the scaled features. Sessions at or above ``threshold`` are
    flagged ``is_unusual``, and ``reason`` names the feature with the largest scaled value.
    """
    sessions = materialize(_compute_session_features(staged))
    scaled = _scale_features(sessions)
    top_feature = F.greatest(
        *(
            F.struct(value.alias("excess"), F.lit(feature).alias("trait"))
            for feature, value in scaled.items()
        )
    )
    return (
        sessions.withColumn("score", F.sqrt(sum(value**2 for value in scaled.values())))
        .withColumn("is_unusual", F.col("score") >= threshold)
        .withColumn("reason", F.when(F.col("is_unusual"), top_feature["trait"]))
    )
