"""Propensity models for session purchases and visitor returns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.functions.clock import DAY, HOUR
from webmart.functions.money import is_purchase
from webmart.functions.urls import strip_query_and_fragment, extract_section
from webmart.models.sessions import (
    fct_sessions,
    get_reportable_sessions,
    timestamped_struct,
)
from webmart.operators.dates import get_date_span
from webmart.operators.rows import filter_not_null, union_by_name
from webmart.operators.sequences import Rows, Timeline, running_max, running_sum
from webmart.runtime import materialize
from webmart.schema import SESSION_ID_COLUMNS, VISITOR_ID

# Categorical features are hashed, so model size is independent of their cardinality.
_NUM_HASH_FEATURES = 2**12
# L2 penalty, expressed in training rows. It shrinks rare categories towards the mean.
_PRIOR_STRENGTH = 5.0


def fit_predict_probability(
    train_df: DataFrame, test_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Fit a logistic regression and add the positive-class ``probability`` to ``test_df``.

    String features are categorical; null and unseen values are ignored. Unless ``train_df``
    contains both classes, every row gets the smoothed base rate.
    """
    num_rows, num_positives = train_df.agg(
        F.count("*"), F.count_if(F.col(label_col) == 1)
    ).first()
    if num_positives in (0, num_rows):
        return test_df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_rows + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="hashed", numFeatures=_NUM_HASH_FEATURES
    )
    model = LogisticRegression(
        featuresCol="hashed",
        labelCol=label_col,
        regParam=_PRIOR_STRENGTH / num_rows,
        standardization=False,
        tol=1e-4,
    ).fit(hasher.transform(train_df))
    predictions = model.transform(hasher.transform(test_df))
    return predictions.select(
        *test_df.columns, vector_to_array("probability")[1].alias("probability")
    )


def _log_count(count: Column | str) -> Column:
    return F.log1p(F.coalesce(count, F.lit(0)))


def _session_start_features(staged: DataFrame) -> DataFrame:
    """Build point-in-time features from each session's start and the visitor's prior activity."""
    sessions = get_reportable_sessions(
        fct_sessions(staged, opening=timestamped_struct("device_category", "country"))
    )
    session_starts = sessions.select(
        *SESSION_ID_COLUMNS,
        "session_date",
        "channel_group",
        "opening.device_category",
        "opening.country",
        extract_section(strip_query_and_fragment(F.col("landing_page"))).alias(
            "section"
        ),
        (F.col("purchases") > 0).cast("int").alias("purchased"),
        F.unix_micros("session_start_at").alias("time"),
        F.unix_micros("session_start_at").alias("opened"),
        F.lit(1).alias("sessions"),
    )
    actions = (
        filter_not_null(staged, VISITOR_ID, "event_timestamp")
        .filter(F.col("event_name").isin("add_to_cart", "purchase"))
        .groupBy(VISITOR_ID, F.col("event_timestamp").alias("time"))
        .agg(
            F.count_if(~is_purchase()).alias("carts"),
            F.count_if(is_purchase()).alias("orders"),
        )
    )
    history = Timeline([VISITOR_ID], "time").with_running(
        union_by_name([session_starts, actions]),
        past_sessions=running_sum("sessions", Rows.BEFORE),
        past_carts=running_sum("carts", Rows.BEFORE),
        past_orders=running_sum("orders", Rows.BEFORE),
        last_opened=running_max("opened", Rows.BEFORE),
    )
    return filter_not_null(history, "opened")


def predict_purchase_propensity(staged: DataFrame, test_days: int = 14) -> DataFrame:
    """Predict purchase probability at session start for the last ``test_days`` days.

    The model is trained on all earlier sessions.
    """
    start_time = F.col("time")
    derived_features = {
        "part_of_day": F.floor(F.pmod(start_time, F.lit(DAY)) / (6 * HOUR)).cast(
            "string"
        ),
        "returning": F.col("last_opened").isNotNull(),
        "log_days_away": _log_count((start_time - F.col("last_opened")) / DAY),
        "log_sessions": _log_count("past_sessions"),
        "has_carted": F.coalesce(F.col("past_carts") > 0, F.lit(False)),
        "orders_per_session": _log_count(F.try_divide("past_orders", "past_sessions")),
    }
    feature_cols = [
        "channel_group",
        "device_category",
        "country",
        "section",
        *derived_features,
    ]
    is_held_out = F.col("session_date") > F.date_sub(
        get_date_span(staged).last, test_days
    )
    examples = materialize(
        _session_start_features(staged)
        .withColumns(derived_features)
        .select(
            *SESSION_ID_COLUMNS,
            *feature_cols,
            "purchased",
            is_held_out.alias("held_out"),
        )
    )
    train_df = examples.filter(~F.col("held_out"))
    test_df = examples.filter("held_out")
    predictions = fit_predict_probability(train_df, test_df, feature_cols, "purchased")
    return predictions.select(*SESSION_ID_COLUMNS, "purchased", "probability")


def predict_return_propensity(events: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Predict the probability that each visitor seen by the cutoff returns within ``horizon_days``.

    The cutoff is ``horizon_days`` before the last date. The model is trained on a snapshot taken
    one horizon earlier, so its labels were already known at the cutoff.
    """
    age_days = F.datediff(
        F.date_sub(get_date_span(events).last, F.col("days_back")), "event_date"
    )
    is_observed = age_days >= 0
    snapshots = (
        filter_not_null(events, VISITOR_ID)
        .groupBy(VISITOR_ID, "event_date")
        .agg(F.count("*").alias("events"), F.bool_or(is_purchase()).alias("bought"))
        .withColumn("days_back", F.explode(F.lit([horizon_days, 2 * horizon_days])))
        .groupBy(VISITOR_ID, "days_back")
        .agg(
            F.bool_or(age_days.between(-horizon_days, -1))
            .cast("int")
            .alias("returned"),
            F.min(F.when(is_observed, age_days)).alias("idle_days"),
            F.max(F.when(is_observed, age_days)).alias("tenure"),
            F.count_if(is_observed).alias("active_days"),
            F.count_if(is_observed & (age_days < horizon_days)).alias("recent_days"),
            F.avg(F.when(is_observed, F.col("events"))).alias("daily_events"),
            F.bool_or(is_observed & F.col("bought")).alias("bought"),
        )
    )
    count_cols = ("idle_days", "tenure", "active_days", "recent_days", "daily_events")
    log_features = {f"log_{name}": _log_count(name) for name in count_cols}
    examples = materialize(filter_not_null(snapshots, "idle_days")).withColumns(
        log_features
    )
    at_cutoff = F.col("days_back") == horizon_days
    predictions = fit_predict_probability(
        examples.filter(~at_cutoff),
        examples.filter(at_cutoff),
        ["bought", *log_features],
        "returned",
    )
    return predictions.select(VISITOR_ID, "idle_days", "returned", "probability")
