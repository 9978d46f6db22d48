"""Behavioural segmentation of visitors using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.functions.money import purchase_revenue
from webmart.operators.rows import filter_not_null
from webmart.runtime import run_concurrently, materialize
from webmart.schema import VISITOR_ID

_BEHAVIOUR_FEATURES = ("sessions", "views", "additions", "revenue")
_RESTARTS_PER_BATCH = 3
_MAX_STARTS = 21
# Every iteration lowers the cost, so k-means converges without an iteration limit.
_MAX_ITERATIONS = 2**31 - 1


def _compute_visitor_features(staged: DataFrame) -> DataFrame:
    return (
        filter_not_null(staged, VISITOR_ID)
        .groupBy(VISITOR_ID)
        .agg(
            F.count_distinct("ga_session_id").alias("sessions"),
            F.count_if(F.col("event_name") == "page_view").alias("views"),
            F.count_if(F.col("event_name") == "add_to_cart").alias("additions"),
            F.sum(purchase_revenue()).alias("revenue"),
        )
    )


def _standardize_features(visitors: DataFrame) -> Column:
    """Return an array of log-transformed features, each scaled to zero mean and unit variance."""
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _BEHAVIOUR_FEATURES]
    moments = visitors.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    return F.array(
        *(
            (value - mean) / stddev if stddev else F.lit(0.0)
            for value, (mean, stddev) in zip(log_features, moments, strict=True)
        )
    )


def _fit_best_kmeans(points: DataFrame, segments: int) -> KMeansModel:
    """Return the lowest-cost model with no empty clusters, running k-means restarts in batches."""

    def fit_kmeans(seed: int) -> KMeansModel:
        # k-means|| initialization ignores weights and can waste a cluster on a single outlier,
        # such as a shared terminal.
        return KMeans(
            featuresCol="point",
            weightCol="count",
            predictionCol="segment",
            k=segments,
            initMode="random" if seed else "k-means||",
            maxIter=_MAX_ITERATIONS,
            tol=1e-3,
            seed=seed,
        ).fit(points)

    def count_nonempty_clusters(model: KMeansModel) -> int:
        return sum(size > 0 for size in model.summary.clusterSizes)

    for first_seed in range(0, _MAX_STARTS, _RESTARTS_PER_BATCH):
        runs = [
            partial(fit_kmeans, seed)
            for seed in range(first_seed, first_seed + _RESTARTS_PER_BATCH)
        ]
        models = run_concurrently(points.sparkSession, runs)
        best_model = min(
            models,
            key=lambda model: (
                -count_nonempty_clusters(model),
                model.summary.trainingCost,
            ),
        )
        if count_nonempty_clusters(best_model) == segments:
            return best_model
    raise RuntimeError(
        f"None of {_MAX_STARTS} starts of k-means used all {segments} segments."
    )


def segment_visitors(staged: DataFrame, segments: int = 5) -> DataFrame:
    """Return each visitor's sessions, views, cart additions, revenue and k-means ``segment``."""
    visitors = materialize(_compute_visitor_features(staged))
    standardized = visitors.withColumn("point", _standardize_features(visitors))
    # Most feature vectors are duplicates, so cluster the distinct points weighted by count.
    points = materialize(standardized.groupBy("point").count())
    segments = points.limit(segments).count()
    if segments < 2:
        return visitors.withColumn("segment", F.lit(0))
    vector = array_to_vector(F.col("point"))
    model = _fit_best_kmeans(points.withColumn("point", vector), segments)
    return model.transform(standardized.withColumn("point", vector)).drop("point")
