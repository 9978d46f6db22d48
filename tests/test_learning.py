"""Test the ML models for holdout accuracy, data leakage and edge-case handling."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.builders import day, make_event, make_staged_df
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from webmart.learning import (
    forecast,
    outliers,
    propensity,
    queries,
    recommendations,
    segments,
)
from webmart.models.sessions import fct_sessions
from webmart.models.staging import read_staged
from webmart.operators.dates import get_date_span
from webmart.runtime import create_literal_df

LAST_DATE = "(SELECT max(event_date) FROM raw_events)"


@pytest.fixture(params=["busy_store", "odd", "empty"])
def data_dir(request):
    """Return each dataset's directory. Only ``busy_store`` is large enough to measure accuracy."""
    return request.getfixturevalue(f"{request.param}_dir")


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels) == 1
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_purchase_propensity_beats_channel_rate_baseline(
    spark, data_dir, busy_store_dir
):
    expected = fetch_sql_rows(
        data_dir,
        "SELECT user_pseudo_id, ga_session_id, (purchases > 0)::INT AS bought, "
        f"avg(bought) FILTER (session_date <= {LAST_DATE} - 14) OVER (PARTITION BY channel_group) "
        f"FROM reportable_sessions QUALIFY session_date > {LAST_DATE} - 14",
        "reportable_sessions",
    )
    actual = collect_rows(queries.purchase_propensity(spark, data_dir))
    assert_same_rows([row[:3] for row in actual], [row[:3] for row in expected])
    assert all(0 <= row[3] <= 1 for row in actual)
    if data_dir == busy_store_dir:
        model_auc, baseline_auc = (
            area_under_curve([row[3] for row in rows], [row[2] for row in rows])
            for rows in (actual, expected)
        )
        assert model_auc > baseline_auc + 0.05


def test_purchase_propensity_does_not_leak_later_session_events(spark, store_dir):
    history_df = read_staged(spark, store_dir)
    last_date = history_df.agg(F.max("event_date")).first()[0]
    start = (last_date - day(0)).days * 86_400
    landing_events = [
        make_event(start, user=user, page_location="https://s/")
        for user in ("buys", "leaves")
    ]
    later_events = [
        make_event(start, "add_to_cart", "buys"),
        make_event(
            start + 5,
            "purchase",
            "buys",
            value=50,
            device_category="desktop",
            country="X",
        ),
    ]
    scored_df = propensity.predict_purchase_propensity(
        history_df.unionByName(make_staged_df(spark, landing_events + later_events))
    )
    buyer, non_buyer = sorted(
        scored_df.where("user_pseudo_id IN ('buys', 'leaves')").collect()
    )
    assert (buyer.purchased, non_buyer.purchased) == (1, 0)
    assert buyer.probability == non_buyer.probability


def test_return_propensity_beats_base_rate(spark, data_dir, busy_store_dir):
    expected = fetch_sql_rows(
        data_dir,
        "SELECT user_pseudo_id, min(age) FILTER (age >= 0) AS idle, (min(age) < 0)::INT "
        f"FROM (SELECT user_pseudo_id, {LAST_DATE} - 14 - event_date AS age FROM raw_events) "
        "WHERE user_pseudo_id NOTNULL GROUP BY user_pseudo_id HAVING idle NOTNULL",
    )
    actual = collect_rows(queries.visitor_return_propensity(spark, data_dir))
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= row[3] <= 1 for row in actual)
    if data_dir == busy_store_dir:
        labels, probabilities = np.array([row[2:] for row in actual]).T
        assert np.mean((labels - probabilities) ** 2) < 0.97 * labels.var()


def drop_recent_views(events_df):
    """Filter out page views from the last 14 days of the data."""
    is_recent = F.col("event_date") > F.date_sub(get_date_span(events_df).last, 14)
    return events_df.where(~(is_recent & F.col("event_name").eqNullSafe("page_view")))


def test_return_propensity_does_not_leak_post_cutoff_events(spark, store_dir):
    events_df = read_staged(spark, store_dir)
    before = sorted(collect_rows(propensity.predict_return_propensity(events_df)))
    # Invert the labels: only visitors who originally did not return now do.
    last_date = events_df.agg(F.max("event_date")).first()[0]
    return_events = [
        make_event(0, user=row[0], event_date=last_date) for row in before if not row[2]
    ]
    history_df = events_df.where(
        F.col("event_date") <= F.date_sub(F.lit(last_date), 14)
    )
    after = sorted(
        collect_rows(
            propensity.predict_return_propensity(
                history_df.union(make_staged_df(spark, return_events))
            )
        )
    )
    assert [1 - row[2] for row in after] == [row[2] for row in before]
    assert [row[3] for row in after] == pytest.approx(
        [row[3] for row in before], abs=1e-6
    )


def test_visitors_are_assigned_to_nearest_centroid(spark, data_dir):
    expected = fetch_sql_rows(
        data_dir,
        "SELECT user_pseudo_id, count(DISTINCT ga_session_id), "
        "count(*) FILTER (event_name = 'page_view'), count(*) FILTER (event_name = 'add_to_cart'), "
        "sum(revenue) FROM keyed_events WHERE user_pseudo_id NOTNULL GROUP BY ALL",
        "keyed_events",
    )
    actual = collect_rows(queries.visitor_segments(spark, data_dir))
    assert_same_rows([row[:5] for row in actual], expected)
    if actual:
        log_features = np.log1p(np.maximum([row[1:5] for row in actual], 0))
        points = (log_features - log_features.mean(0)) / log_features.std(0)
        labels = np.array([row[5] for row in actual])
        assert set(labels) == set(range(5))
        centroids = np.array([points[labels == label].mean(0) for label in range(5)])
        nearest_labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
            axis=1
        )
        assert np.mean(nearest_labels == labels) >= 0.97


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_visitor_profiles_get_separate_segments(spark, kinds):
    events = [
        make_event(view, user=f"{profile}{suffix}")
        for profile in range(kinds)
        for suffix in "ab"
        for view in range(profile + 1)
    ]
    segments_df = segments.segment_visitors(make_staged_df(spark, events))
    actual = set(collect_rows(segments_df.select("views", "segment")))
    assert sorted(segment for _, segment in actual) == list(range(kinds))


def test_kmeans_raises_if_cluster_is_empty_after_all_restarts(spark, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_STARTS", 3)
    point = array_to_vector(F.array((F.col("id") % 2).cast("double")))
    with pytest.raises(RuntimeError, match="all 3 segments"):
        segments._fit_best_kmeans(
            spark.range(4).select(point.alias("point"), F.lit(1).alias("count")), 3
        )


def test_top_unseen_items_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "BLOCK_VISITORS", 3)
    monkeypatch.setattr(recommendations, "BLOCK_PAGES", 16)
    rng = np.random.default_rng(1)
    user_factors, item_factors = (
        rng.integers(-4, 5, (n, 3)).astype(float) for n in (7, 40)
    )
    rankings = np.argsort(-user_factors @ item_factors.T, kind="stable").tolist()
    seen_counts = dict(enumerate([0, 1, 5, 21, 30, 38, 40]))
    seen_pairs = [
        (user, item) for user, n in seen_counts.items() for item in rankings[user][:n]
    ]
    users_df, items_df = (
        create_literal_df(
            spark,
            enumerate(factors.tolist()),
            {id_col: "int", "features": "array<float>"},
        )
        for id_col, factors in (("user", user_factors), ("item", item_factors))
    )
    views_df = create_literal_df(spark, seen_pairs, {"user": "int", "item": "int"})
    assert_same_rows(
        recommendations.top_unseen_items(users_df, items_df, views_df, 5).select(
            "user", "position", "item"
        ),
        [
            (user, *ranked_item)
            for user, n in seen_counts.items()
            for ranked_item in enumerate(rankings[user][n:][:5], 1)
        ],
    )


def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, data_dir, busy_store_dir
):
    train_pages = defaultdict(set)
    holdout_pages = defaultdict(set)
    for visitor, page, is_holdout in fetch_sql_rows(
        data_dir,
        "SELECT user_pseudo_id, regexp_extract(page_location, '^[^?#]*') AS page, "
        f"event_date > {LAST_DATE} - 14 FROM stg_events "
        "WHERE event_name = 'page_view' AND user_pseudo_id NOTNULL AND contains(page, '/goods/')",
        "stg_events",
    ):
        (holdout_pages if is_holdout else train_pages)[visitor].add(page)
    visitor_counts = Counter(page for pages in train_pages.values() for page in pages)
    ranked_pages = sorted(
        visitor_counts, key=lambda page: (-visitor_counts[page], page)
    )

    recs = defaultdict(list)
    for visitor, *rec in sorted(
        collect_rows(queries.page_recommendations(spark, data_dir))
    ):
        recs[visitor].append(rec)
    assert set(recs) <= set(train_pages)

    model_hits = baseline_hits = 0
    for visitor, seen in train_pages.items():
        baseline = [page for page in ranked_pages[: len(seen) + 5] if page not in seen][
            :5
        ]
        pages = {page for _, page, _ in recs[visitor]}
        scores = [score for _, _, score in recs[visitor]]
        assert [position for position, _, _ in recs[visitor]] == list(
            range(1, len(baseline) + 1)
        )
        assert len((pages - seen) & visitor_counts.keys()) == len(baseline)
        assert scores == sorted(scores, reverse=True)
        model_hits += not holdout_pages[visitor].isdisjoint(pages)
        baseline_hits += not holdout_pages[visitor].isdisjoint(baseline)
    if data_dir == busy_store_dir:
        assert model_hits > 2 * baseline_hits > 0


def test_recommendations_do_not_leak_holdout_views(spark, store_dir):
    events_df = read_staged(spark, store_dir)
    assert_same_rows(
        recommendations.recommend_pages(events_df),
        recommendations.recommend_pages(drop_recent_views(events_df)),
    )


def test_forecast_beats_channel_mean_baseline(spark, data_dir, busy_store_dir):
    daily_totals = fetch_sql_rows(
        data_dir,
        f"SELECT channel_group, session_date, sessions, {LAST_DATE} - 6 - session_date "
        "FROM daily_channel_totals",
        "daily_channel_totals",
    )
    observed_counts = {
        (channel, date): count for channel, date, count, _ in daily_totals
    }
    train_totals = Counter()
    for channel, _, count, days_before_holdout in daily_totals:
        if days_before_holdout > 0:
            train_totals[channel] += count

    forecasts = collect_rows(queries.traffic_forecast(spark, data_dir))
    assert Counter(row[0] for row in forecasts) == dict.fromkeys(train_totals, 7)
    for channel, date, count, predicted in forecasts:
        assert count == observed_counts.get((channel, date), 0)
        assert 0 <= predicted < math.inf
    if data_dir == busy_store_dir:
        train_days = max(row[3] for row in daily_totals)
        error = sum(abs(count - predicted) for _, _, count, predicted in forecasts)
        assert error < 0.7 * sum(
            abs(count - train_totals[c] / train_days) for c, _, count, _ in forecasts
        )


def run_forecast(spark, daily_counts: list[int]) -> list[float]:
    """Generate sessions from ``daily_counts`` and return the forecast for the last seven days."""
    events = [
        make_event(day_index * 86_400, session=100 * day_index + session)
        for day_index, count in enumerate(daily_counts)
        for session in range(count)
    ]
    last_date = F.lit(day(len(daily_counts) - 1))
    forecast_df = forecast.forecast_traffic(
        fct_sessions(make_staged_df(spark, events)), last_date
    )
    return [row.forecast for row in sorted(forecast_df.collect())]


def test_forecast_captures_weekly_seasonality_despite_outliers(spark):
    weekly_pattern = [4, 4, 6, 4, 4, 2, 0]
    daily_counts = weekly_pattern * 5
    daily_counts[16] = daily_counts[30] = 40
    assert run_forecast(spark, daily_counts) == pytest.approx(weekly_pattern)


def test_forecast_uses_full_history(spark):
    forecasts = run_forecast(spark, [1] * 7 + [9] * 7 * 19)
    assert all(9.1 < sessions < 10 for sessions in forecasts)


def test_bots_and_tracking_errors_are_flagged_as_anomalies(spark, store_dir):
    # These sessions are synthetic test data.
    injected = {
        "person": [
            make_event(40 * n, user="person", page_location=f"/{n}")
            for n in range(1, 6)
        ],
        "crawler": [
            make_event(n / 2, user="crawler", page_location=f"/{n}") for n in range(200)
        ],
        "stuck": [
            make_event(n * 86_400, user="stuck", page_location="/") for n in range(50)
        ],
        "clockless": [make_event(None, user="clockless") for _ in range(8)],
    }
    events = [make_event(0, "session_start", user) for user in injected]
    injected["timeless"] = [make_event(None, "session_start", "timeless")]
    injected["unnumbered"] = [
        make_event(0, "session_start", "unnumbered", session=None)
    ]
    events += [row for rows in injected.values() for row in rows]
    history_df = read_staged(spark, store_dir).unionByName(
        make_staged_df(spark, events)
    )
    scored = outliers.score_session_anomalies(history_df).collect()

    reasons = {
        row.user_pseudo_id: row.reason
        for row in scored
        if row.user_pseudo_id in injected
    }
    assert reasons.pop("crawler") in ("events", "pages", "events_per_minute")
    assert reasons == {
        "person": None,
        "stuck": "minutes",
        "clockless": "untimed_events",
        "timeless": "untimed_share",
        "unnumbered": "missing_ids",
    }
    assert all(row.is_unusual for row in scored if None in row[:2])
    assert sum(row.is_unusual for row in scored if None not in row[:2]) < 0.01 * len(
        scored
    )


def test_every_session_has_finite_anomaly_score(spark, data_dir):
    expected = fetch_sql_rows(
        data_dir,
        "SELECT user_pseudo_id, ga_session_id, event_count FROM fct_sessions",
        "fct_sessions",
    )
    actual = queries.unusual_sessions(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= row.score < math.inf for row in actual)
