"""Test sketches, sampling and Markov attribution against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from webmart.models import queries as models
from webmart.models.visitors import sample_visitors
from webmart.reports import queries, sketches
from webmart.sources.inputs import raw_events


@pytest.fixture(params=["busy_store", "odd", "empty"])
def data_dir(request):
    """Return each dataset's path, using the larger store as sketches are exact on small inputs."""
    return request.getfixturevalue(f"{request.param}_dir")


def test_weekly_reach_is_within_five_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        "SELECT date_trunc('week', event_date)::DATE AS monday, channel_group, count(*), "
        "count(DISTINCT user_pseudo_id) FROM keyed_events WHERE user_pseudo_id IS NOT NULL "
        "GROUP BY CUBE (monday, channel_group) HAVING count(*) > 0",
        "keyed_events",
    )
    actual = collect_rows(queries.approx_weekly_reach(spark, data_dir))
    assert len(actual) == len(exact)
    assert {row[:3]: row[3] for row in actual} == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05
    )


def test_audience_overlap_is_within_tolerance(spark, data_dir):
    audiences = defaultdict(set)
    query = "SELECT channel_group, user_pseudo_id FROM keyed_events WHERE user_pseudo_id NOTNULL"
    for channel, visitor in fetch_sql_rows(data_dir, query, "keyed_events"):
        audiences[channel].add(visitor)
    actual = sorted(collect_rows(queries.approx_audience_overlap(spark, data_dir)))
    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for a, b, in_either, in_both in actual:
        union_size = len(audiences[a] | audiences[b])
        assert in_either == pytest.approx(union_size, rel=0.05)
        assert in_both == pytest.approx(
            len(audiences[a] & audiences[b]), abs=0.02 * union_size
        )


def test_audience_overlap_is_within_tolerance_at_high_cardinality(spark):
    def make_audience(medium: str, start: int, end: int):
        return spark.range(start, end).select(
            F.col("id").cast("string").alias("user_pseudo_id"),
            F.lit("site").alias("source"),
            F.lit(medium).alias("medium"),
        )

    visits = make_audience("email", 0, 700_000).union(
        make_audience("social", 500_000, 1_000_000)
    )
    overlap = sketches.audience_overlap(visits).first()
    assert overlap.in_either == pytest.approx(1_000_000, rel=0.05)
    assert overlap.in_both == pytest.approx(200_000, abs=20_000)


def test_session_quantiles_are_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for channel, *metrics in fetch_sql_rows(
        data_dir,
        "SELECT channel_group, (epoch_us(session_end_at) - epoch_us(session_start_at)) / 1e6, "
        "event_count, if(purchases > 0, revenue, NULL) FROM reportable_sessions",
        "reportable_sessions",
    ):
        for metric, value in zip(("seconds", "events", "revenue"), metrics):
            if value is not None:
                values[channel, metric].append(value)

    actual = sorted(collect_rows(queries.approx_session_quantiles(spark, data_dir)))
    assert [row[:3] for row in actual] == [
        (*key, p) for key in sorted(values) for p in (50, 90, 99)
    ]
    for channel, metric, percentile, n, estimate in actual:
        sorted_values = sorted(values[channel, metric])
        min_rank = bisect_left(sorted_values, estimate - 1e-7) + 1
        max_rank = bisect_right(sorted_values, estimate + 1e-7)
        tolerance = 0.005 * n + 1
        assert n == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


def test_finds_all_frequent_urls_with_accurate_counts(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        "SELECT date_trunc('week', event_date)::DATE AS monday, page_location, count(*), "
        "sum(count(*)) OVER (PARTITION BY monday) FROM stg_events "
        "WHERE event_name = 'page_view' AND page_location NOTNULL GROUP BY monday, page_location",
        "stg_events",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_frequent_urls(spark, data_dir))
    }
    for week, url, views, total in exact:
        estimate = actual.pop((week, url), None)
        if estimate:
            assert views >= 0.004 * total
            assert estimate == (pytest.approx(views, abs=0.001 * total), total)
        else:
            assert views < 0.005 * total
    assert not actual


def test_samples_ten_percent_of_visitors_with_all_their_events(spark, data_dir):
    all_visitors = fetch_sql_rows(
        data_dir,
        "SELECT user_pseudo_id, count(*), count(DISTINCT ga_session_id) FROM raw_events "
        "WHERE user_pseudo_id NOTNULL GROUP BY ALL",
    )
    sampled = collect_rows(models.sample_visitors(spark, data_dir))
    assert set(sampled) <= set(all_visitors)
    assert (
        abs(len(sampled) - len(all_visitors) / 10)
        <= 1.5 * math.sqrt(len(all_visitors)) + 1
    )


def test_sampling_is_independent_of_other_rows(spark, store_dir):
    events = raw_events(spark, store_dir)
    is_scroll = F.col("event_name") == "scroll"
    scroll_events = events.filter(is_scroll).repartition(5).checkpoint()
    assert_same_rows(
        sample_visitors(scroll_events), sample_visitors(events).filter(is_scroll)
    )


def reference_conversion_probability(
    transitions: dict[str, Counter], removed_channel: str | None
) -> float:
    """Compute the conversion probability by iterating the Markov chain until all mass is absorbed."""
    state_probs, conversion_prob = {"Start": 1.0}, 0.0
    while sum(state_probs.values()) > 1e-14:
        next_probs = defaultdict(float)
        for state, prob in state_probs.items():
            for target, count in transitions[state].items():
                next_probs[target] += prob * count / transitions[state].total()
        conversion_prob += next_probs["Bought"]
        state_probs = {
            s: prob
            for s, prob in next_probs.items()
            if s not in ("Bought", "Lost", removed_channel)
        }
    return conversion_prob


def test_removal_effects_match_reference_markov_chain(spark, data_dir):
    transitions = defaultdict(Counter)
    for (sessions,) in fetch_sql_rows(
        data_dir,
        "SELECT list((channel_group, purchases) ORDER BY session_number) "
        "FROM reportable_sessions GROUP BY user_pseudo_id",
        "reportable_sessions",
    ):
        journey = ["Start"]
        for session_number, (channel, purchases) in enumerate(sessions, 1):
            journey.append(channel)
            if purchases or session_number == len(sessions):
                for state, target in pairwise(
                    [*journey, "Bought" if purchases else "Lost"]
                ):
                    transitions[state][target] += 1
                journey = ["Start"]

    conversions = sum(targets["Bought"] for targets in transitions.values())
    effects = {
        channel: 1
        - reference_conversion_probability(transitions, channel)
        / reference_conversion_probability(transitions, None)
        for channel in set(transitions) - {"Start"}
    }
    total = sum(effects.values())
    expected = [
        (channel, effect, conversions * effect / total)
        for channel, effect in effects.items()
    ]
    assert_same_rows(queries.attribution_removal_effect(spark, data_dir), expected)
