"""Tests for the marts, data quality checks and channel report against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from tests.builders import day, make_event, make_raw_df, make_staged_df
from tests.comparison import assert_matches_definition, assert_same_rows, collect_rows
from tests.shop import EVENTS, events_with_overrides
from webmart.models import queries as models
from webmart.models.staging import stg_events
from webmart.models.star import build_star_schema
from webmart.quality import queries as quality
from webmart.quality.audits import reconcile_facts
from webmart.quality.checks import run_checks
from webmart.quality.payloads import payload_key_profile
from webmart.quality.reruns import table_fingerprint
from webmart.quality.rules import ALL_CHECKS
from webmart.reports import queries as reports
from webmart.reports.channels import channel_report


def report(star_schema):
    return collect_rows(
        channel_report(star_schema["fct_sessions"], star_schema["dim_traffic_source"])
    )


def failures(star_schema) -> dict[str, int]:
    """Return each failed check's failure count, asserting it matches the check's violating rows."""
    results = run_checks(star_schema, ALL_CHECKS).collect()
    failure_counts = {
        check: row.failures for check, row in zip(ALL_CHECKS, results) if row.failures
    }
    assert all(
        check.offenders(star_schema).count() == count
        for check, count in failure_counts.items()
    )
    return {
        f"{check.model}.{check.label}": count for check, count in failure_counts.items()
    }


def test_fct_sessions_aggregates_events_by_session(spark):
    sessions_df = build_star_schema(make_staged_df(spark, EVENTS))["fct_sessions"]
    actual_df = sessions_df.drop(
        "session_key", "session_start_at", "session_end_at", "traffic_source_key"
    )
    expected = [
        ("a", 1, day(0), 4, 1, "/shelf", "finder", "cpc", "sale", 2, 14.75),
        ("b", 1, day(0), 1, 0, None, "(direct)", "(none)", "(not set)", 0, 0.0),
        ("c", 2, day(0), 3, 1, "/", "(direct)", "email", "back", 1, 0.0),
        ("d", 3, day(1), 1, None, None, "finder", "CPC", "sale", 0, 0.0),
    ]
    assert_same_rows(actual_df, expected)


def test_malformed_payload_raises_only_in_strict_mode(spark):
    malformed_df = make_raw_df(
        spark, events_with_overrides(row3={"event_params": "nope"})
    )
    assert report(build_star_schema(stg_events(malformed_df)))[0] == (
        "paid search",
        1,
        1,
        4.5,
    )
    assert_same_rows(
        stg_events(make_raw_df(spark, EVENTS), strict=True),
        make_staged_df(spark, EVENTS),
    )
    with pytest.raises(Exception, match="Malformed payload: nope"):
        stg_events(malformed_df, strict=True).collect()


def test_channel_report_is_ordered_by_revenue(spark):
    assert report(build_star_schema(make_staged_df(spark, EVENTS))) == [
        ("paid search", 1, 1, 14.75),
        ("direct", 1, 0, 0.0),
        ("email", 1, 1, 0.0),
        ("other", 1, None, 0.0),
    ]


@pytest.mark.parametrize("direction", [1, -1])
def test_first_touch_tiebreak_is_independent_of_row_order(spark, direction):
    events = events_with_overrides(
        row2={"event_timestamp": EVENTS[0]["event_timestamp"]}
    )[::direction]
    assert report(build_star_schema(make_staged_df(spark, events)))[0] == (
        "organic search",
        1,
        1,
        14.75,
    )


@pytest.mark.parametrize(
    ("events", "expected"),
    [
        pytest.param(EVENTS, {}, id="clean"),
        pytest.param(
            [*EVENTS, EVENTS[2]], {"fct_events.event_key:unique": 1}, id="resent"
        ),
        pytest.param(
            events_with_overrides(
                row5={"user_pseudo_id": None}, row9={"ga_session_id": None}
            ),
            {
                "stg_events.user_pseudo_id:not_null": 1,
                "stg_events.ga_session_id:not_null": 1,
                "fct_events.event_key:not_null": 2,
                "fct_events.session_key:not_null": 2,
                "fct_sessions.session_key:not_null": 2,
            },
            id="no ids",
        ),
        pytest.param(
            events_with_overrides(
                row6={"event_name": "refund"}, row8={"event_name": "refund"}
            ),
            {"stg_events.event_name:accepted_values": 1},
            id="unknown name",
        ),
        pytest.param(
            events_with_overrides(row8={"event_name": None}),
            {"stg_events.event_name:not_null": 1, "fct_events.event_key:not_null": 1},
            id="no name",
        ),
        pytest.param(
            [make_event(0, user="a-", session=1), make_event(1, user="a", session=-1)],
            {"fct_sessions.session_key:unique": 1},
            id="colliding sessions",
        ),
    ],
)
def test_checks_detect_data_quality_violations(spark, events, expected):
    assert failures(build_star_schema(make_staged_df(spark, events))) == expected


def test_traffic_key_collision_fails_unique_check_and_double_counts(spark):
    events = [
        make_event(0, traffic=("a-b", "c", "d")),
        make_event(0, user="b", traffic=("a", "b-c", "d")),
    ]
    star_schema = build_star_schema(make_staged_df(spark, events))
    assert failures(star_schema) == {"dim_traffic_source.traffic_source_key:unique": 1}
    assert report(star_schema) == [("other", 4, None, 0.0)]


def test_null_dimension_key_orphans_rows_in_both_fact_tables(spark):
    star_schema = build_star_schema(make_staged_df(spark, EVENTS))
    star_schema["dim_traffic_source"] = star_schema["dim_traffic_source"].withColumn(
        "traffic_source_key",
        F.when(F.col("medium") != "cpc", F.col("traffic_source_key")),
    )
    assert failures(star_schema) == {
        "fct_events.traffic_source_key:relationships": 1,
        "fct_sessions.traffic_source_key:relationships": 1,
        "dim_traffic_source.traffic_source_key:not_null": 1,
    }


def test_reconciliation_detects_missing_session(spark):
    star_schema = build_star_schema(make_staged_df(spark, EVENTS))
    stale_sessions_df = star_schema["fct_sessions"].filter("user_pseudo_id != 'a'")
    assert_same_rows(
        reconcile_facts(star_schema["fct_events"], stale_sessions_df),
        [(day(0), 7, 14.75, 4, 0.0, 0, 1), (day(1), 2, 0.0, 1, 0.0, 1, 0)],
    )


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    def compute_fingerprint(events):
        return sorted(collect_rows(table_fingerprint(make_raw_df(spark, events))))[0]

    assert compute_fingerprint(EVENTS) == compute_fingerprint(EVENTS[::-1])
    variants = [
        EVENTS,
        [*EVENTS, EVENTS[0], EVENTS[0]],
        events_with_overrides(row1={"country": ""}),
        events_with_overrides(row1={"country": "N"}),
        events_with_overrides(row1={"browser": ""}),
    ]
    assert len({compute_fingerprint(events)[2] for events in variants}) == len(variants)


def test_duplicate_payload_key_is_counted_once(spark):
    events = [
        make_event(0, event_params='{"a": 1, "b": {"c": 1, "c": 2}, "\\u0061": "x"}')
    ]
    profile_df = payload_key_profile(make_raw_df(spark, events)).select(
        "param_key", "json_type", "events"
    )
    assert_same_rows(profile_df, [("a", "number", 1), ("b", "object", 1)])


@pytest.mark.parametrize(
    "job",
    [
        models.fct_sessions,
        quality.late_arrival_profile,
        reports.abandoned_carts,
        reports.traffic_anomalies,
        reports.weekly_cohort_retention,
    ],
    ids=lambda job: job.__name__,
)
def test_results_are_independent_of_session_time_zone(spark, odd_dir, settings, job):
    settings({"spark.sql.session.timeZone": "America/St_Johns"})
    assert_matches_definition(job(spark, odd_dir), job.__name__, odd_dir)
