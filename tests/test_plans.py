"""Tests for loads and builds: idempotent retries, validation failures and crash recovery."""

from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    day,
    make_event,
    frame,
    make_raw_df,
    make_staged_df,
    write_tables,
)
from tests.comparison import assert_matches_definition, assert_same_rows, collect_rows
from tests.shop import EVENTS, events_with_overrides
from tests.warehouses import Stop, assert_matches_full_build, inject_crash_before
from webmart.models.sessions import fct_sessions
from webmart.models.staging import read_staged
from webmart.plans import (
    build,
    daily,
    loading,
    queries,
    refresh,
    schedule,
    session_merge,
    upserts,
)
from webmart.sources import tables
from webmart.sources.deliveries import Deliveries
from webmart.sources.landing import Defect
from webmart.sources.warehouse import Warehouse


@pytest.fixture
def loaded(spark, landing, warehouse):
    """Return a warehouse with seven events on the first day and two on the second."""
    landing.land(make_raw_df(spark, EVENTS))
    assert loading.backfill_dates([day(0), day(1)], landing, warehouse) == {
        day(0): 7,
        day(1): 2,
    }
    return warehouse


def test_load_date_is_idempotent(spark, landing, loaded):
    assert loading.load_date(day(0), landing, loaded) == 7
    assert_same_rows(loaded.read(tables.RAW_EVENTS), make_raw_df(spark, EVENTS))


@pytest.mark.parametrize("kept", [4, 0])
def test_reload_with_fewer_rows_overwrites_only_its_partition(
    spark, landing, loaded, kept
):
    landing.land_date(make_raw_df(spark, EVENTS[:kept]), day(0))
    assert loading.load_date(day(0), landing, loaded) == kept
    assert_same_rows(
        loaded.read(tables.RAW_EVENTS), make_raw_df(spark, EVENTS[:kept] + EVENTS[7:])
    )


def test_empty_directory_loads_zero_rows(landing, loaded):
    Path(landing.folder(day(5))).mkdir()
    assert loading.load_date(day(5), landing, loaded) == 0


def test_extreme_values_are_not_treated_as_missing_columns(spark, landing, warehouse):
    boundary_events = [
        make_event(0, session=n, event_timestamp=n)
        for n in (-(2**63), 1 - 2**63, 2**63 - 1)
    ]
    landing.land(make_raw_df(spark, boundary_events))
    assert loading.load_date(day(0), landing, warehouse) == 3
    assert_same_rows(
        warehouse.read(tables.RAW_EVENTS), make_raw_df(spark, boundary_events)
    )


def test_columns_are_matched_by_name(spark, landing, loaded):
    df = make_raw_df(spark, EVENTS[:7]).drop("event_date")
    df.select(*reversed(df.columns)).write.mode("overwrite").parquet(
        landing.folder(day(0))
    )
    loading.load_date(day(0), landing, loaded)
    assert_same_rows(loaded.read(tables.RAW_EVENTS), make_raw_df(spark, EVENTS))


def test_invalid_partition_aborts_entire_backfill(spark, landing, loaded):
    valid_df = make_raw_df(spark, EVENTS[:1]).drop("event_date")
    drift_cases = {
        Defect("missing", "browser"): valid_df.drop("browser"),
        Defect("extra", "debug"): valid_df.withColumn("debug", F.lit(1)),
        Defect("type", "country"): valid_df.withColumn("country", F.lit(1)),
    }
    expected = {day(9): Defect("absent")}
    for i, (issue, drifted_df) in enumerate(drift_cases.items()):
        drifted_df.write.parquet(landing.folder(day(10 + i)))
        expected[day(10 + i)] = issue
    landing.land_date(valid_df, day(0))

    with pytest.raises(loading.LoadRefused) as exc_info:
        loading.backfill_dates([day(0), *expected], landing, loaded)
    assert exc_info.value.defects == expected
    assert_same_rows(loaded.read(tables.RAW_EVENTS), make_raw_df(spark, EVENTS))


def test_load_valid_dates_skips_invalid_partitions(spark, landing, loaded):
    landing.land_date(make_raw_df(spark, EVENTS[:5]), day(0))
    drifted_df = make_raw_df(spark, EVENTS).drop("event_date", "browser")
    drifted_df.write.mode("overwrite").parquet(landing.folder(day(1)))
    assert_same_rows(
        loading.load_valid_dates([day(0), day(1), day(2)], landing, loaded),
        [
            (day(0), "loaded", None, None, 5, 2),
            (day(1), "rejected", "missing", "browser", 2, 2),
            (day(2), "rejected", "absent", None, 0, 0),
        ],
    )


@pytest.mark.parametrize(
    ("drift", "complaint"),
    [
        (lambda df: df.drop("browser"), "2025-03-03.*missing.*browser"),
        (lambda df: df.drop("ga_session_id"), "missing.*ga_session_id"),
        (lambda df: df.withColumn("debug", F.lit(1)), "extra"),
        (lambda df: df.withColumn("country", F.lit(1)), "type"),
    ],
)
def test_schema_drift_in_single_file_fails_load(
    spark, landing, loaded, drift, complaint
):
    drifted_df = drift(make_raw_df(spark, EVENTS[:1]).drop("event_date"))
    drifted_df.write.mode("append").parquet(landing.folder(day(0)))
    with pytest.raises(loading.LoadRefused, match=complaint):
        loading.load_date(day(0), landing, loaded)
    assert_same_rows(loaded.read(tables.RAW_EVENTS), make_raw_df(spark, EVENTS))


@pytest.mark.parametrize(
    ("method", "table"),
    [
        ("append", tables.STARTED_LOADS),
        ("replace_partitions", tables.RAW_EVENTS),
        ("append", tables.LOAD_LOG),
    ],
)
def test_load_log_recovers_from_mid_run_crash(
    spark, loaded, monkeypatch, method, table
):
    started_at = datetime(2025, 4, 1, tzinfo=timezone.utc)
    runs = [
        dict(run_id=n, run_date=day(0), started_at=started_at, landed=n != 2)
        for n in (1, 2, 3)
    ]
    landing_events = [row | {"run_id": 1} for row in EVENTS[:3]] + [
        EVENTS[0] | {"run_id": 3}
    ]
    deliveries = Deliveries.of(
        frame(spark, "load_runs", runs), frame(spark, "landing_events", landing_events)
    )

    inject_crash_before(monkeypatch, method, table)
    with pytest.raises(Stop):
        schedule.apply_load_runs(deliveries, loaded)
    log_df = schedule.apply_load_runs(deliveries, Warehouse(spark, loaded.root))
    assert_same_rows(
        log_df.drop("run_date"),
        [(1, "loaded", 7, 3, 5), (2, "missing", 0, 0, 5), (3, "loaded", 3, 1, 3)],
    )


def test_daily_run_can_be_retried_after_crash(spark, landing, loaded, monkeypatch):
    events_df = make_raw_df(
        spark,
        [make_event(86_500, "purchase", "c", 2, value=5), make_event(0, user=None)],
    )
    inject_crash_before(monkeypatch, "replace", tables.FCT_SESSIONS)
    with pytest.raises(Stop):
        daily.run_day(events_df, day(1), landing, loaded)

    for _ in range(2):
        report = collect_rows(daily.run_day(events_df, day(1), landing, loaded).report)
        assert report == [
            ("paid search", 1, 1, 14.75),
            ("email", 1, 1, 5.0),
            ("direct", 1, 0, 0.0),
        ]
        assert loaded.read(tables.REJECTED_EVENTS).count() == 1
        assert [
            row.failures for row in loaded.read(tables.CHECK_RESULTS).collect()
        ] == [0] * 13


def test_daily_run_compares_failed_checks_with_previous_results(
    spark, landing, warehouse
):
    warehouse.replace(tables.RAW_EVENTS, make_raw_df(spark, [EVENTS[0], EVENTS[0]]))
    build.build_marts(warehouse.read(tables.RAW_EVENTS), warehouse)
    for _ in range(2):
        run = daily.run_day(
            make_raw_df(spark, [make_event(0, "typo")]), day(1), landing, warehouse
        )
        assert run.failed
        assert_same_rows(
            run.failed_checks,
            [
                ("fct_events", "event_key", "unique", 1, 1, "fail"),
                ("stg_events", "event_name", "accepted_values", 0, 1, "worse"),
            ],
        )


def test_build_reads_each_accepted_payload_once(spark, warehouse):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf
    def count_reads(payload):
        read_count.add(1)
        return payload

    raw_df = warehouse.replace(tables.RAW_EVENTS, make_raw_df(spark, EVENTS))
    build.build_marts(
        raw_df.withColumn("event_params", count_reads("event_params")), warehouse
    ).count()
    assert read_count.value == len(EVENTS)


def test_new_spark_session_can_query_staging_and_marts(spark, landing, loaded):
    build.build_marts(loaded.read(tables.RAW_EVENTS), loaded)
    landing.land_date(
        make_raw_df(spark, [make_event(0), make_event(1, "typo")]), day(2)
    )
    loading.load_date(day(2), landing, loaded)
    new_spark = build.open_warehouse(spark.newSession(), loaded.root, "later").spark
    table_names = ("raw.events", "stg_events", "marts.fct_events", "quarantine.events")
    assert [new_spark.table(f"later_{name}").count() for name in table_names] == [
        11,
        10,
        9,
        0,
    ]


def test_build_publishes_staging_and_drops_stale_partitions(spark, warehouse):
    build.build_marts(make_raw_df(spark, EVENTS), warehouse)
    build.build_marts(make_raw_df(spark, EVENTS[7:]), warehouse)
    assert spark.table(f"{warehouse.name}_stg_events").count() == 2
    sessions_df = spark.table(warehouse.identifier(tables.FCT_SESSIONS))
    assert collect_rows(sessions_df.select("session_date")) == [(day(1),)] * 2


def test_failed_staging_check_preserves_existing_marts(spark, warehouse):
    assert not build.build_marts_gated(make_raw_df(spark, EVENTS), warehouse).failed
    rows_before = collect_rows(warehouse.read(tables.FCT_SESSIONS))
    invalid_df = make_raw_df(
        spark, events_with_overrides(row1={"event_name": "typo"})[:2]
    )
    result = build.build_marts_gated(invalid_df, warehouse)
    assert result.failed
    assert result.nodes.filter("status = 'skipped'").count() == 12
    assert_same_rows(warehouse.read(tables.FCT_SESSIONS), rows_before)


def test_failed_mart_check_does_not_skip_nodes(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_events=[*EVENTS, EVENTS[0]])
    nodes_df = queries.build_marts_gated(spark, data_dir)
    assert_matches_definition(nodes_df, "build_marts_gated", data_dir)
    assert {row.status for row in nodes_df.collect()} == {"built", "pass", "fail"}


def test_refresh_reads_only_changed_dates_and_matches_full_build(
    spark, landing, loaded
):
    assert refresh.refresh_marts(loaded) == [day(0), day(1)]
    assert refresh.refresh_marts(loaded) == []

    corrected_df = make_raw_df(
        spark,
        [EVENTS[4], make_event(0, "typo"), make_event(3 * 86_400, user="c", session=2)],
    )
    landing.land(corrected_df)
    loading.backfill_dates([day(0), day(3)], landing, loaded)
    assert refresh.refresh_marts(loaded) == [day(0), day(3)]
    assert_matches_full_build(loaded)


def test_refresh_checks_across_dates_and_retains_existing_failures(
    spark, landing, warehouse
):
    def refresh_and_count_duplicates(day_offset: int, events: list[dict]) -> list[int]:
        landing.land_date(make_raw_df(spark, events), day(day_offset))
        loading.load_date(day(day_offset), landing, warehouse)
        assert refresh.refresh_marts(warehouse) == [day(day_offset)]
        results_df = warehouse.read(tables.CHECK_RESULTS).filter(
            "check_name = 'unique'"
        )
        return [row.failures for row in results_df.collect()][:2]

    edge_cases = [
        make_event(None),
        make_event(0, "typo"),
        make_event(5, user="z-", session=1),
    ]
    assert refresh_and_count_duplicates(
        0, [EVENTS[0], EVENTS[0], EVENTS[1], *edge_cases]
    ) == [1, 0]
    assert refresh_and_count_duplicates(
        1, [EVENTS[1], make_event(6, user="z", session=-1)]
    ) == [2, 1]
    assert_matches_full_build(warehouse)
    assert refresh_and_count_duplicates(1, []) == [1, 0]


def test_failed_refresh_resumes_pending_dates(spark, landing, loaded, monkeypatch):
    refresh.refresh_marts(loaded)
    landing.land_date(make_raw_df(spark, [make_event(0, user="withdrawn")]), day(2))
    loading.load_date(day(2), landing, loaded)
    inject_crash_before(monkeypatch, "replace_partitions", tables.SESSION_DAYS)
    with pytest.raises(Stop):
        refresh.refresh_marts(loaded)

    landing.land_date(make_raw_df(spark, [make_event(0, user="corrected")]), day(2))
    loading.load_date(day(2), landing, loaded)
    assert refresh.refresh_marts(loaded) == [day(2)]
    assert_matches_full_build(loaded)


def test_refresh_reprocesses_all_dates_after_full_build(spark, landing, loaded):
    refresh.refresh_marts(loaded)
    daily.run_day(
        make_raw_df(spark, [make_event(0, user="withdrawn")]), day(2), landing, loaded
    )
    landing.land_date(make_raw_df(spark, []), day(2))
    loading.load_date(day(2), landing, loaded)
    assert refresh.refresh_marts(loaded) == [day(0), day(1), day(2)]
    assert_same_rows(
        loaded.read(tables.FCT_SESSIONS), fct_sessions(make_staged_df(spark, EVENTS))
    )


@pytest.mark.parametrize("stopped_at", [None, tables.FCT_SESSIONS, tables.SESSION_DAYS])
def test_merged_sessions_match_full_rebuild(spark, warehouse, monkeypatch, stopped_at):
    session_merge.store_sessions(make_staged_df(spark, EVENTS), warehouse)
    # Session b is deleted, c loses its first day, e is new and a's revenue rises by under a cent.
    reloaded_events = events_with_overrides(row3={"event_params": '{"value": 10.251}'})[
        :4
    ] + [make_event(5, user="e")]
    updated_df = make_staged_df(spark, reloaded_events + EVENTS[7:])

    def merge():
        changes_df = session_merge.merge_session_changes(
            updated_df, [day(0)], warehouse
        )
        return collect_rows(
            changes_df.select("change_type", "user_pseudo_id", "session_date")
        )

    if stopped_at:
        inject_crash_before(monkeypatch, "replace_partitions", stopped_at)
        with pytest.raises(Stop):
            merge()
        merge()
    else:
        expected = [
            ("delete", "b", day(0)),
            ("update", "c", day(1)),
            ("insert", "e", day(0)),
        ]
        assert_same_rows(merge(), expected)
    assert merge() == []
    assert_same_rows(warehouse.read(tables.FCT_SESSIONS), fct_sessions(updated_df))


@pytest.mark.parametrize(
    ("start", "upsert"),
    [
        (upserts.start_event_fact, upserts.upsert_event_fact),
        (upserts.start_traffic_dimension, upserts.upsert_traffic_dimension),
    ],
)
def test_upserts_are_incremental_and_idempotent(
    spark, odd_dir, warehouse, start, upsert
):
    start(read_staged(spark, odd_dir), warehouse)
    deliveries = Deliveries.read(spark, odd_dir)
    upsert(Deliveries(deliveries.runs[:1], deliveries.rows), warehouse)
    for runs in (deliveries.runs[1:], deliveries.runs):
        result_df = upsert(Deliveries(runs, deliveries.rows), warehouse)
        assert_matches_definition(result_df, upsert.__name__, odd_dir)
