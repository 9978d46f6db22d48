"""Tests for feeds, erasure, compaction and the event parameter fact. All data is synthetic."""

import json
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.builders import day, make_event, make_raw_df, make_staged_df
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from tests.shop import EVENTS
from tests.warehouses import (
    Stop,
    assert_matches_full_build,
    list_parquet_files,
    inject_crash_before,
)
from webmart.models import queries as model_queries
from webmart.models.events import fct_events
from webmart.models.params import fct_event_params
from webmart.plans import compaction, erasure, feeds, loading, queries, refresh
from webmart.schema import EVENT_NAMES
from webmart.sources import queries as source_queries
from webmart.sources import tables
from webmart.sources.landing import LandingArea

LEAF_COLUMNS = ("param_path", "json_type", "text_value", "number_value")


def test_reloading_one_feed_preserves_other_feeds(spark, landing, warehouse):
    app_landing = LandingArea.temporary(spark)
    landing.land(make_raw_df(spark, EVENTS))
    app_landing.land(make_raw_df(spark, EVENTS[6:]))
    feeds.load_feeds({"shop": landing, "app": app_landing}, warehouse)
    landing.land_date(make_raw_df(spark, EVENTS[:2]), day(0))
    for _ in range(2):
        stored_df = feeds.load_feeds({"shop": landing}, warehouse, [day(0)])
        assert_same_rows(
            stored_df.groupBy("feed", "event_date").count(),
            [
                ("shop", day(0), 2),
                ("shop", day(1), 2),
                ("app", day(0), 1),
                ("app", day(1), 2),
            ],
        )


def test_consolidates_three_feeds_into_star_schema(spark, odd_dir, empty_dir):
    assert queries.consolidate_feeds(spark, empty_dir).isEmpty()
    columns = "event_date, user_pseudo_id, ga_session_id, event_name"
    restored_df = source_queries.restore_csv_dump(spark, odd_dir).filter(
        "status = 'ok'"
    )
    hits_sql = "SELECT DISTINCT *, hit_date AS event_date FROM tracker_hits"
    rows_by_feed = [
        fetch_sql_rows(odd_dir, f"SELECT {columns} FROM raw_events"),
        collect_rows(restored_df.select(columns.split(", "))),
        fetch_sql_rows(odd_dir, f"SELECT {columns} FROM ({hits_sql})"),
    ]
    session_start_dates = {}
    quarantine_counts = Counter()
    for date, *ids, event_name in (row for rows in rows_by_feed for row in rows):
        if None in ids or event_name not in EVENT_NAMES:
            quarantine_counts[date] += 1
        else:
            session_start_dates[tuple(ids)] = min(
                date, session_start_dates.get(tuple(ids), date)
            )
    daily_counts = [Counter(row[0] for row in rows) for rows in rows_by_feed]
    daily_counts += [quarantine_counts, Counter(session_start_dates.values())]
    assert_same_rows(
        queries.consolidate_feeds(spark, odd_dir).drop("engaged", "revenue"),
        [
            (date, *(counter[date] for counter in daily_counts))
            for date in set().union(*daily_counts)
        ],
    )


def test_only_numeric_zero_consent_counts_as_opt_out(spark):
    payloads = {
        "zero": '{"consent": {"value": 0}}',
        "spelled out": '{"\\u0063onsent": {"by": "x", "value": -0.0e3}}',
        "one": '{"consent": {"value": 1}}',
        "quoted": '{"consent": {"value": "0"}}',
        "text": json.dumps({"consent": '{"value": 0}'}),
        "nested": '{"old": {"consent": {"value": 0}}, "consent.value": 0}',
        "listed": '{"consent": [{"value": 0}]}',
        "cut": '{"consent": {"value": 0}',
        None: '{"consent": {"value": 0}}',
    }
    events_df = make_raw_df(
        spark,
        [
            make_event(0, user=user, event_params=text)
            for user, text in payloads.items()
        ],
    )
    assert_same_rows(
        erasure.get_opted_out_visitors(events_df), [("zero",), ("spelled out",)]
    )


def test_erasure_retry_after_crash_removes_visitor_from_all_files(
    spark, landing, warehouse, monkeypatch
):
    erased_events = [make_event(1, user="gone", traffic=("gone", "x", "y"))] * 2 + [
        make_event(2, "typo", "gone")
    ]
    retained_events = [*EVENTS, make_event(3, user=None)]
    landing.land(make_raw_df(spark, erased_events + retained_events))
    loading.backfill_dates(landing.dates(), landing, warehouse)
    refresh.refresh_marts(warehouse)
    unaffected_files = list_parquet_files(landing.folder(day(1)))

    inject_crash_before(monkeypatch, "replace_partitions", tables.FCT_SESSIONS)
    with pytest.raises(Stop):
        erasure.erase_visitors(make_raw_df(spark, erased_events), landing, warehouse)
    erasure.erase_visitors(make_raw_df(spark, erased_events), landing, warehouse)

    for path in list_parquet_files(landing.root) | list_parquet_files(warehouse.root):
        assert "gone" not in str(pq.ParquetFile(path).read().to_pylist())
    assert list_parquet_files(landing.folder(day(1))) == unaffected_files
    assert_same_rows(landing.scan(), make_raw_df(spark, retained_events))
    assert_matches_full_build(warehouse)


def test_compaction_recovers_from_interrupted_partition_swap(
    spark, warehouse, monkeypatch
):
    fact_df = fct_events(make_staged_df(spark, EVENTS))
    for _ in range(2):
        warehouse.append(tables.FCT_EVENTS, fact_df)
    table_path = warehouse.path(tables.FCT_EVENTS)
    closed_partition, open_partition = (
        f"{table_path}/event_date={day(offset)}" for offset in (0, 1)
    )
    open_partition_files = list_parquet_files(open_partition)

    inject_crash_before(monkeypatch, "replace_partitions", tables.FCT_EVENTS)
    with pytest.raises(Stop):
        compaction.compact(warehouse, tables.FCT_EVENTS)
    list_parquet_files(closed_partition).pop().unlink()

    assert compaction.compact(warehouse, tables.FCT_EVENTS) == [day(0)]
    assert compaction.compact(warehouse, tables.FCT_EVENTS) == []
    assert (
        len(list_parquet_files(closed_partition)) == 1
        and list_parquet_files(open_partition) == open_partition_files
    )
    assert_same_rows(warehouse.read(tables.FCT_EVENTS), fact_df.union(fact_df))


def test_compaction_preserves_event_fact_totals(spark, odd_dir, empty_dir):
    assert queries.compact_event_fact(spark, empty_dir).isEmpty()
    expected = fetch_sql_rows(
        odd_dir,
        "SELECT event_date, event_date < max(event_date) OVER (), count(*), "
        "count(DISTINCT event_key), sum(revenue) FROM keyed_events GROUP BY event_date",
        "keyed_events",
    )
    partition_stats = queries.compact_event_fact(spark, odd_dir).collect()
    assert_same_rows([row[:5] for row in partition_stats], expected)
    assert all(
        row.files_after == (1 if row.closed else row.files_before)
        for row in partition_stats
    )


def reference_leaves(value, path=()):
    if isinstance(value, dict | list):
        for key, item in value.items() if isinstance(value, dict) else enumerate(value):
            yield from reference_leaves(item, (*path, str(key)))
    elif isinstance(value, bool):
        yield ".".join(path), "boolean", str(value).lower(), None
    elif isinstance(value, str | None):
        yield ".".join(path), "null" if value is None else "string", value, None
    else:
        yield ".".join(path), "number", None, float(value)


def parse_payload_leaves(payload: str | None) -> list[tuple]:
    try:
        parsed = json.loads(payload or "", parse_constant=int)
    except ValueError:
        return []
    return list(reference_leaves(parsed)) if isinstance(parsed, dict) else []


def test_extracts_leaves_at_any_depth(spark):
    payloads = [
        '{ "a.b" : [ [], 1e2 , {"" : null}, [true, "1"] ] ,\n"\\"7\\u00e9": "x:, \\\\ ]}\\n" }',
        '{"0": {}, "1": {"2": -0.5, "3": false}, "4": "5:"}',
        '{"deep":' + "[" * 200 + '"end"' + "]" * 200 + "}",
        '{"cut": [1, 2',
        "[1]",
        None,
    ]
    fact_df = fct_event_params(
        make_raw_df(spark, [make_event(0, event_params=text) for text in payloads])
    )
    assert_same_rows(
        fact_df.select(*LEAF_COLUMNS),
        [leaf for p in payloads for leaf in parse_payload_leaves(p)],
    )


def test_random_payload_leaves_match_python_reference(spark):
    rng = random.Random(0)

    def random_string() -> str:
        return "".join(
            rng.choices('aa0.,: "\\\n é🌿' + "[]{}" * rng.randint(0, 1), k=3)
        )

    def random_object(depth: int) -> dict:
        return {
            random_string()[rng.randint(0, 3) :]: random_value(depth)
            for _ in range(rng.randint(0, 4))
        }

    def random_value(depth: int):
        if depth and rng.random() < 0.5:
            nested = random_object(depth - 1)
            return rng.choice([nested, list(nested.values())])
        return rng.choice(
            [random_string(), random_string(), "", None, True, False, -7, 2.5e-30]
        )

    dump_options = [
        {},
        {"indent": 1},
        {"separators": (" , ", " : ")},
        {"ensure_ascii": False},
    ]
    payloads = [
        json.dumps(random_object(n % 4), **rng.choice(dump_options))
        for n in range(2_000)
    ]
    fact_df = fct_event_params(
        make_raw_df(spark, [make_event(0, event_params=text) for text in payloads])
    )
    assert_same_rows(
        fact_df.select(*LEAF_COLUMNS),
        [leaf for p in payloads for leaf in parse_payload_leaves(p)],
    )


def test_fct_event_params_matches_python_reference(spark, data_dir):
    events = fetch_sql_rows(
        data_dir,
        "SELECT md5(format('{}-{}-{}-{}', user_pseudo_id, ga_session_id, event_timestamp, "
        "event_name)), event_date, event_name, event_params FROM raw_events",
    )
    assert_same_rows(
        model_queries.fct_event_params(spark, data_dir),
        [
            (*event_fields, *leaf)
            for *event_fields, payload in events
            for leaf in parse_payload_leaves(payload)
        ],
    )
