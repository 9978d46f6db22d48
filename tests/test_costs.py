"""Test that full-table jobs shuffle little data. All visitors, pages and payloads are synthetic."""

import json
import random

from pyspark.sql import functions as F

from tests.builders import day, make_event, make_raw_df, make_staged_df, write_tables
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.costs import shuffled
from tests.warehouses import list_parquet_files
from webmart.functions.payload import extract_leaf_runs
from webmart.models import queries as models
from webmart.models.events import fct_events
from webmart.operators import joins, sieves
from webmart.plans import compaction, erasure, queries, rechecking
from webmart.runtime import setting
from webmart.sources import partitions, tables

COUNT, TITLE_BYTES = 1_000, 2_000
# Random titles do not compress, so any shuffle of full rows shows up in the shuffle metrics.
EVENTS = [
    make_event(
        n * 200,
        user=f"v{n % 50}",
        page_title=random.Random(n).randbytes(TITLE_BYTES).hex(),
    )
    for n in range(COUNT)
]
DUPLICATE_EVENTS = [EVENTS[0], EVENTS[1] | {"event_date": day(1)}]
TABLE_BYTES = 2 * COUNT * TITLE_BYTES


def test_initial_fact_build_shuffles_only_duplicates(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_events=EVENTS + DUPLICATE_EVENTS)
    with shuffled(spark) as metrics:
        fact_df = queries.upsert_event_fact(spark, data_dir)
    assert 0 < metrics["bytes"] < TABLE_BYTES / 10
    assert_matches_definition(fact_df, "upsert_event_fact", data_dir)


def test_saturated_bloom_filter_does_not_change_results(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(sieves, "_WORDS", 1)
    fact_df = queries.upsert_event_fact(spark, odd_dir)
    assert_matches_definition(fact_df, "upsert_event_fact", odd_dir)


def test_large_write_uses_isolated_session_config(
    spark, warehouse, monkeypatch, settings
):
    monkeypatch.setattr(partitions, "_SMALL_WRITE_BYTES", -1)
    monkeypatch.setattr(partitions, "_MAX_OPEN_FILES", 2)
    timezone_key = "spark.sql.session.timeZone"
    writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    settings({timezone_key: "Asia/Tokyo"})
    unsorted_df = make_raw_df(spark, random.Random(0).sample(EVENTS, COUNT)).coalesce(1)
    write_conf = partitions.written_through(unsorted_df).sparkSession.conf
    assert (write_conf.get(timezone_key), write_conf.get(writers_key)) == (
        "Asia/Tokyo",
        "2",
    )
    assert spark.conf.get(writers_key) == "0"
    stored_df = warehouse.replace(tables.RAW_EVENTS, unsorted_df)
    assert_same_rows(stored_df, unsorted_df)
    assert len(list_parquet_files(warehouse.path(tables.RAW_EVENTS))) == 3

    predicate = "user_pseudo_id = 'v1' OR event_date > '2025-03-04'"
    warehouse.replace_partitions(
        tables.RAW_EVENTS, stored_df.filter(predicate), [day(0), day(1)]
    )
    assert_same_rows(warehouse.read(tables.RAW_EVENTS), unsorted_df.filter(predicate))


def test_adjacent_json_leaves_are_extracted_as_one_run(spark):
    flat = {f"key{n}": n for n in range(500)}
    payloads = [json.dumps(flat), json.dumps({**flat, "inner": flat, "last": "[{"})]
    events = make_raw_df(
        spark, [make_event(0, event_params=payload) for payload in payloads]
    )
    assert_same_rows(
        events.select(F.size(extract_leaf_runs(F.col("event_params")))), [(1,), (3,)]
    )


def test_recheck_shuffles_unique_keys_once_as_hashes(spark, warehouse):
    events = [make_event(n * 10) for n in range(20_000)]
    duplicate = events[0] | {"event_date": day(1)}
    warehouse.replace(
        tables.FCT_EVENTS, fct_events(make_staged_df(spark, [*events, duplicate]))
    )
    with shuffled(spark) as metrics:
        rechecking.recheck(warehouse)
    assert metrics["rows"] < 1.1 * len(events) and metrics["bytes"] < 20 * len(events)
    results = warehouse.read(tables.CHECK_RESULTS).filter("check_name = 'unique'")
    assert [row.failures for row in results.collect()] == [1, 0, 0]


def test_bulk_erasure_shuffles_few_unaffected_rows(
    spark, landing, warehouse, monkeypatch, settings
):
    landing.land(make_raw_df(spark, EVENTS))
    warehouse.replace(tables.RAW_EVENTS, landing.scan())
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    # A Bloom filter this small yields false positives, and those visitors must not be erased.
    monkeypatch.setattr(sieves, "_WORDS", 1)
    erased_ids = [f"v{n}" for n in range(45, 53)]
    with shuffled(spark) as metrics:
        erasure.erase_visitors(
            make_raw_df(spark, [make_event(0, user=v) for v in erased_ids]),
            landing,
            warehouse,
        )
    assert metrics["bytes"] < TABLE_BYTES
    expected_df = make_raw_df(
        spark, [row for row in EVENTS if row["user_pseudo_id"] not in erased_ids]
    )
    assert_same_rows(landing.scan(), expected_df)
    assert_same_rows(warehouse.read(tables.RAW_EVENTS), expected_df)


def test_compaction_shuffles_each_row_once(spark, warehouse):
    fact_df = fct_events(make_staged_df(spark, EVENTS))
    for _ in range(2):
        warehouse.append(tables.FCT_EVENTS, fact_df)
    with shuffled(spark) as metrics:
        assert compaction.compact(warehouse, tables.FCT_EVENTS) == [day(0), day(1)]
    assert metrics["rows"] < 2 * COUNT
    assert_same_rows(warehouse.read(tables.FCT_EVENTS), fact_df.union(fact_df))


def test_compaction_merges_files_split_across_input_partitions(
    spark, warehouse, settings
):
    fact_df = fct_events(make_staged_df(spark, EVENTS))
    for _ in range(2):
        warehouse.append(tables.FCT_EVENTS, fact_df)
    settings({"spark.sql.files.maxPartitionBytes": "512k"})
    with setting(spark, "parquet.block.size", 2**16):
        compaction.compact(warehouse, tables.FCT_EVENTS)
    file_stats = compaction.get_partition_file_stats(warehouse, tables.FCT_EVENTS)
    assert [file_stats[day(day_offset)][0] for day_offset in (0, 1)] == [1, 1]
    assert_same_rows(warehouse.read(tables.FCT_EVENTS), fact_df.union(fact_df))


def test_deduplicated_fact_is_written_without_repartitioning(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_events=EVENTS + DUPLICATE_EVENTS)
    with shuffled(spark) as metrics:
        fact_df = models.dedupe_events(spark, data_dir)
    assert 0 < metrics["bytes"] < TABLE_BYTES / 10
    assert_matches_definition(fact_df, "dedupe_events", data_dir)
