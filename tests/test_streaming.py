"""Streaming tests covering out-of-order input, multiple batches, restarts and batch replays."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import FIRST_MIDNIGHT_MICROS, make_arrow_table, day, make_event
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from webmart.functions.clock import DAY
from webmart.runtime import create_literal_df
from webmart.sources.inputs import raw_events, read_input
from webmart.sources.tables import RAW_EVENTS
from webmart.streaming import queries
from webmart.streaming.activity import ActiveVisitorStream, CheckoutStream, VisitStream
from webmart.streaming.batch_log import BatchLog, single_day_range, sum_by
from webmart.streaming.events import (
    CheckMonitorStream,
    EventFactStream,
    UniqueEventStream,
)
from webmart.streaming.job import StreamJob
from webmart.streaming.reloads import DateReloadStream
from webmart.streaming.sessions import ChannelReportStream, SessionStream


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_inbox_batch(inbox: Path, rows: list[dict], table: str = "raw_events") -> None:
    pq.write_table(
        make_arrow_table(table, rows), inbox / f"{len(list(inbox.iterdir()))}.parquet"
    )


def read_shuffled_rows(data_dir: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return random.Random(4).sample(rows, len(rows))


@pytest.fixture
def unreliable(monkeypatch):
    """Fail batches 1 and 2 once each, after their writes but before the checkpoint commit."""
    original_each_batch = StreamJob._each_batch
    failed_batch_ids = set()

    def flaky_each_batch(job, stream, apply):
        def apply_then_fail(batch_df, batch_id):
            apply(batch_df, batch_id)
            if batch_id in {1, 2} - failed_batch_ids:
                failed_batch_ids.add(batch_id)
                raise RuntimeError("lost on purpose")

        return original_each_batch(job, stream, apply_then_fail)

    monkeypatch.setattr(StreamJob, "_each_batch", flaky_each_batch)


def run_with_restarts(job: StreamJob, inbox: Path) -> None:
    """Run ``job`` with one file per micro-batch, restarting it after injected failures."""
    try:
        job.run(str(inbox), files_per_batch=1)
    except StreamingQueryException as error:
        if "lost on purpose" not in str(error):
            raise
        run_with_restarts(job, inbox)


def run_shuffled(job_type, spark, odd_dir, inbox) -> StreamJob:
    rows = read_shuffled_rows(odd_dir, "raw_events")
    for batch_index in range(4):
        write_inbox_batch(inbox, rows[batch_index::4])
    job = job_type(spark, str(inbox.parent / "job"), batches_per_snapshot=3)
    run_with_restarts(job, inbox)
    return job


@pytest.mark.parametrize(
    ("job_type", "definition"),
    [
        (EventFactStream, "fct_events"),
        (SessionStream, "fct_sessions"),
        (ChannelReportStream, "stream_channel_report"),
        (ActiveVisitorStream, "stream_active_visitors"),
        (VisitStream, "stream_gap_visits"),
        (CheckoutStream, "stream_checkout_to_purchase"),
        (CheckMonitorStream, "stream_check_monitor"),
    ],
)
def test_result_is_unaffected_by_event_order_and_retries(
    spark, odd_dir, inbox, unreliable, job_type, definition
):
    job = run_shuffled(job_type, spark, odd_dir, inbox)
    assert_matches_definition(job.result(), definition, odd_dir)


def assert_one_copy_per_key(actual_df, data_dir: str) -> None:
    keyed_events_sql = f"SELECT {', '.join(actual_df.columns)} FROM fct_events WHERE event_key IS NOT NULL"
    candidate_rows = set(fetch_sql_rows(data_dir, keyed_events_sql, "fct_events"))
    actual_rows = collect_rows(actual_df)
    assert set(actual_rows) <= candidate_rows
    assert sorted(row[0] for row in actual_rows) == sorted(
        {row[0] for row in candidate_rows}
    )


def test_each_event_key_is_delivered_once(spark, data_dir):
    assert_one_copy_per_key(queries.stream_dedupe_events(spark, data_dir), data_dir)


def test_deduplicates_across_restarts(spark, odd_dir, inbox, unreliable):
    job = run_shuffled(UniqueEventStream, spark, odd_dir, inbox)
    assert_one_copy_per_key(job.result(), odd_dir)
    null_key_rows = fetch_sql_rows(
        odd_dir, "FROM fct_events WHERE event_key IS NULL", "fct_events"
    )
    assert_same_rows(job.quarantine.read(), null_key_rows)


def test_ignores_stale_load_notification(spark, odd_dir, inbox, warehouse, unreliable):
    warehouse.replace(RAW_EVENTS, raw_events(spark, odd_dir))
    load_runs = read_shuffled_rows(odd_dir, "load_runs")
    load_runs.sort(key=lambda run: (run["started_at"], run["run_id"]), reverse=True)
    job = DateReloadStream(warehouse, read_input(spark, odd_dir, "landing_events"))
    for batch in (load_runs[:3], load_runs[3:-1], load_runs[-1:], load_runs):
        write_inbox_batch(inbox, batch, "load_runs")
        run_with_restarts(job, inbox)
    assert_matches_definition(job.result(), "stream_date_reloads", odd_dir)
    assert_matches_definition(warehouse.read(RAW_EVENTS), "backfill_dates", odd_dir)


def iter_batch_results(
    job: StreamJob, inbox: Path, batches: list[list[dict]], *columns: str
):
    for batch in batches:
        write_inbox_batch(inbox, batch)
        run_with_restarts(job, inbox)
        yield sorted(collect_rows(job.result().select(*columns or "*")))


def test_late_event_reattributes_session_channel(spark, inbox, tmp_path):
    batches = [
        [make_event(86_500, "purchase", traffic=("news", "email", None), value=8)],
        [make_event(86_450, traffic=("finder", "organic", None), session_engaged=1)],
        [make_event(100, traffic=("finder", "cpc", None))],
    ]
    job = ChannelReportStream(spark, str(tmp_path / "job"))
    assert list(iter_batch_results(job, inbox, batches)) == [
        [(day(1), "email", 1, 0, 8.0)],
        [(day(1), "organic search", 1, 1, 8.0)],
        [(day(0), "paid search", 1, 1, 8.0)],
    ]


def test_retracting_large_revenue_preserves_precision(spark, inbox, tmp_path):
    email_traffic = ("news", "email", None)
    batches = [
        [
            make_event(9, "purchase", user, 1, email_traffic, value=v)
            for user, v in (("a", 19.99), ("b", 1e18))
        ],
        [make_event(0, user="b", traffic=("finder", "cpc", None))],
    ]
    job = ChannelReportStream(spark, str(tmp_path / "job"))
    *_, report = iter_batch_results(job, inbox, batches, "channel_group", "revenue")
    assert report == [("email", 19.99), ("paid search", 1e18)]


def test_uses_rocksdb_state_store_regardless_of_session_config(spark, inbox, tmp_path):
    write_inbox_batch(inbox, [make_event(0)])
    (query,) = SessionStream(spark, str(tmp_path / "job")).start(str(inbox))
    query.awaitTermination()
    assert (
        "rocksdbSstFileSize" in query.recentProgress[0].stateOperators[0].customMetrics
    )
    assert "HDFSBacked" in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.mark.parametrize("job_type", [VisitStream, CheckoutStream])
def test_outlier_timestamp_scans_only_affected_partitions(
    spark, inbox, tmp_path, monkeypatch, job_type
):
    original_entries = BatchLog.entries
    scanned_partitions = set()

    def spy_entries(*args):
        df = original_entries(*args)
        scanned_partitions.update(Path(path).parent.name for path in df.inputFiles())
        return df

    monkeypatch.setattr(BatchLog, "entries", spy_entries)
    noon_events = [
        make_event(86_400 * offset + 43_200, "purchase") for offset in range(6)
    ]
    job = job_type(spark, str(tmp_path / "job"))
    for batch in (noon_events, [noon_events[0], noon_events[5]]):
        write_inbox_batch(inbox, batch)
        run_with_restarts(job, inbox)
    assert scanned_partitions == {
        f"day={FIRST_MIDNIGHT_MICROS // DAY + offset}" for offset in (0, 5)
    }


def test_event_on_last_day_extends_multi_day_visit(spark, inbox, tmp_path):
    batches = [
        [make_event(1_800 * step) for step in range(120)],
        [make_event(1_800 * 120)],
    ]
    job = VisitStream(spark, str(tmp_path / "job"))
    assert list(iter_batch_results(job, inbox, batches, "events")) == [
        [(120,)],
        [(121,)],
    ]


def test_late_event_merges_two_visits(spark, inbox, tmp_path):
    batches = [
        [make_event(0), make_event(3_600)],
        [make_event(1_800)],
        [make_event(1_800)],
        [make_event(None)],
    ]
    job = VisitStream(spark, str(tmp_path / "job"))
    results = list(iter_batch_results(job, inbox, batches, "events"))
    assert results == [[(1,), (1,)], [(3,)], [(4,)], [(4,)]]


def test_checkout_is_rematched_with_earlier_purchase(spark, inbox, tmp_path):
    batches = [
        [make_event(0, "begin_checkout"), make_event(1_800.000001, "purchase")],
        [make_event(1_800, "purchase")],
        [make_event(0.5, "purchase"), make_event(-1, "purchase")],
    ]
    job = CheckoutStream(spark, str(tmp_path / "job"))
    results = list(iter_batch_results(job, inbox, batches, "wait_seconds"))
    assert results == [[(None,)], [(1_800.0,)], [(0.5,)]]


def test_reads_file_with_old_modification_time(spark, inbox, tmp_path):
    job = EventFactStream(spark, str(tmp_path / "job"))
    write_inbox_batch(inbox, [make_event(0)])
    run_with_restarts(job, inbox)
    write_inbox_batch(inbox, [make_event(1)])
    os.utime(inbox / "1.parquet", (86_400, 86_400))
    run_with_restarts(job, inbox)
    assert job.result().count() == 2


def test_rejected_events_include_failed_checks(spark, inbox, tmp_path):
    write_inbox_batch(inbox, [make_event(0), make_event(1, "refund", user=None)])
    job = CheckMonitorStream(spark, str(tmp_path / "job"))
    run_with_restarts(job, inbox)
    assert job.accepted.read().count() == 1
    assert collect_rows(job.rejected.read().select("failed_checks")) == [
        (["user_pseudo_id:not_null", "event_name:accepted_values"],)
    ]


def test_batch_log_compacts_only_partitions_at_threshold_and_deletes_old_files(
    spark, tmp_path
):
    schema = {"key": "int", "total": "bigint"}
    log = BatchLog(
        spark, str(tmp_path), schema, sum_by(["key"]), 3, single_day_range(F.col("key"))
    )
    log.write(create_literal_df(spark, [(7, 1), (8, 1)], schema), 0)
    for batch_id in (1, 2, 2, 3):
        log.write(create_literal_df(spark, [(8, 10**batch_id)], schema), batch_id)
    assert_same_rows(log.read(), [(7, 1), (8, 1111)])
    assert_same_rows(log.read(before=3), [(7, 1), (8, 111)])
    partition_dirs = {
        f"{path.parent.name[11:]}/{path.name}" for path in tmp_path.glob("*/day=*")
    }
    assert partition_dirs == {"0-changes/day=7", "2-snapshot/day=8", "3-changes/day=8"}

    # Write a truncated manifest to simulate a crash mid-write.
    (tmp_path / "manifests" / "000000000004").write_text("[[")
    assert_same_rows(log.read(), [(7, 1), (8, 1111)])
