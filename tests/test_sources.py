"""Tests for the landing area, the warehouse, CSV files and the tracker feed."""

import csv
import json
import random
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import day, make_event, frame, make_raw_df
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from tests.warehouses import list_parquet_files
from webmart.models import queries as model_queries
from webmart.runtime import create_literal_df
from webmart.schema import FILE_COLUMNS
from webmart.sources import csv_files, queries
from webmart.sources.landing import LandingArea
from webmart.sources.tables import BAD_DUMP_LINES, RAW_EVENTS, UNKEYED_EVENTS
from webmart.sources.warehouse import Table, Warehouse

STOCK = Table(
    "marts", "stock", {"item": "string", "day": "date", "units": "int"}, "day"
)


def make_stock_df(spark, *rows):
    return create_literal_df(spark, rows, STOCK.columns)


def test_event_date_is_stored_only_in_partition_path(spark, landing):
    landing.land(make_raw_df(spark, [make_event(0), make_event(0, event_date=day(4))]))
    assert landing.dates() == [day(0), day(4)]
    for path in list_parquet_files(landing.root):
        assert pq.read_schema(path).names == list(FILE_COLUMNS)


def test_land_date_overwrites_only_target_partition(spark, landing):
    landing.land(make_raw_df(spark, [make_event(0), make_event(1), make_event(86_400)]))
    unaffected_files = list_parquet_files(landing.folder(day(1)))
    landing.land_date(make_raw_df(spark, [make_event(9 * 86_400, user="late")]), day(0))
    assert list_parquet_files(landing.folder(day(1))) == unaffected_files
    landed_df = landing.scan().select("event_date", "user_pseudo_id")
    assert_same_rows(landed_df, [(day(0), "late"), (day(1), "ann")])


def test_land_compacts_events_into_one_file_per_date(spark, landing):
    events = [make_event(i * 60, event_date=day(i % 20)) for i in range(2_000)]
    landing.land(make_raw_df(spark, events).repartition(40))
    assert len(list_parquet_files(landing.root)) == 20
    assert landing.scan().count() == len(events)


def test_new_table_is_empty_and_registered_in_catalog(spark, warehouse):
    assert warehouse.read(RAW_EVENTS).count() == 0
    warehouse.replace(RAW_EVENTS, make_raw_df(spark, [make_event(0)]))
    assert (
        spark.sql(f"SELECT count(*) FROM {warehouse.identifier(RAW_EVENTS)}").first()[0]
        == 1
    )


def test_replace_drops_stale_partitions(spark, warehouse):
    warehouse.replace(
        STOCK, make_stock_df(spark, ("a", day(0), 1), ("b", day(1), 2))
    ).count()
    assert collect_rows(
        warehouse.replace(STOCK, make_stock_df(spark, ("c", day(1), 3)))
    ) == [("c", day(1), 3)]
    assert spark.sql(f"SHOW PARTITIONS {warehouse.identifier(STOCK)}").count() == 1
    assert {path.parent.name for path in list_parquet_files(warehouse.path(STOCK))} == {
        f"day={day(1)}"
    }


@pytest.mark.parametrize("table", [STOCK, replace(STOCK, partition_by=None)])
def test_failed_replace_preserves_existing_table(spark, warehouse, table):
    warehouse.replace(table, make_stock_df(spark, ("a", day(0), 1)))
    failing_df = make_stock_df(spark, ("b", day(1), 2)).repartition(2)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.replace(
            table, failing_df.withColumn("units", F.raise_error("item").cast("int"))
        )
    assert collect_rows(warehouse.read(table)) == [("a", day(0), 1)]


def test_warehouse_can_be_reopened_from_existing_files(spark, tmp_path):
    root = str(tmp_path / "it's a warehouse")
    rows = [("a", day(0), 1), ("b", day(1), 2)]
    Warehouse(spark, root).replace(STOCK, make_stock_df(spark, *rows))
    assert_same_rows(Warehouse(spark, root, name="found_again").read(STOCK), rows)


def test_partition_versions_use_only_file_listing(spark, warehouse):
    warehouse.replace(STOCK, make_stock_df(spark, ("a", day(0), 1), ("b", day(1), 2)))
    versions_before = warehouse.partition_versions(STOCK)
    warehouse.replace_partitions(
        STOCK, make_stock_df(spark, ("b", day(1), 2)), [day(1)]
    )
    # Corrupt the files so that any attempt to read them fails.
    for path in list_parquet_files(warehouse.path(STOCK)):
        path.write_bytes(b"spoiled")
    changed_versions = (
        warehouse.partition_versions(STOCK).items() ^ versions_before.items()
    )
    assert {partition for partition, _ in changed_versions} == {str(day(1))}


def test_events_with_null_key_are_quarantined(spark, odd_dir, warehouse, monkeypatch):
    monkeypatch.setattr(Warehouse, "temporary", lambda spark: warehouse)
    model_queries.dedupe_events(spark, odd_dir)
    null_key_rows = fetch_sql_rows(
        odd_dir, "FROM fct_events WHERE event_key IS NULL", "fct_events"
    )
    assert null_key_rows
    assert_same_rows(warehouse.read(UNKEYED_EVENTS), null_key_rows)


def test_packed_hits_are_written_to_landing_area(spark, odd_dir, landing, monkeypatch):
    monkeypatch.setattr(LandingArea, "temporary", lambda spark: landing)
    columns = ("event_date", "event_timestamp", "event_params")
    packed_rows = collect_rows(
        queries.pack_tracker_hits(spark, odd_dir).select(*columns)
    )
    assert packed_rows
    assert_same_rows(landing.scan().select(*columns), packed_rows)


def test_reusing_warehouse_name_with_different_root_raises(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one"), name="taken").read(STOCK)
    with pytest.raises(ValueError, match="taken_marts"):
        Warehouse(spark, str(tmp_path / "other"), name="taken").read(STOCK)


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(spark, warehouse):
    warehouse.replace(
        STOCK,
        make_stock_df(spark, ("a", day(0), 1), (None, day(1), 2), ("c", day(2), 3)),
    )
    unaffected_files = list_parquet_files(f"{warehouse.path(STOCK)}/day={day(2)}")
    upserts = [("a", day(1), 10), (None, day(1), 20), ("d", day(3), 40)]
    for _ in range(2):
        warehouse.upsert(STOCK, ["item"], make_stock_df(spark, *upserts))
        assert_same_rows(warehouse.read(STOCK), [*upserts, ("c", day(2), 3)])
    assert (
        list_parquet_files(f"{warehouse.path(STOCK)}/day={day(2)}") == unaffected_files
    )


def test_failed_write_preserves_existing_partition(spark, warehouse):
    stock_df = warehouse.replace(STOCK, make_stock_df(spark, ("a", day(0), 1)))
    failing_df = stock_df.withColumn("units", F.raise_error("item").cast("int"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.replace_partitions(STOCK, failing_df, [day(0)])
    assert collect_rows(warehouse.read(STOCK)) == [("a", day(0), 1)]


@pytest.fixture(scope="module")
def awkward_events():
    """Return events whose string columns hold random sequences of CSV edge-case characters."""
    rng = random.Random(2)
    tokens = [*'",\\\r\n \t#\0\ufeff\u2028é🌿N', "\r\n", '""', "\\N", "null"]

    def make_random_string() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randint(0, 4)))] * 9]
        )

    string_columns = [name for name, dtype in FILE_COLUMNS.items() if dtype == "string"]
    events = [
        make_event(n * 100) | {name: make_random_string() for name in string_columns}
        for n in range(3_000)
    ]
    return [
        *events,
        {"event_date": day(0)},
        make_event(0, trace='a "long", one\n' * 5_000),
    ]


def test_csv_export_round_trips_special_characters(spark, awkward_events, tmp_path):
    events_df = make_raw_df(spark, awkward_events)
    csv_files.export_csv(events_df, str(tmp_path))
    assert_same_rows(csv_files.read_csv_export(spark, str(tmp_path)), events_df)


def test_csv_export_is_readable_by_stdlib_parser(spark, awkward_events, tmp_path):
    csv_files.export_csv(make_raw_df(spark, awkward_events), str(tmp_path))
    records = []
    for path in tmp_path.glob("event_date=*/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file, strict=True)
        assert header == list(FILE_COLUMNS)
        records += rows
    expected = [
        ["" if row.get(name) is None else str(row[name]) for name in FILE_COLUMNS]
        for row in awkward_events
    ]
    assert sorted(records) == sorted(expected)


def split_csv_record(line: str) -> list[str] | None:
    """Split a CSV record into fields character by character; return None on invalid quoting."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"':
            if state == "bare":
                return None
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare" if state == "start" else state
    return None if state == "quoted" else fields


def parse_dump_line(line: str | None) -> tuple:
    null_values = [None] * len(FILE_COLUMNS)
    if not line:
        return "blank", *null_values
    if line == ",".join(FILE_COLUMNS):
        return "header", *null_values
    fields = split_csv_record(line)
    if fields is None or len(fields) != len(FILE_COLUMNS):
        return "malformed", *null_values
    values = []
    for field, dtype in zip(fields, FILE_COLUMNS.values()):
        if field and dtype == "bigint":
            digits = field.removeprefix("-")
            if not (
                digits.isascii() and digits.isdigit() and -(2**63) <= int(field) < 2**63
            ):
                return "bad_number", *null_values
            values.append(int(field))
        else:
            values.append(field or None)
    return "ok", *values


def test_restored_dump_matches_reference_parser(spark, data_dir):
    lines = fetch_sql_rows(
        data_dir, "SELECT line_id, line_text, dump_date FROM dump_lines"
    )
    expected = [
        (line_id, *parse_dump_line(text), dump_date)
        for line_id, text, dump_date in lines
    ]
    assert_same_rows(queries.restore_csv_dump(spark, data_dir), expected)


def test_restore_lands_valid_records_and_quarantines_invalid_records(
    spark, landing, warehouse
):
    # The invalid records are synthetic test data.
    line_texts = [
        "5,scroll" + "," * 11,
        '5,"cut',
        "x" + "," * 12,
        "",
        ",".join(FILE_COLUMNS),
    ]
    lines = [
        dict(line_id=n, dump_date=day(2), line_text=text)
        for n, text in enumerate(line_texts)
    ]
    csv_files.restore_csv_dump(frame(spark, "dump_lines", lines), landing, warehouse)
    assert collect_rows(landing.scan()) == [(5, "scroll", *[None] * 11, day(2))]
    assert_same_rows(
        warehouse.read(BAD_DUMP_LINES),
        [
            (1, day(2), "malformed", line_texts[1]),
            (2, day(2), "bad_number", line_texts[2]),
        ],
    )


def test_packed_hits_match_python_reference(spark, data_dir):
    hits = fetch_sql_rows(
        data_dir,
        "SELECT DISTINCT hit_id, hit_date, day_seconds, base_url || page_path, page_path, "
        "h.event_name, h.ga_session_id, session_engaged, amount, currency "
        "FROM tracker_hits h JOIN flag_engaged USING (hit_id)",
        "flag_engaged",
    )
    packed_rows = queries.pack_tracker_hits(spark, data_dir).collect()
    assert len(packed_rows) == len(hits)
    for actual, hit in zip(sorted(packed_rows), sorted(hits)):
        (
            hit_id,
            hit_date,
            seconds,
            url,
            path,
            event_name,
            session_id,
            engaged,
            amount,
            currency,
        ) = hit
        midnight_epoch = (hit_date - date(1970, 1, 1)).days * 86_400
        micros = None if seconds is None else (midnight_epoch + seconds) * 1_000_000
        assert actual[:3] == (hit_id, hit_date, micros)

        fields = {
            "page_location": url,
            "page_title": (
                None if path is None else " ".join(path.strip("/").split("/")) or "home"
            ),
            "value": actual.event_value,
            "currency": currency if event_name == "purchase" else None,
        }
        assert actual[4:] == tuple(fields.values())
        if event_name == "purchase" and amount is not None:
            assert actual.event_value == round(actual.event_value, 2)
            assert actual.event_value == pytest.approx(amount, abs=0.00500001)
        else:
            assert actual.event_value is None
        fields |= {"ga_session_id": session_id, "session_engaged": engaged}
        assert json.loads(actual.event_params) == {
            k: v for k, v in fields.items() if v is not None
        }
