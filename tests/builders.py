"""Builders for small test inputs. All visitors, accounts and shops are synthetic."""

import json
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from webmart.models.staging import stg_events
from webmart.schema import RAW_COLUMNS
from webmart.sources.inputs import INPUT_TABLES

FIRST_DAY = date(2025, 3, 3)
FIRST_MIDNIGHT_MICROS = (FIRST_DAY - date(1970, 1, 1)).days * 86_400 * 1_000_000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``FIRST_DAY``, which is a Monday."""
    return FIRST_DAY + timedelta(offset)


def make_event(
    seconds, name="page_view", user="ann", session=1, traffic=(None,) * 3, **fields
) -> dict:
    """Build a raw event ``seconds`` after the start of ``FIRST_DAY``, with a matching event date.

    Keyword arguments that match a raw column override it; the rest go into ``event_params``.
    """
    column_overrides = {key: fields.pop(key) for key in RAW_COLUMNS if key in fields}
    source, medium, campaign = traffic
    return {
        "event_timestamp": (
            None
            if seconds is None
            else FIRST_MIDNIGHT_MICROS + round(seconds * 1_000_000)
        ),
        "event_name": name,
        "user_pseudo_id": user,
        "ga_session_id": session,
        "traffic_source_source": source,
        "traffic_source_medium": medium,
        "traffic_source_campaign": campaign,
        "event_params": json.dumps(fields),
        "event_date": day(int((seconds or 0) // 86_400)),
        **column_overrides,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of the given input table."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in INPUT_TABLES[table_name].items()
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table_name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from ``rows`` using the schema of the given input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_raw_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    return frame(spark, "raw_events", events)


def make_staged_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    return stg_events(make_raw_df(spark, events))
