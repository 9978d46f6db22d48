"""Schemas and readers for input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from webmart.schema import FILE_COLUMNS, RAW_COLUMNS, to_ddl

INPUT_TABLES = {
    "raw_events": RAW_COLUMNS,
    "landing_events": {"run_id": "bigint", **FILE_COLUMNS},
    "load_runs": {
        "run_id": "bigint",
        "run_date": "date",
        "started_at": "timestamp",
        "landed": "boolean",
    },
    "tracker_hits": {
        "hit_id": "bigint",
        "hit_date": "date",
        "day_seconds": "bigint",
        "event_name": "string",
        "user_pseudo_id": "string",
        "ga_session_id": "bigint",
        "device_category": "string",
        "operating_system": "string",
        "browser": "string",
        "country": "string",
        "traffic_source_source": "string",
        "traffic_source_medium": "string",
        "traffic_source_campaign": "string",
        "base_url": "string",
        "page_path": "string",
        "amount": "double",
        "currency": "string",
    },
    "dump_lines": {"line_id": "bigint", "dump_date": "date", "line_text": "string"},
    "split_arms": {
        "arm_id": "bigint",
        "split_name": "string",
        "arm_name": "string",
        "weight": "bigint",
    },
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema to avoid inferring it from Parquet footers."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event history from ``data_dir``."""
    return read_input(spark, data_dir, "raw_events")
