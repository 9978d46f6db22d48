"""Helpers for comparing Spark results with their SQL definitions and with each other."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from webmart.sources.inputs import INPUT_TABLES
from webmart.statements import statement

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect(data_dir: str):
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def fetch_sql_rows(data_dir: str, query: str, *definitions: str) -> list[tuple]:
    """Return the rows of ``query``, which may read the input tables and named ``definitions``."""
    connection = connect(data_dir)
    for name in definitions:
        connection.execute(f"CREATE VIEW {name} AS {statement(name)}")
    return connection.execute(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the local time zone."""
    table = df.toArrow()
    columns = (
        [
            v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for v in column.to_pylist()
        ]
        for column in table.columns
    )
    return list(zip(*columns))


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(
    found: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates, within float tolerance."""
    found, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (found, expected)
    )
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row} ({len(found)} rows, {len(expected)} expected)"
    assert len(found) == len(expected)


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the SQL definition ``name``."""
    connection = connect(data_dir)
    schema_rows = connection.execute(f"DESCRIBE {statement(name)}").fetchall()
    sql_dtypes = [(column, dtype.lower()) for column, dtype, *_ in schema_rows]
    assert df.dtypes == [
        (column, _SPARK_TYPES.get(dtype, dtype)) for column, dtype in sql_dtypes
    ]
    assert_same_rows(df, connection.execute(statement(name)).fetchall())
