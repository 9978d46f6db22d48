"""Job runtime utilities: scratch directories, checkpoints and small driver-side datasets."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from webmart.paths import resolve_path
from webmart.schema import to_ddl

T = TypeVar("T")

# Calendars, load schedules and experiment settings stay far below this; event data does not.
MAX_COLLECT_ROWS = 100_000
MAX_CONCURRENT_JOBS = 8

_scoped_checkpoints: ContextVar[list[str] | None] = ContextVar(
    "scoped_steps", default=None
)
_checkpoint_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="webmart-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory under the checkpoint directory, deleted on application exit."""
    path = f"{get_checkpoint_dir(spark)}/webmart-{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet and return a DataFrame that reads the checkpoint.

    This truncates the lineage and survives executor loss. It also gives the optimizer accurate
    size statistics, so a join broadcasts the result only when it is actually small.
    """
    spark = rows.sparkSession
    path = create_scratch_dir(spark, "step")
    if (scoped_paths := _scoped_checkpoints.get()) is not None:
        scoped_paths.append(path)
    rows.write.mode("append").parquet(path)
    checkpoint_df = spark.read.schema(rows.schema).parquet(path)
    _checkpoint_paths[checkpoint_df] = path
    return checkpoint_df


def _delete_checkpoint(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)


def release(*dfs: DataFrame) -> None:
    """Delete the checkpoints of DataFrames returned by ``materialize``, ignoring any others."""
    for df in dfs:
        if path := _checkpoint_paths.pop(df, None):
            _delete_checkpoint(df.sparkSession, path)


def replace_checkpoint(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Checkpoint the next iteration's DataFrame, then release the previous checkpoint."""
    checkpoint_df = materialize(next_df)
    release(previous_df)
    return checkpoint_df


@contextmanager
def transient_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the checkpoints that ``materialize`` creates within this context on exit.

    Yields a function that checkpoints a DataFrame and retains it beyond the context.
    """
    scoped_paths = []
    parent_paths = _scoped_checkpoints.get()

    def retain(rows: DataFrame) -> DataFrame:
        checkpoint_df = (
            rows if _checkpoint_paths.get(rows) in scoped_paths else materialize(rows)
        )
        scoped_paths.remove(_checkpoint_paths[checkpoint_df])
        if parent_paths is not None:
            parent_paths.append(_checkpoint_paths[checkpoint_df])
        return checkpoint_df

    token = _scoped_checkpoints.set(scoped_paths)
    try:
        yield retain
    finally:
        _scoped_checkpoints.reset(token)
        for path in scoped_paths:
            _delete_checkpoint(spark, path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def with_isolated_conf(rows: DataFrame, key: str, value: str | int) -> DataFrame:
    """Return ``rows`` in a new session, so a config override does not affect concurrent jobs."""
    spark = rows.sparkSession
    view_name = f"webmart_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    for conf_key, conf_value in (
        spark.conf.getAll.items() - new_session.conf.getAll.items()
    ):
        new_session.conf.set(conf_key, conf_value)
    new_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` (total file size for a stored table)."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scalar(rows: DataFrame, aggregate: Column) -> Any:
    """Compute a single aggregate over ``rows`` and return its value."""
    return rows.agg(aggregate).first()[0]


def collect_bounded(rows: DataFrame, limit: int = MAX_COLLECT_ROWS) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if it has more than ``limit`` rows."""
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise ValueError(f"Expected at most {limit} rows of {', '.join(rows.columns)}.")
    return collected_rows


def collect_distinct_values(rows: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a date."""
    return [value for (value,) in collect_bounded(rows.select(column).distinct())]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [pool.submit(copy_context().run, wrap_target(job)) for job in jobs]
        return [future.result() for future in futures]
