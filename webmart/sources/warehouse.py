"""Parquet tables under one root directory, registered in the catalog for SQL access.

Plain Parquet has no transactions, so allow only one writer per warehouse at a time. Every write
except ``append`` is idempotent and can be retried after a failure.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from webmart.operators.rows import null_safe_filter_join, prefilter_by_locality
from webmart.paths import list_data_files, make_folder, path_exists, qualify_path
from webmart.runtime import (
    collect_bounded,
    collect_distinct_values,
    create_literal_df,
    materialize,
    create_scratch_dir,
    transient_steps,
)
from webmart.schema import to_ddl
from webmart.sources.partitions import (
    overwrite_partitions,
    partition_writer,
    rebalance,
    rebalance_if_fragmented,
)


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. Each ``layer`` maps to a directory and a catalog namespace.

    ``from_scan`` marks tables derived from event files by narrow transformations, so their rows
    are already clustered by date. Other tables come from a shuffle, so their rows are rebalanced
    before writing and each file is sorted by ``sort_by``.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    from_scan: bool = False
    sort_by: Sequence[str] = ()

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` as needed to avoid small files when writing a partitioned table."""
        if self.from_scan:
            return rebalance_if_fragmented(df, self.partition_by)
        return rebalance(df, self.partition_by, *self.sort_by)


def _quote_literal(value: object) -> str:
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


class Warehouse:
    """The tables under ``root``, registered as ``<name>_<layer>.<table>`` in the catalog.

    ``name`` is derived from ``root`` by default, so multiple warehouses can share a Spark session.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.name = (
            name or f"webmart_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self._opened: set[str] = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a scratch directory, deleted on application exit."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def path(self, table: Table) -> str:
        """Return the table's data directory."""
        return f"{self.root}/{table.layer}/{table.name}"

    def identifier(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.name}_{table.layer}.{table.name}"

    def open(self, table: Table) -> str:
        """Create the table or register its existing files if needed, and return its identifier."""
        identifier = self.identifier(table)
        if identifier not in self._opened:
            self._create_namespace(table.layer)
            existed = self.exists(table)
            make_folder(self.spark, self.path(table))
            partitioning = (
                f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {identifier} ({to_ddl(table.columns)}) USING parquet "
                f"{partitioning} LOCATION {_quote_literal(self.path(table))}"
            )
            if existed:
                self._sync(table)
            self._opened.add(identifier)
        return identifier

    def _create_namespace(self, layer: str) -> None:
        namespace = f"{self.name}_{layer}"
        path = f"{self.root}/{layer}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {_quote_literal(path)}"
        )
        location = unquote(self.spark.catalog.getDatabase(namespace).locationUri)
        if qualify_path(self.spark, location) != path:
            raise ValueError(
                f"The namespace {namespace} already belongs to {location}."
            )

    def _sync(self, table: Table, touched: Collection | None = None) -> None:
        """Sync catalog metadata with storage for the ``touched`` partitions, or all by default."""
        identifier = self.identifier(table)
        column = table.partition_by
        if column and touched is None:
            self.spark.sql(f"REPAIR TABLE {identifier} SYNC PARTITIONS")
            return
        if touched:
            partition_specs = " ".join(
                f"PARTITION ({column} = {_quote_literal(value)})"
                for value in set(touched)
            )
            self.spark.sql(
                f"ALTER TABLE {identifier} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(identifier)

    @contextmanager
    def _writing(
        self, table: Table, touched: Collection | None = None
    ) -> Iterator[str]:
        self.open(table)
        try:
            yield self.path(table)
        except Exception:
            # A write can fail mid-commit, so resync the whole table from storage.
            self._sync(table)
            raise
        self._sync(table, touched)

    def read(self, table: Table) -> DataFrame:
        """Read the table with its columns in their declared order."""
        return self.spark.table(self.open(table)).select(*table.columns)

    def fetch(self, table: Table) -> list[Row]:
        """Collect a small table to the driver, returning an empty list if it does not exist."""
        return collect_bounded(self.read(table)) if self.exists(table) else []

    def partition_versions(self, table: Table) -> dict[str, int]:
        """Map each partition value, as a string, to a version hashed from its file names.

        Every write generates new file names, so listing detects changes without reading data.
        """
        hashes = defaultdict(hashlib.sha256)
        for path in sorted(list_data_files(self.read(table))):
            *_, partition_dir, file_name = path.split("/")
            hashes[unquote(partition_dir.partition("=")[2])].update(file_name.encode())
        return {
            value: int(digest.hexdigest()[:15], 16) for value, digest in hashes.items()
        }

    def exists(self, table: Table) -> bool:
        """Return whether the table's directory exists in this warehouse."""
        return path_exists(self.spark, self.path(table))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the whole table, clearing stale partitions, and return the stored result.

        Existing rows remain readable until all new rows have been computed.
        """
        df = df.select(*table.columns)
        existed = self.exists(table)
        if column := table.partition_by:
            previous_versions = self.partition_versions(table) if existed else {}
            with self._writing(table) as path:
                partition_writer(
                    table.laid_out(df), column, keep_others=existed
                ).parquet(path)
            if existed:
                new_versions = (
                    self.partition_versions(table).items() - previous_versions.items()
                )
                self._keep_partitions(table, {value for value, _ in new_versions})
        else:
            with self._writing(table) as path, transient_steps(self.spark):
                (materialize(df) if existed else df).write.parquet(path, "overwrite")
        return self.read(table)

    def _keep_partitions(self, table: Table, values: Collection[str]) -> None:
        identifier = self.identifier(table)
        column = table.partition_by
        specs = collect_distinct_values(
            self.spark.sql(f"SHOW PARTITIONS {identifier}"), "partition"
        )
        nulls = ", ".join("NULL" for name in table.columns if name != column)
        for stale_value in {
            unquote(spec.partition("=")[2]) for spec in specs
        }.difference(values):
            # Dropping an external table's partition would leave its files to be rediscovered.
            self.spark.sql(
                f"INSERT OVERWRITE {identifier} PARTITION ({column} = {_quote_literal(stale_value)}) "
                f"SELECT {nulls} WHERE false"
            )
        self._sync(table)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        values: Collection,
        repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite the partitions in ``values`` with ``df``, clearing those with no matching rows.

        ``repartition_fn`` overrides the table's default distribution of rows across write tasks.
        """
        df = df.select(*table.columns)
        repartition_fn = repartition_fn or (None if table.from_scan else table.laid_out)
        with self._writing(table, touched=values) as path:
            overwrite_partitions(df, path, table.partition_by, values, repartition_fn)

    def record(self, table: Table, rows: Iterable[Sequence]) -> None:
        """Overwrite a small table with Python ``rows``."""
        with self._writing(table) as path:
            df = create_literal_df(self.spark, rows, table.columns)
            writer = df.coalesce(1).write.option("partitionOverwriteMode", "static")
            writer.parquet(path, "overwrite", table.partition_by)

    def clear(self, table: Table) -> None:
        """Truncate the table if it exists."""
        if self.exists(table):
            self.record(table, [])

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        with self._writing(table) as path:
            df.select(*table.columns).write.parquet(path, "append", table.partition_by)

    def merge(
        self,
        table: Table,
        keys: Sequence[str],
        outgoing: DataFrame,
        incoming: DataFrame,
    ) -> None:
        """Delete a partitioned table's rows matching ``outgoing`` by key and insert ``incoming``.

        Only the affected partitions are rewritten. Both inputs are evaluated more than once.
        """
        column = table.partition_by
        partitions_df = outgoing.select(column).union(incoming.select(column))
        values = collect_distinct_values(partitions_df, column)
        affected_df = self.read(table).filter(F.col(column).isin(values))
        retained_df = null_safe_filter_join(affected_df, outgoing, keys, "anti")
        self.replace_partitions(
            table, retained_df.unionByName(incoming.select(*table.columns)), values
        )

    def upsert(
        self,
        table: Table,
        keys: Sequence[str],
        df: DataFrame,
        locality: Column | None = None,
    ) -> None:
        """Upsert ``df`` on ``keys``, replacing matching rows in any partition.

        Pass ``locality`` (see ``prefilter_by_locality``) to avoid shuffling every key in the table.
        """
        df, target_df = materialize(df), self.read(table)
        if locality is not None:
            target_df = prefilter_by_locality(target_df, df, locality)
        matched_df = null_safe_filter_join(target_df, df, keys, "semi").select(
            *keys, table.partition_by
        )
        self.merge(table, keys, materialize(matched_df), df)

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Register ``df`` as the temporary view ``<warehouse name>_<name>`` and return the view."""
        df.createOrReplaceTempView(f"{self.name}_{name}")
        return self.spark.table(f"{self.name}_{name}")
