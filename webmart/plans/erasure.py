"""Erase visitor data from the landing area and all warehouse tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.functions.payload import may_contain, extract_nested_number
from webmart.models.traffic import dim_traffic_source
from webmart.operators.joins import can_broadcast
from webmart.operators.rows import filter_not_null, union_by_name
from webmart.operators.sieves import build_bloom_filter, split_by_bloom_filter
from webmart.plans.build import register_models
from webmart.plans.rechecking import recheck
from webmart.runtime import (
    run_concurrently,
    collect_distinct_values,
    materialize,
    transient_steps,
)
from webmart.schema import VISITOR_ID
from webmart.sources import tables
from webmart.sources.landing import LandingArea
from webmart.sources.warehouse import Table, Warehouse

_Splitter = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def get_opted_out_visitors(raw_df: DataFrame) -> DataFrame:
    """Return the distinct visitors with a payload whose ``consent.value`` is the number 0."""
    payload = F.col("event_params")
    consent = F.when(
        may_contain(payload, "consent"),
        extract_nested_number(payload, "consent", "value"),
    )
    return (
        filter_not_null(raw_df, VISITOR_ID)
        .filter(consent == 0)
        .select(VISITOR_ID)
        .distinct()
    )


def _make_visitor_splitter(visitors_df: DataFrame) -> _Splitter:
    """Return a function that splits rows into (matched, unmatched) by the materialized visitor set.

    A small set is broadcast. For a large one, a Bloom filter is broadcast instead, and only
    candidate matches are shuffled.
    """
    if can_broadcast(visitors_df):
        broadcast_df = F.broadcast(visitors_df)
        return lambda df: (
            df.join(broadcast_df, VISITOR_ID, "semi"),
            df.join(broadcast_df, VISITOR_ID, "anti"),
        )
    bloom_filter = build_bloom_filter(
        visitors_df.select(F.col(VISITOR_ID).cast("string")), VISITOR_ID
    )

    def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        candidates_df, unmatched_df = split_by_bloom_filter(
            df, VISITOR_ID, bloom_filter
        )
        matched_df, false_positives_df = (
            candidates_df.join(visitors_df, VISITOR_ID, how) for how in ("semi", "anti")
        )
        # Without a rebalance, the few false positives would produce a file per join task and date.
        return matched_df, unmatched_df.unionByName(
            false_positives_df.hint("rebalance")
        )

    return split


def _erase_from_landing(split: _Splitter, landing: LandingArea) -> None:
    matched_df, _ = split(landing.scan())
    affected_days = collect_distinct_values(matched_df, "event_date")
    _, retained_df = split(landing.scan_dates(affected_days))
    landing.land_dates(retained_df, affected_days)


def _erase_from_table(split: _Splitter, warehouse: Warehouse, table: Table) -> None:
    matched_df, retained_df = split(warehouse.read(table))
    if table.partition_by:
        warehouse.replace_partitions(
            table, retained_df, collect_distinct_values(matched_df, table.partition_by)
        )
    elif not matched_df.isEmpty():
        warehouse.replace(table, retained_df)


def erase_visitors(
    visitors_df: DataFrame, landing: LandingArea, warehouse: Warehouse
) -> None:
    """Delete all rows for the given visitors, rewriting only the affected date partitions.

    Sessions never span visitors, so the fact tables need no rebuild. Traffic sources used only by
    these visitors are removed from the dimension, and the check results are updated. If interrupted,
    retry with the same visitors; ``visitors_df`` must therefore not read the tables being erased.
    """
    spark = warehouse.spark
    with transient_steps(spark):
        split = _make_visitor_splitter(
            materialize(visitors_df.select(VISITOR_ID).distinct())
        )
        visitor_tables = [
            t
            for t in tables.ALL_TABLES
            if VISITOR_ID in t.columns and warehouse.exists(t)
        ]
        table_tasks = (
            partial(_erase_from_table, split, warehouse, table)
            for table in visitor_tables
        )
        run_concurrently(
            spark, [partial(_erase_from_landing, split, landing), *table_tasks]
        )
    traffic_df = register_models(warehouse)["stg_events"].select(
        *tables.TRAFFIC_DAYS.columns
    )
    if warehouse.exists(tables.TRAFFIC_DAYS):
        traffic_df = warehouse.replace(tables.TRAFFIC_DAYS, traffic_df.distinct())
    warehouse.replace(tables.DIM_TRAFFIC_SOURCE, dim_traffic_source(traffic_df))
    recheck(warehouse)


def count_rows_and_visitors(landing: LandingArea, warehouse: Warehouse) -> DataFrame:
    """Count the ``rows`` and distinct ``visitors`` in the landing area and each main table."""
    models = register_models(warehouse)
    datasets = {"landing": landing.scan(), "raw": models.pop("raw_events"), **models}
    del datasets["stg_events"]

    def aggregate_counts(name: str, df: DataFrame) -> DataFrame:
        visitor_count = (
            F.count_distinct(VISITOR_ID) if VISITOR_ID in df.columns else F.lit(None)
        )
        return df.agg(F.lit(name), F.count("*"), visitor_count).toDF(
            "table_name", "rows", "visitors"
        )

    return union_by_name(aggregate_counts(name, df) for name, df in datasets.items())
