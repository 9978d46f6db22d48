"""Build and validate the star schema, either quarantining invalid events or gating on checks."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.functions.money import purchase_revenue
from webmart.models.staging import stg_events
from webmart.models.star import build_star_schema
from webmart.operators.rows import union_by_name
from webmart.quality.checks import Check, Models, run_checks
from webmart.quality.rules import (
    MART_CHECKS,
    STAGING_CHECKS,
    build_results,
    fails_staging,
)
from webmart.runtime import (
    run_concurrently,
    collect_bounded,
    create_literal_df,
    materialize,
    transient_steps,
)
from webmart.schema import DEVICE_GEO_COLUMNS
from webmart.sources import tables
from webmart.sources.warehouse import Warehouse

MARTS = (tables.FCT_EVENTS, tables.FCT_SESSIONS, tables.DIM_TRAFFIC_SOURCE)
_SUMMARY_COLUMNS = {
    "table_name": "string",
    "row_count": "bigint",
    "revenue": "double",
    "failed_checks": "bigint",
}
_NODE_COLUMNS = {"model": "string", "node": "string", "status": "string", "n": "bigint"}


def _write_marts(staged_df: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    # Reset the refresh state: an incremental refresh must not build on marts it did not write.
    warehouse.clear(tables.REFRESHED_DATES)
    models = build_star_schema(staged_df)
    write_tasks = [
        partial(warehouse.replace, mart, models[mart.name]) for mart in MARTS
    ]
    return dict(
        zip(
            (mart.name for mart in MARTS),
            run_concurrently(warehouse.spark, write_tasks),
        )
    )


def stage_valid_events(raw_df: DataFrame) -> DataFrame:
    """Build the staging model from the events that pass all staging checks."""
    return stg_events(raw_df.filter(~fails_staging()))


def register_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the raw, quarantine, staging and mart models in the session catalog.

    Staging is a view over the raw table; the others reflect the last build. No data is modified.
    """
    raw_df = warehouse.read(tables.RAW_EVENTS)
    return {
        "raw_events": raw_df,
        "quarantine": warehouse.read(tables.REJECTED_EVENTS),
        "stg_events": warehouse.publish_view("stg_events", stage_valid_events(raw_df)),
        **{mart.name: warehouse.read(mart) for mart in MARTS},
    }


def open_warehouse(
    spark: SparkSession, root: str, name: str | None = None
) -> Warehouse:
    """Open the warehouse at ``root`` and register its models for SQL queries."""
    warehouse = Warehouse(spark, root, name)
    register_models(warehouse)
    return warehouse


def _compute_model_totals(models: Models) -> list[tuple]:
    """Return each model's name, row count and, where applicable, revenue.

    Using ``observe`` during the writes would leave a Spark 4.1 session unable to apply MLlib models.
    """
    revenue_cols = {
        "stg_events": purchase_revenue(),
        "fct_events": purchase_revenue(),
        "fct_sessions": F.col("revenue"),
    }

    def aggregate_totals(name: str) -> DataFrame:
        revenue = (
            F.coalesce(F.sum(revenue_cols[name]), F.lit(0.0))
            if name in revenue_cols
            else F.lit(None)
        )
        return (
            models[name]
            .agg(F.lit(name), F.count("*"), revenue)
            .toDF("name", "rows", "revenue")
        )

    return collect_bounded(union_by_name(map(aggregate_totals, models)))


def build_marts(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fully rebuild the marts from ``raw_df`` and store all check results.

    Events that would fail a staging check are quarantined instead of blocking the build. Payloads
    are parsed once into a narrow intermediate that feeds all downstream models and is then removed.
    Returns one row per table with its row count, revenue and number of failed checks.
    """
    spark = warehouse.spark
    staging_view = warehouse.publish_view("stg_events", stage_valid_events(raw_df))

    def stage_and_write_marts() -> Models:
        staged_df = materialize(staging_view.drop(*DEVICE_GEO_COLUMNS))
        return {"stg_events": staged_df, **_write_marts(staged_df, warehouse)}

    with transient_steps(spark):
        write_quarantine = partial(
            warehouse.replace, tables.REJECTED_EVENTS, raw_df.filter(fails_staging())
        )
        built_models, quarantine_df = run_concurrently(
            spark, [stage_and_write_marts, write_quarantine]
        )
        models = {"quarantine": quarantine_df, **built_models}
        summary_tasks = [
            partial(build_results, models),
            partial(_compute_model_totals, models),
        ]
        check_results, totals = run_concurrently(spark, summary_tasks)
    warehouse.record(tables.CHECK_RESULTS, check_results)

    failed_counts = Counter(
        model for model, _, _, failures, _ in check_results if failures
    )
    return create_literal_df(
        spark, [(*row, failed_counts[row[0]]) for row in totals], _SUMMARY_COLUMNS
    )


@dataclass(frozen=True)
class GatedBuildResult:
    """Gated build outcome: whether any check ``failed``, and a ``nodes`` row per model and check."""

    failed: bool
    nodes: DataFrame


def _collect_node_results(models: Models, checks: Sequence[Check]) -> list[tuple]:
    row_count_dfs = [
        df.agg(F.lit(name), F.lit("build"), F.lit("built"), F.count("*")).toDF(
            *_NODE_COLUMNS
        )
        for name, df in models.items()
    ]
    check_results_df = run_checks(models, checks).select(
        "model",
        F.concat_ws(":", "column_name", "check_name").alias("node"),
        F.when(F.col("failures") > 0, "fail").otherwise("pass").alias("status"),
        F.col("failures").alias("n"),
    )
    return collect_bounded(union_by_name([*row_count_dfs, check_results_df]))


def build_marts_gated(raw_df: DataFrame, warehouse: Warehouse) -> GatedBuildResult:
    """Rebuild the marts only if staging passes its checks; otherwise leave them unchanged."""

    def any_failed() -> bool:
        return any(status == "fail" for _, _, status, _ in nodes)

    staged_df = warehouse.publish_view("stg_events", stg_events(raw_df))
    nodes = _collect_node_results({"stg_events": staged_df}, STAGING_CHECKS)
    if any_failed():
        nodes += [(mart.name, "build", "skipped", None) for mart in MARTS]
        nodes += [(check.model, check.label, "skipped", None) for check in MART_CHECKS]
    else:
        nodes += _collect_node_results(_write_marts(staged_df, warehouse), MART_CHECKS)
    return GatedBuildResult(
        any_failed(), create_literal_df(warehouse.spark, nodes, _NODE_COLUMNS)
    )
