"""Run scheduled loads, logging progress so the job can resume after an interruption at any point."""

from pyspark.sql import DataFrame

from webmart.plans.loading import count_rows_by_date, get_stored_row_counts
from webmart.runtime import collect_bounded, collect_distinct_values, create_literal_df
from webmart.sources.deliveries import Deliveries
from webmart.sources.tables import LOAD_LOG, STARTED_LOADS, RAW_EVENTS
from webmart.sources.warehouse import Table, Warehouse


def apply_load_runs(
    deliveries: Deliveries, warehouse: Warehouse, max_runs: int | None = None
) -> DataFrame:
    """Apply up to ``max_runs`` runs that are not yet in the load log, and return the log.

    Each run records its partition's row count before writing. If the job is interrupted before the
    run is logged, a restart repeats the load and still reports what the first attempt deleted.
    """

    def append_row(table: Table, *values: object) -> None:
        warehouse.append(
            table, create_literal_df(warehouse.spark, [values], table.columns)
        )

    logged_run_ids = set(collect_distinct_values(warehouse.read(LOAD_LOG), "run_id"))
    rows_before = dict(collect_bounded(warehouse.read(STARTED_LOADS)))
    row_counts = count_rows_by_date(warehouse.read(RAW_EVENTS))

    for run in [run for run in deliveries.runs if run.run_id not in logged_run_ids][
        :max_runs
    ]:
        run_id, day = run.run_id, run.run_date
        if not run.landed:
            append_row(LOAD_LOG, run_id, day, "missing", 0, 0, sum(row_counts.values()))
            continue
        if run_id not in rows_before:
            rows_before[run_id] = row_counts.get(day, 0)
            append_row(STARTED_LOADS, run_id, rows_before[run_id])
        warehouse.replace_partitions(RAW_EVENTS, deliveries.events_of(run), [day])
        row_counts |= get_stored_row_counts(warehouse, [day])
        total_rows = sum(row_counts.values())
        append_row(
            LOAD_LOG,
            run_id,
            day,
            "loaded",
            rows_before[run_id],
            row_counts[day],
            total_rows,
        )
    return warehouse.read(LOAD_LOG)
