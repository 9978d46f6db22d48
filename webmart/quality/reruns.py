"""Change detection for reruns, independent of row order and file layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.functions.keys import hex_prefix_to_int
from webmart.operators.dates import filter_dates
from webmart.operators.rows import union_by_name
from webmart.runtime import create_literal_df
from webmart.schema import FILE_COLUMNS
from webmart.sources.deliveries import Deliveries, get_run_dates


def _serialize_row(columns: Sequence[str]) -> Column:
    """Serialize the columns into one unambiguous string, each as ``length:value`` or ``N`` (null)."""
    values = (F.col(name).cast("string") for name in columns)
    return F.concat(
        *(
            F.coalesce(F.concat(F.length(value), F.lit(":"), value), F.lit("N"))
            for value in values
        )
    )


def table_fingerprint(df: DataFrame, partition_column: str = "event_date") -> DataFrame:
    """Return the ``row_count`` and a content hash for each partition.

    Row hashes are summed because duplicate rows would cancel out under XOR.
    """
    serialized = _serialize_row(
        [name for name in df.columns if name != partition_column]
    )
    hashed = df.select(
        partition_column,
        hex_prefix_to_int(F.md5(serialized), 15).cast("decimal(38,0)").alias("number"),
    )
    return hashed.groupBy(partition_column).agg(
        F.count("*").alias("row_count"),
        F.sum("number").cast("string").alias("fingerprint"),
    )


def compare_reruns(raw: DataFrame, deliveries: Deliveries) -> DataFrame:
    """Count the rows each landed run added to and removed from the previous version of its date.

    The first run for a date is compared with ``raw``. Duplicate rows are counted individually.
    """
    landed_runs = deliveries.landed
    # A version is keyed by date and run ID (null for the raw table) and is compared at most twice.
    comparison_rows, latest_run_by_date = [], {}
    for run in landed_runs:
        comparison_rows.append((run.run_id, run.run_date, run.run_id, True))
        comparison_rows.append(
            (run.run_id, run.run_date, latest_run_by_date.get(run.run_date), False)
        )
        latest_run_by_date[run.run_date] = run.run_id
    comparisons = create_literal_df(
        raw.sparkSession,
        comparison_rows,
        {
            "run_id": "bigint",
            "run_date": "date",
            "compared_copy": "bigint",
            "is_new": "boolean",
        },
    )

    # Shuffle a 32-byte digest of each row instead of its payload.
    row_digests = union_by_name(
        [filter_dates(raw, get_run_dates(landed_runs)), deliveries.events(landed_runs)]
    ).select(
        "event_date",
        F.col("run_id").alias("copy"),
        F.unhex(F.sha2(_serialize_row(list(FILE_COLUMNS)), 256)).alias("digest"),
    )
    join_condition = [
        F.col("event_date") == F.col("run_date"),
        F.col("copy").eqNullSafe(F.col("compared_copy")),
    ]
    old_count, new_count = F.col("old"), F.col("new")
    totals = (
        row_digests.join(F.broadcast(comparisons), join_condition)
        .groupBy("run_id", "digest")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
        .groupBy("run_id")
        .agg(
            F.sum(old_count).alias("old_rows"),
            F.sum(new_count).alias("new_rows"),
            F.sum(new_count - F.least(old_count, new_count)).alias("rows_added"),
            F.sum(old_count - F.least(old_count, new_count)).alias("rows_removed"),
        )
    )
    return (
        comparisons.filter("is_new")
        .select("run_id", "run_date")
        .join(totals, "run_id", "left")
        .fillna(0)
        .withColumn("identical", F.col("rows_added") + F.col("rows_removed") == 0)
    )
