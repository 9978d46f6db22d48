"""The staging layer: cleaned and typed raw events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.functions.clock import event_time
from webmart.functions.payload import event_value, extract_params
from webmart.functions.traffic import TRAFFIC_DEFAULTS, default_if_blank
from webmart.schema import DEVICE_GEO_COLUMNS, SESSION_ID_COLUMNS
from webmart.sources.inputs import raw_events

STAGED_PARAMS = ("page_location", "page_title", "value", "currency")


def stg_events(
    raw_df: DataFrame,
    *passthrough_cols: str,
    payloads_of: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one row per raw event, with traffic defaults filled in and the payload parsed.

    No row is dropped: a malformed payload leaves its fields null or, if ``strict``, fails the job.
    Columns in ``passthrough_cols`` are included unchanged.

    Payload parsing dominates the cost. A query that uses no payload fields skips it. Set
    ``payloads_of`` to parse payloads for a single event name only; the payload fields of other
    events are then null.
    """
    payload = F.col("event_params")
    params = F.col("params")
    if payloads_of:
        payload = F.when(F.col("event_name") == payloads_of, payload)
    parsed = extract_params(payload, STAGED_PARAMS)
    if strict:
        parse_error = F.raise_error(F.concat(F.lit("Malformed payload: "), payload))
        parsed = F.coalesce(parsed, F.when(payload.isNotNull(), parse_error))
    return raw_df.withColumn("params", parsed).select(
        "event_date",
        "event_timestamp",
        event_time(F.col("event_timestamp")).alias("event_at"),
        "event_name",
        *SESSION_ID_COLUMNS,
        "session_engaged",
        *DEVICE_GEO_COLUMNS,
        *(
            default_if_blank(F.col(f"traffic_source_{field}"), default).alias(field)
            for field, default in TRAFFIC_DEFAULTS.items()
        ),
        params["page_location"].alias("page_location"),
        params["page_title"].alias("page_title"),
        event_value(params["value"]).alias("event_value"),
        params["currency"].alias("currency"),
        *passthrough_cols,
    )


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the raw event history in ``data_dir``."""
    return stg_events(raw_events(spark, data_dir))


def read_staged_for_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_staged``, but parse only purchase payloads, for jobs that just need revenue."""
    return stg_events(raw_events(spark, data_dir), payloads_of="purchase")


def with_page_location(staged_df: DataFrame) -> DataFrame:
    """Keep the staged rows with a non-null ``page_location``.

    Uses ``explode`` because Spark would push a plain filter below the payload parsing and then
    parse each payload twice.
    """
    non_null_locations = F.array_compact(F.array("page_location"))
    return staged_df.withColumn("page_location", F.explode(non_null_locations))
