"""Validation and profiling of free-form event payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.functions.money import is_purchase
from webmart.functions.payload import event_value, extract_params, param_types


def find_invalid_payloads(raw: DataFrame) -> DataFrame:
    """Return raw events whose page or revenue fields would silently stage as null, and why."""
    payload = F.col("event_params")
    params = F.col("params")
    failure_reason = (
        F.when(payload.isNull() | (payload == ""), "missing")
        .when(params.isNull(), "malformed")
        .when(F.coalesce(params["page_location"], F.lit("")) == "", "no_page")
        .when(~is_purchase(), None)
        .when(params["value"].isNull(), "no_value")
        .when(event_value(params["value"]).isNull(), "bad_value")
        .when(F.coalesce(params["currency"], F.lit("")) == "", "no_currency")
    )
    # Explode instead of filtering: predicate pushdown would reparse the payload for every rule.
    return raw.withColumn(
        "params", extract_params(payload, ["page_location", "value", "currency"])
    ).select(
        *raw.columns,
        F.explode(F.array_compact(F.array(failure_reason))).alias("problem")
    )


def payload_key_profile(raw: DataFrame) -> DataFrame:
    """Return the event count and date range per event name, top-level key and JSON type."""
    # There are few distinct payload schemas, so aggregate by schema before exploding the keys.
    schema_counts = raw.groupBy(
        "event_name", param_types(F.col("event_params")).alias("shape")
    ).agg(
        F.count("*").alias("events"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    deduplicated_keys = F.filter(
        "shape",
        lambda entry, index: F.array_position("shape.param_key", entry["param_key"])
        == index + 1,
    )
    return (
        schema_counts.select("*", F.inline(deduplicated_keys))
        .groupBy("event_name", "param_key", "json_type")
        .agg(
            F.sum("events").alias("events"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
