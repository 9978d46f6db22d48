"""The event parameter fact table: all payload fields, including those staging does not extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.functions.keys import event_key
from webmart.functions.payload import (
    extract_leaf_runs,
    parse_leaf_entries,
    unescape_json_string,
)
from webmart.schema import VISITOR_ID


def fct_event_params(raw_df: DataFrame) -> DataFrame:
    """Flatten each valid JSON payload into one typed row per leaf, without a shuffle.

    ``param_path`` is the dotted path of keys and array indices, as in ``lines.0.value``. A quoted
    number is treated as a string. The visitor id is included so that a visitor's rows can be erased.
    """
    token = F.col("token")
    json_type = F.col("json_type")
    # Wrap the path keys of each run of leaves in a JSON array to unescape them in a single parse.
    path_keys = F.from_json(
        F.concat(F.lit("["), F.concat_ws(",", "path"), F.lit("]")), "array<string>"
    )
    parent_path = F.when(F.size("path") > 0, F.array_join(path_keys, "."))
    unquoted = F.substr(token, F.lit(2), F.length(token) - 2)
    text_value = F.when(json_type == "string", unescape_json_string(unquoted)).when(
        json_type == "boolean", token
    )
    inferred_type = (
        F.when(token.startswith('"'), "string")
        .when(token.isin("true", "false"), "boolean")
        .when(token == "null", "null")
        .otherwise("number")
    )
    event_cols = ("event_key", "event_date", "event_name")
    return (
        raw_df.withColumn("event_key", event_key())
        .select(
            *event_cols, VISITOR_ID, F.inline(extract_leaf_runs(F.col("event_params")))
        )
        .withColumn("outer", parent_path)
        .select(
            *event_cols,
            VISITOR_ID,
            "outer",
            F.inline(parse_leaf_entries(F.col("entries"))),
        )
        .withColumn("json_type", inferred_type)
        .select(
            *event_cols,
            F.concat_ws(".", "outer", unescape_json_string(F.col("key"))).alias(
                "param_path"
            ),
            json_type,
            text_value.alias("text_value"),
            F.when(json_type == "number", token.try_cast("double")).alias(
                "number_value"
            ),
            VISITOR_ID,
        )
    )
