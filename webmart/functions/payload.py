"""Parsing and serialization of JSON event payloads."""

import json
import math
import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_NUMBER = r"\A\s*+([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+)\s*+\z"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_JSON_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_JSON_LEAF = rf'"{_JSON_STRING_BODY}"|[^\s\[\]{{}},]++'
_LEAF_ENTRY = rf'"({_JSON_STRING_BODY})"\s*+:\s*+({_JSON_LEAF})'
# Consecutive entries with scalar values are matched as a single token.
_JSON_TOKEN = (
    rf'(?:{_LEAF_ENTRY}[\s,]*+)++|"{_JSON_STRING_BODY}"\s*+:|[\[\]{{}},]|{_JSON_LEAF}'
)
_END_SENTINEL = secrets.token_hex(8)


def _parse_object(text: Column, schema: DataType, sentinel_key: str) -> Column:
    """Parse ``text`` if it is exactly one standard JSON object, otherwise return null.

    ``from_json`` ignores trailing content, so the text is parsed as the first element of a
    two-element array. The second must hold a random sentinel under ``sentinel_key``, which a
    payload cannot forge.
    """
    wrapped = F.concat(
        F.lit("["), text, F.lit(f",{json.dumps({sentinel_key: _END_SENTINEL})}]")
    )
    parsed = F.from_json(wrapped, ArrayType(schema), _STANDARD_JSON)
    validated = F.filter(
        F.array(parsed),
        lambda items: (F.size(items) == 2)
        & (F.get(items, 1)[sentinel_key] == _END_SENTINEL),
    )
    return F.get(F.get(validated, 0), 0)


def extract_params(payload: Column, keys: Sequence[str]) -> Column:
    """Extract the top-level ``keys`` as a struct of strings; null if the payload is malformed."""
    schema = StructType([StructField(key, StringType()) for key in keys])
    return _parse_object(payload, schema, keys[0])


def may_contain(payload: Column, identifier: str) -> Column:
    """Return false only if the payload cannot contain ``identifier``, even Unicode-escaped.

    Use as a pre-filter: a text search is much cheaper than parsing the JSON.
    """
    return payload.contains(identifier) | (
        payload.contains("\\u00") & payload.rlike(r"\\u00[2-7]")
    )


def event_value(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, or return null. A cast would accept ``12d``."""
    number = F.regexp_extract(text, _DECIMAL_NUMBER, 1).try_cast("double")
    return F.when(F.abs(number) < math.inf, number)


def _prefix_json_strings(payload: Column) -> Column:
    """Prefix every string and key with "s" so that "1" and 1 differ when parsed as strings."""
    return F.regexp_replace(payload, _JSON_STRING, '"s$1')


def extract_nested_number(payload: Column, *keys: str) -> Column:
    """Extract the unquoted number at the object path ``keys`` of a valid payload, else null."""
    text = _prefix_json_strings(payload)
    for key in keys:
        text = extract_params(text, [f"s{key}"])[f"s{key}"]
    return event_value(text)


def param_types(payload: Column) -> Column:
    """Return an array of (param_key, json_type), one per top-level entry of a valid payload."""
    map_type = MapType(StringType(), StringType())
    entries = F.map_entries(
        _parse_object(_prefix_json_strings(payload), map_type, "end")
    )

    def infer_entry_type(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "[", "array")
            .when(first_char == "{", "object")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        key = F.substr(entry["key"], F.lit(2))
        return F.struct(key.alias("param_key"), json_type.alias("json_type"))

    return F.transform(entries, infer_entry_type)


def _consume_json_token(state: Column, token: Column) -> Column:
    """Advance the parser state by one token of valid JSON.

    The state's ``path`` holds quoted object keys and unquoted array indices.
    """
    path, runs = state["path"], state["runs"]
    parent_path = F.slice(path, 1, F.size(path) - 1)
    segment = F.element_at(path, -1)
    next_index = (segment.try_cast("int") + 1).cast("string")
    in_object = segment.startswith('"')
    next_path = (
        F.when(
            token.endswith(":"), F.array_append(parent_path, F.rtrim(token, F.lit(":")))
        )
        .when((token == ",") & ~in_object, F.array_append(parent_path, next_index))
        .when(token == "[", F.array_append(path, "0"))
        .when(token == "{", F.array_append(path, '""'))
        .when(token.isin("]", "}"), parent_path)
        .otherwise(path)
    )
    has_leaves = ~(token.endswith(":") | token.isin(*",[]{}"))
    entries = F.when(in_object, token).otherwise(
        F.concat(F.lit('"'), segment, F.lit('":'), token)
    )
    run = F.struct(parent_path.alias("path"), entries.alias("entries"))
    next_runs = F.when(has_leaves, F.array_append(runs, run)).otherwise(runs)
    return F.struct(next_path.alias("path"), next_runs.alias("runs"))


def extract_leaf_runs(payload: Column) -> Column:
    """Return an array of runs covering every scalar or null in a valid payload, at any depth.

    Each run holds the raw JSON of consecutive ``entries`` and the ``path`` to their parent object
    or array, with quotes and escapes preserved. Flat payloads skip tokenization.
    """
    runs_type = "array<struct<path:array<string>,entries:string>>"
    initial_state = F.struct(F.array(), F.array()).cast(
        f"struct<path:array<string>,runs:{runs_type}>"
    )
    nested_runs = F.aggregate(
        F.regexp_extract_all(payload, F.lit(_JSON_TOKEN), 0),
        initial_state,
        _consume_json_token,
    )["runs"]
    flat_runs = F.array(F.struct(F.array(), payload)).cast(runs_type)
    may_be_nested = payload.contains("[") | (F.locate("{", payload, 2) > 0)
    is_valid = extract_params(payload, ["end"]).isNotNull()
    return F.when(is_valid, F.when(may_be_nested, nested_runs).otherwise(flat_runs))


def parse_leaf_entries(entries: Column) -> Column:
    """Parse ``entries`` into an array of structs with the unquoted ``key`` and raw value ``token``."""
    keys, tokens = (
        F.regexp_extract_all(entries, F.lit(_LEAF_ENTRY), group) for group in (1, 2)
    )
    return F.arrays_zip(keys.alias("key"), tokens.alias("token"))


def unescape_json_string(text: Column) -> Column:
    """Unescape the body of a JSON string, parsing it only if it contains an escape sequence."""
    parsed = F.from_json(F.concat(F.lit('["'), text, F.lit('"]')), "array<string>")
    return F.when(text.contains("\\"), F.get(parsed, 0)).otherwise(text)


def pack_params(**fields: Column) -> Column:
    """Serialize the given fields as a JSON payload, omitting nulls."""
    aliased_columns = (value.alias(key) for key, value in fields.items())
    return F.to_json(F.struct(*aliased_columns), {"ignoreNullFields": "true"})
