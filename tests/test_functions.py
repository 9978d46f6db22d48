"""Unit tests for the column expression helpers."""

import hashlib
import json
from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from webmart.functions import clock, keys, payload, traffic, urls
from webmart.runtime import create_literal_df


def evaluate(spark, expr_fn, values, data_type="string"):
    """Apply ``expr_fn`` to a column ``x`` containing ``values`` and collect the results."""
    df = create_literal_df(spark, [(value,) for value in values], {"x": data_type})
    return [value for (value,) in df.select(expr_fn(F.col("x"))).collect()]


def assert_cases(spark, expr_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expr_fn, cases, data_type))) == cases


def test_extract_params_requires_single_valid_json_object(spark):
    # The malformed payloads are synthetic test data.
    cases = {
        ' {"a": "x\\u00e9\\n"} \n': "xé\n",
        '{"a": 404}': "404",
        '{"b": {"a": 1}, "A": 2}': None,
        '{"a": null}': None,
        '{"a": "x"': None,
        '{"a": "x",}': None,
        '{"a": "x"} junk': None,
        '{"a": "x"}]': None,
        '{"a": "x"},{"a": "y"}]': None,
        '{"a": "x"},null': None,
        '{"a": "x"},null] junk': None,
        '{"a": "x"},{"a": null}] junk': None,
        '{"a": "x", "b": NaN}': None,
        '{"a": "x", "b": "\\q"}': None,
        "{'a': 'x'}": None,
        '[{"a": "x"}]': None,
        "": None,
        None: None,
    }
    assert_cases(spark, lambda x: payload.extract_params(x, ["a"])["a"], cases)


def test_param_types_returns_null_for_trailing_content(spark):
    # The malformed payloads are synthetic test data.
    assert_cases(
        spark, payload.param_types, {'{"a": 1},null] junk': None, '{"a": 1},{}]': None}
    )


def test_may_contain_matches_unicode_escaped_keys(spark):
    cases = {
        '{"account_id": 1}': True,
        '{"\\u0061ccount\\u005Fid": 1}': True,
        '{"title": "caf\\u00e9"}': False,
    }
    assert_cases(spark, lambda x: payload.may_contain(x, "account_id"), cases)


def test_event_value_parses_only_decimal_numbers(spark):
    valid = {"12": 12.0, " -3.5 ": -3.5, ".5": 0.5, "+1.": 1.0, "1.0E7": 1e7}
    invalid = [
        "12d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "$1",
        "1 2",
        "٣",
        "",
        None,
    ]
    assert_cases(spark, payload.event_value, valid | dict.fromkeys(invalid))


_JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e9, 1e9) | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(), inner, max_size=3),
    max_leaves=5,
)
_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.dictionaries(st.text(), _JSON_VALUES), min_size=5), st.booleans())
def test_param_types_match_python_types(spark, payloads, ensure_ascii):
    json_strings = [
        json.dumps(fields, ensure_ascii=ensure_ascii) for fields in payloads
    ]
    actual = evaluate(spark, payload.param_types, json_strings)
    expected = [
        [(k, _JSON_TYPES[type(v)]) for k, v in fields.items()] for fields in payloads
    ]
    assert actual == expected


def test_pack_params_round_trips(spark):
    texts = ['say "hi"', "back\\slash", "é🌿\n", "", None]

    def round_trip(text):
        return payload.extract_params(payload.pack_params(a=text), ["a"])["a"]

    assert evaluate(spark, round_trip, texts) == texts
    assert evaluate(spark, lambda text: payload.pack_params(a=text), [None]) == ["{}"]


def test_surrogate_key_propagates_nulls(spark):
    cases = {
        text: hashlib.md5(f"{text}-7".encode()).hexdigest() for text in ("é", "", " ")
    }
    assert_cases(spark, lambda x: keys.surrogate_key(x, F.lit(7)), cases | {None: None})


def test_weighted_choice_respects_weights_regardless_of_partitioning(spark):
    choice = keys.weighted_choice(
        F.col("id"), [(F.lit("a"), 1), (F.lit("b"), 3)], "seed"
    )
    samples = [
        dict(spark.range(20_000, numPartitions=n).select("id", choice).collect())
        for n in (1, 7)
    ]
    assert samples[0] == samples[1]
    assert Counter(samples[0].values())["a"] == pytest.approx(5_000, rel=0.05)


def test_channel_group_uses_first_matching_rule(spark):
    cases = [
        ("finder", "cpc", "paid search"),
        ("finder", "ppc", "paid search"),
        ("(direct)", "paid", "paid search"),
        ("finder", "organic", "organic search"),
        ("(direct)", "email", "email"),
        ("friends", "social", "social"),
        ("(direct)", "referral", "direct"),
        ("finder", "CPC", "other"),
        ("finder", " email", "other"),
    ]
    schema = dict.fromkeys(("source", "medium", "expected"), "string")
    df = create_literal_df(spark, cases, schema).select(
        "source", "medium", traffic.channel_group()
    )
    assert df.collect() == cases


def test_default_if_blank_preserves_whitespace(spark):
    cases = {None: "-", "": "-", " ": " ", "a": "a"}
    assert_cases(spark, lambda x: traffic.default_if_blank(x, "-"), cases)


def test_period_number_floors_pre_epoch_timestamps(spark):
    cases = {-11: -2, -10: -1, -1: -1, 0: 0, 9: 0, 10: 1, 2**63 - 1: (2**63 - 1) // 10}
    assert_cases(spark, lambda x: clock.period_number(x, 10), cases, "bigint")


def test_epoch_micros_handles_offsets_across_day_boundaries(spark):
    cases = {-1: 86_399_000_000, 0: 86_400_000_000, 90_000: 176_400_000_000, None: None}
    assert_cases(
        spark, lambda x: clock.epoch_micros(F.lit(date(1970, 1, 2)), x), cases, "bigint"
    )


def test_query_parameter_returns_first_exact_match(spark):
    cases = {
        "/?tag=a+b%2B%C3%A9&tag=second": "a b+é",
        "/?xtag=no&tag2=no&tag=a=b#tag=no": "a=b",
        "/?tag&tag=late": None,
        "/?tag=": None,
        "/#x?tag=hidden": None,
        "/&tag=no-query": None,
        "/?tag=50%": "50%",
    }
    assert_cases(spark, lambda x: urls.query_parameter(x, "tag"), cases)


def test_page_title_is_derived_from_path(spark):
    cases = {"/": "home", "": "home", "//a//b/": "a  b", "/ A ": " A ", None: None}
    assert_cases(
        spark, lambda x: urls.page_fields(x, F.lit("https://s"))["page_title"], cases
    )


def test_is_home_page_matches_only_root_urls(spark):
    home_urls = ["https://a.example/", "http://b/"]
    other_urls = ["https://a", "https://a//", "https://a/b/", "ftp://a/", "http://a/\n"]
    assert_cases(
        spark,
        urls.is_home_page,
        {url: url in home_urls for url in home_urls + other_urls},
    )
