"""Tests for physical plan properties that determine performance at scale."""

import re
from collections import Counter
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from tests.builders import day, make_raw_df
from tests.comparison import assert_same_rows
from tests.shop import EVENTS
from webmart.models import queries as models
from webmart.models.events import fct_events
from webmart.models.pages import page_views
from webmart.models.sessions import fct_sessions
from webmart.models.staging import read_staged
from webmart.operators import joins
from webmart.operators.dates import filter_dates
from webmart.quality import queries as quality
from webmart.reports import queries as reports
from webmart.schema import TRAFFIC_SOURCE_COLUMNS
from webmart.sources.tables import RAW_EVENTS


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_fct_events_parses_json_once_without_shuffle(spark, store_dir, plan_of):
    plan = plan_of(fct_events(read_staged(spark, store_dir)))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_fct_sessions_partially_aggregates_before_single_shuffle(
    spark, store_dir, plan_of
):
    post_shuffle, pre_shuffle = plan_of(
        fct_sessions(read_staged(spark, store_dir))
    ).split("Exchange")
    assert "partial_min" in pre_shuffle and "md5" not in pre_shuffle
    assert "Window" not in post_shuffle


def test_channel_report_parses_only_purchase_payloads(spark, store_dir, plan_of):
    (parse_expr,) = re.findall(
        r"from_json.*", plan_of(reports.channel_report(spark, store_dir))
    )
    assert re.search(
        r"CASE WHEN \(event_name#\d+ = purchase\) THEN event_params", parse_expr
    )


def test_checks_do_not_read_payloads(spark, store_dir, plan_of):
    plan = plan_of(quality.check_suite(spark, store_dir))
    assert plan.count("FileScan") == 4
    assert "event_params" not in plan


def test_page_view_filter_is_pushed_down_without_reparsing_json(
    spark, store_dir, plan_of
):
    plan = plan_of(page_views(read_staged(spark, store_dir)))
    assert "EqualTo(event_name,page_view)" in plan
    assert plan.count("from_json") == 1


def test_date_filter_prunes_partitions(spark, warehouse, plan_of):
    raw_df = warehouse.replace(RAW_EVENTS, make_raw_df(spark, EVENTS))
    assert re.search(
        r"PartitionFilters: \[.*2025-03-03", plan_of(filter_dates(raw_df, [day(0)]))
    )


def test_sliced_windows_scan_input_once(spark, store_dir, plan_of):
    engagement_df = reports.page_engagement(spark, store_dir)
    engagement_df.collect()
    plan = plan_of(engagement_df)
    assert "ReusedExchange" in plan
    assert plan.count("FileScan") <= 1


def test_skewed_join_key_is_salted_when_dimension_cannot_be_broadcast(
    spark, store_dir, settings, salting, monkeypatch
):
    broadcast_rows = models.sessions_with_channel(spark, store_dir).collect()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    salted_df = models.sessions_with_channel(spark, store_dir)
    partitioned_rows = salted_df.select(F.spark_partition_id(), "*").collect()
    assert_same_rows([row[1:] for row in partitioned_rows], broadcast_rows)
    max_rows_per_key = max(
        Counter(map(itemgetter(*TRAFFIC_SOURCE_COLUMNS), broadcast_rows)).values()
    )
    assert (
        max(Counter(row[0] for row in partitioned_rows).values()) < max_rows_per_key / 2
    )


def test_rank_limit_is_applied_before_shuffle(spark, store_dir, plan_of):
    plan = plan_of(reports.top_landing_pages(spark, store_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert plan.count("FileScan") == 1
