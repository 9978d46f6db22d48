"""Attribution of conversions to marketing channels.

No model joins a conversion to every earlier session. Visitor history comes from running
aggregates instead, so the cost stays linear even for skewed visitor IDs such as shared terminals.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmart.functions.clock import DAY, period_number
from webmart.functions.traffic import CHANNELS
from webmart.models.sessions import get_reportable_sessions
from webmart.operators.sequences import (
    Rows,
    Timeline,
    running_max,
    running_min,
    running_sum,
)
from webmart.runtime import collect_bounded, create_literal_df
from webmart.schema import SESSION_ID_COLUMNS, TRAFFIC_SOURCE_COLUMNS, VISITOR_ID

LOOKBACK = 30 * DAY
HALF_LIFE = 7 * DAY

_JOURNEY_TIMELINE = Timeline([VISITOR_ID], "started", ties=["ga_session_id"])


def _get_touchpoints(sessions: DataFrame) -> DataFrame:
    return get_reportable_sessions(sessions).withColumns(
        {
            "started": F.unix_micros("session_start_at"),
            "converted": F.col("purchases") > 0,
        }
    )


def attribute_last_non_direct(
    sessions: DataFrame, lookback: int = LOOKBACK
) -> DataFrame:
    """Attribute each conversion to the last non-direct session in the lookback, else to its own."""
    credited_columns = (*TRAFFIC_SOURCE_COLUMNS, "channel_group")
    touchpoint = F.struct("started", "ga_session_id", *credited_columns)
    is_non_direct = F.col("channel_group") != "direct"
    touchpoints = (
        _get_touchpoints(sessions)
        .filter(is_non_direct | F.col("converted"))
        .select(
            *SESSION_ID_COLUMNS,
            "started",
            "converted",
            "revenue",
            F.when(is_non_direct, touchpoint).alias("referral"),
            F.when(~is_non_direct, touchpoint).alias("fallback"),
        )
    )
    latest_in_lookback = F.when(
        F.col("started") - F.col("latest.started") <= lookback, F.col("latest")
    )
    return (
        _JOURNEY_TIMELINE.with_running(touchpoints, latest=running_max("referral"))
        .filter("converted")
        .withColumn("credited", F.coalesce(latest_in_lookback, "fallback"))
        .select(
            *SESSION_ID_COLUMNS,
            "revenue",
            F.col("credited.ga_session_id").alias("credited_session_id"),
            *(f"credited.{name}" for name in credited_columns),
        )
    )


def _build_lookback_markers(sessions: DataFrame, lookback: int) -> DataFrame:
    """Build lookback entry and exit markers per session, and a probe per conversion and channel.

    Time is bucketed into blocks the length of the lookback window. A conversion's touchpoints are
    the entries before it and the exits after it within its block, so no subtraction is needed.
    """

    def make_marker(
        channel: Column, is_exit: bool = False, is_probe: bool = False
    ) -> Column:
        return F.struct(
            channel.alias("channel"),
            F.lit(is_exit).alias("leaves"),
            F.lit(is_probe).alias("probes"),
        )

    session_channel = F.col("channel_group")
    boundaries = [
        make_marker(session_channel),
        make_marker(session_channel, is_exit=True),
    ]
    probes = [make_marker(F.lit(channel), is_probe=True) for channel in CHANNELS]
    markers = F.when(F.col("converted"), F.array(*boundaries, *probes)).otherwise(
        F.array(*boundaries)
    )

    marker_time = F.col("started") + F.when(F.col("leaves"), lookback).otherwise(0)
    return (
        _get_touchpoints(sessions)
        .select("*", F.inline(markers))
        .select(
            *SESSION_ID_COLUMNS,
            "channel",
            "leaves",
            "probes",
            "revenue",
            "started",
            marker_time.alias("time"),
            period_number(marker_time, lookback).alias("block"),
            (F.col("channel") == session_channel).alias("closes"),
        )
    )


def _aggregate_touchpoints_by_channel(
    sessions: DataFrame, lookback: int, half_life: int
) -> DataFrame:
    """Return ``touches``, ``weight`` and ``first`` touch per conversion and contributing channel."""
    # Only weight ratios matter, so measure time from the start of the block to avoid overflow.
    weight = F.pow(2.0, (F.col("started") - F.col("block") * lookback) / half_life)
    sides = {
        "entered": (~F.col("leaves") & ~F.col("probes"), Rows.UP_TO_HERE),
        "leaving": (F.col("leaves"), Rows.FROM_HERE),
    }
    aggregates = {}
    for side, (is_included, frame) in sides.items():
        touchpoint = F.when(is_included, F.struct("started", "ga_session_id"))
        aggregates[f"touches_{side}"] = running_sum(is_included.cast("int"), frame)
        aggregates[f"weight_{side}"] = running_sum(
            is_included.cast("int") * weight, frame
        )
        aggregates[f"first_{side}"] = running_min(touchpoint, frame)

    timeline = Timeline(
        [VISITOR_ID, "channel", "block"],
        "time",
        ties=["leaves", "ga_session_id", "probes"],
    )
    return (
        timeline.with_running(_build_lookback_markers(sessions, lookback), **aggregates)
        .withColumns(
            {
                "touches": F.col("touches_entered") + F.col("touches_leaving"),
                "weight": F.col("weight_entered") + F.col("weight_leaving"),
                "first": F.least("first_entered", "first_leaving"),
            }
        )
        .filter("probes AND touches > 0")
    )


def attribute_multi_touch(
    sessions: DataFrame, lookback: int = LOOKBACK, half_life: int = HALF_LIFE
) -> DataFrame:
    """Return conversions and revenue per channel for first, last, linear and time-decay models."""
    conversion_window = Window.partitionBy(*SESSION_ID_COLUMNS)
    credit_by_model = {
        "first": (F.col("first") == F.min("first").over(conversion_window)).cast(
            "double"
        ),
        "last": F.col("closes").cast("double"),
        "linear": F.col("touches") / F.sum("touches").over(conversion_window),
        "time_decay": F.col("weight") / F.sum("weight").over(conversion_window),
    }
    return (
        _aggregate_touchpoints_by_channel(sessions, lookback, half_life)
        .withColumns(credit_by_model)
        .unpivot(["channel", "revenue"], list(credit_by_model), "model", "credit")
        .groupBy("model", F.col("channel").alias("channel_group"))
        .agg(
            F.sum("credit").alias("conversions"),
            F.sum(F.col("credit") * F.col("revenue")).alias("revenue"),
        )
    )


def _count_channel_transitions(sessions: DataFrame) -> DataFrame:
    """Count transitions into each channel by ``origin``, which is null at a journey's start."""
    touchpoints = _get_touchpoints(sessions).select(
        *SESSION_ID_COLUMNS, "started", "converted", "channel_group"
    )
    origin = F.when(~F.col("previous_converted"), F.col("previous_channel_group"))
    return (
        _JOURNEY_TIMELINE.with_neighbours(
            touchpoints, previous=["channel_group", "converted"]
        )
        .groupBy(origin.alias("origin"), "channel_group")
        .agg(F.count("*").alias("moves"), F.count_if("converted").alias("conversions"))
    )


def compute_removal_effect(sessions: DataFrame) -> DataFrame:
    """Compute the share of conversions lost when each channel is removed from a Markov chain.

    Spark aggregates the journeys into transition counts per channel pair. The chain is then solved
    on the driver as a linear system with one unknown per channel.
    """
    transition_rows = collect_bounded(_count_channel_transitions(sessions))
    channels = sorted({row.channel_group for row in transition_rows})
    channel_index = {channel: index for index, channel in enumerate([*channels, None])}
    transitions = np.zeros((len(channels) + 1, len(channels)))
    conversions = np.zeros(len(channels))
    for row in transition_rows:
        transitions[channel_index[row.origin], channel_index[row.channel_group]] = (
            row.moves
        )
        conversions[channel_index[row.channel_group]] += row.conversions

    def estimate_conversions_without(removed_index: int) -> float:
        remaining = [index for index in range(len(channels)) if index != removed_index]
        coefficients = np.diag(transitions.sum(axis=0)) - transitions[:-1]
        conversion_probs = np.linalg.solve(
            coefficients[np.ix_(remaining, remaining)], conversions[remaining]
        )
        return float(transitions[-1, remaining] @ conversion_probs)

    # With no channel removed, the chain's expected conversions equal the observed total.
    total = float(conversions.sum())
    rows = [(channel, None, None) for channel in channels]
    if total:
        effects = [
            max(0.0, 1 - estimate_conversions_without(channel_index[c]) / total)
            for c in channels
        ]
        rows = [
            (c, effect, total * effect / sum(effects))
            for c, effect in zip(channels, effects)
        ]
    schema = {
        "channel_group": "string",
        "removal_effect": "double",
        "conversions": "double",
    }
    return create_literal_df(sessions.sparkSession, rows, schema)
