"""Conversion reports: funnel, abandoned carts, time to first purchase and revenue by currency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmart.functions.clock import DAY, HOUR, event_time, utc_date
from webmart.functions.money import is_purchase
from webmart.functions.traffic import channel_group, default_if_blank
from webmart.models.sessions import fct_sessions, get_reportable_sessions
from webmart.operators.dates import get_date_span
from webmart.operators.groups import exact_quantiles
from webmart.operators.rows import filter_not_null
from webmart.operators.sequences import (
    Rows,
    Timeline,
    assign_time_slices,
    running_min,
    running_sum,
)
from webmart.runtime import materialize
from webmart.schema import SESSION_ID_COLUMNS, TRAFFIC_SOURCE_COLUMNS, VISITOR_ID

FUNNEL_STEPS = ("page_view", "add_to_cart", "begin_checkout", "purchase")


def _get_funnel_events(staged: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Return each candidate ``time`` per session and funnel ``step``, with its earliest ``touch``.

    Only the earliest event of the first step and the latest event of the last step matter, so
    partial aggregation collapses most of a session's events into one row before the shuffle.
    """
    time = F.col("event_timestamp")
    event_name = F.col("event_name")
    last_step = len(steps) - 1
    step = F.greatest(F.array_position(F.lit(list(steps)), event_name) - 1, F.lit(0))
    entry_time = F.min(F.when(event_name == steps[0], time))
    return (
        filter_not_null(staged, *SESSION_ID_COLUMNS, "event_timestamp")
        .groupBy(
            *SESSION_ID_COLUMNS,
            step.alias("step"),
            F.when(step.between(1, last_step - 1), time),
        )
        .agg(
            F.when(F.col("step") == 0, entry_time).otherwise(F.max(time)).alias("time"),
            F.min(F.struct(time, *TRAFFIC_SOURCE_COLUMNS)).alias("touch"),
        )
        .select(*SESSION_ID_COLUMNS, "step", "time", "touch")
    )


def _compute_slice_progress(staged: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Compute the funnel state transitions for each session and time slice.

    ``progress[n]`` is the number of steps completed after the slice, given n completed before it.
    Slices are independent, so a very long session is distributed across many tasks.
    """
    time = F.col("time")
    sliced_events = assign_time_slices(
        _get_funnel_events(staged, steps), SESSION_ID_COLUMNS, "time"
    )
    # ``at_<n>_<step>`` is the time the step is reached if the slice starts with n steps completed.
    slice_window = Window.partitionBy(*SESSION_ID_COLUMNS, "_slice")
    for offset in range(len(steps)):
        step_columns = {}
        for completed, step in enumerate(range(offset, len(steps))):
            is_in_order = (
                time >= F.col(f"at_{completed}_{step - 1}") if offset else F.lit(True)
            )
            eligible_time = F.when((F.col("step") == step) & is_in_order, time)
            step_columns[f"at_{completed}_{step}"] = F.min(eligible_time).over(
                slice_window
            )
        sliced_events = sliced_events.withColumns(step_columns)

    def count_steps_after_slice(completed: int) -> Column:
        step_times = (
            F.max(f"at_{completed}_{step}") for step in range(completed, len(steps))
        )
        return sum((ts.isNotNull().cast("int") for ts in step_times), F.lit(completed))

    return sliced_events.groupBy(*SESSION_ID_COLUMNS, "_slice").agg(
        F.min("touch").alias("touch"),
        F.array(*map(count_steps_after_slice, range(len(steps) + 1))).alias("progress"),
    )


def purchase_funnel(
    staged: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Count sessions per channel that reach each step in order. ``steps`` must be distinct events."""
    # The collected list has at most one small entry per time slice, regardless of event count.
    slices = F.sort_array(F.collect_list(F.struct("_slice", "progress")))
    completed_steps = F.aggregate(slices, F.lit(0), lambda acc, x: x["progress"][acc])
    reached_counts = (F.count_if(F.col("done") >= n) for n in range(len(steps) + 1))
    step, reached = F.col("step"), F.col("reached")
    return (
        _compute_slice_progress(staged, steps)
        .groupBy(*SESSION_ID_COLUMNS)
        .agg(F.min("touch").alias("touch"), completed_steps.alias("done"))
        .select("touch.*", "done")
        .groupBy(channel_group().alias("channel_group"))
        .agg(F.array(*reached_counts).alias("reached"))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(steps)))))
        .select(
            "channel_group",
            "step",
            F.element_at(F.lit(list(steps)), step).alias("event_name"),
            reached[step].alias("sessions"),
            F.try_divide(reached[step], reached[step - 1]).alias("step_rate"),
        )
    )


def abandoned_carts(staged: DataFrame, timeout_micros: int = DAY) -> DataFrame:
    """Find carts whose visitor made no purchase within ``timeout_micros`` of the last addition.

    A cart is ``open`` if its deadline is after the latest date in the data, otherwise ``abandoned``.
    """
    time = F.col("event_timestamp")
    is_cart_add = (F.col("event_name") == "add_to_cart") & F.col(
        "ga_session_id"
    ).isNotNull()
    # For each visitor, aggregate to one row per cart and one per purchase timestamp.
    carts_and_purchases = (
        filter_not_null(staged, VISITOR_ID, "event_timestamp")
        .filter(is_cart_add | is_purchase())
        .groupBy(
            VISITOR_ID,
            F.when(is_cart_add, F.col("ga_session_id")).alias("cart"),
            F.when(is_purchase(), time).alias("bought"),
        )
        .agg(
            F.max(time).alias("time"),
            F.count("*").alias("additions"),
            F.coalesce(F.sum("event_value"), F.lit(0.0)).alias("cart_value"),
        )
    )
    timeline = Timeline([VISITOR_ID], "time")
    deadline = F.col("time") + timeout_micros
    status = F.when(utc_date(deadline) > get_date_span(staged).last, "open").otherwise(
        "abandoned"
    )
    return (
        timeline.with_running(
            carts_and_purchases, next_purchase=running_min("bought", Rows.FROM_HERE)
        )
        .filter(F.col("cart").isNotNull())
        .filter(F.col("next_purchase").isNull() | (F.col("next_purchase") > deadline))
        .select(
            VISITOR_ID,
            F.col("cart").alias("ga_session_id"),
            event_time(F.col("time")).alias("last_added_at"),
            "additions",
            "cart_value",
            status.alias("status"),
        )
    )


def _get_first_purchases(staged: DataFrame) -> DataFrame:
    """Return each visitor's acquisition channel and ``hours`` and ``sessions`` to first purchase."""
    sessions = get_reportable_sessions(
        fct_sessions(staged, bought=F.when(is_purchase(), F.col("event_timestamp")))
    )
    timestamps = F.array(F.unix_micros("session_start_at"), "bought")
    starts_and_purchases = sessions.select(
        *SESSION_ID_COLUMNS,
        "channel_group",
        F.posexplode(timestamps).alias("buys", "time"),
    ).withColumn("starts", 1 - F.col("buys"))
    running_counts = Timeline([VISITOR_ID], "time").with_running(
        filter_not_null(starts_and_purchases, "time"), sessions=running_sum("starts")
    )
    first_session = F.min(F.struct("time", "buys", "ga_session_id", "channel_group"))
    first_purchase = F.min(F.when(F.col("buys") == 1, F.struct("time", "sessions")))
    return running_counts.groupBy(VISITOR_ID).agg(
        first_session["channel_group"].alias("channel_group"),
        ((first_purchase["time"] - first_session["time"]) / HOUR).alias("hours"),
        first_purchase["sessions"].alias("sessions"),
    )


def time_to_first_purchase(staged: DataFrame) -> DataFrame:
    """Summarize the hours and sessions to first purchase by acquisition channel."""
    visitors = materialize(_get_first_purchases(staged).drop(VISITOR_ID))
    hour_quantiles = exact_quantiles(
        visitors, ["channel_group"], "hours", {"median_hours": 0.5, "p90_hours": 0.9}
    )
    return (
        visitors.groupBy("channel_group")
        .agg(
            F.count("*").alias("visitors"),
            F.count("hours").alias("buyers"),
            F.avg("sessions").alias("mean_sessions"),
        )
        .join(hour_quantiles, "channel_group", "left")
        .select(
            "channel_group",
            "visitors",
            "buyers",
            "median_hours",
            "p90_hours",
            "mean_sessions",
        )
    )


def revenue_by_currency(staged: DataFrame) -> DataFrame:
    """Aggregate daily purchases and revenue by currency.

    The session fact table, by contrast, sums revenue across currencies without conversion.
    """
    group_keys = ["event_date", "currency"]
    currency = default_if_blank(F.upper(F.trim("currency")), "(not set)")
    purchases = materialize(
        staged.filter(is_purchase()).select(
            "event_date", currency.alias("currency"), "event_value"
        )
    )
    totals = purchases.groupBy(*group_keys).agg(
        F.count("*").alias("purchases"),
        F.count_if(F.isnull("event_value")).alias("unvalued"),
        F.coalesce(F.sum("event_value"), F.lit(0.0)).alias("revenue"),
    )
    medians = exact_quantiles(
        purchases, group_keys, "event_value", {"median_value": 0.5}
    )
    return totals.join(medians, group_keys, "left")
