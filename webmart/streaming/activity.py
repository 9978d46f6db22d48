"""Event-time streaming jobs: sliding windows, visit sessionization and checkout matching."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from webmart.functions.clock import DAY, HOUR, MINUTE, SECOND, event_time, period_number
from webmart.functions.money import is_purchase, purchase_revenue
from webmart.models.staging import stg_events
from webmart.models.visitors import (
    VISIT_GAP,
    aggregate_activity_periods,
    assign_visit_numbers,
)
from webmart.operators.rows import filter_not_null, union_by_name
from webmart.operators.sequences import Rows, Timeline, running_min
from webmart.runtime import materialize
from webmart.schema import SESSION_ID_COLUMNS, VISITOR_ID
from webmart.streaming.batch_log import (
    BatchLog,
    DayRange,
    single_day_range,
    sum_by,
    get_affected_days,
)
from webmart.streaming.job import StreamJob

WINDOW_LENGTH = 30 * MINUTE
WINDOW_SLIDE = 5 * MINUTE
CHECKOUT_TIMEOUT = 30 * MINUTE
_SLIDES_PER_HOUR = HOUR // WINDOW_SLIDE


def _with_revenue(source: DataFrame) -> DataFrame:
    return filter_not_null(
        stg_events(source, payloads_of="purchase"), "event_timestamp"
    ).select(
        VISITOR_ID, "event_timestamp", "event_name", purchase_revenue().alias("revenue")
    )


def _day_range(start: Column, end: Column) -> DayRange:
    return period_number(start, DAY), period_number(end, DAY)


class ActiveVisitorStream(StreamJob):
    """Aggregates events, exact distinct visitors, purchases and revenue over sliding windows."""

    _COUNTS = {
        "events": "bigint",
        "visitors": "bigint",
        "purchases": "bigint",
        "revenue": "double",
    }

    @cached_property
    def _windows(self) -> BatchLog:
        columns = {"window_start": "timestamp", **self._COUNTS}
        day_range = single_day_range(period_number(F.unix_micros("window_start"), DAY))
        return self._log("windows", columns, sum_by(["window_start"]), day_range)

    @staticmethod
    def _windows_over(slide: Column) -> Column:
        """Return the windows containing ``slide``, each identified by its first slide's index."""
        return F.sequence(slide - (WINDOW_LENGTH // WINDOW_SLIDE - 1), slide)

    def _newcomers(self, events: DataFrame, slide: Column) -> DataFrame:
        """Emit a window index (``joined``) for each visitor-window pair first seen in this batch.

        The state has one row per visitor and hour, holding the timestamp of the batch that first
        saw the visitor in each window. ``current_timestamp`` is constant within a micro-batch.
        """
        hour = F.col("hour")
        batch_time = F.col("now")
        windows = self._windows_over(slide)
        hours = F.array_distinct(
            F.transform(windows, lambda w: period_number(w, _SLIDES_PER_HOUR))
        )
        first_seen = (
            F.min(
                F.when(
                    F.array_contains("windows", hour * _SLIDES_PER_HOUR + offset),
                    batch_time,
                )
            )
            for offset in range(_SLIDES_PER_HOUR)
        )
        return (
            events.select(
                VISITOR_ID, windows.alias("windows"), F.explode(hours).alias("hour")
            )
            .withColumn("now", F.current_timestamp())
            .groupBy(VISITOR_ID, hour)
            .agg(
                F.array(*first_seen).alias("first_seen"), F.max(batch_time).alias("now")
            )
            .select(hour, batch_time, F.posexplode("first_seen").alias("place", "seen"))
            .filter(F.col("seen") == batch_time)
            .select((hour * _SLIDES_PER_HOUR + F.col("place")).alias("joined"))
        )

    def sinks(self, source: DataFrame) -> Mapping[str, DataStreamWriter]:
        events = _with_revenue(source)
        slide = period_number(F.col("event_timestamp"), WINDOW_SLIDE)
        new_visitors = self._newcomers(filter_not_null(events, VISITOR_ID), slide)
        event_metrics = events.select(
            slide.alias("slide"), is_purchase().alias("buys"), "revenue"
        )
        increments = union_by_name([event_metrics, new_visitors])
        return {"windows": self._each_batch(increments, self._add)}

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate events per slide before exploding them into windows.
        windows = F.coalesce(self._windows_over(F.col("slide")), F.array("joined"))
        increments = (
            batch_df.groupBy("slide", "joined")
            .agg(
                F.count("slide").alias("events"),
                F.count("joined").alias("visitors"),
                F.count_if("buys").alias("purchases"),
                F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
            )
            .withColumn("window", F.explode(windows))
            .groupBy(event_time(F.col("window") * WINDOW_SLIDE).alias("window_start"))
            .agg(*(F.sum(name).alias(name) for name in self._COUNTS))
        )
        self._windows.write(increments, batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()


def _drop_contained_visits(visits: DataFrame) -> DataFrame:
    """Drop superseded visits. Visits only grow, so these are the ones contained in another."""
    window_spec = Window.partitionBy(VISITOR_ID).orderBy("started", F.desc("batch_id"))
    max_previous_end = F.max("ended").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_contained = F.coalesce(max_previous_end >= F.col("started"), F.lit(False))
    return (
        visits.withColumn("covered", is_contained).filter("NOT covered").drop("covered")
    )


class VisitStream(StreamJob):
    """Sessionizes events into visits by inactivity gap, merging visits that an event bridges.

    Without a watermark, ``session_window`` would have to rewrite every visit in every batch.
    Instead, each batch reads only the stored visits close in time to its own events.
    """

    @cached_property
    def _visits(self) -> BatchLog:
        interval_columns = {
            VISITOR_ID: "string",
            "started": "bigint",
            "ended": "bigint",
        }
        columns = {**interval_columns, "events": "bigint", "revenue": "double"}
        day_range = _day_range(F.col("started"), F.col("ended"))
        return self._log(
            "visits", columns, _drop_contained_visits, day_range, sort_by=["ended"]
        )

    def sinks(self, source: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"visits": self._each_batch(_with_revenue(source), self._extend)}

    def _extend(self, batch_df: DataFrame, batch_id: int) -> None:
        new_periods = materialize(
            aggregate_activity_periods(batch_df, VISIT_GAP, revenue=F.sum("revenue"))
        )
        lookup_range = F.col("started") - VISIT_GAP, F.col("ended") + VISIT_GAP
        min_time, max_time = new_periods.agg(
            F.min(lookup_range[0]), F.max(lookup_range[1])
        ).first()
        candidate_visits = _drop_contained_visits(
            self._visits.entries(
                batch_id, get_affected_days(new_periods, _day_range(*lookup_range))
            )
            .filter(
                (F.col("ended") >= F.lit(min_time))
                & (F.col("started") <= F.lit(max_time))
            )
            .join(new_periods.select(VISITOR_ID).distinct(), VISITOR_ID, "semi")
        )
        changed_visits = (
            assign_visit_numbers(
                union_by_name([candidate_visits, new_periods]), VISIT_GAP
            )
            .groupBy(VISITOR_ID, "visit_number")
            .agg(
                F.min("started").alias("started"),
                F.max("ended").alias("ended"),
                F.sum("events").alias("events"),
                F.sum("revenue").alias("revenue"),
                F.bool_or(F.isnull("batch_id")).alias("changed"),
            )
            .filter("changed")
        )
        self._visits.write(changed_visits, batch_id)

    def result(self) -> DataFrame:
        return self._visits.read().select(
            VISITOR_ID,
            event_time(F.col("started")).alias("started_at"),
            event_time(F.col("ended")).alias("ended_at"),
            "events",
            "revenue",
        )


def _earliest_match(marks: DataFrame) -> DataFrame:
    return marks.groupBy(*SESSION_ID_COLUMNS, "time", "buys").agg(
        F.min("bought").alias("bought"), F.max("batch_id").alias("batch_id")
    )


class CheckoutStream(StreamJob):
    """Matches each checkout to the session's next purchase, regardless of arrival order.

    A stream-stream join would pair every checkout from a high-volume terminal with every nearby
    purchase, and could not emit unmatched checkouts without a watermark. Instead, each batch looks
    up nearby stored checkouts and purchases and finds the next purchase in one ordered pass.
    """

    @cached_property
    def _marks(self) -> BatchLog:
        id_columns = {"user_pseudo_id": "string", "ga_session_id": "bigint"}
        columns = {
            **id_columns,
            "time": "bigint",
            "buys": "boolean",
            "bought": "bigint",
        }
        day_range = single_day_range(period_number(F.col("time"), DAY))
        return self._log("marks", columns, _earliest_match, day_range, sort_by=["time"])

    def sinks(self, source: DataFrame) -> Mapping[str, DataStreamWriter]:
        events = (
            filter_not_null(source, *SESSION_ID_COLUMNS, "event_timestamp")
            .filter(F.col("event_name").isin("begin_checkout", "purchase"))
            .select(
                *SESSION_ID_COLUMNS,
                F.col("event_timestamp").alias("time"),
                is_purchase().alias("buys"),
            )
        )
        return {"checkouts": self._each_batch(events, self._match)}

    def _stored_around(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        time = F.col("time")
        lookup_range = time - CHECKOUT_TIMEOUT, time + CHECKOUT_TIMEOUT
        bounds = new_events.agg(F.min(lookup_range[0]), F.max(lookup_range[1])).first()
        period = period_number(time, CHECKOUT_TIMEOUT)
        adjacent_periods = F.explode(F.sequence(period - 1, period + 1)).alias("period")
        lookup_keys = new_events.select(
            *SESSION_ID_COLUMNS, adjacent_periods
        ).distinct()
        return (
            self._marks.entries(
                batch_id, get_affected_days(new_events, _day_range(*lookup_range))
            )
            .filter(time.between(*map(F.lit, bounds)))
            .withColumn("period", period)
            .join(lookup_keys, [*SESSION_ID_COLUMNS, "period"], "semi")
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch_df.distinct())
        events = _earliest_match(
            union_by_name([self._stored_around(new_events, batch_id), new_events])
        )
        with_next_purchase = Timeline(SESSION_ID_COLUMNS, "time").with_running(
            events.withColumn("purchase", F.when(F.col("buys"), F.col("time"))),
            next_purchase=running_min("purchase", Rows.FROM_HERE),
        )
        within_timeout = F.col("next_purchase") - F.col("time") <= CHECKOUT_TIMEOUT
        purchase_time = F.least(
            "bought", F.when(within_timeout, F.col("next_purchase"))
        )
        changed_events = with_next_purchase.filter(
            F.isnull("batch_id") | ~purchase_time.eqNullSafe(F.col("bought"))
        )
        self._marks.write(changed_events.withColumn("bought", purchase_time), batch_id)

    def result(self) -> DataFrame:
        return (
            self._marks.read()
            .filter(~F.col("buys"))
            .select(
                *SESSION_ID_COLUMNS,
                event_time(F.col("time")).alias("checkout_at"),
                event_time(F.col("bought")).alias("purchase_at"),
                ((F.col("bought") - F.col("time")) / SECOND).alias("wait_seconds"),
            )
        )
