"""Streaming jobs for tracker sessions, which late events can update at any time."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from webmart.functions.clock import period_number
from webmart.functions.money import round_money
from webmart.models.sessions import fct_sessions, get_reportable_sessions
from webmart.models.staging import stg_events
from webmart.schema import SESSION_ID_COLUMNS
from webmart.sources.tables import FCT_SESSIONS
from webmart.streaming.batch_log import (
    BatchLog,
    DayRange,
    keep_latest_by,
    single_day_range,
    get_affected_days,
)
from webmart.streaming.job import StreamJob

_NUM_BUCKETS = 144
_BUCKET_COLUMNS = {"session_date": "date", "cohort": "bigint"}
_TOTALS_COLUMNS = {
    "channel_group": "string",
    "sessions": "bigint",
    "engaged": "bigint",
    "revenue": "double",
}


def _session_day_range() -> DayRange:
    return single_day_range(F.unix_date("session_date"))


class SessionStream(StreamJob):
    """Maintains the session fact table. Each batch upserts only the sessions that changed."""

    @cached_property
    def _sessions(self) -> BatchLog:
        return self._log(
            "fct_sessions",
            FCT_SESSIONS.columns,
            keep_latest_by(SESSION_ID_COLUMNS),
            _session_day_range(),
        )

    def sinks(self, source: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "fact": self._each_batch(
                fct_sessions(stg_events(source)), self._sessions.write
            )
        }

    def result(self) -> DataFrame:
        return self._sessions.read()


class ChannelReportStream(StreamJob):
    """Maintains daily totals per channel.

    When a session changes, its contribution is upserted, possibly under another date or channel.
    The affected totals are then recomputed from the current contributions, because subtracting a
    very large old value would lose small ones to floating-point error. Each date's sessions are
    split into separately aggregated buckets (``cohort``), so a batch recomputes little more than
    it changed.
    """

    @cached_property
    def _booked(self) -> BatchLog:
        id_columns = {"user_pseudo_id": "string", "ga_session_id": "bigint"}
        merge_fn = keep_latest_by([*SESSION_ID_COLUMNS, "session_date"])
        return self._log(
            "booked",
            id_columns | _BUCKET_COLUMNS | _TOTALS_COLUMNS,
            merge_fn,
            _session_day_range(),
            ["cohort"],
        )

    @cached_property
    def _report(self) -> BatchLog:
        totals_ddl = ",".join(
            f"{name}:{data_type}" for name, data_type in _TOTALS_COLUMNS.items()
        )
        columns = {**_BUCKET_COLUMNS, "totals": f"array<struct<{totals_ddl}>>"}
        return self._log("report", columns, keep_latest_by(list(_BUCKET_COLUMNS)))

    def sinks(self, source: DataFrame) -> Mapping[str, DataStreamWriter]:
        batch_time = F.current_timestamp()
        assigned_date = F.col("own_date")
        sessions = fct_sessions(
            stg_events(source, payloads_of="purchase"),
            dated=F.struct("event_date", batch_time.alias("batch_time")),
            minus_last_day=-F.unix_date("event_date"),
        )
        # If this batch set the session's date, any later date may hold a stale contribution.
        last_affected_date = F.when(
            F.col("dated.batch_time") == batch_time,
            F.date_from_unix_date(-F.col("minus_last_day")),
        ).otherwise(assigned_date)
        # Trackers use the start time in seconds as the session ID, so a batch affects few buckets.
        bucket = F.pmod(period_number(F.col("ga_session_id"), 600), F.lit(_NUM_BUCKETS))
        contributions = (
            get_reportable_sessions(sessions)
            .withColumnRenamed("session_date", "own_date")
            .withColumn(
                "session_date", F.explode(F.sequence(assigned_date, last_affected_date))
            )
            .withColumn(
                "sessions", (F.col("session_date") == assigned_date).cast("bigint")
            )
            .withColumn("engaged", F.col("is_engaged").eqNullSafe(1).cast("bigint"))
            .withColumn("cohort", bucket)
            .select(*self._booked.columns)
        )
        return {"report": self._each_batch(contributions, self._rebook)}

    def _rebook(self, batch_df: DataFrame, batch_id: int) -> None:
        self._booked.write(batch_df, batch_id)
        changes = self._booked.written_by(batch_id)
        # Safe to broadcast: dates come from landing directories, each with a fixed bucket count.
        affected_buckets = F.broadcast(changes.select(*_BUCKET_COLUMNS).distinct())
        entries = self._booked.entries(
            days=get_affected_days(changes, _session_day_range())
        )
        metric_columns = ("sessions", "engaged", "revenue")
        totals = (
            self._booked.fold(
                entries.join(affected_buckets, list(_BUCKET_COLUMNS), "semi")
            )
            .groupBy(*_BUCKET_COLUMNS, "channel_group")
            .agg(
                *(
                    F.sum(F.when(F.col("sessions") > 0, F.col(c))).alias(c)
                    for c in metric_columns
                )
            )
            .groupBy(*_BUCKET_COLUMNS)
            .agg(F.collect_list(F.struct(*_TOTALS_COLUMNS)).alias("totals"))
        )
        self._report.write(totals, batch_id)

    def result(self) -> DataFrame:
        return (
            self._report.read()
            .select("session_date", F.inline("totals"))
            .filter(F.col("sessions") > 0)
            .groupBy("session_date", "channel_group")
            .agg(
                F.sum("sessions").alias("sessions"),
                F.sum("engaged").alias("engaged"),
                round_money(F.sum("revenue")).alias("revenue"),
            )
        )
