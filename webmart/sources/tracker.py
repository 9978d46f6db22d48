"""Convert a secondary tracker's flat feed into raw events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.functions.clock import epoch_micros, period_number
from webmart.functions.money import is_purchase, round_money
from webmart.functions.payload import pack_params
from webmart.functions.urls import page_fields
from webmart.operators.groups import with_group_sum
from webmart.schema import RAW_COLUMNS, SESSION_ID_COLUMNS

# Minimum number of events, excluding session_start, for a session to count as engaged.
MIN_ENGAGED_ACTIONS = 2


def flag_engaged(
    hits_df: DataFrame, min_actions: int = MIN_ENGAGED_ACTIONS
) -> DataFrame:
    """Deduplicate hits and add a ``session_engaged`` flag, null for hits without a session."""
    # Salting by 15-minute bucket keeps typical sessions together and splits very long ones.
    quarter_hour = F.coalesce(period_number(F.col("day_seconds"), 900), "hit_id")
    action_counts_df = with_group_sum(
        hits_df.dropDuplicates(["hit_id"]),
        SESSION_ID_COLUMNS,
        value=F.when(F.col("event_name") != "session_start", 1).otherwise(0),
        spread_by=F.struct("hit_date", quarter_hour),
        name="actions",
    )
    is_engaged = (F.col("actions") >= min_actions).cast("bigint")
    return action_counts_df.withColumn("session_engaged", is_engaged).drop("actions")


def hits_to_raw_events(hits_df: DataFrame) -> DataFrame:
    """Convert hits to raw events, keeping ``hit_id``. Only purchases include value and currency."""
    payload = pack_params(
        **page_fields(F.col("page_path"), F.col("base_url")),
        ga_session_id=F.col("ga_session_id"),
        session_engaged=F.col("session_engaged"),
        value=F.when(is_purchase(), round_money(F.col("amount"))),
        currency=F.when(is_purchase(), F.col("currency")),
    )
    events_df = flag_engaged(hits_df).withColumns(
        {
            "event_date": F.col("hit_date"),
            "event_timestamp": epoch_micros(F.col("hit_date"), F.col("day_seconds")),
            "event_params": payload,
        }
    )
    return events_df.select("hit_id", *RAW_COLUMNS)
