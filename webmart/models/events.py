"""The event fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.functions.keys import event_key, session_key, traffic_source_key
from webmart.operators.sieves import build_duplicate_bloom_filter, split_by_bloom_filter
from webmart.runtime import materialize
from webmart.schema import SESSION_ID_COLUMNS
from webmart.sources.partitions import rebalance

_DETAIL_COLUMNS = ("page_location", "page_title", "event_value", "currency")
# Among duplicates of an event, prefer the earliest event date, then the most complete row.
_DEDUP_ORDER = ("event_date", *_DETAIL_COLUMNS, "traffic_source_key")


def fct_events(staged_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per staged event, with keys to its session and its own traffic source."""
    return staged_df.select(
        event_key().alias("event_key"),
        session_key().alias("session_key"),
        traffic_source_key().alias("traffic_source_key"),
        "event_date",
        "event_at",
        "event_name",
        *SESSION_ID_COLUMNS,
        *_DETAIL_COLUMNS,
        *passthrough_cols,
    )


def has_event_key() -> Column:
    """Check that all event key components are non-null, without computing the hash."""
    has_visitor, has_session, has_time, has_name = map(
        F.isnotnull, (*SESSION_ID_COLUMNS, "event_at", "event_name")
    )
    return has_visitor & has_session & has_time & has_name


def dedupe_events(events: DataFrame, *priority_cols: Column) -> DataFrame:
    """Keep one intact fact row per event key, with the key's row count in ``copies``.

    The row with the lowest ``priority_cols`` is kept, and the default order breaks ties. Rows
    without a key are dropped. A Bloom filter over the keys finds candidate duplicates, and only
    those rows are shuffled, so the result keeps any date clustering in ``events``. Deduplication
    uses an aggregate, so heavily duplicated keys are partially aggregated before the shuffle.
    """
    nulls_last_order = [
        sort_col
        for name in _DEDUP_ORDER
        for sort_col in (F.isnull(name).alias(f"no_{name}"), name)
    ]
    other_cols = [
        name for name in events.columns if name not in ("event_key", *_DEDUP_ORDER)
    ]
    keyed_df = events.filter(has_event_key())
    candidates, unique_df = split_by_bloom_filter(
        keyed_df, "event_key", build_duplicate_bloom_filter(keyed_df, "event_key")
    )
    deduped_df = (
        candidates.groupBy("event_key")
        .agg(
            F.min(F.struct(*priority_cols, *nulls_last_order, *other_cols)).alias(
                "survivor"
            ),
            F.count("*").alias("copies"),
        )
        .select("event_key", "survivor.*", "copies")
        .select(*events.columns, "copies")
    )
    unique_with_count_df = unique_df.withColumn("copies", F.lit(1).cast("bigint"))
    return unique_with_count_df.unionByName(
        materialize(rebalance(deduped_df, "event_date"))
    )
