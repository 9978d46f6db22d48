"""Detection of dates where the stored marts are out of sync with the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.functions.keys import content_hash
from webmart.functions.money import purchase_revenue
from webmart.models.events import fct_events
from webmart.operators.rows import union_by_name
from webmart.plans.build import register_models
from webmart.sources.tables import FCT_EVENTS
from webmart.sources.warehouse import Warehouse


def check_staleness(warehouse: Warehouse) -> DataFrame:
    """Return row counts and revenue by date and layer, with a ``stale`` flag for the event fact.

    A date is stale if a rebuild would produce different rows. The comparison uses content hashes,
    which avoid shuffling the rows, so a date that was redelivered unchanged is not stale.
    """
    models = register_models(warehouse)

    def count_by_date(
        df: DataFrame, alias: str, date_column: str = "event_date"
    ) -> DataFrame:
        return df.groupBy(F.col(date_column).alias("event_date")).agg(
            F.count("*").alias(alias)
        )

    def summarize_by_date(events: DataFrame, prefix: str) -> DataFrame:
        return events.groupBy("event_date").agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.sum(purchase_revenue()).alias(f"{prefix}_revenue"),
            content_hash(FCT_EVENTS.columns).alias(f"{prefix}_content"),
        )

    layer_stats = [
        count_by_date(models["raw_events"], "raw_rows"),
        count_by_date(models["quarantine"], "quarantined"),
        count_by_date(models["fct_sessions"], "sessions", date_column="session_date"),
        summarize_by_date(fct_events(models["stg_events"]), "staged"),
        summarize_by_date(models["fct_events"], "fact"),
    ]
    metrics = (
        "raw_rows",
        "staged_rows",
        "fact_rows",
        "sessions",
        "staged_revenue",
        "fact_revenue",
    )
    is_current = F.max("staged_content").eqNullSafe(F.max("fact_content"))
    return (
        union_by_name(layer_stats)
        .groupBy("event_date")
        .agg(
            *(F.sum(name).alias(name) for name in metrics), (~is_current).alias("stale")
        )
        .fillna(0)
    )
