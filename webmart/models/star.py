"""Assemble the staging model and the three marts of the star schema."""

from pyspark.sql import DataFrame

from webmart.models.events import fct_events
from webmart.models.sessions import fct_sessions
from webmart.models.traffic import dim_traffic_source


def build_star_schema(staged_df: DataFrame) -> dict[str, DataFrame]:
    """Return all models by name. Marts depend only on staging, so they can be built in parallel."""
    return {
        "stg_events": staged_df,
        "fct_events": fct_events(staged_df),
        "fct_sessions": fct_sessions(staged_df),
        "dim_traffic_source": dim_traffic_source(staged_df),
    }
