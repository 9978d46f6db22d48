"""Traffic source defaults for untagged visits, and marketing channel grouping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default values for a missing source, medium or campaign.
TRAFFIC_DEFAULTS = {"source": "(direct)", "medium": "(none)", "campaign": "(not set)"}

# Mediums that determine the channel regardless of source.
CHANNEL_MEDIUMS = {
    "paid search": ("cpc", "ppc", "paid"),
    "organic search": ("organic",),
    "email": ("email",),
    "social": ("social",),
}
CHANNELS = (*CHANNEL_MEDIUMS, "direct", "other")


def default_if_blank(text: Column, default: str) -> Column:
    """Replace null or empty strings with ``default``. Whitespace-only strings are preserved."""
    return F.when(text != "", text).otherwise(default)


def channel_group() -> Column:
    """Map the cleaned source and medium to a channel. Case-sensitive; medium takes precedence."""
    by_medium = [
        F.when(F.col("medium").isin(*mediums), channel)
        for channel, mediums in CHANNEL_MEDIUMS.items()
    ]
    by_source = F.when(
        F.col("source") == TRAFFIC_DEFAULTS["source"], "direct"
    ).otherwise("other")
    return F.coalesce(*by_medium, by_source)
