"""Column expressions for purchases and revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_purchase() -> Column:
    """Return whether the event is a purchase; never null."""
    return F.col("event_name").eqNullSafe("purchase")


def purchase_revenue() -> Column:
    """Return the value of a staged purchase event, or 0 for other events and null values."""
    return F.coalesce(F.when(is_purchase(), F.col("event_value")), F.lit(0.0))


def round_money(amount: Column) -> Column:
    """Round a monetary amount to two decimal places."""
    return F.round(amount, 2)
