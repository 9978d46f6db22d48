"""Performance metrics and revenue allocation per product page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.functions.money import is_purchase, purchase_revenue
from webmart.functions.urls import is_product, strip_query_and_fragment
from webmart.operators.joins import Salted
from webmart.operators.rows import filter_not_null, union_by_name
from webmart.operators.sequences import Rows, Timeline, running_min
from webmart.runtime import create_literal_df, materialize
from webmart.schema import SESSION_ID_COLUMNS

UNASSIGNED = "(unassigned)"


def _allocate_product_sales(events: DataFrame) -> DataFrame:
    """Allocate each purchase's ``revenue`` to product pages and count the additions ``bought``."""
    adds_and_purchases = events.filter(F.col("event_name") != "page_view")
    paid_at = running_min(F.when(is_purchase(), F.col("time")), Rows.FROM_HERE)
    matched = Timeline(SESSION_ID_COLUMNS, "time").with_running(
        adds_and_purchases, paid_at=paid_at
    )
    # Each purchase has one line item per product, plus an extra row that holds the amount paid.
    line_items = materialize(
        filter_not_null(matched, "paid_at")
        .groupBy(F.struct(*SESSION_ID_COLUMNS, "paid_at").alias("purchase"), "page")
        .agg(
            F.count_if(~is_purchase()).alias("bought"),
            F.sum(F.when(~is_purchase(), F.greatest("event_value", F.lit(0)))).alias(
                "weight"
            ),
            F.sum(purchase_revenue()).alias("paid"),
        )
    )
    totals = line_items.groupBy("purchase").agg(
        *(
            F.sum(column).alias(f"all_{column}")
            for column in ("bought", "weight", "paid")
        )
    )
    value_share = F.try_divide("weight", "all_weight")
    equal_share = F.try_divide("bought", "all_bought")
    revenue = F.col("all_paid") * F.coalesce(value_share, equal_share, F.lit(1))
    return (
        Salted(line_items, "purchase")
        .join(totals)
        .select("page", "bought", revenue.alias("revenue"))
    )


def product_performance(deduped_events: DataFrame) -> DataFrame:
    """Compute views, cart additions, purchased additions and revenue per product.

    Each cart addition is matched to the next purchase in its session. The purchase's revenue is
    allocated across its additions in proportion to their values, or equally if they have none.
    Purchases with no matching addition are summed in the ``UNASSIGNED`` row, so the report
    reconciles with total purchase revenue.
    """
    event_name = F.col("event_name")
    page = strip_query_and_fragment(F.col("page_location"))
    product = F.when(is_purchase(), UNASSIGNED).when(is_product(page), page)
    # Drop nulls with explode: Spark would push down a plain filter and parse each payload twice.
    non_null_product = F.explode(F.array_compact(F.array(product))).alias("page")
    product_events = deduped_events.filter(
        event_name.isin("page_view", "add_to_cart", "purchase")
    ).select(
        *SESSION_ID_COLUMNS,
        F.unix_micros("event_at").alias("time"),
        event_name,
        non_null_product,
        "event_value",
    )
    events = materialize(product_events)
    unassigned_row = create_literal_df(
        events.sparkSession, [(UNASSIGNED,)], {"page": "string"}
    )
    return (
        union_by_name(
            [
                events.select("page", event_name),
                _allocate_product_sales(events),
                unassigned_row,
            ]
        )
        .groupBy("page")
        .agg(
            F.count_if(event_name == "page_view").alias("views"),
            F.count_if(event_name == "add_to_cart").alias("additions"),
            F.sum("bought").alias("bought"),
            F.sum("revenue").alias("revenue"),
        )
        .fillna(0)
    )
