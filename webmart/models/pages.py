"""The page dimension, page views and page-to-page transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.functions.urls import extract_host, strip_query_and_fragment, extract_path
from webmart.models.staging import with_page_location
from webmart.operators.rows import filter_not_null
from webmart.operators.sequences import Timeline
from webmart.schema import SESSION_ID_COLUMNS

PAGE_VIEW_TIMELINE = Timeline(SESSION_ID_COLUMNS, "event_timestamp", ties=["page"])


def with_page(staged_df: DataFrame) -> DataFrame:
    """Keep rows that have a URL and add ``page``, the URL without its query or fragment."""
    return with_page_location(staged_df).withColumn(
        "page", strip_query_and_fragment(F.col("page_location"))
    )


def dim_page(staged_df: DataFrame) -> DataFrame:
    """Return one row per page, with its most frequent title and its number of URL variants."""
    # Grouping sets aggregate each page by title and by URL in a single pass.
    variants = (
        with_page(staged_df)
        .groupingSets(
            [["page", "page_title"], ["page", "page_location"]],
            "page",
            "page_title",
            "page_location",
        )
        .agg(
            F.count("*").alias("uses"),
            F.count_if(F.col("event_name") == "page_view").alias("views"),
            F.min("event_date").alias("first_seen"),
            F.max("event_date").alias("last_seen"),
        )
    )
    title_sort_key = F.when(
        F.col("page_title") != "", F.struct(-F.col("uses"), "page_title")
    )
    return variants.groupBy("page").agg(
        extract_host(F.col("page")).alias("host"),
        extract_path(F.col("page")).alias("path"),
        F.min(title_sort_key)["page_title"].alias("title"),
        F.count("page_location").alias("url_variants"),
        F.sum(F.when(F.col("page_location").isNotNull(), F.col("views"))).alias(
            "views"
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def page_views(staged_df: DataFrame) -> DataFrame:
    """Return page views with a non-null session, timestamp and page. Duplicates are kept."""
    views = filter_not_null(staged_df, *SESSION_ID_COLUMNS, "event_timestamp").filter(
        F.col("event_name") == "page_view"
    )
    return with_page(views).select(*SESSION_ID_COLUMNS, "event_timestamp", "page")


def build_page_graph(staged_df: DataFrame) -> DataFrame:
    """Count transitions and distinct sessions for each ``from_page`` and ``to_page`` pair.

    The last view in a session has a null ``to_page``, so every viewed page has a row.
    """
    transitions = PAGE_VIEW_TIMELINE.with_neighbours(
        page_views(staged_df).distinct(), following=["page"]
    )
    return transitions.groupBy(
        F.col("page").alias("from_page"), F.col("next_page").alias("to_page")
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct(*SESSION_ID_COLUMNS).alias("sessions"),
    )
