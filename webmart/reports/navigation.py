"""Navigation reports: page transitions, engagement, paths and co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.functions.clock import SECOND
from webmart.functions.money import is_purchase
from webmart.models.pages import PAGE_VIEW_TIMELINE, build_page_graph, page_views
from webmart.operators.cooccurrence import Cooccurrence
from webmart.operators.groups import with_group_sum
from webmart.operators.rows import filter_not_null
from webmart.runtime import materialize, transient_steps
from webmart.schema import SESSION_ID_COLUMNS, VISITOR_ID


def page_transitions(staged: DataFrame) -> DataFrame:
    """Count page-to-page transitions, with each destination's ``share`` of the outgoing total."""
    edges = materialize(filter_not_null(build_page_graph(staged), "to_page"))
    return (
        with_group_sum(
            edges, ["from_page"], F.col("transitions"), F.col("to_page"), "leaving"
        )
        .withColumn("share", F.col("transitions") / F.col("leaving"))
        .drop("leaving")
    )


def page_engagement(staged: DataFrame) -> DataFrame:
    """Compute views, visitors, entrances, exits and mean time to the next view for each page."""
    time_col = "event_timestamp"
    views = PAGE_VIEW_TIMELINE.with_neighbours(
        page_views(staged).distinct(), [time_col], [time_col]
    )
    return views.groupBy("page").agg(
        F.count("*").alias("views"),
        F.count_distinct(VISITOR_ID).alias("visitors"),
        F.count_if(F.isnull(f"previous_{time_col}")).alias("entrances"),
        F.count_if(F.isnull(f"next_{time_col}")).alias("exits"),
        (F.avg(F.col(f"next_{time_col}") - F.col(time_col)) / SECOND).alias(
            "mean_seconds"
        ),
    )


def top_page_paths(staged: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top three-page paths by sessions, with conversion counts. Reloads are ignored."""
    path_cols = ["page_1", "page_2", "page_3"]
    non_reload_views = (
        PAGE_VIEW_TIMELINE.with_neighbours(
            page_views(staged).distinct(), previous=["page"]
        )
        .filter(~F.col("page").eqNullSafe(F.col("previous_page")))
        .drop("previous_page")
    )
    session_paths = materialize(
        PAGE_VIEW_TIMELINE.with_neighbours(non_reload_views, ["page"], ["page"])
        .select(*SESSION_ID_COLUMNS, "previous_page", "page", "next_page")
        .toDF(*SESSION_ID_COLUMNS, *path_cols)
        .dropna()
        .distinct()
    )

    ranking = F.sort_array(F.collect_list(F.struct(-F.col("count"), *path_cols)))
    top_paths = (
        session_paths.groupBy(*path_cols)
        .count()
        .orderBy(F.desc("count"), *path_cols)
        .limit(limit)
        .agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking").alias("place", "path"))
        .select(
            (F.col("place") + 1).alias("position"),
            *(f"path.{column}" for column in path_cols),
        )
    )
    # Filter to the top paths before joining purchases, so each session has at most ``limit`` rows.
    conversions = (
        staged.filter(is_purchase())
        .select(*SESSION_ID_COLUMNS, F.lit(True).alias("bought"))
        .distinct()
    )
    return (
        session_paths.join(F.broadcast(top_paths), path_cols)
        .join(conversions, list(SESSION_ID_COLUMNS), "left")
        .groupBy("position", *path_cols)
        .agg(
            F.count("*").alias("sessions"),
            F.count("bought").alias("converting_sessions"),
        )
    )


def pages_viewed_together(staged: DataFrame, limit: int = 5) -> DataFrame:
    """Return the pages that most often co-occur with each page in a session, with their ``lift``."""
    with transient_steps(staged.sparkSession) as retain:
        index = Cooccurrence(page_views(staged), SESSION_ID_COLUMNS, "page")
        top_pairs = retain(index.described(index.top_partners(limit)))
    lift = F.col("shared") / F.col("size") / F.col("other_size") * index.group_count
    return top_pairs.select(
        F.col("item").alias("page"),
        "position",
        F.col("other_item").alias("other_page"),
        F.col("shared").alias("together"),
        lift.alias("lift"),
    )


def similar_pages(
    staged: DataFrame, threshold: float = 0.25, min_visitors: int = 5
) -> DataFrame:
    """Find page pairs whose visitor sets have a Jaccard similarity of at least ``threshold``.

    The result is exact. At a threshold this low, MinHash would need over a hundred bands per view,
    which is more expensive than exact counting.
    """
    with transient_steps(staged.sparkSession) as retain:
        index = Cooccurrence(
            page_views(staged), [VISITOR_ID], "page", min_groups=min_visitors
        )
        pairs = retain(index.similar_pairs(threshold))
    return pairs.select(
        F.col("item").alias("page_a"),
        F.col("other_item").alias("page_b"),
        F.col("shared").alias("shared_visitors"),
        "similarity",
    )
