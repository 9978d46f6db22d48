"""Graph analysis of the site structure, based on observed page transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.functions.urls import is_home_page
from webmart.models.pages import build_page_graph
from webmart.operators.communities import communities
from webmart.operators.graphs import (
    symmetrize_edges,
    page_rank,
    relabel,
    find_shortest_paths,
)
from webmart.operators.joins import Salted
from webmart.operators.rows import filter_not_null
from webmart.runtime import materialize


def _build_page_edges(staged: DataFrame) -> DataFrame:
    graph = build_page_graph(staged).select("from_page", "to_page", "transitions")
    return materialize(graph.toDF("src", "dst", "weight"))


def _drop_self_loops_and_exits(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("src") != F.col("dst"))


def page_importance(staged: DataFrame) -> DataFrame:
    """Compute the PageRank ``score`` of every page with a transition to or from another page."""
    return page_rank(
        _drop_self_loops_and_exits(_build_page_edges(staged))
    ).withColumnRenamed("node", "page")


def click_depth(staged: DataFrame) -> DataFrame:
    """Compute each page's shortest observed path length from a home page, or null if unreachable."""
    edges = _build_page_edges(staged)
    pages = materialize(edges.select(F.col("src").alias("node")).distinct())
    depths = find_shortest_paths(
        filter_not_null(edges, "dst"), pages.filter(is_home_page(F.col("node")))
    )
    return pages.join(depths, "node", "left").toDF("page", "depth", "via_page")


def page_communities(staged: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign every viewed page to a site area using community detection on page transitions.

    ``moves`` counts a page's transitions to and from other pages, and ``inside_share`` is the
    fraction within its own area. Each ``area`` is named after its page with the most ``moves`` and
    contains ``area_pages`` pages. An isolated page forms its own area.
    """
    edges = _build_page_edges(staged)
    labels = communities(_drop_self_loops_and_exits(edges), resolution)

    undirected_edges = symmetrize_edges(_drop_self_loops_and_exits(edges))
    self_loops = edges.select(
        "src", F.col("src").alias("dst"), F.lit(0).alias("weight")
    ).distinct()
    page_edges = undirected_edges.unionByName(self_loops).withColumn(
        "page", F.col("src")
    )
    internal_weight = F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0)
    page_stats = materialize(
        relabel(page_edges, labels, "src", "dst")
        .groupBy("page", F.col("src").alias("label"))
        .agg(
            F.sum("weight").alias("moves"),
            F.try_divide(F.sum(internal_weight), F.sum("weight")).alias("inside_share"),
        )
    )
    areas = page_stats.groupBy("label").agg(
        F.min(F.struct(-F.col("moves"), "page"))["page"].alias("area"),
        F.count("*").alias("area_pages"),
    )
    pages_with_area = Salted(page_stats, "label").join(areas)
    return pages_with_area.select("page", "area", "area_pages", "moves", "inside_share")
