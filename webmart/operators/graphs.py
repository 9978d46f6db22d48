"""Graph algorithms over DataFrames of edges from ``src`` to ``dst``.

Iterations checkpoint their state to the shared directory. This truncates lineage, survives executor
loss and lets a small graph be broadcast based on its actual size. In a large graph, the edges of
high-degree nodes are salted.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.operators.joins import Salted
from webmart.operators.rows import union_by_name
from webmart.runtime import (
    replace_checkpoint,
    materialize,
    release,
    scalar,
    transient_steps,
)

# Steps between checkpoints. They run in one plan and so reuse one shuffle of the edges.
_RANK_STEPS = 5
_SEARCH_STEPS = 4
# Rounds of pointer jumping before the graph is contracted.
_POINTER_JUMPS = 2
# Maximum cost of doubling the stride, as a multiple of the work of the steps taken so far.
_DOUBLING_ALLOWANCE = 4

_ENDPOINT_COLUMNS = ("src", "dst")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, in a single pass over ``edges``."""
    forward = F.struct("src", "dst")
    backward = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(
        F.inline(F.array(forward, backward)), *edges.drop("src", "dst").columns
    )


def relabel(materialized_df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Map ``columns`` from ``node`` to ``label`` using ``labels``, keeping unmatched values."""
    # Replace the values only after all joins, because salting needs the rows to stay distinct.
    joined = materialized_df
    for column in columns:
        lookup = labels.select(
            F.col("node").alias(column), F.col("label").alias(f"_new_{column}")
        )
        joined = Salted(materialized_df, column).join(lookup, "left", joined)
    replacements = {column: F.coalesce(f"_new_{column}", column) for column in columns}
    return joined.withColumns(replacements).select(*materialized_df.columns)


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``label``: itself or a nearby node earlier in a random order."""
    priorities = [
        F.struct(F.xxhash64(F.lit(seed), c), F.col(c).alias("node"))
        for c in _ENDPOINT_COLUMNS
    ]
    leaders = materialize(
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(F.min(F.least(*priorities))["node"].alias("label"))
    )
    for _ in range(_POINTER_JUMPS):
        leaders = replace_checkpoint(leaders, relabel(leaders, leaders, "label"))
    return leaders


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of an undirected graph the ``label`` of its connected component.

    Each iteration gives every node a random priority, merges nodes into a nearby one that precedes
    them and continues on the contracted graph. The graph shrinks by a constant factor each time, so
    a long chain takes O(log n) iterations (Bögeholz, Brand and Todor, 2020). The result is
    materialized.
    """
    with transient_steps(edges.sparkSession) as retain:
        edges, label_mappings = edges.select(*_ENDPOINT_COLUMNS), []
        for seed in count():
            label_mappings.append(_select_leaders(edges, seed))
            contracted = (
                relabel(edges, label_mappings[-1], *_ENDPOINT_COLUMNS)
                .filter(F.col("src") != F.col("dst"))
                .select(
                    F.least(*_ENDPOINT_COLUMNS).alias("src"),
                    F.greatest(*_ENDPOINT_COLUMNS).alias("dst"),
                )
            )
            edges = replace_checkpoint(edges, contracted.distinct())
            if edges.isEmpty():
                break

        labels = label_mappings.pop()
        while label_mappings:
            labels = relabel(label_mappings.pop(), labels, "label")
        return retain(labels)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative ``tolerance``.

    ``edges`` must have a positive ``weight`` and no self-loops. Rank leaks at dangling nodes and
    the scores are normalized at the end, which is equivalent to teleporting from those nodes but
    avoids a global sum per step.
    """
    out_weights = materialize(
        union_by_name(
            [edges.select("src", "weight"), edges.select(F.col("dst").alias("src"))]
        )
        .groupBy("src")
        .agg(F.sum("weight").alias("leaving"))
    )
    # A zero-weight self-loop keeps each node in the result and carries over its previous score.
    self_loops = out_weights.select(
        "src", F.col("src").alias("dst"), F.lit(0.0).alias("share")
    )
    damped_weight = (damping * F.col("weight") / F.col("leaving")).alias("share")
    transitions = (
        Salted(edges, "src").join(out_weights).select(*_ENDPOINT_COLUMNS, damped_weight)
    )
    links = materialize(transitions.unionByName(self_loops))
    salted_links = Salted(links, "src")

    # The error is bounded by the last change times the effective random walk length.
    walk_length = 1 / (1 - damping) + math.log1p(out_weights.count()) / -math.log(
        damping
    )
    scores = out_weights.select("src", F.lit(1 / (1 - damping)).alias("score"))
    max_change = math.inf
    while max_change * walk_length > tolerance:
        previous_scores = scores
        for _ in range(_RANK_STEPS):
            scores = (
                salted_links.join(scores.select("src", "score"))
                .groupBy("dst")
                .agg(
                    (1 + F.sum(F.col("share") * F.col("score"))).alias("score"),
                    F.max(F.when(F.col("src") == F.col("dst"), F.col("score"))).alias(
                        "previous"
                    ),
                )
                .withColumnRenamed("dst", "src")
            )
        scores = replace_checkpoint(previous_scores, scores)
        max_change = (
            scalar(scores, F.max(F.abs(1 - F.col("previous") / F.col("score")))) or 0.0
        )

    release(out_weights, links)
    total = scalar(scores, F.sum("score"))
    return scores.select(
        F.col("src").alias("node"), (F.col("score") / F.lit(total)).alias("score")
    )


def _extend_routes(routes: DataFrame, links: Salted, *group_keys: str) -> DataFrame:
    """Extend ``routes`` by one link and keep the shortest ones, breaking ties by ``via``."""
    prefixes = routes.withColumnsRenamed(
        {"dst": "src", "hops": "hops_so_far", "via": "via_so_far"}
    )
    extended_route = F.struct(
        (F.col("hops_so_far") + F.col("hops")).alias("hops"),
        F.coalesce("via", "via_so_far").alias("via"),
    )
    return (
        links.join(prefixes)
        .groupBy(*group_keys, "dst")
        .agg(F.min(extended_route).alias("best"))
        .select(*group_keys, "dst", "best.*")
    )


def _compute_fan_out(links: DataFrame) -> float:
    """Return the ratio of output to input rows for a self-join of ``links`` on ``dst = src``."""
    endpoints = union_by_name(
        links.select(F.col(c).alias("node"), F.lit(1).alias(c))
        for c in _ENDPOINT_COLUMNS
    )
    degrees = endpoints.groupBy("node").agg(
        *(F.count(c).alias(c) for c in _ENDPOINT_COLUMNS)
    )
    joined_count, link_count = degrees.agg(
        F.sum(F.col("src") * F.col("dst")), F.sum("src")
    ).first()
    return joined_count / link_count if link_count else math.inf


def find_shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``depth`` of each ``node`` reachable from ``sources``.

    ``via`` is the node's smallest predecessor on a shortest path. The breadth-first search prunes
    edges into visited nodes as it goes. When only sparse chains remain, it self-joins the links to
    double its stride (path doubling) instead of advancing one level at a time. That decision
    depends on their fan-out, not their size.
    """
    # A zero-hop self-loop preserves a finished route while longer ones are still being extended.
    links = union_by_name(
        [
            edges.filter(F.col("src") != F.col("dst")).select(
                *_ENDPOINT_COLUMNS, F.lit(1).alias("hops"), F.col("src").alias("via")
            ),
            edges.select(
                F.col("dst").alias("src"), "dst", F.lit(0).alias("hops")
            ).distinct(),
        ]
    )
    frontier = sources.select(
        F.col("node").alias("dst"),
        F.lit(0).alias("hops"),
        F.lit(None).cast("string").alias("via"),
    )
    visited, depth, stride = [frontier], 0, 1
    while not frontier.isEmpty():
        links = replace_checkpoint(links, links.join(visited[-1], "dst", "anti"))
        steps_taken = _SEARCH_STEPS * (len(visited) - 1)
        if steps_taken and _compute_fan_out(links) <= _DOUBLING_ALLOWANCE * steps_taken:
            routes = links.withColumnRenamed("src", "origin")
            doubled = _extend_routes(routes, Salted(links, "src"), "origin")
            links = replace_checkpoint(
                links, doubled.withColumnRenamed("origin", "src")
            )
            stride = 2 * stride
        salted_links = Salted(links, "src")
        for _ in range(_SEARCH_STEPS):
            frontier = _extend_routes(frontier, salted_links)
        visited.append(materialize(frontier))
        depth += _SEARCH_STEPS * stride
        frontier = visited[-1].filter(F.col("hops") == depth)
    return union_by_name(visited).select(
        F.col("dst").alias("node"), F.col("hops").alias("depth"), "via"
    )
