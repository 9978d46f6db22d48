"""Community detection on weighted graphs with a parallel Louvain method (Blondel et al., 2008)."""

import math
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.operators.graphs import symmetrize_edges, relabel
from webmart.operators.joins import Salted
from webmart.runtime import (
    replace_checkpoint,
    materialize,
    release,
    scalar,
    transient_steps,
)

# Unrestricted simultaneous moves would make neighbours oscillate between communities. Each pass of
# a level therefore allows moves only into larger communities (True) or only smaller ones (False).
_PASS_DIRECTIONS = (True, True, False, True)
# A level has converged when the summed modularity gain of all nodes' best moves is at most this.
_CONVERGENCE_THRESHOLD = 0.01


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _move_nodes(
    ties: Salted,
    nodes: DataFrame,
    penalty: float,
    move_to_larger: bool,
    can_move: Column,
) -> DataFrame:
    """Find each node's best neighbouring community, and move it there if the pass allows."""
    volumes = nodes.groupBy("label").agg(F.sum("degree").alias("volume"))
    neighbours = Salted(
        nodes.select(F.col("node").alias("dst"), "label"), "label"
    ).join(volumes)

    is_own_community = F.col("own")
    volume_without_node = F.col("volume") - F.when(
        is_own_community, F.col("degree")
    ).otherwise(0)
    candidate = F.struct(
        (F.col("weight") - penalty * F.col("degree") * volume_without_node).alias(
            "worth"
        ),
        is_own_community,
        F.struct("volume", "label").alias("community"),
    )
    best = F.max(candidate)
    current = F.max(F.when(is_own_community, candidate))
    target_community = (F.greatest if move_to_larger else F.least)(
        best["community"], current["community"]
    )
    next_community = F.when(can_move, target_community).otherwise(current["community"])
    return (
        ties.join(neighbours)
        .groupBy("src", "degree", "label", "volume")
        .agg(
            F.sum("weight").alias("weight"),
            F.bool_or(F.col("src") == F.col("dst")).alias("own"),
        )
        .groupBy(F.col("src").alias("node"), "degree")
        .agg(
            next_community["label"].alias("label"),
            (best["worth"] - current["worth"]).alias("gain"),
        )
    )


def _run_louvain_level(
    edges: DataFrame, total: int, resolution: float
) -> tuple[DataFrame, bool]:
    """Run the local moving phase from singleton communities until it converges.

    Return the node labels and whether more than one pass was needed. As stalled passes accumulate,
    a smaller fraction of nodes may move at once. Moves then rarely conflict, and since an isolated
    move always increases modularity, the level terminates.
    """
    nodes = materialize(
        edges.groupBy(F.col("src").alias("node"), F.col("src").alias("label")).agg(
            F.sum("weight").alias("degree")
        )
    )
    degrees = nodes.select(F.col("node").alias("src"), "degree")
    # Zero-weight self-loops ensure that each node's current community is always a candidate.
    self_loops = degrees.withColumns({"dst": F.col("src"), "weight": F.lit(0)})
    neighbour_edges = Salted(edges.filter(F.col("src") != F.col("dst")), "src").join(
        degrees
    )
    adjacency = Salted(materialize(neighbour_edges.unionByName(self_loops)), "dst")
    min_gain, stalled_passes = math.inf, 0
    for pass_index, move_to_larger in enumerate(cycle(_PASS_DIRECTIONS)):
        can_move = (
            F.pmod(
                F.xxhash64(F.lit(pass_index), "src"),
                F.lit(1 + stalled_passes // len(_PASS_DIRECTIONS)),
            )
            == 0
        )
        nodes = replace_checkpoint(
            nodes,
            _move_nodes(adjacency, nodes, resolution / total, move_to_larger, can_move),
        )
        gain = 2 * (scalar(nodes, F.sum("gain")) or 0) / total
        if gain <= _CONVERGENCE_THRESHOLD:
            return nodes.select("node", "label"), pass_index > 0
        min_gain, stalled_passes = min(gain, min_gain), stalled_passes + (
            gain >= min_gain
        )


def communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each ``node`` a community ``label``, treating edges as undirected.

    The communities of one level become the nodes of the next, until merging stops improving
    modularity. A higher ``resolution`` gives smaller communities. The result is materialized.
    """
    edges = materialize(_sum_edge_weights(symmetrize_edges(edges)))
    labels = None
    total = scalar(edges, F.sum("weight")) or 1
    while True:
        with transient_steps(edges.sparkSession) as retain:
            level_labels, has_moved = _run_louvain_level(edges, total, resolution)
            previous_dfs = [edges] if labels is None else [edges, labels]
            labels = retain(
                level_labels
                if labels is None
                else relabel(labels, level_labels, "label")
            )
            has_merged = has_moved and scalar(
                level_labels, F.count_distinct("label") < F.count("*")
            )
            if has_merged:
                edges = retain(
                    _sum_edge_weights(relabel(edges, level_labels, "src", "dst"))
                )
        release(*previous_dfs)
        if not has_merged:
            return labels
