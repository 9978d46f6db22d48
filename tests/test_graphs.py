"""Test graph algorithms against brute-force references and graphs with known structure."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.builders import make_event, make_raw_df, make_staged_df
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from webmart.models.identities import stitch_identities
from webmart.operators import communities, graphs
from webmart.paths import glob_paths
from webmart.reports import queries, site_structure
from webmart.runtime import create_literal_df, get_checkpoint_dir


def make_edges_df(spark, edges):
    return create_literal_df(
        spark, edges, {"src": "string", "dst": "string", "weight": "bigint"}
    )


def reference_page_rank(edges) -> dict[str, float]:
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        transitions[node_index[src], node_index[dst]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.ones(len(nodes)) * 0.15 / max(len(nodes), 1)
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


def test_page_importance_matches_reference_page_rank(spark, data_dir):
    edges = fetch_sql_rows(
        data_dir,
        "SELECT from_page, to_page, transitions FROM page_transitions WHERE from_page <> to_page",
        "page_transitions",
    )
    actual = dict(collect_rows(queries.page_importance(spark, data_dir)))
    assert actual == pytest.approx(reference_page_rank(edges), rel=1e-3)


def test_page_rank_converges_with_cycles_chains_and_dangling_nodes(spark, salting):
    chain = [f"chain {i}" for i in range(30)]
    edges = [(f"leaf {i}", "hub", 1) for i in range(200)]
    edges += [(src, dst, 1) for src, dst in pairwise(["hub", *chain])]
    edges += [("hub", "ping", 3), ("ping", "pong", 1), ("pong", "ping", 1)]
    actual = dict(collect_rows(graphs.page_rank(make_edges_df(spark, edges))))
    assert actual == pytest.approx(reference_page_rank(edges), rel=1e-3)


def assert_matches_bfs(spark, edges: set, sources: list) -> None:
    expected, frontier = {node: (node, 0, None) for node in sources}, sources
    while frontier:
        out_edges = sorted(
            (src, dst) for src, dst in edges if src in frontier and dst not in expected
        )
        for src, dst in out_edges:
            expected.setdefault(dst, (dst, expected[src][1] + 1, src))
        frontier = {dst for _, dst in out_edges}

    actual_df = graphs.find_shortest_paths(
        make_edges_df(spark, [(*edge, 1) for edge in edges]),
        create_literal_df(spark, zip(sources), {"node": "string"}),
    )
    assert_same_rows(actual_df, expected.values())


def make_chain_graph(length: int) -> tuple[set, list]:
    rng = random.Random(5)
    chain = [f"page {rng.random():.8f}" for _ in range(length)]
    edges = {*pairwise(chain), ("island", chain[3]), (chain[9], chain[9])}
    branch_indices = rng.choices(range(9, length - 10), k=length * 3 // 7)
    edges |= {(chain[i], chain[i + rng.randint(-9, 3)]) for i in branch_indices}
    return edges, [chain[0], chain[5]]


def test_shortest_paths_match_bfs_on_long_chain_with_shortcuts(spark, salting):
    assert_matches_bfs(spark, *make_chain_graph(700))


@pytest.mark.parametrize("allowance", [0, 10**9], ids=["walking", "doubling"])
def test_both_search_strategies_match_bfs(spark, monkeypatch, allowance):
    monkeypatch.setattr(graphs, "_DOUBLING_ALLOWANCE", allowance)
    assert_matches_bfs(spark, *make_chain_graph(28))


def test_iterative_algorithms_clean_up_intermediate_checkpoints(spark):
    def list_checkpoints() -> set[str]:
        return set(glob_paths(spark, f"{get_checkpoint_dir(spark)}/webmart-step-*"))

    edges_df = make_edges_df(spark, [(*edge, 1) for edge in pairwise("abcdef")])
    for algorithm in (
        graphs.connected_components,
        graphs.page_rank,
        communities.communities,
    ):
        checkpoints_before = list_checkpoints()
        assert algorithm(edges_df).count() == 6
        assert len(list_checkpoints() - checkpoints_before) == 1


def test_louvain_level_iterates_until_convergence(spark, monkeypatch):
    rng = random.Random(2)
    gains = []
    original_scalar = communities.scalar

    def scalar_spy(*args):
        gains.append(original_scalar(*args))
        return gains[-1]

    monkeypatch.setattr(communities, "scalar", scalar_spy)
    pairs = {tuple(sorted(rng.sample(range(300), 2))) for _ in range(1_500)}
    edges_df = graphs.symmetrize_edges(
        make_edges_df(spark, [(str(a), str(b), 1) for a, b in pairs])
    )
    communities._run_louvain_level(edges_df, 2 * len(pairs), resolution=1.0)
    assert len(gains) > 4 and gains[-1] / len(pairs) <= 0.01 < min(gains[:-1]) / len(
        pairs
    )


def test_stitch_identities_resolves_long_transitive_chain(spark, salting):
    # The accounts are synthetic test data.
    browsers = [f"browser {i * 7919 % 1000:03d}" for i in range(1, 400)]
    events = [
        make_event(0, user=user, account_id=f"account {i}")
        for i, pair in enumerate(pairwise(browsers))
        for user in pair
    ]
    events += [
        make_event(0, user="account 0"),
        make_event(0, user="namesake", account_id=browsers[0]),
        make_event(0, user="blank", account_id=""),
        make_event(0, user="", account_id="account 0"),
        make_event(0, user=None, account_id="account 0"),
    ]
    expected = [(user, min(browsers), 399, 398) for user in browsers]
    expected += [(user, user, 1, 0) for user in ("account 0", "blank")]
    expected += [("namesake", "namesake", 1, 1)]
    assert_same_rows(stitch_identities(make_raw_df(spark, events)), expected)


def test_page_communities_recovers_known_clusters(spark, salting):
    clusters = [[f"/{area}/{page}" for page in range(8)] for area in "abcde"]
    transitions = [pair for cluster in clusters for pair in combinations(cluster, 2)]
    transitions += [(src[0], dst[1]) for src, dst in pairwise(clusters)] + [
        ("/alone", "/alone")
    ]
    events = [
        make_event(seconds, session=session, page_location=page)
        for session, transition in enumerate(transitions)
        for seconds, page in enumerate(transition)
    ]
    pages_by_area = defaultdict(list)
    for row in site_structure.page_communities(make_staged_df(spark, events)).collect():
        pages_by_area[row.area].append(row.page)
        assert row.area_pages == (1 if row.page == "/alone" else 8)
        assert row.inside_share == (7 / row.moves if row.moves else None)
    assert sorted(map(sorted, pages_by_area.values())) == sorted(
        [*clusters, ["/alone"]]
    )


def test_page_communities_have_high_modularity(spark, data_dir, store_dir):
    area_by_page = dict(
        collect_rows(queries.page_communities(spark, data_dir).select("page", "area"))
    )
    viewed_pages = fetch_sql_rows(
        data_dir, "SELECT DISTINCT page FROM page_views", "page_views"
    )
    assert set(area_by_page) == {page for (page,) in viewed_pages}
    if data_dir != store_dir:
        return

    volumes, internal_weight = Counter(), 0
    for src, dst, weight, *_ in fetch_sql_rows(
        store_dir, "FROM page_transitions", "page_transitions"
    ):
        if src != dst:
            volumes[area_by_page[src]] += weight
            volumes[area_by_page[dst]] += weight
            internal_weight += 2 * weight * (area_by_page[src] == area_by_page[dst])
    total = volumes.total()
    modularity = internal_weight / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )
    assert modularity > 0.5
