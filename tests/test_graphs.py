"""Test graph operators against sequential reference implementations on long chains, hubs, cycles and random graphs."""

from __future__ import annotations

from random import Random

import pytest

from tallyhouse.operators.graphs import (
    find_roots,
    sum_path_weights,
    connected_components,
    shortest_paths,
)
from tests.support import to_multiset, make_df, rows


def generate_mixed_graph() -> dict[int, int | None]:
    rng = Random(11)
    chain = {node: node + 1 for node in range(70)}
    cycle = {100 + offset: 100 + (offset + 1) % 37 for offset in range(37)}
    chain_into_cycle = {200 + offset: 201 + offset for offset in range(20)} | {220: 110}
    hub = {node: 300 for node in range(301, 340)} | {300: None}
    random_graph = {node: rng.randrange(500, 562) for node in range(500, 560)}
    return chain | cycle | chain_into_cycle | hub | {400: 400} | random_graph


GRAPH_CASES = {
    "tangle": generate_mixed_graph(),
    "long tail into a self-loop": {node: max(node - 1, 0) for node in range(19)},
    "rising tail into a pair": {node: node + 1 for node in range(18)} | {18: 17},
    "empty": {},
}


def walk_ancestors(parents: dict, node: int) -> tuple[list[int], bool]:
    path = [node]
    while (parent := parents[path[-1]]) in parents and parent not in path:
        path.append(parent)
    return path, parent not in parents


@pytest.mark.parametrize("shape", GRAPH_CASES)
def test_roots_and_path_weights_match_sequential_traversal(shape):
    parents = GRAPH_CASES[shape]
    edges_df = make_df(
        "node bigint, parent bigint, weight bigint",
        [(node, parent, node % 7) for node, parent in parents.items()],
    )
    traversals = {node: walk_ancestors(parents, node) for node in parents}
    roots = {
        node: (path[-1], len(path) - 1) if has_root else (None, None)
        for node, (path, has_root) in traversals.items()
    }
    descendant_counts = {
        node: sum(node in path for path, _ in traversals.values()) - 1
        for node in parents
    }
    path_weights = {
        node: sum(path_node % 7 for path_node in path)
        for node, (path, _) in traversals.items()
    }
    assert to_multiset(find_roots(edges_df)) == to_multiset(
        (node, *roots[node], descendant_counts[node]) for node in parents
    )
    assert to_multiset(sum_path_weights(edges_df)) == to_multiset(
        (node, *roots[node], path_weights[node]) for node in parents
    )


def compute_distances(edges: list[tuple[int, int]], start: int) -> dict[int, int]:
    distances, frontier, hops = {}, {start}, 0
    while frontier := {
        target
        for source, target in edges
        if source in frontier and target not in distances
    }:
        hops += 1
        distances |= dict.fromkeys(frontier, hops)
    return distances


@pytest.mark.parametrize("n_spokes", [0, 150])
def test_shortest_paths_match_breadth_first_search(n_spokes):
    rng = Random(13)
    hub = [
        edge
        for spoke in range(200, 200 + n_spokes)
        for edge in ((spoke, 100), (100, spoke))
    ]
    cycle = [(node, 100 + (node + 1) % 20) for node in range(100, 120)]
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(45)] + cycle + hub
    expected = [
        (start, *path)
        for start in {source for source, _ in edges}
        for path in compute_distances(edges, start).items()
    ]
    assert to_multiset(
        shortest_paths(make_df("source int, target int", [*edges, (1, None)]))
    ) == to_multiset(expected)


def test_connected_components_match_breadth_first_search():
    rng = Random(17)
    chain_nodes = rng.sample(range(100, 160), 60)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + list(
        zip(chain_nodes, chain_nodes[1:])
    )
    edges += [(299, spoke) for spoke in range(200, 240)]
    undirected_edges = edges + [(target, source) for source, target in edges]
    expected_labels = {
        node: min(compute_distances(undirected_edges, node))
        for node, _ in undirected_edges
    }
    labels_df = connected_components(
        make_df("source int, target int", [*edges, (1, None)])
    )
    assert sorted(rows(labels_df)) == sorted(
        (node, label) for node, label in expected_labels.items() if label != node
    )
