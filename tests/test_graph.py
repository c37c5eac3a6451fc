from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.graph import STEPS_PER_PASS, connected_components, reach
from tallyhouse.operators.skew import HotKeys
from tests.support import rows

EDGE_SCHEMA = "src bigint, dst bigint"


def make_nodes_df(spark, node_ids):
    return create_local_df(spark, [(node_id,) for node_id in node_ids], "node bigint")


def breadth_first_search(origins, edges):
    visited, hops = {origin: (0, origin) for origin in origins}, 0
    while True:
        frontier = defaultdict(list)
        for src, dst in edges:
            if src in visited and dst not in visited:
                frontier[dst].append(visited[src][1])
        if not frontier:
            return visited
        hops += 1
        visited |= {
            node: (hops, min(node_origins)) for node, node_origins in frontier.items()
        }


def test_connected_components_of_long_chain_star_and_random_edges(spark):
    rng = Random(3)
    chain_edges = list(pairwise(rng.sample(range(600), 600)))
    star_edges = [(700, dst) for dst in range(600, 900)]
    random_edges = [
        (rng.randrange(900, 1200), rng.randrange(900, 1200)) for _ in range(170)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges[:20] + [(-5, -5)]

    expected = {}
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    for node in range(-5, 1210):
        if node not in expected:
            component = breadth_first_search([node], undirected_edges)
            expected |= dict.fromkeys(component, (node, len(component)))

    components_df = connected_components(
        make_nodes_df(spark, expected),
        "node",
        create_local_df(spark, edges, EDGE_SCHEMA),
    )
    assert {
        node: (component, size) for node, component, size in rows(components_df)
    } == expected


def test_isolated_nodes_form_singleton_components(spark):
    assert rows(
        connected_components(
            make_nodes_df(spark, [1, 2]),
            "node",
            create_local_df(spark, [], EDGE_SCHEMA),
        )
    ) == [(1, 1, 1), (2, 2, 1)]


def test_reach_matches_breadth_first_search(spark):
    rng = Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(420)]
    edges += list(pairwise([7, *range(300, 320), 7]))
    reachable_df = reach(
        make_nodes_df(spark, [7, 7, 3, 250, 999]),
        create_local_df(spark, edges, EDGE_SCHEMA),
    )
    assert rows(reachable_df) == sorted(
        (node, *hops_and_origin)
        for node, hops_and_origin in breadth_first_search(
            [7, 3, 250, 999], edges
        ).items()
    )


@pytest.mark.parametrize("length", [0, STEPS_PER_PASS, STEPS_PER_PASS + 1])
def test_reach_respects_edge_direction(spark, length):
    edges = [(-1, 0), *pairwise(range(length + 1))]
    assert rows(
        reach(make_nodes_df(spark, [0]), create_local_df(spark, edges, EDGE_SCHEMA))
    ) == [(i, i, 0) for i in range(length + 1)]


def test_reach_expands_each_node_in_cycle_once(spark, monkeypatch):
    original_join, frontiers = HotKeys.join, []

    def spy_join(hot_keys, edges_df, frontier_df, how):
        frontiers.append(rows(frontier_df, "src"))
        return original_join(hot_keys, edges_df, frontier_df, how)

    monkeypatch.setattr(HotKeys, "join", spy_join)
    reach(
        make_nodes_df(spark, [0]),
        create_local_df(spark, [(0, 1), (1, 0), (1, 2), (2, 0)], EDGE_SCHEMA),
    )
    assert frontiers == [[(0,)], [(1,)], [(2,)]]


def test_reach_returns_no_rows_without_origins(spark):
    assert (
        rows(
            reach(
                make_nodes_df(spark, []), create_local_df(spark, [(1, 2)], EDGE_SCHEMA)
            )
        )
        == []
    )
