"""Tests that large strongly connected components are contracted before the full search."""

from edgeframe.operators import components
from tests import brute_force
from tests.comparing import assert_rows
from tests.costs import make_community_edges, measure_shuffle_bytes


def test_giant_component_is_contracted_before_label_propagation(spark, graph):
    edges = make_community_edges(1, 3_000, 12)
    result_rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: components.strong_components(graph(edges)).collect()
    )
    assert [(row.n_members, row.is_closed) for row in result_rows] == [
        (3_000, True)
    ] * 3_000
    assert shuffle_bytes / len(edges) < 100


def test_matches_brute_force_when_pivots_partially_reach_components(graph, monkeypatch):
    monkeypatch.setattr(components, "_PIVOT_PASSES", 2)
    monkeypatch.setattr(components, "_MAX_PIVOTS", 12)
    edges = make_community_edges(4, 12, 3)
    edges += [(edges[0][0], edges[-1][0]), (-1, -1), (-2, edges[0][0])]
    assert_rows(
        components.strong_components(graph(edges)),
        brute_force.strong_components(brute_force.Graph(edges)),
    )
