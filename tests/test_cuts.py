"""Tests for articulation points against a brute-force reference that removes each vertex in turn."""

import random
from itertools import pairwise

from edgeframe.operators.cuts import articulation_points
from tests.brute_force import Graph, bfs_distances
from tests.comparing import assert_rows
from tests.made_up import to_bidirectional_edges


def component_sizes_after_removal(graph):
    for vertex, neighbours in graph.friends.items():
        sizes, unvisited = [], set(neighbours)
        while unvisited:
            component = bfs_distances(graph.friends, unvisited.pop(), avoiding={vertex})
            unvisited -= component.keys()
            sizes.append(len(component))
        if len(sizes) > 1:
            yield vertex, sum(sizes) + 1, len(sizes), sum(sizes) - max(sizes)


def test_matches_brute_force_on_long_path_cycle_and_sparse_random_graph(graph):
    rng = random.Random(0)
    random_edges = [
        (rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(450)
    ]
    edges = to_bidirectional_edges(
        [*pairwise(range(300)), *pairwise([*range(1000, 1200), 1000]), *random_edges]
    )
    assert_rows(
        articulation_points(graph(edges)), component_sizes_after_removal(Graph(edges))
    )
