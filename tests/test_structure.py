"""Check connected components and root distances against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise

from edgeframe.operators import components, topics
from tests import brute_force
from tests.comparing import assert_rows
from tests.made_up import read_rows, table


def test_components_of_long_paths_and_cycles(graph):
    edges = [*pairwise(range(1500)), (999, 0), *pairwise(range(2000, 3000))]
    reference_graph = brute_force.Graph(edges)
    assert_rows(
        components.connected_components(graph(edges)),
        brute_force.connected_components(reference_graph),
    )
    assert_rows(
        components.strong_components(graph(edges)),
        brute_force.strong_components(reference_graph),
    )


def test_root_distances_across_multiple_topic_batches(spark, graph):
    edges = list(pairwise(range(6)))
    roots = [(f"topic {i}", i % 6) for i in range(30)]
    distances = topics.root_distances(graph(edges), table(spark, "topic_roots", roots))
    assert_rows(distances, brute_force.root_distances(brute_force.Graph(edges), roots))


def _collect_levels(df):
    rows_by_level = defaultdict(list)
    for row in df.collect():
        rows_by_level[row.level].append(row)
    return [rows_by_level[level] for level in range(1, len(rows_by_level) + 1)]
