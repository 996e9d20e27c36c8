"""Tests and evaluation helpers for the graph learning models."""

import random

import numpy as np
import pytest

from edgeframe.learning import links, roles
from edgeframe.operators import edges
from edgeframe.sources.tables import read_table
from tests.brute_force import area_under_roc
from tests.made_up import MIXED_EDGES, read_rows


def _adds(data_dir):
    changes = read_rows(data_dir, "edge_changes")
    return [
        (src, dst, event_time)
        for _, src, dst, op, event_time, _ in changes
        if op == "add" and None not in (src, dst)
    ]


def _auc(scores, labels):
    return area_under_roc(
        *(
            [scores[key] for key in labels if labels[key] == label]
            for label in (True, False)
        )
    )


def _squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _cluster_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def _k_means_cost(points, rng):
    centroids = rng.choice(np.unique(points, axis=0), 8, replace=False)
    for _ in range(40):
        centroids = _cluster_centroids(
            points, _squared_distances(points, centroids).argmin(axis=1)
        )
    return _squared_distances(points, centroids).min(axis=1).sum()


@pytest.mark.parametrize(
    "rows", [[(1, 2), (2, 1)], MIXED_EDGES], ids=["one point", "five points"]
)
def test_distinct_points_get_unique_roles_when_fewer_points_than_clusters(graph, rows):
    role_rows = roles.vertex_roles(graph(rows)).collect()
    assert (
        len({row[1:-1] for row in role_rows})
        == len({row.role for row in role_rows})
        == len({row[1:] for row in role_rows})
    )
