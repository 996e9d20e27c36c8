"""Check operators against hand-computed results on small graphs."""

import logging
import math

import pytest
from edgeframe.operators import (
    adjacency,
    edges,
    friends,
    ranking,
    recommendations,
    topics,
    triangles,
)
from tests.comparing import assert_rows
from tests.made_up import MIXED_EDGES, to_bidirectional_edges, table

FRIENDSHIPS = [
    *to_bidirectional_edges([(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (4, 5), (6, 7)]),
    (1, 4),
]


def test_adjacency_lists_preserve_duplicates_and_self_loops(graph):
    expected = [
        (1, [3, 4], [2, 2, 3]),
        (2, [1, 1], [3, 5]),
        (3, [1, 2, 3], [1, 3]),
        (4, [], [1]),
        (5, [2], []),
    ]
    assert adjacency.adjacency_full(graph(MIXED_EDGES)).collect() == expected
    assert_rows(adjacency.adjacency_both(graph(MIXED_EDGES)), expected[:3])


def test_duplicate_edges_are_split_across_chunks(graph, low_skew_limits):
    sources = [1] * 70 + list(range(2, 40))
    chunks = adjacency.adjacency_chunks(
        graph([(src, 0) for src in sources]), chunk_size=25
    ).filter("direction = 'in'")
    assert_rows(
        chunks, [("in", 0, i + 1, sources[25 * i : 25 * i + 25]) for i in range(5)]
    )


@pytest.mark.parametrize(
    ("direction", "expected"), [("out", [2, 3]), ("in", [3, 4]), ("both", [2, 3, 4])]
)
def test_neighbors(graph, direction, expected):
    assert_rows(
        adjacency.neighbors(graph(MIXED_EDGES), direction).filter("id = 1"),
        [(1, neighbor) for neighbor in expected],
    )


def test_degree_order(graph):
    assert_rows(
        adjacency.orient_by_degree(graph(MIXED_EDGES)),
        [(1, 3), (2, 1), (2, 3), (4, 1), (5, 2)],
    )
    assert_rows(
        adjacency.neighbor_pairs(graph(MIXED_EDGES), "both"), [(1, 2, 4), (3, 1, 2)]
    )
    assert_rows(adjacency.neighbor_pairs(graph(MIXED_EDGES), "in"), [(3, 1, 2)])


def test_is_connected_requires_distinct_existing_endpoints(spark, graph):
    probes = table(
        spark, "probe_pairs", [(1, 1, 4), (2, 3, 3), (3, None, 1), (4, 1, 9)]
    )
    result = adjacency.is_connected(graph(MIXED_EDGES), probes).drop("src", "dst")
    assert_rows(
        result,
        [
            (1, False, True, True),
            *((probe_id, False, False, False) for probe_id in (2, 3, 4)),
        ],
    )


@pytest.mark.parametrize(
    ("fraction", "n_kept"), [(0, 0), (0.019, 0), (0.02, 1), (0.29, 28), (1, 99)]
)
def test_edge_prefix_size(spark, fraction, n_kept):
    lines_df = spark.range(100).selectExpr("'soc' AS file_name", "id * 9000 AS line_no")
    assert_rows(
        edges.edge_prefix(lines_df, fraction),
        [("soc", 9000 * i) for i in range(n_kept)],
    )


def test_accepts_int_ids_and_extra_columns(spark):
    edges_df = spark.sql("SELECT 'x' AS note, 2 AS dst, 1 AS src")
    assert edges.clean_edges(edges_df).dtypes == [("src", "bigint"), ("dst", "bigint")]
    assert_rows(adjacency.degrees(edges_df), [(1, 0, 1, 1), (2, 1, 0, 1)])


def test_pagerank_step_drops_vertices_without_incoming_edges(graph):
    ranks = dict(ranking.pagerank_steps(graph(MIXED_EDGES)).collect())
    assert ranks == pytest.approx(
        {1: 1.425, 2: 0.716667, 3: 1.283333, 5: 0.575}, abs=1e-6
    )


def test_pagerank_steps_drop_all_vertices_of_path_graph(graph):
    assert ranking.pagerank_steps(graph([(1, 2), (2, 3)]), steps=3).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (MIXED_EDGES, {1: 0.710919, 2: 0.552854, 3: 1.019808, 4: 0.15, 5: 0.384963}),
        ([(1, 2), (2, 3), (3, 1)], {1: 1.0, 2: 1.0, 3: 1.0}),
        ([(1, 2), (2, 3)], {1: 0.15, 2: 0.2775, 3: 0.385875}),
    ],
    ids=["mixed", "ring", "chain"],
)
def test_pagerank_converges(graph, rows, expected):
    assert dict(ranking.pagerank(graph(rows)).collect()) == pytest.approx(
        expected, abs=1e-6
    )


def test_pagerank_warns_when_max_passes_is_reached(graph, caplog):
    with caplog.at_level(logging.WARNING, "edgeframe"):
        unconverged_ranks = ranking.pagerank(
            graph(MIXED_EDGES), digits=20, max_passes=3
        )
    assert "after 3 passes" in caplog.text
    assert_rows(
        unconverged_ranks, ranking.pagerank_passes(graph(MIXED_EDGES), 3).collect()
    )


@pytest.mark.parametrize("limit", [None, 2])
def test_rank_ties_are_broken_by_ascending_id(spark, limit):
    ranks = spark.sql("VALUES (7L, 1D), (9L, 2D), (-3L, 1D)").toDF("id", "rank")
    expected = [(1, 9, 2.0, 0.5), (2, -3, 1.0, 0.25), (3, 7, 1.0, 0.25)]
    assert ranking.rank_vertices(ranks, limit).collect() == expected[:limit]


@pytest.mark.parametrize(
    ("rows", "reciprocal", "count2"),
    [
        ([(1, 2), (1, 2)], [], [(1, 2)]),
        ([(1, 2), (1, 2), (2, 1)], [(1, 2)], []),
        ([(1, 1), (1, 1)], [], []),
    ],
    ids=["twice", "thrice", "double loop"],
)
def test_friend_rules(graph, rows, reciprocal, count2):
    assert_rows(friends.friend_pairs(graph(rows), "reciprocal"), reciprocal)
    assert_rows(friends.friend_pairs(graph(rows), "count2"), count2)


@pytest.mark.parametrize(("limit", "n_rows"), [(0, 6), (1, 5)])
def test_recommendations_exclude_only_existing_friends(graph, limit, n_rows):
    expected = [
        (1, 1, 4, 2, [2, 3]),
        (2, 1, 5, 1, [4]),
        (3, 1, 5, 1, [4]),
        (4, 1, 1, 2, [2, 3]),
        (5, 1, 2, 1, [4]),
        (5, 2, 3, 1, [4]),
    ]
    assert_rows(
        recommendations.recommend_friends(graph(FRIENDSHIPS), limit), expected[:n_rows]
    )


def test_weights_of_every_triangle_motif(graph):
    motifs = [
        ([(1, 2), (2, 3), (1, 3)], 1),
        ([(1, 2), (2, 3), (3, 1)], 1),
        ([(1, 2), (2, 1), (3, 1), (3, 2)], 2),
        ([(1, 2), (2, 1), (1, 3), (2, 3)], 2),
        ([(1, 2), (2, 1), (2, 3), (3, 1)], 2),
        ([*to_bidirectional_edges([(1, 2), (2, 3)]), (1, 3)], 4),
        (to_bidirectional_edges([(1, 2), (2, 3), (1, 3)]), 8),
    ]
    disjoint_triangles = graph(
        [
            (10 * n + src, 10 * n + dst)
            for n, (rows, _) in enumerate(motifs)
            for src, dst in rows
        ]
    )
    expected = [
        (10 * n + 1, 10 * n + 2, 10 * n + 3, float(weight))
        for n, (_, weight) in enumerate(motifs)
    ]
    assert_rows(triangles.triangle_weights(disjoint_triangles), expected)
    assert_rows(
        triangles.multigraph_triangle_weights(disjoint_triangles),
        [(row[:3], row[3]) for row in expected],
    )


def test_duplicates_and_self_loops_affect_only_multigraph_weights(graph):
    expected = [([1, 2, 3], 4.0), ([1, 3], 14 / 3), ([2, 3], 1.0), ([3], 2.0)]
    assert_rows(triangles.multigraph_triangle_weights(graph(MIXED_EDGES)), expected)
    assert_rows(triangles.triangle_count(graph(MIXED_EDGES), multigraph=True), [(4,)])
    assert_rows(triangles.triangle_weights(graph(MIXED_EDGES)), [(1, 2, 3, 2.0)])


@pytest.mark.parametrize(
    ("operator", "arguments"),
    [
        (adjacency.adjacency_lists, {"direction": "up"}),
        (adjacency.adjacency_chunks, {"chunk_size": 0}),
        (edges.edge_prefix, {"fraction": 1.5}),
        (friends.friend_pairs, {"rule": "any"}),
        (friends.similar_friend_circles, {"min_similarity": 0}),
        (ranking.pagerank, {"digits": 21}),
        (ranking.pagerank_steps, {"steps": 0}),
        (recommendations.recommend_friends, {"limit": -1}),
    ],
)
def test_rejects_invalid_arguments(graph, operator, arguments):
    with pytest.raises(ValueError):
        operator(graph(MIXED_EDGES), **arguments)


def test_multigraph_walks_and_closures(graph):
    edges = graph([(1, 2), (1, 2), (2, 3), (1, 3), (3, 3)])
    walks = [(1, 2, 3), (1, 2, 3), (1, 3, 3), (2, 3, 3), (3, 3, 3)]
    assert_rows(triangles.two_hop_paths(edges, multigraph=True), walks)
    closures = [(*walk, "transitive") for walk in walks] + [(3, 3, 3, "cyclic")]
    assert_rows(triangles.closed_triples(edges, multigraph=True), closures)
    assert_rows(
        triangles.walk_closure_audit(graph([(1, 1), (1, 1)])), [(1, 4, 8, 8, 0, 0, 0)]
    )


def test_follow_recommendations_cycles_and_tie_strength(graph):
    edges = graph([(1, 2), (1, 3), (2, 4), (3, 4), (3, 5), (4, 1)])
    assert_rows(
        recommendations.recommend_follows(edges, 1),
        [(1, 1, 4, 2), (2, 1, 1, 1), (3, 1, 1, 1), (4, 1, 2, 1)],
    )
    assert_rows(
        recommendations.also_followed(edges),
        [(2, 1, 3, 1), (3, 1, 2, 1), (4, 1, 5, 1), (5, 1, 4, 1)],
    )
    assert_rows(triangles.directed_cycles(edges), [(1, 2, 4), (1, 3, 4)])
    expected_strengths = [
        (1, 2, 1, 1 / 2),
        (1, 3, 1, 1 / 3),
        (1, 4, 2, 1.0),
        (2, 4, 1, 1 / 2),
        (3, 4, 1, 1 / 3),
        (3, 5, 0, 0.0),
    ]
    assert_rows(triangles.tie_strength(edges), expected_strengths)


def test_weighted_recommendations_use_adamic_adar_scores(graph):
    friendships = graph(
        to_bidirectional_edges([(1, 2), (2, 3), (1, 4), (4, 3), (4, 5)])
    )
    degree_2_weight = 1 / math.log(2)
    degree_3_weight = 1 / math.log(3)
    expected = [
        (1, 1, 3, 2, degree_2_weight + degree_3_weight),
        (1, 2, 5, 1, degree_3_weight),
        (2, 1, 4, 2, 2 * degree_2_weight),
        (3, 1, 1, 2, degree_2_weight + degree_3_weight),
        (3, 2, 5, 1, degree_3_weight),
        (4, 1, 2, 2, 2 * degree_2_weight),
        (5, 1, 1, 1, degree_3_weight),
        (5, 2, 3, 1, degree_3_weight),
    ]
    assert_rows(recommendations.recommend_friends_weighted(friendships), expected)


def test_pagerank_breaks_ties_between_candidates(graph):
    recommendations_df = recommendations.recommend_friends_by_rank(
        graph([*FRIENDSHIPS, (9, 3)]), rank_passes=1
    )
    assert_rows(
        recommendations_df.filter("id = 5").select("position", "candidate"),
        [(1, 3), (2, 2)],
    )


def test_topic_pagerank_scores_only_vertices_reachable_from_root(spark, graph):
    roots = table(spark, "topic_roots", [("chess", 1), ("chess", 99)])
    scores = topics.topic_pagerank(graph([(4, 1), (1, 2), (2, 3)]), roots, passes=2)
    assert_rows(
        scores,
        [("chess", 1, 0.15), ("chess", 2, 0.15 * 0.85), ("chess", 3, 0.85 * 0.85)],
    )


def test_hubs_and_authorities_single_iteration(graph):
    scores = ranking.hubs_and_authorities(
        graph([(1, 3), (1, 3), (1, 4), (2, 3)]), passes=1
    )
    expected = [(1, 1.0, 0.0), (2, 2 / 3, 0.0), (3, 0.0, 1.0), (4, 0.0, 0.5)]
    assert_rows(scores.select("id", "hub", "authority"), expected)


def test_similar_friend_circles_require_two_mutual_friends(graph):
    assert_rows(
        friends.similar_friend_circles(graph(FRIENDSHIPS)),
        [(1, 4, 2, 2 / 3), (2, 3, 2, 0.5)],
    )
