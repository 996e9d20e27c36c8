"""Top-k recommendations stay exact when paths are shuffled as compressed columns."""

from collections import Counter, defaultdict

from edgeframe.operators import recommendations
from edgeframe.support.skew import find_skewed_join_keys
from tests.brute_force import Graph
from tests.costs import make_community_edges, measure_shuffle_bytes


def rank_top_ten(paths):
    negated_counts = defaultdict(Counter)
    for vertex, candidate in paths:
        negated_counts[vertex][candidate] -= 1
    ranked = {
        vertex: sorted(zip(counts.values(), counts))[:10]
        for vertex, counts in negated_counts.items()
    }
    return sorted(
        (vertex, rank, dst, -n)
        for vertex, top in ranked.items()
        for rank, (n, dst) in enumerate(top, 1)
    )


def test_recommend_follows_stays_within_shuffle_budget(spark, graph):
    rows = make_community_edges(1, 2_000, 15)
    followed = Graph(rows).followed
    paths = [
        (src, dst)
        for src, via in rows
        for dst in followed[via]
        if dst != src and dst not in followed[src]
    ]
    result, n_bytes = measure_shuffle_bytes(
        spark, lambda: recommendations.recommend_follows(graph(rows)).collect()
    )
    assert sorted(result) == rank_top_ten(paths)
    assert n_bytes / len(paths) < 7


def test_also_followed_stays_within_shuffle_budget(spark, graph):
    rows = make_community_edges(1, 2_000, 15)
    followed = Graph(rows).followed
    paths = [
        (dst, other) for src, dst in rows for other in followed[src] if other != dst
    ]
    result, n_bytes = measure_shuffle_bytes(
        spark, lambda: recommendations.also_followed(graph(rows)).collect()
    )
    assert sorted(result) == rank_top_ten(paths)
    assert n_bytes / len(paths) < 7


def test_recommend_friends_gets_mutual_friends_from_adjacency_lists(spark, graph):
    rows = make_community_edges(1, 2_000, 8)
    rows += [(dst, src) for src, dst in rows]
    friends = Graph(rows).friends
    result, n_bytes = measure_shuffle_bytes(
        spark, lambda: recommendations.recommend_friends(graph(rows), limit=5).collect()
    )
    assert len(result) == 10_000
    assert all(
        row.mutual == sorted(friends[row.id] & friends[row.candidate]) for row in result
    )
    assert n_bytes / len(rows) < 200


def test_finds_skewed_join_keys_without_shuffling_every_key(spark):
    hops_df = spark.range(200_000).selectExpr("if(id < 708, 7, xxhash64(id)) AS via")
    result, n_bytes = measure_shuffle_bytes(
        spark, lambda: find_skewed_join_keys(hops_df, hops_df, "via").rows.collect()
    )
    assert result == [(7, 708, 708)]
    assert n_bytes / 200_000 < 3


def test_recommend_friends_gets_mutual_friends_from_paths(spark, graph):
    rows = make_community_edges(1, 5_000, 2)
    rows += [(dst, src) for src, dst in rows]
    friends = Graph(rows).friends
    result, n_bytes = measure_shuffle_bytes(
        spark, lambda: recommendations.recommend_friends(graph(rows), limit=5).collect()
    )
    assert result and all(
        row.mutual == sorted(friends[row.id] & friends[row.candidate]) for row in result
    )
    assert n_bytes / len(rows) < 90
