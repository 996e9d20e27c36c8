"""Check that skew handling distributes hot keys across tasks and avoids hub expansion without changing results."""

import random
from collections import Counter
from itertools import accumulate

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edgeframe.operators import friends, recommendations, triangles, two_hops
from edgeframe.support.ordering import collect_sorted_lists, with_offsets
from edgeframe.support.settings import HOT_KEY_PAIRS, override_spark_conf
from edgeframe.support.skew import hot_keys, salted_join, skew_join
from tests.brute_force import Graph
from tests.comparing import assert_rows
from tests.made_up import to_bidirectional_edges, table

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_sampling_detects_hot_key(spark):
    df = spark.range(600_000).select(
        F.when(F.col("id") % 3 == 0, -7).otherwise(F.col("id")).alias("key")
    )
    assert hot_keys(df, "key") == [-7]


def test_salted_join_balances_partitions(spark, low_skew_limits):
    df = spark.range(3000).select(
        F.greatest(F.col("id") - 2700, F.lit(0)).alias("key"), "id"
    )
    lookup_df = spark.range(200).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    with override_spark_conf(
        spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": 16}
    ):
        joined = salted_join(df, lookup_df, ["key"], hot_keys(df, "key"), "left")
        assert largest_task_share(joined) < 0.3
        assert_rows(joined, df.join(lookup_df, "key", "left").collect())


def test_salted_join_balances_thousands_of_hot_keys(spark, low_skew_limits):
    df = spark.range(150_000).selectExpr("if(id % 3 = 0, 0, id % 3001) AS key", "id")
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": 400}):
        assert len(hot_keys(df, "key")) == 3_001
    with override_spark_conf(
        spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": 16}
    ):
        joined = salted_join(
            df, spark.range(3_001).toDF("key"), ["key"], hot_keys(df, "key")
        )
        assert largest_task_share(joined) < 1.5 / 16


def test_hub_friends_are_flagged_as_high_fanout(graph, low_skew_limits):
    star_graph = friends.friend_graph(
        graph(
            to_bidirectional_edges(
                [(-1, vertex) for vertex in range(30)] + [(100, 101)]
            )
        )
    )
    assert sorted(star_graph.far_reaching()) == list(range(-1, 30))


def test_skew_join_balances_many_to_many_join(spark, low_skew_limits):
    left = spark.range(150).select(
        F.greatest(F.col("id") - 120, F.lit(0)).alias("key"), "id"
    )
    right = left.filter("id % 2 = 0").toDF("key", "other")
    with override_spark_conf(
        spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": 16}
    ):
        assert largest_task_share(skew_join(left, right, "key")) < 0.2
        assert_rows(skew_join(left, right, "key"), left.join(right, "key").collect())


def test_offsets_and_sorted_lists_span_range_partitions(spark):
    df = spark.range(500).selectExpr(
        "if(id % 5 = 0, id % 3, 1) AS owner", "id AS value"
    )
    values_by_owner = {
        owner: [row.value for row in df.collect() if row.owner == owner]
        for owner in range(3)
    }
    expected = [
        (owner, value, offset)
        for owner, values in values_by_owner.items()
        for value, offset in zip(values, accumulate(values, initial=0))
    ]
    with override_spark_conf(spark, LARGE_DATA_CONF):
        assert_rows(with_offsets(df, ["owner"], ["value"], weight="value"), expected)
        assert_rows(
            collect_sorted_lists(df, ["owner"], hot=[1]), values_by_owner.items()
        )


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    seed=st.integers(),
    limit=st.integers(1, 4),
    entries_per_path=st.sampled_from([1_000, 1, 8]),
)
def test_top_candidates_are_independent_of_hub_selection(
    spark, graph, monkeypatch, seed, limit, entries_per_path
):
    rng = random.Random(seed)
    edges = to_bidirectional_edges(
        (int(rng.paretovariate(0.5)) % 150, rng.randrange(150)) for _ in range(500)
    )
    monkeypatch.setattr(two_hops, "_ENTRIES_PER_PATH", entries_per_path)
    monkeypatch.setattr(two_hops, "MAX_SHALLOW_DEPTH", 7)
    with override_spark_conf(spark, {HOT_KEY_PAIRS: 10}):
        assert_top_lists(graph, edges, limit)


def assert_top_lists(graph, edges, limit):
    reference_graph = Graph(edges)
    ranked_candidates = {
        vertex: sorted(
            (-n, candidate)
            for candidate, n in reference_graph.candidates(vertex).items()
        )
        for vertex in reference_graph.friends
    }
    expected = [
        (vertex, position, candidate, -n)
        for vertex, entries in ranked_candidates.items()
        for position, (n, candidate) in enumerate(entries[:limit], 1)
    ]
    hops = recommendations.friend_two_hops(friends.friend_graph(graph(edges)))
    assert_rows(two_hops.get_top_candidates(hops, limit), expected)
    counts = two_hops.count_candidates(hops).filter("n_candidates <> 0")
    assert_rows(
        counts,
        [
            (vertex, len(entries))
            for vertex, entries in ranked_candidates.items()
            if entries
        ],
    )


def test_top_candidates_with_many_overlapping_hubs(spark, graph):
    spokes = [
        (-hub, vertex)
        for hub in range(1, 101)
        for vertex in range(15 * hub, 15 * hub + 40 + hub % 7)
    ]
    with override_spark_conf(spark, {HOT_KEY_PAIRS: 1_000}):
        assert_top_lists(
            graph,
            to_bidirectional_edges(
                spokes + [(vertex, vertex * 7 % 1_500) for vertex in range(1_500)]
            ),
            3,
        )


def test_top_candidates_scale_to_star_graphs_with_billions_of_friend_pairs(spark):
    spokes = spark.range(600_000).selectExpr("-1 - id % 200 AS src", "id AS dst")
    hops = recommendations.friend_two_hops(
        friends.friend_graph(spokes.union(spokes.select("dst", "src")))
    )
    with override_spark_conf(spark, LARGE_DATA_CONF):
        matches_df = two_hops.get_top_candidates(hops, 1).selectExpr(
            "candidate = id % 200 + if(id < 200, 200, 0) AS expected"
        )
        assert_rows(matches_df.groupBy("expected").count(), [(True, 600_000)])


def test_operators_scale_to_hubs_with_billions_of_friend_pairs(spark):
    n = 120_000
    spokes = spark.range(n).select(
        F.explode(F.lit([-1, -2])).alias("src"), F.col("id").alias("dst")
    )
    edges = spokes.union(spokes.select("dst", "src"))

    recommendations_df = recommendations.recommend_friends(edges, limit=2).filter(
        F.col("id").isin(-1, 0, n - 1)
    )
    spoke_recommendations = [(0, 1, 1), (0, 2, 2), (n - 1, 1, 0), (n - 1, 2, 1)]
    assert_rows(
        recommendations_df,
        [
            (-1, 1, -2, n, list(range(n))),
            *((*row, 2, [-2, -1]) for row in spoke_recommendations),
        ],
    )

    counts = two_hops.count_candidates(
        recommendations.friend_two_hops(friends.friend_graph(edges))
    )
    assert_rows(counts.groupBy("n_candidates").count(), [(1, 2), (n - 1, n)])

    assert_rows(triangles.triangle_count(edges), [(0,)])
