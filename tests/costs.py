"""Helpers for measuring shuffle volume and generating synthetic graphs to measure it on."""

import random

from edgeframe.support.settings import override_spark_conf

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": -1}


def measure_shuffle_bytes(spark, action):
    """Run ``action()`` with automatic broadcast joins disabled and return its result and shuffle bytes written."""
    spark_context = spark._jsc.sc()

    def get_total_shuffle_bytes():
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    with override_spark_conf(spark, NO_BROADCAST_CONFIG):
        result = action()
    return result, get_total_shuffle_bytes() - bytes_before


def make_community_edges(n_communities, community_size, out_degree):
    """Generate disjoint communities with random ids, where each vertex follows up to ``out_degree`` other members."""
    rng = random.Random(0)
    vertex_ids = rng.sample(range(10_000_000), n_communities * community_size)
    communities = (
        vertex_ids[start : start + community_size]
        for start in range(0, len(vertex_ids), community_size)
    )
    return [
        (src, dst)
        for ids in communities
        for src in ids
        for dst in rng.sample(ids, out_degree)
        if src != dst
    ]
