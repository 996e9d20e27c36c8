"""Tests for the shuffles, scratch table writes and disk cleanup of iterative algorithms."""

import random
import time
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace

import pytest
from edgeframe.operators import ranking
from edgeframe.plans import jobs
from edgeframe.support.scratch import ScratchTable
from tests.comparing import assert_rows

CLIQUE = list(combinations(range(6), 2))


@pytest.fixture
def saved(monkeypatch):
    """Record the physical plan, columns and row count of each scratch table written."""
    original_init, writes = ScratchTable.__init__, []

    def recording_init(table, df, **metrics):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        original_init(table, df, **metrics)
        writes.append(SimpleNamespace(plan=plan, columns=df.columns, count=table.count))

    monkeypatch.setattr(ScratchTable, "__init__", recording_init)
    return writes


def list_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def assert_shuffles_cleaned_up(spark, initial_files):
    """Assert that at most two new shuffles remain (edge counting and caching). Poll because executors clean up asynchronously."""
    deadline = time.monotonic() + 5
    while (
        len(
            {
                file.name.split("_")[1]
                for file in list_shuffle_files(spark) - initial_files
            }
        )
        > 2
    ):
        assert time.monotonic() < deadline
        time.sleep(0.1)


def assert_no_shuffled_hash_join(writes):
    assert writes and not any("ShuffledHashJoin" in write.plan for write in writes)


def test_pagerank_job_avoids_shuffled_hash_join(graph, saved):
    assert jobs.analyze_graph(graph(CLIQUE), [jobs.PageRankJob()])[0].n_rows == 6
    assert_no_shuffled_hash_join(saved)


def test_pagerank_stops_at_first_converged_iteration(graph, saved):
    # Vertex 2 has rank 1.85 after one iteration. Its delta then decays by a factor of 0.85, falling below 0.1 in iteration 15.
    ranks = dict(ranking.pagerank(graph([(1, 2), (2, 3), (3, 2)]), digits=1).collect())
    rank_2 = rank_3 = 1.0
    for rank_1 in [1.0] + [0.15] * 14:
        rank_2, rank_3 = 0.15 + 0.85 * (rank_1 + rank_3), 0.15 + 0.85 * rank_2
    assert ranks == pytest.approx({1: 0.15, 2: rank_2, 3: rank_3}, abs=1e-12)
    assert_no_shuffled_hash_join(saved)


def test_ranking_cleans_up_intermediate_shuffle_files(spark, graph):
    initial_files = list_shuffle_files(spark)
    top_vertex_df = ranking.rank_vertices(ranking.pagerank(graph(CLIQUE)), limit=1)
    assert_shuffles_cleaned_up(spark, initial_files)
    assert top_vertex_df.first().id == 5


def test_pagerank_warm_starts_from_ranks_of_another_graph(spark, graph, saved):
    initial_ranks_df = spark.sql("VALUES (1L, 3D), (2L, NULL), (99L, 7D)").toDF(
        "id", "rank"
    )
    ranks_df = ranking.pagerank(
        graph([(1, 2), (2, 3), (3, 4)]), max_passes=1, start=initial_ranks_df
    )
    assert dict(ranks_df.collect()) == pytest.approx({1: 0.15, 2: 2.7, 3: 1.0, 4: 1.0})
    assert_no_shuffled_hash_join(saved)


def test_fixed_iteration_pagerank_weights_edges_by_multiplicity(graph, saved):
    ranks_df = ranking.pagerank_passes(graph([(1, 2)] * 300 + [(1, 3)] * 100), 1)
    assert dict(ranks_df.collect()) == pytest.approx({1: 0.15, 2: 0.7875, 3: 0.3625})
    assert_no_shuffled_hash_join(saved)


def test_hubs_and_authorities_computes_both_scores_without_shuffled_hash_join(
    graph, saved
):
    scores_df = ranking.hubs_and_authorities(graph([(1, 3), (2, 3), (2, 4)]), passes=1)
    assert_rows(
        scores_df, [(1, 2 / 3, 0.0), (2, 1.0, 0.0), (3, 0.0, 1.0), (4, 0.0, 0.5)]
    )
    assert_no_shuffled_hash_join(saved)
