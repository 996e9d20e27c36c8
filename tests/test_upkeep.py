"""Tests for persisted tables under late, repeated and interrupted updates."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from edgeframe.operators.ranking import pagerank_passes
from edgeframe.plans.resumable import ResumablePageRank
from edgeframe.queries import ranking
from edgeframe.queries.inputs import follow_edges
from edgeframe.sources.tables import read_table
from tests.comparing import assert_rows
from tests.made_up import MIXED_EDGES, START_TIME, table, write_rows


def make_edge_change(change_id, src, dst, op, hour):
    return (
        change_id,
        src,
        dst,
        op,
        START_TIME + timedelta(hours=hour),
        START_TIME + timedelta(days=3),
    )


BATCHES = [
    [
        make_edge_change(5, 1, 2, "remove", 9),
        make_edge_change(6, 3, 4, "add", 1),
        make_edge_change(1, 5, 6, "remove", 1),
    ],
    [
        make_edge_change(7, 1, 2, "add", 8),
        make_edge_change(2, 5, 6, "add", 1),
        make_edge_change(8, 1, None, "add", 1),
    ],
    [make_edge_change(9, 2, 3, "add", 2), make_edge_change(10, 7, 8, "mute", 2)],
]


def test_pagerank_resume_ignores_partially_written_snapshot(spark, graph, tmp_path):
    ResumablePageRank(spark, str(tmp_path)).run(graph(MIXED_EDGES), passes=2)
    committed_paths = set(tmp_path.glob("*/*/version=[12]/*"))
    # Simulate a partial write left by a crash during the third pass.
    write_rows(
        tmp_path / "ranks/snapshots/version=3/attempt=lost/part-0.parquet",
        "follow_edges",
        [(1, 2)],
    )

    resumed = ResumablePageRank(spark, str(tmp_path))
    assert resumed.finished_passes() == 2
    resumed.run(graph(MIXED_EDGES), passes=4)

    assert (
        committed_paths and set(tmp_path.glob("*/*/version=[12]/*")) == committed_paths
    )
    assert_rows(resumed.log().select("pass_no"), [(1,), (2,), (3,), (4,)])
    assert_rows(resumed.ranks(), pagerank_passes(graph(MIXED_EDGES), 4).collect())


def test_pagerank_resume_is_idempotent_and_expires_old_snapshots(
    spark, odd_dir, tmp_path
):
    log = ranking.pagerank_resume(spark, odd_dir, str(tmp_path)).collect()
    retained_paths = set(tmp_path.glob("ranks/snapshots/*/*"))
    assert {attempt.parent.name for attempt in retained_paths} == {
        "version=8",
        "version=20",
    }
    assert_rows(ranking.pagerank_resume(spark, odd_dir, str(tmp_path)), log)
    assert set(tmp_path.glob("ranks/snapshots/*/*")) == retained_paths
