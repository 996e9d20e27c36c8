"""Check that iterative ranking returns correct results within its shuffle and storage budgets."""

import numpy as np
import pytest

from edgeframe.operators import ranking, topics
from edgeframe.plans.jobs import PageRankJob, analyze_graph
from edgeframe.plans.resumable import ResumablePageRank
from edgeframe.support import blocks
from edgeframe.support.scratch import ScratchTable
from tests.comparing import assert_rows
from tests.costs import make_community_edges, measure_shuffle_bytes
from tests.made_up import HIGHEST, LOWEST


def compute_reference_pagerank(edges, passes, roots=None):
    """Return vertex IDs and their ranks initially and after each iteration, or topic scores if ``roots`` is given."""
    ids, endpoint_indices = np.unique(edges, return_inverse=True)
    src, dst = endpoint_indices.reshape(-1, 2).T
    history = [np.ones(len(ids)) if roots is None else np.isin(ids, roots) / len(roots)]
    for _ in range(passes):
        history.append(
            0.15 * history[0]
            + 0.85
            * np.bincount(dst, history[-1][src] / np.bincount(src)[src], len(ids))
        )
    return ids.tolist(), np.array(history)


@pytest.mark.parametrize(
    "values",
    [
        np.array([LOWEST, HIGHEST, -1, 0, 1]),
        np.int8([-128, 127, 0]),
        np.array([-1e300, 5e-324, 0.0, 0.1]),
        np.zeros(0),
    ],
)
def test_array_compression_is_lossless(values):
    values = np.tile(values, 100)
    np.testing.assert_array_equal(
        blocks.decompress_array(*blocks.compress_array(values)), values, strict=True
    )


def test_edges_are_shuffled_to_blocks_as_compressed_columns(spark, graph):
    edges = make_community_edges(1, 3_000, 30)
    edges += edges[:1_000]
    ids, history = compute_reference_pagerank(edges, 1)
    ranks, n_bytes = measure_shuffle_bytes(
        spark, lambda: ranking.pagerank_passes(graph(edges), 1).collect()
    )
    assert_rows(ranks, zip(ids, history[-1]))
    assert n_bytes / len(edges) < 20


def test_pagerank_converges_within_shuffle_budget(spark, graph):
    edges = make_community_edges(1, 20_000, 2)
    ids, history = compute_reference_pagerank(edges, 60)
    n_iterations = 1 + np.argmax(np.abs(np.diff(history, axis=0)).max(axis=1) < 1e-8)
    ranks, n_bytes = measure_shuffle_bytes(
        spark, lambda: ranking.pagerank(graph(edges)).collect()
    )
    assert dict(ranks) == pytest.approx(
        dict(zip(ids, history[n_iterations])), rel=1e-12
    )
    assert n_bytes / len(ids) / n_iterations < 14


def test_pagerank_job_converges_within_shuffle_budget(spark, graph):
    (report,), n_bytes = measure_shuffle_bytes(
        spark,
        lambda: analyze_graph(
            graph(make_community_edges(1, 20_000, 2)), [PageRankJob()]
        ),
    )
    assert report.n_rows == 20_000
    assert n_bytes / 20_000 < 580


def test_topic_pagerank_stays_within_shuffle_budget(spark, graph):
    edges = make_community_edges(1, 5_000, 4)
    ids, history = compute_reference_pagerank(edges, 20, roots=[edges[0][0]])
    roots = spark.sql(f"SELECT 'chess' AS topic, {edges[0][0]}L AS vertex_id")
    scores, n_bytes = measure_shuffle_bytes(
        spark, lambda: topics.topic_pagerank(graph(edges), roots).collect()
    )
    assert_rows(
        scores,
        [
            ("chess", vertex, score)
            for vertex, score in zip(ids, history[-1])
            if score > 0
        ],
    )
    assert n_bytes / len(ids) / 20 < 20


def test_resumable_pagerank_stays_within_shuffle_budget(spark, graph, tmp_path):
    edges = make_community_edges(1, 5_000, 10)
    ids, history = compute_reference_pagerank(edges, 4)
    deltas = np.abs(np.diff(history, axis=0))
    job = ResumablePageRank(spark, str(tmp_path))
    _, n_bytes = measure_shuffle_bytes(spark, lambda: job.run(graph(edges), passes=4))
    assert_rows(
        job.log(),
        zip(
            range(1, 5), deltas.max(axis=1), deltas.sum(axis=1), history[1:].sum(axis=1)
        ),
    )
    assert n_bytes / len(ids) / 4 < 100


@pytest.mark.parametrize("n_bits", [1, 9, 17, 25, 33, 41, 49, 57, 62, 80])
def test_fixed_point_compression_is_lossless(n_bits):
    unit = 2.0**-53
    values = (
        np.rint(np.random.default_rng(0).standard_cauchy(5_000) * 2.0**n_bits) * unit
    )
    values[1:10] = [
        np.nan,
        np.inf,
        -np.inf,
        1e300,
        -1e300,
        5e-324,
        unit / 3,
        1024,
        -1024,
    ]
    np.testing.assert_array_equal(
        blocks.decompress_array(*blocks.compress_array(values, unit)),
        values,
        strict=True,
    )


def test_rank_blocks_use_under_eight_bytes_per_edge(graph):
    edges = make_community_edges(1, 20_000, 3)
    with ranking.rank_blocks(graph(edges)) as edge_blocks:
        n_bytes = edge_blocks.packed.selectExpr("sum(length(content))").first()[0]
    assert n_bytes / len(edges) < 8


def test_converged_ranks_are_not_checkpointed_again(graph, monkeypatch):
    # The sink vertices converge after two iterations, while the separate two-vertex cycle takes over 100.
    rng = np.random.default_rng(0)
    edges = [
        *zip(
            rng.integers(10, 1_000, 30_000).tolist(),
            rng.integers(-5_000, 0, 30_000).tolist(),
        )
    ]
    edges += [(1, 2), (2, 3), (3, 2)]
    original_init = ScratchTable.__init__
    checkpoint_sizes = []

    def init_and_record_size(table, df, **metrics):
        original_init(table, df, **metrics)
        if "active" in metrics:
            checkpoint_sizes.append(
                table.rows.selectExpr("sum(length(content))").first()[0]
            )

    monkeypatch.setattr(ScratchTable, "__init__", init_and_record_size)
    ids, history = compute_reference_pagerank(edges, 21)
    ranks = ranking.pagerank(graph(edges), max_passes=21).collect()
    assert dict(ranks) == pytest.approx(dict(zip(ids, history[-1])), rel=1e-12)
    assert max(checkpoint_sizes[1:]) < checkpoint_sizes[0] / 4
