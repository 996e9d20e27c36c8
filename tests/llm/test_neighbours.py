"""Tests for random projection forest search against brute-force k-nearest neighbours."""

import math

import numpy as np
import pytest

from edgeframe.llm.neighbours import (
    RandomProjectionForest,
    ForestConfig,
    nearest_neighbours,
)
from edgeframe.llm.queries import similar_embeddings
from edgeframe.support.frames import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import read_rows, with_conflicting_columns


def table(spark, rows):
    return create_dataframe(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_knn(rows, query_ids, k=5):
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector) for vec_id, vector in rows
    }
    for query_id in query_ids:
        ranked = sorted(
            (-float(unit_vectors[query_id] @ vector), vec_id)
            for vec_id, vector in unit_vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def assert_recall(result_df, rows, query_ids):
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_knn(rows, query_ids)
    }
    actual = {(row.query_id, row.vec_id): row.score for row in result_df.collect()}
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12) for pair in hits
    )


def test_recall_on_sample_data(spark, larger_sample_dir):
    rows = read_rows(larger_sample_dir, "embeddings", "vec_id", "embedding")
    result_df = similar_embeddings(spark, larger_sample_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert_recall(result_df, rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0])


def test_recall_on_skewed_data_larger_than_training_sample(spark, without_broadcasts):
    points = np.random.default_rng(0).normal(size=(3_000, 12))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = table(spark, rows)
    config = ForestConfig(n_trees=4, sample_rows=900, block_rows=100)
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, shape=config
    )
    assert_recall(result_df, rows, range(0, 3_000, 50))
    assert_rows(result_df.filter("query_id = 300"), brute_force_knn(rows, [300]))


def test_clustered_data_reaches_target_recall_with_few_leaves():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(400, 32)), 10, axis=0) + rng.normal(
        scale=0.2, size=(4_000, 32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    assert (
        RandomProjectionForest(points, n_trees=8, leaf_rows=8, seed=0).leaves_needed(
            points, 5, 0.95
        )
        <= 16
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 3.0]), (-4, [-1.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(table(spark, rows), "leaf", "score", "rank")
    assert_rows(
        nearest_neighbours(vectors_df, vectors_df),
        brute_force_knn(valid_rows, [1, 2, 3, -4]),
    )


def test_handles_empty_inputs(spark):
    single_row_df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    assert (
        nearest_neighbours(single_row_df, empty_df).collect()
        == nearest_neighbours(empty_df, single_row_df).collect()
        == []
    )
