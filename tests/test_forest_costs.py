"""Tests that the per-vertex shuffle cost of an Euler tour does not grow with tree depth."""

from edgeframe.operators.forests import euler_tour_subtrees
from tests.comparing import assert_rows
from tests.costs import measure_shuffle_bytes


def test_euler_tour_of_deep_tree_has_bounded_shuffle_per_vertex(spark):
    n_vertices = 30_000
    edges_df = spark.range(1, n_vertices).selectExpr("id", "id - 1 AS a", "id AS b")
    subtrees_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: euler_tour_subtrees(edges_df)
    )
    sizes_df = subtrees_df.selectExpr("id", "parent", "(last - first + 1) div 2")
    assert_rows(
        sizes_df,
        [
            (vertex, vertex - 1 if vertex else None, n_vertices - vertex)
            for vertex in range(n_vertices)
        ],
    )
    assert shuffle_bytes / n_vertices < 650
