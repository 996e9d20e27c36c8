"""Articulation points (cut vertices) of the friendship graph.

A *block*, or biconnected component, is a maximal set of edges in which any two lie on a common cycle. Blocks are
computed from an arbitrary spanning tree, without a depth-first search (Tarjan and Vishkin, "An Efficient Parallel
Biconnectivity Algorithm", 1985).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.operators.components import connected_components
from edgeframe.operators.forests import (
    spanning_forest,
    subtree_min_max,
    euler_tour_subtrees,
)
from edgeframe.operators.friends import friend_graph
from edgeframe.operators.undirected import UndirectedGraph
from edgeframe.support.passes import sized_shuffle_partitions
from edgeframe.support.scratch import cleanup_scratch_tables, materialize
from edgeframe.support.skew import join_vertex_attributes


@cleanup_scratch_tables
def articulation_points(edges: DataFrame) -> DataFrame:
    """Return each ``id`` whose removal splits its friendship component of ``n_members`` into ``n_pieces`` components.

    ``n_cut_off`` counts the vertices left outside the largest resulting component. All values are exact.
    """
    graph = friend_graph(edges)
    with sized_shuffle_partitions(edges.sparkSession, graph.n_pairs):
        subtrees = _with_biconnected_components(
            graph, euler_tour_subtrees(spanning_forest(graph.pairs))
        )

    # Siblings in the same block stay connected; those in their parent's block stay connected to the rest of the tree.
    children = join_vertex_attributes(
        subtrees.dropna(subset="parent"),
        subtrees.select("id", "block"),
        ["parent"],
        graph.hot,
    )
    detached_children = children.filter(F.col("block") != F.col("block_parent"))
    subtree_size = F.shiftright(F.col("last") - F.col("first") + 1, 1)
    detached_components = detached_children.groupBy("parent", "n_members", "block").agg(
        F.sum(subtree_size).alias("size")
    )
    n_others = F.col("n_members") - 1
    n_remaining = n_others - F.sum("size")
    split_stats = detached_components.groupBy(
        F.col("parent").alias("id"), "n_members"
    ).agg(
        (F.count("*") + (n_remaining > 0).cast("long")).alias("n_pieces"),
        (n_others - F.greatest(n_remaining, F.max("size"))).alias("n_cut_off"),
    )
    return split_stats.filter(F.col("n_pieces") > 1)


def _with_biconnected_components(
    graph: UndirectedGraph, subtrees: DataFrame
) -> DataFrame:
    """Add the ``block`` of each vertex's parent edge to the output of ``euler_tour_subtrees``."""
    intervals = subtrees.select("id", "first", "last")
    edge_intervals = join_vertex_attributes(
        graph.pairs, intervals, ["a", "b"], graph.hot
    )
    cross_edges = edge_intervals.filter("last_a < first_b OR last_b < first_a").select(
        "a", "b"
    )

    neighbors_by_vertex = join_vertex_attributes(
        graph.arcs, intervals, ["neighbor"], graph.hot
    ).groupBy("id")
    neighbor_bounds = neighbors_by_vertex.agg(
        F.min("last_neighbor").alias("low"), F.max("last_neighbor").alias("high")
    )
    children = subtrees.join(
        subtree_min_max(materialize(subtrees.join(neighbor_bounds, "id"))), "id"
    )
    children_bypassing_parent = join_vertex_attributes(
        children, intervals, ["parent"], graph.hot
    ).filter("low < first_parent OR high > last_parent")

    auxiliary_edges = materialize(
        cross_edges.union(children_bypassing_parent.select("id", "parent")).toDF(
            "src", "dst"
        )
    )
    blocks = connected_components(auxiliary_edges).select(
        "id", F.col("component").alias("block")
    )
    return materialize(
        subtrees.join(blocks, "id", "left").withColumn(
            "block", F.coalesce("block", "id")
        )
    )
