"""Friendships, mutual friends and friend list similarity."""

from fractions import Fraction
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.pairs import precedes_by_degree, ordered_pair
from edgeframe.operators.edges import (
    BIDIRECTIONAL,
    pair_counts,
    pair_directions,
    drop_self_loops,
)
from edgeframe.operators.undirected import (
    UndirectedGraph,
    join_probe_results,
    get_probe_pairs,
)
from edgeframe.support.ordering import collect_sorted_lists, with_list_offsets
from edgeframe.support.scratch import cleanup_scratch_tables, materialize
from edgeframe.support.skew import join_vertex_attributes, salted_join, skew_join

FriendRule = Literal["reciprocal", "count2"]


def validate_rule(rule: str) -> None:
    """Raise ``ValueError`` if ``rule`` is not a supported friendship rule."""
    if rule not in get_args(FriendRule):
        raise ValueError(f"rule must be 'reciprocal' or 'count2', not {rule!r}")


def friend_pairs(edges: DataFrame, rule: FriendRule = "reciprocal") -> DataFrame:
    """Return friendships as pairs ``a < b``.

    'reciprocal' requires at least one edge in each direction. 'count2', the rule used by the text jobs, requires
    exactly two edges, regardless of direction. The rules are equivalent on a graph without duplicate edges.
    """
    validate_rule(rule)
    if rule == "reciprocal":
        return (
            pair_directions(edges)
            .filter(F.col("ways") == BIDIRECTIONAL)
            .select("a", "b")
        )
    return (
        pair_counts(drop_self_loops(edges))
        .filter(F.col("n_edges") == 2)
        .select("a", "b")
    )


def friend_graph(edges: DataFrame, rule: FriendRule = "reciprocal") -> UndirectedGraph:
    """Build the undirected friendship graph, computing its pairs only once."""
    return UndirectedGraph(friend_pairs(edges, rule))


def friend_lists(edges: DataFrame, rule: FriendRule = "reciprocal") -> DataFrame:
    """Return ``id`` and its ``friends`` in ascending order for each vertex with at least one friend."""
    graph = friend_graph(edges, rule)
    return collect_sorted_lists(graph.arcs.toDF("id", "friends"), ["id"], graph.hot)


def enumerate_mutual_friends(
    graph: UndirectedGraph, about_friend: DataFrame | None = None
) -> DataFrame:
    """Return one row per pair ``a < b`` and mutual friend ``id``, with that friend's columns from ``about_friend``.

    The output size is quadratic in each vertex's degree, so this is intended for results that list all such pairs.
    """
    left = graph.arcs.toDF("id", "a")
    right = graph.arcs.toDF("id", "b")
    if about_friend is not None:
        left = salted_join(left, about_friend, ["id"], graph.hot)
    return skew_join(left, right, "id", graph.crowded).filter(F.col("a") < F.col("b"))


def mutual_friends(
    graph: UndirectedGraph, pairs: DataFrame, left_col: str = "a", right_col: str = "b"
) -> DataFrame:
    """Return the ``pairs`` that share a friend, with ``n_mutual`` and ``mutual``. Input rows must be distinct."""
    return _collect_mutual_friends(
        graph, graph.shared_neighbors(pairs, left_col, right_col), left_col, right_col
    )


def _collect_mutual_friends(
    graph: UndirectedGraph, df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    group_cols = df.drop("shared").columns
    mutual_lists = collect_sorted_lists(
        df,
        [left_col, right_col],
        graph.hot,
        also_by=[name for name in group_cols if name not in (left_col, right_col)],
    )
    return mutual_lists.select(
        *group_cols,
        F.size("shared").cast("long").alias("n_mutual"),
        F.col("shared").alias("mutual"),
    )


def candidate_pairs(graph: UndirectedGraph) -> DataFrame:
    """Compute ``friend_candidates`` from an existing friendship graph."""
    mutual_lists = _collect_mutual_friends(
        graph,
        enumerate_mutual_friends(graph).withColumnRenamed("id", "shared"),
        "a",
        "b",
    )
    return mutual_lists.join(graph.pairs, ["a", "b"], "left_anti")


def friend_candidates(edges: DataFrame, rule: FriendRule = "reciprocal") -> DataFrame:
    """Return all pairs ``a < b`` that share a friend but are not friends, with ``n_mutual`` and ``mutual``."""
    return candidate_pairs(friend_graph(edges, rule))


@cleanup_scratch_tables
def mutual_friends_lookup(edges: DataFrame, probes: DataFrame) -> DataFrame:
    """Return ``probe_id``, ``are_friends``, ``n_mutual`` and ``mutual`` per probe. Duplicates are computed once."""
    graph = friend_graph(edges)
    probe_pairs = get_probe_pairs(probes)
    friendships = graph.pairs.join(probe_pairs, ["a", "b"], "left_semi").withColumn(
        "are_friends", F.lit(True)
    )
    results = mutual_friends(graph, probe_pairs).join(friendships, ["a", "b"], "full")
    return join_probe_results(probes, results).select(
        "probe_id",
        F.col("are_friends").isNotNull().alias("are_friends"),
        F.zeroifnull("n_mutual").alias("n_mutual"),
        F.coalesce("mutual", F.array()).alias("mutual"),
    )


@cleanup_scratch_tables
def similar_friend_circles(
    edges: DataFrame, min_similarity: float = 0.5, min_mutual: int = 2
) -> DataFrame:
    """Return all pairs ``a < b`` with ``n_mutual >= min_mutual`` and Jaccard ``similarity >= min_similarity``.

    Prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008) finds every match
    without comparing all pairs. With friends sorted by ascending degree, two lists that share k friends must share one
    before the last k - 1 entries of either list, which keeps the hubs at the end of each list out of the join.
    """
    if not 0 < min_similarity <= 1 or min_mutual < 1:
        raise ValueError(
            "min_similarity must lie in (0, 1] and min_mutual must be positive"
        )
    threshold = Fraction(str(min_similarity))
    graph = friend_graph(edges)
    arcs_with_degrees = join_vertex_attributes(
        graph.arcs, graph.degrees, ["id", "neighbor"], graph.hot
    ).filter(F.col("degree_id") >= min_mutual)
    ranked_arcs = materialize(
        with_list_offsets(
            arcs_with_degrees, ["id"], ["degree_neighbor", "neighbor"], graph.hot
        )
    )

    def meets_thresholds(overlap: Column, min_ratio: Fraction, total: Column) -> Column:
        return (overlap >= min_mutual) & (
            overlap * min_ratio.denominator >= total * min_ratio.numerator
        )

    def get_prefixes(side: str, min_ratio: Fraction) -> DataFrame:
        prefixes = ranked_arcs.filter(
            meets_thresholds(
                F.col("degree_id") - F.col("offset"), min_ratio, F.col("degree_id")
            )
        )
        return prefixes.select("neighbor", "id", "degree_id").toDF(
            "neighbor", side, f"degree_{side}"
        )

    prefix_matches = skew_join(
        get_prefixes("smaller", 2 * threshold / (1 + threshold)),
        get_prefixes("larger", threshold),
        "neighbor",
    )
    has_similar_size = meets_thresholds(
        F.col("degree_smaller"), threshold, F.col("degree_larger")
    )
    n_friends = (F.col("degree_smaller") + F.col("degree_larger")).alias("n_friends")
    candidates = prefix_matches.filter(
        precedes_by_degree("smaller", "larger") & has_similar_size
    )
    candidates = candidates.select(
        *ordered_pair("smaller", "larger"), n_friends
    ).distinct()

    mutual_counts = (
        graph.shared_neighbors(candidates)
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_mutual"))
    )
    n_mutual = F.col("n_mutual")
    union_size = F.col("n_friends") - n_mutual
    similar_pairs = mutual_counts.filter(
        meets_thresholds(n_mutual, threshold, union_size)
    )
    return similar_pairs.select(
        "a", "b", "n_mutual", (n_mutual / union_size).alias("similarity")
    )
