"""Friend and follow recommendations.

A *candidate* is someone who has a mutual friend with a user but is not already their friend. A one-way edge does not
exclude a candidate. All top-k results are exact, with ties broken by ascending id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.pairs import explode_structs, named_struct
from edgeframe.operators.changes import adds
from edgeframe.operators.edges import BIDIRECTIONAL, UPWARD, links, pair_directions
from edgeframe.operators.friends import (
    FriendRule,
    candidate_pairs,
    friend_graph,
    mutual_friends,
)
from edgeframe.operators.ranking import pagerank_passes
from edgeframe.operators.triangles import count_triangles_by_edge
from edgeframe.operators.two_hops import (
    CandidateScoring,
    TwoHopPaths,
    get_top_candidates,
)
from edgeframe.operators.undirected import UndirectedGraph, arcs
from edgeframe.support.ordering import collect_sorted_lists, top_per_group, with_offsets
from edgeframe.support.scratch import ScratchTable, cleanup_scratch_tables, materialize


def friend_two_hops(
    graph: UndirectedGraph, source_arcs: DataFrame | None = None
) -> TwoHopPaths:
    """Return the two-hop paths to candidates, for all users or only those whose friendships are in ``source_arcs``."""
    first_hop = graph.arcs if source_arcs is None else source_arcs
    second_hop = graph.arcs.toDF("via", "candidate")
    return TwoHopPaths(
        first_hop.toDF("id", "via"), second_hop, first_hop.toDF("id", "candidate")
    )


def _top_friend_candidates(
    graph: UndirectedGraph, limit: int, scoring: CandidateScoring = CandidateScoring()
) -> DataFrame:
    return get_top_candidates(friend_two_hops(graph), limit, scoring).withColumnRenamed(
        "n_paths", "n_mutual"
    )


def _top_candidates_with_mutual_friends(
    graph: UndirectedGraph, limit: int
) -> DataFrame:
    """Return the top candidates with the mutual friends on their paths. Only pairs that share a hub need a lookup."""
    candidates = get_top_candidates(friend_two_hops(graph), limit, with_vias=True)
    is_incomplete = F.size("mutual") < F.col("n_mutual")
    candidates = ScratchTable(
        candidates.withColumnsRenamed({"n_paths": "n_mutual", "vias": "mutual"}),
        any=F.bool_or(is_incomplete),
    )
    if not candidates.metrics["any"]:
        return candidates.rows
    recomputed = mutual_friends(
        graph,
        candidates.rows.filter(is_incomplete).drop("n_mutual", "mutual"),
        "id",
        "candidate",
    )
    return candidates.rows.filter(~is_incomplete).unionByName(recomputed)


def _validate_limit(limit: int) -> None:
    if limit < 0:
        raise ValueError(f"limit must be 0 (all) or more, not {limit}")


@cleanup_scratch_tables
def recommend_friends(
    edges: DataFrame, limit: int = 0, rule: FriendRule = "reciprocal"
) -> DataFrame:
    """Return ``id``, ``position``, ``candidate``, ``n_mutual`` and ``mutual``, ranked by most mutual friends.

    Keeps ``limit`` candidates per user, or all if it is 0. With a limit, candidates are ranked on counts alone and
    mutual friends are listed only for the top candidates.
    """
    _validate_limit(limit)
    graph = friend_graph(edges, rule)
    if limit:
        ranked = _top_candidates_with_mutual_friends(graph, limit)
    else:
        candidates = arcs(candidate_pairs(graph), "id", "candidate")
        indexed = with_offsets(candidates, ["id"], [F.desc("n_mutual"), "candidate"])
        ranked = indexed.withColumn("position", F.col("offset") + 1)
    return ranked.select("id", "position", "candidate", "n_mutual", "mutual")


def recommendation_lists(
    edges: DataFrame, limit: int = 0, rule: FriendRule = "reciprocal"
) -> DataFrame:
    """Return ``recommend_friends`` as one row per user: ``id`` and a ``recommendations`` array sorted by position."""
    _validate_limit(limit)
    if limit:
        candidates = recommend_friends(edges, limit, rule)
        hot_ids = []
    else:
        graph = friend_graph(edges, rule)
        candidates = arcs(candidate_pairs(graph), "id", "candidate")
        hot_ids = graph.far_reaching()
    entry = named_struct(
        negated_count=-F.col("n_mutual"), candidate="candidate", mutual="mutual"
    )
    sorted_lists = collect_sorted_lists(
        candidates.select("id", entry.alias("entries")), ["id"], hot_ids
    )
    recommendations = F.transform(
        "entries",
        lambda x: named_struct(
            candidate=x.candidate, n_mutual=-x.negated_count, mutual=x.mutual
        ),
    )
    return sorted_lists.select("id", recommendations.alias("recommendations"))


@cleanup_scratch_tables
def recommend_friends_weighted(edges: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top candidates by Adamic-Adar ``score``, where a mutual friend of degree n contributes 1 / ln(n)."""
    scoring = CandidateScoring(
        weight=lambda n_friends: F.try_divide(F.lit(1.0), F.ln(n_friends))
    )
    return _top_friend_candidates(friend_graph(edges), limit, scoring)


@cleanup_scratch_tables
def recommend_friends_by_rank(
    edges: DataFrame, limit: int = 5, rank_passes: int = 10
) -> DataFrame:
    """Return the top candidates by mutual friend count, breaking ties by higher ``candidate_rank`` (PageRank)."""
    scoring = CandidateScoring(
        priority=pagerank_passes(edges, rank_passes).toDF("candidate", "priority")
    )
    return _top_friend_candidates(
        friend_graph(edges), limit, scoring
    ).withColumnRenamed("priority", "candidate_rank")


@cleanup_scratch_tables
def recommend_follows(edges: DataFrame, limit: int = 10) -> DataFrame:
    """Recommend accounts each ``id`` does not follow, ranked by how many of its followees follow them (``n_paths``)."""
    follows = materialize(links(edges))
    paths = TwoHopPaths(
        follows.toDF("id", "via"),
        follows.toDF("via", "candidate"),
        follows.toDF("id", "candidate"),
    )
    return get_top_candidates(paths, limit)


def recommend_follow_backs(edges: DataFrame, limit: int = 5) -> DataFrame:
    """Recommend followers for each ``id`` to follow back, ranked by common neighbour count (``n_common``).

    Following back would create a friendship. Followers with no common neighbours are excluded.
    """
    graph = UndirectedGraph(pair_directions(edges))
    one_way_pairs = graph.pairs.filter(F.col("ways") != BIDIRECTIONAL).join(
        count_triangles_by_edge(graph), ["a", "b"]
    )
    reverse_edge = F.when(
        F.col("ways") == UPWARD, named_struct(id="b", candidate="a")
    ).otherwise(named_struct(id="a", candidate="b"))
    top_candidates = top_per_group(
        one_way_pairs.select(explode_structs(reverse_edge), "n_common"),
        ["id"],
        [F.desc("n_common"), "candidate"],
        limit,
    )
    return top_candidates.select("id", "position", "candidate", "n_common")


@cleanup_scratch_tables
def also_followed(edges: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top co-followed accounts (``other_id``) per ``id``, ranked by common follower count (``n_common``)."""
    follows = materialize(links(edges))
    no_exclusions = follows.toDF("id", "candidate").limit(0)
    top_candidates = get_top_candidates(
        TwoHopPaths(
            follows.toDF("via", "id"), follows.toDF("via", "candidate"), no_exclusions
        ),
        limit,
    )
    return top_candidates.toDF("id", "position", "other_id", "n_common")


@cleanup_scratch_tables
def recommendation_hit_rate(
    edges: DataFrame, changes: DataFrame, limit: int = 10
) -> DataFrame:
    """Compute the hit rate of friend recommendations per ``position``. A hit is a matching follow in ``changes``."""
    added_follows = (
        adds(changes)
        .select("src", "dst")
        .distinct()
        .toDF("id", "candidate")
        .withColumn("hit", F.lit(True))
    )
    recommendations = _top_friend_candidates(friend_graph(edges), limit).join(
        added_follows, ["id", "candidate"], "left"
    )
    totals = recommendations.groupBy("position").agg(
        F.count("*").alias("n_offers"), F.count("hit").alias("n_hits")
    )
    return totals.withColumn("hit_rate", F.col("n_hits") / F.col("n_offers"))
