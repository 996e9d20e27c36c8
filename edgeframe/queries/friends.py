"""Friendship queries, and friend and follow recommendations."""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.operators import friends, recommendations
from edgeframe.queries.inputs import CHANGE_CTES, GRAPH_CTES, follow_edges
from edgeframe.queries.ranking import pagerank_ctes
from edgeframe.queries.triangles import TIE_STRENGTH_SQL
from edgeframe.sources.tables import read_table


def two_edge_friends_sql(edges: str) -> str:
    """Build SQL selecting ``id`` and ``friend`` for vertex pairs connected by exactly two edges."""
    return f"""
    SELECT id, friend FROM (SELECT src AS id, dst AS friend FROM {edges} UNION ALL SELECT dst, src FROM {edges})
    WHERE id <> friend GROUP BY ALL HAVING count(*) = 2"""


def recommendations_sql(friends_table: str) -> str:
    """Build SQL ranking each account's candidates by mutual friend count, from a table of ``id`` and ``friend``."""
    return f"""
    SELECT x.id, row_number() OVER (PARTITION BY x.id ORDER BY count(*) DESC, y.id) AS position, y.id AS candidate,
           count(*) AS n_mutual, list(x.friend ORDER BY x.friend) AS mutual
    FROM {friends_table} x JOIN {friends_table} y ON x.friend = y.friend AND x.id <> y.id
    ANTI JOIN {friends_table} known ON known.id = x.id AND known.friend = y.id
    GROUP BY x.id, y.id"""


def recommendation_lists_sql(friends_table: str) -> str:
    """Build SQL aggregating the rows of ``recommendations_sql`` into one list per account."""
    return f"""
    SELECT id, list(struct_pack(candidate, n_mutual, mutual) ORDER BY position) AS recommendations
    FROM ({recommendations_sql(friends_table)}) GROUP BY id"""


RECOMMENDATION_CTES = f"""{GRAPH_CTES},
offers AS ({recommendations_sql("friends")}),
circles AS (SELECT id, count(*) AS n_friends, list(friend ORDER BY friend) AS members FROM friends GROUP BY id)"""


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of accounts that follow each other."""
    return friends.friend_pairs(follow_edges(spark, data_dir))


FRIEND_PAIRS_SQL = (
    f"WITH {GRAPH_CTES} SELECT id AS a, friend AS b FROM friends WHERE id < friend"
)


def two_edge_friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs connected by exactly two edge rows, the friendship rule used by the text jobs."""
    return friends.friend_pairs(follow_edges(spark, data_dir), rule="count2")


TWO_EDGE_FRIEND_PAIRS_SQL = f"""WITH {GRAPH_CTES}
SELECT id AS a, friend AS b FROM ({two_edge_friends_sql("edges")}) WHERE id < friend"""


def friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's friend list."""
    return friends.friend_lists(follow_edges(spark, data_dir))


FRIEND_LISTS_SQL = (
    f"WITH {RECOMMENDATION_CTES} SELECT id, members AS friends FROM circles"
)


def friend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-friend pairs that share a friend, along with their mutual friends."""
    return friends.friend_candidates(follow_edges(spark, data_dir))


FRIEND_CANDIDATES_SQL = f"""WITH {RECOMMENDATION_CTES}
SELECT id AS a, candidate AS b, n_mutual, mutual FROM offers WHERE id < candidate"""


def recommend_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five friend recommendations per account, with the mutual friends for each."""
    return recommendations.recommend_friends(follow_edges(spark, data_dir), limit=5)


RECOMMEND_FRIENDS_SQL = (
    f"WITH {RECOMMENDATION_CTES} SELECT * FROM offers WHERE position <= 5"
)


def recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all friend candidates as one ranked list per account."""
    return recommendations.recommendation_lists(follow_edges(spark, data_dir))


RECOMMENDATION_LISTS_SQL = f"WITH {GRAPH_CTES} {recommendation_lists_sql('friends')}"


def recommend_friends_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten friends per account by Adamic-Adar score, which down-weights high-degree mutual friends."""
    return recommendations.recommend_friends_weighted(
        follow_edges(spark, data_dir), limit=10
    )


RECOMMEND_FRIENDS_WEIGHTED_SQL = f"""WITH {RECOMMENDATION_CTES},
scored AS (
    SELECT o.id, candidate, n_mutual, sum(1 / ln(n_friends)) AS score
    FROM (SELECT id, candidate, n_mutual, unnest(mutual) AS via FROM offers) o JOIN circles ON circles.id = via
    GROUP BY ALL
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(score, 9) DESC, candidate) AS position,
       candidate, n_mutual, score
FROM scored QUALIFY position <= 10"""


def recommend_friends_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five friends per account by mutual friend count, breaking ties by highest PageRank."""
    return recommendations.recommend_friends_by_rank(
        follow_edges(spark, data_dir), limit=5, rank_passes=10
    )


RECOMMEND_FRIENDS_BY_RANK_SQL = f"""WITH RECURSIVE {RECOMMENDATION_CTES}, {pagerank_ctes("edges", 10)},
ranked AS (
    SELECT o.id, candidate, n_mutual, rank AS candidate_rank
    FROM offers o JOIN edges_passes p ON p.id = candidate AND pass_no = 10
)
SELECT id,
       row_number() OVER (PARTITION BY id ORDER BY n_mutual DESC, round(candidate_rank, 9) DESC, candidate) AS position,
       candidate, n_mutual, candidate_rank
FROM ranked QUALIFY position <= 5"""


def recommend_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten new accounts for each account to follow, ranked by number of two-hop paths."""
    return recommendations.recommend_follows(follow_edges(spark, data_dir), limit=10)


RECOMMEND_FOLLOWS_SQL = f"""WITH {GRAPH_CTES}
SELECT x.src AS id, row_number() OVER (PARTITION BY x.src ORDER BY count(*) DESC, y.dst) AS position,
       y.dst AS candidate, count(*) AS n_paths
FROM links x JOIN links y ON x.dst = y.src AND x.src <> y.dst
ANTI JOIN links known ON known.src = x.src AND known.dst = y.dst
GROUP BY x.src, y.dst QUALIFY position <= 10"""


def recommend_follow_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five followers for each account to follow back, ranked by common neighbour count."""
    return recommendations.recommend_follow_backs(
        follow_edges(spark, data_dir), limit=5
    )


RECOMMEND_FOLLOW_BACKS_SQL = f"""WITH {GRAPH_CTES}
SELECT dst AS id, row_number() OVER (PARTITION BY dst ORDER BY n_common DESC, src) AS position,
       src AS candidate, n_common
FROM (SELECT src, dst FROM links EXCEPT SELECT dst, src FROM links)
JOIN ({TIE_STRENGTH_SQL}) ON a = least(src, dst) AND b = greatest(src, dst)
WHERE n_common > 0 QUALIFY position <= 5"""


def also_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-followed accounts for each account, ranked by common follower count."""
    return recommendations.also_followed(follow_edges(spark, data_dir), limit=10)


ALSO_FOLLOWED_SQL = f"""WITH {GRAPH_CTES}
SELECT x.dst AS id, row_number() OVER (PARTITION BY x.dst ORDER BY count(*) DESC, y.dst) AS position,
       y.dst AS other_id, count(*) AS n_common
FROM links x JOIN links y ON x.src = y.src AND x.dst <> y.dst
GROUP BY x.dst, y.dst QUALIFY position <= 10"""


def mutual_friends_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the mutual friends of each account pair in ``probe_pairs``."""
    return friends.mutual_friends_lookup(
        follow_edges(spark, data_dir), read_table(spark, data_dir, "probe_pairs")
    )


MUTUAL_FRIENDS_LOOKUP_SQL = f"""WITH {RECOMMENDATION_CTES},
answers AS (
    SELECT probe_id, coalesce(list_contains(x.members, dst), false) AS are_friends,
           list_sort(list_intersect(coalesce(x.members, []), coalesce(y.members, []))) AS mutual
    FROM probe_pairs LEFT JOIN circles x ON x.id = src LEFT JOIN circles y ON y.id = nullif(dst, src)
)
SELECT probe_id, are_friends, len(mutual) AS n_mutual, mutual FROM answers"""


def similar_friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs whose friend sets have high Jaccard similarity, such as one person's duplicate accounts."""
    return friends.similar_friend_circles(
        follow_edges(spark, data_dir), min_similarity=0.5, min_mutual=2
    )


SIMILAR_FRIEND_CIRCLES_SQL = f"""WITH {RECOMMENDATION_CTES},
shared AS (
    SELECT x.id AS a, y.id AS b, count(*) AS n_mutual
    FROM friends x JOIN friends y ON x.friend = y.friend AND x.id < y.id GROUP BY ALL
)
SELECT a, b, n_mutual, n_mutual / (x.n_friends + y.n_friends - n_mutual) AS similarity
FROM shared JOIN circles x ON x.id = a JOIN circles y ON y.id = b WHERE n_mutual >= 2 AND similarity >= 0.5"""


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of friend recommendations followed after the snapshot, for each of the top ten positions."""
    changes_df = read_table(spark, data_dir, "edge_changes")
    return recommendations.recommendation_hit_rate(
        follow_edges(spark, data_dir), changes_df, limit=10
    )


RECOMMENDATION_HIT_RATE_SQL = f"""WITH {RECOMMENDATION_CTES}, {CHANGE_CTES}
SELECT position, count(*) AS n_offers, count(src) AS n_hits, n_hits / n_offers AS hit_rate
FROM offers LEFT JOIN (SELECT DISTINCT src, dst FROM adds) ON src = id AND dst = candidate
WHERE position <= 10 GROUP BY position"""
