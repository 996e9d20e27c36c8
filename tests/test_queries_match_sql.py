"""Check that each query with a SQL equivalent matches it on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from edgeframe.queries import (
    adjacency,
    edges,
    friends,
    ranking,
    streams,
    text_jobs,
    triangles,
)
from edgeframe.support.scratch import ScratchTable
from edgeframe.support.settings import override_spark_conf
from tests.comparing import assert_matches_sql
from tests.made_up import LOW_SKEW_LIMITS

SQL_BY_QUERY = {
    text_jobs.read_edge_list: text_jobs.CRAWLED_EDGES_SQL,
    text_jobs.load_edge_list: text_jobs.CRAWLED_EDGES_SQL,
    text_jobs.validate_edge_files: text_jobs.FILE_VALIDATION_SQL,
    text_jobs.adjacency_in_job: text_jobs.INCOMING_LINES_SQL,
    text_jobs.adjacency_out_job: text_jobs.OUTGOING_LINES_SQL,
    text_jobs.adjacency_both_job: text_jobs.TWO_SIDED_LINES_SQL,
    text_jobs.pagerank_job: text_jobs.CRAWL_PAGERANK_SQL,
    text_jobs.pagerank_one_pass_job: text_jobs.ONE_PASS_RANKS_SQL,
    text_jobs.friend_recommendations_job: text_jobs.CRAWL_RECOMMENDATIONS_SQL,
    text_jobs.triangles_job: text_jobs.CRAWL_TRIANGLE_WEIGHTS_SQL,
    text_jobs.run_all_jobs: text_jobs.CRAWL_JOB_SIZES_SQL,
    text_jobs.run_selected_jobs: text_jobs.SELECTED_JOB_SIZES_SQL,
    text_jobs.analyze_edge_table: text_jobs.EDGE_TABLE_JOB_SIZES_SQL,
    edges.reverse_edges: edges.REVERSE_EDGES_SQL,
    edges.pair_counts: edges.PAIR_COUNTS_SQL,
    edges.vertices: edges.VERTICES_SQL,
    edges.undirected_edges: edges.UNDIRECTED_EDGES_SQL,
    edges.self_loops: edges.SELF_LOOPS_SQL,
    edges.graph_size: edges.GRAPH_SIZE_SQL,
    edges.edge_prefix: edges.EDGE_PREFIX_SQL,
    edges.compact_vertex_ids: edges.COMPACT_VERTEX_IDS_SQL,
    edges.snapshot_diff: edges.SNAPSHOT_DIFF_SQL,
    adjacency.adjacency_out: adjacency.ADJACENCY_OUT_SQL,
    adjacency.adjacency_in: adjacency.ADJACENCY_IN_SQL,
    adjacency.adjacency_both: adjacency.ADJACENCY_BOTH_SQL,
    adjacency.adjacency_text: adjacency.ADJACENCY_TEXT_SQL,
    adjacency.adjacency_full: adjacency.ADJACENCY_FULL_SQL,
    adjacency.adjacency_chunks: adjacency.ADJACENCY_CHUNKS_SQL,
    adjacency.neighbors: adjacency.NEIGHBORS_SQL,
    adjacency.degrees: adjacency.DEGREES_SQL,
    adjacency.is_connected: adjacency.IS_CONNECTED_SQL,
    adjacency.orient_by_degree: adjacency.ORIENT_BY_DEGREE_SQL,
    adjacency.neighbor_pairs: adjacency.NEIGHBOR_PAIRS_SQL,
    ranking.pagerank: ranking.PAGERANK_SQL,
    ranking.pagerank_one_pass: ranking.PAGERANK_ONE_PASS_SQL,
    ranking.pagerank_steps: ranking.PAGERANK_STEPS_SQL,
    ranking.rank_vertices: ranking.RANK_VERTICES_SQL,
    ranking.pagerank_resume: ranking.PAGERANK_LOG_SQL,
    ranking.topic_pagerank: ranking.TOPIC_PAGERANK_SQL,
    ranking.hubs_and_authorities: ranking.HUBS_AND_AUTHORITIES_SQL,
    friends.friend_pairs: friends.FRIEND_PAIRS_SQL,
    friends.two_edge_friend_pairs: friends.TWO_EDGE_FRIEND_PAIRS_SQL,
    friends.friend_lists: friends.FRIEND_LISTS_SQL,
    friends.friend_candidates: friends.FRIEND_CANDIDATES_SQL,
    friends.recommend_friends: friends.RECOMMEND_FRIENDS_SQL,
    friends.recommendation_lists: friends.RECOMMENDATION_LISTS_SQL,
    friends.recommend_friends_weighted: friends.RECOMMEND_FRIENDS_WEIGHTED_SQL,
    friends.recommend_friends_by_rank: friends.RECOMMEND_FRIENDS_BY_RANK_SQL,
    friends.recommend_follows: friends.RECOMMEND_FOLLOWS_SQL,
    friends.recommend_follow_backs: friends.RECOMMEND_FOLLOW_BACKS_SQL,
    friends.also_followed: friends.ALSO_FOLLOWED_SQL,
    friends.mutual_friends_lookup: friends.MUTUAL_FRIENDS_LOOKUP_SQL,
    friends.similar_friend_circles: friends.SIMILAR_FRIEND_CIRCLES_SQL,
    friends.recommendation_hit_rate: friends.RECOMMENDATION_HIT_RATE_SQL,
    triangles.two_hop_paths: triangles.TWO_HOP_PATHS_SQL,
    triangles.closed_triples: triangles.CLOSED_TRIPLES_SQL,
    triangles.directed_cycles: triangles.DIRECTED_CYCLES_SQL,
    triangles.triangles: triangles.TRIANGLES_SQL,
    triangles.triangle_count: triangles.TRIANGLE_COUNT_SQL,
    triangles.triangle_weights: triangles.TRIANGLE_WEIGHTS_SQL,
    triangles.triangle_weights_text: triangles.TRIANGLE_WEIGHTS_TEXT_SQL,
    triangles.multigraph_triangle_weights: triangles.MULTIGRAPH_TRIANGLE_WEIGHTS_SQL,
    triangles.vertex_triangles: triangles.VERTEX_TRIANGLES_SQL,
    triangles.clustering_coefficients: triangles.CLUSTERING_COEFFICIENTS_SQL,
    triangles.tie_strength: triangles.TIE_STRENGTH_SQL,
    text_jobs.consolidate_edge_files: text_jobs.TRACED_LINKS_SQL,
    triangles.walk_closure_audit: triangles.WALK_CLOSURE_AUDIT_SQL,
    streams.stream_edge_files: streams.LINES_PER_EDGE_SQL,
    streams.stream_live_degrees: streams.LIVE_DEGREES_SQL,
    streams.stream_trending_accounts: streams.TRENDING_ACCOUNTS_SQL,
    streams.stream_follow_backs: streams.FOLLOW_BACKS_SQL,
    streams.stream_new_triangles: streams.NEW_TRIANGLES_SQL,
    streams.stream_follow_bursts: streams.FOLLOW_BURSTS_SQL,
}

# These only extend a PageRank run that takes over 100 iterations on the sample, where one query already covers it.
PAGERANK_QUERIES = {
    ranking.rank_vertices,
    text_jobs.analyze_edge_table,
    text_jobs.pagerank_job,
    text_jobs.run_all_jobs,
}

CASES = [
    (query, data)
    for data in ("sample", "odd", "empty")
    for query in SQL_BY_QUERY
    if not (data == "sample" and query in PAGERANK_QUERIES)
]

# Planning every materialized step twice is slow, so only the cases that exercise skew handling enable this check.
CHECK_SAVED_PLANS = "spark.edgeframe.tests.checkSavedPlans"


def assert_scalable_plan(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]


@pytest.fixture(scope="module")
def saved_plans_checked():
    """Check each scratch table's plan, since the final plan of an iterative or materialized job is mostly a scan."""
    original_init = ScratchTable.__init__

    def init_with_plan_check(table, df, **metrics):
        if df.sparkSession.conf.get(CHECK_SAVED_PLANS, None):
            assert_scalable_plan(df)
        original_init(table, df, **metrics)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ScratchTable, "__init__", init_with_plan_check)
        yield


def assert_query_matches_sql(session, query, data_dir, settings):
    with override_spark_conf(session, settings):
        result = query(session, data_dir)
        assert_matches_sql(result, SQL_BY_QUERY[query], data_dir)
    assert_scalable_plan(result)


@pytest.fixture(scope="module")
def checks(request, spark, saved_plans_checked):
    """Run the selected cases concurrently in separate sessions, since a single small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["data"]): pool.submit(
            assert_query_matches_sql,
            spark.newSession(),
            case["query"],
            request.getfixturevalue(f"{case['data']}_dir"),
            (
                LOW_SKEW_LIMITS | {CHECK_SAVED_PLANS: True}
                if case["data"] == "odd"
                else {}
            ),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "data"), CASES)
def test_matches_sql(checks, query, data):
    checks[query, data].result()
