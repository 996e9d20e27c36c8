"""Analytics for large directed graphs represented as Spark DataFrames with ``src`` and ``dst`` columns.

Common functions are re-exported here. See ``operators``, ``plans``, ``streaming`` and ``learning`` for the rest.
"""

from edgeframe.operators.adjacency import (
    adjacency_chunks,
    adjacency_full,
    adjacency_lists,
    degrees,
    neighbors,
)
from edgeframe.operators.components import connected_components, strong_components
from edgeframe.operators.friends import friend_candidates, friend_lists, friend_pairs
from edgeframe.operators.ranking import pagerank, pagerank_steps, rank_vertices
from edgeframe.operators.recommendations import (
    recommend_follows,
    recommend_friends,
    recommendation_lists,
)
from edgeframe.operators.triangles import (
    triangle_count,
    triangle_weights,
    triangles,
    vertex_triangles,
)
from edgeframe.plans.jobs import (
    AdjacencyJob,
    OnePassPageRankJob,
    PageRankJob,
    RecommendationsJob,
    TrianglesJob,
    analyze_graph,
    run_jobs,
)
from edgeframe.session import build_session
from edgeframe.sources.edge_list import load_edge_list, read_edge_list, write_edge_list
from edgeframe.support.scratch import scratch_scope

__version__ = "0.1.0"

__all__ = [
    "AdjacencyJob",
    "OnePassPageRankJob",
    "PageRankJob",
    "RecommendationsJob",
    "TrianglesJob",
    "adjacency_chunks",
    "adjacency_full",
    "adjacency_lists",
    "analyze_graph",
    "build_session",
    "degrees",
    "friend_candidates",
    "friend_lists",
    "friend_pairs",
    "load_edge_list",
    "neighbors",
    "pagerank",
    "pagerank_steps",
    "rank_vertices",
    "read_edge_list",
    "recommend_follows",
    "recommend_friends",
    "recommendation_lists",
    "run_jobs",
    "scratch_scope",
    "triangle_count",
    "triangle_weights",
    "triangles",
    "vertex_triangles",
    "write_edge_list",
]
