"""Edge and vertex table queries."""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.operators import edges
from edgeframe.queries.inputs import CRAWL_CTES, GRAPH_CTES, crawled_edges, follow_edges
from edgeframe.sources.tables import overwrite_table
from edgeframe.support.scratch import new_scratch_path


def reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse every edge so it points from the followed account to its follower."""
    return edges.reverse_edges(follow_edges(spark, data_dir))


REVERSE_EDGES_SQL = f"WITH {GRAPH_CTES} SELECT dst AS src, src AS dst FROM edges"


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edge rows for each unordered pair of accounts."""
    return edges.pair_counts(follow_edges(spark, data_dir))


PAIR_COUNTS_SQL = f"""WITH {GRAPH_CTES}
SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS n_edges FROM edges GROUP BY ALL"""


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct accounts that appear as an edge endpoint."""
    return edges.vertices(follow_edges(spark, data_dir))


VERTICES_SQL = f"WITH {GRAPH_CTES} SELECT id FROM vertices"


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    return edges.undirected_edges(follow_edges(spark, data_dir))


UNDIRECTED_EDGES_SQL = (
    f"WITH {GRAPH_CTES} SELECT id AS a, neighbor AS b FROM ties WHERE id < neighbor"
)


def self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the self-loop rows for each account that follows itself."""
    return edges.self_loops(follow_edges(spark, data_dir))


SELF_LOOPS_SQL = "SELECT src AS id, count(*) AS n_loops FROM follow_edges WHERE src = dst GROUP BY src"


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and edge rows."""
    return edges.graph_size(follow_edges(spark, data_dir))


GRAPH_SIZE_SQL = f"""WITH {GRAPH_CTES}
SELECT (SELECT count(*) FROM vertices) AS n_vertices, (SELECT count(*) FROM edges) AS n_edges"""


def edge_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10% of the crawled edges in file order, as a sample for trial runs."""
    return edges.edge_prefix(crawled_edges(spark, data_dir), fraction=0.1)


EDGE_PREFIX_SQL = f"""WITH {CRAWL_CTES}
SELECT * FROM crawl QUALIFY row_number() OVER (ORDER BY file_name, line_no) < count(*) OVER () // 10"""


def compact_vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a mapping from vertex ids to consecutive integers and use it to renumber the edges."""
    edges_df = follow_edges(spark, data_dir)
    id_mapping_df = overwrite_table(
        edges.vertex_numbers(edges_df), new_scratch_path(spark, "vertex-numbers")
    )
    return edges.renumber_edges(edges_df, id_mapping_df)


COMPACT_VERTEX_IDS_SQL = f"""WITH {GRAPH_CTES},
numbers AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS number FROM vertices)
SELECT src, dst, s.number AS new_src, d.number AS new_dst
FROM edges JOIN numbers s ON s.id = src JOIN numbers d ON d.id = dst"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges added or removed between the older crawl and the current table."""
    return edges.snapshot_diff(
        crawled_edges(spark, data_dir), follow_edges(spark, data_dir)
    )


SNAPSHOT_DIFF_SQL = f"""WITH {GRAPH_CTES}, {CRAWL_CTES}
SELECT *, 'added' AS status FROM (SELECT src, dst FROM edges EXCEPT SELECT src, dst FROM crawl)
UNION ALL
SELECT *, 'removed' FROM (SELECT src, dst FROM crawl EXCEPT SELECT src, dst FROM edges)"""
