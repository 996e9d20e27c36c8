"""Shared query inputs, as DataFrames and as SQL common table expressions."""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.sources.edge_list import parse_edges, write_line_files
from edgeframe.sources.tables import read_table
from edgeframe.support.scratch import new_scratch_path


def follow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current edge table without filtering or deduplication."""
    return read_table(spark, data_dir, "follow_edges")


def crawled_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the crawled edges from ``edge_lines``, keeping their ``file_name`` and ``line_no``."""
    return parse_edges(read_table(spark, data_dir, "edge_lines"))


def write_crawl_files(
    spark: SparkSession, data_dir: str, with_origins: bool = False
) -> str:
    """Write the lines of ``edge_lines`` unchanged to edge-list text files and return the directory path."""
    return write_line_files(
        read_table(spark, data_dir, "edge_lines"),
        new_scratch_path(spark, "crawl"),
        with_origins,
    )


GRAPH_CTES = """
edges AS (SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
links AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
ties AS (SELECT src AS id, dst AS neighbor FROM links UNION SELECT dst, src FROM links),
friends AS (SELECT src AS id, dst AS friend FROM links INTERSECT SELECT dst, src FROM links),
degrees AS (
    SELECT id, count(*) FILTER (incoming) AS in_degree, count(*) FILTER (NOT incoming) AS out_degree, count(*) AS degree
    FROM (SELECT dst AS id, true AS incoming FROM edges UNION ALL SELECT src, false FROM edges)
    GROUP BY id
)"""

CRAWL_CTES = r"""
fields AS (SELECT *, split_part(line_text, chr(9), 1) AS one, split_part(line_text, chr(9), 2) AS two FROM edge_lines),
lines AS (
    SELECT file_name, line_no, line_text,
           CASE WHEN regexp_full_match(one, '[+-]?[0-9]+') THEN try_cast(one AS BIGINT) END AS src,
           CASE WHEN regexp_full_match(two, '[+-]?[0-9]+') THEN try_cast(two AS BIGINT) END AS dst,
           CASE WHEN starts_with(line_text, '#') THEN 'comment'
                WHEN src IS NOT NULL AND dst IS NOT NULL THEN 'edge' ELSE 'malformed' END AS kind
    FROM fields
),
crawl AS (SELECT file_name, line_no, src, dst FROM lines WHERE kind = 'edge')"""

CHANGE_CTES = """
adds AS (SELECT DISTINCT * FROM edge_changes WHERE op = 'add' AND src IS NOT NULL AND dst IS NOT NULL),
decisions AS (
    SELECT src, dst, op, change_id FROM edge_changes
    WHERE op IN ('add', 'remove') AND src IS NOT NULL AND dst IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1
),
edges_before AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
edges_after AS (
    SELECT src, dst, change_id AS last_change_id
    FROM edges_before FULL JOIN decisions USING (src, dst) WHERE op IS DISTINCT FROM 'remove'
)"""
