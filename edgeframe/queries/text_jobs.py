"""Jobs that read edge-list text files. Jobs that write text return their output read back from the files."""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.plans.jobs import (
    AdjacencyJob,
    Job,
    OnePassPageRankJob,
    PageRankJob,
    RecommendationsJob,
    TrianglesJob,
    analyze_graph,
    build_report_table,
    run_jobs,
)
from edgeframe.queries.adjacency import adjacency_list_ctes
from edgeframe.queries.friends import (
    recommendation_lists_sql,
    recommendations_sql,
    two_edge_friends_sql,
)
from edgeframe.queries.inputs import (
    CRAWL_CTES,
    GRAPH_CTES,
    write_crawl_files,
    follow_edges,
)
from edgeframe.queries.ranking import pagerank_ctes
from edgeframe.queries.triangles import closure_weights_sql
from edgeframe.sources import edge_list, results
from edgeframe.sources.tables import read_table
from edgeframe.support.scratch import new_scratch_path

_CRAWL_WITH_CLAUSE = f"WITH {CRAWL_CTES}, {adjacency_list_ctes('crawl')}, befriended AS ({two_edge_friends_sql('crawl')})"


def _run_and_save_job(spark: SparkSession, data_dir: str, job: Job) -> str:
    (report,) = run_jobs(
        spark,
        write_crawl_files(spark, data_dir),
        [job],
        output_base=new_scratch_path(spark, "outputs"),
    )
    return report.folder


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edges from the crawl's text files."""
    return edge_list.read_edge_list(spark, write_crawl_files(spark, data_dir)).edges


def load_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawl into a typed edge table and quarantine malformed lines."""
    return edge_list.load_edge_list(
        spark,
        write_crawl_files(spark, data_dir, with_origins=True),
        new_scratch_path(spark, "loaded"),
    )


CRAWLED_EDGES_SQL = f"{_CRAWL_WITH_CLAUSE} SELECT src, dst FROM crawl"


def consolidate_edge_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the crawl into one deduplicated edge list under ``folder``, tracing each edge to its first source line."""
    crawl_dir = write_crawl_files(spark, data_dir, with_origins=True)
    return edge_list.consolidate_edge_files(
        spark, crawl_dir, folder or new_scratch_path(spark, "consolidated")
    )


TRACED_LINKS_SQL = f"""{_CRAWL_WITH_CLAUSE}
SELECT src, dst, count(DISTINCT file_name) AS n_files, min(file_name) AS first_file,
       first(line_no ORDER BY file_name, line_no) AS first_line_no
FROM crawl WHERE src <> dst GROUP BY src, dst"""


def validate_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each crawl file passes strict validation, along with its first malformed line."""
    return edge_list.validate_files(read_table(spark, data_dir, "edge_lines"))


FILE_VALIDATION_SQL = f"""{_CRAWL_WITH_CLAUSE}
SELECT file_name, starts_with(file_name, 'soc') AS name_ok,
       count(*) FILTER (kind = 'comment') AS n_comments,
       count(*) FILTER (kind = 'edge') AS n_edges,
       count(*) FILTER (kind = 'malformed') AS n_malformed,
       min(line_no) FILTER (kind = 'malformed') AS first_bad_line_no,
       arg_min(line_text, line_no) FILTER (kind = 'malformed') AS first_bad_text,
       starts_with(file_name, 'soc') AND n_malformed = 0 AS accepted
FROM lines GROUP BY file_name"""


def adjacency_in_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each vertex's incoming adjacency list as text."""
    return results.read_adjacency_lines(
        spark, _run_and_save_job(spark, data_dir, AdjacencyJob("in"))
    )


INCOMING_LINES_SQL = f"{_CRAWL_WITH_CLAUSE} SELECT id, concat_ws(' -> ', id, in_text) AS line FROM in_lists"


def adjacency_out_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each vertex's outgoing adjacency list as text."""
    return results.read_adjacency_lines(
        spark, _run_and_save_job(spark, data_dir, AdjacencyJob("out"))
    )


OUTGOING_LINES_SQL = f"{_CRAWL_WITH_CLAUSE} SELECT id, concat_ws(' -> ', id, out_text) AS line FROM out_lists"


def adjacency_both_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both adjacency lists as text for vertices that have incoming and outgoing edges."""
    return results.read_adjacency_lines(
        spark, _run_and_save_job(spark, data_dir, AdjacencyJob("both"))
    )


TWO_SIDED_LINES_SQL = f"""{_CRAWL_WITH_CLAUSE}
SELECT id, concat_ws(' -> ', in_text, id, out_text) AS line FROM in_lists JOIN out_lists USING (id)"""


def pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save PageRank, converged to eight decimal places, as text in descending order."""
    return results.read_ranks(
        spark, _run_and_save_job(spark, data_dir, PageRankJob(digits=8))
    )


CRAWL_PAGERANK_SQL = (
    f"WITH RECURSIVE {CRAWL_CTES}, {pagerank_ctes('crawl')} SELECT * FROM crawl_ranks"
)


def pagerank_one_pass_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ranks after a single PageRank iteration as text in descending order."""
    return results.read_ranks(
        spark, _run_and_save_job(spark, data_dir, OnePassPageRankJob())
    )


ONE_PASS_RANKS_SQL = f"""{_CRAWL_WITH_CLAUSE}
SELECT dst AS id, 0.15e0 + 0.85e0 * sum(share) AS rank
FROM (SELECT dst, 1e0 / count(*) OVER (PARTITION BY src) AS share FROM crawl) GROUP BY dst"""


def friend_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all friend candidates per account as text; friends are pairs connected by exactly two edge rows."""
    return results.read_recommendations(
        spark, _run_and_save_job(spark, data_dir, RecommendationsJob(limit=0))
    )


CRAWL_RECOMMENDATIONS_SQL = (
    f"{_CRAWL_WITH_CLAUSE} {recommendation_lists_sql('befriended')}"
)


def triangles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each vertex set that forms a closed triple as text, with its weight."""
    return results.read_triangle_weights(
        spark, _run_and_save_job(spark, data_dir, TrianglesJob())
    )


CRAWL_TRIANGLE_WEIGHTS_SQL = (
    f"{_CRAWL_WITH_CLAUSE} SELECT * FROM ({closure_weights_sql('crawl')})"
)


def _default_job_sizes_sql(edges: str) -> str:
    return f"""
SELECT 'adjacency' AS job, count(*) AS n_rows FROM (SELECT src FROM {edges} INTERSECT SELECT dst FROM {edges})
UNION ALL SELECT 'pagerank', count(*) FROM (SELECT src FROM {edges} UNION SELECT dst FROM {edges})
UNION ALL SELECT 'recommendations', count(DISTINCT id) FROM ({recommendations_sql("befriended")})
UNION ALL SELECT 'triangles', count(*) FROM ({closure_weights_sql(edges)})"""


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four default jobs on the crawl, save their output and report row counts."""
    reports = run_jobs(
        spark,
        write_crawl_files(spark, data_dir),
        output_base=new_scratch_path(spark, "outputs"),
    )
    return build_report_table(spark, reports).select("job", "n_rows")


CRAWL_JOB_SIZES_SQL = f"{_CRAWL_WITH_CLAUSE} {_default_job_sizes_sql('crawl')}"


def run_selected_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the outgoing adjacency and top-five recommendation jobs, without saving, and report output sizes."""
    jobs = [AdjacencyJob("out"), RecommendationsJob(limit=5)]
    return build_report_table(
        spark, run_jobs(spark, write_crawl_files(spark, data_dir), jobs)
    )


SELECTED_JOB_SIZES_SQL = f"""{_CRAWL_WITH_CLAUSE}
SELECT 'adjacency' AS job, count(DISTINCT src) AS n_rows, count(*) AS n_entries FROM crawl
UNION ALL SELECT 'recommendations', count(DISTINCT id), count(*)
FROM ({recommendations_sql("befriended")}) WHERE position <= 5"""


def analyze_edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four default jobs on the edge table instead of text files, and report row counts."""
    return build_report_table(
        spark, analyze_graph(follow_edges(spark, data_dir))
    ).select("job", "n_rows")


EDGE_TABLE_JOB_SIZES_SQL = f"""WITH {GRAPH_CTES}, befriended AS ({two_edge_friends_sql("edges")})
{_default_job_sizes_sql("edges")}"""
