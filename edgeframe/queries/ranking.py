"""PageRank and HITS ranking queries."""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.operators import ranking, topics
from edgeframe.plans.resumable import ResumablePageRank
from edgeframe.queries.inputs import GRAPH_CTES, follow_edges
from edgeframe.sources.tables import read_table, overwrite_table
from edgeframe.support.scratch import new_scratch_path


def pagerank_ctes(
    edges: str, max_iterations: int = 200, initial_rank: str = "1e0"
) -> str:
    """Build recursive PageRank CTEs: ``<edges>_passes`` (every iteration) and ``<edges>_ranks`` (converged ranks).

    ``initial_rank`` is a SQL expression for the starting rank of the vertex ``src``.
    """
    return f"""
{edges}_shares AS MATERIALIZED (
    SELECT src, dst, 1e0 / count(*) OVER (PARTITION BY src) AS share FROM {edges}
    UNION ALL SELECT src, src, NULL FROM (SELECT src FROM {edges} UNION SELECT dst FROM {edges})
),
{edges}_passes(pass_no, id, rank, previous) AS (
    SELECT 0::BIGINT, src, {initial_rank}, NULL::DOUBLE FROM {edges}_shares WHERE share IS NULL
    UNION ALL
    SELECT pass_no + 1, dst, 0.15e0 + 0.85e0 * coalesce(sum(rank * share), 0), max(rank) FILTER (share IS NULL)
    FROM {edges}_passes JOIN {edges}_shares ON id = src WHERE pass_no < {max_iterations} GROUP BY pass_no, dst
),
{edges}_ranks AS (
    SELECT id, rank FROM {edges}_passes WHERE pass_no = (
        SELECT coalesce(min(pass_no), {max_iterations})
        FROM (SELECT pass_no FROM {edges}_passes GROUP BY pass_no HAVING max(abs(rank - previous)) < 1e-8)
    )
)"""


_TRANSITION_PROBS_CTE = "shares AS MATERIALIZED (SELECT src, dst, 1e0 / count(*) OVER (PARTITION BY src) AS share FROM edges)"
_TOPIC_ROOTS_CTE = "roots AS (SELECT DISTINCT topic, id FROM topic_roots JOIN vertices ON id = vertex_id)"


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every account's PageRank, converged to eight decimal places."""
    return ranking.pagerank(follow_edges(spark, data_dir), digits=8)


PAGERANK_SQL = (
    f"WITH RECURSIVE {GRAPH_CTES}, {pagerank_ctes('edges')} SELECT * FROM edges_ranks"
)


def pagerank_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a single PageRank iteration as a quick influence estimate for accounts with followers."""
    return ranking.pagerank_steps(follow_edges(spark, data_dir), steps=1)


PAGERANK_ONE_PASS_SQL = f"""WITH {GRAPH_CTES}, {_TRANSITION_PROBS_CTE}
SELECT dst AS id, 0.15e0 + 0.85e0 * sum(share) AS rank FROM shares GROUP BY dst"""


def pagerank_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations, each dropping the accounts that receive no contributions."""
    return ranking.pagerank_steps(follow_edges(spark, data_dir), steps=10)


PAGERANK_STEPS_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_TRANSITION_PROBS_CTE},
passes(pass_no, id, rank) AS (
    SELECT DISTINCT 0, src, 1e0 FROM edges
    UNION ALL
    SELECT pass_no + 1, dst, 0.15e0 + 0.85e0 * sum(rank * share)
    FROM passes JOIN shares ON id = src WHERE pass_no < 10 GROUP BY pass_no, dst
)
SELECT id, rank FROM passes WHERE pass_no = 10"""


def rank_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts by PageRank, with their share of the total rank."""
    return ranking.rank_vertices(pagerank(spark, data_dir), limit=100)


RANK_VERTICES_SQL = f"""
SELECT row_number() OVER (ORDER BY rank DESC, id) AS position, id, rank, rank / sum(rank) OVER () AS share
FROM ({PAGERANK_SQL}) QUALIFY position <= 100"""


def pagerank_resume(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run eight PageRank iterations, resume from the checkpoint up to 20, and return the convergence log.

    If ``folder`` is given, the state persists across applications and a later call resumes from the last checkpoint.
    """
    edges_df = follow_edges(spark, data_dir)
    folder = folder or new_scratch_path(spark, "pagerank")
    ResumablePageRank(spark, folder).run(edges_df, passes=8)
    resumed = ResumablePageRank(spark, folder)
    resumed.run(edges_df, passes=20)
    overwrite_table(resumed.ranks(), f"{folder}/final")
    return resumed.log()


PAGERANK_LOG_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {pagerank_ctes("edges", 20)}
SELECT pass_no, max(abs(rank - previous)) AS max_change, sum(abs(rank - previous)) AS total_change,
       sum(rank) AS total_rank
FROM edges_passes WHERE pass_no > 0 GROUP BY pass_no"""


def topic_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 20 iterations of topic-sensitive PageRank from each topic's seed accounts."""
    return topics.topic_pagerank(
        follow_edges(spark, data_dir),
        read_table(spark, data_dir, "topic_roots"),
        passes=20,
    )


TOPIC_PAGERANK_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_TRANSITION_PROBS_CTE}, {_TOPIC_ROOTS_CTE},
starts AS MATERIALIZED (SELECT topic, id, 1e0 / count(*) OVER (PARTITION BY topic) AS stake FROM roots),
passes(pass_no, topic, id, score) AS (
    SELECT 0, topic, id, stake FROM starts
    UNION ALL
    SELECT pass_no + 1, topic, id, sum(amount) FROM (
        SELECT pass_no, topic, dst AS id, 0.85e0 * score * share AS amount FROM passes JOIN shares ON id = src
        UNION ALL SELECT pass_no, topic, id, 0.15e0 * stake FROM passes JOIN starts USING (topic, id)
    ) WHERE pass_no < 20 GROUP BY pass_no, topic, id
)
SELECT topic, id, score FROM passes WHERE pass_no = 20"""


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's HITS hub and authority scores after ten iterations."""
    return ranking.hubs_and_authorities(follow_edges(spark, data_dir), passes=10)


HUBS_AND_AUTHORITIES_SQL = f"""WITH RECURSIVE {GRAPH_CTES},
flows AS MATERIALIZED (SELECT 0 AS parity, src, dst FROM links UNION ALL SELECT 1, dst, src FROM links),
halves(half, id, score) AS (
    SELECT DISTINCT 0, id, 1e0 FROM ties
    UNION ALL
    SELECT half + 1, dst, sum(score) / max(sum(score)) OVER ()
    FROM halves JOIN flows ON id = src AND parity = half % 2 WHERE half < 20 GROUP BY half, dst
)
SELECT id, coalesce(max(score) FILTER (half = 20), 0) AS hub, coalesce(max(score) FILTER (half = 19), 0) AS authority
FROM halves GROUP BY id"""
