"""Two-hop walk, triangle and clustering queries."""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.operators import triangles as operators
from edgeframe.queries.inputs import GRAPH_CTES, follow_edges
from edgeframe.sources.results import format_records


def triangle_ctes(edges: str) -> str:
    """Build CTEs for the triangles, ``<edges>_triangles``, and their count per vertex, ``<edges>_corners``."""
    return f"""
{edges}_pairs AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM {edges} WHERE src <> dst),
{edges}_wedges AS MATERIALIZED (SELECT x.a, x.b, y.b AS c FROM {edges}_pairs x JOIN {edges}_pairs y ON x.b = y.a),
{edges}_triangles AS (SELECT w.* FROM {edges}_wedges w SEMI JOIN {edges}_pairs z ON z.a = w.a AND z.b = w.c),
{edges}_corners AS (
    SELECT id, count(*) AS n_triangles FROM (SELECT unnest([a, b, c]) AS id FROM {edges}_triangles) GROUP BY id
)"""


def closure_weights_sql(edges: str) -> str:
    """Build SQL that enumerates every closed triple of edge rows and sums the weights per vertex set."""
    return f"""
    WITH walks AS MATERIALIZED (
        SELECT p.src AS x, p.dst AS y, q.dst AS z FROM {edges} p JOIN {edges} q ON p.dst = q.src
    )
    SELECT list_sort(list_distinct([x, y, z])) AS vertices, sum(thirds) / 3 AS weight FROM (
        SELECT x, y, z, 3 AS thirds FROM walks JOIN {edges} ON src = x AND dst = z
        UNION ALL SELECT x, y, z, if(x = z, 3, 1) FROM walks JOIN {edges} ON src = z AND dst = x
    ) GROUP BY ALL"""


TRIANGLE_CTES = f"""{GRAPH_CTES}, {triangle_ctes("edges")},
sizes AS (SELECT id, count(*) AS size FROM ties GROUP BY id),
walks AS MATERIALIZED (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM links x JOIN links y ON x.dst = y.src),
closed AS (
    SELECT a, b, c, 'transitive' AS kind FROM walks JOIN links ON src = a AND dst = c
    UNION ALL SELECT a, b, c, 'cyclic' FROM walks JOIN links ON src = c AND dst = a
)"""


def two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all two-hop walks."""
    return operators.two_hop_paths(follow_edges(spark, data_dir))


TWO_HOP_PATHS_SQL = f"WITH {TRIANGLE_CTES} SELECT * FROM walks"


def closed_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-hop walks closed by a third edge, classified as transitive or cyclic."""
    return operators.closed_triples(follow_edges(spark, data_dir))


CLOSED_TRIPLES_SQL = f"WITH {TRIANGLE_CTES} SELECT * FROM closed"


def directed_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directed cycles of length three."""
    return operators.directed_cycles(follow_edges(spark, data_dir))


DIRECTED_CYCLES_SQL = f"WITH {TRIANGLE_CTES} SELECT a, b, c FROM closed WHERE kind = 'cyclic' AND a < b AND a < c"


def triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct triangles, ignoring edge direction."""
    return operators.triangles(follow_edges(spark, data_dir))


TRIANGLES_SQL = f"WITH {TRIANGLE_CTES} SELECT * FROM edges_triangles"


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact triangle count."""
    return operators.triangle_count(follow_edges(spark, data_dir))


TRIANGLE_COUNT_SQL = (
    f"WITH {TRIANGLE_CTES} SELECT count(*) AS n_triangles FROM edges_triangles"
)


def triangle_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each triangle by its directed closures, ignoring duplicate edges."""
    return operators.triangle_weights(follow_edges(spark, data_dir))


TRIANGLE_WEIGHTS_SQL = f"""WITH {TRIANGLE_CTES}
SELECT ids[1] AS a, ids[2] AS b, ids[3] AS c, sum(if(kind = 'cyclic', 1, 3)) / 3 AS weight
FROM (SELECT list_sort([a, b, c]) AS ids, kind FROM closed) GROUP BY ALL"""


def triangle_weights_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format ``triangle_weights`` as text records."""
    return format_records(triangle_weights(spark, data_dir))


TRIANGLE_WEIGHTS_TEXT_SQL = f"""
SELECT '(' || concat_ws(',', a, b, c, weight) || ')' AS value FROM ({TRIANGLE_WEIGHTS_SQL})"""


def multigraph_triangle_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closure weights scaled by edge multiplicity; self-loops produce sets of one or two vertices."""
    return operators.multigraph_triangle_weights(follow_edges(spark, data_dir))


MULTIGRAPH_TRIANGLE_WEIGHTS_SQL = (
    f"WITH {GRAPH_CTES} SELECT * FROM ({closure_weights_sql('edges')})"
)


def vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles that each account belongs to."""
    return operators.vertex_triangles(follow_edges(spark, data_dir))


VERTEX_TRIANGLES_SQL = f"""WITH {TRIANGLE_CTES}
SELECT id, coalesce(n_triangles, 0) AS n_triangles FROM vertices LEFT JOIN edges_corners USING (id)"""


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's local clustering coefficient."""
    return operators.clustering_coefficients(follow_edges(spark, data_dir))


CLUSTERING_COEFFICIENTS_SQL = f"""WITH {TRIANGLE_CTES}
SELECT id, coalesce(size, 0) AS n_neighbors, n_neighbors * (n_neighbors - 1) // 2 AS n_pairs,
       coalesce(n_triangles / n_pairs, 0) AS coefficient
FROM vertices LEFT JOIN sizes USING (id) LEFT JOIN edges_corners USING (id)"""


def tie_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the neighbourhood overlap of each adjacent pair, which distinguishes strong ties from bridges."""
    return operators.tie_strength(follow_edges(spark, data_dir))


TIE_STRENGTH_SQL = f"""WITH {TRIANGLE_CTES},
sides AS (SELECT unnest([a, a, b]) AS x, unnest([b, c, c]) AS y FROM edges_triangles),
counted AS (SELECT a, b, count(x) AS n_common FROM edges_pairs LEFT JOIN sides ON x = a AND y = b GROUP BY ALL)
SELECT a, b, n_common, coalesce(n_common / nullif(p.size + q.size - 2 - n_common, 0), 0) AS overlap
FROM counted JOIN sizes p ON p.id = a JOIN sizes q ON q.id = b"""


def walk_closure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the two-hop walks through each account and their closures, with and without duplicates and self-loops."""
    return operators.walk_closure_audit(follow_edges(spark, data_dir))


def _walk_counts_sql(edges: str) -> str:
    return f"""
    WITH counted AS (SELECT src, dst, count(*) AS n FROM {edges} GROUP BY ALL),
    walks AS MATERIALIZED (
        SELECT p.src AS a, p.dst AS id, q.dst AS c, p.n * q.n AS n FROM counted p JOIN counted q ON p.dst = q.src
    )
    SELECT id, sum(w.n)::BIGINT AS n_walks, coalesce(sum(w.n * onward.n), 0)::BIGINT AS n_transitive,
           coalesce(sum(w.n * back.n), 0)::BIGINT AS n_cyclic
    FROM walks w LEFT JOIN counted onward ON onward.src = a AND onward.dst = c
    LEFT JOIN counted back ON back.src = c AND back.dst = a GROUP BY id"""


WALK_CLOSURE_AUDIT_SQL = f"""WITH {GRAPH_CTES}
SELECT x.*, coalesce(y.n_walks, 0) AS n_clean_walks, coalesce(y.n_transitive, 0) AS n_clean_transitive,
       coalesce(y.n_cyclic, 0) AS n_clean_cyclic
FROM ({_walk_counts_sql("edges")}) x LEFT JOIN ({_walk_counts_sql("links")}) y USING (id)"""
