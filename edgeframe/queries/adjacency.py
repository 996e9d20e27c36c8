"""Adjacency list, neighbour and degree queries."""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.operators import adjacency
from edgeframe.queries.inputs import GRAPH_CTES, follow_edges
from edgeframe.sources.results import format_adjacency
from edgeframe.sources.tables import read_table


def adjacency_list_ctes(edges: str) -> str:
    """Build the ``in_lists`` and ``out_lists`` CTEs for an edge table, with each list as an array and as text."""
    return f"""
in_lists AS (
    SELECT dst AS id, list(src ORDER BY src) AS in_neighbors,
           '(' || string_agg(src, ',' ORDER BY src) || ')' AS in_text
    FROM {edges} GROUP BY dst
),
out_lists AS (
    SELECT src AS id, list(dst ORDER BY dst) AS out_neighbors,
           '(' || string_agg(dst, ',' ORDER BY dst) || ')' AS out_text
    FROM {edges} GROUP BY src
)"""


_ADJACENCY_WITH_CLAUSE = f"WITH {GRAPH_CTES}, {adjacency_list_ctes('edges')}"


def adjacency_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's outgoing adjacency list (the accounts it follows)."""
    return adjacency.adjacency_out(follow_edges(spark, data_dir))


ADJACENCY_OUT_SQL = f"{_ADJACENCY_WITH_CLAUSE} SELECT id, out_neighbors FROM out_lists"


def adjacency_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's incoming adjacency list (its followers)."""
    return adjacency.adjacency_in(follow_edges(spark, data_dir))


ADJACENCY_IN_SQL = f"{_ADJACENCY_WITH_CLAUSE} SELECT id, in_neighbors FROM in_lists"


def adjacency_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both adjacency lists for accounts that have incoming and outgoing edges."""
    return adjacency.adjacency_both(follow_edges(spark, data_dir))


ADJACENCY_BOTH_SQL = f"{_ADJACENCY_WITH_CLAUSE} SELECT id, in_neighbors, out_neighbors FROM in_lists JOIN out_lists USING (id)"


def adjacency_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format ``adjacency_both`` as text lines."""
    return format_adjacency(adjacency_both(spark, data_dir))


ADJACENCY_TEXT_SQL = f"""{_ADJACENCY_WITH_CLAUSE}
SELECT concat_ws(' -> ', in_text, id, out_text) AS value FROM in_lists JOIN out_lists USING (id)"""


def adjacency_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming and outgoing adjacency lists for every account, ordered by id."""
    return adjacency.adjacency_full(follow_edges(spark, data_dir))


ADJACENCY_FULL_SQL = f"""{_ADJACENCY_WITH_CLAUSE}
SELECT id, coalesce(in_neighbors, []) AS in_neighbors, coalesce(out_neighbors, []) AS out_neighbors
FROM in_lists FULL JOIN out_lists USING (id) ORDER BY id"""


def adjacency_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each account's incoming and outgoing adjacency lists into chunks of up to 1,000 entries."""
    return adjacency.adjacency_chunks(follow_edges(spark, data_dir), chunk_size=1000)


ADJACENCY_CHUNKS_SQL = f"""WITH {GRAPH_CTES},
entries AS (SELECT 'in' AS direction, dst AS id, src AS entry FROM edges UNION ALL SELECT 'out', src, dst FROM edges),
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY direction, id ORDER BY entry) + 999) // 1000 AS chunk_no FROM entries
)
SELECT direction, id, chunk_no, list(entry ORDER BY entry) AS neighbors FROM paged GROUP BY ALL"""


def neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's distinct incoming, outgoing and undirected neighbours."""
    return adjacency.neighbors_by_direction(follow_edges(spark, data_dir))


NEIGHBORS_SQL = f"""WITH {GRAPH_CTES}
SELECT 'both' AS direction, id, neighbor FROM ties
UNION ALL SELECT 'out', src, dst FROM links
UNION ALL SELECT 'in', dst, src FROM links"""


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's in-degree, out-degree and total degree."""
    return adjacency.degrees(follow_edges(spark, data_dir))


DEGREES_SQL = f"WITH {GRAPH_CTES} SELECT * FROM degrees"


def is_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the two accounts in each ``probe_pairs`` row are direct neighbours."""
    return adjacency.is_connected(
        follow_edges(spark, data_dir), read_table(spark, data_dir, "probe_pairs")
    )


IS_CONNECTED_SQL = f"""WITH {GRAPH_CTES}
SELECT p.*, o.src IS NOT NULL AS connected_out, i.src IS NOT NULL AS connected_in,
       connected_out OR connected_in AS connected_any
FROM probe_pairs p
LEFT JOIN links o ON o.src = p.src AND o.dst = p.dst
LEFT JOIN links i ON i.src = p.dst AND i.dst = p.src"""

_DEGREE_ORDER_CTE = "places AS (SELECT id, row_number() OVER (ORDER BY degree, id) AS place FROM degrees)"


def orient_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orient each undirected edge from its lower-degree endpoint to its higher-degree endpoint."""
    return adjacency.orient_by_degree(follow_edges(spark, data_dir))


ORIENT_BY_DEGREE_SQL = f"""WITH {GRAPH_CTES}, {_DEGREE_ORDER_CTE}
SELECT t.id AS lo, t.neighbor AS hi
FROM ties t JOIN places x ON x.id = t.id JOIN places y ON y.id = t.neighbor WHERE x.place < y.place"""


def neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's pairs of outgoing neighbours that both precede it in degree order."""
    return adjacency.neighbor_pairs(follow_edges(spark, data_dir), "out")


NEIGHBOR_PAIRS_SQL = f"""WITH {GRAPH_CTES}, {_DEGREE_ORDER_CTE},
earlier AS (SELECT src, dst FROM links JOIN places x ON x.id = src JOIN places y ON y.id = dst WHERE y.place < x.place)
SELECT src AS id, x.dst AS a, y.dst AS b FROM earlier x JOIN earlier y USING (src) WHERE x.dst < y.dst"""
