"""Simple undirected graphs, such as the friendship graph, and vertex pair lookups."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.pairs import (
    precedes_by_degree,
    explode_structs,
    ordered_pair,
    named_struct,
)
from edgeframe.support.frames import union_all
from edgeframe.support.scratch import ScratchTable, materialize
from edgeframe.support.settings import get_hot_key_row_threshold
from edgeframe.support.skew import (
    join_vertex_attributes,
    find_skewed_join_keys,
    select_hot_keys,
    hot_keys,
    salted_join,
    broadcast_or_salted_join,
    skew_join,
)

# Vertices with more neighbours than this are high-degree. Any other vertex's neighbours fit in one small array.
_HIGH_DEGREE_THRESHOLD = 64


def arcs(pairs: DataFrame, src_col: str = "id", dst_col: str = "neighbor") -> DataFrame:
    """Expand each pair ``a``, ``b`` into one arc per direction, preserving any other columns."""
    both_directions = explode_structs(
        named_struct(**{src_col: "a", dst_col: "b"}),
        named_struct(**{src_col: "b", dst_col: "a"}),
    )
    return pairs.select(
        both_directions, *(name for name in pairs.columns if name not in ("a", "b"))
    )


def find_high_degree_vertices(arcs_df: DataFrame) -> ScratchTable:
    """Return the ``id`` and ``degree`` of each high-degree vertex in ``arcs_df``."""
    threshold = min(
        _HIGH_DEGREE_THRESHOLD, get_hot_key_row_threshold(arcs_df.sparkSession)
    )
    return ScratchTable(
        arcs_df.groupBy("id")
        .agg(F.count("*").alias("degree"))
        .filter(F.col("degree") > threshold)
    )


def with_high_degrees(
    df: DataFrame, high_degree: ScratchTable, *id_cols: str
) -> DataFrame:
    """Add ``degree_<id_col>`` for each of ``id_cols``: the vertex's degree if it is in ``high_degree``, else 0."""
    for id_col in id_cols:
        df = broadcast_or_salted_join(
            df,
            high_degree.rows.toDF(id_col, f"degree_{id_col}"),
            high_degree.count,
            id_col,
            "left",
        )
    return df.fillna(0, [f"degree_{id_col}" for id_col in id_cols])


class UndirectedGraph:
    """Distinct edges ``a < b`` with optional attributes, materialized once for reuse across joins."""

    def __init__(self, pairs: DataFrame) -> None:
        self._stored = ScratchTable(pairs)
        self.pairs = self._stored.rows
        self.n_pairs = self._stored.count
        self.arcs = arcs(self.pairs.select("a", "b"))

    @cached_property
    def hot(self) -> list[int]:
        """Hot keys: the vertices with too many neighbours for one task."""
        return hot_keys(self._stored, "a", "b")

    @cached_property
    def degrees(self) -> DataFrame:
        """The ``id`` and ``degree`` (neighbour count) of each vertex."""
        return materialize(self.arcs.groupBy("id").agg(F.count("*").alias("degree")))

    @cached_property
    def busy(self) -> ScratchTable:
        """The high-degree vertices, as returned by ``find_high_degree_vertices``."""
        return find_high_degree_vertices(self.arcs)

    @cached_property
    def crowded(self) -> ScratchTable:
        """The vertices with too many neighbour pairs for one task, as returned by ``find_skewed_join_keys``."""
        return find_skewed_join_keys(self.arcs, self.arcs, "id")

    def far_reaching(self) -> list[int]:
        """Return the vertices with too many two-hop paths for one task. These occur only if a join key is skewed."""
        if not self.crowded.count:
            return []
        path_counts = (
            join_vertex_attributes(self.arcs, self.degrees, ["neighbor"], self.hot)
            .groupBy("id")
            .sum("degree_neighbor")
        )
        return select_hot_keys(
            path_counts, get_hot_key_row_threshold(self.pairs.sparkSession)
        )

    def sized_pairs(self) -> DataFrame:
        """Return the pairs with their endpoint degrees, ``degree_a`` and ``degree_b``."""
        return join_vertex_attributes(self.pairs, self.degrees, ["a", "b"], self.hot)

    def shared_neighbors(
        self, query_pairs: DataFrame, x: str = "a", y: str = "b"
    ) -> DataFrame:
        """Return each row of ``query_pairs`` once per common neighbour of ``x`` and ``y``, added as ``shared``."""
        return shared_neighbors(self.arcs, self.busy, query_pairs, x, y)


def shared_neighbors(
    arcs_df: DataFrame,
    high_degree: ScratchTable,
    query_pairs: DataFrame,
    x: str = "a",
    y: str = "b",
) -> DataFrame:
    """Compute ``UndirectedGraph.shared_neighbors`` from the materialized arcs of the queried vertices.

    ``arcs_df`` may contain duplicates. If both vertices are low-degree, their adjacency lists are intersected.
    Otherwise only the lower-degree endpoint is expanded, so the cost of querying a hub is bounded by the degree of
    the other endpoint.
    """
    query_table = ScratchTable(query_pairs)
    hot_ids = hot_keys(query_table, x, y)
    low_degree_arcs = broadcast_or_salted_join(
        arcs_df, high_degree.rows, high_degree.count, "id", "left_anti"
    ).repartition("id")
    joined = join_vertex_attributes(
        query_table.rows,
        low_degree_arcs.groupBy("id").agg(F.collect_set("neighbor").alias("_list")),
        [x, y],
        hot_ids,
        "left",
    )
    intersection = F.array_intersect(f"_list_{x}", f"_list_{y}")
    if not high_degree.count:
        return joined.select(
            *query_pairs.columns, F.explode(intersection).alias("shared")
        )

    n_high_degree = sum(
        (F.col(f"degree_{id_col}") > 0).cast("int") for id_col in (x, y)
    )
    endpoints = F.when(
        precedes_by_degree(x, y), named_struct(_near=x, _far=y)
    ).otherwise(named_struct(_near=y, _far=x))
    classified = with_high_degrees(joined, high_degree, x, y).select(
        *query_pairs.columns,
        n_high_degree.alias("_n_busy"),
        F.when(n_high_degree > 0, endpoints).alias("_ends"),
        F.when(n_high_degree > 0, F.coalesce(f"_list_{x}", f"_list_{y}"))
        .otherwise(intersection)
        .alias("_list"),
    )
    classified = materialize(classified)
    high_degree_arcs = materialize(
        broadcast_or_salted_join(
            arcs_df, high_degree.rows, high_degree.count, "id", "left_semi"
        ).distinct()
    )
    exploded = classified.select(
        *query_pairs.columns, "_ends._far", F.explode("_list").alias("shared")
    )
    high_degree_pairs = classified.filter(F.col("_n_busy") == 2).select(
        *query_pairs.columns, "_ends.*"
    )
    candidates = union_all(
        exploded.dropna(subset="_far"),
        skew_join(high_degree_pairs, high_degree_arcs.toDF("_near", "shared"), "_near"),
    )
    hot_ids = hot_ids and sorted(
        {
            *hot_ids,
            *select_hot_keys(
                high_degree.rows, get_hot_key_row_threshold(arcs_df.sparkSession)
            ),
        }
    )
    matched = salted_join(
        candidates,
        high_degree_arcs.toDF("_far", "shared"),
        ["_far", "shared"],
        hot_ids,
        "left_semi",
    )
    return union_all(exploded.filter(F.col("_far").isNull()), matched).select(
        *query_pairs.columns, "shared"
    )


def get_probe_pairs(probes: DataFrame) -> DataFrame:
    """Normalize the ``src`` and ``dst`` of ``probes`` to distinct pairs ``a < b``."""
    return (
        probes.filter(F.col("src") != F.col("dst"))
        .select(*ordered_pair("src", "dst"))
        .distinct()
    )


def join_probe_results(probes: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``probes`` to ``results`` keyed by ``a < b``. Probes with null or equal endpoints never match."""
    # Probes with two null endpoints get the join key (0, 0), so null skew is salted like any other hot key.
    keyed = probes.select("*", *ordered_pair("src", "dst")).fillna(0, ["a", "b"])
    return salted_join(
        keyed, results, ["a", "b"], hot_keys(keyed, "a", "b"), "left"
    ).drop("a", "b")
