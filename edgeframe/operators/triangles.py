"""Triangle enumeration, and the directed motifs and local metrics derived from it.

These operators share one enumeration algorithm. Each edge is oriented from its lower-degree to its higher-degree
endpoint, so no vertex has more than sqrt(2m) forward neighbours and the largest hub has none (Suri and
Vassilvitskii, "Counting Triangles and the Curse of the Last Reducer", 2011). Each triangle is then found exactly once,
by intersecting the forward adjacency lists of its first two vertices. Low-degree vertices have short lists under any
ordering, so they are ordered by id, and degrees are looked up only for high-degree vertices.
"""

from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.pairs import (
    precedes_by_degree,
    explode_structs,
    ordered_pair,
    ordered_triple,
    pair_count,
    named_struct,
)
from edgeframe.operators.edges import (
    DOWNWARD,
    UPWARD,
    clean_edges,
    links,
    pair_directions,
    self_loops,
    undirected_edges,
    vertices,
    drop_self_loops,
)
from edgeframe.operators.undirected import (
    UndirectedGraph,
    arcs,
    find_high_degree_vertices,
    shared_neighbors,
    with_high_degrees,
)
from edgeframe.support.frames import union_all
from edgeframe.support.scratch import ScratchTable, cleanup_scratch_tables, materialize
from edgeframe.support.skew import (
    join_vertex_attributes,
    hot_keys,
    salted_join,
    skew_join,
)

# Maximum adjacency list length for which a triangle's edge values are looked up by linear search.
_MAX_SEARCHED_LIST = 256


def _orient_edges(graph: UndirectedGraph, *edge_cols: Column) -> DataFrame:
    """Orient each edge from ``id`` to ``later``, adding ``degree`` if the target is high-degree. Partition by ``id``."""
    forward = F.when(
        precedes_by_degree("a", "b"), named_struct(id="a", later="b")
    ).otherwise(named_struct(id="b", later="a"))
    endpoint_cols = (
        forward.id.alias("id"),
        forward.later.alias("later"),
        F.greatest("degree_a", "degree_b").alias("degree"),
    )
    return (
        with_high_degrees(graph.pairs, graph.busy, "a", "b")
        .select(*endpoint_cols, *edge_cols)
        .repartition("id")
    )


def _forward_adjacency(graph: UndirectedGraph, *edge_cols: Column) -> ScratchTable:
    """Collect the sorted forward neighbours (``later``) per ``id``, with a parallel array for each of ``edge_cols``."""
    oriented = _orient_edges(graph, *edge_cols)
    array_cols = oriented.drop("id", "degree").columns
    adjacency = oriented.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("degree", *array_cols))).alias("entries")
    )
    return ScratchTable(
        adjacency.select("id", *(f"entries.{name}" for name in array_cols)),
        longest=F.max(F.size("later")),
    )


def _join_forward_adjacency(
    graph: UndirectedGraph, adjacency: DataFrame, *edge_cols: Column
) -> DataFrame:
    """Join each edge ``u``, ``v`` to the ``_forward_adjacency`` lists of both endpoints.

    Only the part of u's list that comes after v needs to be shuffled.
    """
    array_cols = adjacency.drop("id").columns
    suffix_length = F.size("later") - F.col("place") - 1
    suffixes = [
        F.slice(name, F.col("place") + 2, suffix_length).alias(f"u_{name}")
        for name in array_cols
    ]
    exploded = adjacency.select("*", F.posexplode("later").alias("place", "v")).filter(
        suffix_length > 0
    )
    v_adjacency = adjacency.toDF("v", *(f"v_{name}" for name in array_cols))
    return salted_join(
        exploded.select(F.col("id").alias("u"), "v", *edge_cols, *suffixes),
        v_adjacency,
        ["v"],
        graph.hot,
    )


def triangles_by_base_edge(graph: UndirectedGraph) -> DataFrame:
    """Return oriented edges ``u``, ``v`` with ``thirds``, a possibly empty array of their common forward neighbours."""
    joined = _join_forward_adjacency(graph, _forward_adjacency(graph).rows)
    return joined.select(
        "u", "v", F.array_intersect("u_later", "v_later").alias("thirds")
    )


def _triangles_with_edge_values(
    graph: UndirectedGraph, edge_value: Column
) -> DataFrame:
    """Return each triangle ``u``, ``v``, ``w`` with the ``edge_value`` of its edges as ``uv``, ``uw`` and ``vw``.

    If any adjacency list is too long for linear search, neighbours are grouped by edge value, so the values for each
    intersection are known without a lookup.
    """
    third_vertex = F.explode(F.array_intersect("u_later", "v_later")).alias("w")
    adjacency = _forward_adjacency(graph, edge_value)
    if (adjacency.metrics["longest"] or 0) <= _MAX_SEARCHED_LIST:
        value_lookups = (
            F.element_at(
                f"{endpoint}_side",
                F.array_position(f"{endpoint}_later", F.col("w")).cast("int"),
            )
            for endpoint in "uv"
        )
        joined = _join_forward_adjacency(
            graph, adjacency.rows, F.get("side", "place").alias("uv")
        )
        return (
            joined.select("*", third_vertex)
            .select("u", "v", "w", "uv", *value_lookups)
            .toDF("u", "v", "w", "uv", "uw", "vw")
        )

    adjacency.drop()
    neighbors_by_value = (
        _orient_edges(graph, edge_value)
        .groupBy("id", "side")
        .agg(F.collect_list("later").alias("later"))
    )
    grouped_adjacency = materialize(
        neighbors_by_value.groupBy("id").agg(
            F.collect_list(F.struct("side", "later")).alias("lists")
        )
    )
    exploded = grouped_adjacency.select(
        F.col("id").alias("u"), "lists", F.inline("lists").alias("uv", "later")
    )
    exploded = (
        exploded.filter(F.size("lists") + F.size("later") > 2)
        .withColumn("v", F.explode("later"))
        .drop("later")
    )
    joined = salted_join(
        exploded, grouped_adjacency.toDF("v", "v_lists"), ["v"], graph.hot
    )
    joined = joined.select("*", F.inline("lists").alias("uw", "u_later"))
    joined = joined.select("*", F.inline("v_lists").alias("vw", "v_later"))
    return joined.select("u", "v", "uv", "uw", "vw", third_vertex)


def list_triangles(graph: UndirectedGraph, attribute: str | None = None) -> DataFrame:
    """Return each triangle as ``a < b < c``, with the optional edge ``attribute`` as ``ab``, ``ac`` and ``bc``."""
    if not attribute:
        triangles_df = (
            triangles_by_base_edge(graph)
            .select("u", "v", F.explode_outer("thirds").alias("w"))
            .dropna()
        )
        return triangles_df.select(*ordered_triple("u", "v", "w"))

    def get_opposite_edge(vertex_col: str) -> Column:
        vertex = F.col(vertex_col)
        return (
            F.when(vertex == F.col("u"), F.col("vw"))
            .when(vertex == F.col("v"), F.col("uw"))
            .otherwise(F.col("uv"))
        )

    triangles_with_values = _triangles_with_edge_values(
        graph, F.col(attribute).alias("side")
    ).select("*", *ordered_triple("u", "v", "w"))
    return triangles_with_values.select(
        "a",
        "b",
        "c",
        get_opposite_edge("c").alias("ab"),
        get_opposite_edge("b").alias("ac"),
        get_opposite_edge("a").alias("bc"),
    )


@cleanup_scratch_tables
def directed_triangles(edges: DataFrame) -> DataFrame:
    """Return each triangle ``a < b < c`` with the direction bitmasks of its edges as ``ab``, ``ac`` and ``bc``."""
    return list_triangles(UndirectedGraph(pair_directions(edges)), "ways")


def explode_triangle_vertices(triangles_df: DataFrame) -> DataFrame:
    """Explode each triangle into one row per vertex, replacing ``a``, ``b`` and ``c`` with ``id``."""
    return triangles_df.withColumn("id", F.explode(F.array("a", "b", "c"))).drop(
        "a", "b", "c"
    )


def explode_triangle_edges(triangles_df: DataFrame) -> DataFrame:
    """Explode each triangle into one row per edge ``a < b``, with the ``opposite`` vertex."""
    return triangles_df.select(
        explode_structs(
            *(named_struct(a=x, b=y, opposite=z) for x, y, z in ("abc", "acb", "bca"))
        )
    )


@cleanup_scratch_tables
def triangles(edges: DataFrame) -> DataFrame:
    """Return each triangle once as ``a < b < c``, ignoring edge direction."""
    return list_triangles(UndirectedGraph(undirected_edges(edges)))


def triangles_on_edges(target_edges: DataFrame, other_edges: DataFrame) -> DataFrame:
    """Return each triangle ``a < b < c`` once per edge it has in ``target_edges``, with that edge's other columns.

    The graph is the union of ``target_edges``, which holds distinct pairs ``a < b``, and ``other_edges``, whose pairs
    may be unordered or duplicated. Only rows incident to an endpoint of a target edge are processed.
    """
    endpoints = materialize(arcs(target_edges).select("id").distinct())
    incident_arcs = salted_join(
        arcs(other_edges.select("a", "b")),
        endpoints,
        ["id"],
        hot_keys(other_edges, "a", "b"),
        "left_semi",
    )
    adjacency = drop_self_loops(
        incident_arcs.union(arcs(target_edges.select("a", "b"))).toDF("src", "dst")
    )
    return triangles_from_adjacency(
        target_edges, materialize(adjacency.toDF("id", "neighbor"))
    )


def triangles_from_adjacency(
    target_edges: DataFrame, adjacency: DataFrame
) -> DataFrame:
    """Compute ``triangles_on_edges`` from a materialized table of every ``neighbor`` of each target endpoint ``id``."""
    common_neighbors = shared_neighbors(
        adjacency, find_high_degree_vertices(adjacency), target_edges
    )
    return common_neighbors.select(
        *ordered_triple("a", "b", "shared"), *target_edges.drop("a", "b").columns
    )


def triangle_weights(edges: DataFrame) -> DataFrame:
    """Return each triangle ``a < b < c`` with its ``weight``: the number of transitive triples and directed cycles.

    Any choice of one link per vertex pair forms one or the other, so the weight is the product of the link counts.
    """
    weight = F.bit_count("ab") * F.bit_count("ac") * F.bit_count("bc")
    return directed_triangles(edges).select(
        "a", "b", "c", weight.cast("double").alias("weight")
    )


def multigraph_triangle_weights(edges: DataFrame) -> DataFrame:
    """Return ``vertices`` and ``weight`` per vertex set with a closed triple, including duplicate edges and self-loops.

    Each combination of edges x->y, y->z, x->z adds 1. Each combination x->y, y->z, z->x adds 1/3, or 1 if x is z.
    Combinations are counted rather than enumerated, so a million duplicates of an edge cost no more than one:

    * for three vertices, the weight is the product of the three edge multiplicities;
    * for two vertices with p and q edges in the two directions and l self-loops in total, l * (p^2 + q^2 + 8pq/3);
    * for one vertex with l self-loops, 2 * l^3.
    """
    n_upward = F.count_if(F.col("src") < F.col("dst"))
    edges_by_pair = drop_self_loops(edges).groupBy(*ordered_pair("src", "dst"))
    graph = UndirectedGraph(
        edges_by_pair.agg(
            F.count("*").cast("double").alias("n_edges"), n_upward.alias("n_upward")
        )
    )
    loop_counts = materialize(
        self_loops(edges).withColumn("n_loops", F.col("n_loops").cast("double"))
    )

    def select_weights(
        df: DataFrame, vertex_cols: list[str], weight: Column
    ) -> DataFrame:
        return df.select(
            F.array(*vertex_cols).alias("vertices"), weight.alias("weight")
        )

    p = F.col("n_upward").cast("double")
    q = F.col("n_edges") - F.col("n_upward")
    n_loops = F.zeroifnull("n_loops_a") + F.zeroifnull("n_loops_b")
    pairs_with_loops = join_vertex_attributes(
        graph.pairs, loop_counts, ["a", "b"], graph.hot, "left"
    ).filter(n_loops > 0)
    return union_all(
        select_weights(
            list_triangles(graph, "n_edges"),
            ["a", "b", "c"],
            F.col("ab") * F.col("ac") * F.col("bc"),
        ),
        select_weights(
            pairs_with_loops,
            ["a", "b"],
            n_loops * (3 * p * p + 3 * q * q + 8 * p * q) / 3,
        ),
        select_weights(loop_counts, ["id"], 2 * F.pow("n_loops", 3)),
    )


def triangle_count(edges: DataFrame, multigraph: bool = False) -> DataFrame:
    """Return ``n_triangles`` in one row. With ``multigraph``, count the rows of ``multigraph_triangle_weights``."""
    triangles_df = (
        multigraph_triangle_weights(edges) if multigraph else triangles(edges)
    )
    return triangles_df.agg(F.count("*").alias("n_triangles"))


def count_triangles_by_vertex(graph: UndirectedGraph) -> DataFrame:
    """Return ``id`` and ``n_triangles`` for each vertex in at least one triangle."""
    return (
        explode_triangle_vertices(list_triangles(graph))
        .groupBy("id")
        .agg(F.count("*").alias("n_triangles"))
    )


def count_triangles_by_edge(graph: UndirectedGraph) -> DataFrame:
    """Return the common neighbour count ``n_common`` for each edge ``a < b`` in at least one triangle."""
    return (
        explode_triangle_edges(list_triangles(graph))
        .groupBy("a", "b")
        .agg(F.count("*").alias("n_common"))
    )


def vertex_triangles(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``n_triangles`` for every vertex, including those with no triangles."""
    counts = count_triangles_by_vertex(UndirectedGraph(undirected_edges(edges)))
    return vertices(edges).join(counts, "id", "left").fillna(0)


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Return ``n_neighbors``, ``n_pairs`` and the local clustering ``coefficient`` for each vertex.

    The coefficient is the fraction of neighbour pairs that are linked, or 0 if there are no pairs.
    """
    graph = UndirectedGraph(undirected_edges(edges))
    counts = (
        vertices(edges)
        .join(graph.degrees, "id", "left")
        .join(count_triangles_by_vertex(graph), "id", "left")
        .fillna(0)
    )
    n_pairs = pair_count("degree")
    return counts.select(
        "id",
        F.col("degree").alias("n_neighbors"),
        n_pairs.alias("n_pairs"),
        F.zeroifnull(F.try_divide("n_triangles", n_pairs)).alias("coefficient"),
    )


def tie_strength(edges: DataFrame) -> DataFrame:
    """Return the common neighbour count ``n_common`` and the neighbourhood ``overlap`` for each linked pair.

    Overlap is the Jaccard similarity of the endpoints' other neighbours: 0 for a bridge, 1 within an isolated clique.
    """
    graph = UndirectedGraph(undirected_edges(edges))
    edge_stats = (
        graph.sized_pairs()
        .join(count_triangles_by_edge(graph), ["a", "b"], "left")
        .fillna(0)
    )
    union_size = F.col("degree_a") + F.col("degree_b") - F.col("n_common") - 2
    return edge_stats.select(
        "a",
        "b",
        "n_common",
        F.zeroifnull(F.try_divide("n_common", union_size)).alias("overlap"),
    )


def two_hop_paths(edges: DataFrame, multigraph: bool = False) -> DataFrame:
    """Return every walk ``a -> b -> c``; ``a`` may equal ``c``. With ``multigraph``, keep duplicates and self-loops."""
    materialized_edges = materialize(clean_edges(edges) if multigraph else links(edges))
    return skew_join(
        materialized_edges.toDF("a", "b"), materialized_edges.toDF("b", "c"), "b"
    ).select("a", "b", "c")


def _has_link(src: str, dst: str) -> Column:
    """Check whether a ``directed_triangles`` row has a link from ``src`` to ``dst``, each one of 'a', 'b' or 'c'."""
    edge_col, direction = (src + dst, UPWARD) if src < dst else (dst + src, DOWNWARD)
    return F.col(edge_col).bitwiseAND(direction) != 0


def _closed_walks(
    edges: DataFrame, patterns: list[tuple[str, str, str, str]]
) -> DataFrame:
    """Return the walks x->y->z in each triangle whose closing edge matches a pattern ``(x, y, z, kind)``."""

    def match_walk(x: str, y: str, z: str, kind: str) -> Column:
        has_closing_edge = _has_link(x, z) if kind == "transitive" else _has_link(z, x)
        return F.when(
            _has_link(x, y) & _has_link(y, z) & has_closing_edge,
            named_struct(a=x, b=y, c=z, kind=F.lit(kind)),
        )

    walks = F.explode(F.array(*(match_walk(*pattern) for pattern in patterns)))
    return (
        directed_triangles(edges)
        .select(walks.alias("walk"))
        .filter(F.col("walk").isNotNull())
        .select("walk.*")
    )


def closure_counts(edges: DataFrame) -> DataFrame:
    """Count the closures of each walk ``a -> b -> c``, including duplicate edges and self-loops. Edges may be reused.

    ``n_transitive`` is the number of ways to choose the walk's two edges and an edge a->c, and ``n_cyclic`` the same
    with c->a. Counts come from multiplying edge multiplicities, not enumeration. Walks with no closure are excluded.
    """
    direction_counts = named_struct(
        up=F.count_if(F.col("src") < F.col("dst")),
        down=F.count_if(F.col("src") > F.col("dst")),
    )
    graph = UndirectedGraph(
        drop_self_loops(edges)
        .groupBy(*ordered_pair("src", "dst"))
        .agg(direction_counts.alias("ab"))
    )
    loop_counts = materialize(self_loops(edges))

    def get_edge_count(src: str, dst: str) -> Column:
        if src == dst:
            return F.col(f"n_loops_{src}")
        return F.col(f"{src}{dst}.up" if src < dst else f"{dst}{src}.down")

    def count_closures(df: DataFrame, vertex_cols: str) -> DataFrame:
        """Count the closures of every walk that visits all the vertices in ``vertex_cols``."""
        walk_structs = []
        for x, y, z in product(vertex_cols, repeat=3):
            if {x, y, z} == set(vertex_cols):
                n_walks = get_edge_count(x, y) * get_edge_count(y, z)
                walk_structs.append(
                    named_struct(
                        a=x,
                        b=y,
                        c=z,
                        n_transitive=n_walks * get_edge_count(x, z),
                        n_cyclic=n_walks * get_edge_count(z, x),
                    )
                )
        return df.select(explode_structs(*walk_structs)).filter(
            F.greatest("n_transitive", "n_cyclic") > 0
        )

    return union_all(
        count_closures(list_triangles(graph, "ab"), "abc"),
        count_closures(
            join_vertex_attributes(
                graph.pairs, loop_counts, ["a", "b"], graph.hot, "left"
            ),
            "ab",
        ),
        count_closures(loop_counts.toDF("a", "n_loops_a"), "a"),
    )


def walk_closure_audit(edges: DataFrame) -> DataFrame:
    """Measure how duplicate edges and self-loops inflate the two-hop walks through each ``id``, and their closures.

    ``n_walks``, ``n_transitive`` and ``n_cyclic`` count combinations of all edges; the ``n_clean_`` columns exclude
    duplicates and self-loops.
    """
    edge_counts = clean_edges(edges).groupBy("src", "dst").count()
    is_link = (F.col("src") != F.col("dst")).alias("is_link")
    endpoints = edge_counts.select(
        F.posexplode(F.array("dst", "src")).alias("leaves", "id"), "count", is_link
    )

    def count_walks(n_edges: Column) -> Column:
        return F.sum(n_edges * F.col("leaves")) * F.sum(n_edges * (1 - F.col("leaves")))

    walk_totals = endpoints.groupBy("id").agg(
        count_walks(F.col("count")).alias("n_walks"),
        count_walks(F.col("is_link").cast("long")).alias("n_clean_walks"),
    )
    is_triangle = F.size(F.array_distinct(F.array("a", "b", "c"))) == 3
    kinds = ("transitive", "cyclic")
    raw_aggs = [F.sum(f"n_{kind}").alias(f"n_{kind}") for kind in kinds]
    clean_aggs = [
        F.count_if(is_triangle & (F.col(f"n_{kind}") > 0)).alias(f"n_clean_{kind}")
        for kind in kinds
    ]
    closure_totals = (
        closure_counts(edges)
        .groupBy(F.col("b").alias("id"))
        .agg(*raw_aggs, *clean_aggs)
    )
    output_cols = [
        f"n_{prefix}{kind}" for prefix in ("", "clean_") for kind in ("walks", *kinds)
    ]
    return (
        walk_totals.filter(F.col("n_walks") > 0)
        .join(closure_totals, "id", "left")
        .fillna(0)
        .select("id", *output_cols)
    )


def closed_triples(edges: DataFrame, multigraph: bool = False) -> DataFrame:
    """Return walks ``a -> b -> c`` with ``kind`` 'transitive' if closed by a->c and 'cyclic' if closed by c->a.

    With ``multigraph``, returns one row per edge combination counted by ``closure_counts``.
    """
    if multigraph:
        kind_counts = explode_structs(
            *(
                named_struct(kind=F.lit(kind), n=f"n_{kind}")
                for kind in ("transitive", "cyclic")
            )
        )
        repeated_kind = F.explode(F.array_repeat("kind", F.col("n").cast("int"))).alias(
            "kind"
        )
        return (
            closure_counts(edges)
            .select("a", "b", "c", kind_counts)
            .select("a", "b", "c", repeated_kind)
        )
    return _closed_walks(
        edges,
        [
            (*walk, kind)
            for walk in permutations("abc")
            for kind in ("transitive", "cyclic")
        ],
    )


def directed_cycles(edges: DataFrame) -> DataFrame:
    """Return each cycle ``a -> b -> c -> a`` once, starting at its smallest id."""
    return _closed_walks(
        edges, [("a", "b", "c", "cyclic"), ("a", "c", "b", "cyclic")]
    ).drop("kind")
