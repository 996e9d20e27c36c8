"""Friend circles (connected components of ego networks) and maximal cliques, both computed from triangles."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.operators.components import connected_components
from edgeframe.operators.friends import friend_graph
from edgeframe.operators.triangles import (
    list_triangles,
    explode_triangle_edges,
    triangles_by_base_edge,
)
from edgeframe.support.frames import union_all
from edgeframe.support.scratch import ScratchTable, cleanup_scratch_tables, materialize
from edgeframe.support.skew import hot_keys, salted_join

# Pickle this module by value so executors can run the clique search without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@cleanup_scratch_tables
def personal_circles(edges: DataFrame) -> DataFrame:
    """For each ``id`` and ``friend``, return the friend's ``circle`` (its smallest member id) and ``n_members``.

    Two friends share a circle if a path through the person's other friends connects them. Each (person, friend) arc
    becomes a vertex in an auxiliary graph, and each triangle corner links two of those vertices. A single connected
    components run then finds everyone's circles, without collecting a hub's friends in one task.
    """
    graph = friend_graph(edges)
    indexed_arcs = materialize(
        graph.arcs.toDF("id", "friend").withColumn(
            "view", F.monotonically_increasing_id()
        )
    )
    arc_links = explode_triangle_edges(list_triangles(graph))
    for friend_col, endpoint_col in (("a", "src"), ("b", "dst")):
        arc_links = salted_join(
            arc_links,
            indexed_arcs.toDF("opposite", friend_col, endpoint_col),
            ["opposite", friend_col],
            graph.hot,
        )
    components = connected_components(
        materialize(arc_links.select("src", "dst"))
    ).withColumnRenamed("id", "view")
    memberships = ScratchTable(indexed_arcs.join(components, "view"))
    circle_ids = memberships.rows.groupBy("component").agg(
        F.min("friend").alias("circle")
    )
    with_circle_ids = salted_join(
        memberships.rows, circle_ids, ["component"], hot_keys(memberships, "component")
    )
    singletons = indexed_arcs.join(memberships.rows, "view", "left_anti").select(
        "id", "friend", "friend", F.lit(1)
    )
    return with_circle_ids.select("id", "friend", "circle", "n_members").union(
        singletons
    )


@cleanup_scratch_tables
def friend_cliques(edges: DataFrame, min_members: int = 4) -> DataFrame:
    """Return the sorted ``members`` and ``n_members`` of each maximal clique with at least ``min_members`` members.

    Each clique is found from its first vertex in degree order by searching that vertex's later neighbours, which are
    few even for a hub (Eppstein, Loeffler and Strash, 2010). An earlier neighbour is needed only for the maximality
    check, as a *cover*: the set of later neighbours it is adjacent to. Any clique within a cover can be extended, so
    it is not maximal. Covers are deduplicated before being grouped by vertex.
    """
    if min_members < 3:
        raise ValueError(f"min_members must be at least 3, not {min_members}")
    edge_triangles = materialize(
        triangles_by_base_edge(friend_graph(edges)).filter(F.size("thirds") > 0)
    )
    covers = (
        edge_triangles.filter(F.size("thirds") >= min_members - 1)
        .select("v", F.sort_array("thirds"))
        .distinct()
    )

    def find_cliques(neighborhood: pa.Table) -> pa.Table:
        vertex = neighborhood["u"][0].as_py()
        rows = zip(neighborhood["v"].to_pylist(), neighborhood["thirds"].to_pylist())
        member_lists = [
            sorted([vertex, *neighbors])
            for neighbors in _maximal_cliques(list(rows), min_members - 1)
        ]
        return pa.table({"members": pa.array(member_lists, pa.list_(pa.int64()))})

    cliques = (
        union_all(edge_triangles, covers.toDF("u", "thirds"))
        .groupBy("u")
        .applyInArrow(find_cliques, "members array<bigint>")
    )
    return cliques.withColumn("n_members", F.size("members").cast("long"))


def _maximal_cliques(
    rows: list[tuple[int | None, list[int]]], min_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield maximal cliques using Bron-Kerbosch with pivoting.

    Each row is either a vertex and a subset of its neighbours, or None and a cover (see ``friend_cliques``).
    """
    adjacency: dict[int, set[int]] = {}
    for vertex, neighbors in rows:
        for neighbor in neighbors if vertex is not None else ():
            adjacency.setdefault(vertex, set()).add(neighbor)
            adjacency.setdefault(neighbor, set()).add(vertex)
    stack = [
        ((), set(adjacency), [set(cover) for vertex, cover in rows if vertex is None])
    ]
    while stack:
        clique, candidates, covers = stack.pop()
        if len(clique) + len(candidates) < min_size:
            continue
        if not candidates and not covers:
            yield clique
        pivot_neighbors = max(
            (
                neighbor_set & candidates
                for neighbor_set in [*covers, *map(adjacency.get, candidates)]
            ),
            key=len,
            default=set(),
        )
        for vertex in candidates - pivot_neighbors:
            stack.append(
                (
                    (*clique, vertex),
                    candidates & adjacency[vertex],
                    [cover for cover in covers if vertex in cover],
                )
            )
            candidates.remove(vertex)
            covers.append(adjacency[vertex])
