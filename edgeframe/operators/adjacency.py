"""Neighbourhood operators: adjacency lists, degrees and degree ordering."""

from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.pairs import precedes_by_degree, explode_structs, named_struct
from edgeframe.operators.edges import (
    DOWNWARD,
    UPWARD,
    clean_edges,
    hot_vertices,
    links,
    pair_directions,
    undirected_edges,
)
from edgeframe.operators.undirected import join_probe_results, arcs
from edgeframe.support.ordering import collect_sorted_lists, with_list_offsets
from edgeframe.support.scratch import materialize
from edgeframe.support.skew import join_vertex_attributes, hot_keys, skew_join

Direction = Literal["in", "out", "both"]
DIRECTIONS = get_args(Direction)


def validate_direction(direction: str) -> None:
    """Raise ``ValueError`` unless ``direction`` is 'in', 'out' or 'both'."""
    if direction not in DIRECTIONS:
        raise ValueError(
            f"direction must be one of {', '.join(DIRECTIONS)}, not {direction!r}"
        )


def _directed_adjacency_lists(
    edges: DataFrame, vertex_col: str, neighbor_col: str, output_col: str
) -> DataFrame:
    entries = clean_edges(edges).select(
        F.col(vertex_col).alias("id"), F.col(neighbor_col).alias(output_col)
    )
    return collect_sorted_lists(entries, ["id"], hot_keys(entries, "id"))


def adjacency_out(edges: DataFrame) -> DataFrame:
    """Return ``id`` and sorted ``out_neighbors``, including duplicates, for each vertex with an outgoing edge."""
    return _directed_adjacency_lists(edges, "src", "dst", "out_neighbors")


def adjacency_in(edges: DataFrame) -> DataFrame:
    """Return ``id`` and sorted ``in_neighbors``, including duplicates, for each vertex with an incoming edge."""
    return _directed_adjacency_lists(edges, "dst", "src", "in_neighbors")


def _bidirectional_adjacency_lists(edges: DataFrame) -> DataFrame:
    null_id = F.lit(None).cast("long")
    entries = explode_structs(
        named_struct(id="dst", in_neighbors="src", out_neighbors=null_id),
        named_struct(id="src", in_neighbors=null_id, out_neighbors="dst"),
    )
    return collect_sorted_lists(
        clean_edges(edges).select(entries), ["id"], hot_vertices(edges)
    )


def adjacency_both(edges: DataFrame) -> DataFrame:
    """Return both adjacency lists for the vertices that have both incoming and outgoing edges."""
    return _bidirectional_adjacency_lists(edges).filter(
        (F.size("in_neighbors") > 0) & (F.size("out_neighbors") > 0)
    )


def adjacency_full(edges: DataFrame) -> DataFrame:
    """Return both adjacency lists for every vertex, ordered by id. A direction with no edges has an empty list."""
    return _bidirectional_adjacency_lists(edges).orderBy("id")


def adjacency_lists(edges: DataFrame, direction: Direction) -> DataFrame:
    """Dispatch to ``adjacency_in``, ``adjacency_out`` or ``adjacency_both`` based on ``direction``."""
    validate_direction(direction)
    return {"in": adjacency_in, "out": adjacency_out, "both": adjacency_both}[
        direction
    ](edges)


def adjacency_chunks(edges: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Split the 'in' and 'out' lists into chunks: ``direction``, ``id``, ``chunk_no`` (1-based) and ``neighbors``.

    Use this when an adjacency list may be too large for one row. No single task processes a hot vertex's entire list.
    """
    if chunk_size < 1:
        raise ValueError(f"chunk_size must be positive, not {chunk_size}")
    entries = clean_edges(edges).select(
        explode_structs(
            named_struct(direction=F.lit("in"), id="dst", neighbor="src"),
            named_struct(direction=F.lit("out"), id="src", neighbor="dst"),
        )
    )
    indexed_entries = with_list_offsets(
        entries, ["id", "direction"], ["neighbor"], hot_vertices(edges)
    )
    chunk_no = F.floor(F.col("offset") / chunk_size) + 1
    by_chunk = indexed_entries.groupBy("id", "direction", chunk_no.alias("chunk_no"))
    chunks = by_chunk.agg(F.sort_array(F.collect_list("neighbor")).alias("neighbors"))
    return chunks.select("direction", "id", "chunk_no", "neighbors")


def neighbors(edges: DataFrame, direction: Direction) -> DataFrame:
    """Return distinct (``id``, ``neighbor``) rows for a direction, without self-loops; 'both' unions 'in' and 'out'."""
    validate_direction(direction)
    if direction == "both":
        return arcs(undirected_edges(edges))
    vertex_col, neighbor_col = ("src", "dst") if direction == "out" else ("dst", "src")
    return links(edges).select(
        F.col(vertex_col).alias("id"), F.col(neighbor_col).alias("neighbor")
    )


def neighbors_by_direction(edges: DataFrame) -> DataFrame:
    """Compute ``neighbors`` for all three directions in a single shuffle, adding a ``direction`` column."""
    has_a_to_b, has_b_to_a = (
        F.col("ways").bitwiseAND(flag) != 0 for flag in (UPWARD, DOWNWARD)
    )
    entries = pair_directions(edges).select(
        explode_structs(
            named_struct(
                id="a", neighbor="b", outgoing=has_a_to_b, incoming=has_b_to_a
            ),
            named_struct(
                id="b", neighbor="a", outgoing=has_b_to_a, incoming=has_a_to_b
            ),
        )
    )
    directions = F.array(
        F.when(F.col("incoming"), "in"), F.when(F.col("outgoing"), "out"), F.lit("both")
    )
    return entries.select(
        F.explode(directions).alias("direction"), "id", "neighbor"
    ).dropna()


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``id``, ``in_degree``, ``out_degree`` and their sum ``degree``, counting duplicates and self-loops."""
    endpoints = explode_structs(
        named_struct(id="dst", incoming=F.lit(True)),
        named_struct(id="src", incoming=F.lit(False)),
    )
    return (
        clean_edges(edges)
        .select(endpoints)
        .groupBy("id")
        .agg(
            F.count_if("incoming").alias("in_degree"),
            F.count_if(~F.col("incoming")).alias("out_degree"),
            F.count("*").alias("degree"),
        )
    )


def is_connected(edges: DataFrame, probes: DataFrame) -> DataFrame:
    """Add ``connected_out``, ``connected_in`` and ``connected_any`` to each (``src``, ``dst``) row of ``probes``.

    Only direct links count. All three are false if either id is null or unknown, or if ``src`` equals ``dst``.
    """
    joined = join_probe_results(probes, pair_directions(edges))
    direction_mask = F.coalesce("ways", F.lit(0))
    has_a_to_b, has_b_to_a = (
        direction_mask.bitwiseAND(flag) != 0 for flag in (UPWARD, DOWNWARD)
    )
    is_ascending = F.col("src") < F.col("dst")
    return joined.select(
        *probes.columns,
        F.when(is_ascending, has_a_to_b).otherwise(has_b_to_a).alias("connected_out"),
        F.when(is_ascending, has_b_to_a).otherwise(has_a_to_b).alias("connected_in"),
        (direction_mask != 0).alias("connected_any"),
    )


def orient_by_degree(edges: DataFrame) -> DataFrame:
    """Orient each linked pair as (``lo``, ``hi``), ordering its vertices by degree and then by id."""
    with_degrees = join_vertex_attributes(
        undirected_edges(edges),
        degrees(edges).select("id", "degree"),
        ["a", "b"],
        hot_vertices(edges),
    )
    oriented = F.when(
        precedes_by_degree("a", "b"), named_struct(lo="a", hi="b")
    ).otherwise(named_struct(lo="b", hi="a"))
    return with_degrees.select(oriented.alias("pair")).select("pair.*")


def neighbor_pairs(edges: DataFrame, direction: Direction = "out") -> DataFrame:
    """Return each ``id`` with every pair of its neighbours ``a < b`` that both precede it in (degree, id) order.

    The output is quadratic in a vertex's neighbour count; pairs for a high-degree vertex are spread across many tasks.
    """
    vertex_degrees = degrees(edges).select("id", "degree")
    with_degrees = join_vertex_attributes(
        neighbors(edges, direction),
        vertex_degrees,
        ["id", "neighbor"],
        hot_vertices(edges),
    )
    preceding_neighbors = materialize(
        with_degrees.filter(precedes_by_degree("neighbor", "id")).select(
            "id", "neighbor"
        )
    )
    pairs = skew_join(
        preceding_neighbors.toDF("id", "a"), preceding_neighbors.toDF("id", "b"), "id"
    )
    return pairs.filter(F.col("a") < F.col("b"))
