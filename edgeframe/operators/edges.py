"""Edge and vertex tables: cleaning, reversing, counting, renumbering and comparing."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.pairs import ordered_pair
from edgeframe.support.frames import union_all
from edgeframe.support.ordering import with_offsets
from edgeframe.support.scratch import ScratchTable
from edgeframe.support.skew import join_vertex_attributes, hot_keys

# Bit flags for the edge directions between a pair a < b.
UPWARD, DOWNWARD = 1, 2
BIDIRECTIONAL = UPWARD | DOWNWARD

_LINE_BLOCK_BITS = 16


def clean_edges(edges: DataFrame) -> DataFrame:
    """Select ``src`` and ``dst`` as bigint and drop rows where either is null. Duplicates and self-loops are kept."""
    typed_edges = edges.select(F.col("src").cast("long"), F.col("dst").cast("long"))
    return typed_edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Return the cleaned edges without self-loops. Duplicates are kept."""
    return clean_edges(edges).filter(F.col("src") != F.col("dst"))


def links(edges: DataFrame) -> DataFrame:
    """Return the simple directed graph: deduplicated edges without self-loops."""
    return drop_self_loops(edges).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    return clean_edges(edges).select(
        F.col("dst").alias("src"), F.col("src").alias("dst")
    )


def pair_counts(edges: DataFrame) -> DataFrame:
    """Return pairs ``a <= b`` with ``n_edges``, the number of edges between them in either direction."""
    return (
        clean_edges(edges)
        .groupBy(*ordered_pair("src", "dst"))
        .agg(F.count("*").alias("n_edges"))
    )


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Return the simple undirected graph as pairs ``a < b``."""
    return drop_self_loops(edges).select(*ordered_pair("src", "dst")).distinct()


def pair_directions(edges: DataFrame) -> DataFrame:
    """Return pairs ``a < b`` with a ``ways`` bitmask: ``UPWARD`` (a->b), ``DOWNWARD`` (b->a) or ``BIDIRECTIONAL``."""
    direction = F.when(F.col("src") < F.col("dst"), UPWARD).otherwise(DOWNWARD)
    return (
        drop_self_loops(edges)
        .groupBy(*ordered_pair("src", "dst"))
        .agg(F.bit_or(direction).alias("ways"))
    )


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into two rows, one per endpoint ``id``."""
    return clean_edges(edges).select(F.explode(F.array("src", "dst")).alias("id"))


def vertices(edges: DataFrame) -> DataFrame:
    """Return each distinct ``id`` that appears as an edge endpoint."""
    return edge_endpoints(edges).distinct()


def self_loops(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``n_loops`` for each vertex with a self-loop."""
    loops = clean_edges(edges).filter(F.col("src") == F.col("dst"))
    return loops.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n_loops"))


def graph_size(edges: DataFrame) -> DataFrame:
    """Return one row with ``n_vertices`` and ``n_edges``, computed in a single scan."""
    n_edges = F.shiftright(F.count("*"), 1)
    return edge_endpoints(edges).agg(
        F.count_distinct("id").alias("n_vertices"), n_edges.alias("n_edges")
    )


def edge_prefix(numbered_edges: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Return the first ``floor(n * fraction) - 1`` of n edges by ``file_name`` and ``line_no``, for trial runs.

    To avoid a global sort, edges are counted per block of lines to locate the block where the sample ends. The cutoff
    line is taken from that block alone and applied as a filter.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    file_name = F.col("file_name")
    line_no = F.col("line_no")
    block = F.shiftright(line_no, _LINE_BLOCK_BITS)
    block_counts = ScratchTable(
        numbered_edges.groupBy(file_name, block.alias("block")).count(),
        n_edges=F.sum("count"),
    )
    sample_size = (
        math.floor((block_counts.metrics["n_edges"] or 0) * Fraction(str(fraction))) - 1
    )
    if sample_size < 1:
        return numbered_edges.limit(0)

    block_offsets = with_offsets(
        block_counts.rows, [], ["file_name", "block"], weight="count"
    )
    last_block = (
        block_offsets.filter(F.col("offset") < sample_size)
        .orderBy(F.desc("offset"))
        .first()
    )
    in_last_file = file_name == last_block.file_name
    last_lines = (
        numbered_edges.filter(in_last_file & (block == last_block.block))
        .orderBy(line_no)
        .limit(sample_size - last_block.offset)
    )
    last_line_no = last_lines.agg(F.max(line_no)).first()[0]
    return numbered_edges.filter(
        (file_name < last_block.file_name) | (in_last_file & (line_no <= last_line_no))
    )


def vertex_numbers(edges: DataFrame) -> DataFrame:
    """Assign each vertex a contiguous, zero-based ``number`` in ``id`` order."""
    return with_offsets(vertices(edges), [], ["id"]).withColumnRenamed(
        "offset", "number"
    )


def renumber_edges(edges: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Add ``new_src`` and ``new_dst`` to every edge, using a mapping produced by ``vertex_numbers``."""
    edges = clean_edges(edges)
    renumbered = join_vertex_attributes(
        edges,
        id_mapping.select("id", F.col("number").alias("new")),
        ["src", "dst"],
        hot_vertices(edges),
    )
    return renumbered.select("src", "dst", "new_src", "new_dst")


def snapshot_diff(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return the distinct edges present in only one snapshot, with ``status`` 'added' or 'removed'."""
    tagged_old = clean_edges(old_edges).withColumn("is_new", F.lit(False))
    tagged_new = clean_edges(new_edges).withColumn("is_new", F.lit(True))
    status = F.when(F.bool_and("is_new"), "added").when(~F.bool_or("is_new"), "removed")
    return (
        union_all(tagged_old, tagged_new)
        .groupBy("src", "dst")
        .agg(status.alias("status"))
        .dropna(subset=["status"])
    )


def hot_vertices(edges: DataFrame) -> list[int]:
    """Return the ids of skewed vertices, which have too many edges for a single task."""
    return hot_keys(clean_edges(edges), "src", "dst")
