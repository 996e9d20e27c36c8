"""Connected and strongly connected components.

Both algorithms propagate the label with the smallest hash in each neighborhood. Hashes, unlike ids, are not ordered
along a path, so a path of length n takes about log(n) contractions, or log(n) squared passes for strong components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.pairs import explode_structs, named_struct
from edgeframe.operators.adjacency import degrees
from edgeframe.operators.edges import (
    hot_vertices,
    links,
    undirected_edges,
    vertices,
    drop_self_loops,
)
from edgeframe.operators.undirected import arcs
from edgeframe.support.blocks import Block, Columns, BlockProgram, cached_block_graph
from edgeframe.support.frames import create_dataframe, union_all
from edgeframe.support.passes import (
    PartitionedEdges,
    LoopState,
    apply_passes,
    cached_partitioned_edges,
    with_self_loops,
)
from edgeframe.support.scratch import ScratchTable, cleanup_scratch_tables, materialize
from edgeframe.support.skew import join_vertex_attributes, hot_keys, salted_join

_PASSES_PER_SHORTCUT = 5

# These only affect how much of the graph is contracted before the full search. A pivot's rank fits in one byte.
_MAX_PIVOTS = 255
_PIVOT_PASSES = 20
_PIVOT_SELECTION_EDGES = 500_000


def _min_by_hash(label: Column, seed: int) -> Column:
    """Return an aggregate expression for the non-null ``label`` with the smallest hash."""
    return F.min_by(label, F.when(label.isNotNull(), F.xxhash64(F.lit(seed), label)))


def canonicalize_labels(
    labels: DataFrame, name: str, **extra_aggs: Column
) -> DataFrame:
    """Replace each vertex's arbitrary ``label`` with its group's smallest ``id``, as ``name``, and add ``n_members``.

    ``extra_aggs`` are additional aggregates over the rows of each group.
    """
    label_table = ScratchTable(labels)
    agg_exprs = [expr.alias(agg_name) for agg_name, expr in extra_aggs.items()]
    groups = label_table.rows.groupBy("label").agg(
        F.min("id").alias(name), F.count("*").alias("n_members"), *agg_exprs
    )
    return salted_join(
        label_table.rows.select("id", "label"),
        groups,
        ["label"],
        hot_keys(label_table, "label"),
    ).drop("label")


def _empty_labels(edges: DataFrame) -> DataFrame:
    return create_dataframe(edges.sparkSession, [], "id bigint, label bigint")


def _label_all_vertices(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return every vertex with its label, defaulting to its own id."""
    return (
        vertices(edges)
        .join(labels, "id", "left")
        .select("id", F.coalesce("label", "id").alias("label"))
    )


@cleanup_scratch_tables
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id``, ``component`` (the component's smallest id) and ``n_members``, ignoring edge direction.

    The graph is contracted until no edges remain: vertices merge when they share the same minimum-hash vertex
    within two hops (Lacki et al., "Connected Components at Scale via Local Contractions", 2018). Labels are then
    propagated back through the contractions, from the smallest graph to the largest.
    """
    graph = LoopState()
    contractions = []
    remaining_edges = undirected_edges(edges)
    while graph.save(remaining_edges).count:
        hot = graph.hot_keys("a", "b")
        min_label = _min_by_hash(F.col("label"), seed=len(contractions)).alias("label")
        adjacency = arcs(graph.rows)
        one_hop_labels = (
            adjacency.select("id", F.explode(F.array("id", "neighbor")).alias("label"))
            .groupBy("id")
            .agg(min_label)
        )
        messages = salted_join(adjacency, one_hop_labels, ["id"], hot)
        contractions.append(
            ScratchTable(messages.groupBy(F.col("neighbor").alias("id")).agg(min_label))
        )
        contracted = join_vertex_attributes(
            graph.rows, contractions[-1].rows, ["a", "b"], hot
        ).select("label_a", "label_b")
        remaining_edges = undirected_edges(contracted.toDF("src", "dst"))

    labels = _empty_labels(edges)
    for contraction in reversed(contractions):
        resolved = salted_join(
            contraction.rows,
            labels.toDF("label", "final"),
            ["label"],
            hot_keys(contraction, "label"),
            "left",
        )
        labels = resolved.select("id", F.coalesce("final", "label").alias("label"))
    return canonicalize_labels(_label_all_vertices(edges, labels), "component")


@cleanup_scratch_tables
def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``id``, ``component`` (its smallest id), ``n_members`` and ``is_closed`` (no edge leaves the component).

    Each vertex is labelled with its minimum-hash ancestor and descendant. If they are the same vertex, it belongs to
    that vertex's component. Members of a component always share both labels, so edges whose endpoints have different
    labels are dropped, and the search continues on all remaining subgraphs in parallel.

    Most edges of a social graph lie in one giant component. A cheaper search first contracts most of it to one vertex.
    """
    pivot_labels = _label_by_pivot(edges)
    contracted = join_vertex_attributes(
        drop_self_loops(edges), pivot_labels.rows, ["src", "dst"], hot_vertices(edges)
    )
    all_links = materialize(
        links(contracted.select("label_src", "label_dst").toDF("src", "dst"))
    )
    hot = hot_keys(all_links, "src", "dst")
    active_edges = LoopState(all_links)
    label_batches = [_empty_labels(edges)]
    while active_edges.save(_trim_sources_and_sinks(active_edges.rows, hot)).count:
        labels = _reachability_labels(active_edges.rows, seed=len(label_batches))
        is_resolved = F.col("ancestor") == F.col("descendant")
        label_batches.append(
            labels.filter(is_resolved).select("id", F.col("ancestor").alias("label"))
        )
        labelled_edges = join_vertex_attributes(
            active_edges.rows, labels.filter(~is_resolved), ["src", "dst"], hot
        )
        same_label_edges = labelled_edges.filter(
            "ancestor_src = ancestor_dst and descendant_src = descendant_dst"
        )
        active_edges.save(same_label_edges.select("src", "dst"))

    final_labels = union_all(*label_batches).toDF("label", "final")
    resolved = salted_join(
        _label_all_vertices(edges, pivot_labels.rows),
        final_labels,
        ["label"],
        hot_keys(pivot_labels, "label"),
        "left",
    )
    labels = materialize(
        resolved.select("id", F.coalesce("final", "label").alias("label"))
    )
    cross_component_edges = join_vertex_attributes(
        all_links, labels, ["src", "dst"], hot
    ).filter(F.col("label_src") != F.col("label_dst"))
    exit_vertices = (
        cross_component_edges.select(F.col("src").alias("id"))
        .distinct()
        .withColumn("is_exit", F.lit(True))
    )
    return canonicalize_labels(
        labels.join(exit_vertices, "id", "left"),
        "component",
        is_closed=F.count("is_exit") == 0,
    )


def _label_by_pivot(edges: DataFrame) -> ScratchTable:
    """Assign each linked ``id`` a ``label``: a nearby high-degree pivot in its strong component, or else its own id.

    Each vertex tracks the highest-ranked pivot that reaches it and the highest-ranked pivot that it reaches.
    Only changed values are propagated.
    """
    n_edges = edges.count()
    sample = drop_self_loops(edges).sample(
        _PIVOT_SELECTION_EDGES / max(n_edges, _PIVOT_SELECTION_EDGES), seed=0
    )
    ranked_vertices = degrees(sample).orderBy(
        (F.col("in_degree") * F.col("out_degree")).desc(), F.desc("degree"), "id"
    )
    pivots = np.array(
        [row.id for row in reversed(ranked_vertices.limit(_MAX_PIVOTS).collect())],
        np.int64,
    )

    def initialize(block: Block, inputs: Columns) -> tuple:
        ranks = np.zeros((2, len(block.ids)), np.uint8)
        _, vertex_indices, pivot_indices = np.intersect1d(
            block.ids, pivots, return_indices=True
        )
        ranks[:, vertex_indices] = pivot_indices + 1
        return ranks, ranks

    def send(block: Block, state: tuple) -> tuple[tuple, Iterator]:
        ranks, (forward_updates, backward_updates) = state
        return (ranks, None), zip(
            block.send(forward_updates, np.maximum),
            block.send(backward_updates, np.maximum, backward=True),
        )

    def update(block: Block, state: tuple, messages: list) -> tuple[tuple, bool]:
        previous_ranks = state[0]
        received_ranks = np.zeros((2, len(block.ids)), np.uint8)
        for direction, incoming in enumerate(zip(*messages)):
            block.receive(
                incoming, received_ranks[direction], np.maximum, backward=direction == 1
            )
        updates = received_ranks * (received_ranks > previous_ranks)
        return (np.maximum(previous_ranks, received_ranks), updates), bool(
            updates.any()
        )

    def finalize(block: Block, state: tuple) -> Columns:
        (ancestors, descendants), labels = state[0], block.ids.copy()
        in_pivot_component = (ancestors == descendants) & (ancestors > 0)
        labels[in_pivot_component] = pivots[ancestors[in_pivot_component] - 1]
        return {"id": block.ids, "label": labels}

    with cached_block_graph(links(edges), n_edges) as block_graph:
        pivot_labels, _ = block_graph.run(
            BlockProgram(initialize, send, update, finalize),
            "id bigint, label bigint",
            _PIVOT_PASSES,
        )
        return ScratchTable(pivot_labels)


def _trim_sources_and_sinks(edges: DataFrame, hot: list[int]) -> DataFrame:
    """Drop edges incident to sources and sinks, which cannot be part of a cycle."""
    internal_vertices = (
        degrees(edges)
        .filter((F.col("in_degree") > 0) & (F.col("out_degree") > 0))
        .select("id")
    )
    return join_vertex_attributes(
        edges, internal_vertices, ["src", "dst"], hot, "left_semi"
    ).select("src", "dst")


def _reachability_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return the minimum-hash ``ancestor`` and ``descendant`` of each ``id``, including the vertex itself."""
    forward_edge = named_struct(src="src", dst="dst", along=F.lit(True))
    backward_edge = named_struct(src="dst", dst="src", along=F.lit(False))
    with cached_partitioned_edges(
        with_self_loops(
            edges.select(explode_structs(forward_edge, backward_edge)), vertices(edges)
        )
    ) as partitioned_edges:
        propagate = partial(_propagate_reachability, partitioned_edges, seed)
        labels = partitioned_edges.links.filter(F.col("along").isNull()).select(
            "src", "src", "src"
        )
        labels = labels.toDF("id", "ancestor", "descendant")
        state = LoopState()
        while state.save(
            apply_passes(labels, propagate, _PASSES_PER_SHORTCUT),
            changed=F.bool_or("changed"),
        ).metrics["changed"]:
            labels = _shortcut_labels(
                state.rows.drop("changed"), state.hot_keys("ancestor", "descendant")
            )
    return state.rows.drop("changed")


def _propagate_reachability(
    partitioned_edges: PartitionedEdges, seed: int, labels: DataFrame
) -> DataFrame:
    is_forward = F.col("along")
    is_self_loop = F.col("along").isNull()
    ancestor = _min_by_hash(F.when(is_self_loop | is_forward, F.col("ancestor")), seed)
    descendant = _min_by_hash(
        F.when(is_self_loop | ~is_forward, F.col("descendant")), seed
    )
    changed = (ancestor != F.max(F.when(is_self_loop, F.col("ancestor")))) | (
        descendant != F.max(F.when(is_self_loop, F.col("descendant")))
    )
    messages = partitioned_edges.send(labels).groupBy(F.col("dst").alias("id"))
    return messages.agg(
        ancestor.alias("ancestor"),
        descendant.alias("descendant"),
        changed.alias("changed"),
    )


def _shortcut_labels(labels: DataFrame, hot: list[int]) -> DataFrame:
    """Apply pointer jumping: replace each ancestor with its own ancestor, and likewise for descendants."""
    updated_labels = labels
    for name in ("ancestor", "descendant"):
        next_labels = labels.select("id", name).toDF(name, "further")
        updated_labels = (
            salted_join(updated_labels, next_labels, [name], hot)
            .drop(name)
            .withColumnRenamed("further", name)
        )
    return updated_labels
