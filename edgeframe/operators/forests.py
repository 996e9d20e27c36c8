"""Spanning forests and their subtrees, computed in a logarithmic number of passes regardless of tree depth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.pairs import ordered_pair, named_struct
from edgeframe.operators.undirected import arcs
from edgeframe.support.frames import create_dataframe, union_all
from edgeframe.support.ordering import with_list_offsets
from edgeframe.support.passes import LoopState
from edgeframe.support.scratch import ScratchTable, cleanup_scratch_tables, materialize
from edgeframe.support.skew import join_vertex_attributes, hot_keys, salted_join

# Landmarks require extra passes, so they are only worthwhile for long tours.
_MIN_STEPS_FOR_LANDMARKS = 50_000
_STEPS_PER_LANDMARK = 16
_SEGMENT_BITS = 10


@cleanup_scratch_tables
def spanning_forest(pairs: DataFrame) -> DataFrame:
    """Compute a spanning forest of the distinct ``pairs`` ``a < b`` using Boruvka's algorithm.

    Each component merges into its minimum-hash neighbor until no edges remain. An output edge's ``id`` identifies
    the component that merged along it, so exactly one vertex per tree never appears as an ``id``.
    """
    edge_batches = [
        create_dataframe(pairs.sparkSession, [], "id bigint, a bigint, b bigint")
    ]
    graph = LoopState()
    remaining_edges = pairs.select("a", "b", F.struct("a", "b").alias("pair"))
    while graph.save(remaining_edges).count:
        hot = graph.hot_keys("a", "b")
        min_edge = F.min(
            named_struct(
                lot=F.xxhash64(F.lit(len(edge_batches)), "neighbor"),
                target="neighbor",
                pair="pair",
            )
        )
        selected_edges = arcs(graph.rows).groupBy("id").agg(min_edge.alias("first"))
        selected_edges = materialize(
            selected_edges.select("id", "first.target", "first.pair")
        )
        with_next_target = salted_join(
            selected_edges,
            selected_edges.select("id", "target").toDF("target", "answer"),
            ["target"],
            hot,
        )
        # The only possible cycle is two components selecting each other; the smaller id becomes the root.
        is_root = (F.col("answer") == F.col("id")) & (F.col("id") < F.col("target"))
        edge_batches.append(with_next_target.filter(~is_root).select("id", "pair.*"))
        roots = _find_chain_ends(
            with_next_target.select(
                "id", F.when(is_root, F.col("id")).otherwise(F.col("target"))
            )
        )
        contracted = join_vertex_attributes(
            graph.rows, roots.drop("steps"), ["a", "b"], hot
        ).filter("target_a != target_b")
        remaining_edges = contracted.groupBy(*ordered_pair("target_a", "target_b")).agg(
            F.min("pair").alias("pair")
        )
    return materialize(union_all(*edge_batches))


@cleanup_scratch_tables
def euler_tour_subtrees(forest: DataFrame) -> DataFrame:
    """Return each ``id`` of a ``spanning_forest`` with its ``tree``, the tree's ``n_members`` and its ``parent``.

    Each vertex's subtree spans positions ``first`` to ``last`` in an Euler tour of its tree. The intervals of two
    vertices are nested if one is a descendant of the other, and disjoint otherwise. Roots have a null ``parent``.
    """
    numbered_edges = ScratchTable(
        forest.select("a", "b", F.monotonically_increasing_id().alias("number"))
    )
    hot = hot_keys(numbered_edges, "a", "b")
    numbered_arcs = arcs(numbered_edges.rows).withColumn(
        "step", 2 * F.col("number") + F.expr("int(id < neighbor)")
    )
    outgoing_arcs = materialize(
        with_list_offsets(numbered_arcs, ["id"], ["neighbor"], hot)
    )
    vertex_attrs = outgoing_arcs.groupBy("id").agg(F.count("*").alias("degree"))
    vertex_attrs = vertex_attrs.join(
        forest.select("id", F.lit(True).alias("has_parent")), "id", "left"
    )

    # The tour leaves a vertex by the edge after the one it entered on, and ends after the root's last edge.
    next_offset = F.col("offset") + 1
    incoming_arcs = salted_join(outgoing_arcs, vertex_attrs, ["id"], hot).select(
        "id",
        F.col("step").bitwiseXOR(1).alias("arrival"),
        F.when(F.col("has_parent"), next_offset % F.col("degree"))
        .otherwise(next_offset)
        .alias("offset"),
    )
    successors = incoming_arcs.join(outgoing_arcs, ["id", "offset"], "left").select(
        "arrival", F.coalesce("step", "arrival")
    )
    positions = _find_chain_ends(
        successors, are_long=2 * numbered_edges.count >= _MIN_STEPS_FOR_LANDMARKS
    )
    ranked_arcs = outgoing_arcs.join(positions.toDF("step", "tree", "place"), "step")
    downward_arc = F.max_by(named_struct(id="neighbor", parent="id"), "place").alias(
        "descent"
    )
    intervals = ranked_arcs.groupBy("tree", "number").agg(
        downward_arc, F.min("place").alias("first"), F.max("place").alias("last")
    )
    children = ScratchTable(intervals.select("descent.*", "tree", "first", "last"))

    roots = children.rows.groupBy("tree").agg(
        F.max_by("parent", "last").alias("id"),
        (F.min("first") - 1).alias("first"),
        (F.max("last") + 1).alias("last"),
        (F.count("*") + 1).alias("n_members"),
    )
    children_with_tree_size = salted_join(
        children.rows,
        roots.select("tree", "n_members"),
        ["tree"],
        hot_keys(children, "tree"),
    )
    return materialize(union_all(children_with_tree_size, roots))


def subtree_min_max(subtrees: DataFrame) -> DataFrame:
    """Return the minimum ``low`` and maximum ``high`` over the subtree of each non-root ``id``.

    The intervals from ``euler_tour_subtrees`` are queried against a segment tree: values are aggregated in aligned
    blocks of 1, 2, 4, ... positions, and each interval decomposes into at most two blocks of each size.
    """

    def explode_levels(length: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), F.length(F.bin(length)) - 1))

    def get_block_index(position: Column) -> Column:
        return F.call_function("shiftright", position, F.col("level"))

    min_max_aggs = F.min("low").alias("low"), F.max("high").alias("high")
    children = subtrees.filter(F.col("parent").isNotNull())
    # Co-locate adjacent positions so that partial aggregation shuffles each of their blocks only once.
    segments = children.repartition("tree", F.shiftright("last", _SEGMENT_BITS))
    blocks = segments.withColumn("level", explode_levels(2 * F.col("n_members")))
    blocks = blocks.groupBy(
        "tree", "level", get_block_index(F.col("last")).alias("block")
    ).agg(*min_max_aggs)

    start = get_block_index(F.col("first") - 1) + 1
    stop = get_block_index(F.col("last") + 1)
    boundary_blocks = F.array_compact(
        F.array(F.when(start % 2 == 1, start), F.when(stop % 2 == 1, stop - 1))
    )
    lookups = children.withColumn(
        "level", explode_levels(F.col("last") - F.col("first") + 1)
    ).filter(start < stop)
    lookups = lookups.select(
        "id", "tree", "level", F.explode(boundary_blocks).alias("block")
    )

    join_keys = ["tree", "level", "block"]
    lookups, blocks = (
        df.withColumn("key", F.xxhash64(*join_keys)) for df in (lookups, blocks)
    )
    return (
        salted_join(
            lookups, blocks, ["key"], hot_keys(lookups, "key"), also_on=join_keys
        )
        .groupBy("id")
        .agg(*min_max_aggs)
    )


def _find_chain_ends(pointers: DataFrame, are_long: bool = False) -> DataFrame:
    """Return each ``id`` with the self-referencing ``target`` that ends its chain and the distance in ``steps``."""
    initial_pointers = pointers.toDF("id", "target").selectExpr(
        "*", "bigint(id != target) AS steps", "id = target AS ended"
    )
    return _jump_pointers(initial_pointers, 0 if are_long else None).drop("ended")


def _jump_pointers(pointers: DataFrame, seed: int | None) -> DataFrame:
    """Apply pointer jumping until every pointer has reached the end of its chain (``ended``).

    With a ``seed``, pointers stop at the next randomly sampled landmark, and only the landmarks are resolved further.
    This keeps the work per pointer independent of the chain length.
    """

    def is_landmark(col_name: str) -> Column:
        return (
            F.lit(False)
            if seed is None
            else F.xxhash64(F.lit(seed), col_name) % _STEPS_PER_LANDMARK == 0
        )

    def jump(df: DataFrame, successors: DataFrame, hot: list[int]) -> DataFrame:
        joined = salted_join(
            df.drop("ended"),
            successors.toDF("target", "further", "more", "ended"),
            ["target"],
            hot,
        )
        return joined.selectExpr(
            "id", "further AS target", "steps + more AS steps", "ended"
        )

    has_ended = F.col("ended")
    is_active = ~has_ended & ~is_landmark("target")
    is_at_landmark = ~has_ended & is_landmark("target")
    inactive_batches, n_at_landmark = [], 0
    while True:
        table = ScratchTable(
            pointers, moving=F.count_if(is_active), waiting=F.count_if(is_at_landmark)
        )
        n_at_landmark += table.metrics["waiting"]
        all_pointers = union_all(*inactive_batches, table.rows)
        if not table.metrics["moving"]:
            break
        inactive_batches.append(table.rows.filter(~is_active))
        pointers = jump(
            table.rows.filter(is_active), all_pointers, hot_keys(table, "target")
        )
    if not n_at_landmark:
        return all_pointers
    should_resample = n_at_landmark // _STEPS_PER_LANDMARK >= _MIN_STEPS_FOR_LANDMARKS
    landmarks = _jump_pointers(
        all_pointers.filter(is_landmark("id")), seed + 1 if should_resample else None
    )
    return materialize(
        union_all(
            all_pointers.filter(has_ended),
            jump(all_pointers.filter(~has_ended), landmarks, []),
        )
    )
