"""Centrality scores: PageRank variants and HITS (hubs and authorities).

PageRank here is not normalized. Each iteration sets every rank to ``0.15 + 0.85 * sum(rank(u) / out_degree(u))`` over
the incoming edges, including duplicates and self-loops. The rank of dangling vertices is not redistributed. Each
iteration costs one shuffle of partial sums; the cached edges are not reshuffled.
"""

import logging
from collections.abc import Iterator
from contextlib import AbstractContextManager

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeframe.operators.edges import clean_edges, links, vertices
from edgeframe.support.blocks import (
    Block,
    BlockGraph,
    Columns,
    BlockProgram,
    compress_array,
    decompress_array,
    cached_block_graph,
)
from edgeframe.support.ordering import with_offsets
from edgeframe.support.passes import (
    PartitionedEdges,
    validate_passes,
    cached_partitioned_edges,
    repeat,
    with_self_loops,
)
from edgeframe.support.scratch import ScratchTable, cleanup_scratch_tables, materialize
from edgeframe.support.skew import hot_keys, salted_join

log = logging.getLogger(__name__)

# The damping factor (fraction of rank propagated along edges) and the base rank that every vertex receives.
DAMPING = 0.85
BASE_RANK = 0.15

MIN_DIGITS, MAX_DIGITS = 1, 20

RANKS_SCHEMA = "id bigint, rank double"

# One ULP of a double just below 1. Deltas under four ULPs are zeroed, as damping and rounding would never shrink them.
_UNIT_ROUNDOFF = 2.0**-53
_MIN_ROUNDOFF_UNITS = 4


def validate_digits(digits: int) -> None:
    """Raise ``ValueError`` unless the convergence precision is between 1 and 20 digits."""
    if not MIN_DIGITS <= digits <= MAX_DIGITS:
        raise ValueError(
            f"digits must lie between {MIN_DIGITS} and {MAX_DIGITS}, not {digits}"
        )


def _with_out_degree(df: DataFrame, edges: DataFrame) -> DataFrame:
    out_degrees = edges.groupBy("src").agg(F.count("*").alias("out_degree"))
    return salted_join(df, out_degrees, ["src"], hot_keys(edges, "src"))


def transition_weights(edges: DataFrame) -> DataFrame:
    """Return the distinct edges with their transition probability as ``share``."""
    edges = clean_edges(edges)
    edge_counts = _with_out_degree(edges.groupBy("src", "dst").count(), edges)
    return edge_counts.select(
        "src", "dst", (F.col("count") / F.col("out_degree")).alias("share")
    )


def rank_links(edges: DataFrame) -> DataFrame:
    """Build the links for ``rank_pass``: the weighted edges plus a self-loop with a null ``share`` for every vertex."""
    return with_self_loops(transition_weights(edges), vertices(edges))


def initial_ranks(partitioned_edges: PartitionedEdges) -> DataFrame:
    """Assign rank 1 to every vertex in the partitioned ``rank_links``."""
    return partitioned_edges.links.filter(F.col("share").isNull()).select(
        F.col("src").alias("id"), F.lit(1.0).alias("rank")
    )


def rank_pass(partitioned_edges: PartitionedEdges, ranks: DataFrame) -> DataFrame:
    """Run one PageRank iteration and return ``id``, the new ``rank`` and the absolute ``change``."""
    rank = F.expr(f"{BASE_RANK}D + {DAMPING}D * coalesce(sum(rank * share), 0D)")
    previous_rank = F.expr("max(if(share is null, rank, null))")
    contributions = partitioned_edges.send(ranks).groupBy(F.col("dst").alias("id"))
    return contributions.agg(
        rank.alias("rank"), F.abs(rank - previous_rank).alias("change")
    )


def rank_blocks(
    edges: DataFrame, n_values: int = 1
) -> AbstractContextManager[BlockGraph]:
    """Pack the edges, including duplicates, into a cached block graph for ``rank_loop``."""
    edges = clean_edges(edges)
    return cached_block_graph(edges, edges.count(), n_values)


def rank_loop(tolerance: float = 0.0) -> BlockProgram:
    """Build a PageRank program that iterates until every rank changes by less than ``tolerance``.

    Each ``id`` starts at its input ``rank``, or at 1 by default. After the first iteration, edges carry only
    contribution deltas. These need fewer bits as the ranks converge, so the shuffle shrinks. The same holds for the
    rank increments accumulated since the last checkpoint. Each checkpoint writes those increments to disk, and they
    are summed only at the end. The state holds the increments, the pending deltas and a first-iteration flag.
    """

    def compute_contributions(block: Block, ranks: np.ndarray) -> np.ndarray:
        return ranks / np.maximum(block.out_weights, 1)

    def quantize(deltas: np.ndarray) -> np.ndarray:
        deltas /= _UNIT_ROUNDOFF
        np.rint(deltas, out=deltas)
        deltas *= (deltas >= _MIN_ROUNDOFF_UNITS) | (deltas <= -_MIN_ROUNDOFF_UNITS)
        deltas *= _UNIT_ROUNDOFF
        return deltas

    def start(block: Block, inputs: Columns) -> tuple:
        ranks = block.values(inputs, "rank", 1.0)
        return compress_array(ranks), compute_contributions(block, ranks), True

    def send(block: Block, state: tuple) -> tuple[tuple, Iterator]:
        increments, pending, is_first = state
        pending = decompress_array(*pending) if isinstance(pending, tuple) else pending
        return (increments, np.zeros(0), is_first), block.send(
            pending, unit=None if is_first else _UNIT_ROUNDOFF
        )

    def update(block: Block, state: tuple, messages: list) -> tuple[tuple, bool]:
        increments, _, is_first = state
        increments = decompress_array(*increments)
        received = DAMPING * block.sums(messages)
        deltas = quantize(BASE_RANK + received - increments if is_first else received)
        increments = BASE_RANK + received if is_first else increments + deltas
        pending = quantize(compute_contributions(block, deltas))
        return (compress_array(increments, _UNIT_ROUNDOFF), pending, False), bool(
            (np.abs(deltas) >= tolerance).any()
        )

    def prepare_checkpoint(state: tuple) -> tuple[tuple | None, tuple]:
        increments, pending, _ = state
        reset_state = (
            compress_array(np.zeros_like(pending)),
            compress_array(pending, _UNIT_ROUNDOFF),
            False,
        )
        return increments if decompress_array(*increments).any() else None, reset_state

    def finish(block: Block, increments: list[tuple]) -> Columns:
        return {
            "id": block.ids,
            "rank": sum(
                (decompress_array(*part) for part in increments),
                np.zeros(len(block.ids)),
            ),
        }

    return BlockProgram(start, send, update, finish, prepare_checkpoint)


def packed_rank_pass(blocks: BlockGraph, ranks: DataFrame | None) -> DataFrame:
    """Run the equivalent of ``rank_pass`` on ``rank_blocks``, starting from ``ranks`` or from 1 by default."""

    def send(block: Block, previous_ranks: np.ndarray) -> tuple[tuple, Iterator]:
        return compress_array(previous_ranks), block.send(
            previous_ranks / np.maximum(block.out_weights, 1)
        )

    def update(
        block: Block, previous_ranks: tuple, messages: list
    ) -> tuple[Columns, bool]:
        rank = BASE_RANK + DAMPING * block.sums(messages)
        return {
            "id": block.ids,
            "rank": rank,
            "change": np.abs(rank - decompress_array(*previous_ranks)),
        }, True

    program = BlockProgram(
        lambda block, inputs: block.values(inputs, "rank", 1.0),
        send,
        update,
        lambda block, state: state,
    )
    return blocks.one_pass(program, f"{RANKS_SCHEMA}, change double", ranks)


@cleanup_scratch_tables
def pagerank(
    edges: DataFrame,
    digits: int = 8,
    max_passes: int = 200,
    start: DataFrame | None = None,
) -> DataFrame:
    """Run PageRank until every rank changes by less than ``10 ** -digits`` and return ``id`` and ``rank`` per vertex.

    Stops with a warning after ``max_passes``. Vertices start at their rank in ``start`` if present, otherwise at 1.
    """
    validate_digits(digits)
    validate_passes(max_passes)
    tolerance = 10.0**-digits
    if start is not None:
        start = start.select(
            F.col("id").cast("long"), F.col("rank").cast("double")
        ).dropna()
    with rank_blocks(edges) as blocks:
        ranks, unconverged = blocks.run(
            rank_loop(tolerance), RANKS_SCHEMA, max_passes, start
        )
        if unconverged:
            log.warning(
                "PageRank still moves by %g or more after %d passes",
                tolerance,
                max_passes,
            )
        return materialize(ranks)


@cleanup_scratch_tables
def pagerank_passes(edges: DataFrame, passes: int) -> DataFrame:
    """Return ``id`` and ``rank`` for every vertex after exactly ``passes`` iterations, starting from rank 1."""
    with rank_blocks(edges) as blocks:
        ranks, _ = blocks.run(rank_loop(), RANKS_SCHEMA, passes)
        return materialize(ranks)


def pagerank_steps(edges: DataFrame, steps: int = 1) -> DataFrame:
    """Return ``id`` and ``rank`` after ``steps`` iterations, each dropping the vertices that receive no contribution.

    Vertices with an outgoing edge start at 1. A single step gives a quick influence score and needs no loop.
    """
    validate_passes(steps)
    if steps == 1:
        edges = clean_edges(edges)
        rank = BASE_RANK + DAMPING * F.sum(1 / F.col("out_degree"))
        return (
            _with_out_degree(edges, edges)
            .groupBy(F.col("dst").alias("id"))
            .agg(rank.alias("rank"))
        )
    with cached_partitioned_edges(transition_weights(edges)) as partitioned_edges:
        source_ranks = (
            partitioned_edges.links.select(F.col("src").alias("id"))
            .distinct()
            .withColumn("rank", F.lit(1.0))
        )
        return repeat(
            source_ranks,
            lambda ranks: rank_pass(partitioned_edges, ranks).drop("change"),
            steps,
        )


def rank_sort_order() -> list[Column]:
    """Return the sort order for rankings: rank descending, with ties broken by ascending id."""
    return [F.desc("rank"), F.asc("id")]


def rank_vertices(ranks: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the top ``limit`` (or all) vertices in order: ``position``, ``id``, ``rank``, ``share`` of total rank."""
    if limit is None:
        ranked = with_offsets(ranks, [], rank_sort_order()).withColumn(
            "position", F.col("offset") + 1
        )
    else:
        top_ranks = ranks.orderBy(*rank_sort_order()).limit(limit)
        ranked = top_ranks.withColumn(
            "position", F.row_number().over(Window.orderBy(*rank_sort_order()))
        )
    share = F.col("rank") / ranks.agg(F.sum("rank")).scalar()
    return ranked.select(
        F.col("position").cast("long"), "id", "rank", share.alias("share")
    ).orderBy("position")


@cleanup_scratch_tables
def hubs_and_authorities(edges: DataFrame, passes: int = 10) -> DataFrame:
    """Compute Kleinberg's HITS ``hub`` and ``authority`` scores per ``id``, each normalized to a maximum of 1.

    Each iteration sums hub scores into the authorities they link to, then sums those back into the hubs. The sums are
    linear, so each can be divided by the largest input score to prevent overflow and normalized only at the end.
    """
    validate_passes(passes)

    def send(block: Block, state: tuple) -> tuple[tuple, Iterator]:
        steps_left, scores, _ = state
        max_score = scores.max(initial=0)
        messages = block.send(scores, backward=steps_left % 2 == 1)
        return (steps_left, scores if steps_left == 1 else None), (
            (max_score, message) for message in messages
        )

    def update(block: Block, state: tuple, received: list) -> tuple[tuple, bool]:
        (steps_left, previous_scores), (max_scores, messages) = state, zip(*received)
        return (
            steps_left - 1,
            block.sums(messages, backward=steps_left % 2 == 1)
            / (max(max_scores) or 1.0),
            previous_scores,
        ), True

    program = BlockProgram(
        start=lambda block, inputs: (2 * passes, np.ones(len(block.ids)), None),
        send=send,
        update=update,
        finish=lambda block, state: {
            "id": block.ids,
            "hub": state[1],
            "authority": state[2],
        },
    )
    with cached_block_graph(links(edges), edges.count()) as blocks:
        scores, _ = blocks.run(
            program, "id bigint, hub double, authority double", 2 * passes
        )
        score_table = ScratchTable(
            scores, hub=F.max("hub"), authority=F.max("authority")
        )
    return score_table.rows.withColumns(
        {
            name: F.col(name) / (max_score or 1.0)
            for name, max_score in score_table.metrics.items()
        }
    )
