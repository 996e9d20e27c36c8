"""Proximity to each topic's seed accounts (*roots*), given as a table of ``topic`` and ``vertex_id``.

Roots that are not in the graph are ignored. Topics are pivoted into columns and processed in batches of a few dozen,
so that a whole batch shares each pass over the edges.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.pairs import explode_structs, named_struct
from edgeframe.operators.edges import edge_endpoints, links
from edgeframe.operators.ranking import BASE_RANK, DAMPING, rank_blocks
from edgeframe.support.blocks import (
    Block,
    BlockGraph,
    Columns,
    BlockProgram,
    compress_array,
    decompress_array,
)
from edgeframe.support.frames import create_dataframe, union_all
from edgeframe.support.passes import (
    AppendOnlyTable,
    PartitionedEdges,
    LoopState,
    cached_partitioned_edges,
)
from edgeframe.support.scratch import ScratchTable, cleanup_scratch_tables, materialize
from edgeframe.support.skew import broadcast_or_salted_join

_TOPICS_PER_BATCH = 24


@dataclass(frozen=True)
class _TopicBatch:
    """A batch of topics with their root counts. Field ``x`` of the i-th topic is stored in the column ``x_<i>``."""

    roots: DataFrame
    n_roots: dict[str, int]

    def columns(self, field: str) -> list[str]:
        return [f"{field}_{index}" for index in range(len(self.n_roots))]

    def start(self, **initial_values: list[Column]) -> DataFrame:
        """Pivot to one row per root, with ``initial_values`` for the topics it is a root of and null for the rest."""
        pivot_exprs = [
            F.max(F.when(F.col("topic") == topic, value)).alias(column)
            for field, topic_values in initial_values.items()
            for topic, column, value in zip(
                self.n_roots, self.columns(field), topic_values, strict=True
            )
        ]
        return (
            self.roots.filter(F.col("topic").isin(list(self.n_roots)))
            .groupBy("id")
            .agg(*pivot_exprs)
        )

    def by_topic(self, wide_df: DataFrame, *fields: str) -> DataFrame:
        """Unpivot to rows of ``topic``, ``id`` and ``fields``, dropping rows with missing values."""
        topic_structs = (
            named_struct(
                topic=F.lit(topic),
                id="id",
                **{field: f"{field}_{index}" for field in fields},
            )
            for index, topic in enumerate(self.n_roots)
        )
        return wide_df.select(explode_structs(*topic_structs)).dropna(
            subset=list(fields)
        )


def _topic_batches(edges: DataFrame, roots: DataFrame) -> Iterator[_TopicBatch]:
    distinct_roots = ScratchTable(
        roots.select("topic", F.col("vertex_id").alias("id")).dropna().distinct()
    )
    matched_ids = broadcast_or_salted_join(
        edge_endpoints(edges),
        distinct_roots.rows.select("id").distinct(),
        distinct_roots.count,
        "id",
        "left_semi",
    ).distinct()
    valid_roots = materialize(distinct_roots.rows.join(matched_ids, "id", "left_semi"))
    root_counts = remaining = valid_roots.groupBy("topic").count()
    while batch := dict(remaining.orderBy("topic").limit(_TOPICS_PER_BATCH).collect()):
        yield _TopicBatch(valid_roots, batch)
        remaining = root_counts.filter(F.col("topic") > list(batch)[-1])


@cleanup_scratch_tables
def topic_pagerank(edges: DataFrame, roots: DataFrame, passes: int = 20) -> DataFrame:
    """Compute the personalized PageRank ``score`` per ``topic`` for each ``id`` within ``passes`` hops of its roots.

    A topic's k roots start at 1/k and receive a restart score of 0.15/k per iteration. All other score is propagated
    along the edges.
    """
    scores = [
        create_dataframe(
            edges.sparkSession, [], "topic string, id bigint, score double"
        )
    ]
    if batches := list(_topic_batches(edges, roots)):
        with rank_blocks(edges, len(batches[0].n_roots)) as blocks:
            scores += [_propagate_scores(blocks, batch, passes) for batch in batches]
    return union_all(*scores)


def _propagate_scores(blocks: BlockGraph, batch: _TopicBatch, passes: int) -> DataFrame:
    """Run personalized PageRank for one batch of topics.

    An update needs only the messages and the roots' restart weights, so scores are discarded once they are sent.
    """
    score_cols = batch.columns("score")

    def scale_without_underflow(scores: np.ndarray, factor: np.ndarray) -> np.ndarray:
        # A positive score marks a vertex as reached, so it must not underflow to 0 on a very long path.
        products = scores * factor
        products[(products == 0) & (scores > 0)] = np.finfo(float).smallest_subnormal
        return products

    def start(block: Block, inputs: Columns) -> tuple:
        restart_weights = [
            np.nan_to_num(block.values(inputs, name, 0.0)) for name in score_cols
        ]
        return list(map(compress_array, restart_weights)), restart_weights

    def send(block: Block, state: tuple) -> tuple[list, Iterator]:
        restart_weights, scores = state
        share = DAMPING / np.maximum(block.out_weights, 1)
        return restart_weights, zip(
            *(
                block.send(scale_without_underflow(topic_scores, share))
                for topic_scores in scores
            )
        )

    def update(
        block: Block, restart_weights: list, messages: list
    ) -> tuple[tuple, bool]:
        scores = [
            BASE_RANK * decompress_array(*weights) + block.sums(received)
            for weights, received in zip(restart_weights, zip(*messages))
        ]
        return (restart_weights, scores), True

    program = BlockProgram(
        start,
        send,
        update,
        lambda block, state: {"id": block.ids, **dict(zip(score_cols, state[1]))},
    )
    restart_weights = batch.start(
        score=[F.lit(1 / n_roots) for n_roots in batch.n_roots.values()]
    )
    schema = ", ".join(["id bigint", *(f"{name} double" for name in score_cols)])
    wide_df, _ = blocks.run(
        program,
        schema,
        passes,
        restart_weights.withColumn("id", F.col("id").cast("long")),
    )
    return batch.by_topic(materialize(wide_df), "score").filter(F.col("score") > 0)


@cleanup_scratch_tables
def root_distances(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the ``nearest_root`` and the shortest distance from it in ``hops``, per ``topic`` and reachable ``id``.

    Uses breadth-first search along the edges with no depth limit. Ties are broken by the smallest root id.
    """
    distances = [
        create_dataframe(
            edges.sparkSession,
            [],
            "topic string, id bigint, hops bigint, nearest_root bigint",
        )
    ]
    with cached_partitioned_edges(links(edges), _TOPICS_PER_BATCH) as partitioned_edges:
        distances += [
            _breadth_first_search(partitioned_edges, batch)
            for batch in _topic_batches(edges, roots)
        ]
    return union_all(*distances)


def _breadth_first_search(
    partitioned_edges: PartitionedEdges, batch: _TopicBatch
) -> DataFrame:
    """Run a multi-source BFS. For each topic, an iteration expands only the vertices first visited in the last one."""
    root_cols = batch.columns("nearest_root")
    previous_cols = [f"earlier_{column}" for column in root_cols]
    visited = AppendOnlyTable()
    candidates = LoopState()
    frontier = batch.start(nearest_root=[F.col("id")] * len(root_cols))
    for hops in itertools.count():
        messages = partitioned_edges.send(
            visited.append(frontier.withColumn("hops", F.lit(hops).cast("long"))).rows
        )
        if not candidates.save(
            messages.groupBy("dst").min(*root_cols).toDF("id", *root_cols)
        ).count:
            break
        previous_roots = (
            visited.rows.join(candidates.rows, "id", "left_semi")
            .groupBy("id")
            .min(*root_cols)
            .toDF("id", *previous_cols)
        )
        new_root_exprs = [
            F.when(F.isnull(previous), F.col(column)).alias(column)
            for previous, column in zip(previous_cols, root_cols)
        ]
        frontier = (
            candidates.rows.join(previous_roots, "id", "left")
            .select("id", *new_root_exprs)
            .dropna("all", subset=root_cols)
        )
    wide_df = visited.rows.withColumns(
        dict.fromkeys(batch.columns("hops"), F.col("hops"))
    )
    return batch.by_topic(wide_df, "hops", "nearest_root")
