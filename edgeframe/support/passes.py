"""Shared utilities for iterative message-passing jobs."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.support.frames import union_all
from edgeframe.support.scratch import ScratchTable
from edgeframe.support.settings import override_spark_conf
from edgeframe.support.skew import Salting, hot_keys

Step = Callable[[DataFrame], DataFrame]

# Iterations run as one Spark job between checkpoints. Losing an executor recomputes at most this many.
CHECKPOINT_INTERVAL = 10

# Task sizes, measured in narrow rows. The upper bound keeps a task's hash tables in memory.
_VALUES_PER_ROW = 8
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 4_000_000

_PARTS_PER_MERGE = 8


@dataclass(frozen=True)
class PartitionedEdges:
    """Edges partitioned by source and cached, so each iteration shuffles only vertex values, never the edges."""

    links: DataFrame
    n_links: int
    salting: Salting

    def send(self, state: DataFrame) -> DataFrame:
        """Join per-vertex ``state`` (keyed by ``id``) to each vertex's outgoing edges."""
        src_state = self.salting.replicate(state.withColumnRenamed("id", "src"))
        return self.links.join(src_state.hint("shuffle_hash"), self.salting.join_keys)


def with_self_loops(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add a self-loop with null attributes for each ``id`` in ``vertices``.

    Self-loops retain every vertex across iterations and carry its previous value forward, which avoids joining the
    old and new state.
    """
    return union_all(
        edges, vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    )


@contextmanager
def sized_shuffle_partitions(spark: SparkSession, n_rows: int) -> Iterator[int]:
    """Tune the session for an iterative job over ``n_rows`` and yield the chosen shuffle partition count."""
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = max(
        2,
        min(n_cores, n_rows // _MIN_ROWS_PER_TASK),
        math.ceil(n_rows / _MAX_ROWS_PER_TASK),
    )
    if n_partitions > n_cores:
        # Round up to full task waves; a small final wave would leave most cores idle in every iteration.
        n_partitions = n_cores * math.ceil(n_partitions / n_cores)
    overrides = {
        "spark.sql.shuffle.partitions": n_partitions,
        # Partitions are sized here and hot keys are salted, so AQE replanning would only add overhead.
        "spark.sql.adaptive.enabled": False,
        # Every iteration generates the same code. Omitting stage ids from class names lets it compile only once.
        "spark.sql.codegen.useIdInClassName": False,
    }
    with override_spark_conf(spark, overrides):
        yield n_partitions


@contextmanager
def cached_partitioned_edges(
    edges: DataFrame, n_values: int = 1
) -> Iterator[PartitionedEdges]:
    """Cache ``edges`` (``src``, ``dst`` and any attributes) for an iterative job that sends ``n_values`` per edge.

    Edges with a hot source are salted, and lost cache partitions are recomputed from a scratch table. Results must
    be materialized before the context exits.
    """
    spark = edges.sparkSession
    edge_table = ScratchTable(edges)
    with sized_shuffle_partitions(
        spark, edge_table.count * math.ceil(n_values / _VALUES_PER_ROW)
    ) as n_partitions:
        salting = Salting(spark, ["src"], hot_keys(edge_table, "src"))
        cached_edges = salting.scatter(edge_table.rows).repartition(
            n_partitions, *salting.join_keys
        )
        try:
            cached_edges.persist().count()
            yield PartitionedEdges(cached_edges, edge_table.count, salting)
        finally:
            cached_edges.unpersist()
            edge_table.drop()


class LoopState:
    """The checkpointed state of an iterative job. Saving a new state drops the previous scratch table."""

    def __init__(self, start: DataFrame | None = None) -> None:
        self.rows = start
        self._table: ScratchTable | None = None

    def save(self, df: DataFrame, **metrics: Column) -> ScratchTable:
        """Checkpoint ``df`` as the new state. It may be derived from the current state."""
        return self.adopt(ScratchTable(df, **metrics))

    def hot_keys(self, *columns: str) -> list[int]:
        """Return the hot keys in ``columns`` of the current state."""
        return hot_keys(self._table or self.rows, *columns)

    def adopt(self, table: ScratchTable) -> ScratchTable:
        """Replace the current state with an existing scratch table."""
        if self._table:
            self._table.drop()
        self._table, self.rows = table, table.rows
        return table


class AppendOnlyTable:
    """An append-only table for iterative jobs. Tiered compaction of its parts keeps the read plan small."""

    def __init__(self) -> None:
        self._parts: list[ScratchTable] = []
        self._n_appended = 0

    @property
    def rows(self) -> DataFrame:
        """All rows appended so far. The DataFrame is valid until the next append completes."""
        return union_all(*(part.rows for part in self._parts))

    def append(self, df: DataFrame, **metrics: Column) -> ScratchTable:
        """Write ``df`` as a new part and return it. The part is valid until the next append completes."""
        new_part = ScratchTable(df, **metrics)
        tier_size = _PARTS_PER_MERGE
        while self._n_appended and self._n_appended % tier_size == 0:
            tier = self._parts[-_PARTS_PER_MERGE:]
            self._parts[-_PARTS_PER_MERGE:] = [
                ScratchTable(union_all(*(part.rows for part in tier)).hint("rebalance"))
            ]
            for part in tier:
                part.drop()
            tier_size *= _PARTS_PER_MERGE
        self._parts.append(new_part)
        self._n_appended += 1
        return new_part


def validate_passes(n_iterations: int) -> None:
    """Raise ``ValueError`` if ``n_iterations`` is less than 1."""
    if n_iterations < 1:
        raise ValueError(f"the number of passes must be positive, not {n_iterations}")


def apply_passes(df: DataFrame, step: Step, n_iterations: int) -> DataFrame:
    """Build the plan that applies ``step`` to ``df`` ``n_iterations`` times, without checkpointing."""
    for _ in range(n_iterations):
        df = step(df)
    return df


def repeat(start: DataFrame, step: Step, n_iterations: int) -> DataFrame:
    """Run ``step`` exactly ``n_iterations`` times, checkpointing periodically.

    ``step`` must reference its input only once, or the plan doubles in size with each iteration.
    """
    validate_passes(n_iterations)
    state = LoopState(start)
    for n_completed in range(0, n_iterations, CHECKPOINT_INTERVAL):
        state.save(
            apply_passes(
                state.rows, step, min(CHECKPOINT_INTERVAL, n_iterations - n_completed)
            )
        )
    return state.rows
