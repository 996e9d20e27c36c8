"""Skew-aware joins that keep tasks balanced when one vertex accounts for a large share of the rows.

Graph workloads use two kinds of join. For a *many-to-one* lookup, ``salted_join`` salts the rows of a hot key and
replicates the matching lookup row. For a *many-to-many* join, ``skew_join`` partitions the output pairs of a skewed
key into a grid of cells. Both return exactly the same rows as a regular join, and fall back to one when no key is
skewed.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.support.scratch import ScratchTable
from edgeframe.support.settings import (
    get_hot_key_pair_threshold,
    get_hot_key_row_threshold,
    get_shuffle_partitions,
)

SALT_COLUMN = "_salt"

_MAX_BROADCAST_KEYS = 500_000
_SAMPLED_ROWS_PER_HOT_KEY = 200
_SAMPLED_ROWS_PER_SKEWED_KEY = 50
# Splits are assigned to tasks by hash, so several per task are needed to balance the load.
_SPLITS_PER_TASK = 8
_MIN_TASKS = 128
_SALT_BUCKET_CAP = 2_000


def hot_keys(table: DataFrame | ScratchTable, *columns: str) -> list[int]:
    """Return the ids in ``columns`` that exceed the hot key row threshold, most frequent first.

    Frequencies are estimated from a sample, which affects only partitioning and never the output rows.
    """
    df = table.rows if isinstance(table, ScratchTable) else table
    threshold = get_hot_key_row_threshold(df.sparkSession)
    if isinstance(table, ScratchTable) and table.count <= threshold:
        return []
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    keys = (
        df.select(*columns)
        .sample(fraction, seed=0)
        .select(F.explode(F.array(*columns)).alias("key"))
        .dropna()
    )
    return select_hot_keys(keys.groupBy("key").count(), threshold * fraction)


def select_hot_keys(key_loads: DataFrame, threshold: float) -> list[int]:
    """Return the top keys in a ``(key, load)`` DataFrame whose load exceeds ``threshold``, highest load first.

    The limit scales with the number of tasks. Any key past it ranks below several keys per task, so it is only a
    small fraction of the average task load and would not benefit from splitting.
    """
    ranked_keys = (
        key_loads.toDF("key", "load")
        .filter(F.col("load") > threshold)
        .orderBy(F.desc("load"), "key")
    )
    max_keys = _SPLITS_PER_TASK * max(
        get_shuffle_partitions(key_loads.sparkSession), _MIN_TASKS
    )
    return [row.key for row in ranked_keys.limit(max_keys).collect()]


def all_keys_hot(columns: Sequence[str], hot: Sequence[int]) -> Column:
    """Return a predicate that is true when every column in ``columns`` contains a hot key."""
    return reduce(operator.and_, (F.col(column).isin(list(hot)) for column in columns))


class Salting:
    """A salting scheme for rows whose ``keys`` are all ``hot``. Both sides of a join must use the same scheme."""

    def __init__(
        self, spark: SparkSession, keys: Sequence[str], hot: Sequence[int]
    ) -> None:
        self.hot = hot
        self.join_keys = [*keys, SALT_COLUMN] if hot else list(keys)
        self._keys = keys
        n_partitions = get_shuffle_partitions(spark)
        self._n_salts = max(
            n_partitions, min(_SPLITS_PER_TASK * n_partitions, _SALT_BUCKET_CAP)
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign a salt to each hot row. The hash includes the input partition id to distribute duplicate rows too."""
        if not self.hot:
            return df
        salt = F.pmod(F.hash(*df.columns, F.spark_partition_id()), F.lit(self._n_salts))
        return df.withColumn(
            SALT_COLUMN, F.when(all_keys_hot(self._keys, self.hot), salt).otherwise(0)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot row once per salt value."""
        if not self.hot:
            return df
        max_salt = F.when(
            all_keys_hot(self._keys, self.hot), self._n_salts - 1
        ).otherwise(0)
        return df.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot: Sequence[int],
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with few rows per key. Supports inner and left-sided joins.

    ``keys`` are id columns, and a row is salted if all of them are ``hot``. ``also_on`` lists additional join columns.
    """
    salting = Salting(df.sparkSession, keys, hot)
    return (
        salting.scatter(df)
        .join(salting.replicate(lookup), [*salting.join_keys, *also_on], how)
        .drop(SALT_COLUMN)
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, n_rows: int, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with a known row count of ``n_rows``.

    A small table is broadcast to avoid shuffling ``df``; otherwise this uses ``salted_join``.
    """
    if n_rows <= get_hot_key_pair_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup), key, how)
    return salted_join(df, lookup, [key], hot_keys(df, key), how)


def join_vertex_attributes(
    df: DataFrame,
    vertex_attributes: DataFrame,
    endpoints: Sequence[str],
    hot: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Join ``vertex_attributes`` by ``id`` to each column in ``endpoints``, adding ``x`` as ``x_<endpoint>``."""
    for endpoint in endpoints:
        renames = {
            name: endpoint if name == "id" else f"{name}_{endpoint}"
            for name in vertex_attributes.columns
        }
        df = salted_join(
            df, vertex_attributes.withColumnsRenamed(renames), [endpoint], hot, how
        )
    return df


def find_skewed_join_keys(left: DataFrame, right: DataFrame, key: str) -> ScratchTable:
    """Return ``key``, ``n_left`` and ``n_right`` for the join keys that exceed the row or pair threshold.

    Candidate keys are chosen by sampling, which affects only partitioning. Their counts are exact.
    """
    spark = left.sparkSession
    keys = left.select(F.col(key).alias("key"), F.lit(1).alias("left")).union(
        right.select(key, F.lit(0))
    )
    min_skewed_rows = min(
        get_hot_key_row_threshold(spark),
        2 * math.sqrt(get_hot_key_pair_threshold(spark)),
    )
    if min_skewed_rows > _SAMPLED_ROWS_PER_SKEWED_KEY:
        sample_counts = (
            keys.sample(_SAMPLED_ROWS_PER_SKEWED_KEY / min_skewed_rows, seed=0)
            .groupBy("key")
            .count()
        )
        candidates = ScratchTable(
            sample_counts.filter(
                F.col("count") >= _SAMPLED_ROWS_PER_SKEWED_KEY / 4
            ).select("key")
        )
        keys = (
            broadcast_or_salted_join(
                keys, candidates.rows, candidates.count, "key", "left_semi"
            )
            if candidates.count
            else keys.limit(0)
        )
    key_counts = keys.groupBy("key").agg(
        F.sum("left").alias("n_left"), F.sum(1 - F.col("left")).alias("n_right")
    )
    return ScratchTable(key_counts.filter(_load_factor(spark) > 1))


def _load_factor(spark: SparkSession) -> Column:
    """Return a key's load as a multiple of the row or pair threshold, whichever ratio is greater."""
    n_left = F.col("n_left").cast("double")
    n_right = F.col("n_right")
    return F.greatest(
        (n_left + n_right) / get_hot_key_row_threshold(spark),
        n_left * n_right / get_hot_key_pair_threshold(spark),
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    skewed_keys: ScratchTable | None = None,
    as_lists: bool = False,
) -> DataFrame:
    """Perform a many-to-many inner join on a non-null bigint ``key``, splitting skewed keys across tasks.

    Each side of a skewed key is hashed into buckets, and each pair of left and right buckets is joined in its own
    grid cell. The partition count is pinned because AQE sizes tasks by their input, which poorly predicts the output
    of a many-to-many join. Pass ``skewed_keys`` if already computed; otherwise both sides are scanned again.

    With ``as_lists``, a left row's matches within a cell are returned as one row, with an array per right column.
    """
    spark = left.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    skewed_keys = (
        find_skewed_join_keys(left, right, key) if skewed_keys is None else skewed_keys
    )
    join_keys = [key]
    if skewed_keys.count:
        grids = _compute_salt_grids(skewed_keys.rows).withColumnRenamed("key", key)
        grids = (
            F.broadcast(grids) if skewed_keys.count <= _MAX_BROADCAST_KEYS else grids
        )
        left = _replicate_to_grid_cells(left, grids, key, own="_left", other="_right")
        right = _replicate_to_grid_cells(right, grids, key, own="_right", other="_left")
        join_keys += ["_left", "_right"]
    left = left.repartition(n_partitions, *join_keys)
    right = right.repartition(n_partitions, *join_keys)
    if as_lists:
        value_columns = right.drop(*join_keys).columns
        right = right.groupBy(*join_keys).agg(
            F.sort_array(F.collect_list(F.struct(*value_columns))).alias("_rows")
        )
        right = right.select(
            *join_keys, *(F.col("_rows")[name].alias(name) for name in value_columns)
        )
    return left.join(right.hint("merge"), join_keys).drop("_left", "_right")


def _compute_salt_grids(skewed_keys: DataFrame) -> DataFrame:
    """Compute the left and right bucket counts that give each key enough cells with minimal row replication."""
    spark = skewed_keys.sparkSession
    n_cells = F.ceil(
        _SPLITS_PER_TASK
        * F.least(_load_factor(spark), F.lit(get_shuffle_partitions(spark)))
    )
    optimal_left_buckets = F.round(
        F.sqrt(n_cells * (F.col("n_left") / F.greatest("n_right", F.lit(1))))
    )
    left_buckets = F.least(F.greatest(optimal_left_buckets, F.lit(1)), n_cells).cast(
        "int"
    )
    right_buckets = F.ceil(n_cells / left_buckets).cast("int")
    return skewed_keys.select(
        "key", left_buckets.alias("_left_blocks"), right_buckets.alias("_right_blocks")
    )


def _replicate_to_grid_cells(
    df: DataFrame, grids: DataFrame, key: str, own: str, other: str
) -> DataFrame:
    own_buckets, other_buckets = (
        F.coalesce(f"{side}_blocks", F.lit(1)) for side in (own, other)
    )
    return df.join(grids, key, "left").select(
        *df.columns,
        F.pmod(F.xxhash64(*df.columns), own_buckets).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), other_buckets - 1)).alias(other),
    )
