"""Row offsets, top-N queries and sorted arrays that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeframe.support.scratch import materialize
from edgeframe.support.skew import all_keys_hot, skew_join

SortOrder = Sequence[Column | str]


def _with_range_partition_id(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition ``df`` and add the partition id as ``_range``. Duplicate rows may span adjacent partitions."""
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*order_by, "_origin")
    return partitioned_df.withColumn("_range", F.spark_partition_id()).drop("_origin")


def with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    weight: str | None = None,
) -> DataFrame:
    """Add ``offset``: the count, or total ``weight``, of the preceding rows in the same group.

    Prefix sums are computed in parallel over range partitions. Only a group that continues from an earlier partition
    needs a base offset, so there are fewer base offsets than partitions and they can be broadcast. If ``group_cols``
    is empty, the whole DataFrame is one group.
    """
    keys = list(group_cols) or ["_whole"]
    weighted_df = df.withColumns(
        {"_whole": F.lit(0), "_weight": F.col(weight) if weight else F.lit(1)}
    )
    partitioned_df = materialize(
        _with_range_partition_id(weighted_df, [*group_cols, *order_by])
    )

    def sum_preceding_weights(
        partition_cols: Sequence[str], sort_cols: SortOrder
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("_weight").over(window) - F.col("_weight")

    totals_df = partitioned_df.groupBy(*keys, "_range").agg(
        F.sum("_weight").alias("_weight")
    )
    base_offsets_df = totals_df.select(
        *keys, "_range", sum_preceding_weights(keys, ["_range"]).alias("_carry")
    ).filter("_carry > 0")
    local_offsets_df = partitioned_df.withColumn(
        "_local", sum_preceding_weights([*keys, "_range"], order_by)
    )
    joined_df = local_offsets_df.join(
        F.broadcast(base_offsets_df), [*keys, "_range"], "left"
    )
    return joined_df.select(
        *df.columns, (F.col("_local") + F.coalesce("_carry", F.lit(0))).alias("offset")
    )


def with_list_offsets(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, hot: Sequence[int]
) -> DataFrame:
    """Add ``offset`` to lists keyed by vertex ``id``, using ``with_offsets`` for hot ids and a window for the rest."""
    offset = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("long")
        - 1
    )
    if not hot:
        return df.withColumn("offset", offset)
    is_hot = all_keys_hot(["id"], hot)
    return (
        df.filter(~is_hot)
        .withColumn("offset", offset)
        .unionByName(with_offsets(df.filter(is_hot), group_cols, order_by))
    )


def join_list_prefixes(
    requests_df: DataFrame, ranked_df: DataFrame, join_key: str
) -> DataFrame:
    """Join each request on ``join_key`` to the first ``depth`` rows of ``ranked_df``, by zero-based ``offset``.

    Lists are bucketed into segments that double in length, so a request matches at most twice the rows it needs.
    """

    def get_segment_number(position: Column) -> Column:
        return F.length(F.bin(position))

    exploded_df = requests_df.withColumn(
        "_number", F.explode(F.sequence(F.lit(1), get_segment_number(F.col("depth"))))
    )
    exploded_df = exploded_df.withColumn("_segment", F.xxhash64(join_key, "_number"))
    segmented_df = materialize(
        ranked_df.withColumn(
            "_segment", F.xxhash64(join_key, get_segment_number(F.col("offset") + 1))
        )
    )
    joined_df = skew_join(
        exploded_df, segmented_df.withColumnRenamed(join_key, "_key"), "_segment"
    )
    prefixes_df = joined_df.filter(
        (F.col(join_key) == F.col("_key")) & (F.col("offset") < F.col("depth"))
    )
    return prefixes_df.drop("_key", "_number", "_segment")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows of each group and add their one-based ``position``.

    Spark pushes the window limit down to each map task, so large groups are truncated before the shuffle.
    """
    ranked_df = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked_df.filter(F.col("position") <= limit).withColumn(
        "position", F.col("position").cast("long")
    )


def collect_sorted_lists(
    df: DataFrame,
    id_cols: Sequence[str],
    hot: Sequence[int],
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Group by ``id_cols`` and ``also_by``, collecting each remaining column into an ascending array.

    At most one of the collected columns may be non-null per row. Lists for hot ids are sorted in chunks across many
    tasks, so the final task only has to concatenate the chunks.
    """
    keys = [*id_cols, *also_by]
    value_cols = [name for name in df.columns if name not in keys]
    collect_exprs = [
        F.sort_array(F.collect_list(name)).alias(name) for name in value_cols
    ]
    if not hot:
        return df.repartition(*keys).groupBy(*keys).agg(*collect_exprs)
    is_hot = all_keys_hot(id_cols, hot)
    chunks_df = (
        _with_range_partition_id(df.filter(is_hot), [*keys, *value_cols])
        .groupBy(*keys, "_range")
        .agg(*collect_exprs)
    )
    concat_exprs = [
        F.flatten(F.sort_array(F.collect_list(F.struct("_range", name)))[name]).alias(
            name
        )
        for name in value_cols
    ]
    return collect_sorted_lists(df.filter(~is_hot), keys, ()).unionByName(
        chunks_df.groupBy(*keys).agg(*concat_exprs)
    )
