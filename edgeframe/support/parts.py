"""Partitioned processing of large numbers of narrow rows, such as all two-hop paths.

A shuffled row of two ids takes several times their raw size, and is sorted or hashed on both sides of the shuffle.
This module shuffles compressed columnar batches instead, with enough partitions for each to fit in memory as arrays.
"""

import math
import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeframe.support.blocks import Columns, encode_byte_planes, decode_byte_planes
from edgeframe.support.frames import union_all
from edgeframe.support.ordering import SortOrder, top_per_group
from edgeframe.support.scratch import materialize
from edgeframe.support.skew import all_keys_hot

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_ROWS_PER_PARTITION = 10_000
_MAX_ROWS_PER_PARTITION = 2_000_000
_ROWS_PER_FLUSH = 2_000_000

_PARTITION_BY_SECOND_COLUMN = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PACKED_BATCH_SCHEMA = "part int, n_rows bigint, content binary"


class VertexPartitioner:
    """Hash-partitions about ``n_rows`` rows by vertex, spreading the rows of ``hot`` vertices across all partitions."""

    def __init__(
        self, spark: SparkSession, n_rows: int, hot: Sequence[int] = ()
    ) -> None:
        parallelism = spark.sparkContext.defaultParallelism
        self.count = max(
            1,
            min(parallelism, n_rows // _MIN_ROWS_PER_PARTITION),
            math.ceil(n_rows / _MAX_ROWS_PER_PARTITION),
        )
        self._hot = hot

    def scatter(self, df: DataFrame, vertex_col: str, secondary_col: str) -> DataFrame:
        """Add the partition id ``part`` by ``vertex_col``, marking hot rows for partitioning by ``secondary_col``."""
        partition_id = F.when(
            all_keys_hot([vertex_col], self._hot), _PARTITION_BY_SECOND_COLUMN
        ).otherwise(self._part_of(vertex_col))
        return df.select(
            partition_id.alias("part"),
            vertex_col,
            secondary_col,
            *df.drop(vertex_col, secondary_col).columns,
        )

    def replicate(self, df: DataFrame, vertex_col: str) -> DataFrame:
        """Replicate each row to every partition that ``scatter`` can route rows of the same vertex to."""
        hot_partition_ids = F.when(
            all_keys_hot([vertex_col], self._hot),
            F.sequence(F.lit(0), F.lit(self.count - 1)),
        )
        return df.withColumn(
            "part",
            F.explode(hot_partition_ids.otherwise(F.array(self._part_of(vertex_col)))),
        )

    def apply(
        self, partition_fn: Callable[..., Columns], schema: str, **tables: DataFrame
    ) -> DataFrame:
        """Apply ``partition_fn`` to each partition of ``tables``, whose columns must be doubles or non-null integers.

        A row with equal-length arrays of those types expands to one row per element, and is much cheaper to transfer.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        float_flags, packed_dfs = {}, []
        for name, df in tables.items():
            float_flags[name] = {
                column: "double" in dtype for column, dtype in df.drop("part").dtypes
            }
            packed_df = df.select("part", *float_flags[name]).mapInArrow(
                partial(_partition_batches, self.count), _PACKED_BATCH_SCHEMA
            )
            packed_dfs.append(packed_df.withColumn("table", F.lit(name)))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if packed_batches := [
                packed_batch for batch in batches for packed_batch in batch.to_pylist()
            ]:
                result = partition_fn(
                    **{
                        name: _deserialize_partition(packed_batches, name, flags)
                        for name, flags in float_flags.items()
                    }
                )
                yield from pa.table(result, arrow_schema).to_batches(
                    _MIN_ROWS_PER_PARTITION
                )

        return (
            union_all(*packed_dfs)
            .repartitionById(self.count, "part")
            .mapInArrow(process_partition, schema)
        )

    def merge_tops(
        self, top_df: DataFrame, order_by: SortOrder, limit: int
    ) -> DataFrame:
        """Merge the per-partition results of ``top_rows_per_id`` into a single top-N list for each hot ``id``."""
        if not self._hot:
            return top_df
        top_df = materialize(top_df)
        is_hot = all_keys_hot(["id"], self._hot)
        return union_all(
            top_df.where(~is_hot),
            top_per_group(top_df.where(is_hot), ["id"], order_by, limit),
        )

    def _part_of(self, vertex_col: str) -> Column:
        return F.pmod(
            F.xxhash64(F.col(vertex_col).cast("long")), F.lit(self.count)
        ).cast("int")


def distinct_pairs(
    *pairs: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct rows of several two-column tables, and the inverse indices for each table."""
    xs, ys = (np.concatenate(arrays) for arrays in zip(*pairs))
    encoded_xs = pa.array(xs).dictionary_encode()
    xs, ranks = np.unique(encoded_xs.dictionary.to_numpy(), return_inverse=True)
    # If the range of y fits in 32 bits, use offsets from the minimum as codes to avoid factorizing.
    fits_32_bits = len(ys) > 0 and int(ys.max()) - int(ys.min()) < 2**32
    ys, y_codes = (
        (ys.min(), ys - ys.min())
        if fits_32_bits
        else np.unique(ys, return_inverse=True)
    )
    codes, inverse = np.unique(
        ranks[encoded_xs.indices.to_numpy()] << 32 | y_codes, return_inverse=True
    )
    ys = ys + (codes & 0xFFFFFFFF) if fits_32_bits else ys[codes & 0xFFFFFFFF]
    return (
        xs[codes >> 32],
        ys,
        np.split(inverse, np.cumsum([len(x) for x, _ in pairs])[:-1]),
    )


def top_rows_per_id(
    columns: Columns, mask: np.ndarray, scores: Sequence[np.ndarray], limit: int
) -> Columns:
    """Filter by ``mask`` and return the top ``limit`` rows per ``id``, with their one-based ``position``.

    Rows are ranked by descending ``scores``. Ties keep their input order.
    """
    indices = np.flatnonzero(mask)
    indices = indices[
        np.lexsort(
            [*(-score[indices] for score in reversed(scores)), columns["id"][indices]]
        )
    ]
    ids = columns["id"][indices]
    positions = np.arange(1, len(ids) + 1) - np.searchsorted(ids, ids)
    within_limit = positions <= limit
    return {
        "position": positions[within_limit],
        **{name: values[indices[within_limit]] for name, values in columns.items()},
    }


def _partition_batches(
    n_parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(_flatten_columns(batch))
        n_buffered += len(buffer[-1][0])
        if n_buffered >= _ROWS_PER_FLUSH:
            yield _serialize_partitions(n_parts, *map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _serialize_partitions(n_parts, *map(np.concatenate, zip(*buffer)))


def _flatten_columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    repeats = next(
        (
            column.value_lengths().to_numpy()
            for column in batch.columns
            if pa.types.is_list(column.type)
        ),
        1,
    )
    columns = []
    for column in batch.columns:
        is_list = pa.types.is_list(column.type)
        values = (column.flatten() if is_list else column).to_numpy(
            zero_copy_only=False
        )
        values = (
            values if values.dtype.kind == "f" else values.astype(np.int64, copy=False)
        )
        columns.append(values if is_list else values.repeat(repeats))
    return columns


def _serialize_partitions(
    n_parts: int, partition_ids: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    is_hot = partition_ids == _PARTITION_BY_SECOND_COLUMN
    partition_ids[is_hot] = (
        columns[1][is_hot].view(np.uint64) * _HASH_MULTIPLIER >> 32
    ) % n_parts
    sizes = np.bincount(partition_ids)
    nonempty_ids = np.flatnonzero(sizes)
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(len(sizes))), kind="stable"
    )
    payloads = [
        pickle.dumps([_encode_column(column[indices]) for column in columns])
        for indices in np.split(order, sizes[nonempty_ids].cumsum()[:-1])
    ]
    return pa.record_batch(
        {
            "part": nonempty_ids.astype(np.int32),
            "n_rows": sizes[nonempty_ids],
            "content": payloads,
        }
    )


def _encode_column(values: np.ndarray) -> tuple[bytes, list[bytes]]:
    """Run-length encode a column as a run-start bitmap and run values. Integers are delta-encoded to save space."""
    is_run_start = np.concatenate([[True], values[1:] != values[:-1]])
    run_values = values.compress(is_run_start)
    return np.packbits(is_run_start).tobytes(), encode_byte_planes(
        run_values if run_values.dtype.kind == "f" else np.diff(run_values, prepend=0)
    )


def _decode_column(
    run_start_bitmap: bytes, planes: list[bytes], n_rows: int, is_float: bool
) -> np.ndarray:
    run_numbers = np.unpackbits(
        np.frombuffer(run_start_bitmap, np.uint8), count=n_rows
    ).cumsum(dtype=np.int64)
    values = decode_byte_planes(
        planes, int(run_numbers[-1]), "f8" if is_float else "i8"
    )
    return (values if is_float else values.cumsum()).take(run_numbers - 1)


def _deserialize_partition(
    packed_batches: list[dict], table_name: str, float_flags: dict[str, bool]
) -> Columns:
    chunks = {
        name: [np.zeros(0, np.float64 if is_float else np.int64)]
        for name, is_float in float_flags.items()
    }
    for packed_batch in packed_batches:
        if packed_batch["table"] == table_name:
            for name, encoded in zip(
                float_flags, pickle.loads(packed_batch["content"]), strict=True
            ):
                chunks[name].append(
                    _decode_column(*encoded, packed_batch["n_rows"], float_flags[name])
                )
    return {name: np.concatenate(arrays) for name, arrays in chunks.items()}
