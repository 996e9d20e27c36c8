"""Block-partitioned graph iteration on NumPy arrays, for algorithms with many passes or many values per edge.

Vertices are hash-partitioned into blocks, one per task, and the edges between each pair of blocks are packed once.
Both blocks then know the order of the values they exchange, so a pass shuffles only values and needs no vertex join.

An edge is stored in the block of its lower-degree endpoint, and its higher-degree endpoint is *shared*: one value per
block pair covers all edges of that vertex. A hub's edges are therefore stored with its neighbours, across all tasks.
"""

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.support.frames import union_all
from edgeframe.support.passes import (
    CHECKPOINT_INTERVAL,
    LoopState,
    validate_passes,
    sized_shuffle_partitions,
)
from edgeframe.support.scratch import ScratchTable

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Columns = dict[str, Any]

# Only votes with the same label can be combined, so map-side aggregation pays off only for high-degree receivers.
MIN_COMBINED_VOTES = 32

_VALUES_PER_ROW = 2
_MIN_COMPRESSED_VALUES = 64
_CANDIDATE_KEYS_PER_BLOCK = 64

# Integer widths used to store 0 to 6 low bytes of a fixed-point number, and the top byte that marks an outlier.
_LOW_BYTE_WIDTHS = ((), (1,), (2,), (2, 1), (4,), (4, 1), (4, 2))
_OUTLIER_SENTINEL = -128
_MAX_OUTLIER_FRACTION = 0.125

# A block's outgoing edges are packed in this many sub-partitions (*strips*), each for a subset of the target blocks.
_STRIPS_PER_BLOCK = 16
_EDGES_PER_FLUSH = 1_000_000

# A row with a null sender holds the block's own state.
_MESSAGE_SCHEMA = "block int, sender int, active boolean, content binary"


@dataclass(frozen=True)
class _EdgeBlockSide:
    """One block's side of its edges to, or from, a peer block."""

    shared_gaps: np.ndarray
    held: np.ndarray
    """Local endpoint index of each locally stored edge, ordered by the remote endpoint."""
    uneven_weights: np.ndarray | None
    """Edge weights, or None if they are all 1."""
    runs: np.ndarray
    """Run lengths: the number of locally stored edges for each shared vertex of the peer block."""

    @property
    def shared(self) -> np.ndarray:
        """Indices of the local vertices whose edges are stored in the peer block."""
        return self.shared_gaps.astype(np.int64).cumsum()

    @property
    def weights(self) -> np.ndarray:
        """The weight of each locally stored edge."""
        return (
            np.ones(len(self.held), np.uint8)
            if self.uneven_weights is None
            else self.uneven_weights
        )

    def weighted(self, edge_values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Multiply ``edge_values`` by the edge weights if ``combine`` is a sum; otherwise return them unchanged."""
        return (
            edge_values * self.uneven_weights
            if combine is np.add and self.uneven_weights is not None
            else edge_values
        )


@dataclass(frozen=True)
class Block:
    """One task's partition of vertices and their edges. Vertex values are arrays aligned with ``ids``.

    A task receives its whole block on every pass, so the block stays serialized and each part is decoded on demand.
    """

    id_gaps: tuple
    out_weights: np.ndarray
    packed_outgoing: list[pa.BinaryScalar | None]
    packed_incoming: list[pa.BinaryScalar | None]

    @cached_property
    def ids(self) -> np.ndarray:
        """The vertex ids in ascending order."""
        return decompress_array(*self.id_gaps).cumsum()

    @property
    def outgoing(self) -> Iterator[_EdgeBlockSide]:
        """This block's side of the edges to each block."""
        return map(_deserialize_block_side, self.packed_outgoing)

    @property
    def incoming(self) -> Iterator[_EdgeBlockSide]:
        """This block's side of the edges from each block."""
        return map(_deserialize_block_side, self.packed_incoming)

    def values(self, vertex_data: Columns, name: str, default: float) -> np.ndarray:
        """Return column ``name`` of ``vertex_data`` aligned with ``ids``, filling missing values with ``default``."""
        values = np.full(len(self.ids), default)
        if name in vertex_data:
            _, vertex_indices, row_indices = np.intersect1d(
                self.ids, vertex_data["id"], return_indices=True
            )
            values[vertex_indices] = vertex_data[name][row_indices]
        return values

    def send(
        self,
        values: np.ndarray,
        combine: np.ufunc = np.add,
        backward: bool = False,
        unit: float | None = None,
    ) -> Iterator[tuple]:
        """Yield one message per block to propagate ``values`` along the edges. Sums apply the edge weights."""
        for side in self.incoming if backward else self.outgoing:
            starts = side.runs.cumsum(dtype=np.int64) - side.runs
            combined = combine.reduceat(
                side.weighted(values.take(side.held), combine), starts
            )
            yield compress_array(values.take(side.shared), unit), compress_array(
                combined, unit
            )

    def receive(
        self,
        messages: Iterable,
        out: np.ndarray,
        combine: np.ufunc = np.add,
        backward: bool = False,
    ) -> np.ndarray:
        """Aggregate the messages from ``send`` by vertex, updating ``out`` in place, and return ``out``."""
        for side, (shared_values, combined) in zip(
            self.outgoing if backward else self.incoming, messages, strict=True
        ):
            _scatter_reduce(
                combine,
                out,
                side.held,
                side.weighted(
                    decompress_array(*shared_values).repeat(side.runs), combine
                ),
            )
            _scatter_reduce(combine, out, side.shared, decompress_array(*combined))
        return out

    def sums(self, messages: Iterable, backward: bool = False) -> np.ndarray:
        """Sum the messages from ``send`` by vertex."""
        return self.receive(
            messages, np.zeros(len(self.out_weights)), backward=backward
        )

    def send_votes(
        self, labels: np.ndarray, *label_attrs: np.ndarray
    ) -> Iterator[tuple]:
        """Yield one message per block; each edge votes for its source's label. Equal labels must share attributes."""
        label_indices, codes = _factorize_labels(labels)
        for side in self.outgoing:
            slots = np.arange(len(side.runs)).repeat(side.runs)
            slots, vote_codes, weights = _sum_weights_by_pair(
                slots, codes[side.held], side.weights
            )
            voters = np.concatenate([side.shared, label_indices[vote_codes]])
            yield [
                compress_array(column)
                for column in (
                    slots,
                    weights,
                    *(attr[voters] for attr in (labels, *label_attrs)),
                )
            ]

    def votes(self, messages: Iterable) -> Iterator[tuple[np.ndarray, ...]]:
        """Decode each ``send_votes`` message into receiver indices, weights, labels and label attributes."""
        for side, message in zip(self.incoming, messages, strict=True):
            slots, weights, *columns = (decompress_array(*column) for column in message)
            repeats = np.concatenate([side.runs, np.ones(len(slots), np.int64)])
            receivers = np.concatenate([side.held, side.shared[slots]], dtype=np.int64)
            yield receivers, np.concatenate([side.weights, weights]), *(
                column.repeat(repeats) for column in columns
            )

    def tallies(self, messages: Iterable) -> tuple[np.ndarray, ...]:
        """Return the total weight of the ``votes``, grouped and sorted by receiver and label."""
        receivers, weights, labels, *label_attrs = map(
            np.concatenate, zip(*self.votes(messages))
        )
        label_indices, codes = _factorize_labels(labels)
        receivers, codes, weights = _sum_weights_by_pair(receivers, codes, weights)
        return (
            receivers,
            weights,
            *(column[label_indices][codes] for column in (labels, *label_attrs)),
        )


def _scatter_reduce(
    combine: np.ufunc, out: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> None:
    if combine is np.bitwise_or:
        # bitwise_or.at is slow, so first filter out the values that would set no new bits.
        sets_new_bits = (values & ~out.take(indices)) != 0
        indices = indices.compress(sets_new_bits)
        values = values.compress(sets_new_bits)
    combine.at(out, indices, values)


def _factorize_labels(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index for each distinct label, sorted by label, and each element's code in that order."""
    distinct, codes = np.unique(labels, return_inverse=True)
    label_indices = np.zeros(len(distinct), np.int64)
    label_indices[codes] = np.arange(len(labels))
    return label_indices, codes


def _sum_weights_by_pair(
    groups: np.ndarray, codes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (group, code) index pairs in ascending order, with their summed ``weights``."""
    pairs, inverse = np.unique(groups << 32 | codes, return_inverse=True)
    return (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.bincount(inverse, weights).astype(np.int64),
    )


def encode_byte_planes(values: np.ndarray) -> list[bytes]:
    """Split ``values`` into one plane per byte position and compress each separately. All-zero planes stay empty."""
    if values.dtype.kind == "i":
        # ZigZag-encode so that small negative numbers use as few bytes as small positive ones.
        values = values << 1 ^ values >> 8 * values.itemsize - 1
    used_bits = np.bitwise_or.reduce(values.view(f"u{values.itemsize}")).tobytes()
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    codec = pa.Codec("zstd")
    return [
        codec.compress(plane.copy(), asbytes=True) if bits else b""
        for plane, bits in zip(planes, used_bits)
    ]


def decode_byte_planes(planes: Sequence[bytes], length: int, dtype: str) -> np.ndarray:
    """Decode ``length`` values from the output of ``encode_byte_planes``."""
    byte_matrix = np.zeros((length, len(planes)), np.uint8)
    codec = pa.Codec("zstd")
    for index, plane in enumerate(planes):
        if plane:
            byte_matrix[:, index] = np.frombuffer(
                codec.decompress(plane, length), np.uint8
            )
    bits = byte_matrix.ravel().view(f"u{len(planes)}")
    return (bits >> 1 ^ -(bits & 1) if np.dtype(dtype).kind == "i" else bits).view(
        dtype
    )


def _encode_fixed_point(values: np.ndarray, unit: float) -> dict | None:
    """Encode doubles as integer multiples of ``unit``, or return None if there are too many outliers.

    An outlier is not an exact multiple, or is far above the median magnitude. The low bytes are effectively random,
    so only the two highest are worth compressing.
    """
    sample = np.sort(np.abs(values[:: len(values) // _MIN_COMPRESSED_VALUES]))
    n_bits = math.frexp(float(sample[len(sample) // 2]) / unit)[1]
    n_low_bytes = min(max(n_bits - 2, 0) // 8, len(_LOW_BYTE_WIDTHS) - 1)
    limit = float(126 << 8 * n_low_bytes + 8)
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = values * (1 / unit)
        fixed_point = scaled.astype(np.int64)
    outliers = np.flatnonzero(
        (fixed_point != scaled) | (scaled > limit) | (scaled < -limit)
    )
    if len(outliers) > _MAX_OUTLIER_FRACTION * len(values):
        return None
    # This offset gives small numbers the same top byte regardless of sign.
    fixed_point += 128 << 8 * n_low_bytes
    fixed_point[outliers] = _OUTLIER_SENTINEL << 8 * n_low_bytes + 8
    parts = []
    for width in (*_LOW_BYTE_WIDTHS[n_low_bytes], 1, 1):
        parts.append(fixed_point.astype(f"u{width}"))
        fixed_point >>= 8 * width
    high = [pa.Codec("zstd").compress(part, asbytes=True) for part in parts[-2:]]
    return {
        "length": len(values),
        "unit": unit,
        "low": parts[:-2],
        "high": high,
        "rest": compress_array(values[outliers]),
    }


def _decode_fixed_point(
    length: int, unit: float, low: list[np.ndarray], high: list[bytes], rest: tuple
) -> np.ndarray:
    second_byte, top_byte = (
        np.frombuffer(pa.Codec("zstd").decompress(plane, length), np.int8)
        for plane in high
    )
    fixed_point = (
        top_byte.astype(np.int16) * 256 + second_byte.view(np.uint8) - 128
    ).astype(np.int64)
    for part in reversed(low):
        fixed_point <<= 8 * part.itemsize
        fixed_point |= part
    values = fixed_point * unit
    values[top_byte == _OUTLIER_SENTINEL] = decompress_array(*rest)
    return values


def compress_array(values: np.ndarray, unit: float | None = None) -> tuple:
    """Losslessly encode an array for the shuffle: drop zeros and compress the rest, except for unsigned bitsets.

    Doubles encode faster and smaller if most are multiples of ``unit``, a power of two no greater than 1.
    """
    nonzero_mask = values != 0
    payload = nonzero_values = values.compress(nonzero_mask)
    if values.dtype.kind != "u" and len(nonzero_values) >= _MIN_COMPRESSED_VALUES:
        payload = (unit and _encode_fixed_point(nonzero_values, unit)) or (
            encode_byte_planes(nonzero_values),
            len(nonzero_values),
        )
    return len(values), values.dtype.str, np.packbits(nonzero_mask), payload


def decompress_array(
    length: int,
    dtype: str,
    nonzero_bitmap: np.ndarray,
    payload: np.ndarray | tuple | dict,
) -> np.ndarray:
    """Restore an array from the output of ``compress_array``."""
    if isinstance(payload, dict):
        payload = _decode_fixed_point(**payload)
    nonzero_values = (
        payload
        if isinstance(payload, np.ndarray)
        else decode_byte_planes(*payload, dtype)
    )
    if len(nonzero_values) == length:
        return nonzero_values
    values = np.zeros(length, dtype)
    values[np.unpackbits(nonzero_bitmap, count=length).view(bool).nonzero()] = (
        nonzero_values
    )
    return values


@dataclass(frozen=True)
class BlockProgram:
    """Per-block callbacks that define an iterative algorithm. The state can be any picklable object."""

    start: Callable[[Block, Columns], Any]
    """Build the initial state from the block's input rows, sorted by id."""
    send: Callable[[Block, Any], tuple[Any, Iterable]]
    """Return the state to retain and one message per block."""
    update: Callable[[Block, Any, list], tuple[Any, bool]]
    """Given the retained state and the messages, return the next state and whether the block is still active."""
    finish: Callable[[Block, Any], Columns]
    """Build the result columns from the final or retained state; with ``settle``, from all finalized parts."""
    settle: Callable[[Any], tuple[Any, Any]] | None = None
    """At each checkpoint, return a finalized part (or None) to keep on disk until the end, and the next state."""


@dataclass(frozen=True)
class BlockGraph:
    """A graph whose edges are packed and cached by block."""

    packed: DataFrame
    keys: list[int]

    def run(
        self,
        program: BlockProgram,
        schema: str,
        passes: int | None = None,
        vertex_df: DataFrame | None = None,
        checkpoint_interval: int = CHECKPOINT_INTERVAL,
    ) -> tuple[DataFrame, bool]:
        """Run ``program``. Return its unmaterialized result and whether any block was still active after ``passes``."""
        if passes is not None:
            validate_passes(passes)
        df = self._given(vertex_df)
        read_fn = _make_init_fn(program)
        loop_state = LoopState()
        remaining_passes = passes or math.inf
        active = True
        finalized_dfs = []
        while remaining_passes and active:
            for _ in range(min(checkpoint_interval, remaining_passes)):
                df = self._stage(df, read_fn, _make_send_fn(program, self.keys))
                read_fn = _make_update_fn(program)
                remaining_passes -= 1
            state_df = self._stage(
                df,
                read_fn,
                (
                    _make_settle_fn(program, len(finalized_dfs))
                    if program.settle
                    else _serialize_state
                ),
            )
            checkpoint = ScratchTable(
                state_df, active=F.bool_or("active"), n_parts=F.count("sender")
            )
            if checkpoint.metrics["n_parts"]:
                finalized_dfs.append(checkpoint.rows.filter(F.isnotnull("sender")))
            else:
                loop_state.adopt(checkpoint)
            active = checkpoint.metrics["active"]
            df = checkpoint.rows.filter(F.isnull("sender"))
            read_fn = lambda block, table: (_deserialize_messages(table)[0], True)
        if program.settle:
            df = union_all(df.filter(F.lit(False)), *finalized_dfs)
            read_fn = lambda block, parts: (_deserialize_messages(parts), True)
        return self._stage(df, read_fn, _make_finish_fn(program), schema), bool(active)

    def poll(
        self,
        vertex_df: DataFrame,
        vote_cols: Sequence[str],
        result_fn: Callable[..., Columns],
        schema: str,
    ) -> DataFrame:
        """Build one lazy pass in which each edge votes for its source's ``vote_cols``: a label and any attributes.

        ``vertex_df`` has one row per vertex. ``result_fn`` builds the result from a block, its rows and their
        ``tallies``.
        """
        program = BlockProgram(
            start=lambda block, state: state,
            send=lambda block, state: (
                state,
                block.send_votes(*(state[name] for name in vote_cols)),
            ),
            update=lambda block, state, messages: (
                result_fn(block, state, *block.tallies(messages)),
                False,
            ),
            finish=lambda block, result: result,
        )
        return self.one_pass(program, schema, vertex_df)

    def one_pass(
        self, program: BlockProgram, schema: str, vertex_df: DataFrame | None = None
    ) -> DataFrame:
        """Build one lazy pass of a ``program`` that has no ``settle`` callback. Nothing is checkpointed."""
        messages_df = self._stage(
            self._given(vertex_df),
            _make_init_fn(program),
            _make_send_fn(program, self.keys),
        )
        return self._stage(
            messages_df, _make_update_fn(program), _make_finish_fn(program), schema
        )

    def _given(self, df: DataFrame | None) -> DataFrame:
        df = self.packed.sparkSession.range(0, numPartitions=1) if df is None else df
        return df.withColumn("block", _vertex_block_key("id", self.keys))

    def _stage(
        self,
        df: DataFrame,
        read_fn: Callable,
        write_fn: Callable,
        schema: str = _MESSAGE_SCHEMA,
    ) -> DataFrame:
        keys = self.keys

        def process_block(
            key: tuple, input_table: pa.Table, packed: pa.Table
        ) -> pa.Table:
            block = _deserialize_block(packed, keys)
            return write_fn(key[0].as_py(), block, *read_fn(block, input_table))

        packed = self.packed.toDF("own_block", "peer", "unused", "links").drop("unused")
        return (
            df.groupBy("block")
            .cogroup(packed.groupBy("own_block"))
            .applyInArrow(process_block, schema)
        )


def _make_init_fn(program: BlockProgram) -> Callable:
    return lambda block, vertex_table: (
        program.start(block, _to_numpy_columns(vertex_table)),
        True,
    )


def _make_send_fn(program: BlockProgram, keys: list[int]) -> Callable:
    def send_messages(
        key: int, block: Block, state: Any, active: bool | None
    ) -> pa.Table:
        if active is None:
            return _serialize_state(key, block, state, False)
        retained_state, messages = program.send(block, state)
        entries = [
            (receiver, key, message)
            for receiver, message in zip(keys, messages, strict=True)
        ]
        return _serialize_messages([*entries, (key, None, retained_state)], active)

    return send_messages


def _serialize_state(
    key: int, block: Block, state: Any, active: bool | None
) -> pa.Table:
    return _serialize_messages([(key, None, state)], active)


def _make_update_fn(program: BlockProgram) -> Callable:
    """Build the callback that updates a block's state from its messages.

    Messaging is all-to-all, so all blocks detect convergence in the same pass and return None as their active flag.
    """

    def update(block: Block, message_table: pa.Table) -> tuple[Any, bool | None]:
        *messages, state = _deserialize_messages(message_table)
        return (
            program.update(block, state, messages)
            if any(message_table["active"].to_pylist())
            else (state, None)
        )

    return update


def _make_settle_fn(program: BlockProgram, part_index: int) -> Callable:
    """Build the callback that splits off finalized state. Parts store their index as the sender to preserve order."""

    def split_state(
        key: int, block: Block, state: Any, active: bool | None
    ) -> pa.Table:
        finalized, state = program.settle(state)
        return _serialize_messages(
            [
                (key, None, state),
                *([] if finalized is None else [(key, part_index, finalized)]),
            ],
            active,
        )

    return split_state


def _make_finish_fn(program: BlockProgram) -> Callable:
    return lambda key, block, state, active: pa.table(program.finish(block, state))


def _serialize_messages(
    entries: list[tuple[int, int | None, Any]], active: bool | None = False
) -> pa.Table:
    blocks, senders, payloads = zip(*entries)
    return pa.table(
        {
            "block": pa.array(blocks, pa.int32()),
            "sender": pa.array(senders, pa.int32()),
            "active": [bool(active)] * len(entries),
            "content": pa.array(
                [
                    pickle.dumps(payload, pickle.HIGHEST_PROTOCOL)
                    for payload in payloads
                ],
                pa.binary(),
            ),
        }
    )


def _deserialize_messages(message_table: pa.Table) -> list:
    """Return the unpickled payloads sorted by sender, with the block's own state last."""
    order = np.argsort(message_table["sender"].to_numpy())
    return [
        pickle.loads(message_table["content"][index].as_buffer())
        for index in order.tolist()
    ]


def _to_numpy_columns(table: pa.Table) -> Columns:
    order = np.argsort(table["id"].to_numpy())
    return {
        name: table[name].to_numpy()[order]
        for name in table.column_names
        if name != "block"
    }


def _deserialize_block(packed: pa.Table, keys: list[int]) -> Block:
    """Rebuild a block. Outgoing edges are stored under the peer's key, incoming edges under its bitwise complement."""
    by_peer = dict(zip(packed["peer"].to_pylist(), packed["links"]))
    outgoing = [by_peer.get(key) for key in keys]
    incoming = [by_peer.get(~key) for key in keys]
    return Block(*pickle.loads(by_peer[None].as_buffer()), outgoing, incoming)


def _deserialize_block_side(packed: pa.BinaryScalar | None) -> _EdgeBlockSide:
    empty_arrays = [np.zeros(0, np.uint8)] * 4
    return _EdgeBlockSide(
        *(empty_arrays if packed is None else pickle.loads(packed.as_buffer()))
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    max_count = int(counts.max(initial=0))
    return counts.astype(
        np.min_scalar_type(max_count) if max_count < 2**32 else np.int64
    )


def _group_indices(keys: np.ndarray) -> list[np.ndarray]:
    """Return an index array for each distinct value in ``keys``, which are small non-negative integers."""
    order = np.argsort(_downcast_counts(keys), kind="stable")
    return np.split(order, np.flatnonzero(np.diff(keys[order])) + 1)


def _partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield compressed edge columns for each strip, summing the weights of duplicate edges before the shuffle."""

    def encode_strips(edges: pa.Table) -> Iterator[tuple]:
        src_blocks, dst_blocks, src, dst, weights = (
            column.to_numpy() for column in edges.columns
        )
        strip_ids = src_blocks * _STRIPS_PER_BLOCK + dst_blocks % _STRIPS_PER_BLOCK
        for indices in _group_indices(strip_ids):
            indices = indices[np.lexsort((dst[indices], src[indices]))]
            starts = np.flatnonzero(
                np.concatenate([[1], np.diff(src[indices]) | np.diff(dst[indices])])
            )
            unique_indices = indices[starts]
            total_weights = np.add.reduceat(weights[indices], starts)
            columns = (
                dst_blocks[unique_indices],
                np.diff(src[unique_indices], prepend=0),
                dst[unique_indices],
                total_weights,
            )
            yield int(strip_ids[unique_indices[0]]), None, list(
                map(compress_array, columns)
            )

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= _EDGES_PER_FLUSH:
            yield from _serialize_messages(
                list(encode_strips(pa.Table.from_batches(buffer)))
            ).to_batches()
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from _serialize_messages(
            list(encode_strips(pa.Table.from_batches(buffer)))
        ).to_batches()


def _pack_blocks(
    edges_df: DataFrame, keys: list[int], combine_threshold: int
) -> DataFrame:
    """Serialize each block into rows that hold its vertices and its side of the edges to and from each peer."""

    def split_strip(key: tuple, message_table: pa.Table) -> pa.Table:
        decompressed = (
            [decompress_array(*column) for column in payload]
            for payload in _deserialize_messages(message_table)
        )
        chunks = (
            (dst_blocks, src_deltas.cumsum(), dst, weights)
            for dst_blocks, src_deltas, dst, weights in decompressed
        )
        dst_blocks, *columns = map(np.concatenate, zip(*chunks))
        src_key = keys[key[0].as_py() // _STRIPS_PER_BLOCK]
        sides = []
        for indices in _group_indices(dst_blocks):
            sides += split_edge_block(
                src_key,
                keys[dst_blocks[indices[0]]],
                *(column[indices] for column in columns),
            )
        return _serialize_messages(sides)

    def split_edge_block(
        src_key: int,
        dst_key: int,
        src: np.ndarray,
        dst: np.ndarray,
        weights: np.ndarray,
    ) -> list[tuple]:
        src_codes, dst_codes = (
            np.unique_inverse(endpoints).inverse_indices for endpoints in (src, dst)
        )
        src_degrees, dst_degrees = (
            np.bincount(codes)[codes] for codes in (src_codes, dst_codes)
        )
        stored_at_src = (dst_degrees > src_degrees) & (dst_degrees >= combine_threshold)

        def build_side(
            mask: np.ndarray,
            local_ids: np.ndarray,
            remote_ids: np.ndarray,
            sort_key: np.ndarray,
        ) -> tuple[np.ndarray, ...]:
            order = np.flatnonzero(mask)[np.argsort(sort_key[mask])]
            shared_ids, run_lengths = np.unique(remote_ids[order], return_counts=True)
            return (
                shared_ids,
                local_ids[order],
                _downcast_counts(weights[order]),
                _downcast_counts(run_lengths),
            )

        shared_dst, *src_side = build_side(
            stored_at_src, src, dst, sort_key=dst_codes << 32 | src_codes
        )
        shared_src, *dst_side = build_side(
            ~stored_at_src, dst, src, sort_key=src_codes << 32 | dst_codes
        )
        shared_weights = _downcast_counts(
            np.bincount(np.arange(len(shared_src)).repeat(dst_side[2]), dst_side[1])
        )
        outgoing = dst_key, "out", shared_weights, shared_src, *src_side
        incoming = src_key, "in", None, shared_dst, *dst_side
        return [(src_key, dst_key, outgoing), (dst_key, src_key, incoming)]

    def index_vertices(key: tuple, message_table: pa.Table) -> pa.Table:
        sides = _deserialize_messages(message_table.drop_null())
        endpoints = [
            np.zeros(0, np.int64),
            *(ids for side in sides for ids in side[3:5]),
        ]
        ids, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        indices = iter(
            np.split(
                indices.astype(np.int32), np.cumsum([len(chunk) for chunk in endpoints])
            )[1:]
        )
        out_weights = np.zeros(len(ids), np.int64)
        by_peer = {}
        for peer, direction, shared_weights, _, _, weights, run_lengths in sides:
            shared_indices = next(indices)
            local_indices = next(indices)
            explicit_weights = None if (weights == 1).all() else weights
            by_peer[peer if direction == "out" else ~peer] = (
                _downcast_counts(np.diff(shared_indices, prepend=0)),
                local_indices,
                explicit_weights,
                run_lengths,
            )
            if direction == "out":
                out_weights[shared_indices] += shared_weights
                np.add.at(out_weights, local_indices, weights.astype(np.int64))
        by_peer[None] = compress_array(np.diff(ids, prepend=0)), _downcast_counts(
            out_weights
        )
        return _serialize_messages(
            [(key[0].as_py(), peer, payload) for peer, payload in by_peer.items()]
        )

    weight = F.col("weight") if "weight" in edges_df.columns else F.lit(1)
    block_cols = _vertex_block_index("src", keys).alias("source"), _vertex_block_index(
        "dst", keys
    ).alias("target")
    edge_cols = (column.cast("long") for column in (F.col("src"), F.col("dst"), weight))
    strips = (
        edges_df.select(*block_cols, *edge_cols)
        .mapInArrow(_partition_edges, _MESSAGE_SCHEMA)
        .groupBy("block")
    )
    # Empty blocks must still send messages in every pass.
    all_blocks_df = edges_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(keys)).alias("block")
    )
    sides_df = strips.applyInArrow(split_strip, _MESSAGE_SCHEMA).unionByName(
        all_blocks_df, allowMissingColumns=True
    )
    return sides_df.groupBy("block").applyInArrow(index_vertices, _MESSAGE_SCHEMA)


def _find_partition_keys(spark: SparkSession, n_partitions: int) -> list[int]:
    """Return sorted integer keys that each hash to a different shuffle partition."""
    candidates_df = spark.range(
        0, _CANDIDATE_KEYS_PER_BLOCK * n_partitions, numPartitions=1
    ).select(F.col("id").cast("int"))
    return sorted(
        dict(
            candidates_df.select(
                F.pmod(F.hash("id"), F.lit(n_partitions)), "id"
            ).collect()
        ).values()
    )


def _vertex_block_index(vertex_col: str, keys: list[int]) -> Column:
    return F.pmod(F.xxhash64(vertex_col), F.lit(len(keys))).cast("int")


def _vertex_block_key(vertex_col: str, keys: list[int]) -> Column:
    return F.get(F.lit(keys), _vertex_block_index(vertex_col, keys))


@contextmanager
def cached_block_graph(
    edges_df: DataFrame,
    n_edges: int,
    values_per_edge: int = 1,
    combine_threshold: int = 2,
) -> Iterator[BlockGraph]:
    """Yield a cached ``BlockGraph`` built from ``edges_df`` (``src``, ``dst`` and an optional integer ``weight``).

    The estimated ``n_edges`` and ``values_per_edge`` determine the partition count. A vertex's values are combined
    map-side if a block sends it at least ``combine_threshold`` of them. Lost cache partitions are rebuilt from a
    scratch table. Results must be materialized before the ``with`` block exits.
    """
    spark = edges_df.sparkSession
    with sized_shuffle_partitions(
        spark, n_edges * math.ceil(values_per_edge / _VALUES_PER_ROW)
    ) as n_partitions:
        keys = _find_partition_keys(spark, n_partitions)
        scratch_table = ScratchTable(_pack_blocks(edges_df, keys, combine_threshold))
        cached_df = scratch_table.rows.repartition(
            n_partitions, "block"
        ).sortWithinPartitions("block")
        try:
            cached_df.persist().count()
            yield BlockGraph(cached_df, keys)
        finally:
            cached_df.unpersist()
            scratch_table.drop()
