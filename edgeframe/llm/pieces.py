"""Reproducible, lossless SentencePiece tokenization with subword sampling.

The possible segmentations of a text form a lattice. A forward pass sums the weights of the paths into each node, and
a backward pass then samples each piece in proportion to the weight of the paths ending in it. This samples a
segmentation exactly in proportion to its probability to the power ``alpha`` (Kudo, "Subword Regularization", 2018).

A lattice splits into independent segments wherever no piece contains two adjacent bytes. Segments, roughly words,
repeat often, so the forward pass runs once per distinct segment in a slice; only the backward pass runs per occurrence.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from edgeframe.llm import batches
from edgeframe.llm.hashing import GOLDEN_GAMMA, mix64

_SLICE_BYTES = 2 * batches.MEGABYTE
_SEGMENTS_PER_BATCH = 32_768


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of ``text``, and ``lossless``, whether it decodes back to that text.

    A larger ``alpha`` favours the most likely segmentation, and 0 samples uniformly. Sampling depends only on the text,
    the ``key`` column and ``seed``, so retries, repartitioning and duplicate rows give the same ids; a null key is
    treated like any other value. Use a different seed for each epoch. Texts are not normalised or truncated. A null
    text gives null ids and an empty text gives an empty list. Other columns are preserved, except that existing
    ``piece_ids`` and ``lossless`` columns are overwritten. Empty input gives an empty result.
    """
    model = PieceModel(model_path)

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.StructArray:
        ids = model.sample(texts, seeds.to_numpy().view(np.uint64), alpha)
        lossless = pc.equal(model.spell(ids), texts.cast(pa.binary())).fill_null(True)
        return batches.struct_array(piece_ids=ids, lossless=lossless)

    encode_udf = batches.batched_text_udf(
        encode, "piece_ids array<int>, lossless boolean", _SLICE_BYTES
    )
    encoded = encode_udf("text", F.xxhash64(F.lit(seed), F.col(key).cast("string")))
    return docs.withColumns({name: encoded[name] for name in ("piece_ids", "lossless")})


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``piece_ids`` into ``text``, keeping all rows and other columns.

    Null ids give a null text. Control ids, null elements and out-of-vocabulary ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    model = PieceModel(model_path)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return model.spell(ids)

    return df.withColumn("text", F.make_valid_utf8(decode("piece_ids").cast("string")))


class _Lattice(NamedTuple):
    """The incoming edges of each node, longest first. Node ``i`` follows byte ``i`` of the distinct segments."""

    first_edge: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    chances: np.ndarray


class PieceModel:
    """The vocabulary of a SentencePiece model with byte fallback, stored as arrays for vectorized lookup in tasks."""

    def __init__(self, model_path: str) -> None:
        model = SentencePieceProcessor(model_file=model_path)
        ids = list(range(model.get_piece_size()))
        tokens = model.id_to_piece(ids)
        is_byte = np.array(model.is_byte(ids))
        if is_byte.sum() != 256:
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot encode every text without loss"
            )
        is_text = ~(
            is_byte
            | model.is_control(ids)
            | model.is_unknown(ids)
            | model.is_unused(ids)
        )
        vocab = {
            piece: tokens[piece].replace("▁", " ").encode()
            for piece in np.flatnonzero(is_text).tolist()
        }
        self._byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        piece_bytes = vocab | {
            piece: bytes([byte])
            for byte, piece in enumerate(self._byte_pieces.tolist())
        }
        self._spellings = pa.array(
            [*(piece_bytes.get(piece, b"") for piece in ids), b""], pa.binary()
        )
        self._is_character = is_text & (np.array([len(token) for token in tokens]) == 1)
        self._prefix = " " if model.encode("a", out_type=str)[0].startswith("▁") else ""
        self.log_chances = _to_log_probs(np.array(model.get_score(ids)), is_text)

        self._in_no_piece = np.ones(1 << 16, bool)
        self._in_no_piece[
            [
                left << 8 | right
                for token in vocab.values()
                for left, right in pairwise(token)
            ]
        ] = False
        self._trie = _Trie(vocab)

    def spell(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        pieces, offsets = batches.flatten_lists(ids)
        clipped_ids = np.minimum(
            pieces.fill_null(-1).to_numpy().astype(np.uint32), len(self._spellings) - 1
        )
        data, piece_offsets = batches.utf8_bytes(self._spellings.take(clipped_ids))
        decoded = pc.if_else(
            ids.is_valid(), batches.binary_array(data, piece_offsets[offsets]), None
        )
        stripped = pc.binary_replace_slice(decoded, 0, len(self._prefix), b"")
        return pc.if_else(pc.starts_with(decoded, self._prefix), stripped, decoded)

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Sample a list of piece ids for each text. Each random draw depends on the text's seed and the byte offset."""
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self._prefix),
        )
        data, text_offsets = batches.utf8_bytes(prefixed)
        splits = batches.find_split_offsets(data, text_offsets, self._in_no_piece)
        segments = batches.binary_array(data, splits).dictionary_encode()
        distinct_data, distinct_offsets = batches.utf8_bytes(segments.dictionary)
        lattice = self._filter_forward(distinct_data, distinct_offsets, alpha)

        end_nodes = distinct_offsets[1:][segments.indices.to_numpy()] - 1
        streams = seeds - text_offsets[:-1].view(np.uint64) * np.uint64(GOLDEN_GAMMA)
        streams = np.repeat(streams, np.diff(np.searchsorted(splits, text_offsets)))
        piece_at = np.full(len(data), -1, np.int32)
        for start in range(0, len(segments), _SEGMENTS_PER_BATCH):
            batch = slice(start, start + _SEGMENTS_PER_BATCH)
            _sample_backward(
                lattice,
                end_nodes[batch],
                splits[:-1][batch],
                splits[1:][batch],
                streams[batch],
                piece_at,
            )
        starts = np.flatnonzero(piece_at >= 0)
        offsets = pa.array(np.searchsorted(starts, text_offsets), pa.int32())
        return pa.ListArray.from_arrays(offsets, piece_at[starts], mask=texts.is_null())

    def _edges(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of each piece in the segments, with byte fallback for unknown characters."""
        starts, lengths, pieces = self._trie.matches(
            data, np.repeat(offsets[1:], np.diff(offsets))
        )
        char_matches = np.flatnonzero(self._is_character[pieces])
        coverage_deltas = np.zeros(len(data) + 1, np.int8)
        coverage_deltas[starts[char_matches]] = 1
        coverage_deltas[starts[char_matches] + lengths[char_matches]] -= 1
        unknown = np.flatnonzero(np.cumsum(coverage_deltas[:-1], dtype=np.int8) == 0)
        fallback = (
            unknown,
            np.ones(len(unknown), lengths.dtype),
            self._byte_pieces[data[unknown]],
        )
        return tuple(map(np.concatenate, zip((starts, lengths, pieces), fallback)))

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray, alpha: float
    ) -> _Lattice:
        """Compute each edge's probability given its target node, advancing all segments one byte at a time."""
        starts, lengths, pieces = self._edges(data, offsets)
        depths = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        node_ranks = np.empty(len(data), np.int64)
        node_ranks[_stable_order(depths)] = np.arange(len(data))
        order = _stable_order(node_ranks[starts + lengths - 1])
        starts = starts[order]
        lengths = lengths[order]
        pieces = pieces[order]
        targets = starts + lengths - 1
        sources = np.where(depths[starts] > 0, starts - 1, len(data))
        edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-2))
        nodes = targets[edge_offsets[:-1]]
        n_edges = np.diff(edge_offsets)

        log_forward = np.zeros(len(data) + 1)
        edge_scores = (alpha * self.log_chances)[pieces]
        for start, stop in pairwise(
            np.flatnonzero(np.diff(depths[nodes], prepend=-1, append=-2)).tolist()
        ):
            edges = slice(edge_offsets[start], edge_offsets[stop])
            edge_to_node = np.repeat(np.arange(stop - start), n_edges[start:stop])
            path_scores = log_forward[sources[edges]] + edge_scores[edges]
            max_scores = np.full(stop - start, -np.inf)
            np.maximum.at(max_scores, edge_to_node, path_scores)
            weights = np.exp(path_scores - max_scores[edge_to_node])
            totals = np.bincount(edge_to_node, weights)
            log_forward[nodes[start:stop]] = max_scores + np.log(totals)
            edge_scores[edges] = weights / totals[edge_to_node]
        # The last edge into a node absorbs any probability mass lost to rounding.
        edge_scores[edge_offsets[1:] - 1] = np.inf
        first_edge = np.zeros(len(data), np.int64)
        first_edge[nodes] = edge_offsets[:-1]
        return _Lattice(first_edge, pieces, lengths, edge_scores)


def _sample_backward(
    lattice: _Lattice,
    nodes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    streams: np.ndarray,
    piece_at: np.ndarray,
) -> None:
    """Sample segments backward from ``ends`` to ``starts``, writing each piece id to ``piece_at`` at its first byte."""
    while len(nodes):
        draws = (
            mix64(streams + ends.view(np.uint64) * np.uint64(GOLDEN_GAMMA)) >> 11
        ).view(np.int64) / (1 << 53)
        edges = lattice.first_edge[nodes]
        draws -= lattice.chances[edges]
        pending = np.flatnonzero(draws >= 0)
        while len(pending):
            edges[pending] += 1
            draws[pending] -= lattice.chances[edges[pending]]
            pending = pending[draws[pending] >= 0]
        lengths = lattice.lengths[edges]
        ends = ends - lengths
        piece_at[ends] = lattice.pieces[edges]
        active = np.flatnonzero(ends > starts)
        nodes = (nodes - lengths)[active]
        starts = starts[active]
        ends = ends[active]
        streams = streams[active]


def _stable_order(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of keys below 2**31. Sorting keys packed with their index is several times faster."""
    return np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def _to_log_probs(scores: np.ndarray, is_text: np.ndarray) -> np.ndarray:
    """Convert scores to log-probabilities. Unigram scores need no conversion; BPE ranks are mapped with Zipf's law."""
    if np.array_equal(scores, scores.round()):
        weights = 1 / (np.cumsum(is_text) + 10)
        scores = np.log(weights / weights[is_text].sum())
    return np.where(is_text, scores, scores[is_text].min())


class _Trie:
    """A byte trie stored in flat arrays. A state's children are indexed by its base offset plus their byte value."""

    def __init__(self, vocab: dict[int, bytes]) -> None:
        prefixes = {
            token[:length]
            for token in vocab.values()
            for length in range(len(token) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        parents = np.array([states[prefix[:-1]] for prefix in states if prefix])
        labels = np.array([prefix[-1] for prefix in states if prefix])
        sibling_offsets = np.flatnonzero(np.diff(parents, prepend=-1, append=-2))
        min_labels = labels[sibling_offsets[:-1]]
        max_labels = labels[sibling_offsets[1:] - 1]
        slot_offsets = 256 + batches.lengths_to_offsets(max_labels - min_labels + 1)

        self._bases = np.zeros(len(states), np.int64)
        self._bases[parents[sibling_offsets[:-1]]] = slot_offsets[:-1] - min_labels
        self._children = np.zeros(slot_offsets[-1] + 256, np.int64)
        self._children[self._bases[parents] + labels] = np.arange(1, len(states))
        self._parents = np.concatenate([[-1], parents])
        self._pieces = np.full(len(states), -1, np.int32)
        self._pieces[[states[token] for token in vocab.values()]] = list(vocab)

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of each match in ``data`` that ends by ``limits[start]``, longest first."""
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        results = []
        while len(starts) or not results:
            length = len(results) + 1
            children = self._children[self._bases[states] + data[starts + length - 1]]
            has_child = self._parents[children] == states
            pieces = self._pieces[children]
            matched = np.flatnonzero(has_child & (pieces >= 0))
            results.append(
                (
                    starts[matched],
                    np.full(len(matched), length, np.int16),
                    pieces[matched],
                )
            )
            active = np.flatnonzero(has_child & (starts + length < limits[starts]))
            starts, states = starts[active], children[active]
        return tuple(map(np.concatenate, zip(*reversed(results))))
