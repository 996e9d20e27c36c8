"""Vectorized 64-bit hashing of words and word n-grams over a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgeframe.llm.batches import lengths_to_offsets, offsets_to_row_indices, utf8_bytes

# The increment and multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(_MIXERS[0])
    mixed ^= mixed >> 27
    mixed *= np.uint64(_MIXERS[1])
    mixed ^= mixed >> 31
    return mixed


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each ``data[start:end]``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_ranges = np.flatnonzero(lengths > 8)
    tail_offsets = lengths_to_offsets((lengths[long_ranges] - 1) // 8)
    tail_ids = offsets_to_row_indices(tail_offsets)
    range_ids = long_ranges[tail_ids]
    byte_offsets = 8 * (np.arange(tail_offsets[-1]) - tail_offsets[tail_ids] + 1)
    chunks = (
        uint64_view[starts[range_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - byte_offsets, 8)]
    )
    np.add.at(
        hashes,
        range_ids,
        mix64(chunks + byte_offsets.view(np.uint64) * np.uint64(GOLDEN_GAMMA)),
    )
    return mix64(hashes)


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _MIXERS[0]
) -> np.ndarray:
    """Compute an order-sensitive polynomial hash of each ``hashes[start:end]`` via prefix sums. ``base`` must be odd."""

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), factor, np.uint64))

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * compute_powers(base), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * compute_powers(pow(base, -1, 1 << 64))[starts]
    )


class HashedWords(NamedTuple):
    """Byte ranges and hashes of the words in a batch of texts. ``bounds`` holds each text's offsets into these arrays."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace and hash each word, ignoring ASCII case."""
    data, text_offsets = utf8_bytes(pc.ascii_lower(texts))
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return HashedWords(
        starts,
        ends,
        hash_byte_ranges(data, starts, ends),
        np.searchsorted(starts, text_offsets),
    )
