"""Word shingle sets, MinHash signatures, and exact and estimated Jaccard similarity."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from edgeframe.llm.batches import (
    lengths_to_offsets,
    count_per_row,
    distinct_per_row,
    matrix_to_binary_array,
    offsets_to_row_indices,
    struct_array,
    utf8_bytes,
)
from edgeframe.llm.hashing import hash_words, rolling_hashes

N_HASHES = 128
TOKEN_BYTES = 4
SUMMARY_TYPE = "n_shingles bigint, digest binary, signature binary, sketch binary"


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, along with the row offsets.

    A text with at least one word but fewer than ``n_words`` produces a single shingle.
    """
    words = hash_words(texts)
    lengths = np.diff(words.bounds)
    bounds = lengths_to_offsets(np.maximum(lengths - n_words + 1, lengths > 0))
    rows = offsets_to_row_indices(bounds)
    starts = np.arange(bounds[-1]) + (words.bounds - bounds)[rows]
    return distinct_per_row(
        rolling_hashes(
            words.hashes, starts, starts + np.minimum(lengths, n_words)[rows]
        ),
        bounds,
    )


def compute_minhash_summaries(
    texts: pa.Array, n_words: int, seed: int
) -> pa.StructArray:
    """Return each text's shingle count, 128-bit set digest, MinHash signature and sketch (one byte per hash)."""
    shingles, bounds = shingle_sets(texts, n_words)
    sizes = np.diff(bounds)
    non_empty = np.flatnonzero(sizes)
    signatures = np.zeros((len(texts), N_HASHES), np.uint32)
    permuted = np.empty_like(shingles)
    for i, factor in enumerate(
        np.random.default_rng(seed).integers(1 << 64, size=N_HASHES, dtype=np.uint64)
        | 1
    ):
        signatures[non_empty, i] = np.minimum.reduceat(
            np.multiply(shingles, factor, out=permuted), bounds[non_empty]
        )
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in pairwise(bounds.tolist())
    ]
    return struct_array(
        n_shingles=sizes,
        digest=pa.array(digests, pa.binary()),
        signature=matrix_to_binary_array(signatures),
        sketch=matrix_to_binary_array((signatures >> 24).astype(np.uint8)),
    )


def sketch_matrix(sketches: pa.Array) -> np.ndarray:
    """Convert binary sketches to a matrix with one row per sketch."""
    return utf8_bytes(sketches)[0].reshape(-1, N_HASHES)


def estimate_jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimate row-wise Jaccard similarity as the fraction of matching bytes in each pair of sketches."""
    return pa.array((sketch_matrix(left) == sketch_matrix(right)).mean(axis=1))


def estimate_jaccard_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the ``estimate_jaccard`` similarity for all pairs of rows from two sketch matrices."""
    chunks = [
        (left[row : row + 16, None] == right).sum(axis=2, dtype=np.uint8)
        for row in range(0, len(left), 16)
    ]
    return np.concatenate(chunks) / np.float32(N_HASHES)


class ShingleSetBlock:
    """A block of full shingle sets, dictionary-encoded so that any set can be compared with the rest in one pass."""

    def __init__(
        self, shingles: np.ndarray, bounds: np.ndarray, threshold: float
    ) -> None:
        self._distinct, self._codes = np.unique(
            shingles[bounds[0] : bounds[-1]], return_inverse=True
        )
        self._bounds = bounds - bounds[0]
        self._sizes = np.diff(bounds)
        self._threshold = threshold

    def similar_to(self, index: int) -> np.ndarray:
        """Return the indices of sets whose exact Jaccard similarity to set ``index`` is at least the threshold."""
        in_query_set = np.zeros(len(self._distinct), bool)
        in_query_set[self._codes[self._bounds[index] : self._bounds[index + 1]]] = True
        overlap = count_per_row(in_query_set[self._codes], self._bounds)
        # Division rounds to the nearest double, so a ratio that equals the threshold compares as equal.
        return np.flatnonzero(
            overlap / np.maximum(self._sizes + self._sizes[index] - overlap, 1)
            >= self._threshold
        )
