"""Approximate nearest-neighbour search by cosine similarity, using a forest of random-projection trees.

The trees are fitted on a bounded sample, and every row is then assigned to one leaf per tree. A query runs a
best-first search over all trees with a single priority queue, where the cost of crossing a split is the squared
distance to its hyperplane. Rows in the probed leaves are ranked exactly, a block at a time.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.llm.batches import flatten_lists, matrix_to_list_array
from edgeframe.llm.joins import block_join
from edgeframe.support.frames import create_dataframe
from edgeframe.support.ordering import top_per_group
from edgeframe.support.scratch import materialize

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_TUNING_QUERIES = 400


@dataclass(frozen=True)
class ForestConfig:
    """Settings for building the index.

    The trees are fitted on at most ``sample_rows`` rows and split until a leaf holds about ``leaf_rows`` of those. The
    number of leaves a query must probe to reach ``recall`` is tuned against brute-force search on that sample.
    ``block_rows`` limits the vectors per comparison without restricting which ones are compared.
    """

    n_trees: int = 16
    sample_rows: int = 16_384
    leaf_rows: int = 32
    recall: float = 0.98
    block_rows: int = 1_024
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    shape: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and ties
    go to the smaller id. Rows with a null id are dropped, as are vectors that are null, zero, not of the most common
    dimension, or that contain a null or non-finite value. Rows that share an id are deduplicated, keeping the best
    score. If either input is empty, so is the result.
    """
    dim = (
        _filter_valid_vectors(vectors)
        .agg(F.mode(F.size("embedding"), deterministic=True))
        .first()[0]
    )
    if dim is None:
        return create_dataframe(vectors.sparkSession, [], _RESULT_SCHEMA)
    queries, vectors = (
        _filter_valid_vectors(df).filter(F.size("embedding") == dim)
        for df in (queries, vectors)
    )
    sample_df = vectors.orderBy(F.xxhash64("vec_id", F.lit(shape.seed))).limit(
        shape.sample_rows
    )
    sample = np.unique(
        _l2_normalize(_to_matrix(sample_df.toArrow()["embedding"].combine_chunks())),
        axis=0,
    )
    forest = RandomProjectionForest(
        sample, shape.n_trees, max(shape.leaf_rows, k + 1), shape.seed
    )
    n_leaves = forest.leaves_needed(sample, k, shape.recall)

    @F.arrow_udf("array<int>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            forest.leaves_of(_l2_normalize(_to_matrix(embeddings)))
        )

    @F.arrow_udf("array<int>")
    def probe_leaves(embeddings: pa.Array) -> pa.Array:
        leaf_ids = (
            list(islice(forest.explore(query), n_leaves))
            for query in _l2_normalize(_to_matrix(embeddings))
        )
        return pa.array(leaf_ids, pa.list_(pa.int32()))

    def with_leaf(df: DataFrame, leaf_udf) -> DataFrame:
        return materialize(df.withColumn("leaf", leaf_udf("embedding"))).withColumn(
            "leaf", F.explode("leaf")
        )

    blocks = block_join(
        with_leaf(queries, probe_leaves),
        with_leaf(vectors, assign_leaves),
        "leaf",
        shape.block_rows,
    )
    candidates = blocks.mapInArrow(
        partial(_top_k_per_block, k), "query_id bigint, vec_id bigint, score double"
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_per_group(deduplicated, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select(
        "query_id", F.col("position").cast("int").alias("rank"), "vec_id", "score"
    )


class RandomProjectionForest:
    """Complete binary trees that bisect unit vectors along random directions; node ``i`` has ``2i`` and ``2i + 1``."""

    def __init__(
        self, sample: np.ndarray, n_trees: int, leaf_rows: int, seed: int
    ) -> None:
        self._depth = int(math.log2(max(len(sample) / leaf_rows, 1)))
        self._width = 1 << self._depth
        self._directions = _l2_normalize(
            np.random.default_rng(seed).normal(
                size=(n_trees, self._width, sample.shape[1])
            )
        )
        self._medians = np.zeros((n_trees, self._width))
        for directions, medians in zip(self._directions, self._medians):
            node_points = {1: sample}
            for node in range(1, self._width):
                points = node_points.pop(node)
                projections = points @ directions[node]
                medians[node] = np.median(projections)
                node_points[2 * node], node_points[2 * node + 1] = np.array_split(
                    points[np.argsort(projections)], 2
                )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id in each tree. Leaf ids are unique across the forest."""
        leaves = []
        for tree, (directions, medians) in enumerate(
            zip(self._directions, self._medians)
        ):
            nodes = np.ones(len(points), np.int32)
            for _ in range(self._depth):
                nodes = 2 * nodes + (
                    np.einsum("pd,pd->p", points, directions[nodes]) > medians[nodes]
                )
            leaves.append(nodes + (tree - 1) * self._width)
        return np.stack(leaves, axis=1)

    def explore(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf ids of all trees in order of increasing search cost."""
        margins = self._directions @ query - self._medians
        queue = [(0.0, tree, 1) for tree in range(len(margins))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < self._width:
                margin = margins.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * self._width

    def leaves_needed(self, sample: np.ndarray, k: int, recall: float) -> int:
        """Estimate how many leaves to probe to reach the target ``recall``, using queries from the sample.

        Neighbours in the full dataset are closer than in a sample, so they are at least as easy to find.
        """
        sample_leaves = self.leaves_of(sample)
        probe_counts = [len(self._medians)]
        for query_idx in range(0, len(sample), max(len(sample) // _TUNING_QUERIES, 1)):
            nearest = np.argsort(-(sample @ sample[query_idx]))[1 : k + 1]
            missing = [set(leaves) for leaves in sample_leaves[nearest].tolist()]
            for n_probed, leaf in enumerate(self.explore(sample[query_idx]), 1):
                probe_counts += [n_probed for leaves in missing if leaf in leaves]
                missing = [leaves for leaves in missing if leaf not in leaves]
                if not missing:
                    break
        return max(
            len(self._medians), int(np.quantile(probe_counts, recall, method="higher"))
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vectors = df.select(F.col("vec_id").cast("long"), "embedding").dropna()
    # Spark orders NaN above infinity, and a null component makes the sum null.
    return vectors.filter(F.log(squared_norm) < math.inf)


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _iter_blocks(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and unit vectors of each block, sorted by ascending id."""
    rows, offsets = flatten_lists(lists)
    ids = rows.field("vec_id").to_numpy()
    embeddings = rows.field("embedding")
    for start, stop in pairwise(offsets.tolist()):
        order = np.argsort(ids[start:stop])
        yield ids[start:stop][order], _l2_normalize(
            _to_matrix(embeddings[start:stop])[order]
        )


def _top_k_per_block(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for (query_ids, queries), (ids, members) in zip(
            _iter_blocks(batch["probes"]), _iter_blocks(batch["members"])
        ):
            # Unlike matmul, einsum sums in the same order at every position, so identical vectors tie exactly.
            scores = np.einsum("qd,md->qm", queries, members)
            ids, first_indices = np.unique(ids, return_index=True)
            if len(ids) < len(members):
                scores = np.maximum.reduceat(scores, first_indices, axis=1)
            scores[query_ids[:, None] == ids] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            results.append(
                (
                    np.repeat(query_ids, best.shape[1]),
                    ids[best],
                    np.take_along_axis(scores, best, axis=1),
                )
            )
        query_id, vec_id, score = (
            np.concatenate(column, axis=None) for column in zip(*results)
        )
        yield pa.record_batch(
            {"query_id": query_id, "vec_id": vec_id, "score": score}
        ).filter(score > -np.inf)
