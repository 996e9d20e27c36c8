"""Near-duplicate document detection using a chosen-path similarity join.

The join follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018):

1. Documents with identical shingle sets are linked up front, and only the one with the smallest id enters the trees.
2. Each tree node selects two MinHash positions and routes its documents to one child per token at those positions.
   A small node is a leaf, whose sketches are compared exhaustively. In a large node, further splits would not
   separate the documents similar to a random pivot, so they become the *core* of a leaf; the rest are split again.
3. Independent trees repeat this until a pair at the threshold shares some leaf with the target probability.

Only the groups are needed, so the pairs within a group are never enumerated. Each document is first compared with its
top candidates. All remaining candidates that would merge two groups are then verified, a block at a time. Each
comparison (``trial``) collects the texts of some probes and members, and only full shingle sets can confirm an edge.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeframe.functions.pairs import ordered_pair, named_struct
from edgeframe.llm import shingles
from edgeframe.llm.batches import (
    flatten_lists,
    slice_by_size,
    batched_text_udf,
    utf8_bytes,
)
from edgeframe.llm.joins import (
    assign_block,
    block_join,
    join_texts,
    collect_blocks,
    lookup_join,
)
from edgeframe.operators.components import connected_components
from edgeframe.support.frames import union_all
from edgeframe.support.scratch import ScratchTable, cleanup_scratch_tables, materialize

_BRANCHES = 2
_COMPARISON_SCHEMA = (
    "entrants array<struct<id bigint, component bigint, probe boolean>>"
)
# Blocks of long documents are compared in chunks, with about this many shingles on each side.
_SHINGLES_PER_SIDE = 500_000


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search settings for the chosen-path join.

    ``recall`` is the minimum probability of finding a pair exactly at the ``threshold``; more similar pairs are more
    likely to be found. ``leaf_size`` limits the documents per comparison without restricting which ones are compared.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.9999
    leaf_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.5 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must lie between 0.5 and 1, and recall between 0 and 1"
            )

    @property
    def n_trees(self) -> int:
        """Tree count for half of the false-negative budget. A tree misses a pair if no shared path reaches a leaf."""
        extinction_prob = ((1 - self.threshold) / self.threshold) ** 2
        return math.ceil(math.log((1 - self.recall) / 2, extinction_prob))

    @property
    def min_likeness(self) -> float:
        """Minimum sketch similarity of a candidate pair. Uses the other half of the false-negative budget."""
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / shingles.N_HASHES)
        return (
            NormalDist(self.threshold, std_error).inv_cdf((1 - self.recall) / 2)
            - 1 / shingles.N_HASHES
        )


@cleanup_scratch_tables
def near_duplicate_groups(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the group's smallest id), ``kept`` and ``n_rows`` for each ``doc_id``.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than a shingle yields one shingle; a
    null or wordless text yields none and matches nothing. Texts are never truncated. The ``n_rows`` rows that share
    an id count as one document, which matches through any of their texts and takes their largest shingle count. Rows
    with a null id are dropped, other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where(
        F.col("id").isNotNull()
    )
    summarize = partial(
        shingles.compute_minhash_summaries, n_words=paths.shingle_words, seed=paths.seed
    )
    summary = batched_text_udf(summarize, shingles.SUMMARY_TYPE)("text")
    summaries = materialize(
        texts.select("id", summary.alias("summary")).select("id", "summary.*")
    )
    per_id = summaries.groupBy("id").agg(
        F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
    )
    doc_stats = ScratchTable(per_id, any_repeated=F.bool_or(F.col("n_rows") > 1))
    if doc_stats.metrics["any_repeated"]:
        # A comparison collects every text of an id, so drop duplicate rows first.
        summaries = materialize(summaries.distinct())
        texts = texts.distinct()

    non_empty = summaries.where(F.col("n_shingles") > 0)
    with_canonical = _with_canonical_id(non_empty)
    is_copy = F.col("id") > F.col("first")
    leaves = _build_trees(with_canonical.where(~is_copy), non_empty, paths)
    edges = _verify_candidates(
        _comparisons_by_candidate(_select_top_candidates(leaves, paths)), texts, paths
    )
    groups = _find_components(
        edges.rows.union(with_canonical.where(is_copy).select("id", "first")),
        "id",
        "component",
    )
    grouped = _with_component(doc_stats.rows, groups)
    cross_edges = _verify_candidates(
        _comparisons_between_groups(leaves, groups, paths), texts, paths
    )
    if cross_edges.count:
        merged = lookup_join(
            grouped,
            _find_components(cross_edges.rows, "component", "merged"),
            "component",
            "left",
            skewed=True,
        )
        grouped = merged.withColumn("component", F.coalesce("merged", "component"))

    return grouped.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
        "n_rows",
    )


@cleanup_scratch_tables
def drop_near_duplicates(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``near_duplicate_groups``, with all its columns.

    If several rows share that id, an arbitrary one is kept. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, paths)
    is_repeated = F.col("n_rows") > 1
    affected = ScratchTable(
        groups.where(~F.col("kept") | is_repeated).select("doc_id", "kept"),
        any=F.bool_or("kept"),
    )
    unique_docs = lookup_join(docs, affected, "doc_id", "left_anti")
    if not affected.metrics["any"]:
        return unique_docs
    repeated_ids = ScratchTable(affected.rows.where("kept"))
    return unique_docs.union(
        lookup_join(docs, repeated_ids, "doc_id", "left_semi").dropDuplicates(
            ["doc_id"]
        )
    )


def _with_canonical_id(summaries: DataFrame) -> DataFrame:
    """Add ``first``, the smallest id with the same shingle set."""
    per_digest = summaries.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    shared = ScratchTable(per_digest.where(F.col("first") < F.col("last")).drop("last"))
    return lookup_join(summaries, shared, "digest", "left", skewed=True).withColumn(
        "first", F.coalesce("first", "id")
    )


def _child_node(branch: int) -> Column:
    """Return a document's child node id along ``branch``: a hash of the current path and the selected token."""
    position = (
        F.pmod("node", F.lit(shingles.N_HASHES)).cast("int") + branch
    ) % shingles.N_HASHES
    token = F.substring(
        "signature", position * shingles.TOKEN_BYTES + 1, shingles.TOKEN_BYTES
    )
    return F.xxhash64("node", F.lit(branch), token)


def _build_trees(
    canonical_docs: DataFrame, summaries: DataFrame, paths: ChosenPathConfig
) -> DataFrame:
    """Build all trees and return their leaf members. A pair in a leaf must be compared if either member is ``core``."""
    roots = F.sequence(
        F.lit(0).cast("long"), F.lit(_BRANCHES * (paths.n_trees - 1)), F.lit(_BRANCHES)
    )
    frontier = canonical_docs.withColumn("node", F.explode(roots))
    is_large = F.col("size") > paths.leaf_size
    is_core = F.col("to_pivot") >= paths.min_likeness
    # Hamming distance obeys the triangle inequality, so no member below this bound can be a core member's candidate.
    is_near_core = F.col("to_pivot") >= 2 * paths.min_likeness - 1
    leaves = []
    while True:
        child_nodes = F.explode(F.array(*map(_child_node, range(_BRANCHES))))
        children = frontier.select(
            "id", "n_shingles", "sketch", child_nodes.alias("node")
        )
        pivot = F.min_by("id", F.xxhash64("node", "id")).alias("pivot")
        node_stats = children.groupBy("node").agg(F.count("*").alias("size"), pivot)
        nodes = ScratchTable(
            node_stats.where(F.col("size") > 1), any_large=F.bool_or(is_large)
        )
        members = materialize(lookup_join(children, nodes, "node", skewed=True))
        leaves.append(members.where(~is_large).withColumn("core", F.lit(True)))
        if not nodes.metrics["any_large"]:
            return union_all(*leaves)
        large_node_members = _with_pivot_similarity(members.where(is_large))
        leaves.append(
            large_node_members.where(is_near_core)
            .withColumn("core", is_core)
            .drop("to_pivot")
        )
        # Few documents reach the next level, so filter the signatures to those before joining them to the nodes.
        remaining = ScratchTable(
            large_node_members.where(~is_core).select("id", "node")
        )
        summaries = materialize(lookup_join(summaries, remaining, "id", "left_semi"))
        frontier = lookup_join(summaries, remaining, "id")


def _with_pivot_similarity(members: DataFrame) -> DataFrame:
    pivots = (
        members.where(F.col("id") == F.col("pivot"))
        .groupBy("node")
        .agg(F.min("sketch").alias("pivot_sketch"))
    )
    with_pivot = lookup_join(members, ScratchTable(pivots), "node", skewed=True)
    pivot_similarity = batched_text_udf(shingles.estimate_jaccard, "double")(
        "sketch", "pivot_sketch"
    )
    return materialize(
        with_pivot.withColumn("to_pivot", pivot_similarity).drop("pivot_sketch")
    )


class _Block(NamedTuple):
    """A subset of one leaf's members, stored as parallel arrays."""

    ids: np.ndarray
    components: np.ndarray
    sizes: np.ndarray
    sketches: np.ndarray

    def candidates(self, other: "_Block", paths: ChosenPathConfig) -> np.ndarray:
        """Estimate pairwise similarity to ``other``; 0 if a pair shares a group or fails the sketch or size filter."""
        similarity = shingles.estimate_jaccard_matrix(self.sketches, other.sketches)
        similarity[
            (similarity < paths.min_likeness)
            | (self.components[:, None] == other.components)
        ] = 0
        rows, cols = np.nonzero(similarity)
        smaller, larger = np.sort([self.sizes[rows], other.sizes[cols]], axis=0)
        similarity[rows, cols] *= smaller / larger >= paths.threshold
        return similarity

    def entrants(
        self, mask: np.ndarray, is_probe: bool
    ) -> list[list[tuple[int, int, bool]]]:
        """Return the members selected by ``mask`` as one side of a comparison, chunked by shingle count."""
        rows = [
            (*row, is_probe)
            for row in zip(self.ids[mask].tolist(), self.components[mask].tolist())
        ]
        return [
            rows[chunk] for chunk in slice_by_size(self.sizes[mask], _SHINGLES_PER_SIDE)
        ]


def _iter_blocks(lists: pa.Array) -> Iterator[_Block]:
    members, offsets = flatten_lists(lists)
    numeric_columns = [
        members.field(name).to_numpy() for name in ("id", "component", "n_shingles")
    ]
    columns = [*numeric_columns, shingles.sketch_matrix(members.field("sketch"))]
    return (
        _Block(*(column[start:stop] for column in columns))
        for start, stop in pairwise(offsets.tolist())
    )


def _select_top_candidates(leaves: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Select up to three candidates ``dst`` per document ``src``, which is usually enough to connect its group.

    They are its best match with a smaller id, its best match with a larger id, and the pivot of a large leaf.
    ``n_shingles`` is the size of ``src``. ``n_blocks`` is the block count of the pivot's leaf, or 1 for the other two.
    """

    def find_best_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for block in _iter_blocks(batch["members"]):
                similarity = block.candidates(block, paths)
                to_smaller = similarity * (block.ids[:, None] > block.ids)
                for scores in (to_smaller, to_smaller.T):
                    results.append(
                        (
                            block.ids,
                            block.ids[scores.argmax(axis=1)],
                            block.sizes,
                            scores.max(axis=1),
                        )
                    )
            columns = dict(
                zip(
                    ("src", "dst", "n_shingles", "likeness"),
                    map(np.concatenate, zip(*results)),
                )
            )
            yield pa.record_batch(columns).filter(columns["likeness"] > 0)

    member = F.struct("id", F.col("id").alias("component"), "n_shingles", "sketch")
    leaves = leaves.withColumn("n_blocks", F.ceil(F.col("size") / paths.leaf_size))
    block = assign_block(F.struct("node", "id"), F.col("n_blocks"))
    blocks = collect_blocks(
        leaves.select("node", block.alias("block"), member.alias("members")),
        ["node", "block"],
        "members",
    )
    best_matches = blocks.mapInArrow(
        find_best_matches, "src bigint, dst bigint, n_shingles bigint, likeness float"
    )
    pivot_matches = leaves.where(
        F.col("core") & (F.col("n_blocks") > 1) & (F.col("id") != F.col("pivot"))
    )
    pairs = union_all(
        best_matches.withColumns(
            {"to_smaller": F.col("dst") < F.col("src"), "n_blocks": F.lit(1)}
        ),
        pivot_matches.selectExpr(
            "id AS src", "pivot AS dst", "n_shingles", "size AS likeness", "n_blocks"
        ),
    )
    pair = F.struct("n_blocks", "src", "dst", "n_shingles")
    top_pairs = (
        pairs.groupBy("src", "to_smaller")
        .agg(F.max_by(pair, "likeness").alias("offer"))
        .select("offer.*")
    )
    # Deduplicate symmetric pairs, which need only one comparison.
    return (
        top_pairs.groupBy(*ordered_pair("src", "dst"))
        .agg(F.max(pair).alias("offer"))
        .select("offer.*")
    )


def _comparisons_by_candidate(candidates: DataFrame) -> DataFrame:
    """Build comparisons in which each ``dst`` probes a block of its ``src`` documents, to shuffle its text once."""
    blocks = candidates.groupBy(
        "dst", assign_block(F.col("src"), F.col("n_blocks"))
    ).agg(
        F.sort_array(F.collect_list("src")).alias("ids"),
        F.ceil(_SHINGLES_PER_SIDE / F.max("n_shingles")).cast("int").alias("per_part"),
    )
    chunks = blocks.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("ids"), "per_part"))
    )
    ids = F.array_prepend(
        F.slice("ids", F.col("start"), F.col("per_part")), F.col("dst")
    )
    docs = F.transform(
        ids,
        lambda doc_id: named_struct(
            id=doc_id, component=doc_id, probe=doc_id == F.col("dst")
        ),
    )
    return chunks.select(docs.alias("entrants"))


def _comparisons_between_groups(
    leaves: DataFrame, groups: ScratchTable, paths: ChosenPathConfig
) -> DataFrame:
    """Build comparisons that cover every candidate pair in the leaves whose documents are still in different groups.

    Such a pair has a core member and a member outside the leaf's largest group. Whichever kind is rarer in a leaf is
    compared with the whole leaf, so the cost of a huge group is limited by the few members outside it.
    """
    comparison_schema = to_arrow_schema(StructType.fromDDL(_COMPARISON_SCHEMA))

    def build_comparisons(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, members in zip(
                _iter_blocks(batch["probes"]), _iter_blocks(batch["members"])
            ):
                mask = probes.candidates(members, paths) > 0
                if mask.any():
                    sides = probes.entrants(mask.any(axis=1), True), members.entrants(
                        mask.any(axis=0), False
                    )
                    yield pa.record_batch(
                        [[left + right for left, right in product(*sides)]],
                        comparison_schema,
                    )

    members = _with_component(leaves, groups)
    counts = members.groupBy("node", "component").agg(
        F.count("*").alias("n"), F.count_if("core").alias("n_core")
    )
    per_leaf = counts.groupBy("node").agg(
        F.max_by("component", "n").alias("largest"),
        (F.sum("n") - F.max("n")).alias("n_strangers"),
        F.sum("n_core").alias("n_core"),
    )
    mixed_leaves = lookup_join(
        members,
        ScratchTable(per_leaf.where(F.col("n_strangers") > 0)),
        "node",
        skewed=True,
    )
    is_minority = F.col("component") != F.col("largest")
    probes = mixed_leaves.where(
        F.when(F.col("n_core") < F.col("n_strangers"), F.col("core")).otherwise(
            is_minority
        )
    )
    columns = ["node", "id", "component", "n_shingles", "sketch"]
    blocks = block_join(
        probes.select(columns), mixed_leaves.select(columns), "node", paths.leaf_size
    )
    return blocks.mapInArrow(build_comparisons, _COMPARISON_SCHEMA).distinct()


def _verify_candidates(
    comparisons: DataFrame, texts: DataFrame, paths: ChosenPathConfig
) -> ScratchTable:
    """Return edges ``src``, ``dst`` from each probe's group to every other group containing a near duplicate of it."""
    requests = ScratchTable(
        comparisons.select(F.xxhash64("entrants").alias("trial"), F.inline("entrants"))
    )
    doc = F.struct("id", "component", "probe", "text").alias("entrants")
    blocks = collect_blocks(
        join_texts(requests, texts, "id").select("trial", doc), ["trial"], "entrants"
    )
    return ScratchTable(
        blocks.mapInArrow(partial(_verify_partition, paths), "src bigint, dst bigint")
    )


def _verify_partition(
    paths: ChosenPathConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_docs, comparison_offsets = flatten_lists(batch["entrants"])
        for chunk in slice_by_size(
            np.diff(utf8_bytes(all_docs.field("text"))[1][comparison_offsets])
        ):
            docs, offsets = flatten_lists(batch["entrants"][chunk])
            components, is_probe = (
                np.asarray(docs.field(name)) for name in ("component", "probe")
            )
            hashes, set_offsets = shingles.shingle_sets(
                docs.field("text"), paths.shingle_words
            )
            edges = set()
            for start, stop in pairwise(offsets.tolist()):
                sets = shingles.ShingleSetBlock(
                    hashes, set_offsets[start : stop + 1], paths.threshold
                )
                for probe in start + np.flatnonzero(is_probe[start:stop]):
                    component, matches = (
                        components.item(probe),
                        components[start + sets.similar_to(probe - start)],
                    )
                    edges.update(
                        (component, other)
                        for other in matches[matches != component].tolist()
                    )
            src, dst = np.array(sorted(edges), np.int64).reshape(-1, 2).T
            yield pa.record_batch({"src": src, "dst": dst})


def _find_components(edges: DataFrame, id_col: str, component_col: str) -> ScratchTable:
    """Map each vertex of ``edges`` (``id_col``) to the smallest id in its connected component (``component_col``)."""
    return ScratchTable(
        connected_components(edges)
        .select("id", "component")
        .toDF(id_col, component_col)
    )


def _with_component(df: DataFrame, groups: ScratchTable) -> DataFrame:
    return lookup_join(df, groups, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
