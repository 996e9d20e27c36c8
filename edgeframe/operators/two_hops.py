"""Exact top-k rankings and counts over paths ``id -> via -> candidate``, without cross-joining a hub's neighbours.

Enumerating the paths through a vertex produces in-degree times out-degree rows, which is infeasible for the largest
hubs, so hubs are never expanded. Instead, each vertex gets a list of its adjacent hubs, and the hubs connecting two
vertices are the intersection of their lists. This is enough to score any pair, but candidates reachable only through
hubs still have to be generated.

Hub lists are sorted by path count, descending. If h is the last hub that an ``id`` shares with a candidate, their
score depends only on the id's *scope* at h: the prefix of its list ending at that hub. The members of hub h are
therefore ranked once per distinct scope instead of once per id. Each id takes enough top rows from that ranking to
have k left after its exclusions, so any lower-ranked member is outranked by at least k candidates.

The number of hubs is unbounded. A skewed vertex is expanded only if its ids have so many distinct scopes that ranking
them all would cost more.

For top-k, non-hub paths are shuffled once, by id, then aggregated, filtered and ranked within each partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeframe.support.blocks import Columns
from edgeframe.support.frames import union_all
from edgeframe.support.ordering import (
    SortOrder,
    join_list_prefixes,
    top_per_group,
    with_offsets,
)
from edgeframe.support.parts import VertexPartitioner, distinct_pairs, top_rows_per_id
from edgeframe.support.scratch import ScratchTable, materialize
from edgeframe.support.settings import (
    ensure_shuffle_partitions,
    get_hot_key_pair_threshold,
)
from edgeframe.support.skew import (
    join_vertex_attributes,
    find_skewed_join_keys,
    select_hot_keys,
    hot_keys,
    salted_join,
    broadcast_or_salted_join,
    skew_join,
)

# Comparing this many hub list entries costs about as much as enumerating and shuffling one path.
_ENTRIES_PER_PATH = 8

# The largest k for which Spark applies a top-k limit before the shuffle.
MAX_SHALLOW_DEPTH = 1_000

# Scores and priorities are compared at this precision so that floating-point summation order cannot break ties.
COMPARISON_DECIMALS = 9

_SAMPLED_PATHS_PER_HOT_ID = 100
_LISTED_PATHS_PER_TASK = 8_000_000


@dataclass(frozen=True)
class TwoHopPaths:
    """Inputs to a two-hop search. All three tables hold distinct rows and are read several times."""

    first: DataFrame
    """``id``, ``via``"""
    second: DataFrame
    """``via``, ``candidate``"""
    known: DataFrame
    """``id``, ``candidate``: pairs to exclude from the results. Self-pairs are always excluded too."""

    def offerable(self, pairs: DataFrame) -> DataFrame:
        """Filter self-pairs and known pairs out of ``pairs``."""
        return pairs.filter(F.col("id") != F.col("candidate")).join(
            self.known, ["id", "candidate"], "left_anti"
        )


@dataclass(frozen=True)
class CandidateScoring:
    """Candidate ranking options. The default order is path count descending, then candidate id ascending."""

    weight: Callable[[Column], Column] | None = None
    """Maps a via's candidate count to a positive path weight. If set, candidates are ranked by the summed ``score``."""
    priority: DataFrame | None = None
    """``candidate``, ``priority`` for every candidate. Ties are broken by higher priority."""

    def order(self) -> list[Column]:
        """Return the sort expressions that put the best candidate first."""
        score = (
            F.round("score", COMPARISON_DECIMALS) if self.weight else F.col("n_paths")
        )
        tiebreakers = (
            []
            if self.priority is None
            else [F.round("priority", COMPARISON_DECIMALS).desc()]
        )
        return [score.desc(), *tiebreakers, F.col("candidate")]

    def annotate(self, second: DataFrame) -> DataFrame:
        """Add ``score`` and ``priority``, where configured, to each second hop."""
        if not self.weight and self.priority is None:
            return second
        hot_ids = hot_keys(second, "via", "candidate")
        if self.weight:
            weights = second.groupBy("via").agg(
                self.weight(F.count("*")).alias("score")
            )
            second = salted_join(second, weights, ["via"], hot_ids)
        if self.priority is not None:
            second = salted_join(second, self.priority, ["candidate"], hot_ids)
        scoring_cols = [
            name for name in ("score", "priority") if name in second.columns
        ]
        return materialize(
            second.withColumns(
                {name: F.col(name).cast("double") for name in scoring_cols}
            )
        )


def get_top_candidates(
    hops: TwoHopPaths,
    limit: int,
    scoring: CandidateScoring = CandidateScoring(),
    with_vias: bool = False,
) -> DataFrame:
    """Return the top ``limit`` candidates per ``id``, with ``position``, ``n_paths`` and the ``scoring`` columns.

    ``with_vias`` adds ``vias``, the intermediate vertices in ascending order. It omits hubs, so it can have fewer
    than ``n_paths`` elements.
    """
    if limit < 1:
        raise ValueError(f"limit must be positive, not {limit}")
    skewed_keys = find_skewed_join_keys(hops.first, hops.second, "via")
    hub_keys = _select_hubs(hops, skewed_keys, limit)
    hops = replace(hops, second=scoring.annotate(hops.second))
    hub_index = _HubIndex(hops, hub_keys, scoring) if hub_keys.count else None
    first, second, tags, tables, requests = (
        hops.first,
        hops.second,
        [],
        {"known": hops.known},
        [],
    )
    if hub_index:
        first = hub_index.avoided(first)
        second = hub_index.avoided(second)
        skewed_keys = ScratchTable(
            skewed_keys.rows.join(hub_keys.rows, "key", "left_anti")
        )
        non_hub_hops = hub_index.hops_beside()
        tags = [hub_index.tags(non_hub_hops)]
        requests = [hub_index.head_requests(limit)]
        tables["heads"] = hub_index.heads(*requests)
    n_rows, hot_ids = _estimate_workload(first, [second, *tags], hops.known, requests)
    with ensure_shuffle_partitions(first.sparkSession, n_rows, _LISTED_PATHS_PER_TASK):
        paths = skew_join(first, second, "via", skewed_keys, as_lists=True)
        tables["paths"] = paths if with_vias else paths.drop("via")
        if hub_index:
            tables["tags"] = skew_join(
                non_hub_hops.rows, *tags, "via", skewed_keys, as_lists=True
            ).drop("via")
    partitioner = VertexPartitioner(first.sparkSession, n_rows, hot_ids)
    tables = {
        name: partitioner.scatter(df, "id", "candidate") for name, df in tables.items()
    }
    if hub_index:
        tables["entered"] = partitioner.replicate(hub_index.entered(), "id")
    extra_fields = "".join(
        f", {name} double"
        for name in ("score", "priority")
        if name in hops.second.columns
    )
    extra_fields += ", vias array<bigint>" if with_vias else ""
    schema = (
        f"id bigint, position bigint, candidate bigint, n_paths bigint{extra_fields}"
    )
    return partitioner.merge_tops(
        partitioner.apply(_make_top_candidate_selector(limit), schema, **tables),
        scoring.order(),
        limit,
    )


def _estimate_workload(
    first: DataFrame,
    second_hops: Sequence[DataFrame],
    known: DataFrame,
    requests: Sequence[DataFrame],
) -> tuple[int, list[int]]:
    """Estimate the total number of rows to process and find the ids with too many rows for one task.

    Both come from a sample, which only affects partitioning and never the result.
    """
    threshold = get_hot_key_pair_threshold(first.sparkSession)
    fraction = min(1.0, _SAMPLED_PATHS_PER_HOT_ID / threshold)
    via_counts = ScratchTable(
        union_all(*second_hops)
        .select("via")
        .sample(fraction, seed=0)
        .groupBy("via")
        .count()
    )
    loads = union_all(
        broadcast_or_salted_join(
            first, via_counts.rows, via_counts.count, "via"
        ).select("id", (F.col("count") / fraction).alias("load")),
        known.sample(fraction, seed=0).select("id", F.lit(1 / fraction).alias("load")),
        *(df.select("id", F.col("depth").alias("load")) for df in requests),
    )
    totals = ScratchTable(
        loads.groupBy("id").agg(F.sum("load").alias("load")),
        all=F.sum("load"),
        most=F.max("load"),
    )
    hot_ids = (
        select_hot_keys(totals.rows, threshold)
        if (totals.metrics["most"] or 0) > threshold
        else []
    )
    return int(totals.metrics["all"] or 0), hot_ids


def _make_top_candidate_selector(limit: int) -> Callable[..., Columns]:
    """Build the per-partition function that aggregates paths by pair, adds hub paths and keeps the top k per id."""

    def add_hub_paths(
        pair_stats: Columns,
        pair_indices: list,
        heads: Columns,
        tags: Columns,
        entered: Columns,
    ) -> None:
        (head_idx, tag_idx), n_pairs = pair_indices, len(pair_stats["id"])
        pair_idx, hubs, _ = distinct_pairs((tag_idx, tags["hub"]))
        ids, _, (probe_idx, edge_idx) = distinct_pairs(
            (pair_stats["id"][pair_idx], hubs), (entered["id"], entered["hub"])
        )
        n_hubs = np.bincount(pair_idx[np.isin(probe_idx, edge_idx)], minlength=n_pairs)
        n_hubs[head_idx] = heads["n_hubs"]
        pair_stats["n_paths"] += n_hubs
        if "score" in pair_stats:
            weights = np.bincount(edge_idx, entered["worth"], len(ids))
            hub_scores = np.bincount(pair_idx, weights[probe_idx], n_pairs).astype(
                float
            )
            hub_scores[head_idx] = heads["hub_score"]
            pair_stats["score"] += hub_scores
        if "priority" in pair_stats:
            pair_stats["priority"][head_idx] = heads["priority"]

    def collect_vias(
        top_idx: np.ndarray, n_pairs: int, path_idx: np.ndarray, vias: np.ndarray
    ) -> pa.ListArray:
        row_idx = np.full(n_pairs, -1)
        row_idx[top_idx] = np.arange(len(top_idx))
        is_selected = row_idx[path_idx] >= 0
        row_idx, vias, _ = distinct_pairs(
            (row_idx[path_idx[is_selected]], vias[is_selected])
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_idx, np.arange(len(top_idx) + 1)).astype(np.int32), vias
        )

    def select_top_candidates(
        paths: Columns, known: Columns, **hub_tables: Columns
    ) -> Columns:
        tables = [
            paths,
            known,
            *(hub_tables[name] for name in ("heads", "tags") if hub_tables),
        ]
        ids, candidates, pair_indices = distinct_pairs(
            *((table["id"], table["candidate"]) for table in tables)
        )
        path_idx, known_idx, *hub_pair_indices = pair_indices
        pair_stats = {
            "id": ids,
            "candidate": candidates,
            "n_paths": np.bincount(path_idx, minlength=len(ids)),
        }
        if "score" in paths:
            pair_stats["score"] = np.bincount(
                path_idx, np.nan_to_num(paths["score"]), len(ids)
            ).astype(float)
        if "priority" in paths:
            pair_stats["priority"] = np.zeros(len(ids))
            pair_stats["priority"][path_idx] = paths["priority"]
        if hub_tables:
            add_hub_paths(pair_stats, hub_pair_indices, **hub_tables)
        is_eligible = ids != candidates
        is_eligible[known_idx] = False
        sort_cols = ("score" if "score" in pair_stats else "n_paths", "priority")
        sort_keys = [
            pair_stats[name].round(COMPARISON_DECIMALS)
            for name in sort_cols
            if name in pair_stats
        ]
        top_rows = top_rows_per_id(
            {**pair_stats, "pair": np.arange(len(ids))}, is_eligible, sort_keys, limit
        )
        top_idx = top_rows.pop("pair")
        if "via" in paths:
            top_rows["vias"] = collect_vias(top_idx, len(ids), path_idx, paths["via"])
        return top_rows

    return select_top_candidates


def count_candidates(hops: TwoHopPaths) -> DataFrame:
    """Count distinct candidates per ``id`` as ``n_candidates``. Ids with no candidates may be omitted."""
    skewed_keys = find_skewed_join_keys(hops.first, hops.second, "via")
    hub_keys = _select_hubs(hops, skewed_keys, 1)
    unit_count = F.lit(1).alias("n_candidates")
    if hub_keys.count:
        hub_index = _HubIndex(hops, hub_keys, CandidateScoring())
        non_hub_pairs = (
            hub_index.other_paths(skewed_keys)
            .filter(F.col("n_hubs") == 0)
            .select("id", "candidate")
            .distinct()
        )
        counts = union_all(
            hops.offerable(non_hub_pairs).select("id", unit_count),
            hub_index.candidate_counts(),
        )
    else:
        pairs = (
            skew_join(hops.first, hops.second, "via", skewed_keys)
            .select("id", "candidate")
            .distinct()
        )
        counts = hops.offerable(pairs).select("id", unit_count)
    return counts.groupBy("id").agg(F.sum("n_candidates").alias("n_candidates"))


def _select_hubs(
    hops: TwoHopPaths, skewed_keys: ScratchTable, limit: int
) -> ScratchTable:
    """Select the skewed keys that are cheaper to treat as hubs than to expand.

    A via with at most ``limit`` candidates never qualifies.
    """
    if not skewed_keys.count:
        return skewed_keys
    eligible = skewed_keys.rows.filter(F.col("n_right") > limit)
    vias = eligible.select(
        F.col("key").alias("via"), _hub_sort_key().alias("quietness")
    )
    first, second = (
        broadcast_or_salted_join(hop, vias, skewed_keys.count, "via")
        for hop in (hops.first, hops.second)
    )

    # Each window partition holds one row per skewed via adjacent to the vertex.
    prefix_window = Window.partitionBy("id").orderBy("quietness", "via")
    scope_hash = F.bit_xor(F.xxhash64("via")).over(prefix_window)
    scope_length = F.count("*").over(prefix_window)
    scopes = first.select(
        "via", scope_hash.alias("scope"), scope_length.alias("own")
    ).distinct()
    members = second.select(
        "via", F.count("*").over(Window.partitionBy("candidate")).alias("theirs")
    )
    n_scopes = F.count("own")
    cost = n_scopes + n_scopes * (F.avg("own") + F.avg("theirs")) / _ENTRIES_PER_PATH
    costs = (
        union_all(scopes, members)
        .groupBy(F.col("via").alias("key"))
        .agg(cost.alias("cost"))
    )
    return ScratchTable(
        eligible.join(costs, "key").filter(F.col("cost") < F.col("n_left")).drop("cost")
    )


def _hub_sort_key() -> Column:
    """Return a key that sorts the output of ``find_skewed_join_keys`` by path count, descending."""
    return -F.col("n_left").cast("double") * F.col("n_right")


def _rank_by_scope(scored: DataFrame, order: SortOrder) -> DataFrame:
    """Return the top ``deepest`` rows per ``scope`` with their ``offset``. Only deep rankings need a full sort."""
    is_shallow = F.col("deepest") <= MAX_SHALLOW_DEPTH
    shallow = top_per_group(
        scored.filter(is_shallow), ["scope"], order, MAX_SHALLOW_DEPTH
    )
    deep = with_offsets(scored.filter(~is_shallow), ["scope"], order)
    ranked = union_all(shallow.withColumn("offset", F.col("position") - 1), deep)
    return ranked.filter(F.col("offset") < F.col("deepest"))


class _HubIndex:
    """Index of the vias selected as hubs, with a sorted hub list for every vertex adjacent to one."""

    def __init__(
        self, hops: TwoHopPaths, hub_keys: ScratchTable, scoring: CandidateScoring
    ) -> None:
        self._hops = hops
        self._chosen = hub_keys
        self._scoring = scoring
        weight = scoring.weight(F.col("n_right")) if scoring.weight else F.lit(1.0)
        hub_struct = F.struct(
            _hub_sort_key().alias("quietness"),
            "key",
            weight.cast("double").alias("worth"),
        )
        hubs = hub_keys.rows.select(F.col("key").alias("via"), hub_struct.alias("hub"))
        self._hot = sorted(
            {*hot_keys(hops.first, "id"), *hot_keys(hops.second, "candidate")}
        )
        first, second = (
            broadcast_or_salted_join(hop, hubs, hub_keys.count, "via")
            for hop in (hops.first, hops.second)
        )
        self._own_lists = ["hubs_id", "worths_id"] if scoring.weight else ["hubs_id"]
        self._lists = {
            "id": self._lists_of(first, "id"),
            "candidate": self._lists_of(second, "candidate"),
        }
        self._first, self._second = self._placed(first, "id"), self._placed(
            second, "candidate"
        )

    def _lists_of(self, hop: DataFrame, end: str) -> DataFrame:
        by_endpoint = hop.filter(F.col("hub").isNotNull()).groupBy(
            F.col(end).alias("id")
        )
        hub_lists = by_endpoint.agg(
            F.sort_array(F.collect_list("hub")).alias("entries")
        )
        weight_cols = (
            [F.col("entries.worth").alias("worths")]
            if self._scoring.weight and end == "id"
            else []
        )
        return hub_lists.select("id", F.col("entries.key").alias("hubs"), *weight_cols)

    def _with_list(self, df: DataFrame, end: str) -> DataFrame:
        return join_vertex_attributes(df, self._lists[end], [end], self._hot, "left")

    def _placed(self, hop: DataFrame, end: str) -> ScratchTable:
        """Materialize hub hops with the hub list of ``end`` and the hub's 1-based position in it, ``place``."""
        position = F.array_position(f"hubs_{end}", F.col("via")).cast("int")
        return ScratchTable(
            self._with_list(hop, end).withColumn("place", position).drop("hub")
        )

    def _requests(self) -> DataFrame:
        """Return the first hops into hubs, with ``scope``, a hash of the id's hub list up to that hub."""
        return self._first.rows.withColumn(
            "scope", F.xxhash64(_slice_to_position("hubs_id"))
        )

    def _with_shared_hubs(self, pairs: DataFrame) -> DataFrame:
        """Replace both endpoints' hub lists with the shared hub count ``n_hubs`` and, if weighted, ``hub_score``."""
        hub_metrics = {
            "n_hubs": F.zeroifnull(
                F.array_size(F.array_intersect("hubs_id", "hubs_candidate"))
            )
        }
        if self._scoring.weight:
            weights = F.zip_with(
                "hubs_id",
                "worths_id",
                lambda hub, weight: F.array_contains("hubs_candidate", hub).cast("int")
                * weight,
            )
            hub_metrics["hub_score"] = F.zeroifnull(
                F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
            )
        return pairs.withColumns(hub_metrics).drop(*self._own_lists, "hubs_candidate")

    def avoided(self, hop: DataFrame) -> DataFrame:
        """Filter out hops whose via is a hub."""
        hubs = self._chosen.rows.select(F.col("key").alias("via"))
        return broadcast_or_salted_join(
            hop, hubs, self._chosen.count, "via", "left_anti"
        )

    def entered(self) -> DataFrame:
        """Return the edges from ``id`` to ``hub``, with the hub's weight as ``worth`` if paths are weighted."""
        weight_cols = (
            [F.element_at("worths_id", F.col("place")).alias("worth")]
            if self._scoring.weight
            else []
        )
        return self._first.rows.select("id", F.col("via").alias("hub"), *weight_cols)

    def hops_beside(self) -> ScratchTable:
        """Return the non-hub first hops of ids that also link to a hub. Only these ids can share a hub."""
        ids = self._first.rows.select("id").distinct()
        return ScratchTable(
            broadcast_or_salted_join(
                self.avoided(self._hops.first),
                ids,
                self._first.count,
                "id",
                "left_semi",
            )
        )

    def tags(self, first: ScratchTable) -> DataFrame:
        """Return the second hops that continue ``first``, one row per ``hub`` that also links to the candidate."""
        members = self._second.rows.select("candidate", F.col("via").alias("hub"))
        vias = first.rows.select("via").distinct()
        second_hops = broadcast_or_salted_join(
            self._hops.second.select("via", "candidate"),
            vias,
            first.count,
            "via",
            "left_semi",
        )
        return materialize(
            broadcast_or_salted_join(
                second_hops, members, self._second.count, "candidate"
            )
        )

    def other_paths(self, skewed_keys: ScratchTable) -> DataFrame:
        """Return all non-hub paths, with the shared hub metrics of their endpoints."""
        first = self._with_list(self.avoided(self._hops.first), "id")
        second = self._with_list(self.avoided(self._hops.second), "candidate")
        return self._with_shared_hubs(skew_join(first, second, "via", skewed_keys))

    def add_hub_paths(self, pairs: DataFrame) -> DataFrame:
        """Add the paths through shared hubs to ``n_paths`` and ``score``."""
        totals = {"n_paths": F.col("n_paths") + F.col("n_hubs")}
        if self._scoring.weight:
            totals["score"] = F.col("score") + F.col("hub_score")
        return pairs.withColumns(totals).drop("n_hubs", "hub_score")

    def head_requests(self, limit: int) -> DataFrame:
        """Return the first hops into hubs, with ``depth``, the rows to fetch so ``limit`` remain after exclusions."""
        known_counts = self._hops.known.groupBy("id").count()
        depth = F.zeroifnull("count") + limit + 1
        return materialize(
            self._requests()
            .join(known_counts, "id", "left")
            .withColumn("depth", depth)
            .drop("count")
        )

    def heads(self, requests: DataFrame) -> DataFrame:
        """Return pairs covering every candidate that could reach an id's top k through hub paths alone."""
        prefix_cols = [
            F.first(_slice_to_position(name)).alias(name) for name in self._own_lists
        ]
        scopes = materialize(
            requests.groupBy("via", "scope").agg(
                F.max("depth").alias("deepest"), *prefix_cols
            )
        )
        members = self._second.rows.drop("place", "score")
        members = members.withColumn("member", F.struct(*members.drop("via").columns))
        joined = self._with_shared_hubs(skew_join(scopes, members, "via"))
        scored = self.add_hub_paths(
            joined.withColumns({"n_paths": F.lit(0), "score": F.lit(0.0)})
        )
        ranked = _rank_by_scope(scored, self._scoring.order())
        pairs = join_list_prefixes(
            requests.drop("via", "place"),
            ranked.select("scope", "offset", "member"),
            "scope",
        )
        return self._with_shared_hubs(pairs.select("id", *self._own_lists, "member.*"))

    def candidate_counts(self) -> DataFrame:
        """Return partial ``n_candidates`` counts that sum, per ``id``, to its eligible candidates through hubs."""
        requests = self._requests()
        scopes = materialize(
            requests.select(
                "via", "scope", _slice_to_position("hubs_id").alias("hubs_id")
            ).distinct()
        )
        candidate_prefix = _slice_to_position("hubs_candidate").alias("hubs_candidate")
        members = materialize(
            self._second.rows.groupBy("via", candidate_prefix).count()
        )
        # Count each candidate only at the first hub it shares with the id, to avoid double counting.
        first_matches = self._with_shared_hubs(
            skew_join(scopes, members, "via")
        ).filter(F.col("n_hubs") == 1)
        scope_counts = first_matches.groupBy("scope").agg(
            F.sum("count").alias("n_candidates")
        )
        partial_counts = salted_join(
            requests.select("id", "scope"),
            scope_counts,
            ["scope"],
            hot_keys(requests, "scope"),
        )

        excluded = union_all(
            self._hops.known,
            self._lists["id"].select("id", F.col("id").alias("candidate")),
        )
        excluded = self._with_shared_hubs(
            self._with_list(self._with_list(excluded, "id"), "candidate")
        )
        corrections = excluded.filter(F.col("n_hubs") > 0).select(
            "id", F.lit(-1).alias("n_candidates")
        )
        return union_all(partial_counts.select("id", "n_candidates"), corrections)


def _slice_to_position(name: str) -> Column:
    return F.slice(name, 1, F.col("place"))
