"""Graph history, reconstructed from a snapshot and a change log of subsequent follows and unfollows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeframe.functions.pairs import explode_structs, ordered_pair, named_struct
from edgeframe.functions.time import period_number
from edgeframe.operators.changes import ADD, is_valid_change
from edgeframe.operators.edges import (
    DOWNWARD,
    UPWARD,
    clean_edges,
    pair_directions,
    undirected_edges,
)
from edgeframe.operators.triangles import list_triangles
from edgeframe.operators.undirected import UndirectedGraph
from edgeframe.support.frames import union_all
from edgeframe.support.ordering import with_offsets
from edgeframe.support.scratch import cleanup_scratch_tables, materialize

_EDGE_KEY = ["src", "dst"]
# Sentinel day numbers that sort before and after every real day.
_SNAPSHOT_DAY, _NEVER = -(2**62), 2**62


@cleanup_scratch_tables
def edge_history(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per period in which ``src`` followed ``dst`` (SCD Type 2), numbered by ``period_no`` from 1.

    Changes are applied in ``changed_at``, ``change_id`` order; those that do not alter the edge's state are no-ops.
    ``opened_by`` and ``valid_from`` are null for periods from the snapshot, and ``closed_by`` and ``valid_to`` are null
    for open periods. Each edge's changes are numbered by range, so no single task has to hold all of them.
    """
    is_add = (F.col("op") == ADD).alias("on")
    valid_changes = changes.filter(is_valid_change()).select(
        *_EDGE_KEY, "changed_at", "change_id", is_add
    )
    snapshot = clean_edges(edges).distinct()
    changed_edges = materialize(valid_changes.select(*_EDGE_KEY).distinct())
    events = union_all(
        valid_changes.distinct(),
        snapshot.join(changed_edges, _EDGE_KEY, "left_semi").withColumn(
            "on", F.lit(True)
        ),
    )
    ordered_events = materialize(
        with_offsets(events, _EDGE_KEY, ["changed_at", "change_id"])
    )
    previous_states = ordered_events.select(
        *_EDGE_KEY, (F.col("offset") + 1).alias("offset"), F.col("on").alias("was_on")
    )
    transitions = ordered_events.join(
        previous_states, [*_EDGE_KEY, "offset"], "left"
    ).filter(F.col("on") != F.col("was_on").eqNullSafe(True))

    def get_transition_value(is_opening: bool, col_name: str) -> Column:
        return F.max(F.when(F.col("on") == is_opening, F.col(col_name)))

    numbered_transitions = with_offsets(
        transitions.withColumnRenamed("offset", "turn"), _EDGE_KEY, ["turn"]
    )
    periods = numbered_transitions.groupBy(
        *_EDGE_KEY, (F.shiftright("offset", 1) + 1).alias("period_no")
    ).agg(
        get_transition_value(True, "change_id").alias("opened_by"),
        get_transition_value(True, "changed_at").alias("valid_from"),
        get_transition_value(False, "change_id").alias("closed_by"),
        get_transition_value(False, "changed_at").alias("valid_to"),
    )
    return union_all(
        periods,
        snapshot.join(changed_edges, _EDGE_KEY, "left_anti").withColumn(
            "period_no", F.lit(1)
        ),
    )


@cleanup_scratch_tables
def daily_growth(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return end-of-day graph metrics for each UTC ``day`` with a valid change.

    Each row has ``n_vertices``, ``n_links``, ``n_friendships`` and ``n_triangles``, plus ``n_gained`` and ``n_lost``
    links since the previous row. Instead of building daily snapshots, each link, vertex, pair and triangle is computed
    once, with deltas on the days it is added or removed, and the deltas are summed. Pairs absent from the change log
    skip the history computation.
    """
    dated_changes = changes.filter(is_valid_change()).withColumn(
        "day", period_number("changed_at", timedelta(days=1))
    )
    last_is_add = F.max(
        named_struct(at="changed_at", change="change_id", on=F.col("op") == ADD)
    ).on.alias("on")
    end_of_day_states = (
        dated_changes.filter(F.col("src") != F.col("dst"))
        .groupBy(*_EDGE_KEY, "day")
        .agg(last_is_add)
    )
    changed_pairs = undirected_edges(dated_changes).withColumn("changed", F.lit(True))
    pairs = materialize(pair_directions(edges).join(changed_pairs, ["a", "b"], "left"))
    pairs = pairs.withColumn("day", F.lit(_SNAPSHOT_DAY))
    unchanged_pairs = pairs.filter(F.col("changed").isNull()).select(
        "a", "b", "day", F.bit_count("ways").alias("step")
    )
    has_upward, has_downward = (
        F.col("ways").bitwiseAND(direction) != 0 for direction in (UPWARD, DOWNWARD)
    )
    directed_edges = explode_structs(
        named_struct(src="a", dst="b", on=has_upward),
        named_struct(src="b", dst="a", on=has_downward),
    )
    initial_states = (
        pairs.filter(F.col("changed")).select(directed_edges, "day").filter(F.col("on"))
    )
    link_deltas = materialize(
        _existence_deltas(
            union_all(initial_states, end_of_day_states), _EDGE_KEY, F.col("on")
        )
    )

    all_link_deltas = union_all(
        link_deltas, unchanged_pairs.toDF(*_EDGE_KEY, "day", "step")
    )
    vertex_totals = _running_totals(
        all_link_deltas.withColumn("id", F.explode(F.array(*_EDGE_KEY))), ["id"]
    )
    pair_totals = materialize(
        _running_totals(link_deltas.select("*", *ordered_pair(*_EDGE_KEY)), ["a", "b"])
    )
    unchanged_friendships = unchanged_pairs.filter(F.col("step") == 2).withColumn(
        "step", F.lit(1)
    )
    deltas_by_metric = {
        "n_vertices": _existence_deltas(vertex_totals, ["id"], F.col("total") > 0),
        "n_links": all_link_deltas,
        "n_friendships": union_all(
            _existence_deltas(pair_totals, ["a", "b"], F.col("total") == 2),
            unchanged_friendships,
        ),
        "n_triangles": _triangle_deltas(
            _existence_deltas(pair_totals, ["a", "b"], F.col("total") > 0),
            unchanged_pairs.select("a", "b"),
        ),
    }
    metric_dfs = [
        df.select("day", F.col("step").alias(name))
        for name, df in deltas_by_metric.items()
    ]
    all_deltas = union_all(dated_changes.select("day"), *metric_dfs)
    n_gained = F.count_if(F.col("n_links") > 0).alias("n_gained")
    n_lost = F.count_if(F.col("n_links") < 0).alias("n_lost")
    daily_deltas = all_deltas.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in deltas_by_metric), n_gained, n_lost
    )
    # The unpartitioned window is safe because there is only one row per day.
    totals = daily_deltas.withColumns(
        {
            name: F.zeroifnull(F.sum(name).over(Window.orderBy("day")))
            for name in deltas_by_metric
        }
    )
    daily_totals = totals.filter(~F.col("day").isin(_SNAPSHOT_DAY, _NEVER))
    return daily_totals.withColumn(
        "day", F.date_from_unix_date(F.col("day").cast("int"))
    )


def _existence_deltas(
    daily_states: DataFrame, key_cols: list[str], exists: Column
) -> DataFrame:
    """Return the days on which ``exists`` becomes true (``step`` 1) or false (-1), given one row per key and day."""
    delta = exists.cast("int") - F.lag(exists.cast("int"), default=0).over(
        Window.partitionBy(*key_cols).orderBy("day")
    )
    return daily_states.select(*key_cols, "day", delta.alias("step")).filter(
        F.col("step") != 0
    )


def _running_totals(deltas: DataFrame, key_cols: list[str]) -> DataFrame:
    net_deltas = deltas.groupBy(*key_cols, "day").agg(F.sum("step").alias("net"))
    return net_deltas.select(
        *key_cols,
        "day",
        F.sum("net").over(Window.partitionBy(*key_cols).orderBy("day")).alias("total")
    )


def _triangle_deltas(pair_deltas: DataFrame, unchanged_pairs: DataFrame) -> DataFrame:
    """Return triangle count deltas by intersecting the validity intervals of each triangle's three edges.

    ``unchanged_pairs`` are always valid and carry no intervals.
    """
    valid_to = F.lead("day", default=_NEVER).over(
        Window.partitionBy("a", "b").orderBy("day")
    )
    intervals = pair_deltas.withColumn("until", valid_to).filter(F.col("step") == 1)
    sorted_intervals = F.sort_array(F.collect_list(F.struct("day", "until"))).alias(
        "spans"
    )
    triangles = list_triangles(
        UndirectedGraph(
            union_all(
                intervals.groupBy("a", "b").agg(sorted_intervals), unchanged_pairs
            )
        ),
        "spans",
    )
    unbounded_interval = F.array(
        named_struct(day=F.lit(_SNAPSHOT_DAY), until=F.lit(_NEVER))
    )
    for side in ("ab", "ac", "bc"):
        triangles = triangles.withColumn(
            side, F.explode(F.coalesce(side, unbounded_interval))
        )
    valid_from = F.greatest("ab.day", "ac.day", "bc.day")
    valid_to = F.least("ab.until", "ac.until", "bc.until")
    deltas = explode_structs(
        named_struct(day=valid_from, step=F.lit(1)),
        named_struct(day=valid_to, step=F.lit(-1)),
    )
    return triangles.filter(valid_from < valid_to).select(deltas)
