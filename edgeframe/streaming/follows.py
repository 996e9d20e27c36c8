"""Streaming jobs that analyze follow events: trending accounts, follow-backs and follow bursts.

By default there is no watermark, so state is never evicted. If the source guarantees a maximum lag behind the latest
event time, pass it as ``forget_after`` to bound the state without changing the results.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from edgeframe.functions.sampling import below
from edgeframe.functions.time import more_than_after, period_number, period_start
from edgeframe.operators.changes import adds, follow_bursts
from edgeframe.sources.tables import SCHEMAS
from edgeframe.sources.versioned import VersionedTable
from edgeframe.streaming.job import (
    StreamJob,
    append_files,
    deduplicate_stream,
    foreach_versioned_batch,
)
from edgeframe.support.frames import union_all
from edgeframe.support.ordering import top_per_group
from edgeframe.support.scratch import materialize

_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)


def _select_add_events(changes: DataFrame) -> DataFrame:
    return adds(changes).select("change_id", "src", "dst", "changed_at")


class TrendingAccounts(StreamJob):
    """Tracks the top ``limit`` accounts by distinct new followers in each UTC hour.

    Add events received more than ``max_delay`` after their event time go to a separate sink. Lateness is computed from
    the row's own timestamps because a watermark would make the result depend on file arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit: int = 10,
        max_delay: timedelta = timedelta(hours=24),
        forget_after: timedelta | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._limit, self._max_delay = limit, max_delay
        self._forget_hours_after = (
            None if forget_after is None else forget_after + _HOUR
        )
        schema = "hour_start timestamp, position bigint, id bigint, n_followers bigint"
        self._top = VersionedTable(
            spark, f"{folder}/top", schema, ["hour_start", "position"]
        )

    def _writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        is_late = more_than_after("received_at", "changed_at", self._max_delay)
        hour_start = period_start("changed_at", _HOUR).alias("hour_start")
        on_time_adds = (
            adds(source)
            .filter(~is_late)
            .select(hour_start, F.col("dst").alias("id"), "src")
        )
        followers = deduplicate_stream(
            on_time_adds, "hour_start", self._forget_hours_after
        )
        counts = followers.groupBy("hour_start", "id").agg(
            F.count("*").alias("n_followers")
        )
        return {
            "top": foreach_versioned_batch(counts, self._rerank, "update"),
            "too_late": append_files(
                adds(source).filter(is_late), f"{self.folder}/too_late"
            ),
        }

    def _rerank(self, updated_counts: DataFrame, version: int) -> None:
        """Update each hour's top N. Counts only increase, so only the previous top N and updated accounts can rank."""
        previous_top = self._top.read(
            version - 1, only=updated_counts.select("hour_start").distinct()
        )
        latest_count = F.max("n_followers").alias("n_followers")
        candidates = (
            union_all(previous_top, updated_counts)
            .groupBy("hour_start", "id")
            .agg(latest_count)
        )
        top_accounts = top_per_group(
            candidates, ["hour_start"], [F.desc("n_followers"), "id"], self._limit
        )
        self._top.write_changes(version, top_accounts)

    def result(self) -> DataFrame:
        """Return ``hour_start``, ``position``, ``id`` and ``n_followers``. Ties are broken by ascending id."""
        return self._top.read()

    def too_late(self) -> DataFrame:
        """Return the deduplicated add events that exceeded ``max_delay``."""
        return (
            self.spark.read.schema(SCHEMAS["edge_changes"])
            .parquet(f"{self.folder}/too_late")
            .distinct()
        )


class FollowBacks(StreamJob):
    """Matches each follow with every reverse follow that occurs at most ``within`` later.

    Uses a stream-stream self-join. The join key includes the time period of the second follow, so each event is
    compared with only two periods of its pair's history. First follows are salted across ``n_salts`` keys and second
    follows are replicated to every salt, which spreads the matches of a hot pair over that many tasks.
    Each salt costs one state row per add event, so use salting only for sources that may have hot pairs.
    """

    _SCHEMA = (
        "first_change_id bigint, second_change_id bigint, src bigint, dst bigint,"
        " followed_at timestamp, returned_at timestamp"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within: timedelta = timedelta(days=7),
        forget_after: timedelta | None = None,
        n_salts: int = 1,
    ) -> None:
        super().__init__(spark, folder)
        self._within = within
        self._forget_after = forget_after
        self._n_salts = n_salts

    def _writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        follows = _select_add_events(source).filter(F.col("src") != F.col("dst"))

        def prepare_join_side(
            events: DataFrame, id_col: str, time_col: str, n_periods: int
        ) -> DataFrame:
            deduplicated = deduplicate_stream(
                events.toDF(id_col, "src", "dst", time_col),
                time_col,
                self._forget_after,
            )
            period = period_number(time_col, self._within)
            return deduplicated.withColumn(
                "period", F.explode(F.sequence(period, period + n_periods - 1))
            )

        first_follows = prepare_join_side(
            follows, "first_change_id", "followed_at", n_periods=2
        )
        reversed_follows = follows.select("change_id", "dst", "src", "changed_at")
        second_follows = prepare_join_side(
            reversed_follows, "second_change_id", "returned_at", n_periods=1
        )
        is_ordered = F.struct("followed_at", "first_change_id") < F.struct(
            "returned_at", "second_change_id"
        )
        is_within_window = ~more_than_after("returned_at", "followed_at", self._within)
        # Spark needs a simple time-range condition to evict state. The extra day covers local clock changes (e.g. DST).
        range_condition = F.col("returned_at").between(
            F.col("followed_at"), F.col("followed_at") + (self._within + _DAY)
        )
        salted = first_follows.withColumn(
            "salt", below(self._n_salts, "first_change_id").cast("int")
        )
        replicated = second_follows.withColumn(
            "salt", F.explode(F.lit(list(range(self._n_salts))))
        )
        joined = salted.join(replicated, ["src", "dst", "period", "salt"])
        follow_backs = joined.filter(
            range_condition & is_ordered & is_within_window
        ).drop("period", "salt")
        return {
            "follow_backs": append_files(follow_backs, f"{self.folder}/follow_backs")
        }

    def result(self) -> DataFrame:
        """Return the change ids and timestamps of both follows, with the ``src`` and ``dst`` of the first."""
        return self.spark.read.schema(self._SCHEMA).parquet(
            f"{self.folder}/follow_backs"
        )


class FollowBursts(StreamJob):
    """Incrementally maintains ``follow_bursts``. An arbitrarily late add event can extend a burst or merge two.

    Spark finalizes session windows once the watermark passes, so this job stores the add events instead and recomputes
    sessions for the accounts in each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=10),
        min_adds: int = 20,
    ) -> None:
        super().__init__(spark, folder)
        self._gap, self._min_adds = gap, min_adds
        adds_schema = "src bigint, change_id bigint, dst bigint, changed_at timestamp"
        self._adds = VersionedTable(
            spark, f"{folder}/adds", adds_schema, ["src", "change_id"], bucketed=True
        )
        bursts_schema = "src bigint, started_at timestamp, ended_at timestamp, n_adds bigint, n_targets bigint"
        self._bursts = VersionedTable(
            spark,
            f"{folder}/bursts",
            bursts_schema,
            ["src", "started_at"],
            bucketed=True,
        )

    def _writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "bursts": foreach_versioned_batch(
                _select_add_events(source), self._redo_sessions, "append"
            )
        }

    def _redo_sessions(self, new_adds: DataFrame, version: int) -> None:
        self._adds.write_changes(version, new_adds.distinct())
        affected_ids = materialize(new_adds.select("src").distinct())
        bursts = follow_bursts(
            materialize(self._adds.read(version, only=affected_ids)),
            self._gap,
            self._min_adds,
        )
        previous_keys = self._bursts.read(version - 1, only=affected_ids).select(
            "src", "started_at"
        )
        changes = bursts.join(previous_keys, ["src", "started_at"], "full")
        self._bursts.write_changes(
            version, changes.withColumn("deleted", F.col("n_adds").isNull())
        )

    def result(self) -> DataFrame:
        """Return ``src``, ``started_at``, ``ended_at``, ``n_adds`` and ``n_targets`` for each burst."""
        return self._bursts.read()
