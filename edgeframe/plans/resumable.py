"""Checkpointed PageRank that can resume after a Spark application restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.operators.edges import clean_edges
from edgeframe.operators.ranking import packed_rank_pass, rank_blocks
from edgeframe.sources.versioned import VersionedTable
from edgeframe.support.scratch import SHUFFLE_CLEANUP_CONFIG
from edgeframe.support.settings import override_spark_conf


class ResumablePageRank:
    """Saves the ranks and a log entry under ``checkpoint_dir`` after every pass. Use one directory per graph.

    Older rank snapshots are expired after each pass, so only the latest is retained.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str) -> None:
        log_schema = (
            "pass_no bigint, max_change double, total_change double, total_rank double"
        )
        self._ranks = VersionedTable(
            spark,
            f"{checkpoint_dir}/ranks",
            "id bigint, rank double, change double",
            ["id"],
        )
        self._log = VersionedTable(
            spark, f"{checkpoint_dir}/log", log_schema, ["pass_no"]
        )

    def finished_passes(self) -> int:
        """Return the number of passes whose ranks and log entry were both committed."""
        return self._log.latest_version() or 0

    def run(self, edges: DataFrame, passes: int) -> None:
        """Resume from the last completed pass until ``passes`` have completed. Partial writes are ignored."""
        n_completed = self.finished_passes()
        if n_completed >= passes or clean_edges(edges).isEmpty():
            return
        with rank_blocks(edges) as blocks, override_spark_conf(
            edges.sparkSession, SHUFFLE_CLEANUP_CONFIG
        ):
            for pass_no in range(n_completed + 1, passes + 1):
                previous_ranks = (
                    self._ranks.read(pass_no - 1).drop("change")
                    if pass_no > 1
                    else None
                )
                self._ranks.write_snapshot(
                    pass_no, packed_rank_pass(blocks, previous_ranks)
                )
                log_entry = self._ranks.read(pass_no).agg(
                    F.max("change").alias("max_change"),
                    F.sum("change").alias("total_change"),
                    F.sum("rank").alias("total_rank"),
                )
                self._log.write_changes(
                    pass_no, log_entry.withColumn("pass_no", F.lit(pass_no))
                )
                self._ranks.expire(before=pass_no)

    def ranks(self) -> DataFrame:
        """Read ``id`` and ``rank`` from the last completed pass."""
        return self._ranks.read(self.finished_passes()).select("id", "rank")

    def log(self) -> DataFrame:
        """Read the metrics for each ``pass_no``: maximum and total absolute rank change, and the sum of all ranks."""
        return self._log.read()
