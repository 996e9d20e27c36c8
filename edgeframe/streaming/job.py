"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from edgeframe.functions.time import micros
from edgeframe.support.scratch import materialize, scratch_scope
from edgeframe.support.settings import override_spark_conf

# These jobs accept late data, so their state can grow large. RocksDB keeps it on disk instead of the heap.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


class StreamJob(ABC):
    """Base class for streaming jobs that store checkpoints and results under ``folder``.

    Restarting with the same folder resumes from the checkpoints. Results are independent of batch boundaries, arrival
    order and restarts.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def _writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result for all data processed so far."""

    def start(
        self, source: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries on ``source``, triggered every ``interval`` (e.g. '1 minute') or by default ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with override_spark_conf(self.spark, _ROCKSDB_STATE_STORE_CONFIG):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/checkpoints/{name}"
                )
                for name, writer in self._writers(source).items()
            ]

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all data currently available in ``source`` and return the ``result``."""
        queries = self.start(source)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def foreach_versioned_batch(
    stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], mode: str
) -> DataStreamWriter:
    """Call ``batch_fn`` with each micro-batch and a 1-based version number that is stable across replays.

    The batch is materialized first, so stateful operators run once even if ``batch_fn`` reads it repeatedly. Scratch
    tables are cleaned up after each batch.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_fn(materialize(batch), batch_id + 1)

    return stream.writeStream.outputMode(mode).foreachBatch(process_batch)


def append_files(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends a stream to a Parquet folder with exactly-once semantics."""
    return stream.writeStream.format("parquet").option("path", path)


def deduplicate_stream(
    stream: DataFrame, time_col: str, forget_after: timedelta | None
) -> DataFrame:
    """Drop duplicate rows from a stream, with a watermark on ``time_col`` if ``forget_after`` is set.

    Unlike batch deduplication, streaming deduplication shuffles every copy of a row to one task. To limit skew, each
    Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    locally_deduplicated = stream.mapInArrow(deduplicate_batches, stream.schema)
    if forget_after is not None:
        locally_deduplicated = locally_deduplicated.withWatermark(
            time_col, f"{micros(forget_after)} microseconds"
        )
    return locally_deduplicated.dropDuplicates()
