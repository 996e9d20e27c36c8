"""Streaming jobs that incrementally update the graph's edges, degrees and new triangles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from edgeframe.functions.pairs import ordered_pair, ordered_triple
from edgeframe.operators.changes import adds
from edgeframe.operators.edges import undirected_edges
from edgeframe.operators.triangles import (
    explode_triangle_edges,
    triangles_from_adjacency,
)
from edgeframe.operators.undirected import arcs
from edgeframe.plans.edge_store import EdgeStore
from edgeframe.plans.refresh import StoredDegrees
from edgeframe.sources.edge_list import (
    COMMENT,
    EDGE,
    MALFORMED,
    classify_lines,
    drop_parsed_text,
)
from edgeframe.sources.versioned import VersionedTable
from edgeframe.streaming.job import StreamJob, append_files, foreach_versioned_batch
from edgeframe.support.scratch import ScratchTable, materialize
from edgeframe.support.skew import hot_keys, salted_join


class EdgeFileIngest(StreamJob):
    """Appends edges from incoming edge-list files (``stream_lines``) to a table and quarantines malformed lines.

    Both are written to one file sink, partitioned by ``kind``, so each batch commits them atomically.
    """

    def _writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        lines = drop_parsed_text(classify_lines(source.drop("line_no"))).filter(
            F.col("kind") != COMMENT
        )
        return {
            "lines": append_files(lines, f"{self.folder}/lines").partitionBy("kind")
        }

    def _lines(self, kind: str) -> DataFrame:
        schema = (
            "file_name string, line_text string, src bigint, dst bigint, kind string"
        )
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/lines")
            .filter(F.col("kind") == kind)
        )

    def result(self) -> DataFrame:
        """Return ``src`` and ``dst`` for every edge line."""
        return self._lines(EDGE).select("src", "dst")

    def quarantined(self) -> DataFrame:
        """Return ``file_name`` and ``line_text`` for every malformed line."""
        return self._lines(MALFORMED).select("file_name", "line_text")


class LiveDegrees(StreamJob):
    """Incrementally updates the vertex degrees of ``snapshot`` from a stream of follows and unfollows."""

    def __init__(self, spark: SparkSession, folder: str, snapshot: DataFrame) -> None:
        super().__init__(spark, folder)
        self.store = EdgeStore(spark, folder).create(snapshot)
        self._degrees = StoredDegrees(self.store)
        self._degrees.refresh()

    def _writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "degrees": foreach_versioned_batch(
                source, lambda changes, _: self._merge(changes), "append"
            )
        }

    def _merge(self, changes: DataFrame) -> None:
        self.store.merge(changes)
        self._degrees.refresh()

    def result(self) -> DataFrame:
        """Return ``id``, ``in_degree`` and ``out_degree`` for each vertex with at least one edge."""
        return self._degrees.table.read()


class NewTriangles(StreamJob):
    """Finds triangles formed by adding a stream of follows to ``snapshot``. Ignores edge direction and remove events.

    The stream tracks the earliest add event per vertex pair. When a pair is new, or a late event gives it an earlier
    timestamp, the triangles containing it are looked up and upserted. Pairs are stored in both directions, so each
    batch reads only the buckets of the affected accounts.
    """

    def __init__(self, spark: SparkSession, folder: str, snapshot: DataFrame) -> None:
        super().__init__(spark, folder)
        arc_schema = "a bigint, b bigint, added_at timestamp"
        self._arcs = VersionedTable(
            spark, f"{folder}/arcs", arc_schema, ["a", "b"], bucketed=True
        )
        self._arcs.write_snapshot(
            0,
            arcs(undirected_edges(snapshot), "a", "b").withColumn(
                "added_at", F.lit(None)
            ),
        )
        triangle_schema = (
            "a bigint, b bigint, c bigint, n_new_sides bigint, closed_at timestamp"
        )
        self._triangles = VersionedTable(
            spark, f"{folder}/triangles", triangle_schema, ["a", "b", "c"]
        )

    def _writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        by_pair = (
            adds(source)
            .filter(F.col("src") != F.col("dst"))
            .groupBy(*ordered_pair("src", "dst"))
        )
        earliest_adds = by_pair.agg(F.min("changed_at").alias("added_at"))
        return {
            "triangles": foreach_versioned_batch(earliest_adds, self._close, "update")
        }

    def _close(self, earliest_adds: DataFrame, version: int) -> None:
        snapshot_arcs = self._arcs.read(0, only=earliest_adds.select("a", "b"))
        new_edges = materialize(
            earliest_adds.join(snapshot_arcs, ["a", "b"], "left_anti")
        )
        self._arcs.write_changes(version, arcs(new_edges, "a", "b"))
        incident_arcs = materialize(
            self._arcs.read(
                version, only=arcs(new_edges, "a", "b").select("a").distinct()
            )
        )
        neighbors = incident_arcs.select("a", "b").toDF("id", "neighbor")
        triangles = ScratchTable(
            triangles_from_adjacency(new_edges.select("a", "b"), neighbors).distinct()
        )
        added_edges = (
            incident_arcs.dropna(subset=["added_at"])
            .select(*ordered_pair("a", "b"), "added_at")
            .distinct()
        )
        new_sides = salted_join(
            explode_triangle_edges(triangles.rows),
            added_edges,
            ["a", "b"],
            hot_keys(triangles, "a", "b", "c"),
        )
        closed_triangles = new_sides.groupBy(*ordered_triple("a", "b", "opposite")).agg(
            F.count("*").alias("n_new_sides"), F.max("added_at").alias("closed_at")
        )
        self._triangles.write_changes(version, closed_triangles)

    def result(self) -> DataFrame:
        """Return triangles ``a < b < c`` with ``n_new_sides`` and ``closed_at`` (when the last side was first added)."""
        return self._triangles.read()
