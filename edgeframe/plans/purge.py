"""Purge accounts that moderators flagged as spam from a persisted graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.functions.pairs import named_struct
from edgeframe.operators.adjacency import degrees
from edgeframe.operators.edges import links, undirected_edges
from edgeframe.operators.friends import friend_pairs
from edgeframe.operators.triangles import explode_triangle_vertices, triangles_on_edges
from edgeframe.operators.undirected import arcs
from edgeframe.sources.versioned import VersionedTable
from edgeframe.support.scratch import ScratchTable, cleanup_scratch_tables, materialize
from edgeframe.support.skew import join_vertex_attributes, hot_keys

_EDGE_COLUMNS = ["src", "dst"]


def find_spam_accounts(reviews: DataFrame) -> DataFrame:
    """Return each ``id`` whose latest non-null verdict is spam. Reviews tied for latest must all be spam."""
    latest_review = F.max(
        named_struct(at="reviewed_at", cleared=~F.col("is_spam"))
    ).alias("latest")
    verdicts = (
        reviews.dropna(subset="is_spam")
        .groupBy(F.col("vertex_id").alias("id"))
        .agg(latest_review)
    )
    return verdicts.filter(~F.col("latest.cleared")).select("id")


class ModeratedLinks:
    """Versioned tables under ``base_dir`` for a graph's active ``links`` and its ``archive`` of purged links."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.links = VersionedTable(
            spark, f"{base_dir}/links", "src bigint, dst bigint", _EDGE_COLUMNS
        )
        self.archive = VersionedTable(
            spark, f"{base_dir}/archive", "src bigint, dst bigint", _EDGE_COLUMNS
        )

    def create(self, edges: DataFrame) -> "ModeratedLinks":
        """Write the initial snapshot of the links in ``edges``, unless it has already been written."""
        self.links.write_snapshot(0, links(edges))
        return self

    @cleanup_scratch_tables
    def purge(self, accounts: DataFrame) -> DataFrame:
        """Move all links of ``accounts`` to the archive and return the cumulative impact on each other ``id``.

        The result has ``n_followers_lost``, ``n_followed_lost``, ``n_friends_lost``, ``n_triangles_lost`` and
        ``n_links_left``. Links are archived before they are deleted, so an interrupted purge is safe to retry.
        Nothing is written if there are no links to move.
        """
        purged_ids = materialize(
            accounts.select("id").distinct().withColumn("purged", F.lit(True))
        )
        current_links = self.links.read()
        flagged_links = join_vertex_attributes(
            current_links,
            purged_ids,
            _EDGE_COLUMNS,
            hot_keys(current_links, *_EDGE_COLUMNS),
            "left",
        )
        links_to_delete = ScratchTable(
            flagged_links.filter(F.coalesce("purged_src", "purged_dst")).select(
                *_EDGE_COLUMNS
            )
        )
        if links_to_delete.count:
            self.archive.append_changes(links_to_delete.rows)
            self.links.append_changes(
                links_to_delete.rows.withColumn("deleted", F.lit(True))
            )
        self.links.compact()
        return _count_lost_edges(self.archive.read(), self.links.read()).join(
            purged_ids, "id", "left_anti"
        )


def _count_lost_edges(removed: DataFrame, remaining: DataFrame) -> DataFrame:
    losses = (
        degrees(removed)
        .select("id", "in_degree", "out_degree")
        .toDF("id", "n_followers_lost", "n_followed_lost")
    )
    metric_inputs = {
        "n_friends_lost": arcs(friend_pairs(removed)),
        "n_triangles_lost": explode_triangle_vertices(
            triangles_on_edges(
                undirected_edges(removed), remaining.toDF("a", "b")
            ).distinct()
        ),
        "n_links_left": arcs(remaining.toDF("a", "b")),
    }
    for name, df in metric_inputs.items():
        losses = losses.join(
            df.groupBy("id").agg(F.count("*").alias(name)), "id", "left"
        )
    return losses.fillna(0)
