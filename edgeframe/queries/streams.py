"""Streaming jobs, run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.queries.inputs import (
    CHANGE_CTES,
    CRAWL_CTES,
    write_crawl_files,
    follow_edges,
)
from edgeframe.queries.triangles import triangle_ctes
from edgeframe.sources.edge_list import stream_lines
from edgeframe.sources.tables import stream_table
from edgeframe.streaming.edges import EdgeFileIngest, LiveDegrees, NewTriangles
from edgeframe.streaming.follows import FollowBacks, FollowBursts, TrendingAccounts
from edgeframe.support.scratch import new_scratch_path


def stream_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crawl files as they arrive and count the stored rows per edge."""
    job = EdgeFileIngest(spark, new_scratch_path(spark, "ingest"))
    ingested_df = job.catch_up(
        stream_lines(spark, write_crawl_files(spark, data_dir, with_origins=True))
    )
    return ingested_df.groupBy("src", "dst").agg(F.count("*").alias("n_lines"))


LINES_PER_EDGE_SQL = (
    f"WITH {CRAWL_CTES} SELECT src, dst, count(*) AS n_lines FROM crawl GROUP BY ALL"
)


def stream_live_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each account's in-degree and out-degree from follow and unfollow events."""
    job = LiveDegrees(
        spark, new_scratch_path(spark, "live-degrees"), follow_edges(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "edge_changes"))


LIVE_DEGREES_SQL = f"""WITH {CHANGE_CTES}
SELECT id, count(*) FILTER (incoming) AS in_degree, count(*) FILTER (NOT incoming) AS out_degree
FROM (SELECT dst AS id, true AS incoming FROM edges_after UNION ALL SELECT src, false FROM edges_after) GROUP BY id"""


def stream_trending_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by new followers in each hourly window."""
    job = TrendingAccounts(spark, new_scratch_path(spark, "trending"))
    return job.catch_up(stream_table(spark, data_dir, "edge_changes"))


TRENDING_ACCOUNTS_SQL = f"""WITH {CHANGE_CTES},
gains AS (
    SELECT to_timestamp(floor(epoch_us(changed_at) / 3600e6) * 3600) AS hour_start, dst AS id,
           count(DISTINCT src) AS n_followers
    FROM adds WHERE epoch_us(received_at) - epoch_us(changed_at) <= 24 * 3600e6 GROUP BY ALL
)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY n_followers DESC, id) AS position,
       id, n_followers
FROM gains QUALIFY position <= 10"""


def stream_follow_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the follows that were reciprocated within seven days."""
    return FollowBacks(
        spark, new_scratch_path(spark, "follow-backs"), n_salts=8
    ).catch_up(stream_table(spark, data_dir, "edge_changes"))


FOLLOW_BACKS_SQL = f"""WITH {CHANGE_CTES}
SELECT x.change_id AS first_change_id, y.change_id AS second_change_id, x.src, x.dst,
       x.changed_at AS followed_at, y.changed_at AS returned_at
FROM adds x JOIN adds y ON x.src = y.dst AND x.dst = y.src
WHERE x.src <> x.dst AND (x.changed_at, x.change_id) < (y.changed_at, y.change_id)
  AND epoch_us(y.changed_at) - epoch_us(x.changed_at) <= 168 * 3600e6"""


def stream_new_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the triangles closed by follows added since the snapshot, with their closing timestamps."""
    job = NewTriangles(
        spark, new_scratch_path(spark, "new-triangles"), follow_edges(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "edge_changes"))


NEW_TRIANGLES_SQL = f"""WITH {CHANGE_CTES},
grown AS (SELECT src, dst, NULL AS changed_at FROM edges_before UNION ALL SELECT src, dst, changed_at FROM adds),
{triangle_ctes("grown")},
new_pairs AS (
    SELECT least(src, dst) AS x, greatest(src, dst) AS y, min(changed_at) AS added_at
    FROM grown GROUP BY ALL HAVING count(*) = count(changed_at)
)
SELECT a, b, c, count(*) AS n_new_sides, max(added_at) AS closed_at
FROM (SELECT *, unnest([a, a, b]) AS x, unnest([b, c, c]) AS y FROM grown_triangles) JOIN new_pairs USING (x, y)
GROUP BY ALL"""


def stream_follow_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions of 20 or more follows by one account, using a ten-minute session gap."""
    return FollowBursts(spark, new_scratch_path(spark, "bursts")).catch_up(
        stream_table(spark, data_dir, "edge_changes")
    )


FOLLOW_BURSTS_SQL = f"""WITH {CHANGE_CTES},
paused AS (
    SELECT *, epoch_us(changed_at) - epoch_us(lag(changed_at) OVER (PARTITION BY src ORDER BY changed_at)) AS pause
    FROM adds
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600e6) OVER (PARTITION BY src ORDER BY changed_at) AS session FROM paused
)
SELECT src, min(changed_at) AS started_at, max(changed_at) AS ended_at,
       count(*) AS n_adds, count(DISTINCT dst) AS n_targets
FROM numbered GROUP BY src, session HAVING count(*) >= 20"""
