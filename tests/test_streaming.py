"""Check that streaming output is unaffected by batch boundaries, arrival order, restarts and replayed batches."""

from datetime import timedelta

import pytest

from edgeframe.queries import streams
from edgeframe.queries.inputs import CHANGE_CTES, follow_edges
from edgeframe.sources.edge_list import stream_lines
from edgeframe.sources.tables import stream_table
from edgeframe.streaming.edges import EdgeFileIngest, LiveDegrees, NewTriangles
from edgeframe.streaming.follows import FollowBacks, FollowBursts, TrendingAccounts
from edgeframe.support.settings import override_spark_conf
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import START_TIME, read_rows, write_rows


def delete_last_commit(job_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_job(job_class, spark, job_dir, data_dir):
    snapshot_args = (
        [follow_edges(spark, data_dir)]
        if job_class in (LiveDegrees, NewTriangles)
        else []
    )
    return job_class(spark, str(job_dir), *snapshot_args)


SQL_BY_JOB = {
    LiveDegrees: streams.LIVE_DEGREES_SQL,
    NewTriangles: streams.NEW_TRIANGLES_SQL,
    TrendingAccounts: streams.TRENDING_ACCOUNTS_SQL,
    FollowBacks: streams.FOLLOW_BACKS_SQL,
    FollowBursts: streams.FOLLOW_BURSTS_SQL,
}


@pytest.mark.parametrize("kind", SQL_BY_JOB)
def test_recovers_from_crash_with_out_of_order_events(spark, odd_dir, tmp_path, kind):
    changes = read_rows(odd_dir, "edge_changes")

    def ingest_batches(*batch_ids):
        for batch_id in batch_ids:
            write_rows(
                tmp_path / "edge_changes.parquet" / f"{batch_id}.parquet",
                "edge_changes",
                changes[batch_id::3],
            )
        source = stream_table(spark, str(tmp_path), "edge_changes", files_per_batch=1)
        return make_job(kind, spark, tmp_path / "job", odd_dir).catch_up(source)

    ingest_batches(0, 1)
    delete_last_commit(tmp_path / "job")
    assert_matches_sql(ingest_batches(2), SQL_BY_JOB[kind], odd_dir)


@pytest.mark.parametrize("kind", [TrendingAccounts, FollowBacks])
def test_watermark_evicts_state_without_changing_results(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path / "job"), forget_after=timedelta(days=2))
    follows = [(vertex, vertex + 1) for vertex in range(20)]
    for day, edges in (
        (1, follows),
        (0, [edge[::-1] for edge in follows]),
        (30, follows[:1]),
    ):
        event_time = START_TIME + timedelta(days=day)
        changes = [
            (100 * day + i, *edge, "add", event_time, event_time)
            for i, edge in enumerate(edges)
        ]
        write_rows(
            tmp_path / "edge_changes.parquet" / f"{day}.parquet",
            "edge_changes",
            changes,
        )
        queries = job.start(stream_table(spark, str(tmp_path), "edge_changes"))
        for query in queries:
            query.awaitTermination()
    assert_matches_sql(job.result(), SQL_BY_JOB[kind], str(tmp_path))
    assert (
        0
        < max(
            operator.numRowsTotal for operator in queries[0].lastProgress.stateOperators
        )
        <= 3
    )


def test_follow_back_join_distributes_hot_pair_across_tasks(spark, tmp_path):
    edges = [(1, 2), (2, 1)] * 50 + [(vertex, vertex + 1) for vertex in range(10, 210)]
    changes = [
        (i, *edge, "add", START_TIME, START_TIME) for i, edge in enumerate(edges)
    ]
    write_rows(tmp_path / "edge_changes.parquet", "edge_changes", changes)
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": 8}):
        result = streams.stream_follow_backs(spark, str(tmp_path))
    assert_matches_sql(result, streams.FOLLOW_BACKS_SQL, str(tmp_path))
    rows_per_task = [
        count for _, count in result.groupBy("_metadata.file_name").count().collect()
    ]
    assert max(rows_per_task) < sum(rows_per_task) / 2


def test_late_add_events_are_quarantined(spark, odd_dir, tmp_path):
    job = TrendingAccounts(spark, str(tmp_path))
    job.catch_up(stream_table(spark, odd_dir, "edge_changes"))
    late_events_sql = f"WITH {CHANGE_CTES} SELECT * FROM adds WHERE received_at > changed_at + INTERVAL 24 HOURS"
    assert not job.too_late().isEmpty()
    assert_matches_sql(job.too_late(), late_events_sql, odd_dir)


def test_file_ingestion_writes_each_line_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = EdgeFileIngest(spark, str(tmp_path / "job"))
    (input_dir / "soc-1.txt").write_text("# header\n1\t2\n1\t2\noops\n")
    job.catch_up(stream_lines(spark, str(input_dir)))
    delete_last_commit(tmp_path / "job")
    (input_dir / "soc-2.txt").write_text("1\t2\n3\t3\n")

    (query,) = job.start(stream_lines(spark, str(input_dir)), interval="1 second")
    query.processAllAvailable()
    query.stop()

    assert_rows(job.result(), [(1, 2), (1, 2), (1, 2), (3, 3)])
    assert_rows(job.quarantined(), [("soc-1.txt", "oops")])
