"""Check the storage location and cleanup of intermediate results."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from edgeframe.operators.ranking import (
    pagerank_passes,
    rank_links,
    rank_pass,
    initial_ranks,
)
from edgeframe.operators.recommendations import recommend_friends
from edgeframe.queries.inputs import follow_edges
from edgeframe.support.passes import AppendOnlyTable, cached_partitioned_edges, repeat
from edgeframe.support.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from edgeframe.support.settings import override_spark_conf
from tests.comparing import assert_rows
from tests.made_up import MIXED_EDGES


def list_scratch_tables(spark):
    return set(Path(spark.conf.get(CHECKPOINT_DIR_KEY)).glob("edgeframe-*/table-*"))


def test_scratch_tables_stay_in_checkpoint_dir_until_scope_exit(spark):
    tables_before = list_scratch_tables(spark)
    with scratch_scope():
        assert materialize(spark.range(3)).count() == 3
        assert len(list_scratch_tables(spark) - tables_before) == 1
    assert list_scratch_tables(spark) == tables_before


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_iterative_job_cleans_up_intermediate_state(spark, graph):
    tables_before = list_scratch_tables(spark)
    conf_before = spark.conf.getAll
    assert pagerank_passes(graph(MIXED_EDGES), 12).count() == 5
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert spark.conf.getAll == conf_before
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_operator_retains_only_scratch_tables_read_by_result(
    spark, odd_dir, low_skew_limits
):
    tables_before = list_scratch_tables(spark)
    with scratch_scope():
        recommendations_df = recommend_friends(follow_edges(spark, odd_dir), limit=2)
        input_tables = {
            Path(file).parent.name for file in recommendations_df.inputFiles()
        }
        assert {
            table.name for table in list_scratch_tables(spark) - tables_before
        } == input_tables and not recommendations_df.isEmpty()
    assert list_scratch_tables(spark) == tables_before


def simulate_executor_loss(spark):
    """Remove all shuffle output and cached blocks from the executors."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_iterative_job_tolerates_executor_loss_and_conf_changes(
    spark, odd_dir, low_skew_limits
):
    edges = follow_edges(spark, odd_dir)
    with cached_partitioned_edges(rank_links(edges)) as partitioned_edges:
        assert partitioned_edges.salting.hot
        intermediate_ranks = repeat(
            initial_ranks(partitioned_edges), partial(rank_pass, partitioned_edges), 2
        )
        simulate_executor_loss(spark)
        with override_spark_conf(spark, {"spark.sql.shuffle.partitions": 1}):
            final_ranks = repeat(
                intermediate_ranks, partial(rank_pass, partitioned_edges), 2
            )
    assert_rows(final_ranks.drop("change"), pagerank_passes(edges, 4).collect())


def test_append_only_table_preserves_rows_after_compaction(spark):
    table = AppendOnlyTable()
    for i in range(18):
        table.append(spark.range(i, i + 1, numPartitions=1))
    assert_rows(table.rows, [(i,) for i in range(18)])
    assert len(table.rows.inputFiles()) == 4
