"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from edgeframe.session import build_session
from edgeframe.support.settings import override_spark_conf
from tests import made_up
from tests.brute_force import Graph


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "10",
        # Results must not depend on the time zone, so use one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session(local_cores=4, settings=settings)
    yield session
    session.stop()


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the smallest social network sample dataset."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Path to a sample dataset large enough to measure accuracy."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to a small edge-case dataset with hubs, duplicates, nulls, extreme ids and boundary timestamps."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(made_up.make_edge_case_tables(), []),
    )


@pytest.fixture
def low_skew_limits(spark):
    """Lower the skew thresholds so that small graphs exercise the hot key and hub code paths."""
    with override_spark_conf(spark, made_up.LOW_SKEW_LIMITS):
        yield


@pytest.fixture
def graph(spark):
    """Factory that builds an edge DataFrame from ``(src, dst)`` tuples."""
    return lambda edges: made_up.table(spark, "follow_edges", edges)


@pytest.fixture(params=["sample", "odd", "empty"])
def any_dir(request):
    """Parametrize over the sample, edge-case and empty datasets. The edge-case run uses low skew thresholds."""
    if request.param == "odd":
        request.getfixturevalue("low_skew_limits")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def any_graph(any_dir):
    """In-memory graph of ``any_dir`` for the brute-force reference implementations."""
    return Graph(made_up.read_rows(any_dir, "follow_edges"))


@pytest.fixture(scope="session")
def larger_graph(larger_sample_dir):
    """In-memory graph of ``larger_sample_dir`` for the brute-force reference implementations."""
    return Graph(made_up.read_rows(larger_sample_dir, "follow_edges"))
