"""Fixtures for the corpus operators."""

import pytest

from edgeframe.llm.joins import BROADCAST_ROWS_KEY
from edgeframe.support.settings import override_spark_conf


@pytest.fixture
def without_broadcasts(spark, low_skew_limits):
    """Disable broadcast joins so that small tables exercise the shuffle and salted joins used for large ones."""
    with override_spark_conf(
        spark, {BROADCAST_ROWS_KEY: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
