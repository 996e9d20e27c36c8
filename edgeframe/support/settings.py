"""Accessors for the library's session settings, and temporary overrides of Spark configuration."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.edgeframe.hotKeyRows"
HOT_KEY_PAIRS = "spark.edgeframe.hotKeyPairs"


def get_hot_key_row_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks. It never affects results."""
    return int(spark.conf.get(HOT_KEY_ROWS, "100000"))


def get_hot_key_pair_threshold(spark: SparkSession) -> int:
    """Return the output pair count above which a join key is split across tasks. It never affects results."""
    return int(spark.conf.get(HOT_KEY_PAIRS, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_shuffle_partitions(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> AbstractContextManager[None]:
    """Temporarily increase the shuffle partition count, if needed, to process ``n_rows`` at ``rows_per_task``."""
    n_partitions = max(get_shuffle_partitions(spark), math.ceil(n_rows / rows_per_task))
    return override_spark_conf(spark, {"spark.sql.shuffle.partitions": n_partitions})


@contextmanager
def override_spark_conf(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Apply ``overrides`` to the session and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
