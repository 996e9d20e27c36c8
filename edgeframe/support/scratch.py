"""Scratch tables in the cluster's shared checkpoint directory.

Writing an intermediate result and reading it back truncates its lineage in a way that survives executor loss.
It also gives the planner accurate size statistics, whereas an estimate would grow with every iteration.

Each application creates its own directory, which is deleted when the application exits.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from edgeframe.session import get_local_temp_dir
from edgeframe.support.filesystem import resolve_hadoop_path
from edgeframe.support.settings import override_spark_conf

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Without this, shuffle files are only removed on garbage collection, so iterative jobs fill the disks.
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

Arguments = ParamSpec("Arguments")

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[list["ScratchTable"] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session runs on one machine."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    shared_dir = checkpoint_dir or get_local_temp_dir(spark)
    if not shared_dir:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is deleted when the application exits."""
    root = get_shared_dir(spark).rstrip("/")
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        app_dir = f"{root}/edgeframe-{uuid.uuid4().hex}"
        filesystem, hadoop_path = resolve_hadoop_path(spark, app_dir)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
        _application_folders[cache_key] = app_dir
    return f"{_application_folders[cache_key]}/{prefix}-{uuid.uuid4().hex}"


class ScratchTable:
    """A DataFrame materialized in a new scratch directory, with its row count and ``metrics`` observed on write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]

    def __init__(self, df: DataFrame, **metrics: Column) -> None:
        spark = df.sparkSession
        self._folder = new_scratch_path(spark, "table")
        if (scope_tables := _scope.get()) is not None:
            scope_tables.append(self)
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        with override_spark_conf(spark, SHUFFLE_CLEANUP_CONFIG):
            observed_df = df.observe(
                observation, F.count("*").alias("_count"), *metric_columns
            )
            observed_df.write.parquet(self._folder, compression="zstd")
        self.metrics = dict(observation.get)
        self.count = self.metrics.pop("_count")
        self.rows = spark.read.schema(df.schema).parquet(self._folder)

    @property
    def name(self) -> str:
        """The base name of the table's directory."""
        return self._folder.rpartition("/")[2]

    def drop(self) -> None:
        """Delete the table's files. ``rows`` cannot be read afterwards."""
        filesystem, hadoop_path = resolve_hadoop_path(
            self.rows.sparkSession, self._folder
        )
        filesystem.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table so that a plan can read it several times without recomputing it."""
    return ScratchTable(df).rows


@contextmanager
def scratch_scope() -> Iterator[list[ScratchTable]]:
    """Drop the scratch tables created in this context on exit. Save or collect results before then."""
    tables: list[ScratchTable] = []
    token = _scope.set(tables)
    try:
        yield tables
    finally:
        _scope.reset(token)
        for table in tables:
            table.drop()


def cleanup_scratch_tables(
    operator: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate an operator to drop the scratch tables it creates, except those its result reads."""

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with scratch_scope() as tables:
            result = operator(*args, **kwargs)
            input_dirs = (
                {file.split("/")[-2] for file in result.inputFiles()}
                if tables
                else set()
            )
            referenced_tables = [table for table in tables if table.name in input_dirs]
            tables[:] = [table for table in tables if table.name not in input_dirs]
        if (outer_scope := _scope.get()) is not None:
            outer_scope.extend(referenced_tables)
        return result

    return wrapper
