"""Path utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a path or glob pattern."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def is_subpath(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` is ``directory`` or one of its descendants."""
    qualified_path, qualified_dir = (
        fs.makeQualified(hadoop_path).toString()
        for fs, hadoop_path in (
            resolve_hadoop_path(spark, path),
            resolve_hadoop_path(spark, directory),
        )
    )
    return f"{qualified_path}/".startswith(f"{qualified_dir}/")
