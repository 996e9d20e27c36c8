"""SparkSession setup for the CLI, tests and notebooks. The library also works with any other session."""

import re
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

_LOCAL_TEMP_DIR_KEY = "spark.edgeframe.singleMachineFolder"

_LOCAL_MODE_CONFIG = {
    # In local mode all tasks share the driver heap, so Spark's 1 GB default is too small.
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
    # Local tasks are short and would spend much of their time zeroing Spark's default 64 MB memory pages.
    "spark.buffer.pageSize": "2m",
    # Split files of a few megabytes into enough partitions to use all cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Recording the Python call site of every expression costs more than a small iteration itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set and on the ``spark-submit`` master otherwise.

    The Spark UI is disabled unless ``settings`` enables it.
    """
    builder = SparkSession.builder.appName("edgeframe").config(
        "spark.ui.enabled", False
    )
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
        builder = builder.config(map=_LOCAL_MODE_CONFIG)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_local_temp_dir(spark: SparkSession) -> str | None:
    """Return the session's temporary directory, creating it on first use, or None if not in local mode."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return None
    if not spark.conf.get(_LOCAL_TEMP_DIR_KEY, None):
        spark.conf.set(_LOCAL_TEMP_DIR_KEY, tempfile.mkdtemp(prefix="edgeframe-"))
    return spark.conf.get(_LOCAL_TEMP_DIR_KEY)
