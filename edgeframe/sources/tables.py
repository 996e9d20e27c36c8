"""Read and write the Parquet tables in a data directory. Each is a file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "follow_edges": "src bigint, dst bigint",
    "edge_lines": "file_name string, line_no bigint, line_text string",
    "edge_changes": "change_id bigint, src bigint, dst bigint, op string, changed_at timestamp, received_at timestamp",
    "probe_pairs": "probe_id bigint, src bigint, dst bigint",
    "spam_reviews": "vertex_id bigint, is_spam boolean, reviewed_at timestamp",
    "topic_roots": "topic string, vertex_id bigint",
}

FILES_PER_BATCH = 1_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # File streams require a folder or a glob. Braces make the name a glob, which also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the saved table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
