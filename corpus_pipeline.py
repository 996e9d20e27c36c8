"""Five-stage pipeline that turns raw documents into sampled token ids for training.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory. All stages except the
last preserve their input columns, including extra ones. Null and empty texts pass through every stage, long texts
are not truncated, duplicate rows are removed by the near-duplicate stage, and empty input produces empty output.
Only the toxicity stage can drop a row with a null id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.llm.decontamination import drop_contaminated
from edgeframe.llm.near_duplicates import drop_near_duplicates
from edgeframe.llm.queries import piece_report, training_labels
from edgeframe.llm.secret_scan import redact_secrets
from edgeframe.llm.tables import read_corpus_table
from edgeframe.llm.toxicity import fit_toxicity_model
from edgeframe.support.scratch import cleanup_scratch_tables, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on these documents and drop those classified as toxic."""
    return fit_toxicity_model(docs, training_labels(spark, sf_dir, "toxic")).drop_toxic(
        docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and recompute ``n_chars`` for non-null texts."""
    return redact_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document's SentencePiece ids and check that they decode to its text."""
    return piece_report(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("sentencepiece", encode),
]


@cleanup_scratch_tables
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
