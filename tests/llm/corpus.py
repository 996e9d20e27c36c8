"""Small test corpora. All words, insults and credentials in them are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.llm.tables import SCHEMAS
from edgeframe.support.frames import create_dataframe

_SYLLABLES = "ba ke li mo nu ré sa ti vo zü dan fer gil hos pum".split()


def words(n_words: int, seed: object) -> list[str]:
    """Generate ``n_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: object) -> str:
    """Generate a text of ``n_words`` synthetic words in eight-word sentences."""
    tokens = words(n_words, seed)
    return " ".join(
        " ".join(tokens[start : start + 8]).capitalize() + "."
        for start in range(0, n_words, 8)
    )


LONG_TEXT = generate_text(200_000, "long")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "İß ▁ 梦😀\u00a0e\u0301",
    "a" * 5_000,
    "ha " * 5_000,
    LONG_TEXT,
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns to ``df`` whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("extra") for name in names})


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the corpus tables and return its rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return connection.sql(sql).fetchall()
