"""Write job results as text files, one record per line, and parse them back into DataFrames.

================  ===============================
Adjacency         ``1 -> (2,2,3)``
Both directions   ``(3,4) -> 1 -> (2,2,3)``
Ranks             ``(1,1.425)``
Recommendations   ``(5,[(2,1,[4]),(3,1,[4])])``
Triangles         ``([1,2,3],2.0)``
================  ===============================
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.functions import text
from edgeframe.functions.pairs import named_struct

DEFAULT_OUTPUT_DIR = "outputs"


def write_result(lines: DataFrame, name: str, base: str = DEFAULT_OUTPUT_DIR) -> str:
    """Overwrite the folder ``<base>/<name>`` with a single string column as text, and return its path."""
    if not base or not re.fullmatch(r"\w[\w.-]*", name):
        raise ValueError(
            f"A result needs a base and a plain folder name, not {base!r} and {name!r}"
        )
    folder = f"{base.rstrip('/')}/{name}"
    lines.write.mode("overwrite").text(folder)
    return folder


def format_adjacency(adjacency: DataFrame) -> DataFrame:
    """Format each ``id`` with its ``in_neighbors``, ``out_neighbors`` or both as a line in the ``value`` column."""
    neighbor_cols = [
        name for name in ("in_neighbors", "out_neighbors") if name in adjacency.columns
    ]
    formatted = [text.format_list(F.col(name), "()") for name in neighbor_cols]
    return adjacency.select(
        text.join_with_arrows(*formatted[:-1], F.col("id"), formatted[-1]).alias(
            "value"
        )
    )


def format_records(df: DataFrame) -> DataFrame:
    """Format each row as a tuple in the ``value`` column: structs in parentheses, arrays in square brackets."""
    return df.select(
        text.format_nested(F.struct(*df.columns), df.schema).alias("value")
    )


def read_adjacency_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved adjacency lists as ``id`` and ``line``."""
    line = F.col("value")
    vertex_id = F.split_part(
        line, F.lit(text.ARROW), F.when(line.startswith("("), 2).otherwise(1)
    )
    return spark.read.text(folder).select(
        vertex_id.cast("long").alias("id"), line.alias("line")
    )


def read_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved ranks as ``id`` and ``rank``."""
    line = F.col("value")
    return spark.read.text(folder).select(
        text.parse_leading_id(line).alias("id"),
        text.parse_last_number(line).alias("rank"),
    )


def read_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved recommendations as ``id`` and an array of ``(candidate, n_mutual, mutual)`` structs."""

    def parse_entry(entry: Column) -> Column:
        n_mutual = F.substring_index(F.substring_index(entry, ",", 2), ",", -1).cast(
            "long"
        )
        return named_struct(
            candidate=text.parse_leading_id(entry),
            n_mutual=n_mutual,
            mutual=text.parse_first_id_list(entry),
        )

    line = F.col("value")
    entries = F.transform(
        F.split(F.substring_index(line, ",[(", -1), r"\),\("), parse_entry
    )
    return spark.read.text(folder).select(
        text.parse_leading_id(line).alias("id"), entries.alias("recommendations")
    )


def read_triangle_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved triangles as ``vertices`` and ``weight``."""
    line = F.col("value")
    columns = text.parse_first_id_list(line).alias("vertices"), text.parse_last_number(
        line
    ).alias("weight")
    return spark.read.text(folder).select(*columns)
