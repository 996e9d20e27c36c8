"""Read and write edge-list text files: one ``src<TAB>dst`` per line, with ``#`` comment lines.

A line is an edge if its first two fields are 64-bit integers, with an optional sign and no padding; additional
fields are ignored. Any line that is neither an edge nor a comment is malformed, including empty lines.

A line copied from another file may record its origin in a trailing field, ``#from <line number> <URL-encoded name>``.
This field is stripped from the line text on read.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.functions import text
from edgeframe.functions.pairs import explode_structs, named_struct
from edgeframe.sources.results import write_result
from edgeframe.sources.tables import FILES_PER_BATCH, overwrite_table
from edgeframe.support.filesystem import exists
from edgeframe.support.frames import union_all
from edgeframe.support.ordering import with_offsets
from edgeframe.support.scratch import (
    ScratchTable,
    cleanup_scratch_tables,
    materialize,
    scratch_scope,
)

log = logging.getLogger(__name__)

# Expected prefix of edge-list file names, e.g. "soc-crawl.txt". Enforced only in strict mode.
FILE_NAME_PREFIX = "soc"

EDGE = "edge"
COMMENT = "comment"
MALFORMED = "malformed"

_ORIGIN_MARKER = "\t#from "
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_ROW_NUMBER_BITS = 33


class EdgeListError(ValueError):
    """Raised when edge-list input fails validation."""


@dataclass(frozen=True)
class EdgeList:
    """The result of parsing edge-list files. The three counts sum to the total number of lines."""

    edges: DataFrame
    malformed: DataFrame
    n_edges: int
    n_comments: int
    n_malformed: int


def _is_kind(kind: str) -> Column:
    return F.col("kind") == kind


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and add ``kind``, ``src`` and ``dst``. The endpoints are null for non-edge lines."""
    line = F.col("line_text")
    ids = named_struct(
        src=text.parse_id_field(line, 1), dst=text.parse_id_field(line, 2)
    )
    parsed = lines.select(
        "*", explode_structs(F.when(text.starts_with_two_integers(line), ids))
    )
    is_edge = F.col("src").isNotNull() & F.col("dst").isNotNull()
    kind = (
        F.when(is_edge, EDGE).when(text.is_comment(line), COMMENT).otherwise(MALFORMED)
    )
    endpoint_cols = {
        name: F.when(_is_kind(EDGE), F.col(name)) for name in ("src", "dst")
    }
    return parsed.withColumn("kind", kind).withColumns(endpoint_cols)


def drop_parsed_text(classified: DataFrame) -> DataFrame:
    """Set ``file_name`` and ``line_text`` to null on all but malformed lines to reduce the table size."""
    masked_cols = {
        name: F.when(_is_kind(MALFORMED), F.col(name))
        for name in ("file_name", "line_text")
    }
    return classified.withColumns(masked_cols)


def parse_edges(lines: DataFrame) -> DataFrame:
    """Filter to valid edge lines and replace ``line_text`` with the parsed ``src`` and ``dst``."""
    line = F.col("line_text")
    candidates = lines.filter(text.starts_with_two_integers(line))
    parsed = candidates.withColumns(
        {"src": text.parse_id_field(line, 1), "dst": text.parse_id_field(line, 2)}
    )
    return parsed.dropna(subset=["src", "dst"]).drop("line_text")


def _with_source_metadata(raw_lines: DataFrame, *extra_cols: Column) -> DataFrame:
    line = F.col("value")
    origin = F.when(
        line.contains(_ORIGIN_MARKER),
        F.regexp_substr(line, F.lit(rf"{_ORIGIN_MARKER}-?\d+ \S*\z")),
    )
    line_no, encoded_name = (
        F.split_part(F.col("origin"), F.lit(" "), F.lit(field)) for field in (2, 3)
    )
    line_text = F.when(F.isnull("origin"), line).otherwise(
        F.left(line, F.length(line) - F.length("origin"))
    )
    return raw_lines.withColumn("origin", origin).select(
        F.coalesce(F.try_url_decode(encoded_name), "_metadata.file_name").alias(
            "file_name"
        ),
        line_no.try_cast("long").alias("line_no"),
        line_text.alias("line_text"),
        *extra_cols,
    )


def _read_text_files(spark: SparkSession, path: str) -> DataFrame:
    if not path or not exists(spark, path):
        raise FileNotFoundError(f"No edge list at {path!r}")
    return spark.read.text(path, recursiveFileLookup=True)


def _maybe_repartition(lines: DataFrame, partitions: int) -> DataFrame:
    if partitions < 0:
        raise ValueError(f"partitions must be 0 (default) or more, not {partitions}")
    return lines.repartition(partitions) if partitions else lines


def read_lines(spark: SparkSession, path: str, partitions: int = 0) -> DataFrame:
    """Read a file, folder or glob as ``file_name``, ``line_no`` (from the origin field, if any) and ``line_text``."""
    return _maybe_repartition(
        _with_source_metadata(_read_text_files(spark, path)), partitions
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from files arriving in ``folder``, with the same schema as ``read_lines``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _with_source_metadata(reader.text(folder, recursiveFileLookup=True))


def read_edge_list(
    spark: SparkSession, path: str, partitions: int = 0, strict: bool = False
) -> EdgeList:
    """Parse edge-list files in a single scan, preserving duplicate edges and self-loops.

    ``partitions`` is the number of tasks that parse and store the lines, or 0 to use the input splits. Malformed
    lines are counted and returned separately. With ``strict`` they raise ``EdgeListError``, as does a file name
    without the 'soc' prefix, unless ``path`` is a folder whose name has that prefix.
    """
    lines = classify_lines(read_lines(spark, path, partitions).drop("line_no"))
    if strict:
        _check_file_names(spark, path)
    counts = {kind: F.count_if(_is_kind(kind)) for kind in (EDGE, COMMENT, MALFORMED)}
    parsed = ScratchTable(drop_parsed_text(lines), **counts)
    n_edges, n_comments, n_malformed = (parsed.metrics[kind] for kind in counts)
    level = logging.WARNING if n_malformed else logging.INFO
    log.log(
        level,
        "%s: %d edges, %d comments, %d malformed lines",
        path,
        n_edges,
        n_comments,
        n_malformed,
    )

    malformed = parsed.rows.filter(_is_kind(MALFORMED)).select("file_name", "line_text")
    if strict and n_malformed:
        example = malformed.first()
        raise EdgeListError(
            f"{n_malformed} malformed lines, such as {example.line_text!r} in {example.file_name}"
        )
    edges = parsed.rows.filter(F.col("src").isNotNull()).select("src", "dst")
    return EdgeList(edges, malformed, n_edges, n_comments, n_malformed)


def _check_file_names(spark: SparkSession, path: str) -> None:
    """Raise ``EdgeListError`` unless ``path``, or every file under it, has the expected name prefix. Opens no files."""
    if path.rstrip("/").rpartition("/")[2].startswith(FILE_NAME_PREFIX):
        return
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    misnamed = (
        files.select("path")
        .filter(~F.substring_index("path", "/", -1).startswith(FILE_NAME_PREFIX))
        .first()
    )
    if misnamed:
        raise EdgeListError(
            f"The name of {misnamed.path} does not start with {FILE_NAME_PREFIX!r}"
        )


@scratch_scope()
def load_edge_list(
    spark: SparkSession,
    path: str,
    output: str,
    partitions: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Load edge-list files into the Parquet tables ``<output>/edges`` and ``<output>/quarantine``, overwriting both.

    Returns the saved edge table.
    """
    edge_list = read_edge_list(spark, path, partitions, strict)
    overwrite_table(edge_list.malformed, f"{output}/quarantine")
    return overwrite_table(edge_list.edges, f"{output}/edges")


def write_edge_list(edges: DataFrame, name: str, base: str) -> str:
    """Overwrite ``<base>/<name>`` with edge-list text and return its path. Edges with a null endpoint are dropped."""
    lines = edges.dropna(subset=["src", "dst"]).select(
        text.format_edge_line(F.col("src"), F.col("dst"))
    )
    return write_result(lines, name, base)


@cleanup_scratch_tables
def consolidate_edge_files(
    spark: SparkSession,
    path: str,
    base: str,
    name: str = "soc-merged",
    partitions: int = 0,
) -> DataFrame:
    """Merge edge-list files into ``<base>/<name>``, dropping duplicate edges and self-loops.

    Malformed lines are written to ``<base>/quarantine`` with their ``file_name`` and ``line_no``. Both outputs are
    overwritten. Returns the merged edges, read back in strict mode, with their lineage: ``src``, ``dst``, ``n_files``
    (the number of files containing the edge), and ``first_file`` and ``first_line_no`` (its first occurrence).
    """
    position = named_struct(
        file="_metadata.file_path",
        block="_metadata.file_block_start",
        row=F.monotonically_increasing_id(),
    )
    raw = _maybe_repartition(
        _with_source_metadata(_read_text_files(spark, path), position.alias("place")),
        partitions,
    )
    parsed = materialize(
        classify_lines(raw).withColumn(
            "line_text", F.when(_is_kind(MALFORMED), F.col("line_text"))
        )
    )
    indexed = with_offsets(
        parsed.filter(F.isnull("line_no")).select("*", "place.*"),
        ["file"],
        ["block", "row"],
    )
    lines = union_all(
        parsed.dropna(subset="line_no"),
        indexed.withColumn("line_no", F.col("offset") + 1),
    )

    per_file = (
        lines.filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst", "file_name")
        .min("line_no")
    )
    first_occurrence = F.min(
        named_struct(first_file="file_name", first_line_no="min(line_no)")
    ).alias("first")
    lineage = materialize(
        per_file.groupBy("src", "dst").agg(
            F.count("*").alias("n_files"), first_occurrence
        )
    )
    overwrite_table(
        lines.filter(_is_kind(MALFORMED)).select("file_name", "line_no", "line_text"),
        f"{base}/quarantine",
    )
    saved_edges = read_edge_list(
        spark, write_edge_list(lineage, name, base), strict=True
    ).edges
    return saved_edges.join(lineage, ["src", "dst"]).select(
        "src", "dst", "n_files", "first.*"
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Report each file's line counts, its first malformed line, and whether it passes strict validation."""
    bad_line_no = F.when(_is_kind(MALFORMED), F.col("line_no"))
    file_stats = (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            F.col("file_name").startswith(FILE_NAME_PREFIX).alias("name_ok"),
            F.count_if(_is_kind(COMMENT)).alias("n_comments"),
            F.count_if(_is_kind(EDGE)).alias("n_edges"),
            F.count_if(_is_kind(MALFORMED)).alias("n_malformed"),
            F.min(bad_line_no).alias("first_bad_line_no"),
            F.min_by("line_text", bad_line_no).alias("first_bad_text"),
        )
    )
    return file_stats.withColumn(
        "accepted", F.col("name_ok") & (F.col("n_malformed") == 0)
    )


def write_line_files(lines: DataFrame, folder: str, with_origins: bool = False) -> str:
    """Write ``line_text`` to a new ``folder`` as text files that round-trip unchanged.

    ``with_origins`` appends an origin field that preserves each line's ``file_name`` and ``line_no``.
    """
    line = F.col("line_text")
    if with_origins:
        line = F.concat(
            line,
            F.lit(_ORIGIN_MARKER),
            "line_no",
            F.lit(" "),
            F.url_encode("file_name"),
        )
    # Text readers strip one byte-order mark at the start of a file, so double it if the first line starts with one.
    is_first_line = F.monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS) == 0
    escaped = F.when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK),
        F.concat(F.lit(_BYTE_ORDER_MARK), line),
    )
    lines.select(escaped.otherwise(line)).write.text(folder)
    return folder
