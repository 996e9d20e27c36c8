"""Read and write a tokenised corpus as flat binary files that a trainer can memory-map.

A corpus directory contains shards that are range-partitioned by ``doc_id``. All numbers are little-endian.

- ``<shard>.tokens``: concatenated token ids, unsigned 16-bit if the vocabulary fits, otherwise 32-bit.
- ``<shard>.offsets``: unsigned 64-bit token offsets into that file, one per document plus a final end offset.
- ``<shard>.docs``: each document's ``doc_id``, signed 64-bit.
- ``manifest``: a Parquet table of the shards, where ``base`` is the total token count of all preceding shards.

Each task attempt writes under a unique name, and the manifest is written last and lists only successful attempts,
so a failed or duplicated task cannot corrupt the corpus.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.llm import batches
from edgeframe.llm.word_encoding import TextEncoder
from edgeframe.support.filesystem import exists, resolve_hadoop_path
from edgeframe.support.frames import create_dataframe
from edgeframe.support.settings import get_shuffle_partitions

_SHARD_SCHEMA = (
    "shard string, first_doc_id bigint, id_bytes bigint, n_docs bigint, n_tokens bigint"
)
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, base bigint"
# Larger batches have a higher proportion of repeated words, which makes encoding more efficient.
_ENCODE_BATCH_BYTES = 24 * batches.MEGABYTE
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    n_shards: int | None = None,
) -> DataFrame:
    """Encode each ``text`` with a ``tokenizers`` file, append ``end_id``, write the token ids and return the manifest.

    ``path`` must be accessible to all executors and must not already contain a corpus. At most ``n_shards`` shards are
    written, defaulting to the number of shuffle partitions. Texts are not truncated, and a null or empty text encodes
    to just ``end_id``. Rows with the same id are all written, sorted by text. Rows with a null id cannot be ordered
    and are dropped. Other columns are ignored, and empty input produces a corpus with no shards.
    """
    spark = docs.sparkSession
    if exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token files")
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    partitioned = texts.repartitionByRange(
        n_shards or get_shuffle_partitions(spark), "doc_id"
    )
    write = partial(
        _write_shard,
        _qualified_uri(spark, path),
        Path(tokenizer_path).read_text(encoding="utf-8"),
        end_id,
    )
    shard_metadata = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write, _SHARD_SCHEMA
    )

    shards = sorted(shard_metadata.collect(), key=lambda shard: shard.first_doc_id)
    base_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest = create_dataframe(
        spark,
        [(*shard, base) for shard, base in zip(shards, base_offsets)],
        _MANIFEST_SCHEMA,
    )
    manifest.coalesce(1).write.parquet(f"{path}/manifest")
    return manifest


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``, including the end id.

    ``token_ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    partitioned = manifest.repartition(max(manifest.count(), 1))
    return partitioned.mapInArrow(
        partial(_read_shards, _qualified_uri(spark, path), packed), schema
    )


def _qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that tasks resolve it to the same location as Spark."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def _write_shard(
    uri: str, tokenizer_json: str, end_id: int, partition: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(partition, None)
    if first_batch is None:
        return
    encoder = TextEncoder(tokenizer_json, end_id)
    filesystem, directory = FileSystem.from_uri(uri)
    filesystem.create_dir(directory)
    first_doc_id = first_batch["doc_id"][0].as_py()
    shard = f"from-{first_doc_id}-{uuid.uuid4().hex}"
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{directory}/{shard}.{extension}")
            )
            for extension in ("tokens", "offsets", "docs")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in _rebatch(chain([first_batch], partition)):
            ids, bounds = encoder.encode(batch["text"])
            tokens_file.write(ids)
            offsets_file.write((n_tokens + bounds[1:]).astype("<u8"))
            doc_ids_file.write(batch["doc_id"].to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(ids)
    sizes = {
        "id_bytes": encoder.id_type.itemsize,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist(
        [{"shard": shard, "first_doc_id": first_doc_id, **sizes}]
    )


def _rebatch(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``_ENCODE_BATCH_BYTES``, regardless of the input batch size."""
    buffer = []
    for chunk in (
        batch[rows]
        for batch in partition
        for rows in batches.slice_texts(batch["text"])
    ):
        buffer.append(chunk)
        if sum(chunk.nbytes for chunk in buffer) >= _ENCODE_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _read_shards(
    uri: str, packed: bool, partition: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = FileSystem.from_uri(uri)
    # Memory-map local or mounted files; use range reads for object stores.
    open_file = (
        pa.memory_map
        if isinstance(filesystem, LocalFileSystem)
        else filesystem.open_input_file
    )

    def read_array(filename: str, dtype: str, start: int, stop: int) -> np.ndarray:
        itemsize = np.dtype(dtype).itemsize
        with open_file(f"{directory}/{filename}") as file:
            file.seek(start * itemsize)
            return np.frombuffer(file.read_buffer((stop - start) * itemsize), dtype)

    for entry in chain.from_iterable(batch.to_pylist() for batch in partition):
        shard, n_docs = entry["shard"], entry["n_docs"]
        offsets = read_array(f"{shard}.offsets", "<u8", 0, n_docs + 1).astype(np.int64)
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _TOKENS_PER_READ, prepend=-1)
        )
        for start, stop in pairwise([*batch_starts.tolist(), n_docs]):
            ids = read_array(
                f"{shard}.tokens",
                f"<u{entry['id_bytes']}",
                offsets[start],
                offsets[stop],
            ).astype("<u4")
            bounds = offsets[start : stop + 1] - offsets[start]
            token_lists = pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), ids.view("<i4")
            )
            yield pa.record_batch(
                {
                    "doc_id": read_array(f"{shard}.docs", "<i8", start, stop),
                    "start": entry["base"] + offsets[start:stop],
                    "n_tokens": np.diff(bounds),
                    "token_ids": (
                        batches.binary_array(ids, bounds * ids.itemsize)
                        if packed
                        else token_lists
                    ),
                }
            )
