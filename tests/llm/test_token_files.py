"""Tests for token files against a reference that tokenizes each document individually."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from edgeframe.llm.queries import WORD_TOKENIZER, token_file_checksums
from edgeframe.llm.tables import tokenizer_file
from edgeframe.llm.token_files import read_token_files, write_token_files
from edgeframe.llm.word_encoding import TextEncoder
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_rows,
    with_conflicting_columns,
)

WORD_PATH = tokenizer_file(WORD_TOKENIZER)
EDGE_CASE_FRAGMENTS = [
    *"aZ9 .,!')^\n\x0b\x1c\x85\u00a0\u0301\u030aİΣé",
    "'S",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(WORD_PATH)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(WORD_PATH).read_text(encoding="utf-8"), end_id=1)


def tokenize_sequentially(tokenizer, rows, end_id=1):
    offset = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        yield doc_id, offset, len(token_ids), token_ids
        offset += len(token_ids)


@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    assert encoder.by_words
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [row[-1] for row in tokenize_sequentially(tokenizer, enumerate(texts))]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_checksums_match_reference_on_sample_data(spark, sample_dir, tokenizer):
    encoded = tokenize_sequentially(
        tokenizer, read_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (*metadata, zlib.crc32(np.array(token_ids, "<u4")))
        for *metadata, token_ids in encoded
    ]
    assert_rows(token_file_checksums(spark, sample_dir), expected)


def test_handles_edge_case_rows_and_partial_files_from_failed_task(
    spark, tmp_path, tokenizer
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, "b"),
        (-5, "a"),
        (-5, "a"),
        (None, "no id"),
        (2**62, "last"),
    ]
    output_dir = tmp_path / "with spacé"
    write_token_files(
        with_conflicting_columns(make_documents_df(spark, rows), "shard", "start"),
        str(output_dir),
        WORD_PATH,
        1,
        n_shards=3,
    )
    (output_dir / "from-0-unfinished.tokens").write_bytes(b"\x01")
    assert_rows(
        read_token_files(spark, str(output_dir)), tokenize_sequentially(tokenizer, rows)
    )
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, rows), str(output_dir), WORD_PATH, 1)


def test_numpy_memmap_reads_files_from_whitespace_preserving_tokenizer(spark, tmp_path):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    rows = [(2, "Second  one."), (1, " First\n")]
    (shard_info,) = write_token_files(
        make_documents_df(spark, rows),
        str(tmp_path),
        tokenizer_path,
        70_000,
        n_shards=1,
    ).collect()
    tokens = np.memmap(tmp_path / f"{shard_info.shard}.tokens", "<u4", "r")
    offsets = np.memmap(tmp_path / f"{shard_info.shard}.offsets", "<u8", "r")
    expected = [
        row[-1]
        for row in tokenize_sequentially(
            Tokenizer.from_file(tokenizer_path), rows, 70_000
        )
    ]
    assert [
        tokens[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


def test_handles_empty_input(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), WORD_PATH, 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
