"""Tests for subword segmentation sampling: distribution, reproducibility and round-trip decoding."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from edgeframe.llm.pieces import PieceModel, decode_pieces, encode_pieces
from edgeframe.llm.queries import PIECE_MODEL, sampled_pieces
from edgeframe.llm.tables import tokenizer_file
from edgeframe.support.frames import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

MODEL_PATH = tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="module")
def model():
    return PieceModel(MODEL_PATH)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_PATH)


def segmentations(processor, text):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if piece_id := processor.piece_to_id(text[:length]):
            yield from (
                (piece_id, *suffix_ids)
                for suffix_ids in segmentations(processor, text[length:])
            )


@pytest.mark.parametrize("alpha", [0.0, 0.2, 1.0])
def test_segmentations_are_sampled_in_proportion_to_weight(model, library, alpha):
    weights = {
        ids: math.exp(alpha * model.log_chances[list(ids)].sum())
        for ids in segmentations(library, "▁the▁ré")
    }
    seeds = np.random.default_rng(0).integers(1 << 64, size=40_000, dtype=np.uint64)
    sample_counts = Counter(
        map(
            tuple,
            model.sample(pa.array(["the ré"] * len(seeds)), seeds, alpha).to_pylist(),
        )
    )
    assert sample_counts.keys() <= weights.keys()
    for ids, weight in weights.items():
        assert sample_counts[ids] / len(seeds) == pytest.approx(
            weight / sum(weights.values()), abs=0.008
        )


@given(st.lists(st.none() | st.text() | st.text(" ▁\nthe"), min_size=1, max_size=5))
@settings(deadline=None)
def test_arbitrary_text_round_trips(model, library, texts):
    ids = model.sample(
        pa.array(texts, pa.string()), np.arange(len(texts), dtype=np.uint64), 0.3
    )
    assert model.spell(ids).cast(pa.string()).to_pylist() == texts
    assert [
        None if piece_ids is None else library.decode(piece_ids)
        for piece_ids in ids.to_pylist()
    ] == texts


def test_sentencepiece_decodes_encoded_sample_data(spark, sample_dir, library):
    rows = sampled_pieces(spark, sample_dir).collect()
    assert all(row.lossless and row.n_pieces == len(row.piece_ids) for row in rows)
    decoded = [(row.doc_id, library.decode(row.piece_ids)) for row in rows]
    assert_rows(decoded, read_rows(sample_dir, "documents", "doc_id", "text"))


def test_sampling_depends_on_key_and_seed_but_not_on_other_rows(spark):
    text = generate_text(200, 1)

    def sample_piece_ids(rows, **options):
        encoded_df = encode_pieces(
            make_documents_df(spark, rows).coalesce(1), MODEL_PATH, **options
        )
        return [row.piece_ids for row in encoded_df.collect()]

    _, baseline_ids, same_key_ids, other_key_ids = sample_piece_ids(
        [(9, generate_text(50, 2)), (1, text), (1, text), (2, text)]
    )
    assert [baseline_ids] == [same_key_ids] == sample_piece_ids([(1, text)])
    assert baseline_ids != other_key_ids and [baseline_ids] != sample_piece_ids(
        [(1, text)], seed=1
    )


def test_edge_case_rows_round_trip(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "x")]
    encoded_df = encode_pieces(
        with_conflicting_columns(
            make_documents_df(spark, rows), "piece_ids", "lossless", "other"
        ),
        MODEL_PATH,
    )
    decoded_df = decode_pieces(encoded_df.drop("text"), MODEL_PATH)
    assert_rows(
        decoded_df.select("doc_id", "text", "lossless", "other"),
        [(*row, True, "extra") for row in rows],
    )
    assert encode_pieces(make_documents_df(spark, []), MODEL_PATH).collect() == []


def test_decode_handles_special_and_invalid_ids(spark, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    encoded_df = create_dataframe(
        spark,
        [([1, word_id, None, -4, 99_999, 2],), ([invalid_byte_id],)],
        "piece_ids array<int>",
    )
    assert_rows(
        decode_pieces(encoded_df, MODEL_PATH).select("text"), [("the",), ("\ufffd",)]
    )
