"""Tests for the quality classifier: held-out accuracy, text statistics, kernel features and calibration."""

import numpy as np
import pyarrow as pa
import pytest

from edgeframe.llm.calibration import fit_isotonic
from edgeframe.llm.quality import (
    STATISTICS,
    FourierFeatures,
    fit_quality_model,
    with_statistics,
)
from edgeframe.llm.queries import quality_scores
from edgeframe.support.frames import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return create_dataframe(spark, rows, "doc_id bigint, label int")


def test_held_out_accuracy_on_sample_data(spark, larger_sample_dir):
    rows_by_id = {
        row.doc_id: row for row in quality_scores(spark, larger_sample_dir).collect()
    }
    labels = read_rows(larger_sample_dir, "labels", "doc_id", "quality")
    y_true, scores = np.array(
        [
            (quality, rows_by_id[doc_id].score)
            for doc_id, quality in labels
            if rows_by_id[doc_id].held_out
        ]
    ).T
    assert all(row.predicted == (row.score >= 0.5) for row in rows_by_id.values())
    assert (y_true == (scores >= 0.5)).mean() >= 0.97 and np.mean(
        (y_true - scores) ** 2
    ) <= 0.02


def test_statistics_for_short_and_null_texts(spark):
    text_row, null_row = with_statistics(
        make_documents_df(spark, [(1, "Go go GO!\nroom 42."), (2, None)])
    ).collect()
    expected = [
        np.log(6),
        np.log(3.8),
        0.8,
        0.8,
        1.0,
        0.2,
        3 / 18,
        2 / 18,
        1 / 18,
        1 / 18,
        0,
        1 / 18,
    ]
    assert text_row.statistics == pytest.approx(expected) and null_row.statistics == [
        0
    ] * len(STATISTICS)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    frequencies = rng.normal(size=(2, 20_000))
    phases = rng.uniform(0, 2 * np.pi, 20_000)
    feature_map = FourierFeatures(np.zeros(2), np.ones(2), frequencies, phases)
    features_a, features_b = feature_map(pa.array([[0.0, 0.5], [1.0, 0.0]]))[:, :-1]
    assert features_a @ features_b == pytest.approx(np.exp(-1.25 / 2), abs=0.02)


def test_isotonic_fit_pools_adjacent_violators():
    _, fitted = fit_isotonic(
        np.arange(5.0), np.array([2.0, 2, 1, 1, 2]), np.array([0.0, 1, 1, 0, 2])
    )
    assert fitted.tolist() == [0, 0.5, 0.5, 0.5, 1]


def test_learns_non_monotonic_effect_of_document_length(spark):
    lengths = [(8, 80, 800)[doc_id % 3] + doc_id // 30 for doc_id in range(300)]
    docs_df = with_statistics(
        make_documents_df(
            spark,
            [
                (doc_id, generate_text(length, doc_id))
                for doc_id, length in enumerate(lengths)
            ],
        )
    )
    model = fit_quality_model(
        docs_df,
        make_labels_df(
            spark, [(doc_id, int(doc_id % 3 == 1)) for doc_id in range(0, 300, 2)]
        ),
    )
    assert all(
        row.predicted == (row.doc_id % 3 == 1) for row in model.score(docs_df).collect()
    )


@pytest.mark.parametrize(
    ("known", "score"),
    [([], 0.5), ([(0, 1), (3, 1), (3, 1), (None, 0), (4, None), (5, 9)], 1.0)],
)
def test_handles_edge_case_rows_and_insufficient_labels(spark, known, score):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id")]
    docs_df = with_statistics(
        with_conflicting_columns(
            make_documents_df(spark, rows), "statistics", "label", "score", "fold"
        )
    )
    model = fit_quality_model(docs_df, make_labels_df(spark, known))
    assert [(row.score, row.label) for row in model.score(docs_df).collect()] == [
        (score, "extra")
    ] * len(rows)


def test_handles_empty_input(spark):
    docs_df = with_statistics(make_documents_df(spark, []))
    assert (
        fit_quality_model(docs_df, make_labels_df(spark, [(1, 1)]))
        .score(docs_df)
        .collect()
        == []
    )
