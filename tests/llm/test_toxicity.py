"""Tests for the label model on simulated votes and the toxicity classifier on held-out labels. All insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from edgeframe.llm.label_model import fit_label_model
from edgeframe.llm.queries import toxicity_scores
from edgeframe.llm.toxicity import fit_toxicity_model
from edgeframe.llm.voters import apply_voters, normalize_texts, standard_voters
from edgeframe.support.frames import create_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


def test_label_model_recovers_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.2
    true_positive_rates, false_positive_rates = np.array(
        [[0.8, 0.7, 0.6, 0.5, 0.7, 0.6, 0], [0.02, 0.05, 0.01, 0.03, 0.02, 0.15, 0]]
    )
    votes = rng.random((len(y_true), 7)) < np.where(
        y_true[:, None], true_positive_rates, false_positive_rates
    )
    votes[:, 6] = votes[:, 5] ^ (rng.random(len(y_true)) < 0.02)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), np.ones(7, bool)
    )
    assert model.base_rate == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[vote_mask].mean() for vote_mask in votes.T], abs=0.04
    )
    assert model.parents[6] == 5 or model.parents[5] == 6
    assert model.posterior(
        np.array([[0, 0, 0, 0, 0, 1, 1], [1, 0, 1, 0, 0, 0, 0]], bool)
    ).round().tolist() == [0, 1]


def test_voters_match_whole_words():
    voters = standard_voters(["grob*"])
    texts = pa.array(
        ["You’re an IDIOT, idiot!", "trashcan grob", "«groblik»", None, "f*ck, please"]
    )
    matched_voters = [
        {voters[i].name for i in np.flatnonzero(row)}
        for row in apply_voters(voters, texts, normalize_texts(texts))
    ]
    assert matched_voters == [
        {"stupidity", "abuse", "repeated_abuse", "dense_abuse", "name_calling"},
        set(),
        {"learned_0", "abuse"},
        set(),
        {"masked_profanity", "courtesy"},
    ]


def test_held_out_accuracy_on_sample_data(spark, larger_sample_dir):
    rows_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, larger_sample_dir).collect()
    }
    labels = read_rows(larger_sample_dir, "labels", "doc_id", "toxic")
    held_out = [
        (toxic, rows_by_id[doc_id].predicted)
        for doc_id, toxic in labels
        if rows_by_id[doc_id].held_out
    ]
    y_true, y_pred = np.array(held_out).T
    assert len(rows_by_id) == len(read_rows(larger_sample_dir, "documents", "doc_id"))
    assert (y_true == y_pred).mean() >= 0.92 and y_pred[y_true == 1].mean() >= 0.6


def test_learns_out_of_lexicon_stems_from_labels(spark):
    def make_text(doc_id):
        return generate_text(60, doc_id) + (
            f" wrox{doc_id}a, wrox{doc_id}b!" if doc_id % 5 == 0 else ""
        )

    docs_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)]
    )
    valid_labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    edge_case_labels = [(0, 1), (None, 1), (201, None), (202, 7), (999, 1)]
    labels_df = create_dataframe(
        spark, valid_labels + edge_case_labels, "doc_id bigint, label int"
    )
    non_toxic_df = fit_toxicity_model(docs_df, labels_df, sample_rows=150).drop_toxic(
        docs_df
    )
    assert {row.doc_id for row in non_toxic_df.collect()} == {
        doc_id for doc_id in range(400) if doc_id % 5
    }


def test_handles_edge_case_rows_without_labels(spark):
    insult = " You are a pathetic idiot, scum."
    toxic_rows = [(None, insult), (30, insult), (30, insult), (31, LONG_TEXT + insult)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS), *toxic_rows]),
        "label",
        "score",
        "predicted",
        "bits",
    )
    rows = fit_toxicity_model(docs_df).score(docs_df).collect()
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [1] * len(
        toxic_rows
    )
    assert (
        all(0 <= row.score <= 1 and row.label == "extra" for row in rows)
        and rows[0].score == rows[1].score
    )


def test_model_fitted_on_empty_input_falls_back_to_voters(spark):
    model = fit_toxicity_model(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).collect() == []
    scored_df = model.score(
        make_documents_df(spark, [(1, "Thank you."), (2, "Shut up, you stupid loser.")])
    )
    assert [row.predicted for row in scored_df.collect()] == [0, 1]
