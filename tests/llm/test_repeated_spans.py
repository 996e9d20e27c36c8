"""Tests for sentence span deduplication against a brute-force reference implementation."""

import random
import re

from edgeframe.llm.queries import texts_without_repeats
from edgeframe.llm.repeated_spans import SpanConfig, remove_repeated_spans
from tests.comparing import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    words,
)


def brute_force_deduplicate_spans(rows, config=SpanConfig()):
    """Yield (doc_id, deduplicated text, removed sentence count, total sentence count), normalizing whitespace."""

    def meets_min_length(span_sentences):
        n_words = sum(map(len, span_sentences))
        return (
            n_words >= config.enough_words
            or len(span_sentences) >= config.sentences
            and n_words >= config.min_words
        )

    seen = set()
    for doc_id, text in sorted(rows):
        parts = re.split(rb"""\n|(?<=[.!?])\s|(?<=[.!?]["')\]])\s""", text.encode())
        sentences = [part.split() for part in parts if part.split()]
        n_sentences, spans, removed_indices = len(sentences), set(), set()
        for i in range(n_sentences):
            forward = ((i, end + 1) for end in range(i, n_sentences))
            backward = ((j, i + 1) for j in range(i, -1, -1))
            for candidates in (forward, backward):
                spans.add(
                    next(
                        (
                            span
                            for span in candidates
                            if meets_min_length(sentences[slice(*span)])
                        ),
                        None,
                    )
                )
        for start, stop in sorted(spans - {None}):
            key = b" ".join(
                word.lower() for sentence in sentences[start:stop] for word in sentence
            )
            removed_indices |= set(range(start, stop)) if key in seen else set()
            seen.add(key)
        remaining_words = [
            word
            for index, sentence in enumerate(sentences)
            if index not in removed_indices
            for word in sentence
        ]
        yield doc_id, b" ".join(remaining_words).decode(), len(
            removed_indices
        ), n_sentences


def by_words(result_df):
    rows = result_df.select("doc_id", "text", "n_removed", "n_sentences").collect()
    return [
        (doc_id, b" ".join(text.encode().split()).decode(), *counts)
        for doc_id, text, *counts in rows
    ]


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = list(
        brute_force_deduplicate_spans(
            read_rows(sample_dir, "documents", "doc_id", "text")
        )
    )
    assert any(row[2] for row in expected)
    assert_rows(by_words(texts_without_repeats(spark, sample_dir)), expected)


def test_matches_brute_force_with_reordered_sentences_and_shared_passage(
    spark, without_broadcasts
):
    rng = random.Random(0)
    config = SpanConfig(min_words=5, enough_words=12)
    endings = {1: ".", 2: "!", 3: '?"', 5: "\n", 13: "."}
    sentence_pool = [
        " ".join(words(length, length)) + ending for length, ending in endings.items()
    ]
    rows = [
        (
            doc_id,
            " ".join(
                [*rng.choices(sentence_pool, k=doc_id % 9), generate_text(24, "all")]
            ),
        )
        for doc_id in range(120)
    ]
    assert_rows(
        by_words(remove_repeated_spans(make_documents_df(spark, rows), config)),
        brute_force_deduplicate_spans(rows, config),
    )


def test_span_removal_preserves_layout(spark):
    passage = generate_text(32, "passage")
    templates = [
        "{}",
        "One. {}\nTwo.",
        "Three.\n{} Four.",
        "{}\n\nFive.",
        "Six.\n{}",
        "{}",
    ]
    docs_df = make_documents_df(
        spark, enumerate(template.format(passage) for template in templates)
    )
    expected = [passage, "One.\nTwo.", "Three.\nFour.", "Five.", "Six.", ""]
    assert_rows(
        remove_repeated_spans(docs_df).select("doc_id", "text"), enumerate(expected)
    )


def test_handles_edge_case_rows(spark):
    passage = generate_text(32, "passage")
    unchanged_rows = [*enumerate(EDGE_CASE_TEXTS), (20, passage), (20, passage)]
    rows = [
        *unchanged_rows,
        (None, f"{passage} Between. {passage}"),
        (21, f"New. {LONG_TEXT}"),
    ]
    deduplicated_df = remove_repeated_spans(
        with_conflicting_columns(
            make_documents_df(spark, rows), "spans", "span", "n_removed"
        )
    )
    expected = [*unchanged_rows, (None, f"{passage} Between."), (21, "New.")]
    assert_rows(
        deduplicated_df.drop("n_removed", "n_sentences"),
        [(*row, "extra", "extra") for row in expected],
    )
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []
