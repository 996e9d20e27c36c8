"""Tests for detecting copied or re-parameterized benchmark items."""

import re

from edgeframe.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from edgeframe.llm.queries import benchmark_leaks
from edgeframe.support.frames import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

# A synthetic benchmark question.
QUESTION_TEMPLATE = "{} walks {} {} to school and gives {} {} apples. How many apples has {} left after meeting {} again?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", 12, "Alice", "Bob"
)


def make_benchmark_df(spark, rows):
    return create_dataframe(spark, rows, "item_id bigint, text string")


def test_detects_copies_and_consistent_substitutions(spark, without_broadcasts):
    texts = {
        1: f"{generate_text(40, 1)} {BENCHMARK_ITEM} {generate_text(40, 2)}",
        2: BENCHMARK_ITEM.upper().replace(" ", " ,\n"),
        3: QUESTION_TEMPLATE.format(
            "Émile", "4.5", "km", "Priya", "seven", "Émile", "Priya"
        ),
        4: QUESTION_TEMPLATE.format("Émile", 4, "km", "Priya", 7, "Kofi", "Wen"),
        5: BENCHMARK_ITEM[: len(BENCHMARK_ITEM) // 2],
        6: "Carol paints 3 fences and Dan mows 12 lawns. How many hours does Carol work if Dan helps her again?",
    }
    leaks = find_leaks(
        make_documents_df(spark, texts.items()),
        make_benchmark_df(spark, [(7, BENCHMARK_ITEM), (8, generate_text(30, 3))]),
    )
    assert_rows(
        leaks.drop("n_matched"),
        [(1, 7, 1.0, False), (2, 7, 1.0, False), (3, 7, 1.0, True)],
    )


def test_detects_long_excerpts_and_ignores_placeholder_only_matches(spark):
    items = make_benchmark_df(
        spark, [(1, generate_text(200, 1)), (2, "1 2 3 4 5 6 7 8 9 10")]
    )
    docs = make_documents_df(
        spark, [(1, generate_text(24, 1)), (2, "5 9 2 6 11 3 8 4 7 1")]
    )
    assert_rows(find_leaks(docs, items), [(1, 1, 24, 0.12, False)])


def test_sample_flags_agree_with_substring_search(spark, larger_sample_dir):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize_text(text).split()
        for (text,) in read_rows(larger_sample_dir, "benchmark", "text")
    ]
    halves = [
        " ".join(half)
        for item in items
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    flagged = dict(
        benchmark_leaks(spark, larger_sample_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert any(flagged.values())
    for doc_id, text in read_rows(larger_sample_dir, "documents", "doc_id", "text"):
        body = normalize_text(text)
        assert (
            any(" ".join(item) in body for item in items)
            <= flagged[doc_id]
            <= any(half in body for half in halves)
        )


def test_handles_edge_case_rows(spark):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, BENCHMARK_ITEM),
        (20, ",".join("1" * 20_000)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *clean_rows,
                (30, BENCHMARK_ITEM),
                (30, BENCHMARK_ITEM),
                (31, LONG_TEXT + BENCHMARK_ITEM),
            ],
        ),
        "key",
        "item_id",
    )
    items = make_benchmark_df(
        spark,
        [
            (2, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (3, None),
            (4, ""),
            (5, "x"),
            (None, "ha " * 20),
        ],
    )
    assert_rows(
        drop_contaminated(docs, items), [(*row, "extra", "extra") for row in clean_rows]
    )
    flagged = flag_contaminated(docs, items).where("contaminated")
    assert_rows(flagged, [(doc_id, True, 2, 1, 1.0, False) for doc_id in (30, 30, 31)])


def test_handles_empty_inputs_and_uses_no_python_udfs(spark):
    docs = make_documents_df(spark, [(1, BENCHMARK_ITEM)])
    items = make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    assert flag_contaminated(docs.limit(0), items).collect() == []
    assert_rows(
        flag_contaminated(docs, items.limit(0)), [(1, False, 0, None, 0.0, False)]
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        find_leaks(docs, items)._jdf.queryExecution().executedPlan().toString(),
    )
