"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from edgeframe.llm.near_duplicates import (
    ChosenPathConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from edgeframe.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicates
from tests.comparing import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    fetch_sql_rows,
    with_conflicting_columns,
    words,
)


def brute_force_near_duplicates(texts):
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            groups[a] != groups[b]
            and shingles[a]
            and 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
        ):
            min_group, max_group = sorted((groups[a], groups[b]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, doc_id == group, 1)
        for doc_id, group in enumerate(groups)
    ]


def apply_random_edits(tokens, n_edits, seed):
    rng, edited = random.Random(seed), list(tokens)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


def test_sample_matches_reference_sql(spark, larger_sample_dir):
    assert_rows(
        near_duplicates(spark, larger_sample_dir),
        fetch_sql_rows(NEAR_DUPLICATE_GROUPS_SQL, larger_sample_dir),
    )


def test_handles_large_groups_chains_and_shared_passages_with_small_leaf_size(
    spark, without_broadcasts
):
    original = words(100, "original")
    chain = words(400, "chain")
    corpus = [
        *(apply_random_edits(original, 1 + seed % 3, seed) for seed in range(120)),
        *(
            apply_random_edits(original[:78] + words(22, "rival"), 1, seed)
            for seed in range(50)
        ),
        *(chain[start : start + 74] for start in (0, 10, 20, 30, 41, 51)),
        *(words(30, "shared") + words(40, seed) for seed in range(80)),
        *([words(9, "copied")] * 100),
    ]
    random.Random(0).shuffle(corpus)
    texts = [" ".join(tokens) for tokens in corpus]
    groups = near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), ChosenPathConfig(leaf_size=32)
    )
    assert_rows(groups, brute_force_near_duplicates(texts))


def test_groups_long_near_duplicates_compared_in_chunks(spark):
    original = words(130_000, "long original")
    texts = [
        " ".join(apply_random_edits(original, 600 * bool(doc_id), doc_id))
        for doc_id in range(8)
    ]
    groups = near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    assert_rows(
        groups.select("doc_id", "component_id"), [(doc_id, 0) for doc_id in range(8)]
    )


def test_handles_edge_case_rows(spark):
    retained_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (21, ""),
        (22, "Two words"),
        (23, "É"),
        (24, "é"),
        (None, "x"),
    ]
    duplicate_rows = [
        (3, "x"),
        (30, "two\tWORDS\n"),
        (31, "ha " * 9),
        (32, LONG_TEXT + " more"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, retained_rows + duplicate_rows),
        "id",
        "kept",
        "node",
        "summary",
    )
    assert_rows(
        drop_near_duplicates(docs), [(*row, *["extra"] * 4) for row in retained_rows]
    )


def test_repeated_doc_id_links_groups_through_all_of_its_texts(spark):
    duplicate_text = " ".join(words(60, "copied"))
    other_text = " ".join(words(60, "other"))
    rows = [
        (1, duplicate_text),
        (2, duplicate_text),
        *[(2, other_text)] * 2_000,
        (3, f"{other_text} more"),
    ]
    expected = [(1, 56, 1, True, 1), (2, 56, 1, False, 2_001), (3, 57, 1, False, 1)]
    assert_rows(near_duplicate_groups(make_documents_df(spark, rows)), expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_config_scales_tree_count_and_validates_threshold():
    assert (
        ChosenPathConfig(recall=0.9).n_trees
        < ChosenPathConfig().n_trees
        < ChosenPathConfig(threshold=0.6).n_trees
    )
    with pytest.raises(ValueError, match="threshold"):
        ChosenPathConfig(threshold=0.4)
