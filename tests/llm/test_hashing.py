"""Property-based tests that compare the array helpers with pure Python equivalents."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeframe.llm.batches import slice_texts
from edgeframe.llm.hashing import hash_words
from edgeframe.llm.shingles import shingle_sets

TEXT_STRATEGY = (
    st.none() | st.text("aAb é\t\n\x00", max_size=40) | st.text("ab", max_size=30)
)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1, max_size=8)


def split(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    actual = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    assert (
        len(set(zip(expected, actual.hashes, strict=True)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None)
def test_hashed_shingles_preserve_intersection_sizes(texts):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), 2)
    actual = [set(hashes[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    expected = [set(zip(words, words[1:])) or set(words) for words in map(split, texts)]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@given(TEXT_LIST_STRATEGY, st.integers(1, 50))
@settings(deadline=None)
def test_slices_cover_each_text_exactly_once(texts, size):
    assert [
        text
        for batch in slice_texts(pa.array(texts, pa.string()), size)
        for text in texts[batch]
    ] == texts
