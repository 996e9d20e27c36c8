"""Sentence-level deduplication of passages repeated within a document or across the corpus.

A sliding window over each document's sentences produces spans, which are hashed. The hashes are joined across the
corpus to find the first document containing each span; this shuffles only hashes, never span text. A sentence is
removed if it belongs to any occurrence of a span other than the first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.llm import batches
from edgeframe.llm.hashing import GOLDEN_GAMMA, hash_words, rolling_hashes
from edgeframe.support.scratch import cleanup_scratch_tables, materialize
from edgeframe.support.settings import get_hot_key_row_threshold
from edgeframe.support.skew import select_hot_keys, salted_join

_IS_SENTENCE_TERMINATOR = batches.byte_lookup_table(b".!?")
_IS_CLOSING_PUNCTUATION = batches.byte_lookup_table(b"\"')]")
_RESULT_COLUMNS = {"text": "string", "n_sentences": "bigint", "n_removed": "bigint"}


@dataclass(frozen=True)
class SpanConfig:
    """Span size thresholds. A span is a minimal run of at least ``sentences`` sentences and ``min_words`` words.

    The word minimum avoids chance matches on short runs. Fewer sentences qualify if they reach ``enough_words`` words.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30

    def shortest_from(self, word_bounds: np.ndarray) -> np.ndarray:
        """Return the exclusive end index, in sentences, of the shortest span starting at each sentence."""

        def find_stops(n_words: int) -> np.ndarray:
            return np.searchsorted(word_bounds, word_bounds[:-1] + n_words)

        sentence_stops = np.arange(len(word_bounds) - 1) + self.sentences
        return np.minimum(
            np.maximum(sentence_stops, find_stops(self.min_words)),
            find_stops(self.enough_words),
        )


@cleanup_scratch_tables
def remove_repeated_spans(
    docs: DataFrame, shape: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove repeated passages from ``text``, and add ``n_sentences`` (before removal) and ``n_removed``.

    The first occurrence, by ``doc_id`` and then by position, is kept. A sentence ends at a line break or at a word
    ending in ``.``, ``!`` or ``?``. Spans are compared word by word, ignoring whitespace and ASCII case.

    All rows and other columns are preserved; existing ``n_sentences`` and ``n_removed`` columns are replaced. Null,
    empty and duplicate-free texts are returned unchanged, and long texts are not truncated. Rows with the same id are
    not deduplicated against each other. A row with a null id is only deduplicated within its own text. Empty input
    produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    spans = materialize(
        texts.mapInArrow(
            partial(_distinct_spans, shape), "doc_id bigint, span bigint, check int"
        )
    )
    by_span = spans.groupBy("span", F.col("check").alias("owner_check"))
    stats = by_span.agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        F.count("*").alias("n_docs"),
    )
    shared_spans = materialize(
        stats.filter(F.col("first") < F.col("last")).drop("last")
    )
    is_duplicate = (F.col("check") == F.col("owner_check")) & (
        F.col("doc_id") > F.col("first")
    )
    hot_keys = select_hot_keys(
        shared_spans.select("span", "n_docs"),
        get_hot_key_row_threshold(docs.sparkSession),
    )
    duplicates = salted_join(
        spans, shared_spans.drop("n_docs"), ["span"], hot_keys
    ).filter(is_duplicate)
    seen = materialize(
        duplicates.groupBy("doc_id").agg(F.collect_set("span").alias("spans"))
    )

    dedup = batches.batched_text_udf(
        partial(_remove_spans, shape), ", ".join(map(" ".join, _RESULT_COLUMNS.items()))
    )
    joined = docs.join(seen, docs["doc_id"] == seen["doc_id"], "left")
    result = dedup(docs["text"], seen["spans"])
    return joined.withColumns({name: result[name] for name in _RESULT_COLUMNS}).drop(
        seen["doc_id"], seen["spans"]
    )


class _Sentences:
    """Sentence boundaries and spans for a batch of texts, ordered by position."""

    def __init__(self, texts: pa.Array, shape: SpanConfig) -> None:
        self.data, self.text_bounds = batches.utf8_bytes(texts)
        self.words = words = hash_words(texts)
        last_byte_pos = words.ends - 1
        last_byte_pos -= _IS_CLOSING_PUNCTUATION[self.data[last_byte_pos]] & (
            last_byte_pos > words.starts
        )
        is_sentence_start = np.concatenate(
            [[True], _IS_SENTENCE_TERMINATOR[self.data[last_byte_pos]]]
        )
        is_sentence_start[
            np.searchsorted(words.starts, np.flatnonzero(self.data == ord("\n")))
        ] = True
        is_sentence_start[words.bounds] = True
        self.word_bounds = np.flatnonzero(is_sentence_start)
        self.bounds = np.searchsorted(self.word_bounds, words.bounds)
        self.text_of = batches.offsets_to_row_indices(self.bounds)
        self.firsts, self.stops = self._spans(shape)
        self.span_bounds = np.searchsorted(self.firsts, self.bounds)

    def _spans(self, shape: SpanConfig) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest spans starting and ending at each sentence, to cover both ends of a repeated passage."""
        count = len(self.text_of)
        indices = np.arange(count)
        starts = np.concatenate(
            [indices, count - shape.shortest_from(-self.word_bounds[::-1])[::-1]]
        )
        stops = np.concatenate([shape.shortest_from(self.word_bounds), indices + 1])
        row_indices = np.tile(self.text_of, 2)
        within_text = (starts >= self.bounds[row_indices]) & (
            stops <= self.bounds[row_indices + 1]
        )
        span_keys = np.sort((starts * (count + 1) + stops)[within_text])
        return np.divmod(span_keys[np.diff(span_keys, prepend=-1) > 0], count + 1)

    def span_hashes(self, **options: int) -> np.ndarray:
        starts = self.word_bounds[self.firsts]
        stops = self.word_bounds[self.stops]
        return rolling_hashes(self.words.hashes, starts, stops, **options).view(
            np.int64
        )

    def without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return the texts without the sentences in ``remove_mask``, keeping a line break between remaining lines."""
        same_run = remove_mask[1:] & remove_mask[:-1] & (np.diff(self.text_of) == 0)
        starts = np.flatnonzero(remove_mask & ~np.concatenate([[False], same_run]))
        stops = np.flatnonzero(remove_mask & ~np.concatenate([same_run, [False]])) + 1
        words = self.words
        keep_mask = np.ones(len(self.data), bool)
        lengths = np.diff(self.text_bounds)
        for row, start_word, stop_word in zip(
            self.text_of[starts], self.word_bounds[starts], self.word_bounds[stops]
        ):
            at_text_start = start_word == words.bounds[row]
            at_text_end = stop_word == words.bounds[row + 1]
            prev_end = (
                self.text_bounds[row] if at_text_start else words.ends[start_word - 1]
            )
            next_start = (
                self.text_bounds[row + 1] if at_text_end else words.starts[stop_word]
            )
            start = words.starts[start_word]
            end = words.ends[stop_word - 1]
            at_line_end = at_text_end or ord("\n") in self.data[end:next_start]
            start, end = (
                (prev_end, end)
                if at_line_end and not at_text_start
                else (start, next_start)
            )
            keep_mask[start:end] = False
            lengths[row] -= end - start
        return batches.binary_array(
            self.data[keep_mask], batches.lengths_to_offsets(lengths)
        ).view(pa.string())


def _distinct_spans(
    shape: SpanConfig, partition: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct span hashes. At 96 bits, collisions are unlikely even for trillions of spans."""
    for batch in partition:
        for rows in batches.slice_texts(batch["text"]):
            sentences = _Sentences(batch["text"][rows], shape)
            spans = {
                "doc_id": batch["doc_id"][rows].take(
                    sentences.text_of[sentences.firsts]
                ),
                "span": sentences.span_hashes(),
                "check": sentences.span_hashes(base=GOLDEN_GAMMA).astype(np.int32),
            }
            yield pa.record_batch(spans).filter(
                ~_flag_duplicates(spans["span"], sentences.span_bounds)
            )


def _flag_duplicates(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur earlier in the same row."""
    keys = values.view(np.uint64) + batches.offsets_to_row_indices(bounds).view(
        np.uint64
    )
    # Dictionary codes are assigned in order of first occurrence.
    codes = pc.dictionary_encode(keys).indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _remove_spans(
    shape: SpanConfig, texts: pa.Array, seen_hashes: pa.Array
) -> pa.StructArray:
    sentences = _Sentences(texts, shape)
    hashes = sentences.span_hashes()
    repeated = _flag_duplicates(hashes, sentences.span_bounds)
    for (start, stop), seen in zip(
        pairwise(sentences.span_bounds.tolist()), seen_hashes
    ):
        if seen.is_valid:
            repeated[start:stop] |= np.asarray(
                pc.is_in(hashes[start:stop], seen.values)
            )

    n_bounds = len(sentences.word_bounds)
    n_starts, n_stops = (
        np.bincount(idx[repeated], minlength=n_bounds)
        for idx in (sentences.firsts, sentences.stops)
    )
    remove_mask = np.cumsum(n_starts - n_stops)[:-1] > 0
    return batches.struct_array(
        text=pc.if_else(texts.is_valid(), sentences.without(remove_mask), None),
        n_sentences=np.diff(sentences.bounds),
        n_removed=batches.count_per_row(remove_mask, sentences.bounds),
    )
