"""Encode texts with the ``tokenizers`` library, deduplicating words first when that yields the same token ids."""

import string
from collections.abc import Iterable
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from edgeframe.llm import batches

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(ord("À"), ord("ÿ") + 1)))
)
_TRAILING_PUNCTUATION = ".,;:!?*#$%&)"

# Lookup table indexed by byte pair. Words end after whitespace, and between a letter or digit and trailing punctuation.
_IS_WORD_BOUNDARY = (
    batches.byte_lookup_table(string.whitespace.encode())[:, None]
    | batches.byte_lookup_table((string.ascii_letters + string.digits).encode())[
        :, None
    ]
    & batches.byte_lookup_table(_TRAILING_PUNCTUATION.encode())
).ravel()

# Texts covering every supported letter and every type of word boundary.
_PROBE_TEXTS = [_LETTERS] + [
    f"{word}{punctuation}{space}{word}'s"
    for word, punctuation, space in product(
        ["The", "ÉTÉ", "a1"],
        ["", *_TRAILING_PUNCTUATION],
        ["", "  ", *string.whitespace],
    )
]


class TextEncoder:
    """Encodes texts without adding the tokenizer's special tokens, and appends ``end_id`` to each.

    A tokenizer that discards whitespace, folds case and splits on punctuation encodes words independently of context.
    This is checked on probe texts; tokenizers that fail the check fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._prepared_letters = {
            ord(letter): self._prepared(letter) for letter in _LETTERS
        }
        self.id_type = np.dtype(
            "<u2"
            if max(self._tokenizer.get_vocab_size() - 1, end_id) < 1 << 16
            else "<u4"
        )
        self.by_words = all(
            map(
                np.array_equal,
                self._whole(pa.array(_PROBE_TEXTS)),
                self._by_words(pa.array(_PROBE_TEXTS)),
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        ids, offsets = self._by_words(texts) if self.by_words else self._whole(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
        )

    def _ids(self, text: str | None) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text or ""], add_special_tokens=False
        )[0].ids

    def _laid_end_to_end(
        self, sequences: Iterable[list[int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = [], [0]
        for sequence in sequences:
            ids += sequence
            offsets.append(len(ids))
        return np.array(ids, self.id_type), np.array(offsets)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._laid_end_to_end(map(self._ids, texts.to_pylist()))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. Letter-only words go directly to the model, which is much faster."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._prepared_letters
        alpha_mask = np.asarray(pc.match_substring_regex(words, f"^[{_LETTERS}]+$"))
        ids, offsets = self._laid_end_to_end(
            (
                [token.id for token in tokenize(word.translate(translation_table))]
                if is_alpha
                else self._ids(word)
            )
            for word, is_alpha in zip(np.asarray(words), alpha_mask)
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_indices, vocabularies, n_words = zip(
            *(
                _index_words(texts[row_slice])
                for row_slice in batches.slice_texts(texts)
            )
        )
        merged_vocab = pa.concat_arrays(vocabularies).dictionary_encode()
        vocab_token_ids = self._word_ids(merged_vocab.dictionary).take(
            merged_vocab.indices
        )
        vocab_offsets = batches.lengths_to_offsets(
            [len(vocabulary) for vocabulary in vocabularies]
        )
        encoded = pa.concat_arrays(
            [
                vocab_token_ids[offset:].take(indices)
                for offset, indices in zip(vocab_offsets, word_indices)
            ]
        )
        text_offsets = encoded.offsets.to_numpy()[
            batches.lengths_to_offsets(np.concatenate(n_words))
        ]
        return encoded.values.to_numpy(), text_offsets.astype(np.int64)


def _index_words(texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Dictionary-encode the words in ``texts``. Return their indices, the vocabulary and the word count per text."""
    data, text_offsets = batches.utf8_bytes(texts)
    word_offsets = batches.find_split_offsets(data, text_offsets, _IS_WORD_BOUNDARY)
    words = (
        batches.binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
    )
    trimmed = pc.ascii_rtrim_whitespace(words.dictionary)
    # Lowercase only alphabetic words: any other word could be a special token, and those are case-sensitive.
    case_folded = pc.if_else(
        pc.utf8_is_alpha(trimmed), pc.ascii_lower(trimmed), trimmed
    )
    return (
        words.indices,
        case_folded,
        np.diff(np.searchsorted(word_offsets, text_offsets)),
    )
