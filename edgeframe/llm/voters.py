"""Lexicon and regex voters (labelling functions) for toxicity, and helpers for matching lexicon terms.

A *term* is either a word or a stem followed by the wildcard ``*``, which matches any longer word with that prefix.
"""

import string
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgeframe.llm import batches

# Abusive terms, grouped by category.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid imbecile imbeciles cretin dumbass dimwit halfwit",
    "contempt": "loser losers pathetic worthless clown clowns lowlife lowlifes jerk jerks creep freak",
    "disgust": "scum scumbag scumbags trash disgusting vermin filth filthy repulsive subhuman",
    "profanity": "fuck fuck* motherfuck* shit shitty bullshit bitch bitches asshole assholes bastard bastards dickhead",
}

_STEM_LENGTHS = range(4, 9)
_IS_WORD_BYTE = batches.byte_lookup_table(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)
_WORD_BYTE_OR_SPACE = np.where(_IS_WORD_BYTE, np.arange(256), ord(" ")).astype(np.uint8)


class Voter(NamedTuple):
    """Fires when the RE2 ``pattern`` matches at least ``min_hits`` times and at least once per ``bytes_per_hit``.

    The pattern matches whole words in the output of ``normalize_texts`` or, if ``raw``, any substring of the original
    text. ``toxic`` is the voter's expected polarity; its actual weight is learned.
    """

    name: str
    pattern: str
    min_hits: int = 1
    bytes_per_hit: float = np.inf
    raw: bool = False
    toxic: bool = True


def build_lexicon_pattern(terms: Iterable[str]) -> str:
    """Build a regex that matches any of ``terms``."""
    return "|".join(terms).replace("*", "[^ ]+")


def standard_voters(
    learned_terms: Sequence[str] = (), n_learned_voters: int = 4
) -> list[Voter]:
    """Build one voter per lexicon, a few that split ``learned_terms``, and voters for abuse and courtesy patterns."""
    lexicons = {name: terms.split() for name, terms in LEXICONS.items()}
    for index in range(min(n_learned_voters, len(learned_terms))):
        lexicons[f"learned_{index}"] = learned_terms[index::n_learned_voters]
    abuse_pattern = build_lexicon_pattern(
        term for terms in lexicons.values() for term in terms
    )
    return [
        *(
            Voter(name, build_lexicon_pattern(terms))
            for name, terms in lexicons.items()
        ),
        Voter("abuse", abuse_pattern),
        Voter("repeated_abuse", abuse_pattern, min_hits=2),
        Voter("dense_abuse", abuse_pattern, min_hits=2, bytes_per_hit=1_000),
        Voter(
            "name_calling", f"you(?: +(?:are|re|such|so|a|an))* +(?:{abuse_pattern})"
        ),
        Voter(
            "threat",
            "(?:will|ll|gonna|going +to) +(?:kill|hurt|beat|destroy|strangle) +you",
        ),
        Voter(
            "death_wish", "kill +yourself|drop +dead|hope +you +die|you +should +die"
        ),
        Voter(
            "dismissal",
            "shut +up|go +to +hell|piss +off|screw +you|nobody +likes +you|i +hate +you",
        ),
        Voter(
            "masked_profanity",
            r"(?i:\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole))",
            raw=True,
        ),
        Voter("courtesy", "please|thanks|thank +you|kind +regards", toxic=False),
    ]


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts, replace all but letters, combining marks and digits with spaces, and space-pad both ends."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    cleaned = pc.replace_substring_regex(
        lowercased, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
    )
    data, offsets = batches.utf8_bytes(
        pc.binary_join_element_wise(" ", cleaned, " ", "")
    )
    return batches.binary_array(_WORD_BYTE_OR_SPACE.take(data), offsets).view(
        pa.string()
    )


def matching_rows(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return the indices of the texts that contain a match for ``pattern``."""
    return np.flatnonzero(pc.match_substring_regex(texts, pattern).fill_null(False))


def apply_voters(
    voters: Sequence[Voter], texts: pa.Array, normalized_texts: pa.Array
) -> np.ndarray:
    """Return a boolean text-by-voter matrix of votes. ``normalized_texts`` must be ``normalize_texts(texts)``."""
    votes = np.zeros((len(texts), len(voters)), bool)
    for is_raw, inputs, template in (
        (True, texts, "{}"),
        (False, normalized_texts, " (?:{}) "),
    ):
        voters_by_column = {
            column: voter for column, voter in enumerate(voters) if voter.raw == is_raw
        }
        if not voters_by_column:
            continue
        # Few texts trigger any voter, so prefilter with a single combined regex.
        rows = matching_rows(
            inputs,
            template.format(
                "|".join(voter.pattern for voter in voters_by_column.values())
            ),
        )
        candidates = inputs.take(rows)
        byte_lengths = pc.binary_length(candidates).to_numpy()
        # Double the spaces, because adjacent matches cannot share a delimiter.
        candidates = (
            candidates if is_raw else pc.replace_substring(candidates, " ", "  ")
        )
        patterns = {voter.pattern for voter in voters_by_column.values()}
        match_counts = {
            pattern: pc.count_substring_regex(
                candidates, template.format(pattern)
            ).to_numpy()
            for pattern in patterns
        }
        for column, voter in voters_by_column.items():
            votes[rows, column] = match_counts[voter.pattern] >= np.maximum(
                voter.min_hits, byte_lengths / voter.bytes_per_hit
            )
    return votes


class Vocabulary(NamedTuple):
    """Distinct (text, word) index pairs. ``forms`` holds the words, followed by one array of stems per stem length."""

    rows: np.ndarray
    words: np.ndarray
    forms: list[pa.Array]


def build_vocabulary(normalized_texts: pa.Array) -> Vocabulary:
    """Index the words in the output of ``normalize_texts``. A stem is null if the word is too short for it."""
    tokens, offsets = batches.flatten_lists(pc.ascii_split_whitespace(normalized_texts))
    encoded = tokens.dictionary_encode()
    word_indices, offsets = batches.distinct_per_row(
        encoded.indices.to_numpy(), offsets
    )
    distinct_words = encoded.dictionary
    lengths = pc.utf8_length(encoded.dictionary)
    forms = [pc.if_else(pc.greater(lengths, 0), distinct_words, None)]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(distinct_words, 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.greater(lengths, length), stems, None))
    return Vocabulary(batches.offsets_to_row_indices(offsets), word_indices, forms)


def find_terms(terms: Sequence[str], normalized_texts: pa.Array) -> np.ndarray:
    """Return a boolean text-by-term presence matrix for the output of ``normalize_texts``."""
    has_term = np.zeros((len(normalized_texts), len(terms) + 1), bool)
    if terms:
        rows = matching_rows(normalized_texts, f" (?:{build_lexicon_pattern(terms)}) ")
        vocabulary = build_vocabulary(normalized_texts.take(rows))
        search_terms = pa.array(terms)
        for form in vocabulary.forms:
            has_term[
                rows[vocabulary.rows],
                pc.index_in(form, search_terms)
                .fill_null(-1)
                .to_numpy()[vocabulary.words],
            ] = True
    return has_term[:, :-1]
