"""Detect and redact secrets: known formats by regex, and other values by the name they are assigned to.

The scan is a single narrow transformation. A vectorised prefilter skips texts that cannot contain either kind.
"""

import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.llm.assignments import ASSIGNMENT_OPERATOR_PATTERN, scored_literals
from edgeframe.llm.batches import batched_text_udf

# Secret kind -> (regex, capture group containing the secret value, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
KINDS = (*SECRET_PATTERNS, "literal")

_PREFILTER_PATTERN = f"{ASSIGNMENT_OPERATOR_PATTERN}|{SECRET_PATTERNS['access'][0]}|{SECRET_PATTERNS['hex'][0]}"
_SECRETS_TYPE = "array<struct<kind string, start bigint, end bigint, score double>>"
_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": "f8"}
    )
)


class Secret(NamedTuple):
    """A detected secret. Offsets are zero-based code point positions, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``score`` of each secret in ``text``.

    ``SECRET_PATTERNS`` spans cover the full match and score 1. A ``literal`` is a value that flows into a sensitive
    name and scores at least ``min_score``. Spans of different kinds may overlap; they are sorted by start offset and
    then in ``KINDS`` order.

    Each row is scanned in full and independently, so duplicate rows get identical results and no id is required. A
    null or empty text yields an empty list. Other columns are preserved, but an existing ``secrets`` column is
    replaced. Empty input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        secrets = _apply_with_prefilter(
            texts, partial(scan_text, min_score=min_score), _SECRETS_ARROW_TYPE
        )
        return secrets.fill_null(pa.scalar([], _SECRETS_ARROW_TYPE))

    return docs.withColumn(
        "secrets", batched_text_udf(scan_batch, _SECRETS_TYPE)("text")
    )


def redact_secrets(
    docs: DataFrame, min_score: float = 0.5, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each span detected by ``find_secrets`` with ``marker``, merging overlapping or adjacent spans.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """

    def redact(text: str) -> str | None:
        parts, position = [], 0
        for secret in scan_text(text, min_score):
            if secret.start > position or not parts:
                parts += [text[position : secret.start], marker]
            position = max(position, secret.end)
        return "".join([*parts, text[position:]]) if parts else None

    redact_udf = batched_text_udf(
        partial(_apply_with_prefilter, compute=redact, returns=pa.string()), "string"
    )
    return docs.withColumn("text", F.coalesce(redact_udf("text"), "text"))


def scan_text(text: str, min_score: float = 0.5) -> list[Secret]:
    """Return the secrets in a single text. See ``find_secrets`` for the detection rules."""
    secrets = {
        Secret(kind, *match.span(), 1.0)
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    }
    secrets |= {
        Secret("literal", start, end, score)
        for start, end, score in scored_literals(text)
        if score >= min_score
    }
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def _apply_with_prefilter(
    texts: pa.Array, compute: Callable[[str], object], returns: pa.DataType
) -> pa.Array:
    """Apply ``compute`` to each text that may contain a secret, and return null for the rest."""
    candidates = pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, None
    )
    return pa.array(
        [text and compute(text) for text in candidates.to_pylist()], returns
    )
