"""Detection of literals assigned to sensitive names in source code and configuration files.

A single lexer handles common assignment syntaxes: ``a = "x"``, ``a: x``, ``"a": "x"``, ``a := b``,
``a => 'x'``, ``a: str = "x"``, ``conf["a"] = b + "x"``, ``A=${B}``, ``--a=x``, ``#define A "x"`` and ``<a>x</a>``.
"""

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

# Prefilter pattern: any text that contains an assignment matches it.
ASSIGNMENT_OPERATOR_PATTERN = "[:=>]|#define"

_ASSIGNMENT_TARGET = re.compile(
    r"""\#define[ \t]++(?P<macro>\w++)[ \t]++
      | <(?P<tag>[A-Za-z_][\w.-]*+)>
      | (?<![\w.-])[.-]{0,2}(?P<name>[A-Za-z_][\w.-]*+)["']?\]?[ \t]*+
        (?::[ \t]*+(?:&?str|[Ss]tring|bytes|Final)[ \t]*+=|:=|=>|=(?!=)|:(?!:|//))[ \t]*+""",
    re.VERBOSE,
)
_OPERAND = re.compile(
    r"""[bfru]{0,2}(?P<quote>\"{3}|'{3}|["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
      | \$\{(?P<braced>[\w.-]++)\}
      | (?P<bare>(?:[^\s"'`,;<>(){}\[\]?&]|[?&](?!\w+=))++)(?![(\[])""",
    re.VERBOSE,
)
_PADDED_VALUE = re.compile(r"[\w.-]++=(?!\S)")
_CONCATENATION = re.compile(
    r"[ \t]*+(?:\+|\|\||\.\.)[ \t]*+|[ \t]++\.[ \t]++|[ \t]*+(?=[\"']|\$\{)"
)
_INTERPOLATION = re.compile(
    r"[$#]?\{([A-Za-z_][\w.-]*+)\}|(?<!\w)\$([A-Z_][A-Z0-9_]*+)\b"
)
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_NOT_A_SECRET = re.compile(
    r"(.)\1*+$|<.*>$|\{\{|%\(|\$[a-z_]+$|https?://[^@]*$|(?:undefined|required|optional|password|string|secret)$"
    r"|(?:your|change|replace|insert|example|dummy|placeholder|redacted|todo)[a-z_ -]*$",
    re.IGNORECASE,
)

# Confidence that a value is a secret, keyed by one word or two adjacent words of its name.
_KEYWORD_SENSITIVITY = {
    **dict.fromkeys(
        "password passwd pwd passphrase secret token credential credentials".split(),
        1.0,
    ),
    **dict.fromkeys(
        "apikey accesskey privatekey secretkey signingkey encryptionkey masterkey authkey".split(),
        1.0,
    ),
    **dict.fromkeys("pass auth authorization bearer".split(), 0.8),
    **dict.fromkeys("key salt".split(), 0.5),
}
# Names that end in one of these words refer to metadata about a secret, not the secret itself.
_METADATA_WORDS = frozenset(
    "file path dir url uri name id type field label prompt hint length size count limit".split()
)


class Operand(NamedTuple):
    """Part of a value: ``quoted`` text, a ``reference`` to a name, or a ``bare`` word, which may be either."""

    kind: str
    start: int
    end: int


class Assignment(NamedTuple):
    """A target name and the operands that are concatenated to form its value."""

    name: str
    operands: list[Operand]


def lex_assignments(text: str) -> list[Assignment]:
    """Return all assignments in ``text`` in order, including those inside quotes, as in a connection string."""
    assignments, position, lexed_end = [], 0, 0
    while target := _ASSIGNMENT_TARGET.search(text, position):
        position = target.end()
        chained = _ASSIGNMENT_TARGET.match(text, position)
        if chained and chained["name"] and not _PADDED_VALUE.match(text, position):
            operands = [Operand("reference", *chained.span("name"))]
        else:
            # An assignment nested in an earlier value takes one operand; the rest belong to the outer value.
            operands = list(
                islice(
                    _parse_operands(text, position),
                    1 if position <= lexed_end else None,
                )
            )
            if operands:
                lexed_end = max(lexed_end, operands[-1].end)
                position = operands[0].end if operands[0].kind == "bare" else position
        assignments.append(Assignment(target[target.lastgroup], operands))
    return assignments


def _parse_operands(text: str, position: int) -> Iterator[Operand]:
    while operand := _OPERAND.match(text, position):
        if operand["quote"]:
            start, end = operand.span("quoted")
            for interpolation in _INTERPOLATION.finditer(text, start, end):
                yield Operand("quoted", start, interpolation.start())
                yield Operand("reference", *interpolation.span(interpolation.lastindex))
                start = interpolation.end()
            yield Operand("quoted", start, end)
        else:
            yield Operand(
                "reference" if operand["braced"] else "bare",
                *operand.span(operand.lastgroup),
            )
        concat_match = _CONCATENATION.match(text, operand.end())
        if not concat_match:
            return
        position = concat_match.end()


def name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how strongly a name, in any naming convention, indicates a secret."""
    parts = [part.lower() for part in _NAME_PART.findall(name)]
    if not parts or parts[-1] in _METADATA_WORDS:
        return 0.0
    return max(
        _KEYWORD_SENSITIVITY.get(part, 0.0)
        for part in [*parts, *map(str.__add__, parts, parts[1:])]
    )


def value_plausibility(value: str, is_quoted: bool) -> float:
    """Score from 0 to 1 how much a value resembles a real secret, based on quoting, character mix and entropy."""
    if len(value) < 6 or _NOT_A_SECRET.match(value):
        return 0.0
    entropy_bits = sum(
        -count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    has_mixed_chars = any(map(str.isalpha, value)) and any(
        char.isdigit() or char in "@#%^*+=" for char in value
    )
    score = (
        0.35 * is_quoted + 0.35 * has_mixed_chars + 0.45 * min(1.0, entropy_bits / 48)
    )
    return min(1.0, score * (0.6 if " " in value else 1.0))


def scored_literals(text: str) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, end, score)`` for each literal assigned to a sensitive name, directly or through constants.

    A reference resolves to the latest preceding assignment, falling back to the first one because configuration
    files are unordered. Each literal is scored once, as part of the full value of the most sensitive name using it.
    """
    assignments = lex_assignments(text)
    definitions = defaultdict(list)
    for index, assignment in enumerate(assignments):
        definitions[assignment.name].append(index)
    visited = set()

    def resolve_literals(index: int) -> Iterator[Operand]:
        stack: list[int | Operand] = [index]
        while stack:
            node = stack.pop()
            if isinstance(node, Operand):
                yield node
            elif node not in visited:
                visited.add(node)
                for operand in reversed(assignments[node].operands):
                    name = text[operand.start : operand.end].removeprefix("$")
                    if operand.kind != "quoted" and name in definitions:
                        stack.append(
                            definitions[name][
                                max(bisect_left(definitions[name], node) - 1, 0)
                            ]
                        )
                    elif operand.kind != "reference" and operand.start < operand.end:
                        stack.append(operand)

    sensitivities = [name_sensitivity(assignment.name) for assignment in assignments]
    for index, sensitivity in sorted(
        enumerate(sensitivities), key=lambda entry: -entry[1]
    ):
        if not sensitivity:
            return
        literals = list(resolve_literals(index))
        value = "".join(text[literal.start : literal.end] for literal in literals)
        score = sensitivity * value_plausibility(
            value, any(literal.kind == "quoted" for literal in literals)
        )
        yield from ((literal.start, literal.end, score) for literal in literals)
