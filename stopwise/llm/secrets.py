"""Secret detection based on variable names and constant propagation.

Assignments in a text are lexed into names and literals, and constants are propagated between variables. Each literal
that flows into a sensitive variable is scored on the variable's name and on how closely the full value resembles a
secret. This detects passwords concatenated from innocuous variables while ignoring placeholders. These spans have
kind ``literal``. Three base kinds are matched by regex, without parsing:

==========  ===========================================================================================
``assign``  password, passwd, secret, token or api key, then ``:`` or ``=``, then six or more characters
``access``  ``AKIA`` followed by upper-case letters or digits, twenty or more characters in total
``hex``     24 or more lower-case hexadecimal digits
==========  ===========================================================================================
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from stopwise.llm.assignments import Assignment, Term, parse_assignments
from stopwise.llm.spans import Span, find_spans, redact_spans

BASE_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_SECRET_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
_MIN_SECRET_LENGTH = 6

# Sensitivity score by variable name suffix, ignoring case and word separators.
_SENSITIVE_SUFFIXES = {
    1.0: (
        "password",
        "passwd",
        "passphrase",
        "secret",
        "apikey",
        "accesskey",
        "secretkey",
        "privatekey",
    ),
    0.9: (
        "token",
        "credential",
        "credentials",
        "authorization",
        "signingkey",
        "encryptionkey",
        "masterkey",
    ),
}
_SENSITIVE_WORDS = {"pwd": 0.8, "pass": 0.8, "auth": 0.7, "bearer": 0.7}
_QUALIFIERS = frozenset(
    {
        "value",
        "val",
        "str",
        "string",
        "text",
        "plain",
        "prod",
        "live",
        "dev",
        "old",
        "new",
    }
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"<.*>|\[.*\]|\{\{.*\}\}|%\(?\w+[)%]s?|(?:your|my|some|insert|enter)[ _-].*|(?:https?://|[.~]*/\w+/).*"
    r"|change[ _-]?me|example|placeholder|redacted|password|secret|string|required|undefined",
    re.IGNORECASE,
)
_PROSE = re.compile(r"[^\W\d]+(?:[.-][^\W\d]+)*[.!?]*")
_FULL_CONFIDENCE_BITS = 40


@dataclass
class _ResolvedValue:
    """A variable's value: its literals and the earlier values it references, with total length and character set."""

    literals: list[Term] = field(default_factory=list)
    sources: list[_ResolvedValue] = field(default_factory=list)
    length: int = 0
    characters: set[str] = field(default_factory=set)
    spaces: int = 0
    score: float = 0.0

    def plausibility(self) -> float:
        """Score resemblance to a secret from 0 to 1. Short, low-entropy and sentence-like values score low."""
        if self.length < _MIN_SECRET_LENGTH:
            return 0.0
        looks_like_prose = self.spaces > 1 and self.length < 12 * self.spaces
        entropy_bits = min(self.length, _FULL_CONFIDENCE_BITS) * math.log2(
            len(self.characters)
        )
        return math.sqrt(min(1.0, entropy_bits / _FULL_CONFIDENCE_BITS)) * (
            0.4 if looks_like_prose else 1.0
        )


def score_name_sensitivity(name: str) -> float:
    """Score a variable name's sensitivity from 0 to 1. Only the suffix counts, so ``token_url`` scores 0."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    while words and words[-1] in _QUALIFIERS:
        words.pop()
    for weight, suffixes in _SENSITIVE_SUFFIXES.items():
        if "".join(words).endswith(suffixes):
            return weight
    return _SENSITIVE_WORDS.get(words[-1], 0.0) if words else 0.0


def _is_literal(term: Term, assignment: Assignment) -> bool:
    """Return whether the term is a literal. An unquoted word qualifies only if it cannot be code or prose."""
    return (
        term.role == "literal"
        or term.role == "word"
        and assignment.as_setting
        and not _PROSE.fullmatch(term.text)
    )


def _evaluate_assignment(
    assignment: Assignment, constants: dict[str, _ResolvedValue]
) -> _ResolvedValue:
    """Resolve and score an assignment's value using the constants defined before it."""
    value = _ResolvedValue()
    for term in assignment.terms:
        if term.role != "literal" and term.text in constants:
            value.sources.append(constants[term.text])
        elif _is_literal(term, assignment) and not _PLACEHOLDER.fullmatch(term.text):
            value.literals.append(term)
    literal_text = "".join(term.text for term in value.literals)
    value.length = len(literal_text) + sum(source.length for source in value.sources)
    value.spaces = literal_text.count(" ") + sum(
        source.spaces for source in value.sources
    )
    value.characters = set(literal_text).union(
        *(source.characters for source in value.sources)
    )
    value.score = score_name_sensitivity(assignment.name) * value.plausibility()
    return value


def _score_literals(text: str) -> Iterator[tuple[Term, float]]:
    """Yield each assigned literal with the highest score among the values it flows into."""
    constants: dict[str, _ResolvedValue] = {}
    values = []
    for assignment in parse_assignments(text):
        constants[assignment.name] = _evaluate_assignment(assignment, constants)
        values.append(constants[assignment.name])
    # Sources always precede the values that use them, so a single reverse pass propagates scores transitively.
    for value in reversed(values):
        for source in value.sources:
            source.score = max(source.score, value.score)
        yield from ((literal, value.score) for literal in value.literals)


@dataclass(frozen=True)
class SecretFinder:
    """Finds secret spans, ordered by start and then kind. Literals must score at least ``least_score``."""

    least_score: float = 0.5

    def __call__(self, text: str) -> list[Span]:
        spans = []
        if ":" in text or "=" in text:
            matches = (
                match
                for match in _ASSIGNMENT_PATTERN.finditer(text)
                if len(match[2]) >= _MIN_SECRET_LENGTH
            )
            spans += [
                Span("assign", *match.span(), match.start(2)) for match in matches
            ]
        for kind, pattern in _SECRET_PATTERNS.items():
            spans += [
                Span(kind, *match.span(), match.start())
                for match in pattern.finditer(text)
            ]
        for literal, score in _score_literals(text):
            if score >= self.least_score:
                spans.append(
                    Span(
                        "literal",
                        literal.start,
                        literal.start + len(literal.text),
                        literal.start,
                        score,
                    )
                )
        return sorted(spans, key=lambda span: span.start)


def find_secrets(
    docs: DataFrame,
    min_score: float = 0.5,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and the ``spans`` of secrets found in its full text.

    Null text is treated as empty and has no spans. Rows are processed independently, so duplicates are preserved and
    empty input returns no rows. ``spans`` replaces any ``keep`` column of the same name.
    """
    return find_spans(docs, SecretFinder(min_score), text_column, keep)


def redact_secrets(
    docs: DataFrame,
    min_score: float = 0.5,
    text_column: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret value with ``mask``, keeping all rows and columns. Other text and nulls are unchanged."""
    return redact_spans(docs, SecretFinder(min_score), text_column, mask)
