"""A lexer for assignments in source code and configuration, including snippets embedded in prose.

It is language-agnostic and recognises common forms such as::

    name = "text"         name: str = 'a' + other     "name": "text",     config["name"] => `text`
    export NAME=text      name := other               name: ${OTHER}      <name>text</name>
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

_OPERATOR = re.compile(r"[:=>]")
_ASSIGNMENT_OPERATOR = re.compile(
    r"(?:(?<![=!<>:])(?::=|=>|=(?!=)|:(?!:|//)))[ \t]*+(?:\(\s*+)?"
)
# Match targets backwards from the operator: a name with optional quotes, brackets and type annotation.
_TARGET = regex.compile(
    r"""(?r)(?<![\w.-])-{0,2}+([A-Za-z_][\w.-]*)["']?\]?(?:(?:: ?| )(?:&?str|[Ss]tring|bytes))?[ \t]*+"""
)
_OPENING_TAG = regex.compile(r"(?r)<([A-Za-z_][\w.-]*)")
_ELEMENT_TEXT = re.compile(r"([^<>\s]++)</")
_TERM = re.compile(
    r"""
      [bfru]{0,2} (?P<quote>\"\"\"|''') (?P<long>(?s:.*?)) (?P=quote)
    | [bfru]{0,2} (?: "(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)' | `(?P<back>[^`\n]*+)` )
    | \$\{?(?P<variable>[A-Za-z_][\w.]*+)\}?
    | (?P<bare>[^\s"'`,;:=(){}\[\]<>&]++=*+)(?![(\[])
    """,
    re.VERBOSE,
)
_CONCATENATION = re.compile(r"""[ \t]*+(?:\+|\.\.?[ \t]|\|\|)\s*+|[ \t]*+(?=["'])""")
_INTERPOLATION = re.compile(r"\$?\{([A-Za-z_][\w.]*+)\}|^\$([A-Z_][A-Z0-9_]*+)$")
_LINE_START = regex.compile(r"(?rm)^[ \t]*+(?:(?:-|export|set|ENV)[ \t]++)?")
_LINE_END = re.compile(r"[ \t\r]*+(?:[#\n]|\Z)")


class Term(NamedTuple):
    """A token in an assigned expression: a ``literal``, a variable ``reference``, or an ambiguous bare ``word``."""

    role: str
    text: str
    start: int


class Assignment(NamedTuple):
    """An assignment target and the terms concatenated to form its value.

    ``as_setting`` is true for config-style assignments, where values may be unquoted: those on their own line or
    with no spaces around the equals sign.
    """

    name: str
    terms: list[Term]
    as_setting: bool


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield the assignments in ``text`` in order, including those nested in strings such as connection strings."""
    if not any(symbol in text for symbol in ":=>"):
        return
    parsed_end = 0
    for symbol in _OPERATOR.finditer(text):
        position = symbol.start()
        if symbol[0] == ">":
            if (content := _ELEMENT_TEXT.match(text, position + 1)) and (
                tag := _OPENING_TAG.match(text, 0, position)
            ):
                yield Assignment(
                    tag[1], _parse_string_terms(content[1], position + 1), True
                )
        elif (operator := _ASSIGNMENT_OPERATOR.match(text, position)) and (
            target := _TARGET.match(text, 0, position)
        ):
            terms, end = _parse_expression(
                text, operator.end(), nested=position < parsed_end
            )
            parsed_end = max(parsed_end, end)
            if terms:
                is_unspaced = operator[0] == "=" and target.end(1) == position
                on_own_line = _LINE_END.match(text, end) and _LINE_START.match(
                    text, 0, target.start()
                )
                yield Assignment(target[1], terms, bool(is_unspaced or on_own_line))


def _parse_expression(text: str, position: int, nested: bool) -> tuple[list[Term], int]:
    """Parse a concatenation and return its terms and end offset. If ``nested``, stop after the first value."""
    terms, end = [], position
    while match := _TERM.match(text, position):
        group, end = match.lastgroup, match.end()
        if group in ("variable", "bare"):
            terms.append(
                Term(
                    "word" if group == "bare" else "reference",
                    match[group],
                    match.start(group),
                )
            )
        else:
            terms += _parse_string_terms(match[group], match.start(group))
        if nested or not (concat_match := _CONCATENATION.match(text, end)):
            break
        position = concat_match.end()
    return terms, end


def _parse_string_terms(content: str, start: int) -> list[Term]:
    """Split a string into literal segments and interpolated variable references."""
    terms, offset = [], 0
    for match in _INTERPOLATION.finditer(content):
        terms.append(Term("literal", content[offset : match.start()], start + offset))
        terms.append(Term("reference", match[match.lastindex], start + match.start()))
        offset = match.end()
    return [
        term
        for term in [*terms, Term("literal", content[offset:], start + offset)]
        if term.text
    ]
