"""Detect personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at-signs, URL schemes, digit patterns and keywords. Each
anchor has a small deterministic parser that expands it left and right and validates the resulting span. Parsers never
rescan consumed text, so the running time is linear in the text length for any input.

==================  ==========================================================================================
kind                matches
==================  ==========================================================================================
``email``           a local part, an at-sign and a domain of two or more labels
``ip``              four dot-separated numbers of at most 255
``card``            13 to 19 digits, with single spaces or hyphens, that pass the Luhn check
``phone``           a plus sign and 9 to 15 digits, with spaces, parentheses, dots or hyphens
``masked_email``    an address obfuscated with ``[at]`` or ``(at)``, or with ``%40`` after ``mailto:``
``local_phone``     7 to 15 digits without a plus sign, after ``tel:`` or a keyword such as "phone"
``ipv6``            an IPv6 address with three or more groups
``url_login``       the username and password in a URL
``iban``            an international bank account number with valid check digits
``account``         6 to 20 digits after a keyword such as "account no" or "SSN"
``street_address``  a house number and capitalised words before a suffix such as "Street" or "Avenue"
==================  ==========================================================================================
"""

import ipaddress
import itertools
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from stopwise.llm.spans import Span, find_spans, redact_spans

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_DIGITS = frozenset(string.digits)
_IPV6_CHARACTERS = frozenset(string.hexdigits + ":")

# Patterns for the text following each kind of anchor. They are matched at a fixed position rather than searched for.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)++"
)
_ENCODED_ADDRESS = re.compile(r"[A-Za-z0-9._+-]++%40" + _DOMAIN.pattern)
_KEYWORD_SUFFIX = r"\.?(?: (?i:no|nr|number)\.?)?[ :#]{0,3}"
_PHONE_AFTER_KEYWORD = re.compile(
    _KEYWORD_SUFFIX + r"(\(?[0-9](?:[ ().-]{0,2}[0-9])++)"
)
_ACCOUNT_AFTER_KEYWORD = re.compile(_KEYWORD_SUFFIX + r"([0-9](?:[ -]?[0-9])++)\b")
_IPV6 = re.compile(r"[0-9A-Fa-f:]++")
_URL_CREDENTIALS = re.compile(r"[^\s/?#@]++(?=@[\w\[])")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_HOUSE_NUMBER_AND_STREET = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][a-z]*\.?|[0-9]+(?:st|nd|rd|th))){1,4}\Z"
)
_MAX_STREET_NAME_LENGTH = 80


class ParsedSpan(NamedTuple):
    """The span consumed by a parser, and whether it passed validation as personal data."""

    start: int
    end: int
    valid: bool = True


# A parser takes the text, the anchor's start and end, and ``floor``, the end of the last span it consumed.
Parser = Callable[[str, int, int, int], ParsedSpan | None]


def _expand_left(
    text: str, start: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _parse_email(text: str, start: int, end: int, floor: int) -> ParsedSpan | None:
    local_start = _expand_left(text, start, floor, _LOCAL_PART)
    domain = _DOMAIN.match(text, end)
    return (
        ParsedSpan(local_start, domain.end())
        if domain and local_start < start
        else None
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParsedSpan | None:
    if not (
        match := _DOTTED_NUMBERS.match(text, _expand_left(text, start, floor, _DIGITS))
    ):
        return None
    return ParsedSpan(
        *match.span(),
        all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> ParsedSpan:
    match = _DIGIT_GROUPS.match(text, start)
    digits = _extract_digits(match[0])
    luhn_sum = sum(digits[-1::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    return ParsedSpan(*match.span(), 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParsedSpan | None:
    match = _INTERNATIONAL_PHONE.match(text, start)
    return match and ParsedSpan(
        *match.span(), 9 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> ParsedSpan | None:
    if text[end - 1] == ":":
        match = _ENCODED_ADDRESS.match(text, end)
        return match and ParsedSpan(*match.span())
    start -= text[start - 1 : start] == " "
    local_start = _expand_left(text, start, floor, _LOCAL_PART)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        ParsedSpan(local_start, domain.end())
        if domain and local_start < start
        else None
    )


def _make_keyword_number_parser(
    pattern: re.Pattern, min_digits: int, max_digits: int
) -> Parser:
    def parse(text: str, start: int, end: int, floor: int) -> ParsedSpan | None:
        if text[start - 1 : start].isalpha() or not (match := pattern.match(text, end)):
            return None
        return ParsedSpan(
            *match.span(1), min_digits <= len(_extract_digits(match[1])) <= max_digits
        )

    return parse


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParsedSpan:
    match = _IPV6.match(text, _expand_left(text, start, floor, _IPV6_CHARACTERS))
    adjacent_chars = (
        text[match.start() - 1 : match.start()] + text[match.end() : match.end() + 1]
    )
    if sum(map(bool, match[0].split(":"))) < 3 or any(map(str.isalnum, adjacent_chars)):
        return ParsedSpan(*match.span(), False)
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return ParsedSpan(*match.span(), False)
    return ParsedSpan(*match.span())


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> ParsedSpan | None:
    match = _URL_CREDENTIALS.match(text, end)
    return match and ParsedSpan(*match.span())


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParsedSpan | None:
    if start <= floor or not (match := _IBAN.match(text, start - 1)):
        return None
    # An uppercase word after the IBAN can match as an extra group, so drop trailing groups until the checksum passes.
    groups = match[0].split(" ")
    while len(iban := "".join(groups)) >= 15:
        if (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        ):
            return ParsedSpan(match.start(), match.start() + len(" ".join(groups)))
        groups.pop()
    return None


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> ParsedSpan | None:
    if text[end : end + 1].isalpha():
        return None
    match = _HOUSE_NUMBER_AND_STREET.search(
        text, max(floor, start - _MAX_STREET_NAME_LENGTH), start
    )
    return match and ParsedSpan(match.start(), end)


def _cartesian_strings(*alphabets: Iterable[str]) -> list[str]:
    return ["".join(parts) for parts in itertools.product(*alphabets)]


def _case_variants(*words: str) -> list[str]:
    return sorted(
        {
            variant
            for word in words
            for variant in (word, word.capitalize(), word.title(), word.upper())
        }
    )


# Anchors and parser for each kind. The entry order determines the order of the output spans.
_KINDS: dict[str, tuple[Sequence[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": (_cartesian_strings(string.digits, ".", string.digits), _parse_ipv4),
    "card": (
        _cartesian_strings(string.digits, ["", " ", "-"], string.digits),
        _parse_card,
    ),
    "phone": (_cartesian_strings("+", string.digits), _parse_phone),
    "masked_email": (
        _case_variants("[at]", "(at)", "mailto:"),
        _parse_obfuscated_email,
    ),
    "local_phone": (
        _case_variants("tel", "phone", "telephone", "mobile", "fax"),
        _make_keyword_number_parser(_PHONE_AFTER_KEYWORD, 7, 15),
    ),
    "ipv6": (
        _cartesian_strings(string.hexdigits, ":", string.hexdigits + ":"),
        _parse_ipv6,
    ),
    "url_login": (["://"], _parse_url_credentials),
    "iban": (_cartesian_strings(string.ascii_uppercase, string.digits), _parse_iban),
    "account": (
        _case_variants("account", "acct", "ssn", "social security"),
        _make_keyword_number_parser(_ACCOUNT_AFTER_KEYWORD, 6, 20),
    ),
    "street_address": (
        _cartesian_strings(
            " ", ["Street", "Avenue", "Road", "Lane", "Drive", "Boulevard"]
        ),
        _parse_street_address,
    ),
}


class PersonalDataFinder:
    """Finds PII spans, ordered by kind and then start. Within a kind, matches are leftmost and non-overlapping."""

    def __init__(self) -> None:
        kinds_by_anchor = defaultdict(list)
        for kind, (anchors, _) in _KINDS.items():
            for anchor in anchors:
                kinds_by_anchor[anchor].append(kind)
        self._anchors = ahocorasick.Automaton()
        for anchor, kinds in kinds_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), kinds))
        self._anchors.make_automaton()

    def __call__(self, text: str) -> list[Span]:
        cursors = defaultdict(int)
        spans_by_kind = defaultdict(list)
        for last_index, (length, kinds) in self._anchors.iter(text):
            start = last_index + 1 - length
            for kind in kinds:
                if start >= cursors[kind] and (
                    parsed := _KINDS[kind][1](
                        text, start, last_index + 1, cursors[kind]
                    )
                ):
                    cursors[kind] = parsed.end
                    if parsed.valid:
                        spans_by_kind[kind].append(
                            Span(kind, parsed.start, parsed.end, parsed.start)
                        )
        return [span for kind in _KINDS for span in spans_by_kind[kind]]


def find_personal_data(
    docs: DataFrame, text_column: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and the ``spans`` of personal data found in its full text.

    If a candidate fails validation (for example, an invalid check digit), its substrings are not retried. Null text is
    treated as empty and has no spans. Rows are processed independently, so duplicates are preserved and empty input
    returns no rows. ``spans`` replaces any ``keep`` column with the same name.
    """
    return find_spans(docs, PersonalDataFinder(), text_column, keep)


def redact_personal_data(
    docs: DataFrame, text_column: str = "text", mask: str = "[PERSONAL]"
) -> DataFrame:
    """Replace personal data with ``mask``, keeping all rows and columns. Null and PII-free texts are unchanged."""
    return redact_spans(docs, PersonalDataFinder(), text_column, mask)
