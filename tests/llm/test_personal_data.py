"""Tests for PII detection by anchor expansion against reference regexes. All addresses and numbers are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.llm.personal_data import (
    BASE_KINDS,
    PersonalDataFinder,
    redact_personal_data,
)
from stopwise.llm.queries import personal_data_report
from tests.llm.corpus import collect_by_id, create_documents_df, sha256

FINDER = PersonalDataFinder()


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [*"@.. -+()a_0159é٣😀\n", "255", "256", "1.2", "10.0.0.1", "b@c.d"]
FRAGMENTS += ["4111111111111111", "4111 ", "+44 20 7946"]


def find_expected_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_personal_data_report_matches_reference_regexes(spark, corpus):
    data_dir, texts = corpus
    expected = {}
    for doc_id, text in texts.items():
        spans = find_expected_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected[doc_id] = (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in RULES),
            sha256(serialized),
            serialized,
        )
    assert collect_by_id(personal_data_report(spark, data_dir)) == expected


@settings(deadline=None, max_examples=1500, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_anchor_expansion_matches_reference_regexes(text):
    assert [
        span[:3] for span in FINDER(text) if span.kind in BASE_KINDS
    ] == find_expected_spans(text)


@pytest.mark.parametrize(
    "kind, before, value, after",
    [
        ("masked_email", "write to ", "jo.doe [at] example [dot] org", " today"),
        ("masked_email", "<a href=mailto:", "jo%40example.org", "?subject=x>"),
        ("local_phone", "Phone: ", "(020) 7946-0000", "."),
        ("local_phone", "tel:", "5550100123", ""),
        ("ipv6", "from [", "2001:db8::8a2e:370:7334", "]:80"),
        ("url_login", "ftp://", "jo:hunter2", "@localhost/files"),
        ("iban", "pay ", "GB82 WEST 1234 5698 7654 32", " now"),
        ("iban", "", "BE68 5390 0754 7034", " ASAP"),
        ("account", "Account no. ", "0012-345678", ", thanks"),
        ("account", "SSN: ", "000-12-3456", ""),
        ("street_address", "lives at ", "12B Old Example Road", ", Nowhere"),
    ],
)
def test_detects_additional_kinds_from_schemes_and_context_cues(
    kind, before, value, after
):
    assert [span[:3] for span in FINDER(before + value + after)] == [
        (kind, len(before), len(before + value))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "meet at 12:30:45 in the hotel 12345678",
        "std::vector and a::b, see https://example.org/@name",
        "version 1.2.3 of 300.1.2.3, GB82 WEST 1234 5698 7654 33",
        "an account of 1914 on the Road, 4111 1111 1111 1112, +1 23",
    ],
)
def test_no_false_positives_on_near_matches(text):
    assert FINDER(text) == []


@pytest.mark.parametrize(
    "unit", ["+1   ", *"1 a @ 1. +1 a@ a: :// A1 [at] tel mailto:".split()]
)
def test_scans_repeated_anchors_in_linear_time(unit):
    assert FINDER(unit * 60_000 + " x jo@example.org")[0].kind == "email"


def test_redaction_changes_only_personal_data(spark):
    texts = [
        "😀 jo@example.org, +1 555 010 0123!",
        "😀 jo@example.org, +1 555 010 0123!",
        None,
        "",
        "clean",
    ]
    docs_df = create_documents_df(spark, texts, ids=[1, 1, None, 2, 3])
    rows = redact_personal_data(docs_df).collect()
    assert [row.text for row in rows] == ["😀 [PERSONAL], [PERSONAL]!"] * 2 + texts[2:]
    assert [(row[0], *row[2:]) for row in rows] == [
        (row[0], *row[2:]) for row in docs_df.collect()
    ]
