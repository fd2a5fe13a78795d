"""Tests for secret scanning against reference regexes and on code snippets. All credentials are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.llm.queries import secret_report
from stopwise.llm.secrets import BASE_KINDS, SecretFinder, redact_secrets
from stopwise.llm.spans import mask_text
from tests.llm.corpus import collect_by_id, create_documents_df, sha256

FINDER = SecretFinder()
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [*"=: \"'\n+x😀{}$<>(", "token", "Api_Key", "SECRET=", "ſecret="]
FRAGMENTS += ["AKIA", "ABCD1234", "0123456789ab", "short"]


def find_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def literals(text):
    return [
        text[span.start : span.end] for span in FINDER(text) if span.kind == "literal"
    ]


def test_secret_report_matches_reference_regexes(spark, corpus):
    data_dir, texts = corpus
    rows = collect_by_id(secret_report(spark, data_dir))
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        spans = find_expected_spans(texts[doc_id] or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == (
            *(sum(span[0] == kind for span in spans) for kind in RULES),
            sha256(serialized),
        )
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("literal")
            )
            == serialized
        )
        assert spans or not row.spans


@settings(deadline=None, max_examples=1500, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in FINDER(text) if span.kind in BASE_KINDS
    ] == find_expected_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ('db_pass: str = "w1nter!Moon"', ["w1nter!Moon"]),
        ('{"user": "jo", "clientSecret": "#9 \\"odd\\""}', ['#9 \\"odd\\"']),
        ("settings['AUTH'] => `k3y-0f-m1ne`", ["k3y-0f-m1ne"]),
        ("export SIGNING_KEY=zx81!spectrum\n", ["zx81!spectrum"]),
        ("login:\n  user: jo77jo77\n  passphrase: tr0ub4dor#3\n", ["tr0ub4dor#3"]),
        ("<server><password>b4ttery-st4ple</password></server>", ["b4ttery-st4ple"]),
        ('url = "Server=db;Uid=jo;Pwd=n0t-4-real;"', ["n0t-4-real"]),
        (
            'var privateKey string = """line one9\nline-two-of-the-key"""',
            ["line one9\nline-two-of-the-key"],
        ),
        (
            'a = "Qx7!"\nb := "p9#Lm"\nname = "unrelated"\nboth = a + b\nself.password = both',
            ["Qx7!", "p9#Lm"],
        ),
        (
            'PART=k9Xw2mQ8\nheaders["Authorization"] = f"Bearer {PART}"',
            ["k9Xw2mQ8", "Bearer "],
        ),
        ("RAW=k9Xw2mQ8\nDB_PASSWORD=${RAW}", ["k9Xw2mQ8"]),
        ('x = "old-v4lue-1"\nx = "new-v4lue-2"\napi_key = x', ["new-v4lue-2"]),
    ],
)
def test_detects_literals_that_flow_into_sensitive_names(text, expected):
    assert literals(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'password = "<your password>"; pwd = "changeme"; auth = "********"; pass = ""',
        'token_url = "k9Xw2mQ8zz"; password_label = "Type it here"; bypass = "k9Xw2mQ8zz"',
        'pwd = os.environ["DB_PWD"]\nauth = make_auth(user)\nconnect(pwd=user_input)\nPWD=${UNKNOWN}',
        'if pwd == "k9Xw2mQ8zz": return',
        "They crossed the pass: 14000ft of snow lay on it.",
        'credentials = "ask the front desk for these"',
    ],
)
def test_ignores_placeholders_code_and_prose(text):
    assert literals(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "=",
        "a=",
        'a="',
        "a='''x",
        "a = a + a\n",
        'a="b"+',
        "a:\t",
        "<a>",
        " ",
        'a="{b}" ',
    ],
)
def test_scans_repeated_assignments_in_linear_time(unit):
    assert "k9Xw2mQ8zz" in literals(
        'a = "k9"\n' + unit * 20_000 + '\npwd = "k9Xw2mQ8zz"'
    )


def test_masked_text_contains_no_secrets():
    text = (
        'token = "'
        + "0123456789abcdef" * 2
        + '" and AKIA'
        + "EXAMPLE0" * 2
        + "\nb = 'k9Xw2mQ8'\npwd = b"
    )
    masked = mask_text(text, FINDER(text), "[SECRET]")
    assert masked == "token = \"[SECRET]\" and [SECRET]\nb = '[SECRET]'\npwd = b"
    assert FINDER(masked) == []


def test_redaction_preserves_all_rows_and_columns(spark):
    docs_df = create_documents_df(
        spark,
        ["passwd: abc123xyz", "passwd: abc123xyz", None, "clean"],
        ids=[1, 1, None, 2],
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row[:2] for row in redacted_df.collect()] == [
        (1, "passwd: [SECRET]")
    ] * 2 + [(None, None), (2, "clean")]
