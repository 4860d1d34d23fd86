"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from sundown.llm import queries
from sundown.llm.secret_scan import find_secrets
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import sql_frame

FAKE_AWS_ACCESS_KEY = "AKIA" + "TEST" * 4
FAKE_SECRET = "madeUpKey0" * 4
SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def find_high_confidence_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *match.span())
        for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts):
    return [
        row.spans
        for row in find_secrets(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_query_matches_python_regex_reference(spark, small):
    result = (
        queries.secret_spans(spark, small)
        .toPandas()
        .merge(sql_frame(small, "SELECT * FROM documents"), "outer")
    )
    assert result.spans.str.len().sum() > 0
    for row in result.itertuples():
        spans = find_high_confidence_spans(row.text)
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and set(
            span_strings
        ) <= set(row.spans.split(","))
        assert spans or not row.spans


def test_high_confidence_spans_match_reference_on_random_input(spark):
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "secret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "abcdef",
        "12ab",
        "😀",
        "\n",
        "é",
    ]
    fragments += ["AKIA", "ABCDEFGH", "0123456789ab", "token=", "passwd: "]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(400)] + [
        "secret=token: abcdefgh"
    ]
    for text, spans in zip(texts, scan(spark, texts), strict=True):
        assert [
            (span.kind, span.start, span.end) for span in spans if span.strong
        ] == find_high_confidence_spans(text)


def test_low_confidence_spans_require_complementary_span_in_scope(spark):
    cases = {
        f"key {FAKE_SECRET} alone": [],
        "user=anna host=db.example.org": [],
        f"{FAKE_SECRET} {FAKE_SECRET}": [],
        f"{FAKE_AWS_ACCESS_KEY}\n{FAKE_SECRET}": ["access", "opaque"],
        f"{FAKE_AWS_ACCESS_KEY}\n \n{FAKE_SECRET}": ["access"],
        f"{FAKE_AWS_ACCESS_KEY}\n[other]\n{FAKE_SECRET}": ["access"],
        f"{FAKE_AWS_ACCESS_KEY}{' ' * 200}{FAKE_SECRET}": ["access", "opaque"],
        f"{FAKE_AWS_ACCESS_KEY}{' ' * 201}{FAKE_SECRET}": ["access", "opaque"],
        f"{FAKE_AWS_ACCESS_KEY} {'plainlowercase' * 3}": ["access"],
        "host=db.example.org:5432 user=anna password=abc": [
            "host",
            "account",
            "short_password",
        ],
        "password=abc": [],
        "https://example.org token=madeup123": ["url", "assign"],
    }
    actual = scan(spark, cases)
    assert [[span.kind for span in spans] for spans in actual] == list(cases.values())
    assert [(span.start, span.end, span.partner) for span in actual[3]] == [
        (0, 20, 21),
        (21, 61, 0),
    ]


def test_secret_key_pairs_with_access_key_id_across_long_value(spark):
    text = f"[default]\nid = {FAKE_AWS_ACCESS_KEY}\naws_session_token = {'madeup' * 150}\naws_secret_access_key = {FAKE_SECRET}"
    [spans] = scan(spark, [text])
    assert [span.kind for span in spans] == ["access", "assign", "opaque"]
    assert (spans[-1].start, spans[-1].partner) == (
        text.index(FAKE_SECRET),
        text.index(FAKE_AWS_ACCESS_KEY),
    )


def test_partner_is_nearest_complementary_span(spark):
    fragments = [
        FAKE_AWS_ACCESS_KEY,
        FAKE_SECRET,
        "user=",
        "user=anna",
        "pwd=abc",
        "token=",
        "ab" * 12,
        "ftp://a.b",
        " ",
        ";",
        " " * 300,
    ]
    rng = random.Random(2)
    texts = [
        f"{FAKE_AWS_ACCESS_KEY} {''.join(rng.choices(fragments, k=25))} pwd=abc"
        for _ in range(200)
    ]
    secret_kinds = {"assign", "hex", "opaque", "short_password"}
    for spans in scan(spark, texts):
        for span in spans:
            candidates = [
                other
                for other in spans
                if (other.kind in secret_kinds) != (span.kind in secret_kinds)
            ]
            gaps = [
                (max(other.start - span.end, span.start - other.end), other.start)
                for other in candidates
            ]
            assert span.partner == min(gap for gap in gaps if gap[0] >= 0)[1]


def test_finds_all_credentials_in_long_text(spark):
    [spans] = scan(spark, ["user=anna pwd=abc; " * 5000])
    assert len(spans) == 10_000 and spans[-1].end == 19 * 5000 - 2


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (None, FAKE_AWS_ACCESS_KEY),
        (1, None),
        (2, ""),
        (3, FAKE_AWS_ACCESS_KEY),
        (3, FAKE_AWS_ACCESS_KEY),
        (3, FAKE_SECRET),
    ]
    actual = find_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    span_counts = sorted((row.doc_id or 0, len(row.spans)) for row in actual)
    assert span_counts == [(0, 1), (1, 0), (2, 0), (3, 0), (3, 1), (3, 1)]
    assert find_secrets(documents(spark, [])).count() == 0
