"""Tests for secret scanning. All credentials, accounts and hosts are fake."""

import hashlib
import random
import re

import regex

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    with_conflicting_columns,
)
from voltrail.llm import queries
from voltrail.llm.secret_scan import BOUNDARY, PATTERNS, SECRET, scan_secrets

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "MadeUp0/" * 5
HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *(
        ACCESS_ID,
        ACCESS_ID[:-1],
        RANDOM_KEY,
        HEX,
        HEX[:23],
        f'token = "{HEX}"',
        "PassWord:'made-up'",
    ),
    *("token:", "api_key="),
    *(
        "secret=short",
        "pwd=none",
        "user=nobody",
        "host: db.invalid",
        "https://example.invalid/a",
        "192.0.2.1:80",
    ),
    *(
        "db://nobody:none@db.invalid",
        "db://",
        ":none@",
        "Authorization: Bearer made-up-0",
    ),
    *(" ", " ", " ", "\n", "\n\n", "\n[other]\n", "é🙂", "ſecret=made-up", "z" * 25),
]


def brute_force_secret_scan(text, max_distance=200):
    matches = sorted(
        (match.start(), pattern_index, match.end(), pattern)
        for pattern_index, pattern in enumerate(PATTERNS)
        for match in regex.finditer(pattern.regex, text or "", regex.ASCII)
        if len(match[pattern.value_group]) >= pattern.min_value
    )
    boundaries = [start for start, _, _, pattern in matches if pattern.role == BOUNDARY]
    candidates = [
        (start, end, pattern, sum(boundary <= start for boundary in boundaries))
        for start, _, end, pattern in matches
        if pattern.role != BOUNDARY
    ]
    for start, end, pattern, scope in candidates:
        is_linked = any(
            0 <= max(other_start - end, start - other_end) <= max_distance
            for other_start, other_end, other_pattern, other_scope in candidates
            if other_scope == scope
            and (other_pattern.role == SECRET) != (pattern.role == SECRET)
        )
        if pattern.is_base or is_linked:
            yield start, end, pattern.kind, pattern.role, pattern.is_base, is_linked


def collect_secret_spans(spark, *texts):
    rows = scan_secrets(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ]


def test_spans_match_brute_force_scan(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, texts[2]),
        (None, texts[3]),
        (None, texts[4]),
    ]
    actual = scan_secrets(documents(spark, rows), reach=26).collect()
    expected = sort_rows(
        (*row, list(brute_force_secret_scan(row[1], 26))) for row in rows
    )
    assert (
        sort_rows((row.doc_id, row.text, [*map(tuple, row.spans)]) for row in actual)
        == expected
    )


def test_weak_candidates_require_complementary_match_in_same_scope(spark):
    assert collect_secret_spans(
        spark,
        f"{ACCESS_ID}\n{RANDOM_KEY}",
        f"{ACCESS_ID}\n\n{RANDOM_KEY}",
        "user=nobody host=db.invalid",
        f"pwd=none {RANDOM_KEY}",
        "[a]\nuser=nobody\n[b]\nhost=db.invalid\npwd=none",
        "user=nobody" + " " * 200 + "pwd=none",
        "user=nobody" + " " * 201 + "pwd=none",
    ) == [
        [("access", ACCESS_ID), ("random_key", RANDOM_KEY)],
        [("access", ACCESS_ID)],
        [],
        [],
        [("host", "host=db.invalid"), ("weak_assign", "pwd=none")],
        [("account", "user=nobody"), ("weak_assign", "pwd=none")],
        [],
    ]


def test_parses_connection_urls_and_requires_endpoint_for_auth_header(spark):
    full_url = "postgres://nobody:made:up@db.invalid:5432/a"
    url_without_user = "redis://:none@[::1]"
    header = "Authorization: Bearer made-up-0"
    assert collect_secret_spans(
        spark,
        full_url,
        url_without_user,
        f'curl -H "{header}" https://example.invalid',
        header,
        "https://example.invalid:8080/a:b@c ssh://nobody@example.invalid mailto:nobody@example.invalid",
    ) == [
        [
            ("url_user", "nobody"),
            ("url_password", "made:up"),
            ("url_host", "db.invalid:5432"),
        ],
        [("url_password", "none"), ("url_host", "[::1]")],
        [("authorization", header), ("url", "https://example.invalid")],
        [],
        [],
    ]


def test_base_matches_need_no_link_and_rejected_matches_consume_input(spark):
    assert collect_secret_spans(
        spark, f'🙂 TOKEN" : "{HEX}"', "token:token:made-up", f"{HEX[:24]} {HEX[:23]}"
    ) == [
        [("assign", f'TOKEN" : "{HEX}'), ("hex", HEX)],
        [],
        [("hex", HEX[:24])],
    ]


def test_scans_long_text_with_many_credentials(spark):
    (spans,) = collect_secret_spans(
        spark, "é user=nobody pwd=none\n" * 40_000 + "f" * 500_000
    )
    assert spans == [
        ("account", "user=nobody"),
        ("weak_assign", "pwd=none"),
    ] * 40_000 + [("hex", "f" * 500_000)]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    row = scan_secrets(
        with_conflicting_columns(
            documents(spark, [(1, HEX)]), "spans", "start", "pattern", "text_hash"
        )
    ).first()
    assert (len(row.spans), row.start, row.pattern, row.text_hash) == (
        1,
        "mine",
        "mine",
        "mine",
    )
    assert scan_secrets(documents(spark, [])).collect() == []


def test_secret_findings_query_reports_every_document(spark, large_corpus):
    def build_expected_row(doc):
        spans = (
            list(brute_force_secret_scan(doc.text))
            if re.search("[0-9]|[:=]", doc.text)
            else []
        )
        formatted_spans = [
            (f"{kind}:{start}:{end}", is_base)
            for start, end, kind, _, is_base, _ in spans
        ]
        digest = hashlib.sha256(
            ",".join(span for span, is_base in formatted_spans if is_base).encode()
        ).hexdigest()
        counts = (
            sum(span[2] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc.doc_id,
            *counts,
            digest,
            ",".join(span for span, _ in formatted_spans),
        )

    docs = queries.read_corpus_table(spark, large_corpus).collect()
    assert sort_rows(
        queries.secret_findings(spark, large_corpus).drop("n_linked")
    ) == sort_rows(map(build_expected_row, docs))
