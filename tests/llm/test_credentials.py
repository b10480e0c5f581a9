"""Test that strong credentials are always reported, and weak ones only near a complementary match.

Every key, password and host in this file is fake test data.
"""

import random
import re
from collections import Counter

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tillhouse.llm.credentials import scan_credentials

KEY_ID = "AKIA" + "MADEUP00" * 2
BARE_SECRET = "madeUp0/" * 5

CASES = {
    f"{KEY_ID} and {BARE_SECRET}": [("access", KEY_ID), ("bare_secret", BARE_SECRET)],
    f"only {BARE_SECRET}": [],
    f"{KEY_ID}\n\n{BARE_SECRET}": [("access", KEY_ID)],
    f"{KEY_ID}\r\n[other]\r\n{BARE_SECRET}": [("access", KEY_ID)],
    f"{KEY_ID}{' ' * 300}{BARE_SECRET}": [
        ("access", KEY_ID),
        ("bare_secret", BARE_SECRET),
    ],
    f"{BARE_SECRET}{' ' * 301}{KEY_ID}": [("access", KEY_ID)],
    f"{KEY_ID} {'lowercase' * 5}": [("access", KEY_ID)],
    "😀 username: ann\npassword: nope1": [
        ("identifier", "username: ann"),
        ("short_secret", "password: nope1"),
    ],
    "password: nope1 pwd=nope2": [],
    "username: ann at https://db.example.com": [],
    "mysql://ann:nope@db.example.com:3306/shop": [
        ("identifier", "ann"),
        ("url_password", "nope"),
        ("endpoint", "db.example.com:3306"),
    ],
    f'host=db.example.com token="{BARE_SECRET}"': [
        ("endpoint", "host=db.example.com"),
        ("assign", f'token="{BARE_SECRET}'),
    ],
    "endpoint: https://s3.example.com\nsecret_key = nope": [
        ("endpoint", "https://s3.example.com"),
        ("named_secret", "secret_key = nope"),
    ],
}


def reference_strong_spans(text):
    assignment_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern += r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_weak_matches_require_complementary_match_in_scope(spark):
    texts = list(CASES)
    spans_by_doc = dict(
        scan_credentials(create_documents_df(spark, list(enumerate(texts)))).collect()
    )
    assert {
        text: [
            (span.kind, text[span.start : span.end]) for span in spans_by_doc[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    } == CASES
    assert [span.partner_start for span in spans_by_doc[0]] == [len(KEY_ID) + 5, 0]


def test_strong_spans_match_reference_regexes(spark):
    fragments = ["token", "PassWD", "api_key", "ſecret", "=", ": ", '"', "'", " ", "\n"]
    fragments += [
        "AKIA",
        "😀",
        "é",
        "token=",
        "secret: ",
        "0123456",
        "abcdef12",
        "ABCDEFG",
        "x.y",
    ]
    rng = random.Random(3)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(80)))) for n in range(2000)
    ]
    rows += [
        *make_edge_case_documents(),
        (7000, generate_text(1, 50_000) + f" {KEY_ID} pwd=nope" * 3000),
    ] * 2
    strong_kinds = ("assign", "access", "hex")
    actual = Counter(
        (
            doc_id,
            tuple((s.kind, s.start, s.end) for s in spans if s.kind in strong_kinds),
        )
        for doc_id, spans in scan_credentials(
            create_documents_df(spark, rows)
        ).collect()
    )
    assert actual == Counter(
        (doc_id, reference_strong_spans(text or "")) for doc_id, text in rows
    )


def test_interval_join_finds_nearest_complementary_match(spark):
    rng, text, spans = random.Random(4), "", []
    for fragment in rng.choices(["pwd=nope", "login=ann"], k=400):
        text += " " * rng.randint(1, 30)
        spans.append((len(text), len(text + fragment), fragment))
        text += fragment
    expected = []
    for start, end, fragment in spans:
        gap, partner_start = min(
            (max(s - end, start - e), s) for s, e, other in spans if other != fragment
        )
        expected += [(start, partner_start)] * (gap <= 25)

    [row] = scan_credentials(
        create_documents_df(spark, [(1, text)]), reach=25
    ).collect()
    assert [(span.start, span.partner_start) for span in row.spans] == expected
