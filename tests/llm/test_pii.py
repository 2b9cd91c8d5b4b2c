"""Test anchor-based PII detection against a full regex scan. All addresses, numbers and secrets are synthetic."""

import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricefall.llm.pii import BASE_KINDS, find_pii, find_spans, redact_pii
from tests.llm.support import collect_multiset, documents, make_edge_case_documents

CARD = "4111111111111111"


def digits(text):
    return re.sub("[^0-9]", "", text)


def is_luhn_valid(number):
    return (
        sum(
            sum(map(int, str(int(digit) * (1 + i % 2))))
            for i, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and is_luhn_valid(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}
FRAGMENTS = [
    *"@.+- ()a1Z0é👓İ٣\n",
    "a@b.c",
    "@x.y",
    "1.2",
    ".255",
    ".256",
    "0000",
    "+1 555",
    "010-99",
    CARD,
    "4111 ",
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_pii_kinds_match_regex_scan(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [span for span in find_spans(text) if span.kind in BASE_KINDS] == expected


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (
            "See HTTPS://a:pw@example.org/?b=1.",
            [("email", "pw@example.org"), ("url", "HTTPS://a:pw@example.org/?b=1")],
        ),
        ("Ask @some_one, not a@b or @me.", [("handle", "@some_one")]),
        ("At 12 Old Mill Road; 3 Cats road on.", [("street", "12 Old Mill Road")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC X",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83 WEST 1234 5698 7654 32", []),
        (
            "Account no. 12-345678, account 12, discount 1234567",
            [("account", "12-345678")],
        ),
        (
            'auth_token = "0a1b2c3d4e5f" and a secret: something',
            [("secret", "0a1b2c3d4e5f")],
        ),
        (f"{CARD} {CARD}", [("pan", CARD), ("pan", CARD)]),
        (
            "+1 (555) 010-0199 192.0.2.17",
            [("ip", "192.0.2.17"), ("tel", "+1 (555) 010-0199")],
        ),
    ],
)
def test_detects_additional_pii_kinds(text, found):
    assert [(kind, text[start:end]) for kind, start, end in find_spans(text)] == found


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "a@",
        "1",
        "1.",
        "1 ",
        "+1",
        "@a-",
        "token=",
        "http://",
        " road",
        "iban DE00",
    ],
)
def test_adversarial_input_takes_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 50_000 + "@")
    assert time.process_time() - start_time < 3


def test_redaction_replaces_overlapping_spans_once_and_preserves_other_rows(spark):
    pii_text = f"👓 ann@192.0.2.1, +1 555 010 0199 or {CARD}."
    docs_df = documents(spark, [*make_edge_case_documents(), (50, pii_text)])
    redacted_df = redact_pii(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_multiset(redacted_df, "doc_id", "text") == Counter(
        [*make_edge_case_documents(), (50, "👓 [EMAIL], [PHONE] or [CARD].")]
    )
    (row,) = find_pii(docs_df).where("size(pii) > 0").collect()
    assert row.pii == [
        ("email", 2, 15),
        ("ip", 6, 15),
        ("card", 36, 52),
        ("phone", 17, 32),
    ]
