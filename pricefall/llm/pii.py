"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URL schemes and keywords. A parser
for each PII kind expands its anchor to a candidate span and validates it. The rest of the text is not
rescanned, and no parser revisits input it has consumed, so the runtime is linear in the text length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pricefall.llm.arrays import to_python_strings
from pricefall.llm.runtime import apply_text_udf

# ``pan`` and ``tel`` are card and phone numbers that are only valid once split from adjacent digits.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "pan",
    "tel",
    "url",
    "handle",
    "street",
    "iban",
    "account",
    "secret",
)

URL_SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
STREET_KEYWORDS = (" street", " avenue", " road", " boulevard", " lane", " drive")
ACCOUNT_KEYWORDS = ("account", "acct", "passport", "ssn", "konto", "compte", "cuenta")
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
)

_SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_DIGITS = frozenset(string.digits)
_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")

# Patterns that start at an anchor. Each is matched only at the anchor position.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_TRAILING_OCTETS = re.compile(r"(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[A-Za-z]+://[A-Za-z0-9\[][^\s<>\"]*")
_HANDLE = re.compile(r"(?<![\w.%+@-])@[A-Za-z_][A-Za-z0-9_]{2,29}(?![\w@-]|\.\w)")
_IBAN = re.compile(r"(?i:iban)[ :=]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_ACCOUNT = re.compile(
    r"(?i)\b[a-z]{3,8}(?:\.? (?:number|no|nr|id))?[ .:=#]{1,4}([a-z]{0,3}[0-9](?:-?[0-9]){5,24})\b"
)
_SECRET = re.compile(r"[A-Za-z_-]{5,24}[\"']? ?[:=] ?[\"']?([^\s\"',;]{8,})")

# Patterns for card numbers within a run of digit groups, and for addresses ending in a street keyword.
_CARD_LAYOUT = re.compile(
    r"(?<![0-9])(?=([0-9]{15,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9]))"
)
_STREET_NUMBER_AND_NAME = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]{1,19}){1,3}\Z"
)
_STREET_SUFFIX = re.compile(
    r" (?:{})\b".format(
        "|".join(keyword.strip().title() for keyword in STREET_KEYWORDS)
    )
)


class Span(NamedTuple):
    """A PII match. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# A parser takes the text, the anchor offset and its last stop offset, and returns its new stop offset and any spans.
ParseResult = tuple[int, list[Span]]
Parser = Callable[[str, int, int], ParseResult]


def find_pii(docs: DataFrame) -> DataFrame:
    """Add a ``pii`` column with each match's ``kind``, ``start`` and ``end``, ordered by ``KINDS`` and then by start.

    Candidates of a base kind are leftmost and non-overlapping, and one that fails validation is not retried
    as that kind. Matches of different kinds may overlap. Null or empty text has no matches.
    """

    def detect_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            [find_spans(text) for text in to_python_strings(texts)], _SPAN_TYPE
        )

    return docs.withColumn(
        "pii",
        apply_text_udf(
            docs.sparkSession,
            detect_batch,
            "array<struct<kind:string,start:int,end:int>>",
        ),
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``. Nulls and texts without PII are unchanged."""

    def redact_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            ["".join(_iter_redacted_parts(text)) for text in to_python_strings(texts)],
            pa.string(),
        )

    return docs.withColumn(
        "text",
        when(
            col("text").isNotNull(),
            apply_text_udf(docs.sparkSession, redact_batch, "string"),
        ),
    )


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text."""
    spans: list[Span] = []
    parser_offsets: dict[Parser, int] = {}
    # Lowercasing bytes only affects A-Z, so offsets are preserved.
    for last_index, (length, parsers) in _build_automaton().iter(
        text.encode().lower().decode()
    ):
        anchor = last_index + 1 - length
        for parser in parsers:
            if anchor >= (floor := parser_offsets.get(parser, 0)):
                parser_offsets[parser], new_spans = parser(text, anchor, floor)
                spans += new_spans
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def _iter_redacted_parts(text: str) -> Iterator[str]:
    """Yield the parts of the redacted text. Overlapping spans are merged and use the first span's placeholder."""
    offset = 0
    for span in sorted(find_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            yield f"{text[offset : span.start]}[{span.kind.upper()}]"
        offset = max(offset, span.end)
    yield text[offset:]


@cache
def _build_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = {
        "@": (_parse_email, _parse_handle),
        "iban": (_parse_iban,),
        **{digit: (_parse_card,) for digit in string.digits},
        **{f".{digit}": (_parse_ip,) for digit in string.digits},
        **{f"+{digit}": (_parse_phone,) for digit in string.digits},
        **dict.fromkeys(URL_SCHEMES, (_parse_url,)),
        **dict.fromkeys(STREET_KEYWORDS, (_parse_street,)),
        **dict.fromkeys(ACCOUNT_KEYWORDS, (_parse_account,)),
        **dict.fromkeys(SECRET_KEYWORDS, (_parse_secret,)),
    }
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def _expand_left(
    text: str, start: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(candidate: str) -> list[int]:
    return [int(character) for character in candidate if character in _DIGITS]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _parse_email(text: str, anchor: int, floor: int) -> ParseResult:
    start = _expand_left(text, anchor, floor, _EMAIL_LOCAL_CHARS)
    if start < anchor and (domain_match := _DOMAIN.match(text, anchor)):
        return domain_match.end(), [Span("email", start, domain_match.end())]
    return floor, []


def _parse_ip(text: str, anchor: int, floor: int) -> ParseResult:
    start = _expand_left(text, anchor, floor, _DIGITS)
    if start == anchor or not (match := _TRAILING_OCTETS.match(text, anchor)):
        return floor, []
    octets = [
        octet.lstrip("0") or "0" for octet in text[start : match.end()].split(".")
    ]
    is_valid = all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    return match.end(), [Span("ip", start, match.end())] if is_valid else []


def _parse_card(text: str, anchor: int, floor: int) -> ParseResult:
    end = _DIGIT_GROUPS.match(text, anchor).end()
    if end - anchor < 15:
        return end, []
    digits = _extract_digits(text[anchor:end])
    if 16 <= len(digits) <= 19 and _passes_luhn(digits):
        return end, [Span("card", anchor, end)]
    spans: list[Span] = []
    for match in _CARD_LAYOUT.finditer(text, anchor, end):
        if (not spans or match.start() > spans[-1].end) and _passes_luhn(
            _extract_digits(match[1])
        ):
            spans.append(Span("pan", *match.span(1)))
    return end, spans


def _parse_phone(text: str, anchor: int, floor: int) -> ParseResult:
    if not (match := _PHONE_NUMBER.match(text, anchor)):
        return floor, []
    digit_ends = [
        index + 1 for index in range(anchor, match.end()) if text[index] in _DIGITS
    ]
    if 8 <= len(digit_ends) <= 15:
        return match.end(), [Span("phone", anchor, match.end())]
    group_ends = [end for end in digit_ends[7:15] if text.startswith((" ", ". "), end)]
    return match.end(), [Span("tel", anchor, end) for end in group_ends[-1:]]


def _parse_url(text: str, anchor: int, floor: int) -> ParseResult:
    if not (match := _URL.match(text, anchor)):
        return floor, []
    return match.end(), [Span("url", anchor, anchor + len(match[0].rstrip(".,;:!?')")))]


def _parse_handle(text: str, anchor: int, floor: int) -> ParseResult:
    match = _HANDLE.match(text, anchor)
    return (match.end(), [Span("handle", *match.span())]) if match else (floor, [])


def _parse_street(text: str, anchor: int, floor: int) -> ParseResult:
    suffix_match = _STREET_SUFFIX.match(text, anchor)
    address_match = suffix_match and _STREET_NUMBER_AND_NAME.search(
        text, max(floor, anchor - 70), anchor
    )
    return (
        (
            suffix_match.end(),
            [Span("street", address_match.start(), suffix_match.end())],
        )
        if address_match
        else (floor, [])
    )


def _parse_iban(text: str, anchor: int, floor: int) -> ParseResult:
    """Find the longest candidate that ends at a word boundary and passes the mod-97 checksum."""
    if match := _IBAN.match(text, anchor):
        start = match.start(1)
        for end in range(match.end(), start + 14, -1):
            iban = text[start:end].replace(" ", "")
            number = int(
                "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
            )
            if (
                len(iban) >= 15
                and not text[end : end + 1].isalnum()
                and number % 97 == 1
            ):
                return end, [Span("iban", start, end)]
    return floor, []


def _parse_account(text: str, anchor: int, floor: int) -> ParseResult:
    match = _ACCOUNT.match(text, anchor)
    return (match.end(), [Span("account", *match.span(1))]) if match else (floor, [])


def _parse_secret(text: str, anchor: int, floor: int) -> ParseResult:
    """Match an assigned value of at least eight characters, ignoring unquoted alphabetic words."""
    if not (match := _SECRET.match(text, anchor)):
        return floor, []
    is_valid = text[match.start(1) - 1] in "\"'" or not match[1].rstrip(".!?").isalpha()
    return match.end(), [Span("secret", *match.span(1))] if is_valid else []
