"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URL schemes and keywords such as
"IBAN" or "password". A small parser then expands each anchor into a candidate span, and a validator
such as a checksum accepts or rejects it. Most text contains no anchors and is never parsed.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.frames import map_column_chunks, sanitize_text, with_struct_fields

Span = tuple[int, int]

# Takes the text, an anchor's span, and the earliest offset at which a candidate may start.
Parser = Callable[[str, Span, int], Span | None]

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

_EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_IPV6_CHARACTERS = string.hexdigits + ":"

# Separator allowed between a keyword and its value, as in "account no.: 123".
_KEYWORD_SEPARATOR_PATTERN = (
    r"(?i:[ _-]?(?:number|num|no|nr|id)\b\.?)?(?: is)?[ \t:#=.\"']{1,6}"
)

_OBFUSCATED_DOMAIN_PATTERN = (
    r"[A-Za-z0-9-]++(?:(?:\.|(?i: ?[\[(]dot[\])] ?))[A-Za-z0-9-]++)+"
)
_STREET_PREFIX_PATTERN = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w.'-]{0,20}|[0-9]{1,3}[a-z]{2})){1,3}\Z"
)
_URL_PATTERN = r"\b[^\s<>\"']*[\w/=]"
_PRIVATE_URL_PATTERN = re.compile(
    r"(?i)^\w+://[^/?#@]+@|[?&](?:(?:access_)?token|api_?key|password|session|email)=."
)
_IBAN_PATTERN = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"

# Anchor keywords, in lowercase.
_OBFUSCATED_AT_SIGNS = (" [at] ", "[at]", " (at) ", "(at)")
_URL_SCHEMES = (
    "http https ftp sftp ssh postgres postgresql mysql mongodb redis amqp".split()
)
_PHONE_KEYWORDS = ("tel", "telephone", "phone", "mobile", "fax")
_ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "routing",
    "passport",
    "konto",
    "compte",
    "cuenta",
)
_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "token",
    "secret",
    "api_key",
    "api key",
    "apikey",
    "access_key",
)
_STREET_KEYWORDS = (
    "street",
    "avenue",
    "road",
    "boulevard",
    "lane",
    "drive",
    "st.",
    "ave.",
    "rd.",
    "blvd.",
)


class PiiKind(NamedTuple):
    name: str
    anchors: Iterable[str]
    parse: Parser
    is_valid: Callable[[str], object] = bool


def find_personal_data(docs_df: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``pii_spans`` column with the ``kind``, ``start`` and ``end`` of each match, in code points.

    End offsets are exclusive. Spans are sorted by start, then in ``PII_KINDS`` order. Within a kind,
    candidates are matched left to right without overlap, and substrings of a rejected one are not retried.
    Spans of different kinds may overlap. Null and empty texts have no spans. Each text is scanned in full,
    independently and in linear time, so duplicate rows get identical results and empty input stays empty.
    Other columns are preserved unless they share a name with an output column.
    """

    def find_spans(texts: pa.Array) -> list:
        automaton = _build_automaton()
        return [_find_pii_spans(doc, automaton) for doc in texts.to_pylist()]

    return docs_df.withColumn(
        "pii_spans", map_column_chunks(find_spans, sanitize_text(text), _SPANS_SCHEMA)
    )


def redact_personal_data(docs_df: DataFrame, text: str = "text") -> DataFrame:
    """Like :func:`find_personal_data`, but also add a ``redacted`` column with each span replaced by ``[KIND]``.

    Overlapping spans are merged and masked with the kind of the first. Null text becomes an empty string.
    """

    def redact(texts: pa.Array) -> list:
        automaton = _build_automaton()
        doc_spans = (
            (doc, _find_pii_spans(doc, automaton)) for doc in texts.to_pylist()
        )
        return [(spans, _mask_spans(doc, spans)) for doc, spans in doc_spans]

    return with_struct_fields(
        docs_df,
        map_column_chunks(
            redact, sanitize_text(text), f"pii_spans {_SPANS_SCHEMA}, redacted string"
        ),
    )


def _around_anchor_parser(
    left_chars: str, right_regex: str, may_start_at_anchor: bool = False
) -> Parser:
    """Build a parser that expands an anchor left over ``left_chars`` and right by matching ``right_regex``."""
    pattern = re.compile(right_regex)

    def parse(text: str, anchor: Span, floor: int) -> Span | None:
        start = anchor[0]
        right_match = pattern.match(text, anchor[1])
        while right_match and start > floor and text[start - 1] in left_chars:
            start -= 1
        return (
            (start, right_match.end())
            if right_match and (may_start_at_anchor or start < anchor[0])
            else None
        )

    return parse


def _from_anchor_parser(regex: str) -> Parser:
    """Build a parser that matches ``regex`` from the start of the anchor."""
    pattern = re.compile(regex)
    return (
        lambda text, anchor, floor: (match := pattern.match(text, anchor[0]))
        and match.span()
    )


def _after_keyword_parser(
    value_regex: str, separator_regex: str = _KEYWORD_SEPARATOR_PATTERN
) -> Parser:
    """Build a parser that matches the value after a keyword, unless the keyword is a suffix of a longer word."""
    pattern = re.compile(f"{separator_regex}({value_regex})")

    def parse(text: str, anchor: Span, floor: int) -> Span | None:
        match = (
            None
            if text[anchor[0] - 1 : anchor[0]].isalpha()
            else pattern.match(text, anchor[1])
        )
        return match and match.span(1)

    return parse


def _parse_street_address(text: str, anchor: Span, floor: int) -> Span | None:
    start, end = anchor
    match = _STREET_PREFIX_PATTERN.search(text, max(floor, start - 80), start)
    return (match.start(), end) if match and not text[end : end + 1].isalpha() else None


def _extract_digits(candidate: str) -> list[int]:
    return [int(character) for character in candidate if character in string.digits]


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda candidate: min_digits <= len(_extract_digits(candidate)) <= max_digits


def _is_ipv4(candidate: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in candidate.split("."))


def _is_ipv6(candidate: str) -> bool:
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    # Reject slices and scoped names in source code, such as "1::2" and "a::b", which also parse as IPv6.
    return len(re.findall(r"\w+", candidate)) >= 3 and bool(_extract_digits(candidate))


def _is_card(candidate: str) -> bool:
    digits = _extract_digits(candidate)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(candidate: str) -> bool:
    normalized = candidate.replace(" ", "")
    number = "".join(
        str(int(character, 36)) for character in normalized[4:] + normalized[:4]
    )
    return 15 <= len(normalized) <= 34 and int(number) % 97 == 1


def _is_ssn(candidate: str) -> bool:
    digits = re.sub("[ -]", "", candidate)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


PII_KINDS = (
    PiiKind(
        "email",
        "@",
        _around_anchor_parser(
            _EMAIL_LOCAL_CHARACTERS, r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
    ),
    PiiKind(
        "ip",
        string.digits,
        _from_anchor_parser(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4,
    ),
    PiiKind(
        "card", string.digits, _from_anchor_parser(r"[0-9](?:[ -]?[0-9])++"), _is_card
    ),
    PiiKind(
        "phone",
        "+",
        _from_anchor_parser(r"\+[0-9][ ().0-9-]+[0-9]"),
        _digit_count_validator(10, 15),
    ),
    PiiKind(
        "spelled_email",
        _OBFUSCATED_AT_SIGNS,
        _around_anchor_parser(_EMAIL_LOCAL_CHARACTERS, _OBFUSCATED_DOMAIN_PATTERN),
    ),
    PiiKind(
        "ipv6",
        ":",
        _around_anchor_parser(
            _IPV6_CHARACTERS, "[0-9A-Fa-f:]*", may_start_at_anchor=True
        ),
        _is_ipv6,
    ),
    PiiKind(
        "local_phone",
        _PHONE_KEYWORDS,
        _after_keyword_parser(r"\(?[0-9][ ()/.0-9-]{5,20}[0-9]\b"),
        _digit_count_validator(7, 15),
    ),
    PiiKind(
        "url",
        [f"{scheme}://" for scheme in _URL_SCHEMES],
        _from_anchor_parser(_URL_PATTERN),
        _PRIVATE_URL_PATTERN.search,
    ),
    PiiKind(
        "address",
        [f" {keyword}" for keyword in _STREET_KEYWORDS],
        _parse_street_address,
    ),
    PiiKind("iban", ["iban"], _after_keyword_parser(_IBAN_PATTERN), _is_iban),
    PiiKind(
        "ssn",
        ("ssn", "social security"),
        _after_keyword_parser(r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b"),
        _is_ssn,
    ),
    PiiKind(
        "account",
        _ACCOUNT_KEYWORDS,
        _after_keyword_parser(r"[A-Z]{0,3}[0-9][0-9-]{4,22}[0-9]\b"),
        _digit_count_validator(6, 20),
    ),
    PiiKind(
        "secret",
        _SECRET_KEYWORDS,
        _after_keyword_parser(
            r"[^\s\"',;]{8,}+", r"[\"']?[ \t]{0,4}[:=][ \t]{0,4}[\"']?"
        ),
    ),
)


def _build_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and the indices of its kinds in ``PII_KINDS``."""
    kinds_by_anchor = defaultdict(list)
    automaton = ahocorasick.Automaton()
    for kind_idx, kind in enumerate(PII_KINDS):
        for anchor in kind.anchors:
            kinds_by_anchor[anchor].append(kind_idx)
    for anchor, kind_indices in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kind_indices))
    automaton.make_automaton()
    return automaton


def _find_pii_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    matches, min_starts = [], [0] * len(PII_KINDS)
    # Lowercasing bytes only affects ASCII, so character offsets are preserved.
    for last_idx, (length, kind_indices) in automaton.iter(
        text.encode().lower().decode()
    ):
        anchor = last_idx + 1 - length, last_idx + 1
        for kind_idx in kind_indices:
            if anchor[0] >= min_starts[kind_idx] and (
                span := PII_KINDS[kind_idx].parse(text, anchor, min_starts[kind_idx])
            ):
                start, min_starts[kind_idx] = span
                if PII_KINDS[kind_idx].is_valid(text[start : min_starts[kind_idx]]):
                    matches.append((start, kind_idx, min_starts[kind_idx]))
    return [
        (PII_KINDS[kind_idx].name, start, end)
        for start, kind_idx, end in sorted(matches)
    ]


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, masked_end = [], 0
    for kind, start, end in spans:
        if start >= masked_end:
            parts += [text[masked_end:start], f"[{kind.upper()}]"]
        masked_end = max(masked_end, end)
    return "".join((*parts, text[masked_end:]))
