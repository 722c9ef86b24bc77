"""Personal data (PII) detection and redaction by anchor expansion.

A single Aho-Corasick pass finds every anchor that may indicate PII: at-signs, URL schemes, digit pairs and keywords
that precede an identifier. A small parser expands each anchor into a candidate span and validates it. Parsers skip
anchors inside an earlier candidate of the same kind, so run time is linear in the text length. Scanning a corpus
needs no shuffle.
"""

import re
import string
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct, when

from seatwise.llm.batches import map_texts
from seatwise.llm.columns import text_or_empty, with_struct_fields

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = _DIGITS | frozenset(string.ascii_lowercase)
_HOST_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_MAILBOX_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_URL_CHARS = _ALPHANUMERIC | frozenset("-._~:/?#@!$&*+,;=%")
_SECRET_CHARS = _ALPHANUMERIC | frozenset("-._~/+=!@#$%^&*")

_URL_SCHEMES = (
    "http://",
    "https://",
    "ftp://",
    "ssh://",
    "mysql://",
    "postgres://",
    "postgresql://",
    "mongodb://",
)
_ACCOUNT_KEYWORDS = ("account", "acct", "customer", "passport", "ssn")
_SECRET_KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
# Prefix of AWS access key ids, lowercased.
_ACCESS_KEY_PREFIX = "akia"

# Separators allowed between a keyword and its value.
_ACCOUNT_SEPARATOR_PATTERN = re.compile(r"(?: (?:number|no\.?|id))?[ :#=]{1,4}")
_ASSIGNMENT_PATTERN = re.compile(r"""["']? {0,3}[:=] {0,3}["']?""")
# URL components that identify a person: userinfo, a profile path or an identifying query parameter.
_PERSONAL_URL_PATTERN = re.compile(
    r"^[^/?#]+@|/(?:[~@]|(?:users?|profile|people)/)\w|[?&](?:user|uid|email|token|session)="
)

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


class Candidate(NamedTuple):
    """A span found by a parser, and whether it passed validation."""

    start: int
    end: int
    valid: bool


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a `spans` column of (kind, start, end) in code points, end exclusive, sorted in `KINDS` order, then by start.

    Spans of the same kind never overlap, with the leftmost candidate taking precedence; spans of different kinds may
    overlap. Null and empty texts have no spans, and long texts are scanned in full. Duplicate rows get the same spans,
    nulls in other columns have no effect, and empty input produces empty output. An existing `spans` column is
    overwritten; all other columns are preserved.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(find_spans(texts), pa.list_(_SPAN_TYPE))

    spans = map_texts(
        scan_batch,
        make_valid_utf8(text_or_empty(text_col)),
        "array<struct<kind:string,start:int,end:int>>",
    )
    return with_struct_fields(docs, struct(spans.alias("spans")))


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder such as `[EMAIL]`. Overlapping spans are merged; nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), find_spans(texts)), pa.string()
        )

    redacted = map_texts(
        redact_batch, make_valid_utf8(text_or_empty(text_col)), "string"
    )
    return docs.withColumn(text_col, when(col(text_col).isNotNull(), redacted))


def find_spans(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
    """Return the PII spans in each text. Parsers receive ASCII-lowercased text, which preserves offsets."""
    automaton = ahocorasick.Automaton()
    for kind_index, (_, anchors, parse) in enumerate(_DETECTORS):
        for anchor in anchors:
            automaton.add_word(anchor, (kind_index, len(anchor), parse))
    automaton.make_automaton()
    return [
        _expand_anchors(text, automaton) for text in pc.ascii_lower(texts).to_pylist()
    ]


def _expand_anchors(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    spans, min_starts = [], [0] * len(KINDS)
    for last_index, (kind_index, length, parse) in automaton.iter(text):
        start = last_index + 1 - length
        if start >= min_starts[kind_index] and (
            candidate := parse(text, start, last_index + 1, min_starts[kind_index])
        ):
            min_starts[kind_index] = candidate.end
            if candidate.valid:
                spans.append((kind_index, candidate.start, candidate.end))
    return [(KINDS[kind_index], start, end) for kind_index, start, end in sorted(spans)]


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, pos = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= pos:
            parts += [text[pos:start], f"[{kind.upper()}]"]
        pos = max(pos, end)
    return "".join(parts) + text[pos:]


def _scan_forward(text: str, pos: int, allowed: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: frozenset[str], min_pos: int) -> int:
    while pos > min_pos and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str, pos: int, allowed: frozenset[str], separators: str, most: int = -1
) -> tuple[list[str], int]:
    """Return up to `most` groups of allowed characters, delimited by single separators, and their end offset."""
    groups, end = [], pos
    while len(groups) != most and (stop := _scan_forward(text, pos, allowed)) > pos:
        groups.append(text[pos:stop])
        end, pos = stop, stop + 1
        if stop == len(text) or text[stop] not in separators:
            break
    return groups, end


def _is_word_start(text: str, pos: int) -> bool:
    return pos == 0 or not text[pos - 1].isalnum()


def _parse_email(text: str, start: int, end: int, min_start: int) -> Candidate | None:
    """Parse an email address: a local part, `@`, and a domain with at least two labels."""
    span_start = _scan_backward(text, start, _MAILBOX_CHARS, min_start)
    labels, span_end = _scan_groups(text, end, _HOST_LABEL_CHARS, ".")
    return (
        Candidate(span_start, span_end, True)
        if span_start < start and len(labels) > 1
        else None
    )


def _parse_ipv4(text: str, start: int, end: int, min_start: int) -> Candidate | None:
    """Parse four dot-separated octets. Valid if none exceeds 255."""
    span_start = _scan_backward(text, start, _DIGITS, min_start)
    octets, span_end = _scan_groups(text, span_start, _DIGITS, ".", most=4)
    in_range = all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets)
    return Candidate(span_start, span_end, in_range) if len(octets) == 4 else None


def _parse_card_number(text: str, start: int, end: int, min_start: int) -> Candidate:
    """Parse digit groups separated by single spaces or hyphens. Valid with 13 to 19 digits that pass the Luhn check."""
    groups, span_end = _scan_groups(text, start, _DIGITS, " -")
    digits = "".join(groups)
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return Candidate(
        start, span_end, 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0
    )


def _parse_phone_number(text: str, start: int, end: int, min_start: int) -> Candidate:
    """Parse a `+` followed by digits and common phone number punctuation. Valid with 9 to 15 digits."""
    span_end = _scan_backward(
        text, _scan_forward(text, end, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, end
    )
    return Candidate(
        start,
        span_end,
        9 <= sum(char in _DIGITS for char in text[start:span_end]) <= 15,
    )


def _parse_url(text: str, start: int, end: int, min_start: int) -> Candidate:
    """Parse a URL with a scheme, excluding trailing punctuation. Valid if it identifies a person."""
    span_start = _scan_backward(text, start, _ALPHANUMERIC, min_start)
    span_end = _scan_backward(
        text, _scan_forward(text, end, _URL_CHARS), frozenset(".,;:!?"), end
    )
    return Candidate(
        span_start, span_end, bool(_PERSONAL_URL_PATTERN.search(text[end:span_end]))
    )


def _parse_iban(text: str, start: int, end: int, min_start: int) -> Candidate | None:
    """Parse the longest sequence of groups after the keyword that passes the ISO 13616 mod-97 check."""
    if not (
        _is_word_start(text, start)
        and (separator := _ACCOUNT_SEPARATOR_PATTERN.match(text, end))
    ):
        return None
    groups, span_end = _scan_groups(text, separator.end(), _ALPHANUMERIC, " ", most=9)
    while len(iban := "".join(groups)) >= 15:
        if len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return Candidate(separator.end(), span_end, True)
        span_end -= len(groups.pop()) + 1
    return None


def _parse_account_id(
    text: str, start: int, end: int, min_start: int
) -> Candidate | None:
    """Parse the identifier after an account keyword. Valid with at least 6 digits and at most 24 characters."""
    if not (
        _is_word_start(text, start)
        and (separator := _ACCOUNT_SEPARATOR_PATTERN.match(text, end))
    ):
        return None
    groups, span_end = _scan_groups(text, separator.end(), _ALPHANUMERIC, "-")
    n_digits = sum(char in _DIGITS for group in groups for char in group)
    return (
        Candidate(separator.end(), span_end, True)
        if n_digits >= 6 and span_end - separator.end() <= 24
        else None
    )


def _parse_secret(text: str, start: int, end: int, min_start: int) -> Candidate | None:
    """Parse an access key id, or a value assigned to a secret keyword (at least 8 characters, not all letters)."""
    if text[start:end] == _ACCESS_KEY_PREFIX:
        span_end = _scan_forward(text, end, _ALPHANUMERIC)
        return Candidate(
            start, span_end, _is_word_start(text, start) and span_end - start == 20
        )
    if not (assignment := _ASSIGNMENT_PATTERN.match(text, end)):
        return None
    span_start = assignment.end()
    span_end = _scan_backward(
        text, _scan_forward(text, span_start, _SECRET_CHARS), frozenset("."), span_start
    )
    return Candidate(
        span_start,
        span_end,
        span_end - span_start >= 8 and not text[span_start:span_end].isalpha(),
    )


def _digit_pairs(*separators: str) -> tuple[str, ...]:
    return tuple(
        left + sep + right
        for left in string.digits
        for sep in separators
        for right in string.digits
    )


# Each parser receives the text, the anchor's start and end offsets, and the end of the previous candidate of its kind.
_DETECTORS: tuple[
    tuple[str, tuple[str, ...], Callable[[str, int, int, int], Candidate | None]], ...
] = (
    ("email", ("@",), _parse_email),
    ("ip", _digit_pairs("."), _parse_ipv4),
    ("card", _digit_pairs("", " ", "-"), _parse_card_number),
    ("phone", tuple(f"+{digit}" for digit in string.digits), _parse_phone_number),
    ("address", _URL_SCHEMES, _parse_url),
    ("iban", ("iban",), _parse_iban),
    ("account", _ACCOUNT_KEYWORDS, _parse_account_id),
    ("secret", (*_SECRET_KEYWORDS, _ACCESS_KEY_PREFIX), _parse_secret),
)
KINDS = tuple(kind for kind, _, _ in _DETECTORS)
