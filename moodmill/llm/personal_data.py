"""Detect personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds the *anchors* for all rules: at signs, digits, URL schemes and keywords. A small
parser expands each anchor to the full address or number, which is then validated, for example with the Luhn check.
Parsers inspect only the text around their anchor and never rescan text they have already consumed.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column

from moodmill.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE, Span, drop_contained_spans
from moodmill.llm.texts import decode, encode_utf8, make_text_udf

# Parser arguments: the text, the anchor's start and end offsets, and the minimum offset at which a match may start.
Parser = Callable[[str, int, int, int], tuple[int, int] | None]

EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
DOMAIN_PATTERN = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# Separator allowed between a keyword and its value, as in "account no.: 123".
KEYWORD_GAP_PATTERN = (
    r"\b(?i:\.? ?(?:number|no|nr|id)\b)?(?i: is| me at| us at| at| on)?[ .:#=]{1,4}"
)
MAX_STREET_NAME_LENGTH = 64


def _around_anchor_parser(left_chars: str, right_pattern: str) -> Parser:
    """Build a parser that matches one or more `left_chars` before the anchor and `right_pattern` starting at it."""
    allowed_chars = frozenset(left_chars)
    pattern = re.compile(right_pattern)

    def parse(text: str, start: int, _: int, min_offset: int) -> tuple[int, int] | None:
        span_start = start
        if match := pattern.match(text, start):
            while span_start > min_offset and text[span_start - 1] in allowed_chars:
                span_start -= 1
        return (span_start, match.end()) if span_start < start else None

    return parse


def _from_anchor_parser(value: str) -> Parser:
    """Build a parser that matches the regex `value` starting at the anchor."""
    pattern = re.compile(value)
    return (
        lambda text, start, end, min_offset: (match := pattern.match(text, start))
        and match.span()
    )


def _after_keyword_parser(value: str, gap: str = KEYWORD_GAP_PATTERN) -> Parser:
    """Build a parser that matches the regex `value` after an anchor that starts a word."""
    pattern = re.compile(rf"{gap}({value})(?!\w)")

    def parse(text: str, start: int, end: int, _: int) -> tuple[int, int] | None:
        match = None if text[start - 1 : start].isalnum() else pattern.match(text, end)
        return match and match.span(1)

    return parse


def _before_keyword_parser(value: str, max_lookbehind: int) -> Parser:
    """Build a parser that matches the regex `value` followed by an anchor that ends a word.

    The match starts at most `max_lookbehind` characters before the anchor.
    """
    pattern = re.compile(rf"{value}\Z")

    def parse(
        text: str, start: int, end: int, min_offset: int
    ) -> tuple[int, int] | None:
        match = (
            None
            if text[end : end + 1].isalnum()
            else pattern.search(text, max(min_offset, start - max_lookbehind), start)
        )
        return match and (match.start(), end)

    return parse


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value) and len(re.findall("[^:]+", value)) >= 3
    except ValueError:
        return False


def _is_card_number(value: str) -> bool:
    """Return whether the value has 16 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    luhn_digits = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the number mod 97 must be 1."""
    iban = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


class DetectionRule(NamedTuple):
    """The lowercase anchors, parser and validator for one kind of personal data."""

    kind: str
    anchors: tuple[str, ...]
    parse: Parser
    is_valid: Callable[[str], bool] = bool


# Rules that match on format alone.
FORMAT_RULES = (
    DetectionRule(
        "email",
        ("@",),
        _around_anchor_parser(EMAIL_LOCAL_CHARACTERS, f"@{DOMAIN_PATTERN}"),
    ),
    DetectionRule(
        "ip",
        tuple(f".{digit}" for digit in string.digits),
        _around_anchor_parser(string.digits, r"(?:\.[0-9]++){3}"),
        _is_ipv4,
    ),
    DetectionRule(
        "card",
        tuple(string.digits),
        _from_anchor_parser("[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
    ),
    DetectionRule(
        "phone",
        ("+",),
        _from_anchor_parser(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone_number,
    ),
)
# Rules that rely on a URL scheme, a keyword or an obfuscation marker such as "[at]".
KEYWORD_RULES = (
    DetectionRule(
        "masked_email",
        ("[at]", " [at]", "(at)", " (at)"),
        _around_anchor_parser(
            EMAIL_LOCAL_CHARACTERS,
            r"(?ai) ?[\[(]at[\])] ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++",
        ),
    ),
    DetectionRule(
        "ipv6",
        (":",),
        _around_anchor_parser(
            string.ascii_letters + string.digits,
            r"(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}+(?!\w)",
        ),
        _is_ipv6,
    ),
    DetectionRule(
        "login",
        tuple(
            f"{scheme}://"
            for scheme in "http https ftp sftp ssh mysql postgres postgresql mongodb redis".split()
        ),
        _after_keyword_parser(r"[^\s/@]{1,256}+(?=@)", gap=""),
    ),
    DetectionRule(
        "local_phone",
        ("tel", "telephone", "phone", "mobile", "fax", "call"),
        _after_keyword_parser(r"\(?[0-9][ ().0-9-]{5,20}[0-9]"),
        _is_phone_number,
    ),
    DetectionRule(
        "iban",
        ("iban", "account"),
        _after_keyword_parser(
            "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"
        ),
        _is_iban,
    ),
    DetectionRule(
        "account",
        ("account", "acct", "routing"),
        _after_keyword_parser("[0-9](?:[ -]?[0-9]){5,19}"),
    ),
    DetectionRule(
        "social_security",
        ("ssn", "social security"),
        _after_keyword_parser(
            "(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}"
        ),
    ),
    DetectionRule(
        "passport", ("passport",), _after_keyword_parser("[A-Z]{0,2}[0-9]{6,9}")
    ),
    DetectionRule(
        "street_address",
        (" street", " avenue", " road", " boulevard", " lane", " drive", " square"),
        _before_keyword_parser(
            r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]+){1,3}", MAX_STREET_NAME_LENGTH
        ),
    ),
)
RULES = FORMAT_RULES + KEYWORD_RULES
FORMAT_KINDS = tuple(rule.kind for rule in FORMAT_RULES)


def find_personal_data(text: Column | str) -> Column:
    """Return the personal data spans in the full text, sorted by kind (in `RULES` order) and then by start offset.

    Within a kind, candidates are matched leftmost first and never overlap; one that fails validation is discarded
    entirely. Spans of different kinds may overlap, but a keyword match contained in a format match is dropped.
    Null or empty texts have no spans. Pass the result to `spans.redact` to remove the matches.
    """

    def expand_anchors(texts: pa.Array) -> pa.Array:
        automaton = _build_anchor_automaton()
        return pa.array(
            [_find_spans(automaton, text_bytes) for text_bytes in encode_utf8(texts)],
            ARROW_SPANS_TYPE,
        )

    return make_text_udf(expand_anchors, SPANS_TYPE)(text)


def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in {anchor for rule in RULES for anchor in rule.anchors}:
        automaton.add_word(
            anchor,
            (
                len(anchor),
                [
                    rule_index
                    for rule_index, rule in enumerate(RULES)
                    if anchor in rule.anchors
                ],
            ),
        )
    automaton.make_automaton()
    return automaton


def _find_spans(automaton: ahocorasick.Automaton, text_bytes: bytes) -> list[Span]:
    text = decode(text_bytes)
    min_offsets = [0] * len(RULES)
    spans_by_rule = [[] for _ in RULES]
    for last_index, (length, rule_indices) in automaton.iter(
        decode(text_bytes.lower())
    ):
        start = last_index + 1 - length
        for rule_index in rule_indices:
            rule = RULES[rule_index]
            if start >= min_offsets[rule_index] and (
                bounds := rule.parse(
                    text, start, last_index + 1, min_offsets[rule_index]
                )
            ):
                min_offsets[rule_index] = bounds[1]
                if rule.is_valid(text[slice(*bounds)]):
                    spans_by_rule[rule_index].append(Span(rule.kind, *bounds))
    format_spans = [
        span for spans in spans_by_rule[: len(FORMAT_RULES)] for span in spans
    ]
    return format_spans + drop_contained_spans(
        (span for spans in spans_by_rule[len(FORMAT_RULES) :] for span in spans),
        format_spans,
    )
