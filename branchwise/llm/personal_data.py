"""Detect PII (email addresses, IP addresses, card and phone numbers), even when obfuscated.

The detectors run on the raw text and again after transducers have deobfuscated it. Matches found
only in the second pass are mapped back to character offsets in the original text.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from branchwise.llm.transducers import NormalizedText, Span

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
# No pattern is retried from inside a failed run, which keeps matching linear in the text length.
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_OR_IP_PATTERN = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)
_ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)


def detect_pii_spans(text: Column | str) -> Column:
    """Return all PII spans in a text, ordered by kind (email, ip, card, phone) and then by offset.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points of the original text,
    and a ``disguised`` flag for obfuscated matches. Plain matches of one kind are leftmost and
    non-overlapping; an obfuscated match may contain a plain one but is never contained in one. Null
    or empty text has no spans, and run time is linear in the text length. The result depends only
    on the text, so duplicate rows get the same spans.
    """

    @F.arrow_udf(_SPANS_SCHEMA)
    def find_personal_data(texts: pa.Array) -> pa.Array:
        spans = [find_pii(text.as_py() or "") for text in texts]
        return pa.array(spans, pa.list_(_ARROW_SPAN_TYPE))

    return find_personal_data(text)


def build_redaction_edits(spans: Column | str) -> Column:
    """Build edits that replace each span with a placeholder such as ``<EMAIL>``."""

    def build_edit(span: Column) -> Column:
        placeholder = F.format_string("<%s>", F.upper(span["kind"]))
        start = span["start"].alias("start")
        end = span["end"].alias("end")
        return F.struct(start, end, placeholder.alias("replacement"))

    return F.transform(spans, build_edit)


def find_pii(text: str) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in a single string, as described in :func:`detect_pii_spans`."""
    normalized = NormalizedText(text)
    matches = []
    for kind, detect in _DETECTORS.items():
        plain_spans = list(detect(text))
        spans = dict.fromkeys(plain_spans, False)
        for start, end in detect(normalized.text) if normalized.was_disguised else ():
            # An obfuscated email must end in letters, to avoid matching prices like "3 @ 4.50".
            is_plausible = kind != "email" or normalized.text[end - 2 : end].isalpha()
            span = normalized.source_span((start, end))
            if is_plausible and not _is_span_contained(span, plain_spans):
                spans[span] = True
        matches += [
            (kind, *span, is_obfuscated)
            for span, is_obfuscated in sorted(spans.items())
        ]
    return matches


def _is_span_contained(span: Span, sorted_spans: list[Span]) -> bool:
    insertion_idx = bisect_right(sorted_spans, span[0], key=lambda other: other[0])
    return insertion_idx > 0 and span[1] <= sorted_spans[insertion_idx - 1][1]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching the domain and extending left over the local part."""
    cursor = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        at_idx = match.start()
        start = cursor + len(text[cursor:at_idx].rstrip(_LOCAL_PART_CHARACTERS))
        if start < at_idx:
            yield start, match.end()
        cursor = match.end() if start < at_idx else at_idx


def _find_ips(text: str) -> Iterator[Span]:
    for match in _NUMBER_OR_IP_PATTERN.finditer(text):
        if match[1] and all(map(_is_octet, match[0].split("."))):
            yield match.span()


def _find_cards(text: str) -> Iterator[Span]:
    for match in _CARD_PATTERN.finditer(text):
        digits = _extract_digits(match[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _find_phones(text: str) -> Iterator[Span]:
    return (
        match.span()
        for match in _PHONE_PATTERN.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    )


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or "0") <= 255


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ips,
    "card": _find_cards,
    "phone": _find_phones,
}
PII_KINDS = tuple(_DETECTORS)
