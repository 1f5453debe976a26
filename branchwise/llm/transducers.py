"""Deobfuscate identifiers in text while tracking each character's offset in the source."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

Span = tuple[int, int]

# Cyrillic letters, Greek letters and other symbols, each string above its ASCII equivalents.
HOMOGLYPHS = dict(
    zip(
        "АВЕКМНОРСТУХЅІЈаеорсухѕіјһԁԛԝ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ" "İıɡ·。−",
        "ABEKMHOPCTYXSIJaeopcyxsijhdqw" "ABEZHIKMNOPTYXaikvopu" "Iig..-",
        strict=True,
    )
)

# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)

# The words for "@" and "." in the same languages.
AT_NAMES = "at|ät|arobase|arroba"
DOT_NAMES = "dot|punkt|point|punto"

# Digit repeat counts in spoken English numbers, as in "double five".
REPEAT_COUNTS = {"double": 2, "triple": 3}


class _Rewrite(NamedTuple):
    start: int
    end: int
    source: Span


class Alignment:
    """Maps a transducer's output offsets to input offsets using its rewrites, in offset order."""

    def __init__(self) -> None:
        self.rewrites: list[_Rewrite] = []

    def source_span(self, span: Span) -> Span:
        """Return the shortest input span that produces the given non-empty output span."""
        return self._source_of(span[0])[0], self._source_of(span[1] - 1)[1]

    def _source_of(self, position: int) -> Span:
        index = bisect_right(self.rewrites, position, key=lambda rewrite: rewrite.start)
        if index:
            prev_rewrite = self.rewrites[index - 1]
            if position < prev_rewrite.end:
                return prev_rewrite.source
            position += prev_rewrite.source[1] - prev_rewrite.end
        return position, position + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of ``pattern`` with ``output(match)``, leaving other text unchanged."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def __call__(self, text: str) -> tuple[str, Alignment]:
        alignment, offset_delta = Alignment(), 0

        def replace_match(match: re.Match) -> str:
            nonlocal offset_delta
            replacement = self.output(match)
            if len(replacement) != 1 or len(match[0]) != 1:
                start = match.start() + offset_delta
                alignment.rewrites.append(
                    _Rewrite(start, start + len(replacement), match.span())
                )
                offset_delta += len(replacement) - len(match[0])
            return replacement

        return self.pattern.sub(replace_match, text), alignment


class NormalizedText:
    """Lowercased text with escapes, homoglyphs and spelled-out punctuation and digits normalised.

    Attributes:
        text: The normalised text.
        was_disguised: Whether normalisation changed anything other than case.
    """

    def __init__(self, source: str) -> None:
        unescaped, escape_alignment = _ESCAPE_TRANSDUCER(source)
        folded, homoglyph_alignment = _HOMOGLYPH_TRANSDUCER(unescaped)
        # Lowercasing preserves offsets: the only letter that would expand (U+0130) is already folded.
        lowercased = folded.lower()
        punctuated, punctuation_alignment = _PUNCTUATION_TRANSDUCER(lowercased)
        self.text, digit_alignment = _DIGIT_TRANSDUCER(punctuated)
        self.was_disguised = folded != source or self.text != lowercased
        self._way_back = (
            digit_alignment,
            punctuation_alignment,
            homoglyph_alignment,
            escape_alignment,
        )

    def source_span(self, span: Span) -> Span:
        """Map a span of the normalised text back to its span in the source."""
        return reduce(
            lambda acc, alignment: alignment.source_span(acc), self._way_back, span
        )


class _AsciiFoldingTable(dict):
    """Maps a character to its ASCII equivalent, or to itself if it has none."""

    def __missing__(self, character: str) -> str:
        # Drop invisible format characters, and fold all spaces and dashes to ASCII.
        replacement_by_category = {"Cf": "", "Zs": " ", "Pd": "-"}
        category = unicodedata.category(character)
        nfkc_form = unicodedata.normalize("NFKC", character)
        if category == "Nd":
            folded = str(unicodedata.digit(character))
        else:
            folded = replacement_by_category.get(
                category, nfkc_form if nfkc_form.isascii() else character
            )
        self[character] = folded
        return folded


# Decodes HTML character references and URL-encoded "@", "+" and ".".
_ESCAPE_TRANSDUCER = Transducer(
    re.compile(
        r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus|nbsp);|%(?:40|2[BbEe])"
    ),
    lambda match: unquote(html.unescape(match[0])),
)

_ASCII_FOLDING_TABLE = _AsciiFoldingTable(HOMOGLYPHS)
# ASCII and accented Latin-1 letters are left unchanged.
_HOMOGLYPH_TRANSDUCER = Transducer(
    re.compile(r"[^\x00-\x7f\xc0-\xff]"), lambda match: _ASCII_FOLDING_TABLE[match[0]]
)


def _build_bracketed_pattern(names: str) -> str:
    return rf"\s{{0,3}}+[\[({{<] ?(?:{names}) ?[\])}}>]\s{{0,3}}| -(?:{names})- "


def _words_to_digits(match: re.Match) -> str:
    digit_words = re.findall(rf"(?:({_REPEAT}) )?(\w+)", match[0])
    return "".join(
        _SYMBOL_BY_NAME[name] * REPEAT_COUNTS.get(repeat, 1)
        for repeat, name in digit_words
    )


_DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_SYMBOL_BY_NAME = _DIGIT_BY_NAME | {"plus": "+", "oh": "0"}
_DIGIT_NAME, _REPEAT = "|".join(_DIGIT_BY_NAME), "|".join(REPEAT_COUNTS)
_DIGIT_PATTERN = rf"(?:{_DIGIT_NAME}|(?:{_REPEAT}) (?:{_DIGIT_NAME}|oh))\b"
# "oh" counts as a digit only after another digit, and a standalone "un" is treated as an article.
_NEXT_DIGIT_PATTERN = rf"(?:,?\s|-)(?:{_DIGIT_PATTERN}|oh\b)"
_DIGIT_TRANSDUCER = Transducer(
    re.compile(
        rf"\b(?:plus (?=\d|{_DIGIT_PATTERN})|(?!un\b(?!{_NEXT_DIGIT_PATTERN})){_DIGIT_PATTERN}(?:{_NEXT_DIGIT_PATTERN})*+)"
    ),
    _words_to_digits,
)

_BRACKETED_AT, _BRACKETED_DOT = _build_bracketed_pattern(
    f"{AT_NAMES}|@"
), _build_bracketed_pattern(rf"{DOT_NAMES}|\.")
_NAMED_DOT_PATTERN = rf"{_BRACKETED_DOT}|\s(?:{DOT_NAMES})\s(?=\w)"
# A bare "at" is treated as ordinary prose unless the domain after it is also obfuscated.
_AT_PATTERN = rf"{_BRACKETED_AT}| @ |_at_|\s(?:{AT_NAMES})\s(?=[a-z0-9.-]++(?:{_NAMED_DOT_PATTERN}))"
_DOT_PATTERN = rf"{_NAMED_DOT_PATTERN}|_dot_|(?<=\d) \. (?=\d)"
_DASH_PATTERN = rf" (?:dash|hyphen) (?=\d|{_DIGIT_PATTERN})"
# Nearly every space precedes an ordinary word, so this lookahead rejects those early.
_PUNCTUATION_LOOKAHEAD = rf"(?=[\[({{<_]|\s(?:\W|{AT_NAMES}|{DOT_NAMES}|dash|hyphen))"
_PUNCTUATION_TRANSDUCER = Transducer(
    re.compile(
        rf"{_PUNCTUATION_LOOKAHEAD}(?:(?P<at>{_AT_PATTERN})|(?P<dot>{_DOT_PATTERN})|(?P<dash>{_DASH_PATTERN}))"
    ),
    lambda match: {"at": "@", "dot": ".", "dash": "-"}[match.lastgroup],
)
