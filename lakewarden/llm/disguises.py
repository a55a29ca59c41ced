"""Transducers that normalise obfuscated PII while tracking source character offsets."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPH_LETTERS = {
    "АВЕКМНОРСТУХЅІЈ": "ABEKMHOPCTYXSIJ",
    "аеорсухѕіјһӏԁԛԝ": "aeopcyxsijhldqw",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "αικνορυ": "aikvopu",
}
# Symbols used in place of a full stop or a minus sign.
HOMOGLYPH_PUNCTUATION = {"·•。｡−": "....-"}
# Letters that look like digits inside a number.
HOMOGLYPH_DIGITS = str.maketrans("OolI", "0011")
# The soft hyphen, zero-width characters, direction marks and variation selectors.
INVISIBLE_CHARS = r"\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufe00-\ufe0f\ufeff"
# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Repeat count for the digit that follows each word in a spoken number.
REPEAT_WORDS = {"double": 2, "triple": 3}
AT_WORDS = "at|ät|arobase|arroba"
DOT_WORDS = "dot|punkt|point|punto"
# Common top-level domains that are not also ordinary words.
TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|info|biz|io|co|eu|au|br|ca|ch|cn|de|es|fr|jp|mx|nl|pl|ru|uk"
)

WORD_TO_DIGIT = {
    word: str(digit)
    for words in DIGIT_WORDS
    for digit, word in enumerate(words.split())
}
WORD_TO_DIGIT["oh"] = "0"
NON_LATIN_PATTERN = "[^\\x00-\\x7fÀ-ɏ]"
_DIGIT_WORD = f"(?:{'|'.join(WORD_TO_DIGIT)})"
_OPEN, _CLOSE = r"[\[({<_] ?", r" ?[\])}>_]"
_GAP = r"[ \t\r\n]{1,3}"
_ANY_GAP = r"[ \t\r\n]{0,3}"
# Dashes count as brackets only between spaces, so "stay-at-home.org" is not read as an email.
_BRACKETED_AT = f"(?:{_OPEN}(?:{AT_WORDS}|@){_CLOSE}| [-*](?:{AT_WORDS})[-*] )"
_BRACKETED_DOT = rf"(?:{_OPEN}(?:{DOT_WORDS}|\.){_CLOSE}| [-*](?:{DOT_WORDS})[-*] )"
# An unbracketed "point" is excluded because the word is too common.
_DOT = rf"(?:{_ANY_GAP}{_BRACKETED_DOT}{_ANY_GAP}|{_GAP}(?:dot|punkt|punto){_GAP}| \. )"

# Matches every text that contains an identifier, obfuscated or not. Compatible with RE2.
PII_PREFILTER_PATTERN = (
    rf"[0-9@]|&commat;|{NON_LATIN_PATTERN}"
    rf"|(?i:{_BRACKETED_AT}|{_DOT}|{_DIGIT_WORD}[ ,.-]{{1,3}}{_DIGIT_WORD})"
)


class Edit(NamedTuple):
    """Maps the output span [`start`, `end`) to the source span [`source_start`, `source_end`)."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Rewrites each match of a pattern. Equal-length replacements map offsets one to one."""

    pattern: re.Pattern
    rewrite: Callable[[str], str]

    def apply(self, source: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def replace_match(match: re.Match) -> str:
            replacement = self.rewrite(match[0])
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_match, source), edits


class NormalisedText(NamedTuple):
    """The output of a chain of transducers, with the edits each one made."""

    text: str
    edits: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty span [`start`, `end`) back to its offsets in the source text."""
        for edits in reversed(self.edits):
            start = _find_source_span(edits, start)[0]
            end = _find_source_span(edits, end - 1)[1]
        return start, end


def normalise(text: str, transducers: Sequence[Transducer]) -> NormalisedText:
    all_edits = []
    for transducer in transducers:
        text, edits = transducer.apply(text)
        all_edits.append(edits)
    return NormalisedText(text, all_edits)


def standard_transducers() -> list[Transducer]:
    """Build rules for escapes, invisible characters, homoglyphs, spacing, "at"/"dot" and digit words."""
    homoglyph_map = _build_homoglyph_map()
    # An unbracketed "at" is treated as an ordinary word unless an obfuscated domain follows.
    obfuscated_domain = rf"(?:[a-z0-9.-]{{1,63}}{_DOT}){{1,8}}(?:{TOP_LEVEL_DOMAINS})\b"
    spelled_digits = (
        # A single digit word is converted only inside an address, after a plus or between digits.
        rf"\b(?={_DIGIT_WORD}\b)(?:\w+(?:[ ,-]{{1,3}}{_DIGIT_WORD}\b)+"
        rf"|(?<=[.+])\w+|\w+(?=\.\w)|(?<=[0-9][ -])\w+(?=[ -][0-9]))"
    )
    bare_at = f"{_GAP}(?:{AT_WORDS}){_GAP}(?={obfuscated_domain})"
    rules = (
        ("&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus);", html.unescape),
        ("%(?:40|2b|2e)", unquote),
        (f"[{INVISIBLE_CHARS}]+", lambda _: ""),
        (
            f"(?-i:{NON_LATIN_PATTERN})+",
            lambda characters: characters.translate(homoglyph_map),
        ),
        (r" (?<=\S )(?<!\S\S )\S(?: \S(?!\w)){5,}", _remove_email_spaces),
        (f"{_ANY_GAP}{_BRACKETED_AT}{_ANY_GAP}| @ |{bare_at}", lambda _: "@"),
        (_DOT, lambda _: "."),
        (
            rf"\b(?a:{'|'.join(REPEAT_WORDS)})[ -](?:[0-9]|{_DIGIT_WORD})\b",
            _expand_repeated_digit,
        ),
        (
            rf"plus (?<!\wplus )(?=[0-9]|{_DIGIT_WORD}[ ,-]{{1,3}}(?:[0-9]|{_DIGIT_WORD}\b))",
            lambda _: "+",
        ),
        (spelled_digits, _words_to_digits),
        (
            r"(?-i:\b[OolI]*+[0-9][0-9OolI]*+\b)",
            lambda number: number.translate(HOMOGLYPH_DIGITS),
        ),
        # Four groups of four digits with an unusual separator. The leading 3-6 excludes year lists.
        (
            r"[3-6](?<!\w.)[0-9]{3}([./_*]| [-/ ] ?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
            lambda number: re.sub("[^0-9]", "", number),
        ),
        # Delimit card numbers and IP addresses so they are not parsed as part of an adjacent number.
        (
            r"[0-9](?<!\S.)(?:[0-9]{12,18}|[0-9]{0,2}(?:\.[0-9]{1,3}){3})(?=[.,;]?(?:\s|$))",
            lambda number: f"|{number}|",
        ),
    )
    return [
        Transducer(re.compile(pattern, re.IGNORECASE), rewrite)
        for pattern, rewrite in rules
    ]


def _build_homoglyph_map() -> dict[int, str]:
    """Map code points to single ASCII characters by Unicode equivalence or visual similarity."""
    table = {}
    for code_point in range(0x80, 0x20000):
        character = chr(code_point)
        normalised = str(
            unicodedata.digit(character, unicodedata.normalize("NFKC", character))
        )
        if unicodedata.category(character) == "Pd":
            table[code_point] = "-"
        elif len(normalised) == 1 and normalised.isascii():
            table[code_point] = normalised
    for homoglyphs, replacements in (HOMOGLYPH_LETTERS | HOMOGLYPH_PUNCTUATION).items():
        table.update(zip(map(ord, homoglyphs), replacements, strict=True))
    return table


def _remove_email_spaces(characters: str) -> str:
    return characters.replace(" ", "") if "@" in characters else characters


def _expand_repeated_digit(words: str) -> str:
    repeat_word, digit = re.split("[ -]", words)
    return " ".join([digit] * REPEAT_WORDS[repeat_word.lower()])


def _words_to_digits(words: str) -> str:
    return "".join(
        WORD_TO_DIGIT.get(word, word) for word in re.findall(r"\w+", words.casefold())
    )


def _find_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the source span that produced the output character at `position`."""
    num_preceding = bisect_right(edits, position, key=lambda edit: edit.start)
    if num_preceding:
        edit = edits[num_preceding - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1
