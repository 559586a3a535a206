"""Text normalization for common obfuscations: case, homoglyphs, leetspeak, invisible characters."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa

from skipcast.llm.arrays import iter_utf8_texts

# Cyrillic, Greek and phonetic homoglyphs of each Latin letter. "l" is folded to "i", because "1"
# can represent either.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒЬ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙıӏl",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
SUBSTITUTES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SUBSTITUTE_TABLE = str.maketrans(SUBSTITUTES)
_SUBSTITUTE_SYMBOLS = "@$!"
_SUBSTITUTE_RUN = re.compile(f"[0-9{_SUBSTITUTE_SYMBOLS}]+")


class _LazyFoldingTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first use."""

    def __missing__(self, code_point: int) -> str | None:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category == "Cf":
            folded = None
        elif category[0] in "LMN" or character in _SUBSTITUTE_SYMBOLS:
            lower = _HOMOGLYPH_TO_LATIN.get(character, character).lower()
            folded = _HOMOGLYPH_TO_LATIN.get(lower, lower)
        else:
            folded = " "
        self[code_point] = folded
        return folded


_FOLDING_TABLE = _LazyFoldingTable()


def folded_words(text: str | None) -> list[str]:
    """Normalize a text and split it into words for lexicon matching.

    Digits and symbols are converted only when adjacent to a letter, so numbers are preserved.
    Accents are also preserved, since they distinguish words in most languages.
    """
    normalized = unicodedata.normalize("NFKC", text or "").translate(_FOLDING_TABLE)
    return _SUBSTITUTE_RUN.sub(_substitute, f" {normalized} ").split()


def folded_texts(texts: pa.Array) -> Iterator[list[str]]:
    """Apply ``folded_words`` to each text in a batch. Invalid UTF-8 bytes separate words."""
    return (
        folded_words(text.decode(errors="replace")) for text in iter_utf8_texts(texts)
    )


def _substitute(run: re.Match) -> str:
    prev_char = run.string[run.start() - 1]
    next_char = run.string[run.end()]
    if next_char.isalpha():
        return run[0].translate(_SUBSTITUTE_TABLE)
    if prev_char.isalpha():
        return run[0].rstrip("!").translate(_SUBSTITUTE_TABLE)
    return run[0].strip(_SUBSTITUTE_SYMBOLS)
