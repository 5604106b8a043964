"""Normalise obfuscated text by folding case, accents, invisible characters, homoglyphs and leetspeak."""

from __future__ import annotations

import re
import unicodedata

# Cyrillic, Greek and rare Latin letters, keyed by the ASCII letter they resemble.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВьβΒ",
    "c": "сСϲ",
    "d": "ԁđ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏł",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "оОοΟø",
    "p": "рРρΡ",
    "r": "г",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_ASCII = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize(
            "NFKD", _HOMOGLYPH_TO_ASCII.get(chr(code_point), chr(code_point))
        )
        casefolded = "".join(
            _HOMOGLYPH_TO_ASCII.get(part, part) for part in decomposed
        ).casefold()
        self[code_point] = "".join(map(_normalise_character, casefolded))
        return self[code_point]


_TRANSLATION_TABLE = _LazyTranslationTable()


def fold(text: str | None) -> str:
    """Normalise ``text`` to plain lowercase terms separated by single spaces. Standalone numbers are preserved."""
    return " ".join(
        _LEETSPEAK_PATTERN.sub(
            _decode_leetspeak, (text or "").translate(_TRANSLATION_TABLE)
        ).split()
    )


def _normalise_character(character: str) -> str:
    """Remove accents and invisible characters, and replace non-word characters with a space."""
    category = unicodedata.category(character)
    if category in ("Mn", "Me", "Cf"):
        return ""
    return (
        _HOMOGLYPH_TO_ASCII.get(character, character)
        if category[0] in "LMN" or character in "@$!"
        else " "
    )


def _decode_leetspeak(run: re.Match[str]) -> str:
    """Decode a run of digits and symbols adjacent to a letter. Exclamation marks are decoded only inside a word."""
    before = run.string[max(run.start() - 1, 0) : run.start()]
    after = run.string[run.end() : run.end() + 1]
    symbols = run[0] if before.isalpha() else run[0].lstrip("!")
    symbols = symbols if after.isalpha() else symbols.rstrip("!")
    return (
        symbols.translate(_LEETSPEAK_TABLE)
        if before.isalpha() or after.isalpha()
        else re.sub(r"\D", " ", symbols)
    )
