"""Normalise text to a canonical form (skeleton) so that obfuscated spellings of a word match."""

import sys
import unicodedata

import numpy as np

# Lower-case Cyrillic, Greek and other letters that resemble a Latin letter in either case. The
# letter l maps to i, because the digit 1 and the capital I can substitute for both.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "lіιıӏł",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оοø",
    "p": "рρ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# Leetspeak digits and symbols, and the letters they represent.
_SUBSTITUTES, _MEANT = "0134578@$!", "oieastbasi"
_LEETSPEAK_TABLE = str.maketrans(_SUBSTITUTES, _MEANT)

_DROPPED = "\x01"
_SPACE = ord(" ")


def _skeleton(character: str) -> str:
    """Map a character to its unaccented, homoglyph-normalised form, a space or ``_DROPPED``."""
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return _DROPPED
    base, *marks = unicodedata.normalize("NFD", character.lower())
    if not all(map(unicodedata.combining, marks)):
        base = character
    return (
        _HOMOGLYPH_TO_LATIN.get(base, base)
        if base.isalnum() or base in _SUBSTITUTES
        else " "
    )


def _decode_leetspeak(word: str) -> str:
    """Convert leetspeak characters to letters, except in numbers or when used as punctuation."""
    word = word.lstrip("@!").rstrip("@$!")
    return word.translate(_LEETSPEAK_TABLE) if any(map(str.isalpha, word)) else word


class TextNormaliser:
    """Normalises text, caching the skeleton of each character."""

    def __init__(self):
        self._skeletons = np.zeros(sys.maxunicode + 1, np.uint32)

    def fold(self, text: str | None) -> str:
        """Return the normalised words of ``text``, separated and surrounded by single spaces."""
        normalised = unicodedata.normalize("NFKC", f" {text or ''} ")
        code_points = np.frombuffer(normalised.encode("utf-32-le"), np.uint32)
        skeletons = self._skeletons.take(code_points)
        if skeletons.min() <= ord(_DROPPED):
            for code_point in np.unique(code_points[skeletons == 0]):
                self._skeletons[code_point] = ord(_skeleton(chr(code_point)))
            skeletons = self._skeletons.take(code_points)
            skeletons = skeletons[skeletons != ord(_DROPPED)]

        keep_mask = skeletons != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        folded = " " + skeletons[keep_mask].tobytes().decode("utf-32-le")
        if not any(substitute in folded for substitute in _SUBSTITUTES):
            return folded
        words = (
            word if word.isalpha() else _decode_leetspeak(word)
            for word in folded.split()
        )
        return " ".join(["", *filter(None, words), ""])
