"""A keyed, format-preserving permutation built from Spark SQL expressions."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    concat_ws,
    decode,
    get,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from orderloom.functions.evaluation import let

_ROUNDS = 10
# Contiguous code point ranges for digits and for Latin, Greek, Cyrillic, Hebrew, Arabic,
# Devanagari, Thai, Japanese, Chinese and Korean letters.
ALPHABETS = [
    *("0-9", "A-Z", "a-z", "À-Ö", "Ø-Þ", "ß-ö", "ø-ÿ", "Ā-ɏ"),
    *("Α-Ρ", "Σ-Ϋ", "ά-ώ", "Ѐ-Я", "а-џ"),
    *(
        "\u05d0-\u05ea",
        "\u0621-\u063a",
        "\u0641-\u064a",
        "\u0904-\u0939",
        "\u0e01-\u0e30",
    ),
    *("ぁ-ゖ", "ァ-ヺ", "一-龥", "가-힣"),
]
SYMBOL = f"[{''.join(ALPHABETS)}]"


def interleave(gaps: Column, values: Column) -> Column:
    """Concatenate alternating elements of ``gaps`` and ``values`` into a string."""
    return array_join(
        zip_with(gaps, values, lambda gap, value: concat_ws("", gap, value)), ""
    )


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network over mixed-radix numbers. Set ``backwards`` to decrypt.

    The digits at even and odd indices form the two halves. Each round shifts every digit of one
    half, modulo its radix, by an offset derived from a SHA-256 of the key and the other half. Every
    round is therefore invertible, and the output stays in the input domain without cycle walking.
    """

    key: str
    backwards: bool = False

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Permute ``digits``. Each ``tweak`` and each list of radices has its own permutation."""
        key_hash = lit(hashlib.sha256(self.key.encode()).hexdigest())
        first, last, sign = (
            (_ROUNDS - 1, 0, -1) if self.backwards else (0, _ROUNDS - 1, 1)
        )

        def apply_round(state: Column, round_number: Column) -> Column:
            fixed_half = F.filter(
                state, lambda _, index: (index + round_number) % 2 == 1
            )
            inputs = [
                part.cast("string")
                for part in (tweak, radices, round_number, fixed_half)
            ]

            def shift(digest: Column, digit: Column, index: Column) -> Column:
                radix = get(radices, index)
                shifted = pmod(
                    digit + sign * pmod(xxhash64(digest, index), radix), radix
                )
                return when((index + round_number) % 2 == 0, shifted).otherwise(digit)

            return let(
                sha2(concat_ws("|", key_hash, *inputs), 256),
                lambda digest: transform(
                    state, lambda digit, index: shift(digest, digit, index)
                ),
            )

        rounds = sequence(lit(first), lit(last))
        return aggregate(rounds, digits.cast("array<bigint>"), apply_round)

    def permute_text(self, text: Column, tweak: Column) -> Column:
        """Permute the digits and letters of ``text``, keeping each in its ``ALPHABETS`` range."""

        def permute_symbols(symbols: Column) -> Column:
            permuted = let(
                symbols.radix,
                lambda radices: self.permute(symbols.digit, radices, tweak),
            )
            return zip_with(
                symbols.first,
                permuted,
                lambda first, digit: _code_point_to_char(first + digit),
            )

        matches = regexp_extract_all(text, lit(SYMBOL), 0)
        return interleave(
            split(text, SYMBOL),
            let(transform(matches, _alphabet_position), permute_symbols),
        )


def _alphabet_position(symbol: Column) -> Column:
    """Return the ``first`` code point and ``radix`` of a symbol's alphabet, and its ``digit``."""
    spans = split(lit(" ".join(ALPHABETS)), " ")

    def to_position(span: Column) -> Column:
        first = F.ascii(span)
        last = F.ascii(substring(span, 3, 1))
        fields = {
            "first": first,
            "radix": last - first + 1,
            "digit": F.ascii(symbol) - first,
        }
        return struct([field.alias(name) for name, field in fields.items()])

    return let(
        array_max(F.filter(spans, lambda span: span.substr(1, 1) <= symbol)),
        to_position,
    )


def _code_point_to_char(code_point: Column) -> Column:
    return decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")
