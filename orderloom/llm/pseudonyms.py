"""Keyed, format-preserving pseudonymisation of PII: personal numbers, addresses and dates.

Each value is matched by regex, validated, and then permuted among the valid values of its format.
Equal values therefore get the same pseudonym across documents and runs, and distinct values never
collide, with no lookup table or shuffle. Implemented entirely in Spark SQL expressions.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    get,
    least,
    left,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_timestamp,
    when,
    zip_with,
)

from orderloom.functions.evaluation import let
from orderloom.llm.feistel import SYMBOL, FeistelCipher, interleave

# Supported country codes, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: ["NO"],
    16: ["BE"],
    18: ["DK", "FI", "NL"],
    20: ["AT", "EE", "LT", "LU"],
    21: ["CH", "HR", "LI", "LV"],
    22: ["BG", "DE", "GB", "IE"],
    24: ["CZ", "ES", "RO", "SE", "SK"],
    25: ["PT"],
    26: ["IS", "TR"],
    27: ["FR", "GR", "IT", "MC"],
    28: ["CY", "HU", "PL"],
}
# Dates are parsed with the first matching format.
DATE_FORMATS = [
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "d.M.yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "MM-dd-yyyy",
    "dd-MM-yyyy",
    "MMMM d, yyyy",
    "MMMM dd, yyyy",
    "MMM d, yyyy",
    "MMM dd, yyyy",
    "d MMMM yyyy",
    "dd MMMM yyyy",
    "d MMM yyyy",
    "dd MMM yyyy",
]
# Dates are permuted among the 17 x 4,297 days from 1900 to 2099.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)

_MONTH = (
    "(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?"
    "|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
)
_OCTET = r"(?:0|[1-9]\d{0,2})"
_MAILBOX = r"[\p{L}0-9._%+-]"
# Match four or more four-digit groups, stopping before one that starts a date, card or email.
_OTHER_PII_LOOKAHEAD = rf"[-/]\d\d[-/]|[ -]\d{{6}}[ -]\d|{_MAILBOX}{{0,60}}@"
_CARD_DIGIT_GROUPS = (
    rf"\d{{4}}(?:[ -]\d{{4}}){{3}}(?:[ -]\d{{4}}(?!{_OTHER_PII_LOOKAHEAD})){{0,60}}"
)
# A number must not be part of a word or of a longer dotted number.
_BEFORE = r"(?<![0-9A-Za-z]|\d\.)"
_AFTER = r"(?![0-9A-Za-z]|\.\d)"


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the local part, preserving the domain and letters in scripts the cipher lacks."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    pseudonym = concat_ws("@", cipher.permute_text(local_part, lower(domain)), domain)
    return when(local_part.rlike(SYMBOL), pseudonym)


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<int>")


def _with_luhn_digit(body: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reverse(_extract_digits(body)),
        lambda digit, index: when(index % 2 == 0, get(doubled, digit)).otherwise(digit),
    )
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return concat(body, pmod(-total, 10).cast("string"))


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, keeping the leading industry digit and recomputing the check digit."""
    first = left(value, lit(1))
    middle = substring(value, 2, F.length(value) - 2)
    body = concat(first, cipher.permute_text(middle, lit("card")))
    return when(
        _with_luhn_digit(concat(first, middle)) == value, let(body, _with_luhn_digit)
    )


def _pseudonymise_card_sequence(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise one card, or each in a run of digit groups that may start with a year or PIN."""
    has_extra_groups = F.length(value) > 19
    width = least(F.length(value), lit(19))

    def make_state(text: Column, next_start: Column) -> Column:
        return struct(text.alias("text"), next_start.alias("free"))

    def try_replace_at(state: Column, start: Column) -> Column:
        def update_state(pseudonym: Column) -> Column:
            next_state = make_state(
                overlay(state.text, pseudonym, start), start + width
            )
            return when(pseudonym.isNull(), state).otherwise(next_state)

        is_year = has_extra_groups & substring(value, start, 2).isin("19", "20")
        card = let(
            substring(value, start, width),
            lambda number: _pseudonymise_card(number, cipher),
        )
        return let(when((start >= state.free) & ~is_year, card), update_state)

    starts = sequence(lit(1), F.length(value) - width + 1, lit(5))
    initial = make_state(value, lit(1))
    return aggregate(
        starts, initial, try_replace_at, lambda state: when(state.free > 1, state.text)
    )


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IBAN, keeping the country code and recomputing the two check digits."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def with_check_digits(number: Column) -> Column:
        symbols = regexp_extract_all(concat(number, country, lit("00")), lit(r"\w"), 0)
        numeric = array_join(
            transform(symbols, lambda symbol: conv(symbol, 36, 10)), ""
        )
        remainder = aggregate(
            _extract_digits(numeric), lit(0), lambda acc, digit: (acc * 10 + digit) % 97
        )
        return format_string("%s%02d%s", country, 98 - remainder, number)

    pseudonym = let(cipher.permute_text(account, country), with_check_digits)
    return when(with_check_digits(account) == value, pseudonym)


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute among valid SSNs: area 001 to 899 excluding 666, with non-zero group and serial."""
    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    permuted = cipher.permute(digits, lit([898, 99, 9999]), lit("ssn"))
    return when(is_valid, let(permuted, format_ssn))


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""

    def by_width(
        octet: Column, one_digit: int, two_digits: int, three_digits: int
    ) -> Column:
        return (
            when(octet < 10, one_digit)
            .when(octet < 100, two_digits)
            .otherwise(three_digits)
        )

    def permute_octets(octets: Column) -> Column:
        digits = transform(octets, lambda octet: octet - by_width(octet, 0, 10, 100))
        radices = transform(octets, lambda octet: by_width(octet, 10, 90, 156))
        permuted = let(radices, lambda bases: cipher.permute(digits, bases, lit("ip")))
        shifted = zip_with(
            octets, permuted, lambda old, new: new + by_width(old, 0, 10, 100)
        )
        return when(
            array_max(octets) <= 255, array_join(shifted.cast("array<string>"), ".")
        )

    return let(split(value, r"\.").cast("array<int>"), permute_octets)


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a phone number, keeping the first digit of its country code.

    This gives a number the same pseudonym with or without its +1 prefix.
    """
    prefix_len = (
        when(value.startswith("+"), 2)
        .when(size(_extract_digits(value)) == 11, 1)
        .otherwise(0)
    )
    number = cipher.permute_text(substr(value, prefix_len + 1), lit("phone"))
    return concat(left(value, prefix_len), number)


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a date, mapping it to the same day regardless of its format."""
    first_day, (high_radix, low_radix) = lit(_FIRST_DAY).cast("date"), _DAY_RADICES

    def parse_date(pattern: Column) -> Column:
        return try_to_timestamp(value, pattern).cast("date")

    def format_date(day: Column, pattern: Column) -> Column:
        return call_function("date_format", day, pattern)

    def permute_day(offset: Column) -> Column:
        digits = array(floor(offset / low_radix), offset % low_radix)
        permuted = cipher.permute(digits, lit([high_radix, low_radix]), lit("date"))
        day = date_add(
            first_day,
            let(permuted, lambda new: new[0] * low_radix + new[1]).cast("int"),
        )
        return when(offset.between(0, high_radix * low_radix - 1), day)

    matching_formats = F.filter(
        lit(DATE_FORMATS), lambda fmt: format_date(parse_date(fmt), fmt) == value
    )
    return let(
        get(matching_formats, 0),
        lambda fmt: format_date(
            let(datediff(parse_date(fmt), first_day), permute_day), fmt
        ),
    )


class PiiRule(NamedTuple):
    """A PII type's regex and pseudonym function, which returns null for invalid values."""

    shape: str
    pseudonym: Callable[[Column, FeistelCipher], Column]
    before: str = _BEFORE
    after: str = _AFTER


PII_RULES = {
    "email": PiiRule(
        rf"{_MAILBOX}{{1,64}}+@(?:[A-Za-z0-9-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        _pseudonymise_email,
        before=f"(?<!{_MAILBOX})",
        after="",
    ),
    "iban": PiiRule(
        "|".join(
            rf"(?:{'|'.join(countries)})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
            for length, countries in IBAN_COUNTRIES.items()
        ),
        _pseudonymise_iban,
    ),
    "card": PiiRule(
        _CARD_DIGIT_GROUPS + r"|\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card_sequence,
    ),
    "ssn": PiiRule(r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "ip": PiiRule(rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymise_ip_address),
    "phone": PiiRule(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:\)?[ -]?\(?\d){7,14}",
        _pseudonymise_phone,
    ),
    "date": PiiRule(
        r"\d{4}[-/]\d\d[-/]\d\d|\d\d?[./]\d\d?[./]\d{4}|\d\d-\d\d-\d{4}"
        rf"|{_MONTH} \d\d?, \d{{4}}|\d\d? {_MONTH} \d{{4}}",
        _pseudonymise_date,
        after=rf"(?:(?=T\d)|{_AFTER})",
    ),
}
_PII_PATTERN = "|".join(
    f"{rule.before}(?:{rule.shape}){rule.after}" for rule in PII_RULES.values()
)


def _pseudonymise_match(value: Column, cipher: FeistelCipher) -> Column:
    """Return a struct with the ``kind`` and ``pseudonym`` of a matched value."""
    cases = [
        when(
            value.rlike(f"^(?:{rule.shape})$"),
            struct(
                lit(name).alias("kind"),
                rule.pseudonym(value, cipher).alias("pseudonym"),
            ),
        )
        for name, rule in PII_RULES.items()
    ]
    return coalesce(*cases)


def _replace_pii(docs: DataFrame, cipher: FeistelCipher, text_column: str) -> DataFrame:
    text = col("row")[text_column]
    # Most texts contain no digit or @, so prefilter to skip the full regex search.
    matches = when(text.rlike("[0-9@]"), regexp_extract_all(text, lit(_PII_PATTERN), 0))
    with_matches = (
        docs.select(struct("*").alias("row"))
        .withColumn("values", coalesce(matches, array().cast("array<string>")))
        .withColumn(
            "replacements",
            transform("values", lambda old: _pseudonymise_match(old, cipher)),
        )
    )
    valid = F.filter(
        "replacements", lambda replacement: replacement.pseudonym.isNotNull()
    )
    new_values = zip_with(
        "values", "replacements", lambda old, new: coalesce(new.pseudonym, old)
    )
    rewritten = when(
        size(valid) > 0, interleave(split(text, _PII_PATTERN), new_values)
    ).otherwise(text)
    columns = {name: col("row")[name] for name in docs.columns}
    columns |= {text_column: rewritten, "replaced": valid.kind}
    return with_matches.select([column.alias(name) for name, column in columns.items()])


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Pseudonymise PII throughout each text, listing each value's type in ``replaced``, in order.

    See ``PII_RULES`` for the supported types. Values that fail validation, such as a card number
    with a wrong Luhn digit or the 30th of February, are left unchanged, as is all other text. Nulls
    stay null, and duplicate rows produce identical output. An existing ``replaced`` column is
    overwritten; all other columns are preserved.

    A digest of ``key`` appears in the query plan, so treat plans and event logs as secrets too.
    """
    return _replace_pii(docs, FeistelCipher(key), text_column)


def reveal(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Reverse ``pseudonymise`` using the same key.

    A date may not round-trip if its pseudonym also matches an earlier entry in ``DATE_FORMATS``:
    it may gain leading zeros, and dd/MM/yyyy may be parsed as MM/dd/yyyy. Likewise, a four-digit
    group preceding a card may pass the Luhn check together with the start of the pseudonym.
    """
    return _replace_pii(docs, FeistelCipher(key, backwards=True), text_column)
