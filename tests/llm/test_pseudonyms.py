"""Tests for format-preserving, reversible pseudonymisation. All PII here is synthetic."""

import re
from datetime import datetime

from pyspark.sql.functions import array, col, lit

from orderloom.llm import queries
from orderloom.llm.feistel import ALPHABETS, FeistelCipher
from orderloom.llm.pseudonyms import pseudonymise, reveal
from tests.llm.corpus import make_df, random_text, read_rows

VALID_PII = {
    "Jo.Doe+7@mail.example.com": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "667-01-0001": "ssn",
    "192.0.2.55": "ip",
    "+1 (212) 555-0142": "phone",
    "212.555.0142": "phone",
    "+44 20 7946 0958": "phone",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "February 29, 2024": "date",
}
INVALID_PII = "4111111111111112 DE88370400440532013000 666-01-0001 192.0.2.256 1.2.3.4.5 2023-02-29 4.0"


def extract_digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def passes_luhn(number):
    reversed_digits = [int(digit) for digit in reversed(extract_digits(number))]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


def test_each_key_produces_distinct_permutation_of_domain(spark):
    digits = array(col("id") % 7, col("id") % 10, col("id") % 9)
    radices = lit([7, 10, 9])
    permuted_cols = [
        FeistelCipher(key).permute(digits, radices, lit("tweak"))
        for key in ("one", "other")
    ]
    rows = spark.range(630).select(digits, *permuted_cols).collect()
    plaintexts, ciphertexts_a, ciphertexts_b = zip(*rows)
    assert sorted(ciphertexts_a) == sorted(ciphertexts_b) == sorted(plaintexts)
    assert sum(row[0] == row[1] or row[1] == row[2] for row in rows) < 10


def test_pseudonyms_are_format_preserving_consistent_and_reversible(spark):
    long_text = f"{random_text(1, 60_000)} {' '.join(VALID_PII)}."
    texts = [
        *VALID_PII,
        long_text,
        long_text,
        INVALID_PII,
        None,
        "",
        "no personal data",
    ]
    docs_df = make_df(spark, "documents", list(enumerate(texts)))
    result = pseudonymise(docs_df, "test key")
    assert result.columns == [*docs_df.columns, "replaced"]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    rows = sorted(result.collect())

    pseudonyms = dict(zip(VALID_PII, (row.text for row in rows)))
    assert [row.replaced for row in rows[: len(VALID_PII)]] == [
        [kind] for kind in VALID_PII.values()
    ]
    assert all(pseudonyms[pii] != pii for pii in VALID_PII)
    assert all(
        shape(pseudonyms[pii]) == shape(pii)
        for pii in VALID_PII
        if "February" not in pii
    )
    assert all(
        passes_luhn(pseudonyms[pii])
        for pii, kind in VALID_PII.items()
        if kind == "card"
    )
    assert max(map(int, pseudonyms["192.0.2.55"].split("."))) <= 255
    iban = pseudonyms["GB82WEST12345698765432"]
    assert (
        int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97 == 1
    )

    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0142"]) == "1" + extract_digits(
        pseudonyms["212.555.0142"]
    )
    date = datetime.fromisoformat(pseudonyms["2024-02-29"])
    assert pseudonyms["29.02.2024"] == f"{date:%d.%m.%Y}"
    assert pseudonyms["February 29, 2024"] == f"{date:%B} {date.day}, {date.year}"

    expected_long = f"{random_text(1, 60_000)} {' '.join(pseudonyms.values())}."
    assert [row.text for row in rows[len(VALID_PII) :]] == [
        expected_long,
        expected_long,
        *texts[-4:],
    ]
    assert all(row.replaced == [] and row.row == "extra" for row in rows[-4:])
    restored_df = reveal(
        make_df(spark, "documents", [row[:2] for row in rows]), "test key"
    )
    assert [row.text for row in sorted(restored_df.collect())] == texts


def rewrite_texts(spark, texts, transform=pseudonymise):
    docs_df = make_df(spark, "documents", list(enumerate(texts)))
    return [row.text for row in sorted(transform(docs_df, "test key").collect())]


def test_detects_card_adjacent_to_other_numbers(spark):
    card, date = "4111 1111 1111 1111", "2024-01-05"
    templates = [
        "{0}",
        "{1}",
        "2024 {0}",
        "7000 {0} 0925",
        "{0} {0}",
        "{0} {1}",
        "{0} 12345",
    ]
    templates.append(" ".join(map(str, range(1900, 2100))))
    rewritten = rewrite_texts(
        spark, [template.format(card, date) for template in templates]
    )
    assert rewritten[0] != card and rewritten[1] != date
    assert rewritten == [template.format(*rewritten[:2]) for template in templates]


def test_non_ascii_email_pseudonyms_preserve_script(spark):
    patterns = {
        "иванов": "[а-џ]{6}",
        "山田太郎": "[一-龥]{4}",
        "núñez": "[a-z][ø-ÿ][ß-ö][a-z]{2}",
    }
    addresses = [f"{local_part}@example.com" for local_part in patterns]
    pseudonyms = rewrite_texts(spark, addresses)
    assert not set(pseudonyms) & set(addresses)
    assert all(
        re.fullmatch(f"{pattern}@example.com", email)
        for pattern, email in zip(patterns.values(), pseudonyms)
    )
    assert rewrite_texts(spark, pseudonyms, reveal) == addresses
    assert all(
        chr(c).isalnum()
        for span in ALPHABETS
        for c in range(ord(span[0]), ord(span[2]) + 1)
    )


def test_date_pseudonym_is_consistent_across_formats(spark):
    formats = {
        "2024-03-05": "%Y-%m-%d",
        "03-05-2024": "%m-%d-%Y",
        "March 05, 2024": "%B %d, %Y",
        "Mar 5, 2024": "%b %d, %Y",
        "05 March 2024": "%d %B %Y",
        "5 Mar 2024": "%d %b %Y",
    }
    [date] = set(
        map(datetime.strptime, rewrite_texts(spark, formats), formats.values())
    )
    assert date != datetime(2024, 3, 5)


def test_query_replaces_only_pii_in_sample_data(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\.\w+|\b\d{16}\b|\+1 \(\d+\) \d+-\d+|\d+(?:\.\d+){3}"
    )
    originals = {
        doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")
    }
    result = queries.pseudonymised_documents(spark, sample_dir).collect()
    assert len(result) == len(originals) and any(row.n_replaced for row in result)
    for row in result:
        assert pii_pattern.split(row.text) == pii_pattern.split(originals[row.doc_id])
        for old, new in zip(
            pii_pattern.findall(originals[row.doc_id]), pii_pattern.findall(row.text)
        ):
            assert (old == new) == (old.isdigit() and not passes_luhn(old))
