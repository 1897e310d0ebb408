"""Tests for toxicity scoring and lexicon training. The insults are synthetic test data."""

import zlib

import pytest

from orderloom.llm import queries
from orderloom.llm.toxicity import SEED_LEXICON, Lexicon, LexiconMatcher, score_toxicity
from orderloom.llm.toxicity_training import train_lexicon
from tests.llm.corpus import apply_random_edits, make_df, random_text, read_rows

MATCHER = LexiconMatcher(SEED_LEXICON)
INSULTS = ["zorp", "blix", "quaw"]


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("IDIOT!!!", "idiot"),
        ("1d10t", "idiot"),
        ("ídíót", "idiot"),
        ("id\u200biot", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("ѕсum", "scum"),
        ("$cum$$$", "scum"),
        ("10$3r", "loser"),
        ("go\n to... hell", "go to hell"),
    ],
)
def test_obfuscated_term_scores_same_as_plain_term(disguised, plain):
    assert MATCHER.score(f"you {disguised}") == MATCHER.score(f"you {plain}") > 0.5


def test_exception_phrases_suppress_only_contained_matches():
    terms, _ = MATCHER.match(
        "take out the trash, trash! A trash can holds pond scum. scum scum"
    )
    assert terms == ["trash", "scum", "scum"]


def test_partial_words_numbers_and_empty_texts_do_not_match():
    matcher = LexiconMatcher(Lexicon({"ass": 50.0, "": 1.0}))
    assert all(
        matcher.match(text)[0] == []
        for text in ("class assets", "455", "", None, " !! ")
    )
    assert (
        LexiconMatcher(Lexicon({}, exceptions=())).score("idiot")
        == MATCHER.score(None)
        < 0.5
    )


def test_score_decreases_with_text_length():
    scores = [
        MATCHER.score("idiot " + "fine " * n_words) for n_words in (1, 100, 100_000)
    ]
    assert scores[0] > 0.5 > scores[1] > scores[2] > MATCHER.score("fine")


def test_learns_new_terms_but_not_neutral_words_from_duplicates(spark):
    insults = ["zorp", "blix", "quaw"]
    texts = [
        random_text(i, 60, "abc") + f" {insults[i % 3]}" * 2 * (i % 5 == 0)
        for i in range(300)
    ]
    neutral_text = random_text(-1, 60, "mnopqrs")
    texts += [f"{neutral_text} zorp blix"] * 20 + [None, ""]
    labels = [(i, int(i % 5 == 0 or i >= 300)) for i in range(320)]
    labels += [(320, 0), (321, None), (None, 1), (999, 1), (0, 1)]
    docs_df = make_df(spark, "documents", list(enumerate(texts)))
    lexicon = train_lexicon(
        docs_df, make_df(spark, "labels", labels), sample_per_class=150
    )

    unseen = [
        "ab Z0RP ca quaw",
        "you idiot, you moron",
        " ".join(neutral_text.split()[:3]),
        None,
        "",
    ]
    scored_df = score_toxicity(
        make_df(spark, "documents", list(enumerate(unseen))), lexicon
    )
    assert [row.toxicity >= 0.5 for row in sorted(scored_df.collect())] == [
        True
    ] * 2 + [False] * 3


def make_labeled_texts():
    """Return (text, label) rows with each term in ``INSULTS`` in 20 toxic and 3 clean texts."""
    toxic = [random_text(i, 60, "abc") + f" {INSULTS[i % 3]}" * 3 for i in range(60)]
    clean = [
        random_text(i, 60, "abc") + f" {INSULTS[i % 3]}" * (i < 69)
        for i in range(60, 600)
    ]
    return [(text, 1) for text in toxic] + [(text, 0) for text in clean]


def train_test_lexicon(spark, rows, **options):
    docs, labels = (list(enumerate(column)) for column in zip(*rows))
    return train_lexicon(
        make_df(spark, "documents", docs), make_df(spark, "labels", labels), **options
    )


def get_flagged_insults(lexicon):
    matcher = LexiconMatcher(lexicon)
    unseen = random_text("unseen", 60, "abc")
    return [
        insult for insult in INSULTS if matcher.score(unseen + f" {insult}" * 3) >= 0.5
    ]


def test_long_near_duplicates_do_not_prevent_learning_other_insults(spark):
    neutral_text = random_text(-1, 3500, "mnopqrs")
    near_duplicates = [(f"{neutral_text} idiot {i}", 1) for i in range(25)]
    lexicon = train_test_lexicon(spark, make_labeled_texts() + near_duplicates)
    assert get_flagged_insults(lexicon) == INSULTS
    assert LexiconMatcher(lexicon).score(" ".join(neutral_text.split()[:60])) < 0.5


@pytest.mark.parametrize("options", [{}, {"sample_per_class": 100}])
def test_heavily_duplicated_toxic_text_counts_once(spark, options):
    toxic_row = (random_text(-1, 60, "mnopqrs") + " idiot moron", 1)
    lexicon = train_test_lexicon(
        spark, [toxic_row] * 300 + make_labeled_texts(), **options
    )
    assert get_flagged_insults(lexicon) == INSULTS
    baseline = train_test_lexicon(spark, [toxic_row] + make_labeled_texts(), **options)
    assert lexicon.weights == pytest.approx(baseline.weights)
    assert lexicon.bias == pytest.approx(baseline.bias)


def test_frequent_near_duplicates_do_not_skew_insult_frequencies(spark):
    neutral_text = random_text(-1, 200, "mnopqrs")
    near_duplicates = [
        (apply_random_edits(neutral_text, seed, 2) + " idiot moron", 1)
        for seed in range(300)
    ]
    assert (
        get_flagged_insults(
            train_test_lexicon(
                spark, near_duplicates + make_labeled_texts() + [(None, 1)]
            )
        )
        == INSULTS
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    result = queries.document_toxicity(spark, sample_dir).collect()
    assert len(result) == len(read_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    eval_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in result
        if r.held_out and r.doc_id in labels
    ]
    assert sum(label == prediction for label, prediction in eval_pairs) >= 0.95 * len(
        eval_pairs
    )
    assert eval_pairs.count((1, 1)) > eval_pairs.count((1, 0))
