"""Tests for language identification on held-out documents and edge cases."""

import zlib

from orderloom.llm import queries
from orderloom.llm.language_id import (
    calibrate_thresholds,
    predict_language,
    reject_low_confidence,
    train_language_model,
)
from tests.llm.corpus import make_df, random_text, read_rows, write_tables
from tests.support.compare import assert_rows


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(sample_dir, "documents")}
    result = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    held_out = [row for row in result if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.lang_accepted == row.lang_pred for row in held_out) >= 0.9 * len(
        held_out
    )


def test_handles_multi_script_language_low_confidence_and_edge_cases(spark):
    scripts = [("one", "abcde"), ("one", "абвгд"), ("two", "vwxyz"), (None, "mnopq")]
    rows = [
        (i, random_text(i, 60, scripts[i % 4][1]), scripts[i % 4][0])
        for i in range(120)
    ]
    train_df = make_df(
        spark, "documents", [*rows, rows[0], (None, None, "x"), (200, "1 2", "y")]
    )
    model = train_language_model(
        train_df, centroids_per_language=2, sample_per_language=40
    )
    assert model.languages == ("one", "one", "two", "two")
    model = calibrate_thresholds(model, predict_language(train_df, model))

    texts = [
        random_text(-1, 80_000, "ABCDE"),
        random_text(-1, 400, "АБВГД"),
        random_text(-1, 400, "vwxyz"),
    ]
    texts += [
        random_text(-1, 60, "mnopq") + " vwx zyx wvz xyz",
        None,
        "",
        "12 + 3 = €15",
    ]
    predictions_df = predict_language(
        make_df(spark, "documents", list(enumerate(texts))), model
    )
    result = reject_low_confidence(predictions_df, model).orderBy("doc_id").collect()
    assert [row.lang_accepted for row in result] == ["one", "one", "two"] + ["und"] * 4
    assert result[3].lang_pred != "und"
    assert [(row.lang_pred, row.score) for row in result[4:]] == [("und", 0)] * 3


def test_language_is_undetermined_without_labels(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=[(1, "some words")])
    assert_rows(
        queries.document_languages(spark, data_dir), [(1, False, "und", 0.0, "und")]
    )


def test_empty_input(spark, tmp_path):
    assert queries.document_languages(spark, write_tables(tmp_path)).collect() == []
