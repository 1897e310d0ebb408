"""End-to-end tests for the corpus pipeline, using synthetic documents with one defect each."""

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SCHEMAS,
    apply_random_edits,
    random_text,
    write_tables,
)


def test_every_stage_takes_effect(spark, tmp_path):
    base_text = random_text(1, 200)
    benchmark_text = random_text(2, 15)
    pii_text = "write to jo.doe@example.com by 1 May 2020"
    texts = {
        1: f"{base_text} idiot moron idiot",
        2: base_text,
        3: apply_random_edits(base_text, 3, 2),
        4: base_text,
        5: f"{random_text(4, 50)} {benchmark_text}",
        6: pii_text,
        7: None,
        8: "",
        9: random_text(5, 40_000),
        10: random_text(6, 30),
    }
    rows = [
        (doc_id, text, None, None, text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    rows += [rows[-1], (11, random_text(7, 100), None, "scarce", 0)]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_rows = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == [*SCHEMAS["documents"], *CONFLICTING_COLUMNS]
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        stage_rows[name] = sorted(docs_df.collect(), key=lambda row: row.doc_id)

    ids = {name: [row.doc_id for row in result] for name, result in stage_rows.items()}
    assert ids["toxicity"] == [2, 3, 4, 5, 6, 7, 8, 9, 10, 10, 11]
    assert ids["near_duplicates"] == [2, 5, 6, 7, 8, 9, 10, 11]
    assert ids["decontamination"] == ids["pii"] == [2, 6, 7, 8, 9, 10, 11]
    [changed_row] = [
        row for row in stage_rows["pii"] if row not in stage_rows["decontamination"]
    ]
    assert changed_row.doc_id == 6 and "jo.doe" not in changed_row.text
    assert changed_row.n_chars == len(changed_row.text)
    assert ids["mixing"].count(11) == 3 and ids["mixing"].count(9) == 1


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
