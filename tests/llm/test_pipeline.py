"""Test that each pipeline stage removes only the content it targets. The injected documents are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

import corpus_pipeline
from namebridge.llm.frames import stored
from namebridge.llm.queries import TABLE_SCHEMAS
from tests.llm.samples import read_column_by_id, random_text, table
from tests.support import rows_of


def test_each_stage_processes_previous_stage_output(spark, corpus):
    benchmark_text = read_column_by_id(corpus, "benchmark", "text")[0]
    texts = {
        1: random_text(1, 3000),
        2: random_text(2, 100) + " stupid idiot, pathetic worthless loser",
        3: random_text(1, 3000) + " again",
        4: f"{random_text(4, 100)} {benchmark_text}",
        5: random_text(5, 100) + ' password = "made-up-for-the-test"',
        6: None,
        None: random_text(7, 50_000),
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs_df = table(spark, [*rows, rows[0]], TABLE_SCHEMAS["documents"])
    columns, doc_ids_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, str(corpus)), name)
        assert docs_df.columns == columns
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows_of(docs_df, "doc_id")])
    assert doc_ids_by_stage == [
        [None, 1, 1, 3, 4, 5, 6],
        [None, 1, 4, 5, 6],
        [None, 1, 5, 6],
        [None, 1, 5, 6],
    ]
    redacted_text = random_text(5, 100) + ' password = "[REDACTED]"'
    assert rows_of(docs_df.filter("doc_id > 0"), "doc_id", "text") == [
        (1, texts[1]),
        (5, redacted_text),
        (6, None),
    ]
    assert rows_of(docs_df.filter("doc_id = 5"), "n_chars") == [(len(redacted_text),)]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(corpus))
    assert rows_of(packed_df.filter("piece_start = 0"), "doc_id") == [
        (None,),
        (1,),
        (5,),
        (6,),
    ]


def test_all_stages_handle_empty_table(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(
                spark, table(spark, [], TABLE_SCHEMAS["documents"]), str(corpus)
            ).count()
            == 0
        )


def test_failed_run_resumes_and_packs_most_documents_without_duplicates(
    spark, corpus, tmp_path, monkeypatch
):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.filter("raise_error('stopped') IS NULL")

    texts = read_column_by_id(corpus, "documents", "text")
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [stages[0], (stages[1][0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(corpus), str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(stages[0][0], failing_stage), *stages[1:]]
    )
    packed_df = corpus_pipeline.run(spark, str(corpus), str(tmp_path))
    packed_texts = [
        texts[doc_id]
        for (doc_id,) in rows_of(packed_df.filter("piece_start = 0"), "doc_id")
    ]
    assert (
        0.7 * len(texts)
        < len(packed_texts)
        == len(set(packed_texts))
        < 0.9 * len(texts)
    )
    assert packed_df.agg(F.max(col("offset") + col("n_tokens"))).first()[0] == 2048
