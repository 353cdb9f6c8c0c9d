"""Tests that streaming output is independent of arrival order, micro-batch size, restarts and replays."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from namebridge.operators.linking import DictionaryLinker
from namebridge.operators.vectors import TextEncoder
from namebridge.queries import streams_sql
from namebridge.queries.inputs import QueryInputs
from namebridge.sources.tables import stream_table
from namebridge.streaming import jobs
from namebridge.streaming.table import StreamTable
from tests.support import assert_matches_sql, rows_of, table

STREAM_CASES = {
    jobs.LinkedPagesStream: ("doc_pages", streams_sql.STREAM_LINK_PAGES),
    jobs.MentionTotalsStream: ("raw_files", streams_sql.STREAM_AGGREGATE_FILES),
    jobs.CuratedEntitiesStream: ("list_rows", streams_sql.STREAM_KB_UPSERT),
    jobs.UnlinkedNamesStream: ("mentions", streams_sql.STREAM_UNLINKED_WATCH),
    jobs.DailyLinkRateStream: ("mentions", streams_sql.STREAM_DAILY_LINK_RATE),
    jobs.AdjacencyStream: ("relation_rows", streams_sql.STREAM_KG_ADJACENCY),
}


def get_static_inputs(stream_cls, inputs):
    if stream_cls is jobs.LinkedPagesStream:
        return [DictionaryLinker(inputs.index(), TextEncoder(inputs["word_vectors"]))]
    return (
        [inputs["kb_entities"]]
        if stream_cls in (jobs.MentionTotalsStream, jobs.CuratedEntitiesStream)
        else []
    )


@pytest.mark.parametrize("kind", STREAM_CASES)
def test_stream_matches_batch_result_after_out_of_order_input_and_replay(
    spark, tables, tmp_path, kind
):
    class FailBeforeCommitStream(kind):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("stopped")

    table_name, sql = STREAM_CASES[kind]
    rows = pq.read_table(tables / f"{table_name}.parquet")
    shuffled_indices = random.Random(10).sample(range(len(rows)), len(rows))
    (tmp_path / "in").mkdir()
    for part in range(3):
        pq.write_table(
            rows.take(shuffled_indices[part::3]), tmp_path / "in" / f"{part}.parquet"
        )
    stream_df = stream_table(spark, f"{tmp_path}/in", table_name, files_per_batch=1)
    job_args = (
        stream_df,
        f"{tmp_path}/out",
        *get_static_inputs(kind, QueryInputs(spark, str(tables))),
    )

    with pytest.raises(StreamingQueryException, match="stopped"):
        FailBeforeCommitStream(*job_args).catch_up()
    assert_matches_sql(kind(*job_args).catch_up(), tables, sql)
    if kind in (jobs.MentionTotalsStream, jobs.CuratedEntitiesStream):
        assert (
            spark.read.option("recursiveFileLookup", True)
            .parquet(f"{tmp_path}/out/quarantine")
            .count()
        )


def test_running_stream_quarantines_empty_files_once(spark, tmp_path):
    landing_dir = tmp_path / "in" / "ner_json"
    landing_dir.mkdir(parents=True)
    (landing_dir / "a_1.json").write_text('[{"wikipedia": "Q1"}]')
    (landing_dir / "early_1.json").touch()
    entities_df = table(spark, "kb_entities", "qid label", [("Q1", "Ana")])
    job = jobs.MentionFolderTotalsStream(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", entities_df
    )
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        (landing_dir / "late_1.json").touch()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/quarantine/empty")) == [
        ("early_1.json",),
        ("late_1.json",),
    ]
    assert rows_of(job.result(), "label", "mentions", "files") == [("Ana", 1, 1)]


def test_deltas_are_compacted_into_snapshot(spark, tmp_path):
    totals_table = StreamTable(
        str(tmp_path),
        "id bigint, n bigint",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        2,
    )
    assert totals_table.read(spark).isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        totals_table.upsert(spark.range(batch_id, 5).withColumn("n", lit(1)), batch_id)
    assert rows_of(totals_table.read(spark)) == [(key, key + 1) for key in range(5)]
    assert [path.rpartition("-")[2] for path in totals_table.superseded(spark)] == [
        "full",
        "changes",
        "changes",
    ]
