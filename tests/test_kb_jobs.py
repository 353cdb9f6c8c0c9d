"""Tests for knowledge base and relation jobs: idempotency, failure recovery, metrics and input validation."""

import pytest
from namebridge.operators.snapshot import Snapshot
from namebridge.plans import graph_jobs, kb_jobs
from namebridge.sources import folders
from namebridge.sources.stores import load_index_entities, load_kb
from namebridge.sources.tables import read_relation_files
from tests.support import rows_of, table


@pytest.fixture(scope="module")
def snapshot(spark):
    items = [
        ("Q1", "Ana Bo", "envoy", 4, [("en", "Ana"), ("fr", "Anne")]),
        ("Q5", "human", None, 9, None),
    ]
    claims = [
        ("Q1", "P31", "Q5", True),
        ("Q1", "P39", "Q8", True),
        ("Q1", "P27", "Q9", True),
    ]
    return Snapshot(
        table(spark, "source_items", "qid label description sitelinks aliases", items),
        table(spark, "source_claims", "qid prop claim_value truthy", claims),
    )


@pytest.fixture(scope="module")
def additions(spark):
    rows = [
        ("Q3", "Ana", "first"),
        ("Q2", "Ana", None),
        ("Q3", "Cy", "last"),
        ("Q1", "Bo", "new"),
        (None, "x", None),
    ]
    return table(spark, "list_rows", "item label description", rows)


def contents(spark, folder):
    return [rows_of(df) for df in load_kb(spark, folder)]


def read_csv_header(folder):
    return next(folder.rglob("part-*.csv")).read_text().splitlines()[0]


def inject_publish_failure(monkeypatch, path_substring):
    original_publish = folders.publish

    def failing_publish(spark, staging_path, path):
        if path_substring in path:
            raise OSError("stopped")
        original_publish(spark, staging_path, path)

    monkeypatch.setattr(folders, "publish", failing_publish)


def test_build_base_kb_reports_metrics_exports_csv_and_quarantines_invalid_rows(
    spark, snapshot, tmp_path
):
    lists_df = table(
        spark,
        "list_rows",
        "kind item",
        [("senate", "http://a.example/Q1"), ("house", "none"), ("alias", None)],
    )
    metrics = kb_jobs.build_base_kb(lists_df, snapshot, str(tmp_path))
    assert (metrics["entities"], metrics["aliases"], metrics["quarantined"]) == (
        1,
        2,
        1,
    )
    assert (
        read_csv_header(tmp_path / "export" / "entities")
        == "WikidataID,itemLabel,en_description,instanceof"
    )
    assert (
        read_csv_header(tmp_path / "export" / "aliases")
        == "WikidataID,itemLabel,sitelinks"
    )


def test_format_list_accepts_custom_column_names(spark, snapshot, tmp_path):
    list_df = spark.createDataFrame(
        [(1, "Q1", "A. Bo")], "row_id long, wiki string, written_as string"
    )
    output_paths = str(tmp_path / "entities"), str(tmp_path / "aliases")
    metrics = kb_jobs.format_list(
        list_df, ["wiki", "written_as"], snapshot, *output_paths
    )
    assert metrics == {"entities": 1, "aliases": 3, "looked_up": 1}
    with pytest.raises(ValueError, match="exactly two"):
        kb_jobs.format_list(
            list_df,
            ["wiki"],
            snapshot,
            *output_paths,
            alias_rows=list_df,
            alias_columns=["wiki"]
        )


def test_build_index_reports_labels_referencing_unknown_entities(spark, tmp_path):
    entities_df = table(spark, "kb_entities", "qid", [("Q1",)])
    aliases_df = table(
        spark,
        "kb_aliases",
        "qid label",
        [("Q1", "Ana"), ("Q1", "Bo"), ("Q2", "Bo"), (None, "Cy")],
    )
    metrics = kb_jobs.build_index(
        entities_df,
        aliases_df,
        table(spark, "word_vectors", "word vector", []),
        str(tmp_path),
    )
    assert metrics == {"entities": 1, "aliases": 1, "dropped_labels": 2, "words": 0}
    assert rows_of(load_index_entities(spark, str(tmp_path)), "vector", "freq") == [
        ([0.0] * 300, 342)
    ]


def test_harvest_relations_resumes_without_data_loss_or_duplication(
    spark, snapshot, tmp_path, monkeypatch
):
    ids_df = spark.createDataFrame([("Q1",), ("Q1",), (None,)], "wiki string")
    existing_df = table(
        spark, "relation_rows", "qid reln_type reln_id", [("Q1", "P27", "Q7")] * 2
    )

    def run_job():
        return graph_jobs.harvest_relations(
            ids_df, "wiki", ["P27", "P39", "P102"], snapshot, str(tmp_path), existing_df
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_publish_failure(patch, "/P39/")
        run_job()
    assert [run_job(), run_job()] == [{"added": 1}, {"added": 0}]
    output_rows = rows_of(
        read_relation_files(spark, str(tmp_path)), "reln_type", "reln_id"
    )
    assert output_rows == [("P27", "Q7"), ("P27", "Q7"), ("P39", "Q8")]
    assert (
        read_csv_header(tmp_path / "P39")
        == "WikidataID,itemLabel,relnID,relnname,relntypename,relntype,startdate,enddate"
    )
