"""Queries that ingest manually curated and legacy files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namebridge.plans import ingest_jobs
from namebridge.queries.inputs import QueryInputs
from namebridge.scratch import new_work_dir
from namebridge.sources.tables import read_csv
from namebridge.sources.tsv_files import split_into_lines


def kb_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all entity and alias CSV files, regardless of encoding and column layout."""
    output = new_work_dir(spark, "kb-files")
    ingest_jobs.ingest_kb_files(QueryInputs(spark, data_dir).files("kb_csv"), output)
    return spark.read.parquet(f"{output}/rows")


def annotation_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entries from all annotation files."""
    output = new_work_dir(spark, "annotation-files")
    ingest_jobs.ingest_annotation_files(
        QueryInputs(spark, data_dir).files("annotation_json"), output
    )
    return spark.read.parquet(f"{output}/rows")


def lookup_results_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten saved lookup responses from the knowledge source into rows."""
    output = new_work_dir(spark, "lookup-results")
    ingest_jobs.ingest_lookup_results(
        QueryInputs(spark, data_dir).files("lookup_json"), output
    )
    return spark.read.parquet(f"{output}/rows")


def adjacency_file_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each knowledge base entity's adjacency list in the adjacency files."""
    inputs = QueryInputs(spark, data_dir)
    output = new_work_dir(spark, "link-lists")
    ingest_jobs.fetch_link_lists(
        split_into_lines(inputs.files("adjacency_tsv")), inputs["kb_entities"], output
    )
    return spark.read.parquet(f"{output}/rows")


def aggregate_json_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the per-page JSON mention files into one table with canonical entity labels."""
    return _aggregate_mentions(QueryInputs(spark, data_dir), "ner_json", "json")


def aggregate_tsv_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the legacy TSV mention files into one table with canonical entity labels."""
    return _aggregate_mentions(QueryInputs(spark, data_dir), "ner_tsv", "csv")


def _aggregate_mentions(inputs: QueryInputs, folder: str, file_type: str) -> DataFrame:
    output = new_work_dir(inputs.spark, "gathered-mentions")
    ingest_jobs.aggregate_mention_files(
        inputs.files(folder), file_type, inputs["kb_entities"], output
    )
    return read_csv(
        inputs.spark, f"{output}/rows", ingest_jobs.AGGREGATED_MENTIONS_SCHEMA
    )
