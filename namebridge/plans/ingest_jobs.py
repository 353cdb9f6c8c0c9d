"""Jobs that ingest manually created and legacy files into typed tables. Unparseable input goes to ``quarantine``."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, inline, lit, nullif

from namebridge.functions.frames import union_by_name
from namebridge.operators.annotations import check_spans, flatten_entries
from namebridge.operators.mention_reports import with_standard_names
from namebridge.operators.relations import lookup_links
from namebridge.scratch import checkpointed
from namebridge.sources.csv_blocks import read_csv_files
from namebridge.sources.csv_files import parse_kb_files
from namebridge.sources.json_files import (
    ENTITY_URL_PREFIX,
    parse_annotation_json,
    parse_lookup_json,
    parse_mention_json,
)
from namebridge.sources.sinks import write_csv, write_table
from namebridge.sources.tables import read_relation_files
from namebridge.sources.tsv_files import parse_adjacency_lines, parse_mention_tsv
from namebridge.sources.vector_files import parse_vector_lines
from namebridge.steps import JobMetrics, log_metrics, run_concurrently

# Legacy mention files use the file type "csv" even though they are tab-separated.
MENTION_PARSERS = {"json": parse_mention_json, "csv": parse_mention_tsv}

AGGREGATED_MENTIONS_SCHEMA = "entity string, estart int, eend int, enttype string, wikipedia string, file string, item_label string"


def ingest_kb_files(files: DataFrame, output: str) -> JobMetrics:
    """Load entity and alias CSV files of any encoding and layout into ``<output>/rows``."""
    return _write_and_report("ingest_kb_files", *parse_kb_files(files), output)


def ingest_annotation_files(files: DataFrame, output: str) -> JobMetrics:
    """Load annotation JSON files into ``<output>/rows``, with one row per entry."""
    examples, rejected = parse_annotation_json(files.select("file_name", "content"))
    entries = flatten_entries(examples).select(
        "file_name",
        "example_no",
        "entry_no",
        "content",
        "wiki",
        "text",
        "span_start",
        "span_end",
        "label",
    )
    return _write_and_report("ingest_annotation_files", entries, rejected, output)


def ingest_lookup_results(
    files: DataFrame, output: str, url_prefix: str = ENTITY_URL_PREFIX
) -> JobMetrics:
    """Flatten saved responses from the knowledge source into ``<output>/rows``."""
    return _write_and_report(
        "ingest_lookup_results", *parse_lookup_json(files, url_prefix), output
    )


def ingest_relation_files(spark: SparkSession, path: str, output: str) -> JobMetrics:
    """Load a relation CSV file, or a folder of them with mixed layouts, into ``<output>/rows`` as ``relation_rows``.

    Duplicates are preserved. Missing columns and empty strings become null; all other strings are unchanged.
    """
    records = read_relation_files(spark, path)
    normalized = records.select(
        [nullif(name, lit("")).alias(name) for name in records.columns]
    )
    return log_metrics(
        "ingest_relation_files", {"rows": write_table(normalized, f"{output}/rows")}
    )


def ingest_word_vectors(lines: DataFrame, output: str) -> JobMetrics:
    """Parse the lines of published word-vector files into a ``word_vectors`` table at ``<output>/rows``."""
    return _write_and_report("ingest_word_vectors", *parse_vector_lines(lines), output)


def fetch_link_lists(lines: DataFrame, entities: DataFrame, output: str) -> JobMetrics:
    """Look up each entity's link list in tab-separated adjacency lines and write the results to ``<output>/rows``."""
    valid, rejected = parse_adjacency_lines(lines)
    return _write_and_report(
        "fetch_link_lists", lookup_links(entities, valid), rejected, output
    )


def aggregate_mention_files(
    files: DataFrame, file_type: str, standard_names: DataFrame, output: str
) -> JobMetrics:
    """Combine per-page mention files into one CSV table at ``<output>/rows``, adding each entity's standard name."""
    return gather_mentions({file_type: files}, None, standard_names, output)


def gather_linked_pages(
    linked_pages: DataFrame, standard_names: DataFrame, output: str
) -> JobMetrics:
    """Write entity linking output as a CSV table with the same schema that ``aggregate_mention_files`` writes."""
    mentions = with_standard_names(_to_file_mentions(linked_pages), standard_names)
    return log_metrics(
        "gather_linked_pages", {"rows": write_csv(mentions, f"{output}/rows")}
    )


def gather_mentions(
    files_by_type: Mapping[str, DataFrame],
    linked_pages: DataFrame | None,
    standard_names: DataFrame,
    output: str,
) -> JobMetrics:
    """Union mention files of one or more types and any linked pages into one CSV table, without deduplicating."""
    if not files_by_type or files_by_type.keys() - MENTION_PARSERS:
        raise ValueError(
            f"a file type must be one of {sorted(MENTION_PARSERS)}, not {sorted(files_by_type)}"
        )
    parsed = [
        MENTION_PARSERS[file_type](files.select("file_name", "content"))
        for file_type, files in files_by_type.items()
    ]
    mentions, rejected = (union_by_name(*dfs) for dfs in zip(*parsed))
    if linked_pages is not None:
        mentions = mentions.unionByName(_to_file_mentions(linked_pages))
    return _write_and_report(
        "gather_mentions",
        with_standard_names(mentions, standard_names),
        rejected,
        output,
        write_csv,
    )


def read_aggregated_mentions(spark: SparkSession, path: str) -> DataFrame:
    """Read ``entity_name``, ``entity_type`` and ``qid`` from an aggregated CSV, dropping rows with no name or type."""
    headers = {"entity_name": "entity", "entity_type": "enttype", "qid": "wikipedia"}
    mentions = read_csv_files(
        spark, [path], "entity_name string, entity_type string, qid string", headers
    )
    return mentions.filter((col("entity_name") != "") & (col("entity_type") != ""))


def check_annotations(annotations: DataFrame, output: str) -> JobMetrics:
    """Write all spans with their validation status to ``<output>/rows``, and invalid ones to ``<output>/review``."""
    validated = checkpointed(check_spans(annotations))
    metrics = run_concurrently(
        annotations.sparkSession,
        rows=partial(write_table, validated, f"{output}/rows"),
        to_review=partial(
            write_table, validated.filter(col("status") != "ok"), f"{output}/review"
        ),
    )
    return log_metrics("check_annotations", metrics)


def _to_file_mentions(linked_pages: DataFrame) -> DataFrame:
    return linked_pages.select(
        concat("page_key", lit(".json")).alias("file_name"), inline("mentions")
    )


def _write_and_report(
    job_name: str,
    valid: DataFrame,
    rejected: DataFrame,
    output: str,
    writer: Callable[[DataFrame, str], int] = write_table,
) -> JobMetrics:
    metrics = run_concurrently(
        valid.sparkSession,
        rows=partial(writer, valid, f"{output}/rows"),
        quarantined=partial(write_table, rejected, f"{output}/quarantine"),
    )
    return log_metrics(job_name, metrics)
