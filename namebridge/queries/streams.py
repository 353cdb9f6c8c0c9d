"""Streaming queries, each run until all available files of its source table have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namebridge.operators.linking import DictionaryLinker
from namebridge.operators.vectors import TextEncoder
from namebridge.queries.inputs import QueryInputs
from namebridge.scratch import new_work_dir
from namebridge.streaming import jobs


def stream_link_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link pages as they arrive and return the current mentions for each page key."""
    inputs = QueryInputs(spark, data_dir)
    linker = DictionaryLinker(inputs.index(), TextEncoder(inputs["word_vectors"]))
    return jobs.LinkedPagesStream(
        inputs.stream("doc_pages"), new_work_dir(spark, "page-stream"), linker
    ).catch_up()


def stream_aggregate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running mention totals per entity from incoming per-page mention files."""
    inputs = QueryInputs(spark, data_dir)
    work_dir = new_work_dir(spark, "totals-stream")
    return jobs.MentionTotalsStream(
        inputs.stream("raw_files"), work_dir, inputs["kb_entities"]
    ).catch_up()


def stream_kb_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert curated rows into the entity table as their files arrive and return the result."""
    inputs = QueryInputs(spark, data_dir)
    work_dir = new_work_dir(spark, "entity-stream")
    return jobs.CuratedEntitiesStream(
        inputs.stream("list_rows"), work_dir, inputs["kb_entities"]
    ).catch_up()


def stream_unlinked_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlinked names that occur at least 20 times, with the time each reached that threshold."""
    return jobs.UnlinkedNamesStream(
        QueryInputs(spark, data_dir).stream("mentions"),
        new_work_dir(spark, "watch-stream"),
    ).catch_up()


def stream_daily_link_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of mentions that are linked, per collection and tagging date."""
    return jobs.DailyLinkRateStream(
        QueryInputs(spark, data_dir).stream("mentions"),
        new_work_dir(spark, "rate-stream"),
    ).catch_up()


def stream_kg_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's adjacency list, updated incrementally as relation rows arrive."""
    return jobs.AdjacencyStream(
        QueryInputs(spark, data_dir).stream("relation_rows"),
        new_work_dir(spark, "edge-stream"),
    ).catch_up()
