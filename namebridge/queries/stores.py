"""Queries for the mention, release and lookup stores, and for annotation drafts generated from pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from namebridge.operators.knowledge_base import KnowledgeBase
from namebridge.operators.linking import explode_mention_lists
from namebridge.operators.mention_reports import get_latest_mention_lists
from namebridge.operators.relations import to_edges
from namebridge.plans import link_jobs, release_jobs, store_jobs
from namebridge.queries.inputs import QueryInputs
from namebridge.scratch import new_work_dir
from namebridge.sources import lookup_store
from namebridge.sources.json_files import parse_annotation_json
from namebridge.sources.raw_files import read_files
from namebridge.sources.tsv_files import split_into_lines
from namebridge.steps import run_concurrently


def mention_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the mention store with the pages and return each mention with its page's refresh action."""
    inputs = QueryInputs(spark, data_dir)
    store_dir = new_work_dir(spark, "mention-store")
    setup_results = run_concurrently(
        spark,
        store=partial(
            store_jobs.store_mentions,
            get_latest_mention_lists(inputs["mentions"]),
            store_dir,
        ),
        tagger=lambda: link_jobs.dictionary_tagger(spark, inputs.saved_index()),
    )
    store_jobs.refresh_mentions(store_dir, inputs["doc_pages"], setup_results["tagger"])
    actions = store_jobs.load_refresh_actions(spark, store_dir)
    mention_lists = store_jobs.load_mention_lists(spark, store_dir)
    return explode_mention_lists(actions.join(mention_lists, "page_key", "left"))


def kb_release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated rows as monthly releases and return the release ranges that contain each entry."""
    inputs = QueryInputs(spark, data_dir)
    store_dir = new_work_dir(spark, "kb-releases")
    release_jobs.start_releases(
        KnowledgeBase.of(inputs["kb_entities"], inputs["kb_aliases"]), store_dir
    )
    release_jobs.publish_monthly_releases(store_dir, inputs["list_rows"])
    return release_jobs.get_release_history(spark, store_dir)


def entity_lookup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and load the lookup store of each entity's article links, relations and the pages that mention it."""
    return lookup_store.load(
        spark, _build_lookup_store(spark, QueryInputs(spark, data_dir))
    )


def entity_lookup_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the lookup store rows of entities that share a name, for use in disambiguation."""
    inputs = QueryInputs(spark, data_dir)
    store_dir, index = run_concurrently(
        spark, store=partial(_build_lookup_store, spark, inputs), index=inputs.index
    ).values()
    return lookup_store.fetch_by_ids(
        index.candidates.filter("candidates > 1"), store_dir
    )


def pages_to_annotation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write draft annotation files for unannotated sentences and read the examples back."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = new_work_dir(spark, "annotation-drafts")
    store_jobs.draft_annotations(
        inputs["doc_pages"], inputs.saved_index(), inputs["annotations"], output_dir
    )
    examples, _ = parse_annotation_json(
        read_files(spark, output_dir), {"page_key": "string", "sentence_no": "int"}
    )
    return examples.select("page_key", "sentence_no", "content", "wiki", "entities")


def _build_lookup_store(spark: SparkSession, inputs: QueryInputs) -> str:
    store_dir = new_work_dir(spark, "lookup-store")
    lines = split_into_lines(inputs.files("adjacency_tsv"))
    edges = to_edges(inputs["relation_rows"])
    store_jobs.build_lookup_store(lines, edges, inputs["mentions"], store_dir)
    return store_dir
