"""Queries that report on stored mentions and relink the unlinked ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namebridge.operators import mention_reports, relinking, sketches
from namebridge.operators.aliases import attach_candidates
from namebridge.operators.entity_pairs import compute_cooccurrence
from namebridge.plans import link_jobs
from namebridge.queries.inputs import QueryInputs
from namebridge.scratch import new_work_dir
from namebridge.sources.stores import MENTION_LIST_TYPE


def mention_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each page's latest publishable mentions to JSON and read them back."""
    output_dir = new_work_dir(spark, "mention-export")
    link_jobs.export_mentions(QueryInputs(spark, data_dir)["mentions"], output_dir)
    return spark.read.schema(
        f"page_key string, tagged_at timestamp, mentions {MENTION_LIST_TYPE}"
    ).json(output_dir)


def mention_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored span to its candidate entities and their priors."""
    inputs = QueryInputs(spark, data_dir)
    return attach_candidates(inputs["mentions"], inputs.index())


def mention_span_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each page's stored mention offsets still match its text."""
    inputs = QueryInputs(spark, data_dir)
    return mention_reports.audit_spans(inputs["mentions"], inputs.pages())


def unlinked_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unlinked mentions per name to prioritize manual review."""
    inputs = QueryInputs(spark, data_dir)
    return mention_reports.summarize_unlinked_names(
        inputs["mentions"], inputs["kb_aliases"]
    )


def entity_mention_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's observed mention frequency and its most common name and type."""
    inputs = QueryInputs(spark, data_dir)
    return mention_reports.build_entity_profiles(
        inputs["mentions"], inputs["kb_entities"]
    )


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute link rates per collection and entity type, with rollup subtotals."""
    inputs = QueryInputs(spark, data_dir)
    return mention_reports.compute_link_rates(inputs["mentions"], inputs["kb_entities"])


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entities by page count for each collection and entity type."""
    inputs = QueryInputs(spark, data_dir)
    return mention_reports.get_top_entities(inputs["mentions"], inputs["kb_entities"])


def entity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages and documents that mention each entity, by document year."""
    inputs = QueryInputs(spark, data_dir)
    return mention_reports.build_entity_timeline(
        inputs["mentions"], inputs.pages(), inputs["kb_entities"]
    )


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity pairs that co-occur on at least three pages and flag those related in the knowledge graph."""
    inputs = QueryInputs(spark, data_dir)
    return compute_cooccurrence(
        inputs["mentions"], inputs["kb_entities"], inputs["relation_rows"]
    )


def office_at_mention_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offices that each mentioned entity held as of the document date."""
    inputs = QueryInputs(spark, data_dir)
    return mention_reports.find_offices_at_date(
        inputs["mentions"], inputs.pages(), inputs["relation_rows"]
    )


def relink_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relink and return the unlinked mentions that have exactly one candidate after merging the curated rows."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = new_work_dir(spark, "relinked-mentions")
    index = relinking.build_merged_index(
        inputs["kb_entities"],
        inputs["kb_aliases"],
        inputs.lists("entity"),
        inputs.lists("alias"),
    )
    link_jobs.relink_mentions(inputs["mentions"], index, output_dir)
    relinked_df = spark.read.parquet(output_dir).filter("relinked")
    return relinked_df.select(
        "page_key", "entity_name", "span_start", "span_end", "qid"
    )


def link_folded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates for unlinked names after normalizing case, accents and whitespace."""
    inputs = QueryInputs(spark, data_dir)
    return relinking.find_normalized_candidates(inputs["mentions"], inputs.index())


def link_person_name_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve unlinked person names written as "Surname, Given" or as title plus surname."""
    inputs = QueryInputs(spark, data_dir)
    return relinking.link_name_forms(
        inputs["mentions"], inputs["kb_entities"], inputs.index()
    )


def fuzzy_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aliases that differ from an unlinked name by one character, to account for OCR errors."""
    inputs = QueryInputs(spark, data_dir)
    return relinking.find_fuzzy_aliases(inputs["mentions"], inputs.index())


def approx_entity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct page, name and entity counts from stored sketches, per collection and overall."""
    output_dir = new_work_dir(spark, "reach-summaries")
    link_jobs.summarize_reach(QueryInputs(spark, data_dir)["mentions"], output_dir)
    return sketches.estimate_reach(
        spark.read.schema(sketches.REACH_SUMMARY_SCHEMA).parquet(output_dir)
    )


def approx_frequent_unlinked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names that account for at least 0.1% of unlinked mentions, with approximate counts."""
    return sketches.estimate_frequent_names(
        mention_reports.unlinked(QueryInputs(spark, data_dir)["mentions"])
    )
