"""Lookup queries against the knowledge source snapshot and its encyclopedia titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namebridge.functions.entity_types import PERSON
from namebridge.operators import hierarchies
from namebridge.operators.mention_reports import get_latest_mention_lists
from namebridge.operators.snapshot import describe_with_aliases
from namebridge.plans import ingest_jobs, link_jobs
from namebridge.queries.inputs import QueryInputs
from namebridge.scratch import new_work_dir
from namebridge.sources.tables import read_csv

_WORKLIST_SCHEMA = (
    "worklist string, entity_name string, entity_type string, mentions bigint, hits bigint, "
    "qid string, label string, description string, sitelinks int"
)


def entity_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, description and one class for each entity ID referenced by a mention."""
    inputs = QueryInputs(spark, data_dir)
    return inputs.snapshot().describe(inputs["mentions"])


def entity_describe_sitelinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source's current label, description, sitelinks and English aliases for each knowledge base ID."""
    inputs = QueryInputs(spark, data_dir)
    return describe_with_aliases(inputs["kb_entities"], inputs["source_items"])


def alias_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source's English aliases for each knowledge base ID, in the alias file format."""
    inputs = QueryInputs(spark, data_dir)
    return inputs.snapshot().english_aliases(inputs["kb_entities"])


def lookup_by_id(spark: SparkSession, data_dir: str, language: str = "fr") -> DataFrame:
    """Look up each linked name's source item by ID, using its label in ``language`` where available."""
    inputs = QueryInputs(spark, data_dir)
    return inputs.snapshot().lookup_by_id(_names(inputs), language)


def lookup_person_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up linked person names by ID, keeping only items classified as human."""
    inputs = QueryInputs(spark, data_dir)
    return inputs.snapshot().lookup_by_id(
        _names(inputs).filter(col("entity_type") == PERSON), humans_only=True
    )


def lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the source for items matching the name of each non-person mention."""
    inputs = QueryInputs(spark, data_dir)
    return inputs.snapshot().lookup_by_name(
        _names(inputs).filter(col("entity_type") != PERSON)
    )


def lookup_person_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the source for humans matching the title-cased name of each person mention."""
    inputs = QueryInputs(spark, data_dir)
    return inputs.snapshot().lookup_by_name(
        _names(inputs).filter(col("entity_type") == PERSON), humans_only=True
    )


def unlinked_search(
    spark: SparkSession, data_dir: str, least: int = 20, most: int = 50
) -> DataFrame:
    """Build the person and location worklists for names with ``least`` to ``most`` unlinked mentions, inclusive."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = new_work_dir(spark, "worklists")
    link_jobs.write_worklists(
        inputs["mentions"],
        inputs.snapshot(),
        least,
        most,
        f"{output_dir}/person",
        f"{output_dir}/location",
    )
    return read_csv(spark, output_dir, _WORKLIST_SCHEMA)


def gather_to_worklists(
    spark: SparkSession, data_dir: str, least: int = 20, most: int = 50
) -> DataFrame:
    """Build the same worklists as ``unlinked_search`` from all previous tagging output.

    Mentions from JSON files, TSV files and stored pages are first consolidated into one CSV table.
    """
    inputs = QueryInputs(spark, data_dir)
    work_dir = new_work_dir(spark, "gathered-worklists")
    files_by_format = {"json": inputs.files("ner_json"), "csv": inputs.files("ner_tsv")}
    stored_pages_df = get_latest_mention_lists(inputs["mentions"])
    ingest_jobs.gather_mentions(
        files_by_format, stored_pages_df, inputs["kb_entities"], f"{work_dir}/gathered"
    )
    mentions_df = ingest_jobs.read_aggregated_mentions(
        spark, f"{work_dir}/gathered/rows"
    )
    link_jobs.write_worklists(
        mentions_df,
        inputs.snapshot(),
        least,
        most,
        f"{work_dir}/lists/person",
        f"{work_dir}/lists/location",
    )
    return read_csv(spark, f"{work_dir}/lists", _WORKLIST_SCHEMA)


def title_redirect_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each encyclopedia title to an entity, following redirect chains of any length."""
    return hierarchies.resolve_titles(QueryInputs(spark, data_dir)["page_titles"])


def person_fallback_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link NIL person mentions by encyclopedia title as a fallback and return all publishable mentions."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = new_work_dir(spark, "title-links")
    link_jobs.link_people_by_title(
        inputs["mentions"], inputs["page_titles"], output_dir
    )
    return spark.read.parquet(f"{output_dir}/mentions")


def entity_types_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each entity's mention type from the source's class hierarchy."""
    inputs = QueryInputs(spark, data_dir)
    return hierarchies.infer_types_from_classes(
        inputs["kb_entities"], inputs["source_claims"]
    )


def _names(inputs: QueryInputs) -> DataFrame:
    return inputs["mentions"].withColumnRenamed("entity_name", "name")
