"""Queries that build, extend, index and audit the knowledge base."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from namebridge.functions.frames import union_by_name
from namebridge.operators import kb_audit
from namebridge.operators.aliases import audit_aliases, compute_observed_priors
from namebridge.operators.knowledge_base import KnowledgeBase
from namebridge.operators.neighbours import find_nearest_entities
from namebridge.operators.vectors import TextEncoder, encode_entities
from namebridge.plans import kb_jobs
from namebridge.queries.inputs import QueryInputs
from namebridge.scratch import new_work_dir
from namebridge.sources.schemas import (
    ALIAS_FILE_SCHEMA,
    ENTITY_FILE_SCHEMA,
    KB_FILE_HEADERS,
)
from namebridge.sources.stores import load_index_aliases, load_kb
from namebridge.sources.tables import read_csv


def kb_base_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base knowledge base from the four office-holder lists and return the union of its three tables."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = new_work_dir(spark, "base-kb")
    kb_jobs.build_base_kb(inputs["list_rows"], inputs.snapshot(), output_dir)
    return _union_tables(load_kb(spark, output_dir)._asdict())


def kb_merge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge curated entities and aliases into the stored knowledge base and return the union of its three tables."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = new_work_dir(spark, "merged-kb")
    stored_kb = KnowledgeBase.of(inputs["kb_entities"], inputs["kb_aliases"])
    kb_jobs.merge_into_new_kb(
        stored_kb,
        inputs.lists("entity"),
        inputs.lists("alias"),
        inputs.snapshot(),
        output_dir,
    )
    return _union_tables(load_kb(spark, output_dir)._asdict())


def kb_format_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the manually reviewed list to entity and alias files, enriched with source descriptions and aliases."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = new_work_dir(spark, "formatted-list")
    entity_dir = f"{output_dir}/entities"
    alias_dir = f"{output_dir}/aliases"
    kb_jobs.format_list(
        inputs.lists("review"),
        ("item", "label", "description"),
        inputs.snapshot(),
        entity_dir,
        alias_dir,
    )
    return _union_tables(
        {
            "entities": read_csv(
                spark, entity_dir, ENTITY_FILE_SCHEMA, KB_FILE_HEADERS
            ),
            "aliases": read_csv(
                spark, alias_dir, f"{ALIAS_FILE_SCHEMA}, sitelinks int", KB_FILE_HEADERS
            ),
        }
    )


def kb_format_list_with_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the manually reviewed list and its accompanying alias list to entity and alias files."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = new_work_dir(spark, "formatted-lists")
    entity_dir = f"{output_dir}/entities"
    alias_dir = f"{output_dir}/aliases"
    kb_jobs.format_list(
        inputs.lists("review"),
        ("item", "label", "description"),
        inputs.snapshot(),
        entity_dir,
        alias_dir,
        alias_rows=inputs.lists("review_alias"),
        alias_columns=("item", "label"),
    )
    return _union_tables(
        {
            "entities": read_csv(
                spark, entity_dir, ENTITY_FILE_SCHEMA, KB_FILE_HEADERS
            ),
            "aliases": read_csv(spark, alias_dir, ALIAS_FILE_SCHEMA, KB_FILE_HEADERS),
        }
    )


def kb_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved alias index, with the ordered candidates and their priors for each valid alias."""
    return load_index_aliases(spark, QueryInputs(spark, data_dir).saved_index()).drop(
        "candidates"
    )


def kb_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new entities to a stored knowledge base and return every entity with its alias count."""
    inputs = QueryInputs(spark, data_dir)
    kb_dir = new_work_dir(spark, "appended-kb")
    kb_jobs.save_kb(
        KnowledgeBase.of(inputs["kb_entities"], inputs["kb_aliases"]), kb_dir
    )
    kb_jobs.append_to_kb(spark, kb_dir, inputs.lists("entity"))
    kb = load_kb(spark, kb_dir)
    return (
        kb.named_entities()
        .drop("instance_of")
        .join(
            inputs["kb_entities"].select("qid", lit(False).alias("added")),
            "qid",
            "left",
        )
        .join(
            kb.aliases.groupBy("qid").agg(count_distinct("label").alias("aliases")),
            "qid",
            "left",
        )
        .fillna({"added": True, "aliases": 0})
    )


def kb_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and data quality metrics for the entity, alias and relation tables."""
    inputs = QueryInputs(spark, data_dir)
    tables = {name: inputs[name] for name in ("kb_entities", "kb_aliases")}
    tables["relation_rows"] = inputs["relation_rows"].withColumnRenamed(
        "item_label", "label"
    )
    return kb_audit.compute_table_stats(tables)


def kb_merge_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts and updates from merging the curated entity rows, and report conflicts between them."""
    inputs = QueryInputs(spark, data_dir)
    return kb_audit.preview_merge(inputs["kb_entities"], inputs.lists("entity"))


def kb_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that are missing from the source or have a new label, description or aliases there."""
    inputs = QueryInputs(spark, data_dir)
    return kb_audit.detect_snapshot_drift(
        inputs["kb_entities"], inputs["kb_aliases"], inputs["source_items"]
    )


def local_id_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a source ID for each name stored under a local or placeholder ID."""
    inputs = QueryInputs(spark, data_dir)
    return kb_audit.reconcile_local_ids(
        inputs["kb_entities"], inputs["kb_aliases"], inputs["source_items"]
    )


def alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alias as unique, ambiguous, or invalid because it references unknown entities."""
    inputs = QueryInputs(spark, data_dir)
    return audit_aliases(inputs["kb_entities"], inputs["kb_aliases"])


def alias_priors_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's prior probability from the stored link counts."""
    inputs = QueryInputs(spark, data_dir)
    return compute_observed_priors(inputs["mentions"], inputs.index())


def entity_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each entity's description as the mean of its word vectors."""
    inputs = QueryInputs(spark, data_dir)
    descriptions_df = inputs["kb_entities"].select("qid", "description")
    return encode_entities(descriptions_df, TextEncoder(inputs["word_vectors"])).drop(
        "description"
    )


def nearest_entities_by_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's five nearest neighbours by description, which are the hardest to disambiguate by context."""
    inputs = QueryInputs(spark, data_dir)
    descriptions_df = inputs["kb_entities"].select("qid", "description")
    encoder = TextEncoder(inputs["word_vectors"])
    return find_nearest_entities(
        encode_entities(descriptions_df, encoder, "meaning"), encoder=encoder
    )


def _union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = [df.withColumn("table_name", lit(name)) for name, df in tables.items()]
    union_df = union_by_name(*tagged_dfs)
    column_order = (
        "table_name",
        "qid",
        "label",
        "description",
        "instance_of",
        "sitelinks",
    )
    return union_df.select([name for name in column_order if name in union_df.columns])
