"""Storage layout and loaders for knowledge bases, indexes and linked pages.

Knowledge bases and indexes span several tables that must stay consistent, so they are versioned as ``releases``.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from namebridge.operators.aliases import AliasIndex
from namebridge.operators.knowledge_base import KnowledgeBase
from namebridge.operators.vectors import TextEncoder
from namebridge.sources import folders, releases
from namebridge.sources.releases import Release, Writer
from namebridge.sources.schemas import TABLE_SCHEMAS
from namebridge.sources.sinks import write_json, write_table
from namebridge.steps import run_concurrently

KB_SCHEMAS = {
    "entities": "qid string, description string",
    "std_name": "qid string, label string, instance_of string",
    "aliases": TABLE_SCHEMAS["kb_aliases"],
}
MENTION_LIST_TYPE = "array<struct<span_start:int,span_end:int,entity_type:string,entity_name:string,wikipedia:string>>"
LINKED_PAGES_SCHEMA = f"page_key string, mentions {MENTION_LIST_TYPE}"

_INDEX_ENTITIES_SCHEMA = "qid string, description string, instance_of string, vector array<double>, freq int, meaning binary"
_INDEX_ALIASES_SCHEMA = (
    "label string, qid string, candidate_no int, candidates int, prior double"
)


def make_kb_writers(kb: KnowledgeBase) -> dict[str, Writer]:
    """Return a writer for each of the three knowledge base tables, for use with ``Release.publish_next``."""
    return {name: partial(write_table, table) for name, table in kb._asdict().items()}


def load_kb_from_release(release: Release) -> KnowledgeBase:
    """Load the ``entities``, ``std_name`` and ``aliases`` tables from a release."""
    return KnowledgeBase(
        **{name: release.read(name, schema) for name, schema in KB_SCHEMAS.items()}
    )


def load_kb(
    spark: SparkSession, folder: str, release: int | None = None
) -> KnowledgeBase:
    """Load the knowledge base from a folder, using the latest release by default."""
    return load_kb_from_release(releases.load(spark, folder, release))


def load_index_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Load all entities from a saved index, including their ``vector`` and ``freq``."""
    return releases.load(spark, folder).read("entities", _INDEX_ENTITIES_SCHEMA)


def load_index_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Load the aliases from a saved index, with one row per ``label`` and candidate."""
    return releases.load(spark, folder).read("aliases", _INDEX_ALIASES_SCHEMA)


def load_index(spark: SparkSession, folder: str) -> AliasIndex:
    """Load a saved alias index."""
    return _load_index_from_release(releases.load(spark, folder))


def load_index_and_encoder(
    spark: SparkSession, folder: str
) -> tuple[AliasIndex, TextEncoder]:
    """Load a saved index and build an encoder from the word vectors in the same release."""
    release = releases.load(spark, folder)
    build_encoder = partial(
        TextEncoder, release.read("word_vectors", TABLE_SCHEMAS["word_vectors"])
    )
    return tuple(
        run_concurrently(
            spark,
            index=partial(_load_index_from_release, release),
            encoder=build_encoder,
        ).values()
    )


def publish_linked_pages(
    mention_lists: DataFrame, page_keys: DataFrame, folder: str
) -> int:
    """Atomically publish a slice folder containing the pages' mention lists as JSON and their keys as Parquet."""
    spark = mention_lists.sparkSession
    with folders.staging(spark, folder) as staging_path:
        row_counts = run_concurrently(
            spark,
            pages=partial(write_json, mention_lists, f"{staging_path}/pages"),
            keys=partial(
                write_table, page_keys.select("page_key"), f"{staging_path}/keys"
            ),
        )
        folders.publish(spark, staging_path, f"{folder}/slice-{uuid.uuid4().hex}")
    return row_counts["pages"]


def load_linked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``page_key`` and ``mentions`` for every page that linking runs have written to a folder."""
    slice_paths, part_files = _list_linked_page_paths(spark, folder)
    return spark.read.schema(LINKED_PAGES_SCHEMA).json(
        [f"{path}/pages" for path in slice_paths] + part_files
    )


def load_linked_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ``page_key`` of every linked page. Only JSON files outside the slice folders need to be parsed."""
    slice_paths, part_files = _list_linked_page_paths(spark, folder)
    reader = spark.read.schema("page_key string")
    return reader.parquet(*[f"{path}/keys" for path in slice_paths]).union(
        reader.json(part_files)
    )


def extract_mention_file_keys(files: DataFrame) -> DataFrame:
    """Extract the ``page_key`` of each file named ``<page key>.json``, regardless of its content."""
    json_files = files.filter(col("file_name").endswith(".json"))
    return json_files.select(
        regexp_replace("file_name", r"\.json\z", "").alias("page_key")
    )


def _load_index_from_release(release: Release) -> AliasIndex:
    numbered_aliases = release.read("aliases", _INDEX_ALIASES_SCHEMA).withColumnRenamed(
        "label", "entity_name"
    )
    return AliasIndex.of_numbered(
        release.read("entities", _INDEX_ENTITIES_SCHEMA), numbered_aliases
    )


def _list_linked_page_paths(spark: SparkSession, folder: str) -> tuple[list[str], ...]:
    names = folders.list_names(spark, folder)
    return tuple(
        [f"{folder}/{name}" for name in names if name.startswith(prefix)]
        for prefix in ("slice-", "part-")
    )
