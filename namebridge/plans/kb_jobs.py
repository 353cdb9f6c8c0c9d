"""Jobs that build, extend and index a knowledge base.

Each job publishes its tables atomically as one release, so readers still see the previous version after a failure.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from namebridge.operators import knowledge_base
from namebridge.operators.aliases import AliasIndex, audit_aliases
from namebridge.operators.knowledge_base import KnowledgeBase
from namebridge.operators.snapshot import Snapshot
from namebridge.operators.vectors import TextEncoder, encode_entities
from namebridge.sources import folders, releases
from namebridge.sources.schemas import KB_FILE_HEADERS
from namebridge.sources.sinks import write_csv, write_table
from namebridge.sources.stores import load_kb_from_release, make_kb_writers
from namebridge.steps import JobMetrics, log_metrics, run_concurrently


def save_kb(kb: KnowledgeBase, output: str) -> JobMetrics:
    """Publish the three knowledge base tables, replacing any previous version."""
    return log_metrics("save_kb", _publish(kb, output))


def build_base_kb(list_rows: DataFrame, snapshot: Snapshot, output: str) -> JobMetrics:
    """Build a knowledge base from the office-holder lists and write CSV copies under ``export``.

    List rows without an id are written to ``quarantine``.
    """
    office_holders = knowledge_base.office_holders(list_rows)
    entities, aliases = knowledge_base.build_base(
        office_holders.filter(col("qid").isNotNull()), snapshot
    )
    metrics = run_concurrently(
        list_rows.sparkSession,
        tables=partial(_publish, KnowledgeBase.of(entities, aliases), output),
        exported_entities=partial(
            write_csv, entities, f"{output}/export/entities", KB_FILE_HEADERS
        ),
        exported_aliases=partial(
            write_csv,
            aliases.drop("alias_id"),
            f"{output}/export/aliases",
            KB_FILE_HEADERS,
        ),
        quarantined=partial(
            write_table,
            office_holders.filter(col("qid").isNull()).drop("qid"),
            f"{output}/quarantine",
        ),
    )
    return log_metrics("build_base_kb", metrics.pop("tables") | metrics)


def merge_into_new_kb(
    existing_kb: KnowledgeBase,
    entity_rows: DataFrame,
    alias_rows: DataFrame,
    snapshot: Snapshot,
    output: str,
) -> JobMetrics:
    """Merge curated rows with ``existing_kb`` and write a new knowledge base. Rows without an id are quarantined.

    The existing tables are only read and the output is fully replaced, so an interrupted run is safe to retry.
    """
    if any(folders.contains_input_files(output, table) for table in existing_kb):
        raise ValueError(
            f"{output} holds the old knowledge base; name another folder for the new one"
        )
    merged_kb = knowledge_base.merge_files(
        existing_kb, entity_rows, alias_rows, snapshot
    )
    missing_id_rows = entity_rows.unionByName(
        alias_rows, allowMissingColumns=True
    ).filter(col("item").isNull())
    metrics = run_concurrently(
        entity_rows.sparkSession,
        **{
            f"{name}_before": table.count
            for name, table in existing_kb._asdict().items()
        },
        tables=partial(_publish, merged_kb, output),
        quarantined=partial(write_table, missing_id_rows, f"{output}/quarantine"),
    )
    return log_metrics("merge_into_new_kb", metrics.pop("tables") | metrics)


def append_to_kb(
    spark: SparkSession, kb_dir: str, entity_rows: DataFrame
) -> JobMetrics:
    """Append the entities missing from a stored knowledge base, along with their aliases.

    Only new rows are written. All three tables are updated in a single release, so reruns are idempotent.
    """
    current_release = releases.load(spark, kb_dir)
    new_entries = knowledge_base.new_entries(
        load_kb_from_release(current_release), entity_rows
    )
    if new_entries.entities.isEmpty():
        return log_metrics("append_to_kb", dict.fromkeys(new_entries._fields, 0))
    return log_metrics(
        "append_to_kb",
        current_release.publish_next(
            make_kb_writers(new_entries), kept=new_entries._fields
        ),
    )


def format_list(
    list_rows: DataFrame,
    columns: Sequence[str],
    snapshot: Snapshot,
    entity_output: str,
    alias_output: str,
    alias_rows: DataFrame | None = None,
    alias_columns: Sequence[str] = (),
) -> JobMetrics:
    """Write a curated list as entity and alias CSV files with the standard headers.

    ``columns`` names the id, label and description columns; the last two may be empty or omitted. ``list_rows``
    must also have a ``row_id`` column. ``alias_columns`` names the id and label columns of ``alias_rows``, if given.
    """
    if not 1 <= len(columns) <= 3 or not columns[0]:
        raise ValueError(
            "name the list's id column and, if it has them, its label and description columns"
        )
    if alias_rows is not None:
        if len(alias_columns) != 2 or not all(alias_columns):
            raise ValueError(
                "name exactly two columns of the alias list: its id and its label"
            )
        alias_rows = alias_rows.select(*alias_columns).toDF("item", "label")
    column_exprs = [
        col(name) if name else lit(None).cast("string")
        for name in [*columns, "", ""][:3]
    ]
    entity_rows = list_rows.select("row_id", *column_exprs).toDF(
        "row_id", "item", "label", "description"
    )
    formatted = knowledge_base.format_list(entity_rows, snapshot, alias_rows)
    metrics = run_concurrently(
        list_rows.sparkSession,
        entities=partial(write_csv, formatted.entities, entity_output, KB_FILE_HEADERS),
        aliases=partial(write_csv, formatted.aliases, alias_output, KB_FILE_HEADERS),
        looked_up=formatted.looked_up.count,
    )
    return log_metrics("format_list", metrics)


def build_index(
    entities: DataFrame,
    aliases: DataFrame,
    word_vectors: DataFrame,
    output: str,
    order_by: str = "alias_id",
) -> JobMetrics:
    """Write the entity linking index: entity vectors, numbered candidates with priors, and the word vectors used.

    Labels that reference an unknown entity are excluded and written to ``dropped_labels``.
    """

    def write_entities(path: str) -> int:
        entity_descriptions = entities.select("qid", "description", "instance_of")
        return write_table(
            encode_entities(entity_descriptions, TextEncoder(word_vectors), "meaning"),
            path,
        )

    def write_aliases(path: str) -> int:
        candidates = AliasIndex.of(entities, aliases, order_by).numbered()
        return write_table(candidates.withColumnRenamed("entity_name", "label"), path)

    dropped_labels = audit_aliases(entities, aliases).filter(col("unknown_rows") > 0)
    writers = {
        "entities": write_entities,
        "aliases": write_aliases,
        "word_vectors": partial(write_table, word_vectors),
    }
    table_counts, dropped_label_count = run_concurrently(
        entities.sparkSession,
        tables=partial(
            releases.load(entities.sparkSession, output).publish_next, writers
        ),
        dropped_labels=partial(write_table, dropped_labels, f"{output}/dropped_labels"),
    ).values()
    word_count = table_counts.pop("word_vectors")
    return log_metrics(
        "build_index",
        table_counts | {"dropped_labels": dropped_label_count, "words": word_count},
    )


def _publish(kb: KnowledgeBase, output: str) -> JobMetrics:
    return releases.load(kb.entities.sparkSession, output).publish_next(
        make_kb_writers(kb)
    )
