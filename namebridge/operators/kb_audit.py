"""Knowledge base audit reports: table statistics, release history, pending edits and drift from the source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from namebridge.functions.frames import union_by_name
from namebridge.functions.ids import is_source_id
from namebridge.operators.knowledge_base import KnowledgeBase
from namebridge.operators.skew import first_row_per_key, join_skewed
from namebridge.operators.snapshot import MAX_SEARCH_HITS, get_texts_in_language


def compute_table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of size and data quality metrics for each named table of ``qid`` and ``label``."""
    is_non_source_id = col("qid").isNull() | ~is_source_id("qid")
    stats = [
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("qid").alias("ids"),
            count_distinct("label").alias("labels"),
            count_distinct("qid", "label").alias("pairs"),
            count_if(col("label").isNull()).alias("null_labels"),
            count_if(is_non_source_id).alias("odd_ids"),
        )
        for name, df in tables.items()
    ]
    return union_by_name(*stats)


def build_release_history(releases: Mapping[int, KnowledgeBase]) -> DataFrame:
    """Return the first and last release per table, distinct entry and range of consecutive releases containing it.

    An entry is an id with its label or description; a value that was replaced and later restored has two ranges.
    """
    entry_cols = ["table_name", "qid", "label", "description"]
    tables = [
        df.withColumns({"table_name": lit(name), "release": lit(release)})
        for release, kb in releases.items()
        for name, df in kb._asdict().items()
    ]
    entry_releases = (
        union_by_name(*tables)
        .groupBy(entry_cols)
        .agg(sort_array(collect_set("release")).alias("held"))
    )

    def find_range_boundaries(offset: int) -> Column:
        return array_except("held", transform("held", lambda release: release - offset))

    ranges = arrays_zip(find_range_boundaries(-1), find_range_boundaries(1))
    return entry_releases.select(
        *entry_cols, inline(ranges).alias("first_release", "last_release")
    )


def preview_merge(entities: DataFrame, entity_rows: DataFrame) -> DataFrame:
    """Preview the merge outcome for each incoming id. ``versions`` above 1 means that the files conflict."""
    updates = entity_rows.filter(col("item").isNotNull()).select(
        col("item").alias("qid"),
        "row_id",
        "file_name",
        struct("label", "description").alias("new"),
    )
    version_counts = updates.groupBy("qid").agg(
        count_distinct("file_name").alias("files"),
        count_distinct("new").alias("versions"),
    )
    existing = entities.select("qid", struct("label", "description").alias("old"))
    outcome = when(col("old").isNull(), "added").when(
        col("old") == col("new"), "unchanged"
    )
    return (
        first_row_per_key(updates, "qid", desc("row_id"))
        .join(version_counts, "qid")
        .join(existing, "qid", "left")
        .select(
            "qid",
            outcome.otherwise("updated").alias("outcome"),
            col("old.label").alias("old_label"),
            col("new.label").alias("new_label"),
            col("old.description").alias("old_description"),
            col("new.description").alias("new_description"),
            "files",
            "versions",
        )
    )


def detect_snapshot_drift(
    entities: DataFrame, aliases: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the entries with source changes: deletion, a changed label or description, or new English aliases."""

    def has_changed(column: str) -> Column:
        source_value = col(f"item.{column}")
        return source_value.isNotNull() & ~source_value.eqNullSafe(col(column))

    existing = entities.filter(is_source_id("qid"))
    # An id's new aliases all come from one source row, which bounds the size of the collected list.
    new_aliases = (
        items.join(existing, "qid", "left_semi")
        .select("qid", explode(get_texts_in_language("aliases", "en")).alias("label"))
        .join(aliases.select("qid", "label").distinct(), ["qid", "label"], "left_anti")
        .groupBy("qid")
        .agg(sort_array(collect_list("label")).alias("new_aliases"))
    )
    drift = (
        existing.join(
            items.select("qid", struct("label", "description").alias("item")),
            "qid",
            "left",
        )
        .join(new_aliases, "qid", "left")
        .select(
            "qid",
            col("item").isNull().alias("gone"),
            has_changed("label").alias("label_changed"),
            has_changed("description").alias("description_changed"),
            coalesce("new_aliases", array()).alias("new_aliases"),
        )
    )
    return drift.filter(
        "gone OR label_changed OR description_changed OR size(new_aliases) > 0"
    )


def reconcile_local_ids(
    entities: DataFrame, aliases: DataFrame, items: DataFrame
) -> DataFrame:
    """For each name with a local or placeholder id, propose the matching source item with the most sitelinks."""
    kb_names = entities.select("qid", "label").unionByName(
        aliases.select("qid", "label")
    )
    local_names = kb_names.filter(
        ~is_source_id("qid") & col("label").isNotNull()
    ).distinct()
    label_and_aliases = array_distinct(
        concat(array("label"), get_texts_in_language("aliases", "en"))
    )
    item_names = items.select(
        "qid", "sitelinks", explode(label_and_aliases).alias("label")
    )
    top_qid = F.min(struct(-col("sitelinks").cast("bigint"), "qid"))["qid"]
    proposals = (
        join_skewed(
            item_names, local_names.select("label").distinct(), "label", "left_semi"
        )
        .groupBy("label")
        .agg(
            count("*").alias("hits"),
            when(count("*") <= MAX_SEARCH_HITS, top_qid).alias("proposed_qid"),
        )
    )
    existing_ids = entities.select(
        col("qid").alias("proposed_qid"), lit(True).alias("already_held")
    )
    return (
        join_skewed(
            local_names,
            join_skewed(proposals, existing_ids, "proposed_qid", "left"),
            "label",
            "left",
        )
        .select(
            col("qid").alias("local_id"),
            "label",
            "hits",
            "proposed_qid",
            "already_held",
        )
        .fillna({"hits": 0, "already_held": False})
    )
