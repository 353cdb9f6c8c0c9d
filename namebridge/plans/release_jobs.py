"""Jobs that publish a knowledge base as versioned releases, each merging one batch of curated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_format,
    date_from_unix_date,
    floor,
    struct,
    to_json,
    unix_seconds,
    xxhash64,
)

from namebridge.functions.frames import union_by_name
from namebridge.operators import kb_audit, knowledge_base
from namebridge.operators.knowledge_base import KnowledgeBase
from namebridge.operators.snapshot import Snapshot
from namebridge.sources import releases
from namebridge.sources.schemas import TABLE_SCHEMAS
from namebridge.sources.sinks import write_table
from namebridge.sources.stores import load_kb_from_release, make_kb_writers, load_kb
from namebridge.steps import JobMetrics, log_metrics


def start_releases(kb: KnowledgeBase, store_dir: str) -> JobMetrics:
    """Normalize a knowledge base with an empty merge and publish it as release 0. No-op if a release exists."""
    spark = kb.entities.sparkSession
    current_release = releases.load(spark, store_dir)
    table_counts = {}
    if current_release.number < 0:
        empty_df = spark.read.schema(TABLE_SCHEMAS["list_rows"]).parquet()
        table_counts = current_release.publish_next(
            make_kb_writers(knowledge_base.merge_files(kb, empty_df, empty_df))
        )
    return log_metrics("start_releases", {"release": 0} | table_counts)


def publish_release(
    store_dir: str,
    name: str,
    entity_rows: DataFrame,
    alias_rows: DataFrame,
    snapshot: Snapshot | None = None,
) -> JobMetrics:
    """Merge curated rows into the latest release and atomically publish the result as the next release.

    ``name`` is the batch's idempotency key. If a release already has that name, its number is reported and nothing
    is published, so an interrupted run is safe to retry. Reusing a name with different rows raises ``ValueError``.
    Rows without an id are written to ``<store_dir>/quarantine/release-<number>``. Entity classes are refreshed if
    ``snapshot`` is given.
    """
    spark = entity_rows.sparkSession
    metadata = {
        "name": name,
        "digests": [_compute_checksum(entity_rows), _compute_checksum(alias_rows)],
    }
    current_release = releases.load(spark, store_dir)
    for release in (
        releases.load(spark, store_dir, number)
        for number in releases.list_release_numbers(spark, store_dir)
    ):
        if release.notes == metadata:
            return log_metrics("publish_release", {"release": release.number})
        if release.notes.get("name") == name:
            raise ValueError(
                f"release {release.number} is named {name!r} but was made from other rows"
            )
    merged_kb = knowledge_base.merge_files(
        load_kb_from_release(current_release), entity_rows, alias_rows, snapshot
    )
    number = current_release.number + 1
    missing_id_rows = union_by_name(entity_rows, alias_rows).filter(
        col("item").isNull()
    )
    quarantined_count = write_table(
        missing_id_rows, f"{store_dir}/quarantine/release-{number}"
    )
    table_counts = current_release.publish_next(
        make_kb_writers(merged_kb), notes=metadata
    )
    return log_metrics(
        "publish_release",
        {"release": number, "quarantined": quarantined_count} | table_counts,
    )


def publish_monthly_releases(
    store_dir: str, list_rows: DataFrame, snapshot: Snapshot | None = None
) -> dict[str, JobMetrics]:
    """Publish a release, named like ``2024-03``, for each UTC month in which entity or alias rows with ids arrived."""
    received_date = date_from_unix_date(
        floor(unix_seconds("received_at") / 86_400).cast("int")
    )
    rows = list_rows.filter(col("kind").isin("entity", "alias")).withColumn(
        "month", date_format(received_date, "yyyy-MM")
    )
    metrics_by_month = {}
    for month in sorted(
        rows.dropna(subset="item").agg(collect_set("month")).first()[0]
    ):
        batch = [
            rows.filter((col("month") == month) & (col("kind") == kind))
            for kind in ("entity", "alias")
        ]
        metrics_by_month[month] = publish_release(store_dir, month, *batch, snapshot)
    return metrics_by_month


def get_release_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return every row ever published to the store, with each range of consecutive releases that contained it."""
    kb_by_release = {
        number: load_kb(spark, store_dir, number)
        for number in releases.list_release_numbers(spark, store_dir)
    }
    if not kb_by_release:
        raise FileNotFoundError(f"{store_dir} has no releases")
    return kb_audit.build_release_history(kb_by_release)


def _compute_checksum(df: DataFrame) -> str:
    """Compute a checksum that depends on row content and read order (``row_id``), but not on partitioning."""
    row_json = to_json(
        struct(
            [
                name
                for name in ("row_id", "item", "label", "description")
                if name in df.columns
            ]
        )
    )
    return str(df.agg(F.sum(xxhash64(row_json).cast("decimal(20,0)"))).first()[0] or 0)
