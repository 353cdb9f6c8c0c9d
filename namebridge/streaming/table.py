"""A Parquet table updated by a stream, with each micro-batch applied exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from namebridge.sources import folders
from namebridge.sources.sinks import write_table


@dataclass(frozen=True)
class StreamTable:
    """A merge-on-read table stored as a full snapshot plus subsequent deltas, with one version folder per batch.

    ``merge`` reduces rows to one per key and must be commutative and associative. The cost of an upsert then depends
    only on the batch size; after ``fold_after`` batches, the deltas are compacted into a new snapshot.
    """

    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    fold_after: int = 20

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        active_versions = self._live(spark)
        return (
            self.merge(self._scan(spark, active_versions))
            if len(active_versions) > 1
            else self._scan(spark, active_versions)
        )

    def start_from(self, df: DataFrame) -> None:
        """Write the initial snapshot if the table has no versions yet. ``df`` must have one row per key."""
        if not self._batches(df.sparkSession):
            self._add(df, -1, "full")

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently. An already committed batch that is replayed after a restart is skipped."""
        spark = changes.sparkSession
        active_versions = self._live(spark)
        if active_versions and active_versions[-1] >= _version_prefix(batch_id):
            return
        if 0 < len(active_versions) <= self.fold_after:
            self._add(self.merge(changes), batch_id, "changes")
        else:
            self._add(
                self.merge(self._scan(spark, active_versions).unionByName(changes)),
                batch_id,
                "full",
            )

    def superseded(self, spark: SparkSession) -> list[str]:
        """List obsolete version folders, which a retention job can expire once no reader is using them."""
        active_versions = self._live(spark)
        return [
            f"{self.folder}/{name}"
            for name in self._batches(spark)
            if name < active_versions[0]
        ]

    def _batches(self, spark: SparkSession) -> list[str]:
        return [
            name
            for name in folders.list_names(spark, self.folder)
            if name.startswith("version-")
        ]

    def _live(self, spark: SparkSession) -> list[str]:
        versions = self._batches(spark)
        return versions[
            max(
                (i for i, name in enumerate(versions) if name.endswith("full")),
                default=0,
            ) :
        ]

    def _scan(self, spark: SparkSession, versions: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            *[f"{self.folder}/{name}" for name in versions]
        )

    def _add(self, df: DataFrame, batch_id: int, version_type: str) -> None:
        with folders.staging(df.sparkSession, self.folder) as staging_path:
            write_table(df, staging_path)
            folders.publish(
                df.sparkSession,
                staging_path,
                f"{self.folder}/{_version_prefix(batch_id)}{version_type}",
            )


def _version_prefix(batch_id: int) -> str:
    return f"version-{batch_id + 1:012d}-"
