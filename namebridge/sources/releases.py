"""Atomic multi-table commits, stored as numbered releases in one folder.

New data files are written to an unreferenced ``tables-<id>`` folder. A small commit file,
``_releases/<number>.json``, then lists the folders of every table. Readers rely only on that file, so they see either
the complete release or the previous one, and no folder rename is needed. Files are immutable: earlier releases remain
readable, and a new release shares with them any data it did not rewrite.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from namebridge.sources import folders
from namebridge.steps import JobMetrics, run_concurrently

# Writes a table to the given path and returns the row count.
Writer = Callable[[str], int]


@dataclass(frozen=True)
class Release:
    """A snapshot: ``tables`` maps each table to its folders relative to ``folder``; ``notes`` holds writer metadata."""

    spark: SparkSession
    folder: str
    number: int
    tables: Mapping[str, list[str]]
    notes: Mapping[str, object]

    def paths(self, table: str) -> list[str]:
        """Return the paths of a table's data folders."""
        if table not in self.tables:
            raise FileNotFoundError(f"{self.folder} has no published table {table!r}")
        return [f"{self.folder}/{path}" for path in self.tables[table]]

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a table from this release with the given schema."""
        return self.spark.read.schema(schema).parquet(*self.paths(table))

    def publish_next(
        self,
        writers: Mapping[str, Writer],
        kept: Collection[str] = (),
        notes: Mapping[str, object] | None = None,
    ) -> JobMetrics:
        """Run the writers concurrently, commit their tables as the next release and return their row counts.

        Tables in ``kept`` are carried over, and a writer of the same name appends to them. Nothing is published on
        failure, including a commit conflict with another run that has already published the next release.
        """
        new_folder = f"tables-{uuid.uuid4().hex}"
        tables = {name: list(self.tables[name]) for name in kept}
        for name in writers:
            tables.setdefault(name, []).append(f"{new_folder}/{name}")
        steps = {
            name: partial(write, f"{self.folder}/{new_folder}/{name}")
            for name, write in writers.items()
        }
        row_counts = run_concurrently(self.spark, **steps)
        _commit(replace(self, number=self.number + 1, tables=tables, notes=notes or {}))
        return row_counts


def list_release_numbers(spark: SparkSession, folder: str) -> list[int]:
    """Return a folder's release numbers in ascending order. Numbering starts at 0."""
    names = folders.list_names(spark, f"{folder}/_releases")
    return sorted(
        int(name.removesuffix(".json")) for name in names if name.endswith(".json")
    )


def load(spark: SparkSession, folder: str, number: int | None = None) -> Release:
    """Load a release by number, defaulting to the latest.

    A folder with no releases is treated as release -1, with its subfolders as tables. This lets externally written
    tables be loaded and used as the base for new releases.
    """
    published = list_release_numbers(spark, folder)
    if number is None and not published:
        return Release(
            spark,
            folder,
            -1,
            {name: [name] for name in folders.list_names(spark, folder)},
            {},
        )
    number = published[-1] if number is None else number
    if number not in published:
        raise FileNotFoundError(f"{folder} has no release {number}")
    commit = json.loads(folders.read_text(spark, _commit_path(folder, number)))
    return Release(spark, folder, number, commit["tables"], commit["notes"])


def restore(spark: SparkSession, folder: str, number: int) -> int:
    """Republish an earlier release's tables without copying them and return the new release number."""
    restored = replace(
        load(spark, folder, number), number=list_release_numbers(spark, folder)[-1] + 1
    )
    _commit(restored)
    return restored.number


def find_unused_folders(
    spark: SparkSession, folder: str, retain_last: int
) -> list[str]:
    """Return table folders not referenced by the last ``retain_last`` releases, including those of failed writes.

    A retention job should delete them only while no other job is running.
    """
    if retain_last < 1:
        raise ValueError("the latest release is always kept")
    retained = [
        load(spark, folder, number)
        for number in list_release_numbers(spark, folder)[-retain_last:]
    ]
    referenced = {
        path
        for release in retained
        for paths in release.tables.values()
        for path in paths
    }
    data_dirs = [
        name for name in folders.list_names(spark, folder) if name.startswith("tables-")
    ]
    existing = [
        f"{data_dir}/{table}"
        for data_dir in data_dirs
        for table in folders.list_names(spark, f"{folder}/{data_dir}")
    ]
    return [f"{folder}/{path}" for path in existing if path not in referenced]


def _commit(release: Release) -> None:
    commit = json.dumps({"tables": release.tables, "notes": release.notes}, indent=2)
    folders.write_text(
        release.spark, _commit_path(release.folder, release.number), commit
    )


def _commit_path(folder: str, number: int) -> str:
    return f"{folder}/_releases/{number:08d}.json"
