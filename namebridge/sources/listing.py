"""Distributed file listing and access that avoids collecting the full file list on the driver.

Spark's built-in listing collects every path on the driver and skips empty files. Here each task lists a limited number
of folders and returns their files as rows. Folders discovered beyond that limit are redistributed in the next round,
so a large tree is listed by the whole cluster and a small one in a single round.

Tasks access files through ``pyarrow.fs``: shared local paths, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import io
import math
import os
import re
from collections import deque
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    inline,
    lit,
    max_by,
    struct,
    timestamp_micros,
    when,
    zeroifnull,
)

from namebridge.functions.frames import union_by_name
from namebridge.scratch import measured
from namebridge.session import register_pickle_by_value
from namebridge.sources import folders

register_pickle_by_value(__name__)

# Maximum number of discovered subfolders that a task lists in addition to its input folders.
FOLDERS_PER_TASK = 64

_FILE = fs.FileType.File
_FOLDER = fs.FileType.Directory
# An entry is a file or, if ``steps`` is set, a pending folder to match against the remaining glob segments.
_ENTRY_SCHEMA = (
    "path_no int, file_path string, size bigint, modified bigint, steps array<string>"
)
_ENTRY_ARROW_TYPES = (
    pa.int32(),
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.list_(pa.string()),
)
_ENTRY_BATCH_SIZE = 10_000
_WILDCARD_PATTERN = r"[*?\[{]"
# Estimated cost of opening a file, in bytes read, and the target input size per task.
_OPENING_BYTES = 32 << 10
_BYTES_PER_TASK = 128 << 20


class FileListing(NamedTuple):
    """Listed ``files`` (path_no, file_path, size, written_at), with ``count``, total ``size`` and ``largest`` (size, path)."""

    files: DataFrame
    count: int
    size: int
    largest: tuple[int, str]

    def dealt(self, rows: DataFrame, block_bytes: int = _BYTES_PER_TASK) -> DataFrame:
        """Repartition rows representing the files or their blocks according to the estimated read cost."""
        partitions_by_size = math.ceil(
            (self.size + self.count * _OPENING_BYTES) / _BYTES_PER_TASK
        )
        min_partitions = min(
            self.count + self.size // block_bytes,
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        return rows.repartition(max(partitions_by_size, min_partitions, 1))


class FileSystemCache:
    """Resolves qualified paths, caching one connection per scheme and authority."""

    def __init__(self) -> None:
        self._connected: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Return the file system for a qualified path, and the path within it."""
        base_uri, uri_path = _split_uri(path)
        if base_uri not in self._connected:
            self._connected[base_uri] = fs.FileSystem.from_uri(
                re.sub(r"\As3[an]:", "s3:", base_uri) + "/"
            )
        file_system, root = self._connected[base_uri]
        return file_system, root.rstrip("/") + uri_path or "/"

    def open(self, path: str) -> io.BufferedReader:
        """Open a file for random access to its raw bytes."""
        file_system, fs_path = self.locate(path)
        return io.BufferedReader(file_system.open_input_file(fs_path), 1 << 16)

    def matching(self, folder: str, segment: str) -> Iterator[fs.FileInfo]:
        """Yield a folder's direct children that match one glob segment. Hidden entries match only a literal name."""
        file_system, fs_path = self.locate(folder)
        if not re.search(_WILDCARD_PATTERN, segment):
            yield file_system.get_file_info(f"{fs_path.rstrip('/')}/{segment}")
            return
        patterns = _expand_braces(segment.replace("[^", "[!"))
        for entry in _iter_folder_entries(file_system, fs_path):
            if not _is_hidden(entry.base_name) and any(
                fnmatchcase(entry.base_name, pattern) for pattern in patterns
            ):
                yield entry


def executors_can_access(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Check whether ``pyarrow.fs`` has the libraries and credentials for the paths. Only the driver is tested."""
    try:
        for path in paths:
            file_system, fs_path = FileSystemCache().locate(
                _split_glob(folders.qualify_path(spark, path))[0]
            )
            file_system.get_file_info(fs_path)
    except (OSError, pa.ArrowException):
        return False
    return True


def walk(
    spark: SparkSession, paths: Sequence[str], recursive: bool = False
) -> FileListing:
    """List the files matching ``paths``, each with the 0-based index of its path. Raise if a path matches nothing.

    A path is a file, a folder, or a glob with ``*``, ``?``, ``[a-z]`` or ``{a,b}`` within its segments. A folder expands
    to its files, including those in subfolders if they are ``key=value`` partitions or ``recursive`` is set. Names
    starting with a dot or an underscore are skipped, as in Spark's readers.
    """
    roots = [
        (path_no, *_split_glob(folders.qualify_path(spark, path)))
        for path_no, path in enumerate(paths)
    ]
    pending = spark.range(1, numPartitions=1).select(
        inline(array(*[struct(*map(lit, root)) for root in roots])).alias(
            "path_no", "file_path", "steps"
        )
    )
    file_dfs, count, size, largest, matched = [], 0, 0, (0, ""), set()
    while True:
        entries, metrics = measured(
            pending.mapInArrow(
                partial(_list_folders, recursive, FOLDERS_PER_TASK), _ENTRY_SCHEMA
            ),
            files=F.count("size"),
            size=zeroifnull(F.sum("size")),
            most_bytes=F.max("size"),
            largest=max_by("file_path", "size"),
            folders=F.count("steps"),
            matched=collect_set(when(col("steps").isNull(), col("path_no"))),
        )
        file_dfs.append(entries.filter("size IS NOT NULL"))
        count, size, matched = (
            count + metrics["files"],
            size + metrics["size"],
            matched | set(metrics["matched"]),
        )
        largest = max(largest, (metrics["most_bytes"] or 0, metrics["largest"] or ""))
        if not metrics["folders"]:
            break
        num_partitions = max(
            metrics["folders"] // FOLDERS_PER_TASK,
            spark.sparkContext.defaultParallelism,
        )
        pending = (
            entries.filter("steps IS NOT NULL")
            .select(pending.columns)
            .repartition(num_partitions)
        )
    if missing := [
        path for path_no, path in enumerate(paths) if path_no not in matched
    ]:
        raise FileNotFoundError(f"nothing is at {', '.join(missing)}")
    written_at = timestamp_micros("modified").alias("written_at")
    return FileListing(
        union_by_name(*file_dfs).select("path_no", "file_path", "size", written_at),
        count,
        size,
        largest,
    )


def _list_folders(
    recursive: bool, further: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending = deque(
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    )
    for entries in batched(
        _walk_folders(pending, len(pending) + further, recursive), _ENTRY_BATCH_SIZE
    ):
        columns = [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*entries), _ENTRY_ARROW_TYPES)
        ]
        yield pa.record_batch(
            columns, ["path_no", "file_path", "size", "modified", "steps"]
        )


def _walk_folders(
    pending: deque, folder_budget: int, recursive: bool
) -> Iterator[tuple]:
    """Yield entries from up to ``folder_budget`` folders, then the folders still pending.

    A folder that fully matches a pattern yields an entry with a null size.
    """
    file_systems = FileSystemCache()
    while pending and folder_budget:
        (path_no, folder, segments), folder_budget = (
            pending.popleft(),
            folder_budget - 1,
        )
        if not segments:
            yield path_no, folder, None, None, None
        for entry in file_systems.matching(folder, segments[0] if segments else "*"):
            path = f"{folder}/{entry.base_name}"
            if entry.type == _FILE and len(segments) <= 1:
                yield path_no, path, entry.size, entry.mtime_ns and entry.mtime_ns // 1000, None
            elif entry.type == _FOLDER and (
                segments or recursive or "=" in entry.base_name
            ):
                pending.append((path_no, path, segments[1:]))
    yield from (
        (path_no, folder, None, None, segments) for path_no, folder, segments in pending
    )


def _iter_folder_entries(
    file_system: fs.FileSystem, folder: str
) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries. Local folders are scanned in batches, since Arrow loads a whole listing at once."""
    if not isinstance(file_system, fs.LocalFileSystem):
        yield from file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            for batch in batched(entries, _ENTRY_BATCH_SIZE):
                yield from file_system.get_file_info([entry.path for entry in batch])


def _split_uri(path: str) -> tuple[str, str]:
    return re.fullmatch(r"(?s)([^:/]+:(?://[^/]*)?)(.*)", path).groups()


def _split_glob(path: str) -> tuple[str, list[str]]:
    """Split a qualified path into the base folder to search and at least one remaining segment."""
    base_uri, uri_path = _split_uri(path)
    segments = uri_path.split("/")
    split_index = next(
        (
            i
            for i, segment in enumerate(segments)
            if re.search(_WILDCARD_PATTERN, segment)
        ),
        len(segments) - 1,
    )
    return base_uri + "/".join(segments[:split_index]), segments[split_index:]


def _expand_braces(pattern: str) -> list[str]:
    braces = re.search(r"\{([^{}]*)\}", pattern)
    if not braces:
        return [pattern]
    choices = (
        pattern[: braces.start()] + choice + pattern[braces.end() :]
        for choice in braces[1].split(",")
    )
    return [alternative for choice in choices for alternative in _expand_braces(choice)]


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or name.startswith("_") and "=" not in name
