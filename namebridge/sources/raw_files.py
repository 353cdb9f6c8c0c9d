"""Read hand-written and legacy files into the ``raw_files`` table: one row per file, with its binary content.

These files are small, numerous and often malformed. Storing each as a single value lets a parser validate the whole
file (encoding, header, truncation) while Spark distributes the files across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    shiftleft,
    split,
    struct,
    url_decode,
)
from pyspark.sql.types import StructType

from namebridge.functions.frames import union_by_name
from namebridge.operators.skew import with_row_numbers
from namebridge.session import register_pickle_by_value
from namebridge.sources.listing import FileSystemCache, executors_can_access, walk
from namebridge.worker_memory import release_unused_memory

register_pickle_by_value(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Small-file reads are I/O-bound, so each task reads several concurrently and buffers roughly this many bytes.
_FILES_AT_ONCE, _BYTES_AT_ONCE = 8, 2 << 20


class ParseResult(NamedTuple):
    """Successfully parsed rows, and input rejected for manual review."""

    rows: DataFrame
    rejected: DataFrame


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the path, folder, name and ``size`` of every file in a folder or glob, using ``listing.walk``.

    No file is opened. Falls back to Spark's driver-side listing only if executors cannot access the file system.
    """
    files = (
        walk(spark, [path]).files
        if executors_can_access(spark, [path])
        else _read_with_spark(spark, [path])
    )
    return files.select(*_path_columns(col("file_path")), "size")


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """List the zero-byte files in a folder or glob, which Spark's readers skip."""
    return list_files(spark, path).filter("size = 0").drop("size")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all files in a folder or glob, including empty ones."""
    return _read(spark, [path], lambda files: files.drop("path_no"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into one row per ``line``, with its ``file_name``. Large files are split across tasks.

    ``line_no`` is only a sort key within a file: the byte offset of the split, then the line's order in that split.
    """
    sort_key = col("_metadata.file_block_start").alias(
        "split_start"
    ), monotonically_increasing_id().alias("place")
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(
        "_metadata.file_name",
        struct(*sort_key).alias("line_no"),
        make_valid_utf8("value").alias("line"),
    )


def stream_files(
    spark: SparkSession, path: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream files from a folder or glob as they arrive. Zero-byte files are skipped."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _as_raw_files(
        reader.option("maxFilesPerTrigger", files_per_batch).load(path)
    )


def read_files_in_order(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files with a 1-based ``file_no``, assigned in the order of ``paths``, then by name within each path."""

    def add_file_numbers(files: DataFrame) -> DataFrame:
        key_columns = ["path_no", "file_path"]
        file_numbers = with_row_numbers(
            files.select(key_columns), [], key_columns
        ).select(*key_columns, col("place").alias("file_no"))
        return files.join(file_numbers, key_columns).drop("path_no")

    return _read(spark, paths, add_file_numbers)


def reading_order_key(file_no: str, record_no: str) -> Column:
    """Combine file and record numbers into a single numeric sort key across files."""
    return shiftleft(file_no, 32) + col(record_no)


def file_metadata_columns(files: DataFrame) -> list[str]:
    """Return all column names except ``content``; parsers pass these columns through."""
    return [name for name in files.columns if name != "content"]


def binary_files(
    spark: SparkSession, paths: Sequence[str], recursive: bool = False
) -> DataFrame:
    """Read non-empty files with Spark's ``binaryFile`` data source."""
    files = (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(list(paths), recursiveFileLookup=recursive)
    )
    return files.select("path", "modificationTime", "length", "content")


def _read(
    spark: SparkSession,
    paths: Sequence[str],
    describe: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read files as ``raw_files`` rows, including any columns that ``describe`` adds to the listing."""
    if executors_can_access(spark, paths):
        listing = walk(spark, paths)
        metadata = listing.dealt(describe(listing.files))
        files = metadata.mapInArrow(
            _read_file_contents, StructType([*metadata.schema]).add("content", "binary")
        )
    else:
        files = describe(_read_with_spark(spark, paths))
    extra_columns = [
        name for name in files.columns if name not in ("file_path", "size", "content")
    ]
    return files.select(*_path_columns(col("file_path")), "content", *extra_columns)


def _read_file_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_systems = FileSystemCache()

    def read_bytes(path: str) -> bytes:
        with file_systems.open(path) as file:
            return file.read()

    with ThreadPoolExecutor(_FILES_AT_ONCE) as pool:
        for batch in batches:
            boundaries = (
                np.flatnonzero(np.diff(np.cumsum(batch["size"]) // _BYTES_AT_ONCE)) + 1
            )
            for chunk in (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries, len(batch)])
            ):
                contents = pool.map(read_bytes, chunk["file_path"].to_pylist())
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
    release_unused_memory()


def _read_with_spark(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the listing columns and ``content`` with Spark's reader. Empty files have a null ``written_at``."""
    file_dfs = []
    for path_no, path in enumerate(paths):
        non_empty = binary_files(spark, [path]).toDF(
            "file_path", "written_at", "size", "content"
        )
        # Convert the listing to a Dataset inside the JVM; fetching it into Python would take one Py4J call per file.
        listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            non_empty._jdf.inputFiles()
        )
        uris = spark._jsparkSession.createDataset(
            listing, spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        decoded_path = regexp_replace(
            url_decode(replace("value", lit("+"), lit("%2B"))), "^([^/]*):///", "$1:/"
        )
        all_paths = DataFrame(uris.toDF(), spark).select(
            decoded_path.alias("file_path")
        )
        empty = all_paths.join(non_empty, "file_path", "left_anti").withColumns(
            {"size": lit(0), "content": lit(b"")}
        )
        file_dfs.append(
            union_by_name(non_empty, empty).withColumn("path_no", lit(path_no))
        )
    return union_by_name(*file_dfs)


def _as_raw_files(files: DataFrame) -> DataFrame:
    return files.select(
        *_path_columns(col("path")),
        "content",
        col("modificationTime").alias("written_at"),
    )


def _path_columns(path: Column) -> list[Column]:
    segments = split(path, "/")
    return [
        path.alias("file_path"),
        element_at(segments, -2).alias("folder"),
        element_at(segments, -1).alias("file_name"),
    ]
