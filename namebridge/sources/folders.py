"""File and directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def parent(spark: SparkSession, path: str) -> str:
    """Return the fully qualified parent directory of ``path``."""
    return qualify_path(spark, path).rpartition("/")[0]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file, failing if it already exists."""
    with staging(spark, parent(spark, path)) as staging_dir:
        fs, hadoop_path = _get_fs_and_path(spark, f"{staging_dir}/text")
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
        publish(spark, f"{staging_dir}/text", path)


def contains_input_files(path: str, rows: DataFrame) -> bool:
    """Return whether any input file of ``rows`` is under ``path``."""
    fs, hadoop_path = _get_fs_and_path(rows.sparkSession, path)
    dir_uri = urlsplit(fs.makeQualified(hadoop_path).toUri().toString())
    input_uris = map(urlsplit, rows.inputFiles())
    return any(
        uri.netloc == dir_uri.netloc and uri.path.startswith(f"{dir_uri.path}/")
        for uri in input_uris
    )


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent`` that readers ignore. Unpublished files are deleted on exit."""
    path = f"{parent}/_temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Move a staged file or directory to its final path with a single rename."""
    fs, source = _get_fs_and_path(spark, staged)
    _, target = _get_fs_and_path(spark, path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not publish {staged} as {path}")
