"""Task-side file I/O on a shared file system, for formats that Spark has no writer for.

Each task attempt writes to unique file names and returns those names as rows, which Spark commits as a manifest table.
Readers only open files listed in the manifest, so orphaned files from failed or speculative attempts are never read.
Directories must be qualified with ``folders.qualify_path``: a task resolves a path without a scheme to its local disk.
"""

from __future__ import annotations

import posixpath
import uuid

import pyarrow as pa
from pyspark import TaskContext

from namebridge.session import register_pickle_by_value
from namebridge.sources.listing import FileSystemCache

register_pickle_by_value(__name__)


def generate_file_name(subdir: str, suffix: str) -> str:
    """Generate a relative path that is unique across tasks and attempts."""
    return f"{subdir}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create_file(base_dir: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, path = FileSystemCache().locate(f"{base_dir}/{name}")
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_random_access(base_dir: str, name: str) -> pa.NativeFile:
    """Open a file for range reads with ``read_at(length, offset)``."""
    file_system, path = FileSystemCache().locate(f"{base_dir}/{name}")
    return file_system.open_input_file(path)
