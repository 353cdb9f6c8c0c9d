"""Tests for Python worker memory usage during sentence splitting and file reading."""

import tracemalloc

import numpy as np
import pyarrow as pa
from namebridge.sources.raw_files import _read_file_contents


def test_read_file_contents_limits_batch_size(tmp_path):
    contents = {tmp_path / f"{i}.json": bytes([i]) * (1 << 20) for i in range(20)}
    for path, content in contents.items():
        path.write_bytes(content)
    file_listing = pa.record_batch(
        {"file_path": [f"file:{path}" for path in contents], "size": [1 << 20] * 20}
    )
    batches = list(_read_file_contents(iter([file_listing])))
    assert [
        content for batch in batches for content in batch["content"].to_pylist()
    ] == list(contents.values())
    assert max(batch.nbytes for batch in batches) < 4 << 20
