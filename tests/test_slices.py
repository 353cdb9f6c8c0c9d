"""Tests for I/O and shuffle behavior when input files are linked in slices."""

import os
import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, rand

from namebridge.operators.pages import get_pending_pages
from namebridge.operators.skew import with_prefix_sum
from namebridge.sources import manifest
from namebridge.sources.tables import read_table
from tests.support import rows_of, collect_scan_metrics, settings, shuffled_columns


def write_pages(spark, output_dir, bodies, num_files, **options):
    """Write a ``doc_pages`` table as ``num_files`` files, with one uniquely keyed page per body, and read it back."""
    output_dir.mkdir()
    pages = pa.table(
        {
            "page_id": range(len(bodies)),
            "doc_id": list(map(str, range(len(bodies)))),
            "body": bodies,
        }
    )
    rows_per_file = len(bodies) // num_files
    for i in range(num_files):
        pq.write_table(
            pages.slice(i * rows_per_file, rows_per_file),
            output_dir / f"{i:03d} é+%41.parquet",
            **options,
        )
    return read_table(spark, str(output_dir), "doc_pages")


def get_pending_slices(pages_df, processed_df, chars_per_slice):
    with manifest.with_places(pages_df) as located_df:
        return list(
            get_pending_pages(
                located_df,
                processed_df.selectExpr("id || '_None' AS page_key"),
                chars_per_slice,
            ).slices
        )


def test_slice_scans_only_its_own_files_without_shuffle(spark, tmp_path):
    num_files = 4 * spark.sparkContext.defaultParallelism
    pages_df = write_pages(
        spark, tmp_path / "in", ["ten chars."] * 200 * num_files, num_files
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        slices = get_pending_slices(
            pages_df, spark.range(0, 200 * num_files, 2), 250 * num_files
        )
        assert [collect_scan_metrics(slice_df, "body") for slice_df in slices] == [
            (num_files // 4, 50 * num_files)
        ] * 4
        assert not any(map(shuffled_columns, slices))
    keys = [key for slice_df in slices for key, _ in rows_of(slice_df)]
    assert sorted(keys) == sorted(f"{i}_None" for i in range(1, 200 * num_files, 2))


def test_slices_of_single_file_read_only_their_row_groups(spark, tmp_path):
    pages_df = write_pages(
        spark, tmp_path / "in", ["ten chars."] * 1920, 1, row_group_size=128
    )
    assert [
        collect_scan_metrics(slice_df, "body")
        for slice_df in get_pending_slices(pages_df, spark.range(0), 6400)
    ] == [(1, 640)] * 3


def test_slice_broadcast_size_is_bounded_for_empty_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "MOST_ENTRIES_PER_SLICE", 4)
    pages_df = write_pages(spark, tmp_path / "in", [""] * 640, 1)
    assert [
        slice_df.count()
        for slice_df in get_pending_slices(pages_df, spark.range(0), 1 << 30)
    ] == [256, 256, 128]


def corrupt_body_column(path):
    """Corrupt the body column of the first row group, preserving file size, timestamps and other columns."""
    original_stat = path.stat()
    row_group = pq.read_metadata(path).row_group(0)
    body_chunk = row_group.column(row_group.num_columns - 1)
    with path.open("r+b") as file:
        file.seek(body_chunk.dictionary_page_offset)
        file.write(b"\xff" * body_chunk.total_compressed_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_prefix_sum_spans_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_prefix_sum(
            spark.range(300).orderBy(rand(0)), ["id"], col("id") % 4
        )
        assert rows_of(result_df) == [
            (i, sum(j % 4 for j in range(i))) for i in range(300)
        ]
