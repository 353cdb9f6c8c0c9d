"""Bulk key lookups in sorted Parquet files that read only the row groups that may contain the keys.

A join would scan every file, and a pushed-down filter supports only a few keys. Instead, the file footers serve as a
sparse index: one stage matches keys against row group min/max statistics, and the next reads the matching row groups.
Only keys are shuffled. A skewed key spans many row groups, which are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from namebridge.operators.skew import repartition_by_key
from namebridge.session import register_pickle_by_value
from namebridge.sources.listing import FileSystemCache

register_pickle_by_value(__name__)


def locate(lookup_keys: DataFrame, code: str) -> DataFrame:
    """Pair each lookup row with every ``file`` and ``row_group`` whose min/max range covers its numeric ``code``.

    Each row is matched against the files in its ``folder``, a qualified path that need not exist. The ``code`` and
    ``folder`` columns must not be null.
    """
    schema = (
        StructType([*lookup_keys.schema])
        .add("file", "string")
        .add("row_group", "integer")
    )
    return (
        repartition_by_key(lookup_keys, "folder")
        .sortWithinPartitions("folder", code)
        .mapInArrow(partial(_find_row_groups, code), schema)
    )


def read(located: DataFrame, key: str, schema: str) -> DataFrame:
    """Read the row groups that ``locate`` found for distinct ``key`` values, keeping only rows with those values."""
    sort_columns = "file", "row_group"
    lookups = repartition_by_key(
        located.select(*sort_columns, key), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    return lookups.mapInArrow(
        partial(_read, key, StructType.fromDDL(schema).names), schema
    )


def _find_row_groups(
    code: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_systems = FileSystemCache()
    for folder, lookup_keys in (
        run for batch in batches for run in _iter_value_runs(batch, "folder")
    ):
        codes = lookup_keys[code].to_numpy()
        for entry in file_systems.matching(folder, "*.parquet"):
            path = f"{folder}/{entry.base_name}"
            with file_systems.open(path) as file:
                min_codes, max_codes = _get_min_max_stats(pq.read_metadata(file), code)
            starts = np.searchsorted(codes, min_codes)
            counts = np.searchsorted(codes, max_codes, "right") - starts
            matches = lookup_keys.take(
                np.arange(counts.sum())
                + np.repeat(starts + counts - np.cumsum(counts), counts)
            )
            group_indices = pa.array(
                np.repeat(np.arange(len(counts)), counts), pa.int32()
            )
            yield matches.append_column(
                "file", pa.repeat(path, len(matches))
            ).append_column("row_group", group_indices)


def _read(
    key: str, columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_systems = FileSystemCache()
    for path, lookups in (
        run for batch in batches for run in _iter_value_runs(batch, "file")
    ):
        with file_systems.open(path) as file:
            parquet_file = pq.ParquetFile(file)
            for group_index, lookup_keys in _iter_value_runs(lookups, "row_group"):
                rows = parquet_file.read_row_group(
                    group_index, columns, use_threads=False
                )
                yield from rows.filter(
                    pc.is_in(rows[key], lookup_keys[key])
                ).to_batches()


def _get_min_max_stats(footer: pq.FileMetaData, column: str) -> np.ndarray:
    """Return a column's minimum and maximum values for each row group."""
    column_index = footer.schema.names.index(column)
    group_stats = (
        footer.row_group(i).column(column_index).statistics
        for i in range(footer.num_row_groups)
    )
    return (
        np.array([(stats.min, stats.max) for stats in group_stats], np.int64)
        .reshape(-1, 2)
        .T
    )


def _iter_value_runs(
    rows: pa.RecordBatch, column: str
) -> Iterator[tuple[str | int, pa.RecordBatch]]:
    runs = pc.run_end_encode(rows[column])
    for value, (start, stop) in zip(
        runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
    ):
        yield value, rows[start:stop]
