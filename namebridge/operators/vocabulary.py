"""Expose a ``word_vectors`` table to every task as an embedding matrix, indexed in sorted word order.

A small matrix is broadcast. Broadcasting a production-size one would keep a copy per Python worker, so Spark instead
writes it to flat files, without a shuffle, and distributes them once per executor. The executor's workers memory-map
the same files: they share one copy in the page cache and read only the vectors of words that actually occur.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, xxhash64

from namebridge.scratch import checkpointed, get_shared_dir
from namebridge.session import register_pickle_by_value
from namebridge.sources import folders
from namebridge.sources.schemas import VECTOR_DIM
from namebridge.steps import run_concurrently

register_pickle_by_value(__name__)

# Small partitions are coalesced into files of about 80 MB.
WORDS_PER_FILE = 1 << 16

# Spark's text writer appends a separator to every value. Making it as wide as a float32 keeps the vectors aligned.
_SEPARATOR = "   \n"


class Vocabulary:
    """A word vector lookup built from ``words`` in any order and their vectors, split into consecutive ``parts``."""

    def __init__(self, words: pa.Array, parts: Sequence[np.ndarray]) -> None:
        self._places = pc.sort_indices(words).to_numpy().astype(np.int32)
        self._words = words.take(self._places)
        self._parts = parts
        self._starts = np.cumsum([0, *map(len, parts)])

    def rows_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's row index, or -1 if unknown. Vectorized binary search avoids a per-worker hash table."""
        size = len(self._words)
        rows = np.zeros(len(words), np.int32)
        if not size:
            return rows - 1
        for power in reversed(range(size.bit_length())):
            probe_rows = np.minimum(rows + (1 << power), size - 1)
            rows = np.where(
                pc.less_equal(self._words.take(probe_rows), words), probe_rows, rows
            )
        return np.where(pc.equal(self._words.take(rows), words), rows, -1)

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        """Return the vectors at the given row indices."""
        positions = self._places[rows]
        if len(self._parts) == 1:
            return self._parts[0][positions]
        part_indices = np.searchsorted(self._starts, positions, "right") - 1
        vectors = np.empty((*rows.shape, VECTOR_DIM), np.float32)
        for part_index in np.unique(part_indices):
            mask = part_indices == part_index
            vectors[mask] = self._parts[part_index][
                positions[mask] - self._starts[part_index]
            ]
        return vectors


def broadcast_vocabulary(word_vectors: DataFrame) -> Callable[[], Vocabulary]:
    """Broadcast a vocabulary that fits in each worker's memory, and return a loader that any task can call."""
    words, vectors = (
        column.combine_chunks() for column in word_vectors.toArrow().columns
    )
    matrix = vectors.flatten().to_numpy().reshape(-1, VECTOR_DIM)
    shared = word_vectors.sparkSession.sparkContext.broadcast(
        {"words": words, "parts": [matrix]}
    )
    return partial(_get_cached_vocabulary, shared, Vocabulary)


def memory_map_vocabulary(word_vectors: DataFrame) -> Callable[[], Vocabulary]:
    """Distribute a vocabulary through ``SparkFiles`` and return a loader that memory-maps its vectors.

    Each worker holds only the words in memory, about 1% of the total size. The files are stored in the shared folder
    under a content hash, so later jobs with the same vectors reuse them.
    """
    spark = word_vectors.sparkSession
    size, digest = word_vectors.agg(
        count("*"), F.sum(xxhash64("word", "vector").cast("decimal(20,0)"))
    ).first()
    folder = f"{get_shared_dir(spark)}/vocabulary-{size}-{digest}"
    if not folders.exists(spark, folder):
        _write_vocabulary_files(word_vectors, size, folder)
    file_names = {}
    for subdir in ("words", "vectors"):
        file_names[subdir] = [
            name
            for name in folders.list_names(spark, f"{folder}/{subdir}")
            if name.startswith("part-")
        ]
        for name in file_names[subdir]:
            spark.sparkContext.addFile(
                folders.qualify_path(spark, f"{folder}/{subdir}/{name}")
            )
    return partial(
        _get_cached_vocabulary,
        spark.sparkContext.broadcast(file_names | {"size": size}),
        _load_vocabulary_files,
    )


def _get_cached_vocabulary(
    shared: Broadcast, open_vocabulary: Callable[..., Vocabulary]
) -> Vocabulary:
    """Load the vocabulary once per worker by caching it in the broadcast value, which outlives the task."""
    cache = shared.value
    if "opened" not in cache:
        cache["opened"] = open_vocabulary(**cache)
    return cache["opened"]


def _load_vocabulary_files(
    words: list[str], vectors: list[str], size: int
) -> Vocabulary:
    all_words = pa.concat_tables(
        pq.ParquetFile(SparkFiles.get(name)).read() for name in words
    )["word"].combine_chunks()
    memmaps = [
        np.asarray(np.memmap(path, "<f4", "r"))
        for path in map(SparkFiles.get, vectors)
        if os.path.getsize(path)
    ]
    parts = [values.reshape(-1, VECTOR_DIM + 1)[:, :VECTOR_DIM] for values in memmaps]
    if not len(all_words) == sum(map(len, parts)) == size:
        raise OSError("some files of the vocabulary are missing from the shared folder")
    return Vocabulary(all_words, parts)


def _write_vocabulary_files(word_vectors: DataFrame, size: int, folder: str) -> None:
    spark = word_vectors.sparkSession
    serialized = word_vectors.withColumn(
        "vector", arrow_udf(_vectors_to_binary, "binary")("vector")
    )
    # The word and vector files must have the same row order, which only a materialized table guarantees.
    materialized = checkpointed(serialized.coalesce(math.ceil(size / WORDS_PER_FILE)))
    vectors = materialized.select(col("vector").cast("string"))
    with folders.staging(spark, get_shared_dir(spark)) as staging_dir:
        run_concurrently(
            spark,
            words=partial(
                materialized.select("word").write.parquet, f"{staging_dir}/words"
            ),
            vectors=partial(
                vectors.write.text,
                f"{staging_dir}/vectors",
                compression="none",
                lineSep=_SEPARATOR,
            ),
        )
        # Another job may have published the same vectors in the meantime.
        if not folders.exists(spark, folder):
            folders.publish(spark, staging_dir, folder)


def _vectors_to_binary(vectors: pa.Array) -> pa.Array:
    values = (
        vectors.cast(pa.list_(pa.float32(), VECTOR_DIM))
        .flatten()
        .to_numpy()
        .astype("<f4")
    )
    buffers = [None, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(4 * VECTOR_DIM), len(vectors), buffers).cast(
        pa.binary()
    )
