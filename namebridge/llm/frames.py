"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    struct,
    transform,
    translate,
    xxhash64,
)

from namebridge.operators.batches import iter_weighted_batches
from namebridge.operators.skew import join_skewed
from namebridge.scratch import lookup_table, new_work_dir


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def document_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text`` to distinguish documents with null or duplicate ids."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's ASCII-lowercased host and its path. Both are empty if the URL has no ``://``."""
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory and read it back."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def search_in_batches(
    queries: DataFrame,
    key: str,
    row_size: Column,
    max_bytes: int,
    search: Callable[[Broadcast], DataFrame],
    schema: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataFrame:
    """Run ``search`` over ``queries`` in batches and return the materialized results. ``key`` must be unique.

    The total ``row_size`` of a batch is at most ``max_bytes`` plus one row. Each batch is transformed by ``prepare``
    and, if non-empty, broadcast as a single Arrow record batch, which is unpersisted once its results are written.
    """
    spark, result_paths = queries.sparkSession, []
    for batch in iter_weighted_batches(queries, [key], row_size, max_bytes):
        table = prepare(batch).toArrow()
        if len(table):
            broadcast_batch = spark.sparkContext.broadcast(
                table.combine_chunks().to_batches()[0]
            )
            result_paths.append(new_work_dir(spark, "hits"))
            search(broadcast_batch).write.parquet(result_paths[-1])
            broadcast_batch.unpersist()
    return spark.read.schema(schema).parquet(*result_paths)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, independent of row order and partitioning."""
    return df.orderBy(xxhash64(*df.columns), *df.columns).limit(max_rows)


def split_documents(
    documents: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into (matched, unmatched) by looking up ``document_key`` in the ``key`` column of ``keys``.

    Both outputs keep all input columns. Texts are shuffled only if the measured key size is too large to broadcast.
    """
    lookup_keys, _ = lookup_table(keys.select("key").distinct())
    keyed_documents = documents.select(
        document_key().alias("key"), struct("*").alias("document")
    )
    return tuple(
        join_skewed(keyed_documents, lookup_keys, "key", how).select("document.*")
        for how in ("left_semi", "left_anti")
    )
