"""Random-access storage for a corpus as a single sequence of token ids.

A store is a folder containing ``shards`` in the ``direct_codes`` format and a Parquet ``manifest`` with each shard's
offset in the sequence. A shard holds whole documents along with their ids and end offsets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from namebridge.llm.direct_codes import ShardReader, write_shard
from namebridge.llm.files import create_file, generate_file_name, open_random_access
from namebridge.llm.frames import stored, text_or_empty
from namebridge.llm.tokenizer import BroadcastTokenizer
from namebridge.operators.skew import join_skewed, repartition_by_key
from namebridge.session import register_pickle_by_value
from namebridge.sources.folders import qualify_path

register_pickle_by_value(__name__)

_MANIFEST_SCHEMA = (
    "file string, start bigint, n_tokens bigint, n_documents bigint, n_bytes bigint"
)
_TOKENS_PER_BATCH = 1 << 20
_TOKENS_PER_ZONE = 1 << 24


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    tokens_per_shard: int = 1 << 24,
) -> None:
    """Tokenize each document's full ``text``, append ``eos_id``, and write a new store in ascending ``doc_id`` order.

    A shard is closed once it reaches ``tokens_per_shard``. A null or empty text produces only the EOS token. Every row
    is written: duplicate ids are ordered by text hash, and null ids sort last. Other columns are ignored.
    Texts may have any length, and empty input produces an empty store.
    """
    folder = qualify_path(documents.sparkSession, folder)
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            row_offset = 0
            for ids in tokenizer.encoder()(batch["text"]):
                doc_ids = batch["doc_id"].slice(row_offset, len(ids))
                lengths = ids.value_lengths().to_numpy()
                tokens = np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), eos_id)
                yield doc_ids.drop_null().to_numpy(), lengths + 1, tokens
                row_offset += len(ids)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = tokenize_batches(batches)
        token_offset = 0
        while shard_chunks := _take_parts(chunks, tokens_per_shard):
            doc_ids, lengths, token_arrays = zip(*shard_chunks)
            file_name = generate_file_name("shards", ".dac")
            doc_ends = np.cumsum(np.concatenate(lengths), dtype="<i8")
            with create_file(folder, file_name) as file:
                write_shard(
                    file,
                    token_arrays,
                    doc_ids=np.concatenate(doc_ids).astype("<i8"),
                    doc_ends=doc_ends,
                )
                stats = {
                    "n_tokens": int(doc_ends[-1]),
                    "n_documents": len(doc_ends),
                    "n_bytes": file.tell(),
                }
            entry = {
                "file": file_name,
                "start": token_offset,
                **stats,
                "range": TaskContext.get().partitionId(),
            }
            yield pa.RecordBatch.from_pylist([entry])
            token_offset += stats["n_tokens"]

    texts = documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    order = col("doc_id").asc_nulls_last(), "text_hash"
    ordered = (
        texts.withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    shards = stored(
        ordered.mapInArrow(write_partition, f"{_MANIFEST_SCHEMA}, range bigint"),
        "shards",
    )
    # This unpartitioned window is safe: it only sees one row per write task.
    offset = F.sum("tokens").over(Window.orderBy("range")) - col("tokens")
    partition_offsets = (
        shards.groupBy("range")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("range", offset.alias("earlier"))
    )
    manifest = shards.join(partition_offsets, "range").withColumn(
        "start", col("earlier") + col("start")
    )
    manifest.drop("range", "earlier").write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store's manifest, which has one row per shard."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document in a store as ``doc_id``, its ``start`` offset in the sequence, ``n_tokens`` and ``ids``.

    The token ids, including the EOS token, are packed into one binary value as little-endian uint32.
    """
    folder = qualify_path(spark, folder)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_random_access(folder, entry["file"]) as file:
                yield from _read_shard_documents(ShardReader(file), entry["start"])

    shards = repartition_by_key(
        read_manifest(spark, folder).select("file", "start"), "file"
    )
    return shards.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each ``position`` in a store. Null and out-of-range positions are dropped."""
    folder = qualify_path(positions.sparkSession, folder)

    def read_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids = []
            for file_name, rows in groupby(batch.to_pylist(), lambda row: row["file"]):
                with open_random_access(folder, file_name) as file:
                    shard = ShardReader(file)
                    token_ids += [
                        shard.ids(row["place"], row["place"] + 1)[0] for row in rows
                    ]
            yield pa.record_batch(
                {
                    "position": batch["position"],
                    "token_id": np.array(token_ids, np.int64),
                }
            )

    zone = expr(
        f"explode(sequence(start div {_TOKENS_PER_ZONE}, (start + n_tokens - 1) div {_TOKENS_PER_ZONE}))"
    )
    shard_zones = read_manifest(positions.sparkSession, folder).withColumn("zone", zone)
    lookups = positions.selectExpr(
        "bigint(position) AS position", f"position div {_TOKENS_PER_ZONE} AS zone"
    )
    candidates = join_skewed(lookups, shard_zones, "zone").withColumn(
        "place", col("position") - col("start")
    )
    in_range = candidates.filter(col("place").between(0, col("n_tokens") - 1)).select(
        "position", "file", "place"
    )
    return in_range.sortWithinPartitions("position").mapInArrow(
        read_tokens, "position bigint, token_id bigint"
    )


def _take_parts(chunks: Iterator[tuple], tokens_needed: int) -> list[tuple]:
    """Consume and return chunks until they total at least ``tokens_needed`` tokens or the iterator is exhausted."""
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        tokens_needed -= len(chunk[-1])
        if tokens_needed <= 0:
            break
    return buffer


def _read_shard_documents(
    shard: ShardReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    doc_ends = shard.section("doc_ends")
    non_null_ids = shard.section("doc_ids")
    doc_ids = pa.concat_arrays(
        [
            pa.array(non_null_ids),
            pa.nulls(len(doc_ends) - len(non_null_ids), pa.int64()),
        ]
    )
    doc_bounds = np.append(0, doc_ends)
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(doc_ends // _TOKENS_PER_BATCH)) + 1, len(doc_ends)]
    ):
        batch_bounds = doc_bounds[start : stop + 1]
        ids = shard.ids(int(batch_bounds[0]), int(batch_bounds[-1]))
        offsets = ((batch_bounds - batch_bounds[0]) * ids.itemsize).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:stop],
                "start": shard_start + batch_bounds[:-1],
                "n_tokens": np.diff(batch_bounds),
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    stop - start,
                    [None, *map(pa.py_buffer, (offsets, ids))],
                ),
            }
        )
