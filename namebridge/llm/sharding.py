"""Deterministic corpus shuffling and sharding, where each row's location is computed from its row number.

Rows are numbered by ``doc_id`` or in storage order. A keyed Feistel network with cycle walking (Black and Rogaway,
2002) permutes the row numbers, and the resulting positions are assigned to shards round-robin. The permutation is
never materialized and is invertible, so the row count and seed are enough to identify the row at any position.

Everything here is a Spark expression. Row numbering reads no text; text is shuffled when the shards are written.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from namebridge.functions.bitmaps import (
    bit_mask,
    count_bits_below,
    has_bit,
    bitmap_word_index,
)
from namebridge.operators.skew import join_skewed, with_row_numbers, with_prefix_sum
from namebridge.scratch import lookup_table
from namebridge.sources import folders
from namebridge.sources.manifest import supports_row_positions

RowOrder = Literal["id", "stored"]

_FEISTEL_ROUNDS = 6
_METADATA_FILE = "_shuffle.json"


@dataclass(frozen=True)
class ShufflePermutation:
    """A permutation of ``rows`` row numbers, determined by ``seed`` and split across ``shards`` shards."""

    rows: int
    shards: int
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shards < 1:
            raise ValueError("shards must be positive")

    def position(self, row_no: Column) -> Column:
        """Map a row number to its zero-based position in the shuffled order."""
        return self._walk(row_no.cast("bigint"), partial(self._network, direction=1))

    def shard_and_slot(self, position: Column) -> tuple[Column, Column]:
        """Map a position to its shard and slot. Reading the shards round-robin yields the shuffled order."""
        return (position % self.shards).cast("int"), _int_divide(position, self.shards)

    def row_no(self, shard: Column, slot: Column) -> Column:
        """Return the row number at the given shard and slot, or null if either is out of range."""
        position = slot.cast("bigint") * self.shards + shard
        in_range = shard.between(0, self.shards - 1) & position.between(
            0, self.rows - 1
        )
        return when(
            in_range, self._walk(position, partial(self._network, direction=-1))
        )

    @property
    def _sides(self) -> tuple[int, int]:
        """Dimensions of the Feistel domain: a near-square grid covering all rows, padded by less than one side."""
        height = math.isqrt(max(self.rows - 1, 0)) + 1
        return height, max(-(-self.rows // height), 1)

    def _network(self, index: Column, direction: int) -> Column:
        """Apply the Feistel rounds, each shifting one half by a hash of the other. ``direction=-1`` inverts them."""
        dims = self._sides
        halves = [_int_divide(index, dims[1]), index % dims[1]]
        for round_no in range(_FEISTEL_ROUNDS)[::direction]:
            axis = round_no % 2
            shift = (
                xxhash64(lit(self.seed).cast("bigint"), lit(round_no), halves[1 - axis])
                % dims[axis]
            )
            halves[axis] = pmod(halves[axis] + direction * shift, lit(dims[axis]))
        return halves[0] * dims[1] + halves[1]

    def _walk(self, index: Column, permute: Callable[[Column], Column]) -> Column:
        """Apply ``permute`` until the result is below the row count (cycle walking).

        A walk never revisits a padding index, so the padding size is an exact bound on its length. It also bounds
        how many rows need cycle walking at all, which keeps the total cost linear in the row count.
        """

        def permute_if_out_of_range(acc: Column, _: Column) -> Column:
            return when(acc < self.rows, acc).otherwise(permute(acc))

        initial = permute(index)
        padding_size = math.prod(self._sides) - self.rows
        walk_result = aggregate(
            array_repeat(lit(True), padding_size), initial, permute_if_out_of_range
        )
        return when(initial < self.rows, initial).otherwise(walk_result)


def assign_shards(
    documents: DataFrame, num_shards: int, seed: int = 0, order: RowOrder = "id"
) -> tuple[DataFrame, ShufflePermutation]:
    """Return the documents with zero-based ``row_no``, ``shard`` and ``slot`` columns, and the permutation used.

    Shard sizes differ by at most one row, and slots are contiguous. The result depends on the rows and the seed, not
    on input order or partitioning. Rows are numbered by ``doc_id``; those with a null or non-unique id, including
    duplicate rows, are numbered last and each get their own slot. Text has no other effect on the assignment, so it
    may be null, empty or of any length. Empty input returns no rows. All input columns are preserved, except that
    existing ``row_no``, ``shard`` and ``slot`` columns are replaced.

    Ranking ids needs an extra shuffle of the text beyond about 90 million dense ids or 1.4 million sparse ids.
    ``order="stored"`` avoids this for up to 1.4 million files by numbering rows by file path and row index,
    regardless of id. It requires complete Parquet files and is deterministic for the same files.
    """
    permutation = ShufflePermutation(documents.count(), num_shards, seed)
    documents = documents.drop("row_no", "shard", "slot")
    numbered = (
        _number_rows_by_storage_order(documents)
        if order == "stored"
        else _number_rows_by_id(documents, permutation.rows)
    )
    shard, slot = permutation.shard_and_slot(col("position"))
    permuted = numbered.withColumn("position", permutation.position(col("row_no")))
    return (
        permuted.select(
            "document.*", "row_no", shard.alias("shard"), slot.alias("slot")
        ),
        permutation,
    )


def write_shards(
    documents: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    file_rows: int = 32_768,
    order: RowOrder = "id",
) -> DataFrame:
    """Atomically write the result of ``assign_shards`` to a new directory and return the data read back from it.

    Each ``shard=<number>`` partition holds Parquet files of ``file_rows`` consecutive slots, sorted by slot. Each task
    writes one file, so a low shard count neither limits parallelism nor enlarges tasks. ``_shuffle.json`` stores the
    row count, shard count and seed.
    """
    spark = documents.sparkSession
    if folders.exists(spark, path):
        raise FileExistsError(f"{path} exists; shards are written to a new folder")
    sharded, permutation = assign_shards(documents, num_shards, seed, order)
    files_per_shard = max(math.ceil(permutation.rows / (num_shards * file_rows)), 1)
    partition_id = (
        col("shard") * files_per_shard + _int_divide(col("slot"), file_rows)
    ).cast("int")
    partitioned = sharded.repartitionById(
        num_shards * files_per_shard, partition_id
    ).sortWithinPartitions("shard", "slot")
    with folders.staging(spark, folders.parent(spark, path)) as staging_dir:
        partitioned.write.partitionBy("shard").parquet(staging_dir)
        metadata = {
            "shuffle": asdict(permutation),
            "schema": sharded.schema.jsonValue(),
        }
        folders.write_text(
            spark, f"{staging_dir}/{_METADATA_FILE}", json.dumps(metadata)
        )
        folders.publish(spark, staging_dir, path)
    return spark.read.schema(sharded.schema).parquet(path)


def read_shards(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> tuple[DataFrame, ShufflePermutation]:
    """Read the rows at shuffled positions ``[start, stop)`` and return them with the permutation.

    Use this to resume training from a given step or to inspect the documents used in a range of steps. The positions
    map to a slot range, so only the footer is read from files outside that range. Out-of-range positions return no
    rows.
    """
    metadata = json.loads(folders.read_text(spark, f"{path}/{_METADATA_FILE}"))
    permutation = ShufflePermutation(**metadata["shuffle"])
    last = (permutation.rows if stop is None else stop) - 1
    df = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(path)
    pruned = df.filter(
        col("slot").between(start // permutation.shards, last // permutation.shards)
    )
    return (
        pruned.filter(
            (col("slot") * permutation.shards + col("shard")).between(start, last)
        ),
        permutation,
    )


def _number_rows_by_storage_order(documents: DataFrame) -> DataFrame:
    """Return each row as a ``document`` struct with a ``row_no``: its row index plus the row count of earlier files."""
    if not supports_row_positions(documents):
        raise ValueError(
            "only rows that are read straight from Parquet files have a stored order"
        )
    metadata = documents.metadataColumn("_metadata")
    path = metadata["file_path"]
    row_index = metadata["row_index"]
    df = documents.select(xxhash64(path), path, row_index, struct("*")).toDF(
        "file", "path", "place", "document"
    )
    file_stats = (
        df.groupBy("file")
        .agg(F.min("path"), count("*"), F.max("place"))
        .toDF("file", "path", "size", "last")
    )
    prefix_sums = with_prefix_sum(file_stats, ["path"], col("size"))
    offsets, stats = lookup_table(
        prefix_sums.selectExpr("file", "before", "last + 1 != size AS cut"),
        cut=bool_or("cut"),
    )
    if stats["cut"]:
        raise ValueError(
            "the stored order needs whole files; write the filtered rows first, or number them by id"
        )
    return join_skewed(df, offsets, "file").select(
        "document", (col("before") + col("place")).alias("row_no")
    )


def _number_rows_by_id(documents: DataFrame, num_rows: int) -> DataFrame:
    """Return each of the ``num_rows`` rows as a ``document`` struct with a ``row_no`` based on ``doc_id``.

    Ranks come from a bitmap of the ids with a prefix count for each word. For dense ids the bitmap has 1/64 as many
    rows as the input. The join shuffles the text only if the bitmap is too large to broadcast.
    """
    doc_id, bits = col("doc_id"), col("bits")
    df = documents.select(
        doc_id.cast("bigint").alias("doc_id"), struct("*").alias("document")
    )
    unique_ids = df.groupBy("doc_id").count().filter("doc_id IS NOT NULL AND count = 1")
    bitmap = unique_ids.groupBy(bitmap_word_index(doc_id).alias("word")).agg(
        bit_or(bit_mask(doc_id)).alias("bits")
    )
    rank_index, stats = lookup_table(
        with_prefix_sum(bitmap, ["word"], bit_count(bits)), ids=F.sum(bit_count(bits))
    )
    num_ranked = stats["ids"] or 0
    joined = join_skewed(
        df.withColumn("word", bitmap_word_index(doc_id)), rank_index, "word", "left"
    )
    is_ranked = coalesce(has_bit(bits, doc_id), lit(False))
    ranked = joined.filter(is_ranked).select(
        "document", (col("before") + count_bits_below(bits, doc_id)).alias("row_no")
    )
    if num_ranked == num_rows:
        return ranked
    # Identical rows are interchangeable, so any tiebreaker is safe. It lets range partitioning split large groups.
    tiebreakers = {
        "content": sha2(to_json("document"), 256),
        "copy": monotonically_increasing_id(),
    }
    remaining = with_row_numbers(
        joined.filter(~is_ranked).select(df.columns).withColumns(tiebreakers),
        [],
        ["doc_id", *tiebreakers],
    )
    return ranked.union(remaining.select("document", col("place") + num_ranked - 1))


def _int_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
