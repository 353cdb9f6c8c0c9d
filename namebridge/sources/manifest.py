"""Read selected rows of a table in slices, directly from their source files.

A row's *position* is its ``file`` and its ``row_no`` within that file. Rows are selected on a narrow table of
positions, which is compacted into a *manifest* with one bitmap per 64 consecutive rows. The manifest is split into
batches in file order. Each slice opens only its own files and filters them by broadcasting its manifest batch, whose
size is bounded. The wide rows are neither copied nor shuffled, however many are selected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    collect_set,
    greatest,
    lit,
    xxhash64,
)

from namebridge.functions.bitmaps import bit_mask, has_bit, bitmap_word_index
from namebridge.operators.batches import iter_weighted_batches
from namebridge.scratch import get_shared_dir
from namebridge.sources import folders

POSITION_COLUMNS = ("file", "row_no")

# Each entry is three numbers and covers up to 64 rows, so this limit keeps a slice's broadcast under 64 MiB.
MOST_ENTRIES_PER_SLICE = 1_300_000


def supports_row_positions(rows: DataFrame) -> bool:
    """Check whether the query plan consists only of projections and filters over a Parquet scan."""
    try:
        plan = _add_row_positions(rows)._jdf.queryExecution().optimizedPlan()
    except AnalysisException:
        return False
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


@contextmanager
def with_places(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` with position columns added. The result is valid only inside the ``with`` block.

    Projections and filters over Parquet files already have row positions. Any other input, such as a database read or
    a join, is staged once in the shared folder so that the source is not queried again for each slice.
    """
    if supports_row_positions(rows):
        yield _add_row_positions(rows)
        return
    spark = rows.sparkSession
    with folders.staging(spark, get_shared_dir(spark)) as staging_dir:
        rows.write.parquet(staging_dir)
        yield _add_row_positions(spark.read.schema(rows.schema).parquet(staging_dir))


def slices(
    source: DataFrame,
    positions: DataFrame,
    max_size: int,
    sorted_by: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Yield the rows of ``source`` at the given ``positions``, each in exactly one slice.

    ``positions`` also holds each row's ``size``; a slice's total is less than ``max_size`` plus the size of 64 rows.
    ``sorted_by`` names non-null columns of both tables by which the files are roughly sorted. Range filters on them
    let a slice skip the row groups of a large file that belong to other slices; they do not affect the result.
    """
    row_no = col("row_no")
    manifest = positions.groupBy("file", bitmap_word_index(row_no).alias("word")).agg(
        bit_or(bit_mask(row_no)).alias("bits"),
        greatest(
            F.sum("size"), lit(math.ceil(max_size / MOST_ENTRIES_PER_SLICE))
        ).alias("size"),
        *[array(F.min(name), F.max(name)).alias(name) for name in sorted_by],
    )
    ranges = [array(F.min(col(name)[0]), F.max(col(name)[1])) for name in sorted_by]
    matches_entry = (xxhash64("file") == col("_file")) & (
        bitmap_word_index(row_no) == col("_word")
    )
    for entries in iter_weighted_batches(
        manifest, ["file", "word"], col("size"), max_size
    ):
        files, *bounds = entries.agg(collect_set("file"), *ranges).first()
        rows = source.filter(col("file").isin(files))
        for name, (lower, upper) in zip(sorted_by, bounds):
            rows = rows.filter(col(name).between(lower, upper))
        bitmaps = entries.select(xxhash64("file"), "word", "bits").toDF(
            "_file", "_word", "_bits"
        )
        yield rows.join(
            broadcast(bitmaps),
            matches_entry & has_bit(col("_bits"), row_no),
            "left_semi",
        )


def _add_row_positions(rows: DataFrame) -> DataFrame:
    metadata = rows.metadataColumn("_metadata")
    return rows.withColumns(
        {"file": metadata["file_path"], "row_no": metadata["row_index"]}
    )
