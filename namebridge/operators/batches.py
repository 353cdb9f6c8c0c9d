"""Split a DataFrame of any size into batches small enough to process in one step."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from namebridge.operators.skew import with_prefix_sum
from namebridge.scratch import measured, new_work_dir
from namebridge.sources import folders


def iter_weighted_batches(
    df: DataFrame, order_by: Sequence[str], weight: Column, max_weight: int
) -> Iterator[DataFrame]:
    """Yield non-empty batches of consecutive rows, each with total weight below ``max_weight`` excluding its last row.

    The input is computed once. Each batch has its own partition directory, so reading one does not scan the others.
    """
    spark = df.sparkSession
    df, stats = measured(df, weight=F.sum(weight))
    if not stats["rows"]:
        return
    if stats["weight"] < max_weight:
        yield df
        return
    work_dir = new_work_dir(spark, "batches")
    batched = with_prefix_sum(df, order_by, weight).select(
        *df.columns, expr(f"before div {max_weight} AS batch")
    )
    batched.write.partitionBy("batch").parquet(work_dir)
    for batch_id in sorted(
        int(name[6:])
        for name in folders.list_names(spark, work_dir)
        if name.startswith("batch=")
    ):
        yield spark.read.schema(df.schema).parquet(f"{work_dir}/batch={batch_id}")
