"""Skew-resistant joins, rankings and aggregations for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from namebridge.scratch import checkpointed

# Maximum group size that is safe to process in a single window task.
MAX_WINDOW_ROWS = 10_000
# At or above this size, Spark's file splitting already keeps every core busy.
_REPARTITION_BYTES_PER_CORE = 128 << 20


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key in ``df`` across tasks.

    AQE splits a skewed partition only if both sides come directly from their own shuffle and no downstream step
    relies on the join's partitioning. A lookup that was just aggregated by the join key breaks the first condition;
    grouping by the key afterwards breaks the second. Adding the key's hash as an extra join column gives the join
    a partitioning that no other step shares, so both hold. No broadcast hint is applied: Spark broadcasts the
    lookup only if it is below the broadcast threshold.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Equal values of different numeric widths hash differently, so cast both sides to the same types first.
    typed_keys = ", ".join(
        f"try_cast(`{key}` AS {df.schema[key].dataType.simpleString()})" for key in keys
    )
    key_hash = expr(f"hash({typed_keys})")
    joined = df.withColumn("_route", key_hash).join(
        lookup.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each group shuffles at most ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_row_per_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in the given sort order."""
    return top_n_per_group(df, [key], order_by, 1).drop("place")


def with_group_aggregates(
    df: DataFrame, group_by: Sequence[str], small_groups: bool, **aggs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Grouping columns must not be null.

    Set ``small_groups`` to use a window when no group exceeds ``MAX_WINDOW_ROWS``. Otherwise the groups are
    aggregated and joined back.
    """
    if small_groups:
        return df.withColumns(
            {
                name: agg.over(Window.partitionBy(*group_by))
                for name, agg in aggs.items()
            }
        )
    df = checkpointed(df)
    return join_skewed(
        df,
        df.groupBy(*group_by).agg(*[agg.alias(name) for name, agg in aggs.items()]),
        group_by,
    )


def with_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    small_groups: bool = False,
) -> DataFrame:
    """Add ``place`` (the 1-based row number within the group) and ``group_size``. Grouping columns must not be null.

    A window sorts an entire group in one task, so it is used only when ``small_groups`` is set. Otherwise range
    partitioning splits large groups, rows are numbered within each partition, and the window runs only over the
    per-partition counts.
    """
    if small_groups:
        window = Window.partitionBy(*group_by)
        row_number = F.row_number().over(window.orderBy(*order_by)).cast("bigint")
        return df.withColumns(
            {"place": row_number, "group_size": count("*").over(window)}
        )
    ordered = checkpointed(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {
                "_run": spark_partition_id(),
                "_row": monotonically_increasing_id(),
                "_all": lit(0),
            }
        )
    )
    group_window = Window.partitionBy("_all", *group_by)
    preceding_count = F.sum("_rows").over(group_window.orderBy("_run")) - col("_rows")
    partition_offsets = (
        ordered.groupBy("_all", *group_by, "_run")
        .agg(F.min("_row").alias("_first"), count("*").alias("_rows"))
        .select(
            *group_by,
            "_run",
            (preceding_count - col("_first") + 1).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    row_number = (col("_row") + col("_shift")).alias("place")
    return ordered.join(partition_offsets, [*group_by, "_run"]).select(
        *df.columns, row_number, "group_size"
    )


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of a non-null ``weight``. The sort order must have no ties.

    Rows are range-partitioned and summed with one window per partition. Only the partition totals are combined
    globally.
    """
    ordered = checkpointed(
        df.withColumn("_weight", weight.cast("bigint"))
        .repartitionByRange(*order_by)
        .withColumns({"_run": spark_partition_id(), "_all": lit(0)})
    )

    def sum_preceding(partition_col: str, *sort_cols: str) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("_weight").over(window) - col("_weight")

    partition_totals = ordered.groupBy("_all", "_run").agg(
        F.sum("_weight").alias("_weight")
    )
    partition_offsets = partition_totals.select(
        "_run", sum_preceding("_all", "_run").alias("_shift")
    )
    prefix_sum = (col("_shift") + sum_preceding("_run", *order_by)).alias("before")
    return ordered.join(broadcast(partition_offsets), "_run").select(
        *df.columns, prefix_sum
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a few small files across all cores for expensive per-row work. Larger inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < len(df._jdf.inputFiles()) < cores:
        return df
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(cores)
        if estimated_bytes < cores * _REPARTITION_BYTES_PER_CORE
        else df
    )


def repartition_by_key(df: DataFrame, *keys: Column | str, least: int = 1) -> DataFrame:
    """Repartition by key before a fan-out, using an explicit count so AQE does not coalesce the small partitions.

    ``least`` is the minimum partition count. Callers that know the fan-out size can set it so that each partition
    fits in memory.
    """
    return df.repartition(
        max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), least), *keys
    )
