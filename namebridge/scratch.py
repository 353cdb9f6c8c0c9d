"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, floor, lit, log2
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# A checkpoint inherits its plan's size estimate, and every join multiplies estimates. In a loop, the estimate
# grows until planning stalls, so every other iteration is written to Parquet to reset it to the actual size.
_STEPS_PER_TABLE = 2

# Maximum size of a broadcast lookup table.
MOST_BROADCAST_BYTES = 64 << 20
_BYTES_PER_FIELD = 16


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="namebridge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def measured(
    rows: DataFrame, step: int = 1, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``checkpointed``, but also return the row count (``rows``) and any ``aggregates`` from the same pass.

    Iterative callers pass their 1-based iteration number as ``step``.
    """
    observation = Observation()
    metrics = [
        expr.alias(name) for name, expr in ({"rows": count("*")} | aggregates).items()
    ]
    observed = rows.observe(observation, *metrics)
    if step % _STEPS_PER_TABLE:
        return checkpointed(observed), observation.get
    path = new_work_dir(rows.sparkSession, "step")
    observed.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get


def lookup_table(
    rows: DataFrame, step: int = 1, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a lookup table with ``measured`` and add a broadcast hint if it is small enough.

    Spark only knows the size of a computed table after shuffling both sides of the join, so the size is estimated
    up front. A table within ``MOST_BROADCAST_BYTES`` is broadcast to avoid shuffling the other side, and a larger
    one falls back to a shuffle join. The ``broadcast`` metric records whether the hint was added.
    """
    table, metrics = measured(
        rows, step, bytes=_estimate_total_bytes(rows), **aggregates
    )
    broadcast_enabled = not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    should_broadcast = (
        broadcast_enabled and (metrics["bytes"] or 0) <= MOST_BROADCAST_BYTES
    )
    return (broadcast(table) if should_broadcast else table), metrics | {
        "broadcast": should_broadcast
    }


def split_lookup_table(rows: DataFrame, weight: Column) -> tuple[DataFrame, DataFrame]:
    """Split a table too large to broadcast into a ``lookup_table`` of its highest-weight rows and the remainder.

    ``weight`` is a row's shuffle cost and must be at least 1. Rows of equal weight stay together, and the lookup
    table is capped at a quarter of ``MOST_BROADCAST_BYTES``.
    """
    weight_bucket = floor(log2(weight))
    remaining_bytes = MOST_BROADCAST_BYTES // 4
    is_hot = lit(False)
    for bucket, size in sorted(
        rows.groupBy(weight_bucket).agg(_estimate_total_bytes(rows)).collect(),
        reverse=True,
    ):
        remaining_bytes -= size
        if remaining_bytes >= 0:
            is_hot = weight_bucket >= bucket
    return lookup_table(rows.filter(is_hot))[0], rows.filter(~is_hot)


def _estimate_total_bytes(rows: DataFrame) -> Column:
    return F.sum(
        F.expr(
            " + ".join(
                _estimate_bytes_sql(f"`{field.name}`", field.dataType)
                for field in rows.schema
            )
        )
    )


def _estimate_bytes_sql(expr: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's size in a broadcast table, erring on the high side."""
    if isinstance(kind, StructType):
        return " + ".join(
            _estimate_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in kind
        )
    if isinstance(kind, ArrayType):
        size_sql = f"aggregate({expr}, 0L, (total, item) -> total + {_estimate_bytes_sql('item', kind.elementType)})"
    else:
        size_sql = (
            f"octet_length({expr})"
            if isinstance(kind, (StringType, BinaryType))
            else "0"
        )
    return f"{_BYTES_PER_FIELD}L + coalesce({size_sql}, 0)"
