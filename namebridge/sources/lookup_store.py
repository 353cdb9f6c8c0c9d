"""A table of entity links that supports point lookups by id without a full scan.

Rows are sorted by ``code``, a hash of their id, and partitioned by ``bucket``, a range of codes. An id's partition is
computed directly, so no other partition is listed. Within it, min/max statistics on small row groups and pages let
Parquet skip irrelevant data. The bucket count grows with the table, and a skewed id can span multiple files.
Id lists too long for filter pushdown are looked up in the file footers; see ``row_groups``.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from namebridge.operators.skew import join_skewed
from namebridge.scratch import lookup_table, measured
from namebridge.sources import folders, releases, row_groups
from namebridge.sources.listing import executors_can_access

ROWS_PER_BUCKET = 2_000_000
# Maximum number of ids pushed down as a Parquet filter, which lets the reader skip pages as well as row groups.
MAX_FILTER_IDS = 300
# Parquet prunes pages by each value of an IN list up to this length, but only by the min and max of a longer one.
_CODES_PER_LIST = 10

_CODE_BITS = 40
_SORT_COLUMNS = ("bucket", "code", "qid", "kind", "target")
_SCHEMA = "qid string, kind string, target string, occurrences bigint"
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.row.count.limit": 2000,
}


def write(links: DataFrame, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Publish ``links`` (qid, kind, target, occurrences) as the store's next release and return the row count."""
    spark = links.sparkSession
    links, metrics = measured(links)
    num_buckets = max(math.ceil(metrics["rows"] / rows_per_bucket), 1)

    def write_buckets(path: str) -> int:
        partitioned = links.withColumns(
            _bucketing_columns(num_buckets)
        ).repartitionByRange(num_buckets, *_SORT_COLUMNS)
        partitioned.sortWithinPartitions(*_SORT_COLUMNS).write.options(
            **_ROW_GROUP_OPTIONS
        ).partitionBy("bucket").parquet(path)
        return metrics["rows"]

    return releases.load(spark, folder).publish_next(
        {"links": write_buckets}, notes={"buckets": num_buckets}
    )["links"]


def load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all links from the store's latest release."""
    return releases.load(spark, folder).read("links", _SCHEMA).drop("bucket")


def fetch_by_ids(ids: DataFrame, folder: str) -> DataFrame:
    """Return each row whose ``qid`` is in ``ids`` exactly once. Unknown and null ids match nothing.

    Regardless of the number of ids, only row groups that may contain one are read. The exception is a long id list on
    a file system that executors cannot access through ``pyarrow.fs``, which falls back to a join with whole buckets.
    """
    spark = ids.sparkSession
    release = releases.load(spark, folder)
    root = folders.qualify_path(spark, *release.paths("links"))
    bucketed_ids = (
        ids.select("qid")
        .dropna()
        .distinct()
        .withColumns(_bucketing_columns(release.notes["buckets"]))
    )
    lookup_keys, metrics = measured(bucketed_ids, buckets=collect_set("bucket"))
    if metrics["rows"] > MAX_FILTER_IDS:
        if executors_can_access(spark, [root]):
            keys_with_folder = lookup_keys.withColumn(
                "folder", concat(lit(f"{root}/bucket="), "bucket")
            )
            return row_groups.read(
                row_groups.locate(keys_with_folder, "code"), "qid", _SCHEMA
            )
        rows = release.read("links", f"{_SCHEMA}, bucket int").filter(
            col("bucket").isin(metrics["buckets"])
        )
        return join_skewed(
            rows.drop("bucket"), lookup_table(lookup_keys)[0], "qid", "left_semi"
        )
    paths = [
        path
        for bucket in metrics["buckets"]
        if folders.exists(spark, path := f"{root}/bucket={bucket}")
    ]
    rows = spark.read.schema(f"{_SCHEMA}, code bigint").parquet(*paths)
    key_rows = lookup_keys.collect()
    code_filters = [
        col("code").isin(*codes)
        for codes in batched((row.code for row in key_rows), _CODES_PER_LIST)
    ]
    return rows.filter(
        reduce(or_, code_filters, lit(False))
        & col("qid").isin([row.qid for row in key_rows])
    ).drop("code")


def _bucketing_columns(num_buckets: int) -> dict[str, Column]:
    code = shiftrightunsigned(xxhash64("qid"), 64 - _CODE_BITS)
    return {
        "code": code,
        "bucket": shiftright(code * num_buckets, _CODE_BITS).cast("int"),
    }
