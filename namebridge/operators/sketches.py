"""Approximate aggregations using fixed-size sketches, for long-tailed data with too many names to count exactly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from namebridge.functions.ids import is_unlinked

# 2**14 registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
_REACH_METRICS = ("pages", "names", "entities")
REACH_SUMMARY_SCHEMA = "collection string, pages binary, names binary, entities binary"

_NUM_NAME_SHARDS = 64


def reach_summaries(mentions: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of each collection's pages, names and linked entities."""
    # Hash the values first because the sketch would ignore empty strings.
    hashes = (
        xxhash64("page_key"),
        xxhash64("entity_name"),
        when(~is_unlinked("qid"), xxhash64("qid")),
    )
    sketches = [
        hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias(name)
        for name, value in zip(_REACH_METRICS, hashes)
    ]
    return mentions.groupBy("collection").agg(*sketches)


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts per collection and overall (null collection) from the sketches of any number of runs."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _REACH_METRICS
    ]
    overall = summaries.agg(*estimates).fillna(0)
    return (
        summaries.groupBy("collection")
        .agg(*estimates)
        .unionByName(overall, allowMissingColumns=True)
    )


def estimate_frequent_names(
    mentions: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Return every name in at least a ``min_support`` fraction of rows, overcounted by less than half that fraction.

    Frequent-items sketches are built map-side, so only sketches are shuffled. A sketch with M counters overcounts by
    at most 3.5/M of its rows. Names are sharded by hash so that no single task merges all sketches.
    """
    top_k = math.ceil(2 / min_support)
    num_counters = 1 << math.ceil(math.log2(3.5 * top_k))
    top_names = call_function(
        "approx_top_k", col("entity_name"), lit(top_k), lit(num_counters)
    )
    shard = pmod(F.hash("entity_name"), _NUM_NAME_SHARDS)
    per_shard = mentions.groupBy(shard).agg(
        top_names.alias("top"), count("*").alias("rows")
    )
    merged = per_shard.agg(
        flatten(collect_list("top")).alias("top"), F.sum("rows").alias("rows")
    )
    frequent = merged.select(inline("top"), "rows").filter(
        col("count") >= col("rows") * (0.99 * min_support)
    )
    return frequent.select(
        col("item").alias("entity_name"), col("count").alias("mentions")
    )
