"""Tests that the skew helpers match standard Spark results and produce the expected physical plans."""

from contextlib import contextmanager

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, row_number, struct, when

from namebridge import scratch
from namebridge.operators.aliases import AliasIndex
from namebridge.operators.disambiguation import PageGraphs
from namebridge.operators.skew import (
    MAX_WINDOW_ROWS,
    join_skewed,
    with_row_numbers,
    top_n_per_group,
)
from tests.support import rows_of, table

TINY_PARTITION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    return spark.range(30_000).select(
        key.alias("key"), md5(col("id").cast("string")).alias("value")
    )


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_skewed_splits_hot_key_between_aggregations(spark, skewed, capsys, how):
    lookup_df = skewed.filter("key < 400").groupBy("key").count()
    # Reference every column, since Spark optimizes away a left join whose columns are unused.
    all_columns_agg = F.max(struct("*"))
    with settings(spark, TINY_PARTITION_CONF):
        result_df = (
            join_skewed(skewed, lookup_df, "key", how)
            .groupBy("key")
            .agg(all_columns_agg)
        )
        baseline_df = (
            skewed.join(lookup_df, "key", how).groupBy("key").agg(all_columns_agg)
        )
        assert "skew=true" in get_executed_plan(result_df, capsys)
        assert "skew=true" not in get_executed_plan(baseline_df, capsys)
        assert sorted(result_df.collect()) == sorted(baseline_df.collect())


def test_join_skewed_matches_int_and_bigint_keys(spark):
    int_df = spark.createDataFrame([(1,)], "key int")
    bigint_df = spark.createDataFrame([(1,), (1 << 40,)], "key bigint")
    assert (
        join_skewed(int_df, bigint_df, "key").count()
        == join_skewed(bigint_df, int_df, "key").count()
        == 1
    )


def test_with_row_numbers_matches_window_function(spark, skewed):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*", row_number().over(window.orderBy("value")), count("*").over(window)
    )
    with settings(spark, TINY_PARTITION_CONF):
        assert rows_of(with_row_numbers(skewed, ["key"], ["value"])) == rows_of(
            expected_df
        )


def test_top_n_per_group_applies_limit_before_shuffle(skewed, capsys):
    assert "row_number(), 2, Partial" in get_executed_plan(
        top_n_per_group(skewed, ["key"], ["value"], 2), capsys
    )


@pytest.mark.parametrize(
    ("most_bytes", "join"), [(100_000, "BroadcastHashJoin"), (50_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, skewed, capsys, monkeypatch, most_bytes, join
):
    monkeypatch.setattr(scratch, "MOST_BROADCAST_BYTES", most_bytes)
    nested_df = spark.range(100).selectExpr(
        "id AS key", "array_repeat(struct(repeat('x', 100) AS text), 5) AS texts"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        lookup_df, _ = scratch.lookup_table(nested_df)
        assert join in get_executed_plan(join_skewed(skewed, lookup_df, "key"), capsys)


def test_candidates_exceeding_window_limit_are_numbered_and_resolved(spark):
    num_candidates = MAX_WINDOW_ROWS + 1
    kb_df = spark.range(1, num_candidates + 1).selectExpr(
        "-id AS alias_id", "concat('Q', id) AS qid", "'Ana' AS label"
    )
    extra_aliases_df = spark.createDataFrame([(1, "Q7", "Bo"), (2, "Q8", "Bo")])
    index = AliasIndex.of(kb_df, kb_df.union(extra_aliases_df))
    assert not index.few_candidates
    first_and_last_df = index.numbered().filter(
        f"entity_name = 'Ana' AND candidate_no IN (1, {num_candidates})"
    )
    assert rows_of(first_and_last_df, "candidate_no", "qid") == [
        (1, f"Q{num_candidates}"),
        (num_candidates, "Q1"),
    ]

    edges_df = kb_df.selectExpr("qid AS head", "'P27' AS type", "'Q99999' AS tail")
    graphs = PageGraphs(
        table(spark, "mentions", "page_key entity_name", [("p", "Ana"), ("p", "Bo")]),
        index,
        edges_df,
    )
    assert rows_of(graphs.choose(graphs.target_scores())) == [
        ("p", "Ana", f"Q{num_candidates}", 2),
        ("p", "Bo", "Q7", num_candidates),
    ]
