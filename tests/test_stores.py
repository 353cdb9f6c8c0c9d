"""Tests for the mention store, lookup store, link distances and draft annotations, using hand-computed results."""

import json
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id
from namebridge.sources import lookup_store, row_groups
from namebridge.sources.schemas import EDGE_SCHEMA
from tests.support import files, rows_of, collect_scan_metrics, settings, table


def test_fetching_few_ids_scans_small_fraction_of_store(spark, tmp_path):
    qid_expr = "if(id % 3 = 0, 'hot', 'Q' || (id div 30)) AS qid"
    links_df = spark.range(1_500_000).selectExpr(
        qid_expr, "'page' AS kind", "md5(string(id)) AS target", "1L AS occurrences"
    )
    lookup_store.write(links_df, str(tmp_path), rows_per_bucket=50_000)

    def fetch_links(*ids):
        return lookup_store.fetch_by_ids(
            spark.createDataFrame(zip(ids), "qid string"), str(tmp_path)
        )

    small_result_df = fetch_links("Q7", "Q31415", "Q49999")
    files_read, rows_read = collect_scan_metrics(small_result_df, "target")
    assert (
        small_result_df.count() == 60
        and files_read <= 8
        and rows_read < 0.01 * 1_500_000
    )
    medium_result_df = fetch_links(*[f"Q{i}" for i in range(5, 50_000, 1000)])
    assert (
        medium_result_df.count() == 1000
        and collect_scan_metrics(medium_result_df, "target")[1] < 0.1 * 1_500_000
    )
    rows_per_file = [
        count
        for _, count in rows_of(fetch_links("hot").groupBy(input_file_name()).count())
    ]
    assert sum(rows_per_file) == 500_000 and max(rows_per_file) < 100_000
    assert fetch_links(*[f"Q{i}" for i in range(48_000, 52_000)]).count() == 2000 * 20


def test_bulk_fetch_prunes_row_groups_and_spreads_hot_key_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(lookup_store._ROW_GROUP_OPTIONS, "parquet.block.size", 4096)
    monkeypatch.setattr(row_groups, "read", Mock(wraps=row_groups.read))
    qid_expr = "if(id % 30 = 0, 'hot', 'Q' || (id div 30)) AS qid"
    links_df = spark.range(600_000).selectExpr(
        qid_expr, "'page' AS kind", "md5(string(id)) AS target", "id AS occurrences"
    )
    lookup_store.write(links_df, str(tmp_path), rows_per_bucket=50_000)
    ids = ["hot", "hot", None, "", *[f"Q{i}" for i in range(0, 21_000, 50)]]
    ids_df = spark.createDataFrame(zip(ids), "qid string")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = rows_of(
            lookup_store.fetch_by_ids(ids_df, str(tmp_path)).withColumn(
                "task", spark_partition_id()
            )
        )
    assert [row[:4] for row in actual] == rows_of(
        links_df.join(ids_df, "qid", "left_semi")
    )
    assert len({partition_id for qid, *_, partition_id in actual if qid == "hot"}) == 8
    row_groups_read = (
        row_groups.read.call_args.args[0].select("file", "row_group").distinct().count()
    )
    assert row_groups_read < 0.15 * sum(
        pq.read_metadata(path).num_row_groups for path in tmp_path.rglob("*.parquet")
    )


def test_bulk_fetch_handles_any_filesystem_and_missing_buckets(
    spark, tmp_path, address
):
    columns = (
        "'Q' || id AS qid",
        "'page' AS kind",
        "string(null) AS target",
        "id AS occurrences",
    )
    links_df = spark.range(6).selectExpr(*columns)
    store_path = address(tmp_path / "é +%41")
    ids_df = spark.range(2, 3 + lookup_store.MAX_FILTER_IDS).selectExpr(columns[0])
    lookup_store.write(links_df, store_path, rows_per_bucket=1)
    assert (
        rows_of(lookup_store.fetch_by_ids(ids_df, store_path)) == rows_of(links_df)[2:]
    )
    lookup_store.write(links_df.limit(0), store_path)
    assert rows_of(lookup_store.fetch_by_ids(ids_df, store_path)) == []
