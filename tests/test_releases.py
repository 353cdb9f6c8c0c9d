"""Tests for multi-table releases: partial failures, previous releases, reruns and history."""

from functools import partial

import pytest
from pyspark.sql.functions import assert_true, length, struct, to_json
from namebridge.sources import releases
from namebridge.sources.sinks import write_table
from namebridge.sources.stores import load_index, load_kb
from tests.support import rows_of, table


def with_injected_failure(df):
    return df.filter(assert_true(length(to_json(struct("*"))) < 0, "stopped").isNull())


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(Exception, match="stopped"):
        write_table(with_injected_failure(spark.range(9)), f"{tmp_path}/table")
    assert spark.read.parquet(f"{tmp_path}/table").count() == 3 and [
        *tmp_path.iterdir()
    ] == [tmp_path / "table"]
    write_table(spark.range(5), f"{tmp_path}/table")
    (backup_path,) = tmp_path.glob("_replaced/table-*")
    assert [
        spark.read.parquet(str(path)).count()
        for path in (backup_path, tmp_path / "table")
    ] == [3, 5]


def test_releases_share_tables_and_reject_conflicting_publish(spark, tmp_path):
    def make_range_writer(*bounds):
        return partial(write_table, spark.range(*bounds))

    write_table(spark.range(2), f"{tmp_path}/a")
    releases.load(spark, str(tmp_path)).publish_next(
        {"a": make_range_writer(2, 3), "b": make_range_writer(1)}, kept=["a"]
    )
    first_release = releases.load(spark, str(tmp_path))
    first_release.publish_next({"b": make_range_writer(7, 8)}, kept=["a"])
    with pytest.raises(OSError, match="could not publish"):
        first_release.publish_next({"c": make_range_writer(9)})
    latest_release = releases.load(spark, str(tmp_path))
    assert [
        rows_of(latest_release.read(name, "id long")) for name in latest_release.tables
    ] == [[(0,), (1,), (2,)], [(7,)]]
    unused_folders = [
        {
            path[-1]
            for path in releases.find_unused_folders(spark, str(tmp_path), num_retained)
        }
        for num_retained in (2, 1)
    ]
    assert unused_folders == [{"c"}, {"b", "c"}]
    with pytest.raises(FileNotFoundError, match="no published table"):
        load_kb(spark, f"{tmp_path}/nowhere")
