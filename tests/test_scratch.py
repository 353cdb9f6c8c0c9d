"""Tests that intermediate results use the shared directory, never node-local storage on a cluster."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from namebridge.scratch import measured, get_shared_dir, new_work_dir


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_work_dir(spark, "trial")
    second_dir = new_work_dir(spark, "trial")
    assert first_dir != second_dir
    assert Path(first_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_shared_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


@pytest.mark.parametrize("step", [1, 2], ids=["checkpoint", "table"])
def test_measured_evaluates_input_once(spark, step):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    df, metrics = measured(
        spark.range(10).mapInArrow(count_rows, "id bigint"), step, largest=F.max("id")
    )
    assert (df.count(), df.count(), rows_processed.value, metrics) == (
        10,
        10,
        10,
        {"rows": 10, "largest": 9},
    )
