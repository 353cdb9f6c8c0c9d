"""Spark session and table fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from namebridge.session import build_session
from tests.odd_rows import copy_with_edge_case_rows

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.buffer.pageSize": "2m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.hadoop.fs.viewfs.mounttable.tests.link./mounted": tmp_path_factory.getbasetemp().as_uri(),
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory) -> Path:
    """Return a folder containing the smallest standard tables, with edge-case rows added to each."""
    return copy_with_edge_case_rows(
        data_root / "sf0.001", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(params=["open to tasks", "open to Spark only"])
def address(request, tmp_path_factory):
    """Return a function that formats a temp path as a local path or as a ViewFS URI only Spark readers can resolve."""
    if request.param == "open to tasks":
        return str
    return (
        lambda path: f"viewfs://tests/mounted/{path.relative_to(tmp_path_factory.getbasetemp())}"
    )
