"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from namebridge.sources.schemas import TABLE_SCHEMAS

FIXED_TIMESTAMP = datetime(2024, 1, 1, tzinfo=timezone.utc)


def table(spark: SparkSession, name: str, columns: str, rows: list[tuple]) -> DataFrame:
    """Build a standard table from values for the given space-separated columns.

    A leading bigint column defaults to the 1-based row number. Other omitted columns are null.
    """
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    if schema[0].dataType.simpleString() == "bigint":
        records = [
            {schema[0].name: row_number} | record
            for row_number, record in enumerate(records, 1)
        ]
    return spark.createDataFrame(records, schema)


def files(
    spark: SparkSession, contents: dict[str, str | bytes], folder: str = "in"
) -> DataFrame:
    """Build a ``raw_files`` table from a mapping of file names to contents."""
    rows = [
        (
            f"{folder}/{name}",
            folder,
            name,
            content.encode() if isinstance(content, str) else content,
            FIXED_TIMESTAMP,
        )
        for name, content in contents.items()
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["raw_files"])


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def shuffled_columns(rows: DataFrame) -> set[tuple[str, str]]:
    """Return the (name, type) of every column shuffled anywhere in the physical plan."""
    return set().union(*get_shuffle_columns(rows))


def get_shuffle_columns(rows: DataFrame) -> list[set[tuple[str, str]]]:
    """Return the column (name, type) pairs of each shuffle in the physical plan. A reused exchange counts once."""
    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        nodes = _flatten_plan(rows.select("*")._jdf.queryExecution().executedPlan())
    schemas = [node.schema() for node in nodes if node.nodeName() == "Exchange"]
    return [
        {(field.name(), field.dataType().simpleString()) for field in schema.fields()}
        for schema in schemas
    ]


def collect_scan_metrics(rows: DataFrame, column: str) -> tuple[int, int]:
    """Run the query and return the total files and rows read by Parquet scans that include ``column``."""
    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = rows.select("*")
        df.collect()
    nodes = _flatten_plan(df._jdf.queryExecution().executedPlan())
    scans = [
        node
        for node in nodes
        if "Scan parquet" in node.nodeName() and column in node.schema().fieldNames()
    ]
    return tuple(
        sum(scan.metrics().apply(name).value() for scan in scans)
        for name in ("numFiles", "numOutputRows")
    )


def connect_duckdb(tables_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    connection = duckdb.connect()
    for path in tables_dir.glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return connection


def assert_matches_sql(df: DataFrame, tables_dir: Path, sql: str) -> int:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query, and return the row count."""
    with connect_duckdb(tables_dir) as connection:
        actual = connection.from_arrow(df.toArrow())
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert list(map(str, actual.types)) == list(map(str, expected.types))
        return assert_same_rows(actual.fetchall(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> int:
    """Assert that the rows match in any order, and return the row count. Floats use a 1e-9 relative tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)
    return len(actual)


def _flatten_plan(plan) -> list:
    children = plan.children()
    return [
        plan,
        *(
            node
            for i in range(children.size())
            for node in _flatten_plan(children.apply(i))
        ),
    ]


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(tuple(value.values()))
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    return (
        (0,)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return (
            got == wanted
            or len(got) == len(wanted)
            and all(map(_is_close, got, wanted))
        )
    return got == wanted
