"""Writers that return the number of rows written, counted during the write.

Existing output is replaced only after the new output is complete, and is then kept in a sibling ``_replaced`` folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from namebridge.sources import folders

_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
}


def write_table(rows: DataFrame, path: str) -> int:
    """Write Parquet, overwriting any previous output."""
    return _overwrite(rows, path, "parquet")


def write_csv(
    rows: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> int:
    """Write UTF-8 CSV with a header, overwriting any previous output. Whitespace and empty strings are preserved."""
    return _overwrite(_apply_headers(rows, headers or {}), path, "csv")


def write_json(rows: DataFrame, path: str) -> int:
    """Write JSON Lines, overwriting any previous output."""
    return _overwrite(rows, path, "json")


def append(rows: DataFrame, path: str, file_format: str = "parquet") -> int:
    """Append files to a folder, publishing each file atomically.

    Spark's built-in append mode shares one temporary folder between runs, so it would commit the partial output of
    a killed run together with the rows from the retry.
    """
    spark = rows.sparkSession
    with folders.staging(spark, path) as staging_path:
        row_count = _write_and_count(rows, staging_path, file_format)
        for name in folders.list_names(spark, staging_path):
            if name.startswith("part-"):
                folders.publish(spark, f"{staging_path}/{name}", f"{path}/{name}")
    return row_count


def append_csv_groups(
    rows: DataFrame, path: str, group_col: str, headers: Mapping[str, str]
) -> int:
    """Append CSV files under ``<path>/<value of group_col>``, publishing each group's new rows atomically."""
    spark = rows.sparkSession
    run_id = f"run-{uuid.uuid4().hex}"
    with folders.staging(spark, path) as staging_path:
        row_count = _write_and_count(
            _apply_headers(rows.withColumn("group", col(group_col)), headers),
            staging_path,
            "csv",
            partitionBy="group",
        )
        for name in folders.list_names(spark, staging_path):
            if name.startswith("group="):
                # Readers skip names that start with a dot or an underscore, so those keep their partition prefix.
                folder = (
                    name
                    if name.startswith(("group=.", "group=_"))
                    else name.removeprefix("group=")
                )
                folders.publish(
                    spark, f"{staging_path}/{name}", f"{path}/{folder}/{run_id}"
                )
    return row_count


def _apply_headers(rows: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    return rows.toDF(*[headers.get(name, name) for name in rows.columns])


def _overwrite(rows: DataFrame, path: str, file_format: str) -> int:
    spark = rows.sparkSession
    existing_names = folders.list_names(spark, path)
    if not existing_names:
        return _write_and_count(rows, path, file_format, mode="append")
    # Only overwrite previous Spark output, so a mistyped output path cannot move unrelated files.
    unexpected_names = [
        name
        for name in existing_names
        if not name.lstrip(".").startswith(("part-", "_SUCCESS", "_temporary"))
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]!r}, so it is not an earlier output and is not replaced"
        )
    if folders.contains_input_files(path, rows):
        raise FileExistsError(
            f"{path} holds the input of what was to be written there, so it is not replaced"
        )
    parent, _, name = folders.qualify_path(spark, path).rpartition("/")
    with folders.staging(spark, parent) as staging_path:
        row_count = _write_and_count(rows, staging_path, file_format)
        folders.publish(spark, path, f"{parent}/_replaced/{name}-{uuid.uuid4().hex}")
        folders.publish(spark, staging_path, path)
    return row_count


def _write_and_count(
    rows: DataFrame, path: str, file_format: str, **options: str
) -> int:
    observation = Observation()
    rows.observe(observation, count("*").alias("rows")).write.save(
        path, file_format, **options, **_WRITE_OPTIONS[file_format]
    )
    return observation.get["rows"]
