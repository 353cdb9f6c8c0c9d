"""Readers for Parquet, well-formed CSV and database tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from namebridge.sources import folders
from namebridge.sources.csv_blocks import read_csv_files
from namebridge.sources.schemas import EDGE_SCHEMA, RELATION_FILE_HEADERS, TABLE_SCHEMAS

# A non-default null marker preserves quoted empty fields as empty strings; unquoted empty fields are still null.
_NULL_MARKER = "\uffffnull\ufffe" * 4
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "enforceSchema": False,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": _NULL_MARKER,
    "recursiveFileLookup": True,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the schema of the standard table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the standard table ``name`` from a folder of Parquet files or from a single file."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if folders.is_file(spark, path):
        # The file stream source only accepts a folder or a glob pattern.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV in the ``sinks.write_csv`` format. ``headers`` optionally maps column names to header names.

    All files must have the same header, and each is read by a single task; use ``csv_blocks`` for other cases.
    Raises ``ValueError`` if a column is missing.
    """
    target_schema = StructType.fromDDL(schema)
    df = spark.read.schema(target_schema).options(**_CSV_OPTIONS).csv(path)
    if not len(df._jdf.inputFiles()):
        return df
    source_columns = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    column_mapping = {
        field.name: (headers or {}).get(field.name, field.name)
        for field in target_schema
    }
    if missing := [
        name for name in column_mapping.values() if name not in source_columns
    ]:
        raise ValueError(f"the header of {path} lacks {', '.join(missing)}")
    # Spark names an unnamed first column (such as a row index) _c0, but validates it against the null marker.
    raw_schema = StructType(
        [
            StructField(_NULL_MARKER if name == "_c0" else name, StringType())
            for name in source_columns
        ]
    )
    raw_df = spark.read.schema(raw_schema).options(**_CSV_OPTIONS).csv(path)
    return raw_df.select(
        [
            raw_df[column_mapping[field.name]]
            .try_cast(field.dataType)
            .alias(field.name)
            for field in target_schema
        ]
    )


def read_relation_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a relation file, or all files under a folder, as ``relation_rows``. Column order may vary between files.

    Missing columns are filled with nulls, except for the required id column, whose absence raises an error.
    """
    paths = [path] if isinstance(path, str) else path
    optional_columns = RELATION_FILE_HEADERS.keys() - {"qid"}
    return read_csv_files(
        spark,
        paths,
        TABLE_SCHEMAS["relation_rows"],
        RELATION_FILE_HEADERS,
        optional_columns,
    )


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read an edge list with head, type and tail columns from a CSV file of any size or a folder of CSV files."""
    return read_csv_files(spark, [path], EDGE_SCHEMA)


@dataclass(frozen=True)
class TableCatalog:
    """A catalog of the standard tables, stored in one folder as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self._path(name), name)

    def stream(self, name: str) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        return stream_table(self.spark, self._path(name), name)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
