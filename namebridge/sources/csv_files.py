"""Parse manually created CSV files whose encoding and column layout vary by file.

Spark's CSV source assumes one encoding and layout for all files, so these are parsed with column expressions instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    col,
    concat,
    decode,
    get,
    is_valid_utf8,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    transform,
    when,
)

from namebridge.operators.skew import repartition_if_small
from namebridge.scratch import checkpointed
from namebridge.sources.raw_files import (
    ParseResult,
    file_metadata_columns,
    read_files_in_order,
    reading_order_key,
)
from namebridge.sources.schemas import KB_FILE_HEADERS

# A quote is only special at the start of a field. An unterminated quoted field extends to the end of the file.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"

LIST_HEADERS = {
    "item": KB_FILE_HEADERS["qid"],
    "label": KB_FILE_HEADERS["label"],
    "description": KB_FILE_HEADERS["description"],
}


def parse_csv(
    files: DataFrame, headers: Mapping[str, str], required: Sequence[str] = ()
) -> ParseResult:
    """Parse each CSV record into a row with ``encoding``, ``record_no`` and a string column per entry in ``headers``.

    ``headers`` maps output columns to header names. A file is decoded as UTF-8 if fully valid, otherwise as Latin-1.
    Empty fields, missing fields and missing columns are null. Records with more fields than the header are rejected,
    as are all records in a file that is missing a ``required`` header.
    """
    metadata_columns = [*file_metadata_columns(files), "encoding"]
    as_utf8 = col("content").cast("string")
    is_utf8 = is_valid_utf8(as_utf8)
    text = when(is_utf8, regexp_replace(as_utf8, r"\A\uFEFF", "")).otherwise(
        decode("content", "ISO-8859-1")
    )
    decoded_files = (
        repartition_if_small(files)
        .withColumn("encoding", when(is_utf8, "utf-8").otherwise("latin-1"))
        .withColumn(
            "records",
            array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 1), ""),
        )
        .withColumn("header", _fields(get("records", 0)))
    )
    missing_header_checks = [~array_contains("header", header) for header in required]
    is_malformed = reduce(or_, missing_header_checks, size("fields") > size("header"))
    records = checkpointed(
        decoded_files.select(
            *metadata_columns,
            "header",
            posexplode_outer("records").alias("record_no", "record"),
        )
        .filter(col("record_no") > 0)
        .withColumn("fields", _fields(col("record")))
        .select(
            *metadata_columns,
            "record_no",
            when(is_malformed, col("record")).alias("faulty_record"),
            *[
                _get_field_by_header(header).alias(column)
                for column, header in headers.items()
            ],
        )
    )
    is_valid = col("faulty_record").isNull()
    return ParseResult(
        records.filter(is_valid).drop("faulty_record"),
        records.filter(~is_valid).select(
            "file_name", "record_no", col("faulty_record").alias("record")
        ),
    )


def parse_kb_files(files: DataFrame) -> ParseResult:
    """Parse entity and alias files into one typed table. Sitelink counts may be written as ``59`` or ``59.0``."""
    columns = ("qid", "label", "description", "sitelinks")
    rows, rejected = parse_csv(
        files, {column: KB_FILE_HEADERS[column] for column in columns}
    )
    sitelink_count = regexp_substr(
        "sitelinks", lit(r"\A[0-9]{1,9}(?=(?:\.0)?\z)")
    ).try_cast("int")
    return ParseResult(
        rows.withColumn("sitelinks", sitelink_count).select(
            "file_name", "encoding", *columns
        ),
        rejected,
    )


def read_list_files(
    spark: SparkSession, paths: Sequence[str], headers: Mapping[str, str] = LIST_HEADERS
) -> ParseResult:
    """Read CSV list files and assign ``row_id`` in read order so the first and last rows are well defined.

    The first entry in ``headers`` is the ID column, which is required in every file.
    """
    rows, rejected = parse_csv(
        read_files_in_order(spark, paths), headers, required=list(headers.values())[:1]
    )
    row_id = reading_order_key("file_no", "record_no").alias("row_id")
    return ParseResult(rows.select(row_id, "file_name", *headers), rejected)


def _fields(record: Column) -> Column:
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1),
        _unquote,
    )


def _unquote(field: Column) -> Column:
    quoted, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    unquoted = concat(replace(quoted, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def _get_field_by_header(header: str) -> Column:
    position = array_position("header", header).cast("int")
    return nullif(get("fields", position - 1), lit(""))
