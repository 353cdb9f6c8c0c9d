"""Parsers for TSV files without headers or quoting. Malformed lines are rejected without affecting other lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_replace,
    split,
)

from namebridge.functions.text import NON_WHITESPACE_PATTERN
from namebridge.operators.skew import repartition_if_small
from namebridge.sources.raw_files import ParseResult, file_metadata_columns

_MENTION_LINE_PATTERN = r"\A[^\t]*\t[0-9]{1,9}\t[0-9]{1,9}\t[^\t]*\t[^\t]*\z"
_INTEGER_PATTERN = r"[ \r]*+-?(?:0|[1-9][0-9]*+)[ \r]*+"
_ADJACENCY_LINE_PATTERN = rf"\A[0-9]{{1,18}}\t[ \r]*\[(?:{_INTEGER_PATTERN}(?:,{_INTEGER_PATTERN})*+|[ \r]*)\][ \r]*\t[^\t]*\z"


def parse_mention_tsv(files: DataFrame) -> ParseResult:
    """Parse legacy per-page mention files with name, start, end, type and id fields. Empty fields become null."""
    lines = split_into_lines(files).withColumn(
        "line", regexp_replace("line", r"\r\z", "")
    )
    is_valid = col("line").rlike(_MENTION_LINE_PATTERN)
    parsed_df = lines.filter(is_valid).select(
        *file_metadata_columns(files),
        _get_field(0).alias("entity_name"),
        _get_field(1).try_cast("int").alias("span_start"),
        _get_field(2).try_cast("int").alias("span_end"),
        _get_field(3).alias("entity_type"),
        _get_field(4).alias("wikipedia"),
    )
    return ParseResult(parsed_df, _get_rejected_lines(lines, is_valid))


def parse_adjacency_lines(lines: DataFrame) -> ParseResult:
    """Parse link file lines containing a numeric id (``head``), a JSON array of numeric ids (``tails``) and counts."""
    lines = lines.withColumn("tails", from_json(_get_field(1), "array<bigint>"))
    is_valid = col("line").rlike(_ADJACENCY_LINE_PATTERN) & col("tails").isNotNull()
    parsed_df = lines.filter(is_valid).select(
        "file_name", "line_no", _get_field(0).try_cast("bigint").alias("head"), "tails"
    )
    return ParseResult(parsed_df, _get_rejected_lines(lines, is_valid))


def split_into_lines(files: DataFrame) -> DataFrame:
    """Split ``raw_files`` into one row per ``line``, with a 1-based ``line_no``."""
    lines = split(make_valid_utf8(col("content").cast("string")), "\n")
    numbered_lines = repartition_if_small(files).select(
        *file_metadata_columns(files), posexplode(lines).alias("line_no", "line")
    )
    return numbered_lines.withColumn("line_no", col("line_no") + 1)


def _get_field(index: int) -> Column:
    return nullif(get(split("line", "\t"), index), lit(""))


def _get_rejected_lines(lines: DataFrame, is_valid: Column) -> DataFrame:
    return lines.filter(~is_valid & col("line").rlike(NON_WHITESPACE_PATTERN)).select(
        "file_name", "line_no", "line"
    )
