"""Normalize document collections with different column names and key types into a single pages table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from namebridge.functions.frames import union_by_name
from namebridge.functions.text import page_key

# ID of the release file excluded from the email corpus.
EXCLUDED_RELEASE_FILE = 1000


@dataclass(frozen=True)
class SourceLayout:
    """Column mapping from a source to the page schema. If ``collection`` is unset, the source name is used."""

    doc_id: str
    body: str
    pg: str | None = None
    collection: str | None = None


STANDARD_LAYOUTS = {
    "doc_pages": SourceLayout(
        doc_id="doc_id", body="body", pg="pg", collection="collection"
    ),
    "documents": SourceLayout(doc_id="doc_id", body="text", collection="source"),
    "conversations": SourceLayout(doc_id="conv_id", body="text", pg="turn"),
}


def union_sources(
    read_source: Callable[[str], DataFrame],
    sources: Sequence[str],
    layouts: Mapping[str, SourceLayout] = STANDARD_LAYOUTS,
) -> DataFrame:
    """Convert the named sources to the page schema and union them. ``read_source`` loads a source by name."""
    unknown_sources = [name for name in sources if name not in layouts]
    if unknown_sources or not sources:
        raise ValueError(
            f"sources must be some of {sorted(layouts)}, not {unknown_sources}"
        )
    return union_by_name(
        *[_to_page_schema(read_source(name), name, layouts[name]) for name in sources]
    )


def extract_email_corpus(
    pages: DataFrame, excluded_file_id: int = EXCLUDED_RELEASE_FILE
) -> DataFrame:
    """Return the emails from every release file except ``excluded_file_id``."""
    emails = pages.filter(
        (col("collection") == "emails") & (col("file_id") != excluded_file_id)
    )
    return emails.select(col("page_id").alias("id"), "file_id", "body")


def _to_page_schema(df: DataFrame, source_name: str, layout: SourceLayout) -> DataFrame:
    pages = df.select(
        lit(source_name).alias("origin"),
        (col(layout.collection) if layout.collection else lit(source_name)).alias(
            "collection"
        ),
        col(layout.doc_id).cast("string").alias("doc_id"),
        (col(layout.pg) if layout.pg else lit(None)).cast("bigint").alias("pg"),
        col(layout.body).alias("body"),
    )
    return pages.select(
        "origin", "collection", "doc_id", "pg", page_key().alias("page_key"), "body"
    )
