"""Entity id expressions. Ids are normally Q plus digits, but stored data also contains local ids and placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_like,
    regexp_substr,
    substring,
    when,
)

NIL = "NIL"


def is_source_id(qid: Column | str) -> Column:
    """Check whether the entire id matches the knowledge source's format: Q followed by digits."""
    return regexp_like(qid, lit(r"\AQ[0-9]+\z"))


def id_number(qid: Column | str) -> Column:
    """Parse the numeric part of an id with up to 18 digits; return null for any other string."""
    return _extract_id_number(qid, r"\AQ[0-9]{1,18}\z")


def node_number(qid: Column | str) -> Column:
    """Like ``id_number``, but return null for leading zeros so that distinct ids never map to the same graph node."""
    return _extract_id_number(qid, r"\AQ[1-9][0-9]{0,17}\z")


def id_from_url(url: Column | str) -> Column:
    """Extract the trailing id from an entity URL, or return null if there is none."""
    return regexp_substr(url, lit(r"Q[0-9]+\z"))


def normalize_link(qid: Column | str) -> Column:
    """Normalize a mention's link so that all unlinked values (null, empty, NIL) become NIL."""
    return coalesce(nullif(qid, lit("")), lit(NIL))


def is_unlinked(qid: str) -> Column:
    """Check whether the named column is null, empty or NIL. The result is never null."""
    return col(qid).isNull() | col(qid).isin("", NIL)


def _extract_id_number(qid: Column | str, pattern: str) -> Column:
    # Cast only matching strings, because every failed try_cast incurs the cost of a thrown exception.
    return when(regexp_like(qid, lit(pattern)), substring(qid, 2, 18)).try_cast(
        "bigint"
    )
