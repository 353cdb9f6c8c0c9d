"""Text column expressions. All offsets are zero-based, end-exclusive and measured in code points."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    floor,
    initcap,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    trim,
    when,
)

from namebridge.session import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_PATTERN = r"[\p{L}\p{N}]+"
WHITESPACE_CHARS = " \t\r\n"
WHITESPACE_PATTERN = f"[{WHITESPACE_CHARS}]"
NON_WHITESPACE_PATTERN = f"[^{WHITESPACE_CHARS}]"
SENTENCE_TERMINATORS = ".!?"
SENTENCE_END_PATTERN = f"[{SENTENCE_TERMINATORS}]{WHITESPACE_PATTERN}+"
BLOCK_LENGTH = 2048

_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{Lt}"


def page_key(doc_id_col: str = "doc_id", page_col: str = "pg") -> Column:
    """Build the page key ``<doc_id>_<pg>``, using the string ``None`` for a null page number."""
    return concat(
        col(doc_id_col), lit("_"), coalesce(col(page_col).cast("string"), lit("None"))
    )


def scrub(body: Column | str) -> Column:
    """Replace each escaped newline (a backslash followed by n) with a space, preserving actual newlines."""
    return replace(body, lit("\\n"), lit(" "))


def find_all_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of a regex in order of occurrence."""
    return regexp_extract_all(text, lit(pattern), 0)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words, keeping duplicates."""
    return transform(find_all_matches(text, WORD_PATTERN), lambda word: lower(word))


def extract_span(text: Column | str, start: Column, end: Column) -> Column:
    """Return the substring between two offsets, or null if the span is empty or out of bounds."""
    return when(
        (start >= 0) & (start < end) & (end <= length(text)),
        substring(text, start + 1, end - start),
    )


def blocks(text: Column | str) -> Column:
    """Split text into blocks of up to ``BLOCK_LENGTH`` characters to speed up repeated span lookups.

    ``substring`` and ``length`` scan the string from the beginning on every call.
    """
    return find_all_matches(text, f"(?s).{{1,{BLOCK_LENGTH}}}")


def offset_to_block(offset: Column) -> Column:
    """Return the zero-based index of the block containing an offset."""
    return floor(offset / BLOCK_LENGTH).cast("int")


def extract_span_from_blocks(blocks_col: str, start: Column, end: Column) -> Column:
    """Return the substring between two valid offsets, reading only the blocks that overlap the span."""
    span_blocks = F.slice(
        blocks_col,
        offset_to_block(start) + 1,
        offset_to_block(end - 1) - offset_to_block(start) + 1,
    )
    return substring(array_join(span_blocks, ""), start % BLOCK_LENGTH + 1, end - start)


def title_case(text: Column | str) -> Column:
    """Capitalize every run of cased letters, so ``O'KAL-DOR`` becomes ``O'Kal-Dor``.

    ``initcap`` alone treats only spaces as word boundaries.
    """
    runs = find_all_matches(text, f"[{_CASED_CHARS}]+|[^{_CASED_CHARS}]+")
    return array_join(transform(runs, lambda run: initcap(run)), "")


def _normalize_nfd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFD")


def fold(text: Column | str) -> Column:
    """Lowercase text, strip accents, and collapse and trim whitespace.

    Spark has no built-in Unicode normalization, so that step uses an Arrow kernel.
    """
    unaccented = regexp_replace(
        arrow_udf(_normalize_nfd, "string")(text), r"\p{Mn}", ""
    )
    return trim(regexp_replace(lower(unaccented), f"{WHITESPACE_PATTERN}+", " "))
