"""Page operators: key generation, text cleaning, deduplication, sampling, sentence splitting and pattern mentions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    ltrim,
    regexp_extract,
    rtrim,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from namebridge.functions.bitmaps import bit_mask, has_bit, bitmap_word_index
from namebridge.functions.frames import union_by_name
from namebridge.functions.text import (
    WHITESPACE_PATTERN,
    NON_WHITESPACE_PATTERN,
    SENTENCE_END_PATTERN,
    find_all_matches,
    page_key,
    scrub,
)
from namebridge.operators.skew import (
    first_row_per_key,
    join_skewed,
    repartition_if_small,
)
from namebridge.operators.spans import explode_segments
from namebridge.scratch import checkpointed, lookup_table, measured
from namebridge.sources import file_notes, manifest
from namebridge.sources.manifest import POSITION_COLUMNS

# Pages with at least this many code points are not tagged.
MAX_PAGE_LENGTH = 1_000_000
_SKIP_REASONS = ("no_body", "too_long")

# URL and email patterns, and the surrounding punctuation to strip from a match.
_URL_PREFIX_PATTERN = r"(?i:https?://|www\.)"
_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_LEADING_PUNCTUATION = "(<["
_TRAILING_PUNCTUATION = ".,;:!?)>]"


class PendingPages(NamedTuple):
    """The ``slices`` of pages (page_key, text) still to be linked, and the ``skipped`` row count per skip reason."""

    slices: Iterator[DataFrame]
    skipped: dict[str, int]


def prepare_pages(doc_pages: DataFrame) -> DataFrame:
    """Add ``page_key``, the cleaned ``text`` and ``fault``, the reason a row cannot be tagged (null if valid)."""
    skip_reason = when(col("text").isNull(), "no_body").when(
        length("text") >= MAX_PAGE_LENGTH, "too_long"
    )
    return doc_pages.withColumns(
        {"page_key": page_key(), "text": scrub("body")}
    ).withColumn("fault", skip_reason)


def get_ready_pages(doc_pages: DataFrame) -> DataFrame:
    """Return the first-loaded valid row for each key, partitioned by ``page_key``."""
    valid_pages = (
        prepare_pages(doc_pages)
        .filter(length("text") < MAX_PAGE_LENGTH)
        .drop("body", "fault")
    )
    return first_row_per_key(valid_pages, "page_key", "page_id")


def get_ready_texts(doc_pages: DataFrame) -> DataFrame:
    """Return ``page_key`` and ``text`` of the ready pages, for work that does not need them partitioned by key.

    Invalid and duplicate rows are filtered out with a bitmap of their ids. This shuffles the texts only if the bitmap
    is too large to broadcast.
    """
    page_id = col("page_id")
    first_ids = (
        prepare_pages(doc_pages)
        .filter("fault IS NULL")
        .groupBy("page_key")
        .agg(F.min(page_id).alias("page_id"))
    )
    ids = union_by_name(
        doc_pages.select(page_id),
        first_ids.select(page_id, bit_mask(page_id).alias("ready")),
    )
    bits = (
        bit_or(bit_mask(page_id)).bitwiseXOR(zeroifnull(bit_or("ready"))).alias("_bits")
    )
    excluded_bitmap, _ = lookup_table(
        ids.groupBy(bitmap_word_index(page_id).alias("_word"))
        .agg(bits)
        .filter("_bits != 0")
    )
    is_excluded = (bitmap_word_index(page_id) == col("_word")) & has_bit(
        col("_bits"), page_id
    )
    return _get_page_texts(doc_pages.join(excluded_bitmap, is_excluded, "left_anti"))


def get_pending_pages(
    positioned_pages: DataFrame,
    processed: DataFrame,
    slice_characters: int,
    collections: Sequence[str] | None = None,
    sample_size: int | None = None,
    size_cache_dir: str | None = None,
) -> PendingPages:
    """Return the ready pages whose ``page_key`` is not in ``processed``, optionally filtered by collection or sampled.

    ``positioned_pages`` is ``doc_pages`` with its row position columns. The whole table is deduplicated first, so a
    partial run never mistakes a redelivered row for the original. This scans the texts once to get their lengths; all
    other steps use only keys and positions. If ``size_cache_dir`` is set, the lengths are cached there and later runs
    scan only new or replaced files.
    """
    is_requested = (
        lit(True) if collections is None else col("collection").isin(*collections)
    )
    page_sizes, skipped = _materialize_and_count_faults(
        _get_page_sizes(positioned_pages, "page_id", "collection"),
        is_requested,
        size_cache_dir,
    )
    if sample_size is None:
        page_sizes = page_sizes.withColumn("asked", is_requested)
    else:
        sampled_ids = _sample_page_ids(
            page_sizes.filter(is_requested), sample_size
        ).withColumn("asked", lit(True))
        page_sizes, skipped = _materialize_and_count_faults(
            page_sizes.join(sampled_ids, "page_id", "left"), col("asked")
        )
    valid_rows = page_sizes.filter("fault IS NULL")
    first_rows = valid_rows.groupBy("page_key").agg(
        F.min(struct("page_id", "asked", "size", *POSITION_COLUMNS)).alias("first")
    )
    pending = (
        first_rows.filter("first.asked")
        .join(processed.select("page_key"), "page_key", "left_anti")
        .select("first.*")
    )
    return PendingPages(
        map(
            _get_page_texts,
            manifest.slices(positioned_pages, pending, slice_characters, ["page_id"]),
        ),
        skipped,
    )


def get_pending_unordered_pages(
    positioned_pages: DataFrame,
    processed: DataFrame,
    slice_characters: int,
    size_cache_dir: str | None = None,
) -> PendingPages:
    """Return the pending pages for rows without a load order, keeping each key's valid row whose text sorts first.

    Only the texts of duplicate keys are shuffled for comparison. See also ``get_pending_pages``.
    """
    page_sizes, skipped = _materialize_and_count_faults(
        _get_page_sizes(positioned_pages), lit(True), size_cache_dir
    )
    valid_rows = page_sizes.filter("fault IS NULL")
    key_counts = valid_rows.groupBy("page_key").agg(
        count("*").alias("rows"),
        F.min(struct("size", *POSITION_COLUMNS)).alias("first"),
    )
    pending_keys = checkpointed(
        key_counts.join(processed.select("page_key"), "page_key", "left_anti")
    )
    pending = pending_keys.filter("rows = 1").select("first.*")

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_row_per_key(
            df.select("page_key", "text", *POSITION_COLUMNS),
            "page_key",
            "text",
            *POSITION_COLUMNS,
        )

    duplicates = join_skewed(
        valid_rows, pending_keys.filter("rows > 1"), "page_key", "left_semi"
    )
    duplicate_slices = manifest.slices(positioned_pages, duplicates, slice_characters)
    if deduped_slices := [
        checkpointed(deduplicate(prepare_pages(page_slice)))
        for page_slice in duplicate_slices
    ]:
        pending = pending.union(
            deduplicate(union_by_name(*deduped_slices)).select(
                length("text"), *POSITION_COLUMNS
            )
        )
    return PendingPages(
        map(
            _get_page_texts,
            manifest.slices(positioned_pages, pending, slice_characters),
        ),
        skipped,
    )


def classify_pages(doc_pages: DataFrame) -> DataFrame:
    """Label each row ``ready``, ``no_body``, ``too_long`` or ``repeat``. Only ready rows keep their text."""
    prepared = prepare_pages(doc_pages)
    first_ids = (
        prepared.filter(col("fault").isNull())
        .groupBy("page_key")
        .agg(F.min("page_id").alias("page_id"))
    )
    # Join on the unique page_id rather than page_key to avoid skew from heavily duplicated keys.
    return prepared.join(
        first_ids.select("page_id", lit("ready").alias("ready")), "page_id", "left"
    ).select(
        "page_id",
        "collection",
        "page_key",
        coalesce("fault", "ready", lit("repeat")).alias("status"),
        when(col("ready").isNotNull(), col("text")).alias("text"),
    )


def summarize_backlog(doc_pages: DataFrame, processed: DataFrame) -> DataFrame:
    """Count each collection's ready pages, those already ``processed`` (by page_key) and the characters left to link."""
    processed_keys = processed.select("page_key", lit(True).alias("is_done")).distinct()
    valid_pages = (
        prepare_pages(doc_pages)
        .filter(col("fault").isNull())
        .withColumn("characters", length("text"))
    )
    return (
        first_row_per_key(valid_pages, "page_key", "page_id")
        .join(processed_keys, "page_key", "left")
        .groupBy("collection")
        .agg(
            count("*").alias("ready"),
            count("is_done").alias("done"),
            F.sum(when(col("is_done"), 0).otherwise(col("characters"))).alias(
                "characters_left"
            ),
        )
    )


def sample_pages(doc_pages: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer. The sample depends only on the seed and the page ids."""
    return doc_pages.join(
        _sample_page_ids(doc_pages, size, seed), "page_id", "left_semi"
    )


def sentences(pages: DataFrame) -> DataFrame:
    """Split pages into sentences after the whitespace that follows ``.``, ``!`` or ``?``.

    Concatenating the sentences reproduces the text exactly.
    """
    segments = find_all_matches("text", rf"(?s)(?=.).*?(?:{SENTENCE_END_PATTERN}|\z)")
    return explode_segments(pages, "page_key", segments).select(
        "page_key",
        col("piece_no").alias("sentence_no"),
        (col("piece_end") - length("piece")).alias("span_start"),
        col("piece_end").alias("span_end"),
        col("piece").alias("sentence"),
    )


def extract_pattern_mentions(pages: DataFrame) -> DataFrame:
    """Extract whitespace-delimited email addresses and URLs, stripping surrounding punctuation."""
    # Split only before tokens that might be an email or URL, giving a few segments per page instead of one per word.
    candidate_boundary = (
        rf"(?<={WHITESPACE_PATTERN})(?=[(<\[]*+{_URL_PREFIX_PATTERN}|[^ \t\r\n@]*+@)"
    )
    segments = explode_segments(pages, "page_key", split("text", candidate_boundary))
    left_trimmed = ltrim("piece", lit(_LEADING_PUNCTUATION))
    candidates = segments.select(
        "page_key",
        (col("piece_end") - length(left_trimmed)).alias("span_start"),
        rtrim(
            regexp_extract(left_trimmed, rf"\A{NON_WHITESPACE_PATTERN}*", 0),
            lit(_TRAILING_PUNCTUATION),
        ).alias("entity_name"),
    )
    name = col("entity_name")
    entity_type = when(name.rlike(rf"(?s)\A{_URL_PREFIX_PATTERN}."), "URL").when(
        name.rlike(rf"\A{_EMAIL_PATTERN}\z"), "EMAIL"
    )
    return candidates.select(
        "page_key",
        "span_start",
        (col("span_start") + length(name)).alias("span_end"),
        "entity_name",
        entity_type.alias("entity_type"),
    ).filter(col("entity_type").isNotNull())


def _sample_page_ids(doc_pages: DataFrame, size: int, seed: int = 0) -> DataFrame:
    return (
        doc_pages.select("page_id")
        .orderBy(xxhash64(lit(seed), "page_id"), "page_id")
        .limit(size)
    )


def _get_page_sizes(
    positioned_pages: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    return prepare_pages(positioned_pages).select(
        *POSITION_COLUMNS,
        "page_key",
        "fault",
        length("text").alias("size"),
        *extra_columns,
    )


def _materialize_and_count_faults(
    page_sizes: DataFrame, count_filter: Column, cache_dir: str | None = None
) -> tuple[DataFrame, dict]:
    """Materialize the rows, in ``cache_dir`` if given, and count those matching ``count_filter`` by skip reason."""
    counts = {
        reason: count_if(count_filter & (col("fault") == reason))
        for reason in _SKIP_REASONS
    }
    materialized, stats = (
        file_notes.kept(page_sizes, cache_dir, **counts)
        if cache_dir
        else measured(page_sizes, **counts)
    )
    return materialized, {reason: stats[reason] for reason in _SKIP_REASONS}


def _get_page_texts(rows: DataFrame) -> DataFrame:
    return repartition_if_small(prepare_pages(rows).select("page_key", "text"))
