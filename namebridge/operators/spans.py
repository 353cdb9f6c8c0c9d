"""Text segmentation with character offsets, and resolution of overlapping spans."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    length,
    lit,
    ltrim,
    posexplode,
    when,
)

from namebridge.functions.text import (
    WHITESPACE_PATTERN,
    NON_WHITESPACE_PATTERN,
    WORD_PATTERN,
    find_all_matches,
)
from namebridge.session import register_pickle_by_value

register_pickle_by_value(__name__)


def explode_segments(texts: DataFrame, key: str, segments: Column) -> DataFrame:
    """Explode ``segments`` into one row per ``piece``, with a 1-based ``piece_no`` and the end offset ``piece_end``.

    ``segments`` must cover each text without gaps, and ``key`` must uniquely identify a text so that the running sum
    of lengths never spans multiple input rows. This requires a shuffle unless ``texts`` is partitioned by the key.
    """
    window = (
        Window.partitionBy(key)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    exploded = texts.select(key, posexplode(segments).alias("at", "piece"))
    end_offset = F.sum(length("piece")).over(window).cast("int")
    return exploded.select(
        key, (col("at") + 1).alias("piece_no"), "piece", end_offset.alias("piece_end")
    )


def tokenize(texts: DataFrame, key: str, text_col: str) -> DataFrame:
    """Return one numbered ``token`` with its offsets for each word and each other non-whitespace character.

    ``spaced`` holds the token with its leading whitespace.
    """
    segments = find_all_matches(
        text_col,
        rf"\G{WHITESPACE_PATTERN}*+(?:{WORD_PATTERN}|{NON_WHITESPACE_PATTERN})",
    )
    token = ltrim("piece", lit(" \t\r\n"))
    return explode_segments(texts, key, segments).select(
        key,
        col("piece_no").alias("token_no"),
        (col("piece_end") - length(token)).alias("span_start"),
        col("piece_end").alias("span_end"),
        token.alias("token"),
        col("piece").alias("spaced"),
    )


def keep_leftmost_longest(spans: DataFrame, key: str, *tie_breakers: str) -> DataFrame:
    """Greedily select non-overlapping spans in each text, preferring the earliest start and then the longest span.

    Window functions resolve nearly all spans: one that overlaps no earlier span is kept, and those starting inside
    it are dropped. The few that remain, later in a chain of overlaps, depend on which earlier spans were kept. Only
    these are streamed through Python, which tracks the end offset of the last kept span.
    """
    window = Window.partitionBy(key).orderBy(
        "span_start", desc("span_end"), *tie_breakers
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    no_prior_overlap = col("span_start") >= coalesce(
        F.max("span_end").over(preceding_window), lit(0)
    )
    flagged = spans.withColumn("_clear", no_prior_overlap)
    last_kept_end = F.max(when(col("_clear"), col("span_end"))).over(preceding_window)
    unresolved = flagged.withColumn(
        "_chained", ~col("_clear") & (col("span_start") >= last_kept_end)
    ).filter("_chained")
    ordered = unresolved.select(spans.columns).sortWithinPartitions(
        key, "span_start", desc("span_end"), *tie_breakers
    )
    resolved = ordered.mapInArrow(
        lambda batches: _drop_overlapping_spans(batches, key), spans.schema
    )
    return flagged.filter("_clear").select(spans.columns).union(resolved)


def _drop_overlapping_spans(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    current_text_id, last_kept_end = None, 0
    for batch in batches:
        keep_indices = []
        columns = (
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in (key, "span_start", "span_end")
        )
        for index, (text_id, start, end) in enumerate(zip(*columns)):
            if text_id != current_text_id or start >= last_kept_end:
                keep_indices.append(index)
                current_text_id, last_kept_end = text_id, end
        yield batch.take(pa.array(keep_indices, pa.int64()))
