"""Near-duplicate clustering with 64-bit SimHash fingerprints (Charikar, 2002) and an exact tiled Hamming search.

The Hamming distance between two fingerprints is at least the difference of their popcounts. The bound also holds for
the popcounts of each *segment* of the 64 bits, summed over the segments. Distinct fingerprints with the same segment
popcounts therefore form a *cell*, which is split into tiles of bounded size. Tile pairs whose popcounts differ by more
than the radius are pruned: a tile is only replicated to neighbouring cells. The remaining pairs are compared
exhaustively with XOR and popcount.

Larger inputs use more segments, which prunes more tile pairs without changing the result.
"""

import math
import re
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from namebridge.llm.frames import document_key, split_documents, stored
from namebridge.llm.hashing import xxh64_slices
from namebridge.operators.graph import connected_components
from namebridge.operators.skew import join_skewed, repartition_by_key
from namebridge.scratch import lookup_table, measured
from namebridge.session import register_pickle_by_value

register_pickle_by_value(__name__)

_HASH_SEED = 42
# Texts of any length are tokenized and counted in chunks of bounded size.
_WORD_CHUNK_PATTERN = re.compile(rb"(?s).{1,262144}\S*")
_WORDS_PER_BATCH = 1 << 13
# A cell id encodes one segment popcount per digit; at most twelve segments fit in a bigint.
_MAX_SEGMENTS = 12
# Below this many fingerprints per cell, shuffling a tile costs more than comparing it.
_MIN_CELL_SIZE = 512
_COMPARISONS_PER_STEP = 1 << 16


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each UTF-8 text's SimHash: the bits set in over half of its XXH64 shingle hashes, or 0 if it has no words.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with too few words forms one shorter shingle.
    """
    votes = np.zeros((len(texts), 64), np.int64)
    for chunks in _chunk_texts(texts, shingle_words):
        text_indices, word_counts, contents = zip(*chunks)
        content = b" ".join([*contents, b""])
        widths = np.minimum(word_counts, shingle_words)
        counts = word_counts - widths + 1
        starts = np.arange(counts.sum()) + np.repeat(
            np.cumsum(widths - 1) - (widths - 1), counts
        )
        spaces = np.append(
            -1, np.flatnonzero(np.frombuffer(content, np.uint8) == ord(" "))
        )
        hashes = xxh64_slices(
            content,
            spaces[starts] + 1,
            spaces[starts + np.repeat(widths, counts)],
            _HASH_SEED,
        )
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8)).reshape(-1, 64)
        for text_index, chunk_bits in zip(
            text_indices, np.split(bits, np.cumsum(counts))
        ):
            votes[text_index] += 2 * chunk_bits.sum(axis=0, dtype=np.int32) - len(
                chunk_bits
            )
    return np.packbits(votes > 0).view("<i8")


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 4096
) -> DataFrame:
    """Return ``doc_id``, the signed ``fingerprint`` and ``component_id`` for each row of ``documents``.

    Fingerprints within Hamming distance ``radius`` share an edge, and each connected component is identified by its
    smallest document id. Null texts and texts without words get fingerprint 0, which is matched like any other. Rows
    with null or duplicate ids are fingerprinted by their own text, which may have any length. Empty input returns no
    rows, and other columns are ignored.
    """
    components = _assign_components(documents, shingle_words, radius, tile_size)
    return components.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 4096
) -> DataFrame:
    """Return each distinct ``document_key`` as ``key``, with its ``find_near_duplicates`` component as ``cluster``.

    A cluster is identified by its smallest key, so null or duplicate ids neither split nor merge components.
    """
    return (
        _assign_components(documents, shingle_words, radius, tile_size)
        .selectExpr("key", "first AS cluster")
        .distinct()
    )


def drop_near_copies(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 4096
) -> DataFrame:
    """Deduplicate documents, keeping one full row with the smallest id from each ``find_near_duplicates`` component."""
    components = _assign_components(documents, shingle_words, radius, tile_size)
    key_counts = components.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    duplicate_keys = stored(
        key_counts.filter(~col("stays") | (col("count") > 1)), "near-copies"
    )
    _, unique_docs = split_documents(documents, duplicate_keys)
    if duplicate_keys.filter("stays").isEmpty():
        return unique_docs
    # Rows with the same id and text share a key, so these few rows are deduplicated separately.
    exact_duplicates, _ = split_documents(documents, duplicate_keys.filter("stays"))
    keyed = exact_duplicates.select(
        document_key().alias("key"), struct("*").alias("document")
    )
    return unique_docs.union(keyed.dropDuplicates(["key"]).select("document.*"))


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, num_segments: int, tile_size: int
) -> DataFrame:
    """Return edges (``head``, ``tail``) that span the components of distinct ``fingerprint`` values within the radius.

    Each tile emits at most one edge per fingerprint compared, which avoids quadratic output for large clusters.
    """
    bounds = [64 * segment // num_segments for segment in range(num_segments + 1)]
    radix = math.ceil(64 / num_segments) + 1
    popcounts = [
        bit_count(
            shiftrightunsigned(shiftleft("fingerprint", start), 64 - (stop - start))
        ).cast("bigint")
        for start, stop in pairwise(bounds)
    ]
    with_cell = fingerprints.select(
        "fingerprint",
        sum(count * radix**i for i, count in enumerate(popcounts)).alias("cell"),
    )
    cells, _ = lookup_table(
        with_cell.groupBy("cell").agg(ceil(F.count("*") / tile_size).alias("tiles"))
    )
    tiles = (
        join_skewed(with_cell, cells, "cell")
        .groupBy("cell", pmod(xxhash64("fingerprint"), "tiles").alias("slot"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    # In each tile pair, the lower tile is the probe side ("guest") and the higher is the build side ("host").
    # An offset that overflows a digit only adds a redundant comparison.
    offsets = sorted(
        {
            offset
            for offset in _neighbour_cell_offsets(num_segments, radius, radix)
            if offset >= 0
        }
    )
    replicated = tiles.select(
        struct("cell", "slot").alias("guest"),
        "members",
        expr(f"explode(array({', '.join(map(str, offsets))})) AS step"),
    ).withColumn("cell", col("guest.cell") + col("step"))
    tile_pairs = (
        join_skewed(replicated, cells, "cell")
        .withColumn("slot", explode(sequence(lit(0), col("tiles") - 1)))
        .filter(col("guest") <= struct("cell", "slot"))
        .select(
            struct("cell", "slot").alias("host"),
            "members",
            (col("guest") == col("host")).alias("at_home"),
        )
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["host"].to_pylist(), batch["members"])
        )
        for _, group in groupby(rows, itemgetter(0)):
            tile_iter = (
                members.values.to_numpy().view(np.uint64) for _, members in group
            )
            for heads, tails in _build_spanning_forest(
                next(tile_iter), tile_iter, radius
            ):
                if len(heads):
                    yield pa.record_batch(
                        {"head": heads.view(np.int64), "tail": tails.view(np.int64)}
                    )

    # Sort the build tile first and stream its probe tiles, so a task holds two tiles regardless of cell size.
    sorted_pairs = repartition_by_key(tile_pairs, "host").sortWithinPartitions(
        "host", desc("at_home")
    )
    return sorted_pairs.mapInArrow(compare_tiles, "head bigint, tail bigint")


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and its component's smallest key as ``first`` (null ids last)."""

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(compute_fingerprints(texts, shingle_words))

    content = col("text").cast("binary")
    fingerprinted = documents.select(
        document_key().alias("key"), fingerprint_udf(content).alias("fingerprint")
    )
    fingerprinted = stored(fingerprinted, "fingerprints")
    sort_key = struct(col("key.doc_id").isNull(), "key")
    distinct, metrics = measured(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    )
    edges = find_spanning_edges(
        distinct, radius, _choose_segment_count(metrics["rows"]), tile_size
    )
    components = connected_components(edges).select(
        col("node").alias("fingerprint"), "component"
    )
    members = distinct.join(components, "fingerprint", "left")
    members = stored(
        members.withColumn("component", coalesce("component", "fingerprint")),
        "components",
    )
    representatives = members.groupBy("component").agg(
        F.min("rank")["key"].alias("first")
    )
    assignments = join_skewed(members, representatives, "component").select(
        "fingerprint", "first"
    )
    return join_skewed(fingerprinted, assignments, "fingerprint")


def _chunk_texts(
    texts: pa.Array, shingle_words: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield batches of (text index, word count, space-joined words). Each shingle is contained in exactly one chunk."""
    batch, size = [], 0
    for text_index, text in enumerate(texts):
        content = text.as_py() or b""
        words = []
        is_first = True
        for chunk in _WORD_CHUNK_PATTERN.finditer(content):
            words += chunk[0].lower().split()
            if (
                len(words) >= shingle_words
                or words
                and is_first
                and chunk.end() == len(content)
            ):
                batch.append((text_index, len(words), b" ".join(words)))
                size = size + len(words)
                words = words[len(words) - shingle_words + 1 :]
                is_first = False
            if size >= _WORDS_PER_BATCH:
                yield batch
                batch, size = [], 0
    if batch:
        yield batch


def _choose_segment_count(num_fingerprints: int) -> int:
    """Return the largest segment count whose expected cell size is at least ``_MIN_CELL_SIZE``, falling back to 1."""

    def estimate_cell_size(num_segments: int) -> float:
        # Two random b-bit strings have the same popcount with probability of about 1 / sqrt(pi * b).
        return num_fingerprints * (math.pi * 64 / num_segments) ** (-num_segments / 2)

    return max(
        count
        for count in range(1, _MAX_SEGMENTS + 1)
        if count == 1 or estimate_cell_size(count) >= _MIN_CELL_SIZE
    )


def _neighbour_cell_offsets(num_digits: int, radius: int, radix: int) -> Iterator[int]:
    """Yield the offsets between cell ids whose digits are within L1 distance ``radius``."""
    if not num_digits:
        yield 0
        return
    for delta in range(-radius, radius + 1):
        yield from (
            delta + radix * rest
            for rest in _neighbour_cell_offsets(
                num_digits - 1, radius - abs(delta), radix
            )
        )


def _build_spanning_forest(
    build_tile: np.ndarray, probe_tiles: Iterator[np.ndarray], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edges from each matched probe fingerprint to a build fingerprint, then from build ones to their roots."""
    roots = np.arange(len(build_tile))
    _match_within_radius(build_tile, build_tile, roots, radius)
    for probe_tile in probe_tiles:
        matches = _match_within_radius(build_tile, probe_tile, roots, radius)
        yield probe_tile[matches >= 0], build_tile[matches[matches >= 0]]
    non_roots = np.flatnonzero(roots != np.arange(len(build_tile)))
    yield build_tile[non_roots], build_tile[roots[non_roots]]


def _match_within_radius(
    build_tile: np.ndarray, probe_tile: np.ndarray, roots: np.ndarray, radius: int
) -> np.ndarray:
    """Return, for each probe fingerprint, the index of a build fingerprint within the radius, or -1.

    Build fingerprints that match the same probe fingerprint are unioned in ``roots`` in place.
    """
    matches = np.full(len(probe_tile), -1)
    batch_size = max(_COMPARISONS_PER_STEP // len(build_tile), 1)
    for start in range(0, len(probe_tile), batch_size):
        hits = np.flatnonzero(
            np.bitwise_count(probe_tile[start : start + batch_size, None] ^ build_tile)
            <= radius
        )
        if len(hits):
            probe_indices, build_indices = np.divmod(hits, len(build_tile))
            matches[start + probe_indices] = build_indices
            _union_groups(roots, build_indices, matches[start + probe_indices])
    return matches


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets in place; ``roots`` maps every member to the smallest index in its set."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        lower, higher = np.sort([roots[left[unmerged]], roots[right[unmerged]]], axis=0)
        np.minimum.at(roots, higher, lower)
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed
