"""Exact hard negative mining for contrastive training, using the threshold algorithm (Fagin, Lotem and Naor, 2003).

A hard negative has a different label from its anchor, and a score that is high but safely below that of a positive.
Positives and negatives are found by the same search: the top-k rows whose score falls within a range, or *window*.

Anchors are broadcast in size-bounded batches so that the search does not shuffle the vectors. Each task scans its
partition block by block, keeping a running top-k per window, and only those rows are shuffled and merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    forall,
    lit,
    size,
    struct,
)

from namebridge.llm.frames import search_in_batches
from namebridge.operators.skew import top_n_per_group
from namebridge.scratch import checkpointed
from namebridge.session import register_pickle_by_value

register_pickle_by_value(__name__)

_HITS_SCHEMA = "anchor_id bigint, window_id bigint, vec_id bigint, score bigint"
_MAX_SCORE = (1 << 63) - 1
_BLOCKS_PER_TASK = 16
# Entries read from each list in the first round of sorted access. The read size doubles after each threshold check.
_INITIAL_DEPTH = 8


class ScoreWindowTopK:
    """Tracks one anchor's top ``count`` rows in each score window, bounded by ``lows`` and ``highs``."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, count: int) -> None:
        self._lows = lows[:, None]
        self._highs = highs[:, None]
        self._count = count
        self.ids = self.scores = np.empty(0, np.int64)
        self.members = np.empty((len(lows), 0), bool)
        # ``bar`` is the score cutoff: the minimum over all windows of the k-th score, or the lower bound if not full.
        self.bar, self._top = lows.min(), highs.max()

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored rows into each window's top-k, ranking by descending score and then ascending id."""
        is_candidate = (scores >= self.bar) & (scores <= self._top)
        if not is_candidate.any():
            return
        ids = np.append(self.ids, ids[is_candidate])
        scores = np.append(self.scores, scores[is_candidate])
        order = np.lexsort((ids, -scores))
        ids, scores = ids[order], scores[order]
        in_window = (self._lows <= scores) & (scores <= self._highs)
        ranks = in_window.cumsum(axis=1)
        members = in_window & (ranks <= self._count)
        kth_scores = scores[np.argmax(ranks == self._count, axis=1)]
        self.bar = np.where(
            ranks[:, -1] >= self._count, kth_scores, self._lows[:, 0]
        ).min()
        in_top_k = members.any(axis=0)
        self.ids, self.scores, self.members = (
            ids[in_top_k],
            scores[in_top_k],
            members[:, in_top_k],
        )


class SortedListIndex:
    """An index over a block of integer vectors, with ascending and descending row lists for each dimension.

    Each anchor accesses the block in a different order, so the smallest dtypes are used to keep it in the CPU cache.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids = ids
        self._extents = np.abs(vectors).max(axis=0)
        self._vectors = vectors.astype(_smallest_int_dtype(self._extents.max()))
        ascending = np.argsort(self._vectors.T, axis=1, kind="stable").astype(
            _smallest_int_dtype(len(ids)), order="C"
        )
        self._lists = np.stack((ascending, ascending[:, ::-1]))

    def search(
        self, anchor: np.ndarray, eligible: np.ndarray, top_k: ScoreWindowTopK
    ) -> int:
        """Update ``top_k`` with every eligible row that could qualify, and return the number of rows scored.

        Each list is read in descending order if the anchor's component is positive, and ascending otherwise. A row is
        scored when first seen. An unseen row scores at most the *threshold*, the score of the last values read. It
        could still win a tie, so the search stops only when the threshold is strictly below the cutoff ``top_k.bar``.
        """
        dimensions = np.flatnonzero(anchor) if anchor.any() else np.zeros(1, np.intp)
        directions = (anchor[dimensions] > 0).astype(np.intp)
        weights = anchor.astype(
            _smallest_int_dtype(
                max(np.abs(anchor) @ self._extents, np.abs(anchor).max())
            )
        )
        pending = eligible.copy()
        seen = np.zeros_like(eligible)
        depth = 0
        num_scored = 0
        while pending.any():
            entries = self._lists[
                directions, dimensions, depth : 2 * depth + _INITIAL_DEPTH
            ].astype(np.intp)
            seen[entries] = True
            new_rows = np.flatnonzero(seen & pending)
            pending[new_rows] = False
            top_k.offer(
                self._ids[new_rows],
                np.einsum("ij,j->i", self._vectors.take(new_rows, axis=0), weights),
            )
            depth = depth + entries.shape[1]
            num_scored = num_scored + len(new_rows)
            if (
                anchor[dimensions] @ self._vectors[entries[:, -1], dimensions]
                < top_k.bar
            ):
                break
        return num_scored


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: int = 256,
    block_rows: int = 10_000,
    batch_bytes: int = 8 << 20,
) -> DataFrame:
    """Mine training triplets from ``embeddings`` (``vec_id``, ``embedding`` and an integer ``label``).

    Each component x is quantized to ``floor(scale * x)``, and a row's score is its inner product with the anchor. Rows
    rank by descending score, then ascending id. An anchor's positives are the top ``positives`` other rows with the
    same label. For each positive, the negatives are the top ``negatives`` rows with a different label whose score is
    within ``percent_range`` (inclusive) of the positive's; a positive scoring below zero has none. Returns one row per
    triplet: ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are deduplicated by id,
    keeping the smallest label and then vector. Shorter vectors, including empty ones, are zero-padded.
    Empty input returns no rows, and extra columns are ignored. Scores that could overflow 64 bits raise an error.
    ``block_rows`` and ``batch_bytes`` limit per-task memory and do not affect the result.
    """
    if min(positives, negatives, scale, block_rows) < 1:
        raise ValueError("positives, negatives, scale and block_rows must be positive")
    corpus = _prepare_embeddings(embeddings, is_anchor, block_rows)
    anchors = corpus.filter("is_anchor").select(
        col("vec_id").alias("anchor_id"), "label", "embedding"
    )

    def find_top_k(queries: DataFrame, same_label: bool, count: int) -> DataFrame:
        def search_batch(batch: Broadcast) -> DataFrame:
            kernel = partial(
                _search_partition, batch, same_label, count, scale, block_rows
            )
            order = [desc("score"), "vec_id"]
            return top_n_per_group(
                corpus.mapInArrow(kernel, _HITS_SCHEMA),
                ["anchor_id", "window_id"],
                order,
                count,
            )

        row_bytes = 32 + 8 * size("embedding") + 24 * size("windows")
        return search_in_batches(
            queries,
            "anchor_id",
            row_bytes,
            batch_bytes,
            search_batch,
            f"{_HITS_SCHEMA}, place int",
        )

    full_range = _make_score_window(lit(0), lit(-_MAX_SCORE), lit(_MAX_SCORE))
    positive_pairs = find_top_k(
        anchors.withColumn("windows", array(full_range)), True, positives
    ).select(
        "anchor_id",
        col("vec_id").alias("positive_id"),
        col("score").alias("positive_score"),
    )
    low, high = (
        col("positive_score").cast("decimal(19,0)") * percent / 100
        for percent in percent_range
    )
    windows = (
        positive_pairs.filter("positive_score >= 0")
        .groupBy("anchor_id")
        .agg(
            collect_list(
                _make_score_window(col("positive_id"), ceil(low), floor(high))
            ).alias("windows")
        )
    )
    hits = find_top_k(anchors.join(windows, "anchor_id"), False, negatives)
    triplets = hits.toDF(
        "anchor_id", "positive_id", "negative_id", "negative_score", "rank"
    )
    return triplets.join(positive_pairs, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, block_rows: int
) -> DataFrame:
    """Deduplicate valid rows by id. Range-partition by label and id so an anchor's positives span few blocks."""
    bigint_cols = [col(name).cast("bigint").alias(name) for name in ("vec_id", "label")]
    valid_rows = (
        embeddings.select(*bigint_cols, "embedding", is_anchor.alias("is_anchor"))
        .dropna(subset=["vec_id", "label"])
        .filter(forall("embedding", lambda component: F.abs(component) < math.inf))
    )
    num_blocks = math.ceil(embeddings.count() / block_rows)
    num_tasks = max(
        math.ceil(num_blocks / _BLOCKS_PER_TASK),
        embeddings.sparkSession.sparkContext.defaultParallelism,
    )
    return checkpointed(
        valid_rows.groupBy("vec_id")
        .agg(
            F.min(struct("label", "embedding")).alias("first"),
            bool_or("is_anchor").alias("is_anchor"),
        )
        .select("vec_id", "first.*", "is_anchor")
        .repartitionByRange(num_tasks, "label", "vec_id")
        .sortWithinPartitions("label")
    )


def _make_score_window(window_id: Column, low: Column, high: Column) -> Column:
    fields = {"window_id": window_id, "low": low, "high": high}
    return struct(*[value.cast("bigint").alias(name) for name, value in fields.items()])


def _search_partition(
    batch: Broadcast,
    same_label: bool,
    count: int,
    scale: int,
    block_rows: int,
    parts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's top ``count`` rows for each score window in a broadcast batch of anchors."""
    anchors = batch.value
    anchor_ids = anchors["anchor_id"].to_numpy()
    anchor_labels = anchors["label"].to_numpy()
    num_dims = max(anchors["embedding"].value_lengths().to_numpy().max(), 1)
    anchor_vectors = _quantize_vectors(anchors["embedding"], num_dims, scale)
    splits = np.cumsum(anchors["windows"].value_lengths().to_numpy())[:-1]
    window_ids, lows, highs = (
        np.split(field.to_numpy(), splits)
        for field in anchors["windows"].flatten().flatten()
    )
    collectors = [ScoreWindowTopK(*bounds, count) for bounds in zip(lows, highs)]
    for block in (
        part.slice(start, block_rows)
        for part in parts
        for start in range(0, len(part), block_rows)
    ):
        ids = block["vec_id"].to_numpy()
        labels = block["label"].to_numpy()
        vectors = _quantize_vectors(block["embedding"], num_dims, scale)
        _check_score_overflow(
            np.einsum(
                "ij,j->i",
                np.abs(anchor_vectors),
                np.abs(vectors).max(axis=0).astype(float),
            )
        )
        index = SortedListIndex(ids, vectors)
        for anchor_id, label, anchor, top_k in zip(
            anchor_ids, anchor_labels, anchor_vectors, collectors
        ):
            index.search(
                anchor, ((labels == label) == same_label) & (ids != anchor_id), top_k
            )
    hits = []
    for anchor_id, anchor_window_ids, top_k in zip(anchor_ids, window_ids, collectors):
        window, row = np.nonzero(top_k.members)
        hits.append(
            (
                np.full(len(row), anchor_id),
                anchor_window_ids[window],
                top_k.ids[row],
                top_k.scores[row],
            )
        )
    yield pa.record_batch(
        list(map(np.concatenate, zip(*hits))),
        ["anchor_id", "window_id", "vec_id", "score"],
    )


def _quantize_vectors(vectors: pa.ListArray, num_dims: int, scale: int) -> np.ndarray:
    """Quantize vectors and truncate or zero-pad to the anchors' dimension. Truncated components cannot affect scores."""
    lengths = vectors.value_lengths().to_numpy()
    dim_indices = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    scaled = np.floor(
        vectors.flatten().to_numpy()[dim_indices < num_dims].astype(np.float64) * scale
    )
    _check_score_overflow(scaled)
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < lengths[:, None]] = scaled
    return matrix


def _smallest_int_dtype(max_abs: int) -> np.dtype:
    """Return the smallest signed integer dtype that can represent ``-max_abs`` through ``max_abs``."""
    return np.min_scalar_type(-int(max_abs) - 1)


def _check_score_overflow(values: np.ndarray) -> None:
    if np.abs(values).max(initial=0) >= _MAX_SCORE:
        raise OverflowError(
            "scores could pass 64 bits; normalize the vectors or lower the scale"
        )
