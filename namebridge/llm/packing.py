"""Best-fit bin packing of documents into training sequences, separating duplicates and limiting pieces per source.

Documents longer than a sequence are split into pieces. The pieces are hash-partitioned into shards of bounded size,
which spreads each source and duplicate cluster evenly. Each shard is packed independently, longest piece first.
Only lengths and two hashes per piece are shuffled.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from namebridge.operators.skew import repartition_by_key
from namebridge.scratch import measured
from namebridge.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PLACEMENTS_SCHEMA = "doc_id bigint, piece_start bigint, n_tokens bigint, sequence_id bigint, offset bigint"
_SEQUENCE_BITS = 32
_TYPICAL_PIECES_PER_SOURCE = 2


@dataclass(slots=True)
class _Bin:
    """An open sequence. Bit ``s`` of ``sources[k]`` is set once it holds more than ``k`` pieces from source ``s``."""

    number: int
    residual: int
    sources: list[int]
    clusters: int = 0


def pack_best_fit(
    pieces: Iterable[tuple[int, int, int]],
    capacity: int,
    most_per_source: int,
    source_shares: Mapping[int, float] | None = None,
) -> Iterator[tuple[int, int]]:
    """Yield a (bin, offset) placement for each (length, source bit, cluster bit). A bit of 0 never conflicts.

    Open bins are sorted by residual capacity, then bin number. The search starts at the first bin with enough capacity
    and scans forward until the bitmaps show no conflict, which finds the tightest compatible bin.
    A source in ``source_shares`` may exceed ``most_per_source``: its limit rises to the number of pieces of the
    current length needed to fill its share of a bin.
    """
    open_bins, num_bins = [], 0
    residual_key = attrgetter("residual")
    sort_key = attrgetter("residual", "number")
    for length, source, cluster in pieces:
        limit = max(
            most_per_source,
            math.ceil((source_shares or {}).get(source, 0) * capacity / length),
        )
        for bin_idx in range(
            bisect_left(open_bins, length, key=residual_key), len(open_bins)
        ):
            target_bin = open_bins[bin_idx]
            at_source_limit = (
                len(target_bin.sources) >= limit
                and target_bin.sources[limit - 1] & source
            )
            if not (at_source_limit or target_bin.clusters & cluster):
                del open_bins[bin_idx]
                break
        else:
            target_bin = _Bin(num_bins, capacity, [])
            num_bins = num_bins + 1
        yield target_bin.number, capacity - target_bin.residual
        target_bin.residual -= length
        target_bin.clusters |= cluster
        target_bin.sources.append(0)
        target_bin.sources[
            bisect_left(
                target_bin.sources, True, key=lambda bitmap: not bitmap & source
            )
        ] |= source
        if target_bin.residual:
            insort(open_bins, target_bin, key=sort_key)


def pack(
    lengths: DataFrame,
    capacity: int = 2048,
    most_per_source: int | None = None,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack all tokens described by ``lengths`` (``doc_id``, ``n_tokens``, ``source``, ``cluster``) into sequences.

    Returns one row per piece: ``doc_id``, ``piece_start`` in the document, ``n_tokens``, ``sequence_id`` and ``offset``
    in the sequence. A sequence holds at most ``capacity`` tokens, ``most_per_source`` pieces per source and one
    piece per cluster. A document that fits in a sequence is never split. Sequence ids are unique but not consecutive.

    The per-source limit defaults to two, except for overrepresented sources where that would leave sequences
    underfilled, as in a single-source corpus. Such a source may fill its share of the tokens in every sequence.

    A null source or cluster never conflicts. Rows with a null or non-positive length produce no pieces.
    Duplicate rows and rows with null ids are packed normally. The result is independent of input row order.
    Empty input returns no rows, and extra columns are ignored.
    """
    limit = _TYPICAL_PIECES_PER_SOURCE if most_per_source is None else most_per_source
    if min(capacity, limit, shard_pieces) < 1:
        raise ValueError("capacity, most_per_source and shard_pieces must be positive")

    def pack_shard(pieces: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending")
            for name in ("doc_id", "piece_start", "source", "cluster")
        ]
        pieces = pieces.sort_by([("n_tokens", "descending"), *tiebreakers])
        pieces = pieces.take(
            np.repeat(np.arange(len(pieces)), pieces["count"])
        ).combine_chunks()
        encoded = (
            pieces[name].chunk(0).dictionary_encode().indices.to_pylist()
            for name in ("source", "cluster")
        )
        sources, clusters = (
            [0 if code is None else 1 << code for code in column] for column in encoded
        )
        sizes = pieces["n_tokens"].to_pylist()
        source_shares = (
            _overrepresented_source_shares(sizes, sources, capacity)
            if most_per_source is None
            else None
        )
        placements = pack_best_fit(
            zip(sizes, sources, clusters), capacity, limit, source_shares
        )
        bins, offsets = np.array(list(placements), np.int64).T
        sequence_ids = pieces["shard"].to_numpy() << _SEQUENCE_BITS | bins
        passthrough_cols = {
            name: pieces[name] for name in ("doc_id", "piece_start", "n_tokens")
        }
        return pa.table(
            passthrough_cols | {"sequence_id": sequence_ids, "offset": offsets}
        )

    # Materialize before filtering on the lengths; otherwise Spark would compute them twice.
    documents, totals = measured(
        lengths.select(
            *[col(name).cast("bigint").alias(name) for name in ("doc_id", "n_tokens")],
            *[
                when(col(name).isNotNull(), xxhash64(name)).alias(name)
                for name in ("source", "cluster")
            ],
        ),
        pieces=F.sum(ceil(greatest("n_tokens", lit(0)) / capacity)),
    )
    num_shards = (totals["pieces"] or 0) // shard_pieces + 1
    # Duplicate rows hash to the same shard, so count them and distribute them round-robin starting from that shard.
    first_shard = pmod(
        xxhash64("doc_id", "piece_start", "source", "cluster"), lit(num_shards)
    )
    pieces = (
        documents.filter("n_tokens > 0")
        .groupBy(documents.columns)
        .count()
        .withColumn(
            "piece_start", explode(sequence(lit(0), col("n_tokens") - 1, lit(capacity)))
        )
        .withColumn(
            "n_tokens", least(col("n_tokens") - col("piece_start"), lit(capacity))
        )
        .withColumn(
            "turn", explode(sequence(lit(0), least("count", lit(num_shards)) - 1))
        )
        .withColumn("count", ceil((col("count") - col("turn")) / num_shards))
        .withColumn("shard", (first_shard + col("turn")) % num_shards)
    )
    return (
        repartition_by_key(pieces, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENTS_SCHEMA)
    )


def _overrepresented_source_shares(
    sizes: list[int], sources: list[int], capacity: int
) -> dict[int, float]:
    """Return the token share of each source with more pieces than the default limit allows across full sequences."""
    total_tokens, token_counts = sum(sizes), Counter()
    for size, source in zip(sizes, sources):
        token_counts[source] += size
    limit = _TYPICAL_PIECES_PER_SOURCE * math.ceil(total_tokens / capacity)
    return {
        source: token_counts[source] / total_tokens
        for source, count in Counter(sources).items()
        if count > limit
    }
