"""Exact top-k BM25 search in integer arithmetic, grouping documents by the query terms they contain.

The index is a table of *segments*, each an inverted index of a few thousand documents, built without a shuffle.
Spark aggregates the corpus statistics from it. Queries (*items*) are then broadcast in size-bounded batches, and only
each task's top-k documents are shuffled and merged, so neither frequent terms nor duplicate documents cause skew.

Within a segment, bitmap operations group the documents by *mask*, the set of query terms that they contain.
Each mask gives an upper bound on its documents' scores. Masks are evaluated in descending order of upper bound,
until the bound falls below the query's k-th best score.
"""

from __future__ import annotations

import heapq
import re
import string
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
)

from namebridge.llm.frames import search_in_batches, text_or_empty
from namebridge.operators.skew import top_n_per_group
from namebridge.session import register_pickle_by_value
from namebridge.sources import folders

register_pickle_by_value(__name__)

# A term is a maximal run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# BM25 parameters: k1 = 0.8 and b = 0.75.
K1_TENTHS = 8
B_PERCENT = 75

_CASE_FOLD_TABLE = b"".join(
    bytes([byte]).lower() if re.match(TERM_PATTERN, chr(byte)) else b" "
    for byte in range(256)
)
# ``rows`` (uint16) and ``counts`` (uint32) store the posting lists in term order; ``holders`` is each list's length.
_SEGMENTS_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, terms array<string>, holders array<int>, rows binary, counts binary"
# A segment is one large row, so a row group must be allowed to end after any row.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_SEGMENT_BYTES = 8 << 20
_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"
_SCORING_BATCH_SIZE = 32


class TopKCollector:
    """Tracks a query's top ``count`` documents. ``bar`` is the minimum score a document needs to qualify."""

    def __init__(self, count: int) -> None:
        self._count = count
        self.doc_ids = self.scores = np.empty(0, np.int64)
        self.bar = 1

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored documents into the top-k, ranking by descending score and then ascending id."""
        is_candidate = scores >= self.bar
        doc_ids = np.append(self.doc_ids, doc_ids[is_candidate])
        scores = np.append(self.scores, scores[is_candidate])
        top_indices = np.lexsort((doc_ids, -scores))[: self._count]
        self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]
        if len(top_indices) == self._count:
            self.bar = int(self.scores[-1])


class SegmentScorer:
    """Scores one segment's documents, precomputing each posting's contribution for a query batch's ``vocabulary``."""

    def __init__(
        self,
        row: pa.RecordBatch,
        vocabulary: pa.Array,
        weights: np.ndarray,
        corpus: tuple[int, int],
    ) -> None:
        self._doc_ids, lengths, doc_freqs = (
            row[name][0].values.to_numpy() for name in ("doc_ids", "lengths", "holders")
        )
        term_ids = (
            pc.index_in(row["terms"][0].values, vocabulary).fill_null(-1).to_numpy()
        )
        in_vocabulary = np.repeat(term_ids >= 0, doc_freqs)
        self._rows = np.frombuffer(row["rows"][0].as_buffer(), "<u2")[in_vocabulary]
        term_freqs = np.frombuffer(row["counts"][0].as_buffer(), "<u4")[
            in_vocabulary
        ].astype(np.int64)
        term_ids, doc_freqs = term_ids[term_ids >= 0], doc_freqs[term_ids >= 0]
        terms = np.repeat(term_ids, doc_freqs)
        starts = np.cumsum(doc_freqs) - doc_freqs

        num_docs, num_tokens = corpus
        norms = np.array(
            [
                100 - B_PERCENT + B_PERCENT * length * num_docs // num_tokens
                for length in lengths.tolist()
            ]
        )
        term_scores = weights[terms] * (
            10**9 * term_freqs // (1000 * term_freqs + K1_TENTHS * norms[self._rows])
        )

        self._starts, self._holders, self._ceilings, self._repeats = np.zeros(
            (4, len(vocabulary)), np.int64
        )
        self._starts[term_ids], self._holders[term_ids] = starts, doc_freqs
        self._ceilings[term_ids] = np.maximum.reduceat(term_scores, starts)
        doc_order = np.argsort(self._rows, kind="stable")
        self._terms = terms[doc_order]
        self._gains = term_scores[doc_order]
        self._offsets = np.append(
            0, np.cumsum(np.bincount(self._rows, minlength=len(lengths)))
        )
        self._bitmaps: dict[int, int] = {}

    def search(
        self, terms: np.ndarray, query_freqs: np.ndarray, top_k: TopKCollector
    ) -> None:
        """Update ``top_k`` with every document that could qualify for a query with these distinct terms."""
        max_scores = query_freqs * self._ceilings[terms]
        if max_scores.sum() < top_k.bar:
            return
        term_order = np.argsort(-max_scores)[: np.count_nonzero(max_scores)]
        self._repeats[terms], pending = query_freqs, 0
        for group in self._mask_groups(
            terms[term_order].tolist(), max_scores[term_order].tolist(), top_k
        ):
            pending |= group
            if pending.bit_count() >= _SCORING_BATCH_SIZE:
                top_k.offer(*self._scores(pending))
                pending = 0
        top_k.offer(*self._scores(pending))
        self._repeats[terms] = 0

    def _mask_groups(
        self, terms: list[int], max_scores: list[int], top_k: TopKCollector
    ) -> Iterator[int]:
        """Yield a document bitmap per distinct mask, by descending upper bound, until it falls below ``top_k.bar``.

        ``max_scores`` holds each term's maximum score contribution. A group is split term by term into documents that
        contain the term (AND), which keep their bound, and those that do not (AND NOT), whose bound drops by that
        maximum. Only the group with the highest bound is split further, so non-competitive masks are never enumerated.
        For a single-document group, the rest of the mask is looked up directly.
        """
        heap = [(-sum(max_scores), 0, (1 << len(self._doc_ids)) - 1)]
        while heap and -heap[0][0] >= top_k.bar:
            neg_bound, term_idx, group = heapq.heappop(heap)
            while term_idx < len(terms) and group & (group - 1):
                matching = group & self._bitmap(terms[term_idx])
                if matching != group:
                    heapq.heappush(
                        heap,
                        (
                            neg_bound + max_scores[term_idx],
                            term_idx + 1,
                            group ^ matching,
                        ),
                    )
                group, term_idx = matching, term_idx + 1
            if group and term_idx == len(terms):
                yield group
            elif group:
                doc_terms = self._terms[
                    self._offsets[group.bit_length() - 1] : self._offsets[
                        group.bit_length()
                    ]
                ]
                heapq.heappush(
                    heap,
                    (
                        -int(self._repeats[doc_terms] @ self._ceilings[doc_terms]),
                        len(terms),
                        group,
                    ),
                )

    def _bitmap(self, term: int) -> int:
        if term not in self._bitmaps:
            has_term = np.zeros(len(self._doc_ids), bool)
            has_term[
                self._rows[
                    self._starts[term] : self._starts[term] + self._holders[term]
                ]
            ] = True
            self._bitmaps[term] = int.from_bytes(
                np.packbits(has_term, bitorder="little"), "little"
            )
        return self._bitmaps[term]

    def _scores(self, bitmap: int) -> tuple[np.ndarray, np.ndarray]:
        packed = np.frombuffer(
            bitmap.to_bytes(len(self._doc_ids) // 8 + 1, "little"), np.uint8
        )
        rows = np.flatnonzero(np.unpackbits(packed, bitorder="little").view(bool))
        sizes = self._offsets[rows + 1] - self._offsets[rows]
        ends = np.cumsum(sizes)
        postings = np.arange(sizes.sum()) + np.repeat(
            self._offsets[rows + 1] - ends, sizes
        )
        prefix_sums = np.append(
            0, np.cumsum(self._gains[postings] * self._repeats[self._terms[postings]])
        )
        return self._doc_ids[rows], prefix_sums[ends] - prefix_sums[ends - sizes]


def write_index(documents: DataFrame, path: str, max_segment_docs: int = 8192) -> None:
    """Write an inverted index of ``documents`` (``doc_id``, ``text``) to a new directory, without a shuffle.

    Rows are not deduplicated, so a duplicate row counts twice and can occupy two ranks. Rows with a null id or no
    terms, including null and empty texts, are skipped. Texts are never truncated. Empty input produces an empty
    index, and extra columns are ignored. The segment size does not affect search results.
    """
    if not 0 < max_segment_docs <= 1 << 16:
        raise ValueError("a segment holds 1 to 65,536 documents")
    spark = documents.sparkSession
    if folders.exists(spark, path):
        raise FileExistsError(f"{path} exists; an index is written to a new folder")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).dropna(subset="doc_id")
    segments = texts.mapInArrow(
        partial(_build_segments, max_segment_docs), _SEGMENTS_SCHEMA
    )
    with folders.staging(spark, folders.parent(spark, path)) as staging_path:
        segments.write.options(**_ROW_GROUP_OPTIONS).parquet(
            staging_path, compression="zstd"
        )
        folders.publish(spark, staging_path, path)


def search(
    items: DataFrame,
    index_paths: Sequence[str],
    count: int = 10,
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the top ``count`` documents per query in ``items`` (``item_id``, ``text``), with all indexes as one corpus.

    Returns one row per hit scoring above 0: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``; ties are broken
    by id. Only A-Z are lowercased. Given N documents with L tokens in total, a term with document frequency df has
    weight ``w = floor(1000 ln((2N + 2) / (2df + 1)))``, and a document of n tokens has norm ``m = 25 + 75nN // L``.
    Each query term, including repeats, adds ``w * (10**9 tf // (1000 tf + 8m))``, where tf is its frequency in the
    document.

    Distinct texts with the same id are combined into one query, of any length. A query with a null id or no terms has
    no hits, and an empty input or index returns no rows. Extra columns are ignored. ``batch_bytes`` does not affect
    the result.
    """
    segments = items.sparkSession.read.schema(_SEGMENTS_SCHEMA).parquet(*index_paths)
    corpus = tuple(
        segments.select(explode("lengths").alias("n"))
        .agg(F.count("*"), F.sum("n"))
        .first()
    )

    def add_idf(batch: DataFrame) -> DataFrame:
        terms = broadcast(batch.select("item_id", inline("uses")))
        doc_freqs = segments.select(
            inline(arrays_zip("terms", "holders")).alias("term", "holders")
        )
        idf = floor(
            1000 * log(lit(2 * corpus[0] + 2) / (2 * F.sum("holders") + 1))
        ).alias("weight")
        return (
            doc_freqs.join(terms, "term", "left_semi")
            .groupBy("term")
            .agg(idf)
            .filter("weight > 0")
            .join(terms, "term")
        )

    def find_top_k(batch: Broadcast) -> DataFrame:
        hits = segments.mapInArrow(
            partial(_search_partition, batch, corpus, count), _HITS_SCHEMA
        )
        return top_n_per_group(hits, ["item_id"], [desc("score"), "doc_id"], count)

    schema = f"{_HITS_SCHEMA}, place int"
    hits = search_in_batches(
        _count_item_terms(items),
        "item_id",
        F.col("size"),
        batch_bytes,
        find_top_k,
        schema,
        add_idf,
    )
    return hits.select("item_id", F.col("place").alias("rank"), "doc_id", "score")


def _count_item_terms(items: DataFrame) -> DataFrame:
    """Return each query's term frequencies as ``uses`` (term, repeats), with their estimated ``size`` in bytes."""
    texts = (
        items.select(F.col("item_id").cast("bigint"), text_or_empty().alias("text"))
        .dropna()
        .distinct()
    )
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return (
        texts.select(
            "item_id",
            explode(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)).alias("term"),
        )
        .groupBy("item_id", "term")
        .agg(F.count("*").alias("repeats"))
        .groupBy("item_id")
        .agg(
            collect_list(struct("term", "repeats")).alias("uses"),
            F.sum(octet_length("term") + 32).alias("size"),
        )
    )


def _build_segments(
    most_documents: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in parts:
        byte_offsets = np.cumsum(
            pc.binary_length(part["text"]).to_numpy(), dtype=np.int64
        )
        splits = (
            np.flatnonzero(
                np.diff(
                    byte_offsets // _SEGMENT_BYTES
                    + np.arange(len(part)) // most_documents
                )
            )
            + 1
        )
        for start, stop in pairwise([0, *splits, len(part)]):
            terms, term_ids, doc_rows = _tokenize_texts(part["text"][start:stop])
            if len(term_ids):
                yield _build_inverted_index(
                    part["doc_id"][start:stop].to_numpy(), terms, term_ids, doc_rows
                )


def _tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return the vocabulary, plus each token's term id and source row index."""
    _, offsets, data = pa.concat_arrays([texts.cast(pa.string())]).buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_CASE_FOLD_TABLE))
    tokens = pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(len(texts), offsets, normalized)
    )
    encoded = tokens.values.dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    doc_rows = tokens.value_parent_indices().to_numpy()
    is_term = term_ids != encoded.dictionary.index("").as_py()
    return encoded.dictionary, term_ids[is_term], doc_rows[is_term]


def _build_inverted_index(
    doc_ids: np.ndarray, terms: pa.Array, term_ids: np.ndarray, doc_rows: np.ndarray
) -> pa.RecordBatch:
    lengths = np.bincount(doc_rows, minlength=len(doc_ids))
    segment_rows = (np.cumsum(lengths > 0) - 1)[doc_rows]
    postings, term_freqs = np.unique(
        term_ids.astype(np.int64) << 16 | segment_rows, return_counts=True
    )
    doc_freqs = np.bincount(postings >> 16, minlength=len(terms)).astype(np.int32)
    list_columns = {
        "doc_ids": doc_ids[lengths > 0],
        "lengths": lengths[lengths > 0],
        "terms": terms.filter(doc_freqs > 0),
        "holders": doc_freqs[doc_freqs > 0],
    }
    binary_columns = {
        "rows": (postings & 0xFFFF).astype("<u2"),
        "counts": term_freqs.astype("<u4"),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        | {
            name: pa.array([values.tobytes()])
            for name, values in binary_columns.items()
        }
    )


def _search_partition(
    batch: Broadcast,
    corpus: tuple[int, int],
    count: int,
    parts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``count`` documents from one partition's segments for each query in a broadcast batch."""
    query_terms = batch.value.sort_by("item_id")
    encoded = query_terms["term"].dictionary_encode()
    weights = np.zeros(len(encoded.dictionary), np.int64)
    weights[encoded.indices.to_numpy()] = query_terms["weight"].to_numpy()
    item_ids, starts = np.unique(query_terms["item_id"].to_numpy(), return_index=True)
    term_ids, query_freqs = (
        np.split(col.to_numpy(), starts[1:])
        for col in (encoded.indices, query_terms["repeats"])
    )
    collectors = [TopKCollector(count) for _ in item_ids]
    for row in (
        part.slice(row_idx, 1) for part in parts for row_idx in range(len(part))
    ):
        scorer = SegmentScorer(row, encoded.dictionary, weights, corpus)
        for query in zip(term_ids, query_freqs, collectors):
            scorer.search(*query)
    yield pa.record_batch(
        {
            "item_id": np.repeat(item_ids, [len(top_k.scores) for top_k in collectors]),
            "doc_id": np.concatenate([top_k.doc_ids for top_k in collectors]),
            "score": np.concatenate([top_k.scores for top_k in collectors]),
        }
    )
