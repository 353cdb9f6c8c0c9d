"""Detect benchmark items in documents, even when their sentences have been reordered or separated.

A *seed* is the hash of an n-gram of ``min_words`` words, ignoring case and punctuation. A single pass over the corpus
reduces each document to an *excerpt*: the seeds that pass a fixed-size Bloom filter of the benchmark, and their
relative positions. Document text is therefore never shuffled, and a passage shared by many documents is processed
once. Excerpts are joined to benchmark items on seed. Every tile consists of shared seeds, so greedy string tiling only
runs on the words those seeds cover, even if a document quotes an entire benchmark.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    sha1,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from namebridge.functions.frames import union_by_name
from namebridge.llm.frames import document_key, split_documents, stored, text_or_empty
from namebridge.llm.tiling import greedy_string_tiling
from namebridge.llm.words import (
    WordHasher,
    to_list_array,
    make_word_udf,
    rolling_hashes,
)
from namebridge.operators.skew import join_skewed
from namebridge.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The filter is 2**26 bits (8 MB) regardless of benchmark size. False positives only send more seeds to the join.
_FILTER_BITS = 26


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Check ``documents`` (``doc_id``, ``text``) for overlap with ``benchmark`` (``item_id``, ``text``).

    Returns one row per input row. A document is ``contaminated`` if tiles of at least ``min_words`` words cover at
    least ``min_coverage`` of an item's words. ``n_items`` counts these items. ``item_id``, ``coverage`` and
    ``n_tiles`` describe the item with the highest coverage, breaking ties by smallest id; they are null, 0 and 0 for
    a clean document.

    Null texts are treated as empty. Documents and items shorter than one tile never match. Duplicate rows are counted
    separately, and rows with null or duplicate ids are evaluated on their own text. Texts are never truncated. An
    empty corpus returns no rows, and an empty benchmark leaves every document clean. Extra columns are ignored.
    """
    results = _compute_contamination(documents, benchmark, min_words, min_coverage)
    return results.select("key.doc_id", *results.columns[1:])


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all input columns."""
    results = _compute_contamination(documents, benchmark, min_words, min_coverage)
    return split_documents(documents, results.filter("contaminated"))[1]


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, min_words: int, min_coverage: float
) -> DataFrame:
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a tile needs at least one word, and the coverage must be above 0 and at most 1"
        )
    items = _prepare_benchmark_items(benchmark, min_words)
    excerpt = _extract_excerpt(min_words, _broadcast_seed_filter(items))
    doc_excerpts = documents.select(
        document_key().alias("key"), excerpt.alias("excerpt")
    ).select("key", "excerpt.*")
    doc_excerpts = stored(
        doc_excerpts.withColumn("excerpt", _content_hash("seeds", "starts")), "excerpts"
    )
    candidates = doc_excerpts.filter(col("excerpt").isNotNull())
    distinct_excerpts = candidates.drop("key").dropDuplicates(["excerpt"])

    candidate_pairs = _find_candidate_pairs(
        distinct_excerpts, items, min_words, min_coverage
    )
    tiled_pairs = join_skewed(candidate_pairs, items.drop("seeds"), "item").withColumn(
        "tiles", _tile_lengths(min_words)
    )
    coverage = aggregate("tiles", lit(0), lambda total, length: total + length) / size(
        "words"
    )
    match = struct("item_id", "coverage", size("tiles").alias("n_tiles"))
    matches = (
        tiled_pairs.withColumn("coverage", coverage)
        .filter(col("coverage") >= min_coverage)
        .groupBy("excerpt")
        .agg(
            F.sum("copies").alias("n_items"),
            min_by(match, struct(-col("coverage"), match)).alias("best"),
        )
    )
    # Most documents have no excerpt. They bypass the join to avoid skew on the null key.
    scored_candidates = join_skewed(
        candidates.select("key", "excerpt"), matches, "excerpt", "left"
    )
    return union_by_name(
        scored_candidates, doc_excerpts.filter(col("excerpt").isNull()).select("key")
    ).select(
        "key",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("best.n_tiles", lit(0)).alias("n_tiles"),
    )


def _content_hash(*array_cols: str) -> Column:
    return when(size("seeds") > 0, unhex(sha1(struct(*array_cols).cast("string"))))


def _hash_ngrams(
    texts: pa.Array, hasher: WordHasher, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return word hashes, each word's text index, n-gram hashes, and a mask of the n-grams within a single text."""
    words, text_indices = hasher(texts)
    seeds = rolling_hashes(words, min_words)
    return (
        words,
        text_indices,
        seeds,
        text_indices[: len(seeds)] == text_indices[min_words - 1 :],
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_words: int) -> DataFrame:
    """Deduplicate benchmark items by their ``words`` and return them with their ``seeds`` in text order."""

    def tokenize(texts: pa.Array, hasher: WordHasher) -> pa.StructArray:
        words, text_indices, seeds, valid_mask = _hash_ngrams(texts, hasher, min_words)
        starts = np.flatnonzero(valid_mask)
        arrays = to_list_array(words, text_indices, len(texts)), to_list_array(
            seeds[starts], text_indices[starts], len(texts)
        )
        return pa.StructArray.from_arrays(arrays, ["words", "seeds"])

    words_and_seeds = make_word_udf(
        tokenize, "struct<words:array<bigint>,seeds:array<bigint>>"
    )(text_or_empty())
    tokenized_items = benchmark.select(
        "item_id", words_and_seeds.alias("parts")
    ).select("item_id", "parts.*")
    distinct_items = tokenized_items.groupBy("words", "seeds").agg(
        F.min("item_id").alias("item_id"), count("*").alias("copies")
    )
    return stored(
        distinct_items.withColumn("item", _content_hash("words")), "benchmark"
    )


def _broadcast_seed_filter(items: DataFrame) -> Broadcast:
    bit_indices = items.select(explode("seeds").alias("seed")).select(
        shiftrightunsigned("seed", 64 - _FILTER_BITS).cast("int").alias("slot")
    )
    nonzero_cells = bit_indices.groupBy(shiftright("slot", 6).alias("cell")).agg(
        expr("bit_or(1L << (slot & 63)) AS bits")
    )
    cells = nonzero_cells.toArrow()
    bitmap = np.zeros(1 << (_FILTER_BITS - 6), "<i8")
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return items.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _extract_excerpt(min_words: int, seed_filter: Broadcast) -> Column:
    """Extract the ``seeds`` of ``text`` that pass the filter and their ``starts``, collapsing each gap to one word."""

    def extract_excerpts(texts: pa.Array, hasher: WordHasher) -> pa.StructArray:
        _, text_indices, seeds, valid_mask = _hash_ngrams(texts, hasher, min_words)
        bit_indices = (seeds >> (64 - _FILTER_BITS)).astype(np.int64)
        positions = np.flatnonzero(
            valid_mask
            & (seed_filter.value[bit_indices >> 3] >> (bit_indices & 7) & 1).astype(
                bool
            )
        )
        text_indices, starts = text_indices[positions], np.cumsum(
            np.minimum(np.diff(positions, prepend=0), min_words + 1)
        )
        starts -= starts[np.searchsorted(text_indices, text_indices)]
        arrays = [
            to_list_array(values, text_indices, len(texts))
            for values in (seeds[positions], starts)
        ]
        return pa.StructArray.from_arrays(arrays, ["seeds", "starts"])

    return make_word_udf(
        extract_excerpts, "struct<seeds:array<bigint>,starts:array<bigint>>"
    )(text_or_empty())


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, min_words: int, min_coverage: float
) -> DataFrame:
    """Find (``excerpt``, ``item``) pairs that may reach ``min_coverage``, with their ``shared`` seed positions."""
    excerpt_seeds = excerpts.select(
        "excerpt", inline(arrays_zip("seeds", "starts")).alias("seed", "start")
    )
    hits = stored(
        excerpt_seeds.groupBy("excerpt", "seed").agg(
            collect_list("start").alias("starts")
        ),
        "seed-hits",
    )
    # This upper bound prunes nearly all coincidental pairs, since one or two shared n-grams cannot reach the threshold.
    # Tiles do not overlap, so each n-gram contributes the smaller of its counts on the two sides.
    max_covered_words = F.max("unsearched_words") + min_words * F.sum(
        least(size("starts"), "in_item")
    )
    pairs = (
        join_skewed(hits, _select_search_seeds(items, min_words, min_coverage), "seed")
        .groupBy("excerpt", "item")
        .agg((max_covered_words / F.max("item_words")).alias("most_coverage"))
        .filter(col("most_coverage") >= min_coverage)
    )
    item_seeds = items.select(
        "item", posexplode("seeds").alias("item_start", "seed")
    ).dropDuplicates(["item", "seed"])
    shared_seeds = join_skewed(
        join_skewed(pairs, item_seeds, "item"), hits, ["excerpt", "seed"]
    )
    return shared_seeds.groupBy("excerpt", "item").agg(
        collect_list(struct("item_start", "starts")).alias("shared")
    )


def _select_search_seeds(
    items: DataFrame, min_words: int, min_coverage: float
) -> DataFrame:
    """Select the seeds to use as join keys for each item, with their occurrence counts as ``in_item``.

    Prefix filtering drops an item's most frequent seeds as long as they cannot reach ``min_coverage`` together. Every
    match still shares a selected seed, but a boilerplate phrase common to all items does not pair a document with all
    of them.
    """
    seed_positions = items.select(
        "item",
        size("words").alias("item_words"),
        posexplode("seeds").alias("start", "seed"),
    )
    seed_freqs = seed_positions.groupBy("seed").agg(count("*").alias("uses"))
    seed_positions = stored(
        join_skewed(seed_positions, seed_freqs, "seed"), "benchmark-seeds"
    )
    word_position = explode(sequence("start", col("start") + min_words - 1)).alias(
        "word"
    )
    max_freq_per_word = (
        seed_positions.select("item", "uses", word_position)
        .groupBy("item", "word")
        .agg(F.max("uses").alias("uses"))
    )
    ranked_freqs = max_freq_per_word.groupBy("item").agg(
        sort_array(collect_list("uses"), asc=False).alias("ranked")
    )
    candidate_cutoffs = F.filter(
        "ranked", lambda _, i: (i + 1) / size("ranked") >= min_coverage
    )
    cutoffs = ranked_freqs.withColumn("most_uses", candidate_cutoffs[0]).select(
        "item",
        "most_uses",
        (array_position("ranked", col("most_uses")) - 1).alias("unsearched_words"),
    )
    search_seeds = join_skewed(seed_positions, cutoffs, "item").filter(
        col("uses") <= col("most_uses")
    )
    return search_seeds.groupBy("seed", "item", "item_words", "unsearched_words").agg(
        count("*").alias("in_item")
    )


def _tile_lengths(min_words: int) -> Column:
    """Compute the tile lengths between an item's ``words`` and the document spans covered by ``shared`` seeds."""

    def tile_pair(item_words: list[int], shared_seeds: list[dict]) -> list[int]:
        word_by_pos = {}
        for seed in shared_seeds:
            for start in seed["starts"]:
                word_by_pos.update(
                    enumerate(
                        item_words[seed["item_start"] : seed["item_start"] + min_words],
                        start,
                    )
                )
        # Insert a None sentinel after each span so that no tile crosses a span boundary.
        doc_words = [
            word_by_pos.get(pos)
            for pos in sorted({*word_by_pos, *(pos + 1 for pos in word_by_pos)})
        ]
        return [
            length
            for *_, length in greedy_string_tiling(item_words, doc_words, min_words)
        ]

    @arrow_udf("array<int>")
    def tile_lengths(items: pa.Array, shared_seeds: pa.Array) -> pa.Array:
        return pa.array(
            [
                tile_pair(item.as_py(), seeds.as_py())
                for item, seeds in zip(items, shared_seeds)
            ],
            pa.list_(pa.int32()),
        )

    # Mark the UDF nondeterministic, or Spark would push down the coverage filter and tile every pair twice.
    return tile_lengths.asNondeterministic()("words", "shared")
