"""Word vectors learned from co-occurrence counts.

Each word is represented by its positive pointwise mutual information (PMI) with its context words, the matrix that
skip-gram training factorizes implicitly (Levy and Goldberg, 2014). A sparse random projection (Achlioptas, 2003)
reduces each row to 300 dimensions and approximately preserves cosine similarity. Every step is an aggregation or a
join, so unlike MLlib's Word2Vec no single process holds the vocabulary, which is unbounded for OCR text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    signum,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from namebridge.functions.text import words
from namebridge.operators.skew import join_skewed, repartition_by_key
from namebridge.operators.vectors import matrix_to_vectors, normalize_rows
from namebridge.scratch import checkpointed, lookup_table, measured
from namebridge.session import register_pickle_by_value
from namebridge.sources.schemas import VECTOR_DIM

register_pickle_by_value(__name__)

# Context distribution smoothing keeps rare context words from dominating (Levy, Goldberg and Dagan, 2015).
_SMOOTHING = 0.75
# Relative frequency at which a vector's norm is halved, so frequent words do not dominate sums (Arora et al., 2017).
_HALF_WEIGHT_SHARE = 1e-3
_DIMENSIONS_PER_NEIGHBOUR = 2
# A word is common if its relative frequency is at least 1/N. At most N words qualify, so they can be broadcast.
MOST_COMMON_WORDS = 1_000_000
_USES_PER_TASK = 1_000_000


def learn_word_vectors(
    texts: DataFrame, window_size: int = 5, least_uses: int = 1
) -> DataFrame:
    """Build a ``word_vectors`` table for words that occur at least ``least_uses`` times in the ``text`` column.

    A word that has no context word with positive PMI uses itself as its context.
    """
    sequences = checkpointed(texts.select(words("text").alias("words")))
    word_counts = (
        sequences.select(explode("words").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("uses"))
    )
    vocabulary, stats = measured(
        word_counts.filter(col("uses") >= least_uses).withColumn(
            "code", xxhash64("word")
        ),
        uses=F.sum("uses"),
        smoothed=F.sum(F.pow("uses", _SMOOTHING)),
    )
    total_tokens = stats["uses"] or 0
    min_partitions = total_tokens // _USES_PER_TASK
    pairs = _partition_by_rarer_word(
        _count_cooccurrences(sequences, window_size),
        vocabulary.select("code", "uses"),
        total_tokens,
        min_partitions,
    )

    def project_pmi(
        word_col: str, context_col: str, pair_counts: DataFrame
    ) -> DataFrame:
        context_prob = F.pow(f"{context_col}_uses", _SMOOTHING) / lit(stats["smoothed"])
        pmi = log(
            col("count") / (2 * window_size * col(f"{word_col}_uses") * context_prob)
        )
        hashes = array(
            *[
                xxhash64(lit(seed), context_col)
                for seed in range(_DIMENSIONS_PER_NEIGHBOUR)
            ]
        )
        return (
            pair_counts.filter(pmi > 0)
            .select(word_col, pmi.alias("information"), explode(hashes).alias("draw"))
            .select(
                word_col, pmod("draw", VECTOR_DIM), signum("draw") * col("information")
            )
            .toDF("code", "dimension", "value")
        )

    def collect_entries(df: DataFrame, output_col: str) -> DataFrame:
        return (
            df.groupBy("code")
            .agg(collect_list(struct("dimension", "value")).alias(output_col))
            .hint("merge")
        )

    # A word's more frequent context words are few and colocated. Its rarer ones are pre-aggregated in each partition.
    commoner_entries = collect_entries(
        project_pmi("rarer", "commoner", pairs), "of_commoner"
    )
    rarer_projections = project_pmi(
        "commoner",
        "rarer",
        pairs.withColumn("count", expr("if(rarer = commoner, 0, count)")),
    )
    rarer_sums = rarer_projections.groupBy("code", "dimension").agg(
        F.sum("value").alias("value")
    )
    rarer_entries = collect_entries(
        repartition_by_key(rarer_sums, "code", least=min_partitions), "of_rarer"
    )
    entries = coalesce(concat("of_commoner", "of_rarer"), "of_commoner", "of_rarer")
    target_norm = _HALF_WEIGHT_SHARE / (
        _HALF_WEIGHT_SHARE + col("uses") / lit(stats["uses"])
    )
    fallback_entries = array(
        struct(pmod("code", VECTOR_DIM).alias("dimension"), lit(1.0).alias("value"))
    )
    vector = arrow_udf(_build_dense_vectors, "array<float>")(
        coalesce(entries, fallback_entries), target_norm
    )
    word_entries = vocabulary.join(commoner_entries, "code", "left").join(
        rarer_entries, "code", "left"
    )
    return word_entries.select("word", vector.alias("vector"))


def _partition_by_rarer_word(
    pairs: DataFrame, uses: DataFrame, total_tokens: int, min_partitions: int
) -> DataFrame:
    """Return each pair once as (``rarer``, ``commoner``) with both word counts, partitioned by ``rarer``.

    Only pairs without a common word are shuffled twice, and their word order is arbitrary. Even a very frequent word
    is the rarer word in few pairs, so this key avoids partition skew.
    """
    is_common = col("uses") >= total_tokens / MOST_COMMON_WORDS
    common_words, _ = lookup_table(uses.filter(is_common))
    for side in ("low", "high"):
        pairs = pairs.join(common_words.toDF(side, f"{side}_uses"), side, "left")
    low_is_rarer = zeroifnull("low_uses") <= zeroifnull("high_uses")
    ordered = pairs.select(
        when(low_is_rarer, col("low")).otherwise(col("high")).alias("rarer"),
        when(low_is_rarer, col("high")).otherwise(col("low")).alias("commoner"),
        "count",
        greatest("low_uses", "high_uses", lit(0)).alias("commoner_uses"),
    )
    rare_pairs = ordered.filter("commoner_uses = 0").drop("commoner_uses")
    rare_pairs = join_skewed(
        rare_pairs,
        uses.filter(~is_common).toDF("commoner", "commoner_uses"),
        "commoner",
    )
    partitioned = repartition_by_key(
        ordered.filter("commoner_uses > 0").unionByName(rare_pairs),
        "rarer",
        least=min_partitions,
    )
    return partitioned.join(
        uses.toDF("rarer", "rarer_uses").hint("shuffle_hash"), "rarer"
    )


def _count_cooccurrences(sequences: DataFrame, window_size: int) -> DataFrame:
    """Count word co-occurrences within the context window, keyed by each pair's ``low`` and ``high`` hash."""
    hashed = sequences.select(
        transform("words", lambda word: xxhash64(word)).alias("codes")
    )
    with_distances = hashed.withColumn(
        "distance", explode(sequence(lit(1), lit(window_size)))
    )
    shifted_hashes = F.slice("codes", col("distance") + 1, size("codes"))
    pairs = with_distances.select(
        inline(arrays_zip("codes", shifted_hashes)).alias("one", "other")
    ).dropna()
    # Non-nullable keys stop downstream joins from pushing down null filters, so they all reuse this shuffle.
    low, high = (zeroifnull(func("one", "other")) for func in (least, greatest))
    return pairs.groupBy(low.alias("low"), high.alias("high")).count()


def _build_dense_vectors(entries: pa.Array, lengths: pa.Array) -> pa.Array:
    matrix = np.zeros((len(entries), VECTOR_DIM))
    dimensions, values = (field.to_numpy() for field in entries.flatten().flatten())
    np.add.at(
        matrix.ravel(),
        entries.value_parent_indices().to_numpy() * VECTOR_DIM + dimensions,
        values,
    )
    return matrix_to_vectors(
        (normalize_rows(matrix) * lengths.to_numpy()[:, None]).astype(np.float32)
    )
