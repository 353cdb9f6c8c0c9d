"""Find entity pairs that share pages or relations, without self-joining the largest groups."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_union,
    bit_count,
    bit_get,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from namebridge.operators.skew import (
    MAX_WINDOW_ROWS,
    join_skewed,
    repartition_by_key,
    top_n_per_group,
)
from namebridge.scratch import checkpointed, lookup_table, measured

# Pair a page's entities in blocks of roughly this size to spread large pages across tasks.
PAIRING_BLOCK_SIZE = 256
# Relation sets up to this size have fewer than a thousand relevant subsets, which are cheap to enumerate.
MAX_ENUMERATED_SET_SIZE = 10
# Larger sets are joined on a tail only if at most this many of them share it.
MAX_PAIRED_SETS = 128

# The MinHash band count is chosen so that a pair at the similarity threshold is missed at most this often.
_FALSE_NEGATIVE_RATE = 0.01
_HASHES_PER_BAND = 5
_SET_PAIR_COLUMNS = ["head", "size", "other", "other_size"]
_PAIR_KEYS = ["qid_a", "qid_b"]


def compute_cooccurrence(
    mentions: DataFrame,
    entities: DataFrame,
    relations: DataFrame,
    min_pages: int = 3,
    block: int = PAIRING_BLOCK_SIZE,
) -> DataFrame:
    """Return entity pairs sharing at least ``min_pages`` pages, with their lift and whether an edge connects them.

    With pages ordered by entity count, the first page that a qualifying pair shares is followed by at least
    ``min_pages - 1`` others, so it is not among the ``min_pages - 1`` largest pages of either entity. Candidate pairs
    are therefore generated without each entity's largest pages, which are only looked up to complete the counts.
    """
    page_entities = checkpointed(
        join_skewed(
            mentions.select("page_key", "qid").distinct(), entities, "qid", "left_semi"
        )
    )
    page_sizes, metrics = measured(
        page_entities.groupBy("page_key").agg(count("*").alias("crowd"))
    )
    ranked = top_n_per_group(
        join_skewed(page_entities, page_sizes, "page_key"),
        ["qid"],
        [desc("crowd"), "page_key"],
        min_pages,
    )
    deferred_pages = collect_list(
        when(col("place") < min_pages, col("page_key"))
    ).alias("set_aside")
    frequent = checkpointed(
        ranked.groupBy("qid")
        .agg(deferred_pages)
        .join(
            page_entities.groupBy("qid").count().filter(col("count") >= min_pages),
            "qid",
        )
    )
    pairing_input = join_skewed(page_entities, frequent, "qid").filter(
        ~array_contains("set_aside", col("page_key"))
    )
    candidates = _count_cooccurrences(
        checkpointed(pairing_input.select("page_key", "qid")), block
    )
    for side in "ab":
        candidates = join_skewed(
            candidates,
            frequent.toDF(f"qid_{side}", f"aside_{side}", f"pages_{side}"),
            f"qid_{side}",
        )

    probes = candidates.withColumn(
        "page_key", explode_outer(array_union("aside_a", "aside_b"))
    )
    # A page deferred for one entity is known to mention it, so only the other entity needs a lookup.
    other_qid = when(
        array_contains("aside_a", col("page_key")), col("qid_b")
    ).otherwise(col("qid_a"))
    pair_counts = (
        join_skewed(
            probes.withColumn("qid", other_qid),
            page_entities.withColumn("both", lit(True)),
            ["page_key", "qid"],
            "left",
        )
        .groupBy(*_PAIR_KEYS, "pages_a", "pages_b", "count")
        .agg((col("count") + count("both")).alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    related = (
        relations.select(least("qid", "reln_id"), greatest("qid", "reln_id"))
        .distinct()
        .toDF(*_PAIR_KEYS)
    )
    lift = col("pages") / col("pages_a") * metrics["rows"] / col("pages_b")
    return (
        pair_counts.join(related.withColumn("related", lit(True)), _PAIR_KEYS, "left")
        .select(*_PAIR_KEYS, "pages", lift.alias("lift"), "related")
        .fillna({"related": False})
    )


def find_most_similar_by_relations(
    pairs: DataFrame,
    min_overlap: Fraction = Fraction(3, 5),
    largest_listed: int = MAX_ENUMERATED_SET_SIZE,
    most_holders: int = MAX_PAIRED_SETS,
) -> DataFrame:
    """For each ``head`` in the distinct (head, tail) pairs, find the ``other`` head with the most similar tail set.

    ``overlap`` is the Dice coefficient; heads whose best match is below ``min_overlap`` are omitted. Reported
    overlaps are exact. A match can be missed, with probability at most 1%, only if one of the two sets is large and
    they share only high-frequency tails.
    """
    pairs = checkpointed(pairs)
    sized_pairs = checkpointed(
        join_skewed(pairs, pairs.groupBy("head").agg(count("*").alias("size")), "head")
    )
    # The equivalent Jaccard threshold: the minimum fraction of its tails that a set shares with any qualifying match.
    min_jaccard = min_overlap / (2 - min_overlap)
    matches = _match_small_sets(
        sized_pairs.filter(col("size") <= largest_listed), min_jaccard
    ).unionByName(
        _match_large_sets(sized_pairs, min_jaccard, largest_listed, most_holders)
    )
    total_size = col("size") + col("other_size")
    best_match = F.max(
        struct((2 * col("shared") / total_size).alias("overlap"), "other")
    ).alias("best")
    similar = matches.filter(_meets_ratio(2 * col("shared"), min_overlap, total_size))
    return (
        similar.groupBy("head")
        .agg(best_match)
        .select("head", "best.other", "best.overlap")
    )


def _count_cooccurrences(page_entities: DataFrame, block: int) -> DataFrame:
    block_counts = page_entities.groupBy("page_key").agg(
        ceil(count("*") / block).alias("blocks")
    )
    with_blocks = join_skewed(page_entities, block_counts, "page_key")
    bucketed = with_blocks.select(
        "page_key",
        pmod(xxhash64("qid"), "blocks").alias("block"),
        col("qid").alias("host"),
    )
    # Replicate each entity to its own block and all lower ones, so each pair of distinct blocks is joined once.
    lower_blocks = explode(sequence(lit(0), "block")).alias("block")
    replicated = bucketed.select(
        "page_key", lower_blocks, col("block").alias("home"), col("host").alias("guest")
    )
    pairs = join_skewed(bucketed, replicated, ["page_key", "block"]).filter(
        "block < home OR host < guest"
    )
    return pairs.groupBy(
        least("host", "guest").alias("qid_a"), greatest("host", "guest").alias("qid_b")
    ).count()


def _match_small_sets(sized_pairs: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Match small sets by enumerating their subsets and joining on them.

    The smallest set containing a subset is the best match for the others, so only the two smallest are kept per
    subset. ``shared`` is exact for a head's best match; others may be undercounted, which cannot rank them first.
    """
    sets = sized_pairs.groupBy("head", "size").agg(
        sort_array(collect_list("tail")).alias("tails")
    )
    masks = sets.withColumn(
        "mask", explode(sequence(lit(1), F.pow(2, "size").cast("int") - 1))
    )
    subsets = masks.filter(
        _meets_ratio(bit_count("mask"), min_jaccard, col("size"))
    ).select(
        "head",
        "size",
        F.filter("tails", lambda _, i: bit_get("mask", i) == 1).alias("subset"),
    )
    smallest = (
        top_n_per_group(subsets, ["subset"], ["size", "head"], 2)
        .drop("place")
        .toDF("other", "other_size", "subset")
    )
    matches = join_skewed(subsets, smallest, "subset").filter(
        col("head") != col("other")
    )
    return matches.select(
        "head", "size", "other", "other_size", size("subset").alias("shared")
    )


def _match_large_sets(
    sized_pairs: DataFrame,
    min_jaccard: Fraction,
    largest_listed: int,
    most_holders: int,
) -> DataFrame:
    """Return candidate pairs that involve a large set, with their exact number of ``shared`` tails.

    A set's *core* is the tails it shares with any other set. Among sets with the same core, the smallest is always
    the best match, so only the two smallest are kept as representatives, however many duplicates there are.

    Two similar sets must share a tail in their prefixes (their rarer tails). Low-frequency prefix tails are used as
    join keys. Sets with high-frequency prefix tails are joined on MinHash bands, which need several tails to match.
    """
    eligible = sized_pairs.filter(
        _meets_ratio(col("size"), min_jaccard, lit(largest_listed + 1))
    )
    tail_counts = (
        eligible.groupBy("tail").agg(count("*").alias("heads")).filter("heads > 1")
    )
    cores = checkpointed(join_skewed(eligible, tail_counts, "tail"))
    digest = array(*[bit_xor(xxhash64(lit(seed), "tail")) for seed in range(2)]).alias(
        "digest"
    )
    smallest = top_n_per_group(
        cores.groupBy("head", "size").agg(digest), ["digest"], ["size", "head"], 2
    )
    representatives, _ = lookup_table(smallest.select("head"))

    prefixes = checkpointed(_apply_prefix_filter(cores, min_jaccard))
    hot_tails, _ = lookup_table(
        prefixes.groupBy("tail")
        .count()
        .filter(col("count") > most_holders)
        .select("tail")
    )
    min_hash_heads = (
        join_skewed(prefixes, hot_tails, "tail", "left_semi").select("head").distinct()
    )
    bands = _min_hash_bands(
        join_skewed(eligible, min_hash_heads, "head", "left_semi"), float(min_jaccard)
    )
    keys = checkpointed(
        bands.union(
            join_skewed(prefixes, hot_tails, "tail", "left_anti").select(
                "head", "size", "tail"
            )
        )
    )
    others = join_skewed(keys, representatives, "head", "left_semi").withColumnsRenamed(
        {"head": "other", "size": "other_size"}
    )
    smaller = least("size", "other_size")
    larger = greatest("size", "other_size")
    is_candidate = (
        (col("head") != col("other"))
        & (larger > largest_listed)
        & _meets_ratio(smaller, min_jaccard, larger)
    )
    candidates = (
        join_skewed(keys, others, "key")
        .filter(is_candidate)
        .select(_SET_PAIR_COLUMNS)
        .distinct()
    )
    return _with_intersection_size(checkpointed(candidates), cores)


def _min_hash_bands(tails: DataFrame, min_jaccard: float) -> DataFrame:
    """Compute one LSH ``key`` per set and band; the collision probability depends on the sets' Jaccard similarity."""
    num_bands = math.ceil(
        math.log(_FALSE_NEGATIVE_RATE)
        / math.log1p(-min(min_jaccard, 0.99) ** _HASHES_PER_BAND)
    )
    min_hashes = [
        F.min(xxhash64("tail", col("band") * _HASHES_PER_BAND + i))
        for i in range(_HASHES_PER_BAND)
    ]
    banded = repartition_by_key(
        tails, "head", pmod(xxhash64("tail"), ceil(col("size") / MAX_WINDOW_ROWS))
    )
    banded = banded.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
    return (
        banded.groupBy("head", "size", "band")
        .agg(xxhash64(*min_hashes).alias("key"))
        .drop("band")
    )


def _with_intersection_size(pairs: DataFrame, cores: DataFrame) -> DataFrame:
    """Count each pair's ``shared`` tails by array intersection, or by a join if a set is too large for an array."""
    fits_in_array = greatest("size", "other_size") <= MAX_WINDOW_ROWS
    small_cores = cores.filter(col("size") <= MAX_WINDOW_ROWS)
    arrays, _ = lookup_table(
        small_cores.groupBy("head").agg(collect_list("tail").alias("tails"))
    )
    joined = join_skewed(
        join_skewed(pairs.filter(fits_in_array), arrays, "head"),
        arrays.toDF("other", "other_tails"),
        "other",
    )
    probes = join_skewed(
        pairs.filter(~fits_in_array), cores.select("head", "tail"), "head"
    )
    shared_tails = join_skewed(
        probes,
        cores.select(col("head").alias("other"), "tail"),
        ["other", "tail"],
        "left_semi",
    )
    array_counts = joined.select(
        *_SET_PAIR_COLUMNS,
        size(array_intersect("tails", "other_tails")).alias("shared"),
    )
    return array_counts.union(shared_tails.groupBy(_SET_PAIR_COLUMNS).count())


def _apply_prefix_filter(cores: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Drop each core's most frequent tails, as long as those dropped are too few to meet the threshold on their own.

    The window runs over a set's distinct tail frequencies, not its tails, so a huge set is not sorted in one task.
    """
    frequency_window = Window.partitionBy("head").orderBy(desc("heads"))
    prefix_frequencies = (
        cores.groupBy("head", "size", "heads")
        .count()
        .withColumn("as_common", F.sum("count").over(frequency_window))
        .filter(_meets_ratio(col("as_common"), min_jaccard, col("size")))
        .select("head", "heads")
    )
    return join_skewed(
        cores, prefix_frequencies, ["head", "heads"], "left_semi"
    ).select("head", "size", "tail")


def _meets_ratio(value: Column, ratio: Fraction, total: Column) -> Column:
    """Check ``value >= ratio * total`` in integer arithmetic, so that values exactly at the threshold pass."""
    return value * ratio.denominator >= total * ratio.numerator
