"""Fallback linking strategies for unlinked mentions that do not require re-tagging their pages."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    endswith,
    explode,
    expr,
    left,
    levenshtein,
    lit,
    overlay,
    posexplode,
    regexp_extract,
    regexp_replace,
    right,
    sequence,
    shiftright,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from namebridge.functions.entity_types import PERSON, is_published_type
from namebridge.functions.ids import NIL, is_unlinked
from namebridge.functions.text import fold
from namebridge.operators.aliases import AliasIndex
from namebridge.operators.hierarchies import resolve_titles
from namebridge.operators.skew import join_skewed
from namebridge.scratch import checkpointed, lookup_table

# Titles that can precede a bare surname in documents.
PERSONAL_TITLES = ("Minister", "Senator", "Ambassador", "President", "Dr.")
# Below this length, a single edit too often produces a different real name.
MIN_FUZZY_NAME_LENGTH = 6
# Generating deletion variants is quadratic in string length, so longer strings are matched on their halves instead.
_MAX_DELETION_VARIANT_LENGTH = 200


def link_single_candidates(mentions: DataFrame, index: AliasIndex) -> DataFrame:
    """Return all mentions, linking each unlinked one that has exactly one candidate and flagging it ``relinked``."""
    joined = join_skewed(mentions, _get_single_candidates(index), "entity_name", "left")
    is_relinked = is_unlinked("qid") & col("sole_qid").isNotNull()
    qid = when(is_relinked, col("sole_qid")).otherwise(col("qid"))
    return joined.withColumns({"relinked": is_relinked, "qid": qid}).select(
        *mentions.drop("relinked").columns, "relinked"
    )


def build_merged_index(
    entities: DataFrame,
    aliases: DataFrame,
    entity_rows: DataFrame,
    alias_rows: DataFrame,
) -> AliasIndex:
    """Build the alias index of a knowledge base with the curated rows merged in. Candidates are ordered by id."""
    new_entities, new_aliases = (
        df.filter(col("item").isNotNull()).select("item", "label")
        for df in (entity_rows, alias_rows)
    )
    ids = entities.select("qid").union(new_entities.select("item")).distinct()
    return AliasIndex.of(
        ids,
        aliases.select("qid", "label").union(new_entities).union(new_aliases),
        order_by="qid",
    )


def lookup_titles(mentions: DataFrame, titles: DataFrame) -> DataFrame:
    """Return each distinct NIL person name with the ``title_qid`` its encyclopedia title resolves to, or null."""
    linked_titles = resolve_titles(titles).filter(col("status") == "linked")
    title_qids = linked_titles.select(
        col("title").alias("entity_name"), col("qid").alias("title_qid")
    )
    return (
        mentions.filter(_is_nil_person())
        .select("entity_name")
        .distinct()
        .join(title_qids, "entity_name", "left")
    )


def link_by_titles(mentions: DataFrame, title_matches: DataFrame) -> DataFrame:
    """Return the publishable mentions, linking NIL person mentions using the output of ``lookup_titles``."""
    has_title_match = _is_nil_person() & col("title_qid").isNotNull()
    qid = when(has_title_match, col("title_qid")).otherwise(col("qid"))
    return join_skewed(
        mentions.filter(is_published_type()),
        title_matches.dropna(),
        "entity_name",
        "left",
    ).select(
        "page_key",
        "entity_name",
        "entity_type",
        "span_start",
        "span_end",
        qid.alias("qid"),
        has_title_match.alias("by_title"),
    )


def find_normalized_candidates(mentions: DataFrame, index: AliasIndex) -> DataFrame:
    """Find candidates for unlinked names, ignoring differences in case, accents and whitespace."""
    names = (
        mentions.filter(is_unlinked("qid"))
        .groupBy("entity_name")
        .agg(count("*").alias("mentions"))
    )
    normalized_aliases = checkpointed(
        index.candidates.select(fold("entity_name").alias("form"), "qid").distinct()
    )
    counts = (
        normalized_aliases.filter(col("form") != "")
        .groupBy("form")
        .agg(count("*").alias("candidates"))
    )
    normalized_names = checkpointed(names.withColumn("form", fold("entity_name")))
    return join_skewed(
        join_skewed(normalized_aliases, counts, "form"), normalized_names, "form"
    ).select("entity_name", "qid", "candidates", "mentions")


def link_name_forms(
    mentions: DataFrame, entities: DataFrame, index: AliasIndex
) -> DataFrame:
    """Link unlinked person names written as "Surname, Given" (``inverted``) or as title plus surname (``titled``).

    A titled surname is linked if exactly one person already linked on the page has a canonical name ending in it.
    """
    join_keys = ["page_key", "entity_name"]
    people = mentions.filter(col("entity_type") == PERSON)
    names = people.filter(is_unlinked("qid")).select(join_keys).distinct()

    inverted_pattern = r"\A([^,]*), ([^,]*)\z"
    reordered_name = when(
        col("entity_name").rlike(inverted_pattern),
        regexp_replace("entity_name", inverted_pattern, "$2 $1"),
    )
    single_candidates = _get_single_candidates(index).toDF("natural", "qid")
    inverted_links = join_skewed(
        names.withColumn("natural", reordered_name), single_candidates, "natural"
    ).select(*join_keys, "qid")

    title = "|".join(map(re.escape, PERSONAL_TITLES))
    surname = regexp_extract("entity_name", rf"(?s)\A(?:{title}) (.+)", 1)
    surnames = names.withColumn("ending", surname).filter(col("ending") != "")
    suffix_matches = _match_entities_by_suffix(
        entities, surnames.select("ending").distinct()
    )
    page_candidates = (
        join_skewed(people.select("page_key", "qid").distinct(), suffix_matches, "qid")
        .groupBy("page_key", "ending")
        .agg(count("*").alias("bearers"), F.min("qid").alias("qid"))
    )
    titled_links = surnames.join(
        page_candidates.filter("bearers = 1"), ["page_key", "ending"]
    )
    return inverted_links.withColumn("rule", lit("inverted")).union(
        titled_links.join(inverted_links, join_keys, "left_anti").select(
            *join_keys, "qid", lit("titled")
        )
    )


def find_fuzzy_aliases(mentions: DataFrame, index: AliasIndex) -> DataFrame:
    """Find all pairs of an unlinked name and an indexed ``label`` at Levenshtein distance 1.

    Uses symmetric deletion: two such strings become equal after deleting one character from one or both of them.
    Joining on the deletion variants therefore finds every pair without comparing unrelated names.
    """
    has_min_length = F.length("entity_name") >= MIN_FUZZY_NAME_LENGTH
    names = (
        mentions.filter(is_unlinked("qid") & has_min_length)
        .select("entity_name")
        .distinct()
    )
    names = checkpointed(names.join(index.names, "entity_name", "left_anti"))
    labels = index.names.select(col("entity_name").alias("label"), "candidates")
    name_variants = _hash_deletion_variants(
        names, "entity_name", labels.select(F.length("label"))
    )
    label_variants = _hash_deletion_variants(
        labels, "label", names.select(F.length("entity_name"))
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it might otherwise broadcast either side.
    pairs = (
        join_skewed(name_variants.hint("merge"), label_variants, "form")
        .drop("form")
        .distinct()
    )
    for df, text_column in ((names, "entity_name"), (labels, "label")):
        pairs = join_skewed(
            pairs,
            df.withColumn(f"{text_column}_hash", xxhash64(text_column)),
            f"{text_column}_hash",
        )
    return pairs.filter(levenshtein("entity_name", "label", 1) == 1).select(
        "entity_name", "label", "candidates"
    )


def _hash_deletion_variants(
    df: DataFrame, text_column: str, other_lengths: DataFrame
) -> DataFrame:
    """Pair each string's hash with the hash (``form``) of every variant that has at most one character deleted.

    Long strings use their first and last halves as variants instead, since a single edit leaves one half intact.
    Strings whose length is not within one of any value in ``other_lengths`` cannot match and are dropped.
    """
    candidate_lengths = other_lengths.toDF("other").select(
        explode(expr("sequence(other - 1, other + 1)")).alias("length")
    )
    candidates = join_skewed(
        df.withColumn("length", F.length(text_column)),
        candidate_lengths.distinct(),
        "length",
        "left_semi",
    )
    length = col("length")
    deletion_hashes = transform(
        sequence(lit(1), length + 1),
        lambda pos: xxhash64(overlay(text_column, lit(""), pos, 1)),
    )
    half_hashes = [
        xxhash64(
            shorter_length, substring_fn(text_column, shiftright(shorter_length, 1))
        )
        for shorter_length in (length - 1, length)
        for substring_fn in (left, right)
    ]
    variant_hashes = concat(
        when(length <= _MAX_DELETION_VARIANT_LENGTH, deletion_hashes).otherwise(
            array()
        ),
        when(length >= _MAX_DELETION_VARIANT_LENGTH, array(*half_hashes)).otherwise(
            array()
        ),
    )
    return candidates.select(
        xxhash64(text_column).alias(f"{text_column}_hash"),
        explode(variant_hashes).alias("form"),
    )


def _get_single_candidates(index: AliasIndex) -> DataFrame:
    return index.names.filter(col("candidates") == 1).select(
        "entity_name", col("first_qid").alias("sole_qid")
    )


def _is_nil_person() -> Column:
    return (col("entity_type") == PERSON) & col("qid").eqNullSafe(NIL)


def _match_entities_by_suffix(entities: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return (``qid``, ``ending``) pairs where the entity's label ends with a space followed by one of ``suffixes``.

    The suffixes of a long label are together far larger than the label itself, so only those with the same word count
    as a requested suffix are generated, and the join uses only their hashes.
    """
    tokens = entities.select(
        "qid", "label", posexplode(split("label", " ")).alias("spaces", "word")
    )
    word_counts, _ = lookup_table(
        suffixes.select(size(split("ending", " ")).alias("spaces")).distinct()
    )
    candidates = tokens.join(word_counts, "spaces", "left_semi")
    suffix_hashes = candidates.select(
        "qid", expr("xxhash64(substring_index(label, ' ', -spaces)) AS hash")
    )
    hash_matches = join_skewed(
        suffix_hashes, suffixes.withColumn("hash", xxhash64("ending")), "hash"
    )
    confirmed = hash_matches.join(entities, "qid").filter(
        endswith("label", concat(lit(" "), "ending"))
    )
    return confirmed.select("qid", "ending")
