"""Link spans to entities using priors and the similarity of their context to each candidate's description."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    inline_outer,
    lit,
    sort_array,
    struct,
    when,
)

from namebridge.functions.entity_types import is_published_type, class_to_entity_type
from namebridge.operators.aliases import AliasIndex
from namebridge.operators.contexts import context_texts
from namebridge.operators.dictionary import Dictionary
from namebridge.operators.skew import (
    MAX_WINDOW_ROWS,
    join_skewed,
    repartition_by_key,
    with_group_aggregates,
)
from namebridge.operators.vectors import TextEncoder, description_text
from namebridge.scratch import checkpointed, lookup_table
from namebridge.steps import run_concurrently

# Scores within this tolerance are ties, so that floating-point summation order never decides a link.
SCORE_TOLERANCE = 1e-9

SPAN_KEYS = ("page_key", "span_start", "span_end", "entity_name")


class DictionaryLinker:
    """Finds the index's names in pages and links each to its best candidate. Requires no training."""

    def __init__(self, index: AliasIndex, encoder: TextEncoder):
        types = index.entities.select(
            "qid", class_to_entity_type().alias("entity_type")
        )
        names = join_skewed(
            index.names.withColumnRenamed("first_qid", "qid"), types, "qid"
        )
        results = run_concurrently(
            types.sparkSession,
            dictionary=partial(Dictionary, names, needs_context=col("candidates") > 1),
            rivals=partial(_build_candidate_lookup, index, encoder),
        )
        self._dictionary, (self._rivals, metrics) = (
            results["dictionary"],
            results["rivals"],
        )
        self._rivals_are_broadcast = metrics["broadcast"]
        self._encoder = encoder
        self._index = index

    def scores(self, pages: DataFrame) -> DataFrame:
        """Return one row per span and candidate, with its ``prior``, ``score`` and ``chosen`` flag.

        With prior p and cosine similarity s the score is p + s - p*s. A sole candidate scores 1 regardless of context,
        so only the spans of ambiguous names are encoded. The pages are read once and never shuffled.
        """
        spans = checkpointed(self._dictionary.find_in_context(pages, self._encoder))
        unambiguous = spans.filter(col("candidates") == 1).withColumns(
            {"prior": lit(1.0), "score": lit(1.0), "chosen": lit(True)}
        )
        ambiguous = spans.filter(col("candidates") > 1).select(*SPAN_KEYS, "context")
        if self._rivals_are_broadcast and self._index.few_candidates:
            # The broadcast join preserves partitioning, so repartition by page before spans fan out to candidates.
            ambiguous = repartition_by_key(ambiguous, "page_key")
        prior = col("prior")
        similarity = col("likeness")
        scored = (
            join_skewed(ambiguous, self._rivals, "entity_name")
            .withColumn("likeness", self._encoder.cosine("context", "meaning"))
            .select(
                *SPAN_KEYS,
                "qid",
                "entity_type",
                "rank",
                prior,
                (prior + similarity - prior * similarity).alias("score"),
            )
        )
        flagged = flag_best_candidates(scored, ["page_key", "span_start"], self._index)
        columns = [*SPAN_KEYS, "entity_type", "qid", "prior", "score", "chosen"]
        return unambiguous.select(columns).unionByName(flagged.select(columns))

    def __call__(self, pages: DataFrame) -> DataFrame:
        """Return the publishable mentions in the pages, each with its ``entity_type`` and ``qid``."""
        return (
            self.scores(pages)
            .filter(col("chosen") & is_published_type())
            .select(*SPAN_KEYS, "entity_type", "qid")
        )


def get_ambiguous_candidates(index: AliasIndex, encoder: TextEncoder) -> DataFrame:
    """Return the candidates of ambiguous names, with their ``entity_type`` and packed description vector (``meaning``).

    A saved index already contains the vectors; otherwise only the required descriptions are encoded here.
    """
    return _build_candidate_lookup(index, encoder)[0]


def flag_best_candidates(
    scores: DataFrame, keys: Sequence[str], index: AliasIndex
) -> DataFrame:
    """Add ``chosen``: true for each key's row with the highest ``score``, breaking ties by lowest ``rank``.

    A key's rows are candidates of one ``entity_name``. Only names with too many candidates for a window function
    fall back to aggregation.
    """

    def add_chosen_flag(df: DataFrame, use_window: bool) -> DataFrame:
        df = with_group_aggregates(df, keys, use_window, highest=F.max("score"))
        has_top_score = col("score") >= col("highest") - SCORE_TOLERANCE
        df = with_group_aggregates(
            df, keys, use_window, best=F.min(when(has_top_score, col("rank")))
        )
        return df.withColumn("chosen", col("rank") == col("best")).drop(
            "highest", "best"
        )

    if index.few_candidates:
        return add_chosen_flag(scores, True)
    skewed_names, _ = lookup_table(
        index.names.filter(col("candidates") > MAX_WINDOW_ROWS).select("entity_name")
    )
    scores = checkpointed(scores)
    non_skewed, skewed = (
        join_skewed(scores, skewed_names, "entity_name", how)
        for how in ("left_anti", "left_semi")
    )
    return add_chosen_flag(non_skewed, True).unionByName(add_chosen_flag(skewed, False))


def with_contexts(
    spans: DataFrame,
    pages: DataFrame,
    encoder: TextEncoder,
    needs_context: str | None = None,
) -> DataFrame:
    """Add a packed ``context`` vector to each span; see ``context_texts``."""
    packed = encoder.pack(
        context_texts(spans, pages, needs_context),
        ["page_key", "context_no"],
        col("context"),
        "context",
    )
    return packed.select("page_key", inline("spans"), "context")


def collect_mention_lists(pages: DataFrame, mentions: DataFrame) -> DataFrame:
    """Add each page's distinct ``mentions`` to ``pages`` as a sorted array, empty if it has none."""
    mention = struct(
        "span_start",
        "span_end",
        "entity_type",
        "entity_name",
        col("qid").alias("wikipedia"),
    )
    mention_lists = mentions.groupBy("page_key").agg(
        sort_array(collect_set(mention)).alias("mentions")
    )
    return pages.join(mention_lists, "page_key", "left").withColumn(
        "mentions", coalesce("mentions", array())
    )


def explode_mention_lists(mention_lists: DataFrame) -> DataFrame:
    """Invert ``collect_mention_lists``: return one row per mention, and one row of nulls for a page without any."""
    page_cols = [name for name in mention_lists.columns if name != "mentions"]
    return mention_lists.select(*page_cols, inline_outer("mentions")).select(
        *page_cols,
        "span_start",
        "span_end",
        "entity_name",
        "entity_type",
        col("wikipedia").alias("qid"),
    )


def find_changed_links(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Return the spans whose link differs between two runs' mention lists, as ``gained``, ``lost`` or ``moved``.

    Each run has one list per page. Most lists are unchanged, so they are compared whole before any is exploded.
    """
    sides = {"old_qid": old_lists, "new_qid": new_lists}
    before, after = (
        df.select("page_key", col("mentions").alias(name)) for name, df in sides.items()
    )
    changed_pages = checkpointed(
        before.join(after, "page_key", "full").filter("NOT old_qid <=> new_qid")
    )
    old_spans, new_spans = (
        changed_pages.select("page_key", inline(name)).select(
            *SPAN_KEYS, col("wikipedia").alias(name)
        )
        for name in sides
    )
    change_type = (
        when(col("old_qid").isNull(), "gained")
        .when(col("new_qid").isNull(), "lost")
        .otherwise("moved")
    )
    changed_spans = old_spans.join(new_spans, list(SPAN_KEYS), "full").filter(
        ~col("old_qid").eqNullSafe(col("new_qid"))
    )
    return changed_spans.withColumn("change", change_type)


def _build_candidate_lookup(
    index: AliasIndex, encoder: TextEncoder
) -> tuple[DataFrame, dict]:
    candidates = index.candidates.filter(col("candidates") > 1)
    entities = index.entities
    if "meaning" not in entities.columns:
        candidate_entities = entities.join(
            candidates.select("qid").distinct(), "qid", "left_semi"
        )
        entities = encoder.pack(
            candidate_entities, ["qid"], description_text(), "meaning"
        )
    entity_vectors = entities.select(
        "qid", class_to_entity_type().alias("entity_type"), "meaning"
    )
    return lookup_table(join_skewed(candidates, entity_vectors, "qid"))
