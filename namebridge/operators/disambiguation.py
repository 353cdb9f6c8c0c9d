"""Disambiguate names by scoring their candidates against the rest of the page in the knowledge graph.

A name with several candidates is a *target*; the sole candidate of an unambiguous name is a *reference*. Only
candidates that have relations are considered.

The scores are defined over pairs of candidates on a page, but those pairs are never materialized. Each score sums,
over one candidate's relations, the number of other candidates on the page that share the relation. These counts are
aggregated once per page and relation, so the cost grows with the relations on a page, not the square of its names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from namebridge.functions.frames import union_by_name
from namebridge.functions.ids import NIL, node_number
from namebridge.operators.aliases import AliasIndex
from namebridge.operators.linking import SCORE_TOLERANCE, flag_best_candidates
from namebridge.operators.relation_keys import (
    HUB_DEGREE_THRESHOLD,
    RelationKeys,
    is_self_key,
)
from namebridge.operators.relations import to_numeric_edges
from namebridge.operators.skew import (
    join_skewed,
    top_n_per_group,
    with_group_aggregates,
)
from namebridge.scratch import checkpointed, lookup_table, measured
from namebridge.steps import run_concurrently

TARGET_KEYS = ["page_key", "entity_name"]
_SCORING_JOIN_KEYS = ["page_key", "key"]
_CANDIDATE_COLUMNS = [*TARGET_KEYS, "qid", "rank"]
_NODE_DEGREE_COLUMNS = ["page_key", "node", "degree", "relations"]

# Takes relation key rows and whether their pages are light; returns the rows to aggregate and per-candidate aggregates.
_ScoringFn = Callable[[DataFrame, bool], tuple[DataFrame, list[Column]]]
_Scorer = Callable[[DataFrame, _ScoringFn], DataFrame]


class PageGraphs:
    """The candidates on every page, ready to be scored against the graph of (head, type, tail) ``edges``."""

    def __init__(
        self,
        mentions: DataFrame,
        index: AliasIndex,
        edges: DataFrame,
        hub_degree: int = HUB_DEGREE_THRESHOLD,
    ):
        page_names = mentions.groupBy(TARGET_KEYS).agg(
            F.min("span_start").alias("first_start")
        )
        self._spark = mentions.sparkSession
        self._keys, names = run_concurrently(
            self._spark,
            keys=partial(RelationKeys, edges, hub_degree),
            names=partial(checkpointed, page_names),
        ).values()
        self._index = index
        candidates = index.candidates.drop("prior").withColumn(
            "node", node_number("qid")
        )
        related, _ = lookup_table(join_skewed(candidates, self._keys.sizes, "node"))

        is_ambiguous = col("candidates") > 1
        ambiguous, _ = lookup_table(
            index.names.filter(is_ambiguous).select("entity_name")
        )
        self._targets = checkpointed(
            join_skewed(
                names.select(TARGET_KEYS), ambiguous, "entity_name", "left_semi"
            )
        )
        self._rivals_by_name = related.filter(is_ambiguous).drop("candidates")
        self._names = names
        self._references_by_name = related.filter(~is_ambiguous)

    def target_scores(self, skipped_pages: DataFrame | None = None) -> DataFrame:
        """Score each target's candidates against the candidates of the other targets on the page.

        ``direct`` counts the other candidates that appear in a candidate's relations. ``indirect`` sums the Dice
        coefficient of its relations with each of theirs. Both are aggregated over the whole page, minus the
        contribution of same-name candidates, which is identical on every page and is computed once per name.
        """

        def score_within_names() -> DataFrame:
            scores = self._score(
                self._rivals_by_name.withColumn("page_key", col("entity_name")),
                _score_against_candidates,
            )
            same_name_sums = struct("direct", "shared", "indirect").alias("own")
            return lookup_table(scores.select("entity_name", "qid", same_name_sums))[0]

        names = self._targets
        if skipped_pages is not None:
            names = checkpointed(
                join_skewed(names, skipped_pages, "page_key", "left_anti")
            )
        score_within_pages = partial(
            self._score, self._rivals(names), _score_against_candidates
        )
        page_scores, name_scores = run_concurrently(
            self._spark, on_page=score_within_pages, own=score_within_names
        ).values()
        direct = col("direct") - col("own.direct")
        # Compare the integer counts so that floating-point error cannot turn a zero score into a non-zero one.
        has_other_overlap = col("shared") > col("own.shared")
        indirect = when(
            has_other_overlap, col("indirect") - col("own.indirect")
        ).otherwise(0.0)
        return join_skewed(page_scores, name_scores, ["entity_name", "qid"]).select(
            *_CANDIDATE_COLUMNS,
            direct.alias("direct"),
            indirect.alias("indirect"),
            (direct + indirect).alias("score"),
        )

    def reference_scores(self) -> DataFrame:
        """Score each target's candidates against the page's references; ``refs`` is the reference count.

        Per reference, a candidate scores the fraction of its relations that the reference shares, plus 2 if it is
        the reference, or else 1 if either appears in the other's relations. ``weighted_score`` doubles the fraction
        for every reference except the one mentioned first.
        """
        return self._score(self._with_references(), _score_against_references)

    def choose(self, scores: DataFrame, score_column: str = "score") -> DataFrame:
        """Return every target with its best candidate and score, or NIL if no candidate was scored."""
        ranked = scores.select(*_CANDIDATE_COLUMNS, col(score_column).alias("score"))
        flagged = flag_best_candidates(ranked, TARGET_KEYS, self._index)
        return self._answers(
            flagged.filter("chosen").select(*TARGET_KEYS, "qid", "score")
        )

    def choose_with_fallback(self) -> DataFrame:
        """Choose by reference scores, or by target scores on pages without references; ``route`` records which."""
        ref_pages = checkpointed(
            self._references.select(
                "page_key", lit("references").alias("route")
            ).distinct()
        )
        scores = run_concurrently(
            self._spark,
            references=self.reference_scores,
            targets=partial(self.target_scores, ref_pages),
        )
        chosen = join_skewed(
            self.choose(union_by_name(*scores.values())), ref_pages, "page_key", "left"
        )
        return chosen.select(*TARGET_KEYS, "qid", "route", "score").fillna(
            {"route": "targets"}
        )

    def choose_in_rounds(self) -> DataFrame:
        """Iteratively resolve targets that have a clear winner, adding the winners to their page's references.

        A page enters the next round only if some but not all of its targets were resolved. Unresolved targets get NIL.
        """
        splits = self._by_weight(self._with_references())
        return self._answers(
            union_by_name(
                *[_resolve_targets(candidates, scorer) for candidates, scorer in splits]
            )
        )

    @cached_property
    def _references(self) -> DataFrame:
        references = join_skewed(self._names, self._references_by_name, "entity_name")
        return checkpointed(
            references.groupBy(_NODE_DEGREE_COLUMNS).agg(
                F.min("first_start").alias("first_start")
            )
        )

    def _rivals(self, names: DataFrame) -> DataFrame:
        return join_skewed(
            names.select(TARGET_KEYS), self._rivals_by_name, "entity_name"
        )

    def _answers(self, chosen: DataFrame) -> DataFrame:
        return self._targets.join(chosen, TARGET_KEYS, "left").fillna({"qid": NIL})

    def _with_references(self) -> DataFrame:
        """Return target candidates and references for pages with references; only references have a ``weight``."""
        first_reference = F.min(struct("first_start", "node"))["node"].alias("first")
        pages = self._references.groupBy("page_key").agg(
            F.count("*").alias("refs"), first_reference
        )
        candidates = join_skewed(
            union_by_name(self._rivals(self._targets), self._references),
            pages,
            "page_key",
        )
        weight = when(
            col("entity_name").isNull(),
            when(col("node") == col("first"), 1).otherwise(2),
        )
        return checkpointed(
            candidates.withColumn("weight", weight).drop("first", "first_start")
        )

    def _score(self, candidates: DataFrame, scoring_fn: _ScoringFn) -> DataFrame:
        return union_by_name(
            *[
                scorer(split, scoring_fn)
                for split, scorer in self._by_weight(candidates)
            ]
        )

    def _by_weight(self, candidates: DataFrame) -> list[tuple[DataFrame, _Scorer]]:
        """Split the candidates by light and heavy pages, and pair each split with its scorer."""
        light, heavy = self._keys.split(candidates)
        return [(light, self._score_light)] + (
            [] if heavy is None else [(heavy, self._score_heavy)]
        )

    def _score_light(self, candidates: DataFrame, scoring_fn: _ScoringFn) -> DataFrame:
        key_stats, aggs = scoring_fn(
            self._keys.expand_light(candidates).withColumn("copies", lit(1)), True
        )
        return key_stats.groupBy(_CANDIDATE_COLUMNS).agg(*aggs)

    def _score_heavy(self, df: DataFrame, scoring_fn: _ScoringFn) -> DataFrame:
        """Score each entity once per page, since a heavy page may mention it under thousands of aliases."""
        entities = df.groupBy(df.drop("entity_name", "rank").columns).agg(
            F.count("*").alias("copies")
        )
        key_stats, aggs = scoring_fn(
            self._keys.expand_heavy(checkpointed(entities)), False
        )
        return join_skewed(
            df.select(_CANDIDATE_COLUMNS),
            key_stats.groupBy("page_key", "qid").agg(*aggs),
            ["page_key", "qid"],
        )


def assign_name_roles(
    mentions: DataFrame, index: AliasIndex, edges: DataFrame
) -> DataFrame:
    """Label each page's names ``reference``, ``target``, ``isolated`` or ``unknown``, and list candidates with relations."""
    heads = to_numeric_edges(edges).select(col("head").alias("node")).distinct()
    related = (
        join_skewed(
            index.candidates.withColumn("node", node_number("qid")),
            heads,
            "node",
            "left_semi",
        )
        .groupBy("entity_name")
        .agg(sort_array(collect_list(struct("rank", "qid")))["qid"].alias("related"))
    )
    names = index.names.join(related, "entity_name", "left")
    role = (
        when(col("candidates").isNull(), "unknown")
        .when(col("candidates") > 1, "target")
        .when(col("related").isNull(), "isolated")
        .otherwise("reference")
    )
    return join_skewed(
        mentions.select(TARGET_KEYS).distinct(), names, "entity_name", "left"
    ).select(
        *TARGET_KEYS,
        role.alias("role"),
        coalesce("candidates", lit(0)).alias("candidates"),
        coalesce("related", array()).alias("related"),
    )


def compare_scoring_methods(mentions: DataFrame, graphs: PageGraphs) -> DataFrame:
    """Count, per ambiguous name, how often the two scoring methods agree with each other and with the stored links."""
    stored = (
        mentions.select(*TARGET_KEYS, "qid")
        .filter(col("qid") != NIL)
        .distinct()
        .withColumn("stored", lit(True))
    )

    def evaluate(scores: DataFrame, route: str) -> DataFrame:
        chosen = graphs.choose(scores).join(stored, [*TARGET_KEYS, "qid"], "left")
        return chosen.select(*TARGET_KEYS, struct("qid", "stored").alias(route))

    joined = evaluate(graphs.target_scores(), "targets").join(
        evaluate(graphs.reference_scores(), "references"), TARGET_KEYS
    )
    both_resolved = (col("targets.qid") != NIL) & (col("references.qid") != NIL)
    return joined.groupBy("entity_name").agg(
        F.count("*").alias("pages"),
        count_if(both_resolved).alias("both_decided"),
        count_if(both_resolved & (col("targets.qid") == col("references.qid"))).alias(
            "agreed"
        ),
        F.count("targets.stored").alias("targets_as_stored"),
        F.count("references.stored").alias("references_as_stored"),
    )


def _score_against_candidates(
    keys: DataFrame, light: bool
) -> tuple[DataFrame, list[Column]]:
    """Build the rows and aggregates that score each candidate against the rest of its page; ``shared`` counts common tails."""
    # Dice terms vary only by the other candidate's degree, so count candidates per key and degree. 0 marks a self key.
    bucketed = keys.withColumn(
        "filed_under", when(is_self_key(), 0).otherwise(col("degree"))
    )
    degree_counts = with_group_aggregates(
        bucketed, [*_SCORING_JOIN_KEYS, "filed_under"], light, holders=F.sum("copies")
    )
    entry = struct(
        col("filed_under").alias("their_degree"), col("holders").alias("with_it")
    )
    key_stats = with_group_aggregates(
        degree_counts, _SCORING_JOIN_KEYS, light, by_degree=collect_set(entry)
    )
    match_count = col("tails") * (
        col("with_it") - (col("their_degree") == col("degree")).cast("int")
    )
    is_direct = col("their_degree") == 0
    shared = when(is_direct, 0).otherwise(match_count)
    return key_stats.select("*", inline("by_degree")), [
        F.sum(when(is_direct, match_count).otherwise(0)).alias("direct"),
        F.sum(shared).alias("shared"),
        F.sum(2 * shared / (col("degree") + col("their_degree"))).alias("indirect"),
    ]


def _score_against_references(
    keys: DataFrame, light: bool
) -> tuple[DataFrame, list[Column]]:
    """Build the rows and aggregates that score each target candidate against the page's references.

    A candidate's self key matches the references that link to it (1 each) and itself if it is a reference (2).
    Its tail keys match the references it links to. These add 1 each unless the link is mutual and has therefore
    been counted already. For a self-loop, the 1 added under the self key is subtracted again.
    """
    is_reference = col("weight").isNotNull()
    key_stats = with_group_aggregates(
        keys,
        _SCORING_JOIN_KEYS,
        light,
        present=count_if(is_reference & is_self_key()),
        sharers=count_if(is_reference & ~is_self_key()),
        weights=F.sum(when(is_reference & ~is_self_key(), col("weight")).otherwise(0)),
    )
    present = col("present")
    relation_fraction = col("ways") / col("relations")
    bonus = (
        when(is_self_key(), col("sharers") + 2 * present)
        .when(col("key") == col("node"), -present)
        .when(col("mutual"), 0)
        .otherwise(present)
    )
    return key_stats.filter(~is_reference), [
        F.max("refs").alias("refs"),
        F.sum(relation_fraction * col("sharers") + bonus).alias("score"),
        F.sum(relation_fraction * col("weights") + bonus).alias("weighted_score"),
    ]


def _resolve_targets(candidates: DataFrame, scorer: _Scorer) -> DataFrame:
    """Resolve targets iteratively and return each resolved one with its winner, round and score in that round."""
    resolved = []
    for iteration in count(1):
        results, metrics = lookup_table(
            _select_winners(scorer(candidates, _score_against_references)),
            won=F.count("winner"),
        )
        winners = results.filter(col("winner").isNotNull()).withColumnRenamed(
            "winner", "qid"
        )
        resolved.append(
            winners.select(
                *TARGET_KEYS, "qid", lit(iteration).alias("settled_round"), "score"
            )
        )
        if metrics["won"] in (0, metrics["rows"]):
            break
        candidates, metrics = measured(_apply_winners(candidates, results), iteration)
        if not metrics["rows"]:
            break
    return union_by_name(*resolved)


def _select_winners(scores: DataFrame) -> DataFrame:
    """Return each target's top ``score``, with a ``winner`` if it is positive and leads by more than the tolerance."""
    top_score = F.max("score")
    second_score = F.max(when(col("place") == 2, col("score")))
    has_winner = (top_score > 0) & (
        second_score.isNull() | (top_score - second_score > SCORE_TOLERANCE)
    )
    top_two = top_n_per_group(scores, TARGET_KEYS, [desc("score")], 2).groupBy(
        TARGET_KEYS
    )
    return top_two.agg(
        when(has_winner, min_by("qid", "place")).alias("winner"),
        top_score.alias("score"),
    )


def _apply_winners(candidates: DataFrame, results: DataFrame) -> DataFrame:
    """Keep partially resolved pages, drop losing candidates and merge the winners into the deduplicated references."""
    page_counts = results.groupBy("page_key").agg(
        F.count("winner").alias("won"), F.count("*").alias("asked")
    )
    active = join_skewed(
        candidates,
        page_counts.filter("0 < won AND won < asked"),
        "page_key",
        "left_semi",
    )
    with_winners = join_skewed(active, results.drop("score"), TARGET_KEYS, "left")
    is_reference = col("weight").isNotNull()
    references = (
        with_winners.filter(is_reference | (col("qid") == col("winner")))
        .select(*_NODE_DEGREE_COLUMNS, lit(1).alias("weight"))
        .distinct()
    )
    unresolved = with_winners.filter(~is_reference & col("winner").isNull()).drop(
        "winner"
    )
    return union_by_name(unresolved, references)
