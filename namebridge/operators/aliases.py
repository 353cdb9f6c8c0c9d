"""Alias index mapping names to candidate entities.

Names are matched exactly. A name is usable only if all of its rows reference a known entity, since an incomplete
candidate list would inflate the priors of the remaining candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, min_by, when

from namebridge.functions.ids import NIL
from namebridge.operators.skew import MAX_WINDOW_ROWS, join_skewed, with_row_numbers
from namebridge.scratch import lookup_table


@dataclass(frozen=True)
class AliasIndex:
    """Usable names and their candidates.

    ``names`` has one row per ``entity_name`` with its number of ``candidates`` and its ``first_qid``.
    ``candidates`` has one row per ``entity_name`` and ``qid`` with that count, the ``prior`` and a ``rank`` sort
    key. ``entities`` has at least qid, description and instance_of. ``few_candidates`` is true when no name has
    too many candidates for a single window partition.
    """

    entities: DataFrame
    names: DataFrame
    candidates: DataFrame
    few_candidates: bool

    @classmethod
    def of(
        cls, entities: DataFrame, aliases: DataFrame, order_by: str = "alias_id"
    ) -> AliasIndex:
        """Index a knowledge base. A name's candidates are ordered by their smallest value of ``order_by``."""
        alias_rows = (
            aliases.filter(col("label") != "")
            .select("label", "qid", order_by)
            .toDF("entity_name", "qid", "rank")
        )
        min_rank = F.min("rank").alias("rank")
        names, stats = lookup_table(
            _flag_known_entities(
                alias_rows.groupBy("entity_name", "qid").agg(min_rank), entities
            )
            .groupBy("entity_name")
            .agg(
                count("*").cast("int").alias("candidates"),
                min_by("qid", "rank").alias("qid"),
                min_rank,
                bool_and("known").alias("usable"),
            )
            .filter("usable")
            .drop("usable"),
            most=F.max("candidates"),
        )
        # Most names have one candidate, already in their row; only ambiguous names are joined back to the aliases.
        ambiguous_names = names.filter(col("candidates") > 1).select(
            "entity_name", "candidates"
        )
        ambiguous_candidates = (
            join_skewed(alias_rows, ambiguous_names, "entity_name")
            .groupBy("entity_name", "candidates", "qid")
            .agg(min_rank)
        )
        candidates = names.filter(col("candidates") == 1).unionByName(
            ambiguous_candidates
        )
        return cls(
            entities,
            names.select("entity_name", "candidates", col("qid").alias("first_qid")),
            candidates.withColumn("prior", 1 / col("candidates")),
            (stats["most"] or 0) <= MAX_WINDOW_ROWS,
        )

    @classmethod
    def of_numbered(cls, entities: DataFrame, numbered: DataFrame) -> AliasIndex:
        """Rebuild an index from previously saved ``numbered`` candidates."""
        first_candidates = numbered.filter(col("candidate_no") == 1)
        names = first_candidates.select(
            "entity_name", "candidates", col("qid").alias("first_qid")
        )
        few_candidates = (
            first_candidates.filter(col("candidates") > MAX_WINDOW_ROWS).count() == 0
        )
        return cls(
            entities,
            names,
            numbered.withColumnRenamed("candidate_no", "rank"),
            few_candidates,
        )

    def numbered(self) -> DataFrame:
        """Return the candidates with ``rank`` replaced by a 1-based ``candidate_no``."""
        is_unique = col("candidates") == 1
        ambiguous_candidates = with_row_numbers(
            self.candidates.filter(~is_unique),
            ["entity_name"],
            ["rank"],
            self.few_candidates,
        )
        numbered = ambiguous_candidates.drop("group_size").unionByName(
            self.candidates.filter(is_unique).withColumn("place", lit(1))
        )
        candidate_no = col("place").cast("int").alias("candidate_no")
        return numbered.select(
            "entity_name", "qid", candidate_no, "candidates", "prior"
        )


def audit_aliases(entities: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return counts and a status per label: ``unique`` or ``ambiguous`` if usable, else ``mixed`` or ``orphan``."""
    pair_counts = (
        aliases.filter(col("label") != "")
        .groupBy("label", "qid")
        .agg(count("*").alias("rows"))
    )
    label_counts = (
        _flag_known_entities(pair_counts, entities)
        .groupBy("label")
        .agg(
            F.sum("rows").alias("row_count"),
            count("qid").alias("ids"),
            F.sum(when(col("known"), 0).otherwise(col("rows"))).alias("unknown_rows"),
        )
    )
    status = (
        when(col("unknown_rows") == col("row_count"), "orphan")
        .when(col("unknown_rows") > 0, "mixed")
        .when(col("ids") == 1, "unique")
        .otherwise("ambiguous")
    )
    return label_counts.withColumn("status", status)


def attach_candidates(mentions: DataFrame, index: AliasIndex) -> DataFrame:
    """Return one row per distinct span and candidate; a span without candidates gets one NIL row."""
    span_cols = ["page_key", "span_start", "span_end", "entity_name"]
    joined = join_skewed(
        mentions.select(span_cols).distinct(), index.numbered(), "entity_name", "left"
    )
    return joined.select(*span_cols, "qid", "candidate_no", "prior").fillna(
        {"qid": NIL, "candidate_no": 0}
    )


def compute_observed_priors(mentions: DataFrame, index: AliasIndex) -> DataFrame:
    """Estimate priors from stored links, with add-one smoothing so unseen candidates have nonzero probability."""
    key_cols = ["entity_name", "qid"]
    spans = mentions.select(*key_cols, "page_key", "span_start", "span_end").distinct()
    link_counts = spans.groupBy(key_cols).agg(count("*").alias("uses"))
    counts = (
        index.candidates.select(key_cols)
        .join(link_counts, key_cols, "left")
        .fillna({"uses": 0})
    )
    totals = counts.groupBy("entity_name").agg(F.sum(col("uses") + 1).alias("total"))
    prior = ((col("uses") + 1) / col("total")).alias("prior")
    return join_skewed(counts, totals, "entity_name").select(
        col("entity_name").alias("label"), "qid", "uses", prior
    )


def _flag_known_entities(pairs: DataFrame, entities: DataFrame) -> DataFrame:
    known_qids = entities.select("qid", lit(True).alias("known"))
    return join_skewed(pairs, known_qids, "qid", "left").fillna({"known": False})
