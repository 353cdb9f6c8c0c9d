"""Lookups in the external knowledge source, implemented as joins against a snapshot.

Ids and names are passed as DataFrames and joined, so there are no request size limits or failed requests to handle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    sort_array,
)

from namebridge.functions.text import title_case
from namebridge.operators.skew import join_skewed, top_n_per_group

INSTANCE_OF = "P31"
SUBCLASS_OF = "P279"
HUMAN = "Q5"

# Searches with more hits than this are too ambiguous to return candidates.
MAX_SEARCH_HITS = 10
# Tags that tell a curator whether a row was found by id lookup or by name search.
FOUND_BY_ID = "w"
FOUND_BY_SEARCH = "s"


def get_texts_in_language(entries_col: str, language: str) -> Column:
    """Return the distinct non-null ``aliases`` or ``translations`` texts in ``language``. The array is never null."""
    texts = F.filter(entries_col, lambda entry: entry["lang"] == language)["text"]
    return coalesce(array_distinct(array_compact(texts)), array())


@dataclass(frozen=True)
class Snapshot:
    """The knowledge source's ``source_items`` and ``source_claims`` tables."""

    items: DataFrame
    claims: DataFrame

    def best_claims(self, prop: str) -> DataFrame:
        """Return ``qid`` and ``claim_value`` for the best-ranked statements of a property."""
        return self.claims.filter(col("truthy") & (col("prop") == prop)).select(
            "qid", "claim_value"
        )

    def classified_ids(self, humans_only: bool = False) -> DataFrame:
        """Return the distinct ids that have an instance-of claim, optionally restricted to humans."""
        claims = self.best_claims(INSTANCE_OF)
        return (
            (claims.filter(col("claim_value") == HUMAN) if humans_only else claims)
            .select("qid")
            .distinct()
        )

    def with_label(self, df: DataFrame, id_col: str, label_col: str) -> DataFrame:
        """Add the label of the item referenced by ``id_col``, falling back to the id if there is no label."""
        labels = self.items.select(
            col("qid").alias(id_col), col("label").alias(label_col)
        )
        labelled = join_skewed(df, labels, id_col, "left")
        return labelled.withColumn(label_col, coalesce(label_col, id_col))

    def class_labels(self, ids: DataFrame) -> DataFrame:
        """Return ``qid`` and ``instance_of`` for ids that have a class, using the class label that sorts first."""
        claims = join_skewed(
            self.best_claims(INSTANCE_OF), ids.select("qid"), "qid", "left_semi"
        )
        labelled = self.with_label(claims, "claim_value", "instance_of")
        return labelled.groupBy("qid").agg(F.min("instance_of").alias("instance_of"))

    def describe(self, ids: DataFrame) -> DataFrame:
        """Return the label, description and one class for each distinct id that matches an item with a class."""
        summaries = get_item_summaries(self.items).join(
            self.class_labels(ids.select("qid").distinct()), "qid"
        )
        return summaries.select("qid", "label", "description", "instance_of")

    def english_aliases(self, ids: DataFrame) -> DataFrame:
        """Return one row of ``qid``, ``label`` and ``sitelinks`` per English alias of the given ids."""
        matched_items = self.items.join(
            ids.select("qid").distinct(), "qid", "left_semi"
        )
        return matched_items.select(
            "qid",
            explode(get_texts_in_language("aliases", "en")).alias("label"),
            "sitelinks",
        )

    def lookup_by_id(
        self, links: DataFrame, language: str | None = None, humans_only: bool = False
    ) -> DataFrame:
        """Look up the item for each distinct (``name``, ``qid``) pair, labelled in ``language`` where available."""
        summaries = get_item_summaries(self.items, language).join(
            self.classified_ids(humans_only), "qid", "left_semi"
        )
        return _tag_results(
            join_skewed(links.select("name", "qid").distinct(), summaries, "qid"),
            FOUND_BY_ID,
        )

    def search(self, names: DataFrame, humans_only: bool = False) -> DataFrame:
        """Search labels, descriptions and English aliases for an exact match on each row's ``name``.

        Names are title-cased when ``humans_only`` is set. Each input row yields one row per matching item, with
        ``hits`` and the item summary added. A name with no hits or too many yields one row with a null summary.
        """
        queries = names.withColumn(
            "text", title_case("name") if humans_only else col("name")
        )
        items = self.items.join(self.classified_ids(humans_only), "qid", "left_semi")
        searchable_texts = concat(
            array("label", "description"), get_texts_in_language("aliases", "en")
        )
        texts = items.select(
            *_item_summary_columns(),
            explode(array_distinct(searchable_texts)).alias("text"),
        )
        matches = join_skewed(
            texts, queries.select("text").distinct(), "text", "left_semi"
        )
        hit_counts = matches.groupBy("text").agg(count("*").alias("hits"))
        # Texts over the hit limit return no items anyway, so this cap drops no results.
        top_matches = (
            top_n_per_group(matches, ["text"], ["qid"], MAX_SEARCH_HITS)
            .drop("place")
            .withColumnRenamed("text", "found_text")
        )
        results = hit_counts.join(
            top_matches,
            (col("text") == col("found_text")) & (col("hits") <= MAX_SEARCH_HITS),
            "left",
        )
        return (
            join_skewed(queries, results, "text", "left")
            .drop("text", "found_text")
            .fillna({"hits": 0})
        )

    def lookup_by_name(self, names: DataFrame, humans_only: bool = False) -> DataFrame:
        """Return the items matching each distinct ``name``, omitting names with no hits or too many."""
        results = self.search(names.select("name").distinct(), humans_only)
        return _tag_results(results.filter(col("qid").isNotNull()), FOUND_BY_SEARCH)


def get_item_summaries(items: DataFrame, language: str | None = None) -> DataFrame:
    """Summarize each item for curators: id, label (default: the id), description (default: empty) and sitelinks."""
    return items.select(*_item_summary_columns(language))


def describe_with_aliases(ids: DataFrame, items: DataFrame) -> DataFrame:
    """Return the summary and sorted English aliases of each item in ``ids``, whether or not it has a class."""
    matched_items = items.join(ids.select("qid").distinct(), "qid", "left_semi")
    return matched_items.select(
        *_item_summary_columns(),
        sort_array(get_texts_in_language("aliases", "en")).alias("aliases"),
    )


def _item_summary_columns(language: str | None = None) -> list[Column]:
    translated = (
        [array_min(get_texts_in_language("translations", language))] if language else []
    )
    return [
        col("qid"),
        coalesce(*translated, "label", "qid").alias("label"),
        coalesce("description", lit("")).alias("description"),
        col("sitelinks"),
    ]


def _tag_results(results: DataFrame, tag: str) -> DataFrame:
    return results.select(
        "name", "qid", "label", "description", "sitelinks", lit(tag).alias("tag")
    )
