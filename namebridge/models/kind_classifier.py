"""Predict an entity's class from its name and description when the source does not provide one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    transform,
    try_element_at,
    xxhash64,
)

from namebridge.functions.text import words
from namebridge.models.term_counts import TermCounts


def is_held_out() -> Column:
    """Return a predicate that holds out about 20% of labelled entities for evaluation, by their id's last digit."""
    return col("instance_of").isNotNull() & col("qid").rlike(r"[05]\z")


def fit_kind_classifier(entities: DataFrame) -> TermCounts:
    """Train a classifier on entities with a non-null ``instance_of``. Supports any number of classes."""
    labelled = entities.filter(col("instance_of").isNotNull())
    return TermCounts.untrained(entities.sparkSession).trained(
        labelled, _terms(), "instance_of"
    )


def predict_kinds(entities: DataFrame, classifier: TermCounts) -> DataFrame:
    """Add a ``predicted`` column with each entity's predicted class."""
    return classifier.predict(entities, _terms(), "predicted")


def _terms() -> Column:
    """Build hashed features from all words in the name and description.

    The name's last word and the description's first word usually indicate the class, so each gets an extra feature.
    """
    name_words, description_words = (
        words(coalesce(column, lit(""))) for column in ("label", "description")
    )
    last_word = try_element_at(name_words, lit(-1))
    first_word = get(description_words, 0)
    return concat(
        array(xxhash64(lit("last"), last_word), xxhash64(lit("first"), first_word)),
        transform(name_words, lambda word: xxhash64(lit("name"), word)),
        transform(description_words, lambda word: xxhash64(word)),
    )
