"""Queries for annotation validation, training data preparation and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namebridge.operators.annotations import (
    candidate_recall,
    dictionary_spans,
    label_census,
    score_spans,
    split_link_examples,
    token_tags,
    valid_spans,
)
from namebridge.plans.ingest_jobs import check_annotations
from namebridge.queries.inputs import QueryInputs
from namebridge.scratch import new_work_dir


def annotation_span_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each annotated span's validation status, with corrected offsets where its text can be found."""
    output = new_work_dir(spark, "span-check")
    check_annotations(QueryInputs(spark, data_dir)["annotations"], output)
    checked_spans = spark.read.parquet(f"{output}/rows")
    return checked_spans.select(
        "example_id", "entry_no", "label", "status", "fixed_start", "fixed_end"
    )


def annotation_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label usage and flag labels that a general-purpose NER model does not support."""
    return label_census(QueryInputs(spark, data_dir)["annotations"])


def annotation_token_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the training annotations and assign BILUO tags for NER training."""
    return token_tags(QueryInputs(spark, data_dir).annotations("train")).drop(
        "span_end", "spaced"
    )


def linker_examples_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each entity's linking examples into train (the first 90%) and test (the rest)."""
    return split_link_examples(QueryInputs(spark, data_dir).annotations("link"))


def linker_candidate_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a linking example's gold entity is among the index's candidates, and how often it is first."""
    return candidate_recall(
        linker_examples_split(spark, data_dir), QueryInputs(spark, data_dir).index()
    )


def ner_gold_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label precision and recall of dictionary-based NER against the gold annotations."""
    inputs = QueryInputs(spark, data_dir)
    gold = inputs.annotations("gold")
    return score_spans(dictionary_spans(gold, inputs.index()), valid_spans(gold))
