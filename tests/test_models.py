"""Tests that evaluate the models on held-out data."""

import random
import re

import numpy as np
import pytest
from namebridge.models.kind_classifier import fit_kind_classifier, predict_kinds
from namebridge.models.word_vectors import learn_word_vectors
from namebridge.queries.inputs import QueryInputs
from tests.support import rows_of, table


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return QueryInputs(spark, str(data_root / "sf0.01"))


def assert_valid_spans(spans, texts):
    assert all(
        start < end and texts[key][start:end] == text for key, start, end, text in spans
    )
    assert all(a[2] <= b[1] for a, b in zip(spans, spans[1:]) if a[0] == b[0])


@pytest.mark.parametrize("known_class", [None, "town"])
def test_classifier_predicts_constant_with_fewer_than_two_classes(spark, known_class):
    entities_df = table(
        spark,
        "kb_entities",
        "qid label instance_of",
        [("Q1", None, known_class), ("Q2", "", None)],
    )
    assert (
        rows_of(
            predict_kinds(entities_df, fit_kind_classifier(entities_df)), "predicted"
        )
        == [(known_class,)] * 2
    )


def test_word_vector_nearest_neighbors_share_topic(spark):
    rng = random.Random(9)
    topics = [[f"{topic}{i}" for i in range(12)] for topic in "abcdef"]
    texts = [
        " ".join(rng.choices([*rng.choice(topics), "the", "THE"], k=20))
        for _ in range(300)
    ]
    corpus_df = spark.createDataFrame(
        [(text,) for text in [*texts, None, "", "alone", "a1 a2 aonce a3 a4"]],
        "text string",
    )
    vectors = {
        word: np.array(vector) / np.linalg.norm(vector)
        for word, vector in learn_word_vectors(corpus_df).collect()
    }
    assert set(vectors) == {
        "the",
        "alone",
        "aonce",
        *(word for topic in topics for word in topic),
    }
    for word in set(vectors) - {"the", "alone"}:
        assert (
            max(
                set(vectors) - {word}, key=lambda other: vectors[word] @ vectors[other]
            )[0]
            == word[0]
        )
