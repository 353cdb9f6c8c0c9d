"""Tests for learning word vectors when most words are too rare to be broadcast."""

import random
from collections import Counter

import numpy as np
import pytest

from namebridge.models import word_vectors
from tests.support import settings, get_shuffle_columns


@pytest.mark.parametrize(
    "most_common", [15, 10_000], ids=["few common words", "all words common"]
)
def test_vectors_match_reference_and_symmetric_pairs_are_shuffled_once(
    spark, monkeypatch, most_common
):
    monkeypatch.setattr(word_vectors, "MOST_COMMON_WORDS", most_common)
    rng = random.Random(4)
    texts = [
        [f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(6, 14))]
        for _ in range(60)
    ]
    word_counts = Counter(word for text in texts for word in text)
    context_pairs = [
        (word, context)
        for text in texts
        for i, word in enumerate(text)
        for context in text[i + 1 : i + 6]
    ]
    words_df = spark.createDataFrame([(word,) for word in word_counts], "word string")
    word_hashes = dict(
        words_df.selectExpr(
            "word", "transform(array(0, 1), seed -> xxhash64(seed, xxhash64(word)))"
        ).collect()
    )
    raw_vectors = {word: np.zeros(300) for word in word_counts}
    smoothed_total = sum(count**0.75 for count in word_counts.values())
    for (word, context), count in Counter(
        ordered_pair for pair in context_pairs for ordered_pair in {pair, pair[::-1]}
    ).items():
        ppmi = max(
            np.log(
                count
                * smoothed_total
                / (10 * word_counts[word] * word_counts[context] ** 0.75)
            ),
            0,
        )
        for hash_value in word_hashes[context]:
            raw_vectors[word][hash_value % 300] += np.sign(hash_value) * ppmi

    texts_df = spark.createDataFrame(
        [(" ".join(text),) for text in texts], "text string"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        vectors_df = word_vectors.learn_word_vectors(texts_df)
        vectors = dict(vectors_df.collect())
        shuffle_schemas = [dict(columns) for columns in get_shuffle_columns(vectors_df)]
    assert vectors.keys() == raw_vectors.keys()
    for word, raw_vector in raw_vectors.items():
        sif_weight = 1e-3 / (1e-3 + word_counts[word] / word_counts.total())
        assert np.allclose(
            vectors[word], sif_weight * raw_vector / np.linalg.norm(raw_vector)
        )
    assert (
        sum(
            {"count", "_groupingexpression"} <= columns.keys()
            for columns in shuffle_schemas
        )
        == 1
    )
    assert (
        sum({"count", "commoner_uses"} <= columns.keys() for columns in shuffle_schemas)
        == 1
    )
