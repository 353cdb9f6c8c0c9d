"""Tests for text encoding with a vocabulary that is too large to broadcast."""

import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col

from namebridge.operators import vocabulary
from namebridge.operators.vectors import (
    MAX_BROADCAST_WORDS,
    TextEncoder,
    matrix_to_vectors,
)
from namebridge.sources.stores import load_linked_pages
from namebridge.sources.tables import read_table
from tests.support import rows_of, settings, shuffled_columns, table
from tests.test_linking import make_pages

# Words that sort differently in UTF-8 and UTF-16, are prefixes of each other, or can never appear as tokens.
EDGE_CASE_WORDS = ["é", "ｚ", "𐐨", "0", "00", "w", "\n", "", "two words"]
WORDS = EDGE_CASE_WORDS + [f"w{i}" for i in range(MAX_BROADCAST_WORDS + 5000)]
EMBEDDING_MATRIX = np.random.default_rng(0).normal(size=(len(WORDS), 300)).astype("f4")


@pytest.fixture(scope="module")
def word_vectors(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("vocabulary") / "word_vectors.parquet"
    vectors_table = pa.table(
        {"word": WORDS, "vector": matrix_to_vectors(EMBEDDING_MATRIX)}
    )
    pq.write_to_dataset(
        vectors_table, path, max_rows_per_file=4000, row_group_size=4000
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vocabulary, "WORDS_PER_FILE", 2500)
        yield read_table(spark, str(path), "word_vectors")


def test_encoding_is_exact_and_avoids_shuffle(spark, word_vectors):
    rng = random.Random(0)
    token_ids = [[i] for i in range(6)] + [
        rng.choices(range(9, len(WORDS)), k=size) for size in (2, 50, 50, 5000)
    ]
    token_ids.append(list(range(9, len(WORDS))))
    texts = [
        " ".join(["Unknown", *(WORDS[i].upper() for i in ids), "𠀀"])
        for ids in token_ids
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        encoded_df = TextEncoder(word_vectors).mean_vectors(
            make_pages(spark, texts), ["page_key"], col("text"), "packed"
        )
        assert not shuffled_columns(encoded_df)
    actual = rows_of(
        encoded_df.select(col("page_key").cast("int"), "words", "known_words", "vector")
    )
    assert [row[1:3] for row in actual] == [
        (len(ids) + 2, len(ids)) for ids in token_ids
    ]
    expected_means = [
        EMBEDDING_MATRIX[ids].sum(axis=0, dtype=float) / (len(ids) + 2)
        for ids in token_ids
    ]
    assert np.allclose([row[3] for row in actual], expected_means, rtol=1e-9)

    broadcast_encoded_df = TextEncoder(word_vectors, len(WORDS)).pack(
        encoded_df, ["page_key"], col("text"), "again"
    )
    assert broadcast_encoded_df.filter("packed = again").count() == len(texts)


def test_vocabulary_loader_does_not_require_package_on_executors(
    word_vectors, tmp_path
):
    loader = vocabulary.memory_map_vocabulary(word_vectors)
    pickled_loader = cloudpickle.dumps((loader.func, loader.args[1:]))
    script = "import pickle, sys; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-E", "-c", script],
        input=pickled_loader,
        cwd=tmp_path,
        check=True,
    )
