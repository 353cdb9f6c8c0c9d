"""Test word hashing against a regex tokenizer, and logistic regression against its optimality condition."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from namebridge.llm import logistic
from namebridge.llm.words import WordHasher, iter_text_slices
from tests.llm.samples import EDGE_CASE_TEXTS

TEXTS = pa.array([text or "" for text in EDGE_CASE_TEXTS * 2])


@pytest.mark.parametrize("symbols", [False, True])
def test_hashes_are_equal_iff_words_are_equal(symbols):
    pattern = r"[一-鿿]|[^\W_]+" + r"|(?:[^\w\s]|_)+" * symbols
    row_word_pairs = [
        (row, word)
        for row, text in enumerate(pc.utf8_lower(TEXTS))
        for word in re.findall(pattern, text.as_py())
    ]
    hashes, row_indices = WordHasher(symbols)(TEXTS)
    assert row_indices.tolist() == [row for row, _ in row_word_pairs]
    words = [word for _, word in row_word_pairs]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


def test_slices_preserve_all_texts_in_order():
    slices = list(iter_text_slices(TEXTS, 20))
    assert len(slices) > 5
    assert pa.concat_arrays(slices) == TEXTS


def test_logistic_regression_converges_and_skips_unlabelled_rows():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(400, 6))
    labels = (dense @ [2, -1, 0, 0, 1, 0] + rng.logistic(size=400) > 1).astype(float)
    labels[300:] = np.nan
    rows, columns = np.nonzero(dense)
    features = logistic.SparseMatrix(rows, columns, dense[rows, columns], 400)
    weights = logistic.fit(features, 8, labels, penalty=1.0)
    errors = (features.probabilities(weights) - labels)[:300]
    assert np.abs(errors @ dense[:300] + weights[:6]).max() < 0.05
    assert weights[6:8].tolist() == [0, 0]
