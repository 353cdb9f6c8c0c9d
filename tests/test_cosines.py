"""Test batched cosine similarity over packed texts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from namebridge.operators.vectors import (
    _compute_cosines,
    _VectorAggregator,
    normalize_rows,
)
from namebridge.operators.vocabulary import Vocabulary


def test_computes_batch_cosines_without_materializing_all_vectors():
    rng = np.random.default_rng(2)
    embeddings = rng.normal(size=(500, 300))
    word_ids = rng.integers(500, size=(2, 10_000, 3), dtype=np.int32)
    aggregator = _VectorAggregator(
        Vocabulary(pa.array([f"w{i:03}" for i in range(500)]), [embeddings])
    )
    packed = [
        aggregator.packed(side.ravel(), np.full(len(side), 3)) for side in word_ids
    ]
    left, right = (normalize_rows(embeddings[side].sum(axis=1)) for side in word_ids)
    tracemalloc.start()
    cosines = _compute_cosines(aggregator, *packed)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.allclose(cosines, (left * right).sum(axis=1))
    assert peak_bytes < left.nbytes
