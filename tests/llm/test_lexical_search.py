"""Test ranked lexical search against brute-force BM25 scoring and the reference SQL."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from namebridge.llm.lexical_search import (
    TopKCollector,
    SegmentScorer,
    search,
    write_index,
)
from namebridge.llm.queries import benchmark_search_hits
from namebridge.llm.queries_sql import BENCHMARK_SEARCH_HITS_SQL
from tests.llm.samples import EDGE_CASE_TEXTS, table
from tests.support import assert_matches_sql, rows_of

ITEM_SCHEMA = "item_id bigint, text string"


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_hits(documents, items, top_k=10):
    doc_terms = [
        (doc_id, count_terms(text))
        for doc_id, text in documents
        if doc_id is not None and count_terms(text)
    ]
    n_docs = len(doc_terms)
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    hits = []
    for item_id in {item_id for item_id, _ in items} - {None}:
        query_terms, scored = (
            sum(
                (count_terms(text) for key, text in set(items) if key == item_id),
                Counter(),
            ),
            [],
        )
        for doc_id, terms in doc_terms:
            length_norm, score = 25 + 75 * terms.total() * n_docs // total_terms, 0
            for term in terms.keys() & query_terms.keys():
                idf = math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                score += (
                    query_terms[term]
                    * idf
                    * (10**9 * terms[term] // (1000 * terms[term] + 8 * length_norm))
                )
            scored += [(-score, doc_id)] if score else []
        hits += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scored)[:top_k], 1)
        ]
    return sorted(hits)


def generate_skewed_texts(seed, count, max_words):
    """Generate synthetic texts in which a few words are very frequent and most are rare."""
    rng = random.Random(seed)
    return [
        " ".join(
            f"W{int(3000 ** rng.random())}" for _ in range(rng.randint(1, max_words))
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "segment_documents, batch_bytes",
    [(8192, 1 << 20), (23, 6000)],
    ids=["whole", "in parts"],
)
def test_hits_match_brute_force(spark, tmp_path, segment_documents, batch_bytes):
    texts = generate_skewed_texts(0, 900, 80)
    documents = list(
        zip(random.Random(0).sample(range(-500, 5000), 1300), texts + [texts[0]] * 400)
    )
    items = list(
        enumerate(
            [
                *generate_skewed_texts(1, 30, 25),
                texts[0],
                "w1",
                "w1 w1 w2",
                " ".join(texts[:20]),
            ]
        )
    )
    write_index(table(spark, documents), f"{tmp_path}/index", segment_documents)
    hits_df = search(
        table(spark, items, ITEM_SCHEMA), [f"{tmp_path}/index"], batch_bytes=batch_bytes
    )
    assert rows_of(hits_df) == brute_force_hits(documents, items)


def test_handles_edge_case_rows_across_two_indexes(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "a_b-c/d:e@f[g`h{i\x7fj\x80k", "école ÉCOLE"]
    documents = [
        *enumerate(texts),
        (None, "one"),
        *[(50, "two words")] * 2,
        (50, "one one"),
    ]
    items = [
        *enumerate(texts),
        (None, "one"),
        (3, "One"),
        (3, "two"),
        (70, "unknown"),
        (71, "j k"),
    ]
    for name, batch in (("old", documents[:7]), ("new", documents[7:])):
        write_index(table(spark, batch), f"{tmp_path}/{name}")
    hits_df = search(
        table(spark, items, ITEM_SCHEMA),
        [f"{tmp_path}/old", f"{tmp_path}/new"],
        count=3,
    )
    assert rows_of(hits_df) == brute_force_hits(documents, items, 3)


def test_empty_or_zero_weight_inputs_return_no_hits(spark, tmp_path):
    items_df = table(spark, [(1, "everywhere")], ITEM_SCHEMA)
    corpora = {
        "empty": [],
        "blank": [(1, None), (2, "?")],
        "weightless": [(n, "everywhere") for n in range(600)],
    }
    for name, documents in corpora.items():
        write_index(table(spark, documents), f"{tmp_path}/{name}")
        assert rows_of(search(items_df, [f"{tmp_path}/{name}"])) == []
    assert rows_of(search(items_df.limit(0), [f"{tmp_path}/weightless"])) == []
    with pytest.raises(FileExistsError):
        write_index(table(spark, []), f"{tmp_path}/empty")


def test_prunes_term_masks_that_cannot_reach_top_k(spark, tmp_path):
    texts = generate_skewed_texts(2, 4000, 60)
    write_index(table(spark, list(enumerate(texts))).coalesce(1), f"{tmp_path}/index")
    vocabulary = ["w1", "w2", "w3", "w40", "w90", "w200"]
    doc_freqs = np.array(
        [sum(word.upper() in text.split() for text in texts) for word in vocabulary]
    )
    weights = (1000 * np.log(4000 / doc_freqs)).astype(np.int64)
    corpus_stats = (4000, len(" ".join(texts).split()))
    scored_ids = []

    class RecordingCollector(TopKCollector):
        def offer(self, doc_ids, scores):
            scored_ids.extend(doc_ids)
            super().offer(doc_ids, scores)

    (segment,) = pq.read_table(tmp_path / "index").to_batches()
    SegmentScorer(segment, pa.array(vocabulary), weights, corpus_stats).search(
        np.arange(6), np.ones(6, np.int64), RecordingCollector(10)
    )
    assert 10 <= len(set(scored_ids)) == len(scored_ids) < doc_freqs[0] / 10


def test_benchmark_search_hits_match_sql(spark, corpus):
    assert (
        assert_matches_sql(
            benchmark_search_hits(spark, str(corpus)), corpus, BENCHMARK_SEARCH_HITS_SQL
        )
        == 400
    )
