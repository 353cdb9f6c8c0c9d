"""Tests for dictionary matching, text vectors, sampling and the restartable linking jobs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from namebridge import scratch
from namebridge.operators import linking
from namebridge.operators.aliases import AliasIndex
from namebridge.operators.linking import DictionaryLinker, explode_mention_lists
from namebridge.operators.mention_reports import audit_spans
from namebridge.operators.pages import classify_pages, get_ready_texts, sentences
from namebridge.operators.vectors import TextEncoder
from namebridge.sources.stores import load_linked_pages
from tests.support import rows_of, settings, shuffled_columns, table

VECTORS = {
    word: np.random.default_rng(seed).normal(size=300).astype("f4")
    for seed, word in enumerate(["sea", "law", "no"])
}


@pytest.fixture(scope="module")
def word_vectors(spark):
    return table(
        spark,
        "word_vectors",
        "word vector",
        [(word, vector.tolist()) for word, vector in VECTORS.items()],
    )


@pytest.fixture(scope="module")
def kb(spark):
    entities = [("Q1", "sea", "river"), ("Q2", "law", "human"), ("Q3", None, "holiday")]
    aliases = [("Q1", "Ana"), ("Q2", "Ana"), ("Q3", "May Day")]
    return (
        table(spark, "kb_entities", "qid description instance_of", entities),
        table(spark, "kb_aliases", "qid label", aliases),
    )


def make_pages(spark, texts):
    return spark.createDataFrame(
        [(str(key), text) for key, text in enumerate(texts)],
        "page_key string, text string",
    )


def brute_force_match(text, names):
    offset = 0
    while offset < len(text):
        matches = [
            name
            for name in names
            if text.startswith(name, offset)
            and not text[offset + len(name) :][:1].isalnum()
        ]
        if matches and not text[:offset][-1:].isalnum():
            name = max(matches, key=len)
            yield offset, offset + len(name), name
            offset += len(name)
        else:
            offset += 1


def test_max_length_page_without_sentence_breaks_is_fully_linked(
    spark, kb, word_vectors
):
    text = ("Ana law 😀 " * 100_000)[:999_999]
    pages_df = make_pages(spark, [text])
    links_df = DictionaryLinker(AliasIndex.of(*kb), TextEncoder(word_vectors))(pages_df)
    assert rows_of(links_df.groupBy("qid").agg(count("*"), F.max("span_start"))) == [
        ("Q2", 100_000, 999_990)
    ]
    assert rows_of(audit_spans(links_df, pages_df)) == [
        ("0", True, 100_000, 100_000, False)
    ]
    assert rows_of(sentences(pages_df), "span_start", "span_end") == [(0, 999_999)]


def test_length_limit_applies_after_scrubbing(spark):
    bodies = ["x" * 1_000_000, "x" * 999_998 + "\\n", None, ""]
    statuses_df = classify_pages(
        table(spark, "doc_pages", "doc_id body", [("d", body) for body in bodies])
    )
    assert rows_of(statuses_df, "page_id", "status") == [
        (1, "too_long"),
        (2, "ready"),
        (3, "no_body"),
        (4, "repeat"),
    ]


@pytest.mark.parametrize(
    "most_words", [(3, 3), (2, 3), (2, 2)], ids=["broadcast", "mapped", "joined"]
)
def test_mean_vectors_and_cosine_similarity_match_numpy(
    spark, word_vectors, most_words
):
    texts = [
        "",
        "?",
        "zzz",
        "Sea, sea; LAW zzz",
        "no law " * 300,
        "no law " * 299 + "sea",
    ]
    token_lists = [re.findall(r"\w+", text.lower()) for text in texts]
    vector_sums = [
        sum((VECTORS.get(word, 0) for word in tokens), np.zeros(300))
        for tokens in token_lists
    ]
    encoder = TextEncoder(word_vectors, *most_words)
    pages_df = make_pages(spark, texts)

    encoded = rows_of(encoder.mean_vectors(pages_df, ["page_key"], col("text")))
    assert [row[2:4] for row in encoded] == [
        (len(tokens), sum(word in VECTORS for word in tokens)) for tokens in token_lists
    ]
    assert np.allclose(
        [row[4] for row in encoded],
        [
            total / max(len(tokens), 1)
            for total, tokens in zip(vector_sums, token_lists)
        ],
    )

    packed_df = encoder.pack(
        encoder.pack(pages_df, ["page_key"], col("text"), "a"),
        ["page_key"],
        lit("law"),
        "b",
    )
    similarities = [
        cosine
        for _, cosine in rows_of(packed_df.select("page_key", encoder.cosine("a", "b")))
    ]
    law_unit_vector = VECTORS["law"] / np.linalg.norm(VECTORS["law"])
    assert np.allclose(
        similarities,
        [
            total @ law_unit_vector / (np.linalg.norm(total) or 1)
            for total in vector_sums
        ],
    )


def whole_text_tagger(pages_df):
    """Emit one mention per page containing its full text, so tests can check which texts were tagged."""
    return pages_df.selectExpr(
        "page_key",
        "0 span_start",
        "1 span_end",
        "text entity_name",
        "'ORG' entity_type",
        "'Q1' qid",
    )


def read_linked_texts(spark, output_path):
    return rows_of(
        explode_mention_lists(load_linked_pages(spark, str(output_path))),
        "page_key",
        "entity_name",
    )


@pytest.mark.parametrize("keys", [3, 97])
def test_redelivered_rows_are_deduplicated_without_shuffling_text(
    spark, tmp_path, monkeypatch, keys
):
    monkeypatch.setattr(scratch, "MOST_BROADCAST_BYTES", 1000)
    rows = [(str(i % keys), f"text {i}") for i in range(100)]
    table(spark, "doc_pages", "doc_id body", rows).write.parquet(f"{tmp_path}/in")
    deduplicated_df = get_ready_texts(spark.read.parquet(f"{tmp_path}/in"))
    assert not shuffled_columns(deduplicated_df)
    assert rows_of(deduplicated_df) == sorted(
        (f"{i}_None", f"text {i}") for i in range(keys)
    )


def test_contexts_are_extracted_without_shuffling_raw_text(
    spark, kb, word_vectors, monkeypatch
):
    texts = [f"Sea. {'Filler. ' * i}Ana met May Day. Law. Sea sea." for i in range(40)]
    captured_dfs = []
    monkeypatch.setattr(
        linking, "checkpointed", lambda df: captured_dfs.append(df) or df
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        links_df = DictionaryLinker(AliasIndex.of(*kb), TextEncoder(word_vectors))(
            make_pages(spark, texts)
        )
        assert {
            dtype
            for name, dtype in shuffled_columns(links_df)
            if name in ("text", "context")
        } == {"binary"}
        assert (
            rows_of(links_df.filter("page_key != '0'").groupBy("qid").count())
            == [("Q2", 39)]
            and len(captured_dfs) == 1
        )
