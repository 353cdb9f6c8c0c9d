"""Test the best-fit successor search against a brute-force bin scan, and check constraints on packed corpora."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from tokenizers import Tokenizer

from namebridge.llm.packing import pack_best_fit, pack
from namebridge.llm.queries import (
    TABLE_SCHEMAS,
    near_copy_groups,
    packed_sequences,
    get_tokenizer_path,
)
from tests.llm.samples import read_column_by_id, random_text, table
from tests.llm.test_simhash import fingerprint_by_definition, connected_components
from tests.support import rows_of

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"


def assert_valid_packing(
    placements: list[tuple],
    documents: dict[int, tuple],
    capacity: int,
    max_per_source: int,
) -> float:
    """Assert that each token is placed once and every sequence meets the constraints; return capacity utilization."""
    sequences = defaultdict(list)
    chunks = defaultdict(list)
    for doc_id, start, length, sequence_id, offset in placements:
        sequences[sequence_id].append((offset, length, *documents[doc_id][1:]))
        chunks[doc_id].append((start, length))
    for doc_id, (length, *_) in documents.items():
        assert sorted(chunks[doc_id]) == [
            (start, min(capacity, length - start))
            for start in range(0, length, capacity)
        ]
    for members in sequences.values():
        offsets, lengths, sources, clusters = zip(*sorted(members))
        assert sum(lengths) <= capacity and list(offsets) == [
            sum(lengths[:i]) for i in range(len(lengths))
        ]
        assert max(Counter(filter(None, sources)).values(), default=0) <= max_per_source
        assert len(set(clusters)) == len(clusters)
    return sum(row[2] for row in placements) / capacity / len(sequences)


@pytest.mark.parametrize("most_per_source", [1, 2, 3])
def test_best_fit_selects_fullest_compatible_bin(most_per_source):
    rng = random.Random(most_per_source)
    chunks = [
        (rng.randint(1, 40), rng.choice([0, 1, 1, 2, 4]), 1 << rng.randrange(70) >> 1)
        for _ in range(600)
    ]
    bins, expected = [], []
    for length, source_mask, cluster_mask in chunks:
        candidates = [
            (-sum(chunk[0] for chunk in members), bin_id)
            for bin_id, members in enumerate(bins)
            if sum(chunk[0] for chunk in members) + length <= 64
            and sum(bool(chunk[1] & source_mask) for chunk in members) < most_per_source
            and not any(chunk[2] & cluster_mask for chunk in members)
        ]
        negative_fill, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (not candidates)
        bins[bin_id].append((length, source_mask, cluster_mask))
        expected.append((bin_id, -negative_fill))
    assert list(pack_best_fit(chunks, 64, most_per_source)) == expected


def test_handles_source_and_cluster_skew_across_shards(spark):
    rng = random.Random(0)
    documents = {
        n: (
            int(rng.expovariate(1 / 90)) + 1,
            "hot" if n % 3 == 0 else f"s{n % 11}",
            -1 if n % 3 == 1 else n // 4,
        )
        for n in range(4000)
    }
    lengths_df = table(
        spark, [(doc_id, *rest) for doc_id, rest in documents.items()], LENGTHS_SCHEMA
    )
    placements = rows_of(pack(lengths_df, 128, 1, shard_pieces=600))
    assert len({row[3] >> 32 for row in placements}) > 5
    assert assert_valid_packing(placements, documents, 128, 1) > 0.85
    assert (
        rows_of(pack(lengths_df.repartition(5), 128, 1, shard_pieces=600)) == placements
    )


@pytest.mark.parametrize(("sources", "most_per_source"), [(1, 20), (3, 7), (40, 2)])
def test_short_documents_from_few_sources_pack_with_high_utilization(
    spark, sources, most_per_source
):
    documents = {n: (100, f"s{n % sources}", n) for n in range(3000)}
    lengths_df = table(
        spark, [(doc_id, *rest) for doc_id, rest in documents.items()], LENGTHS_SCHEMA
    )
    assert (
        assert_valid_packing(
            rows_of(pack(lengths_df)), documents, 2048, most_per_source
        )
        > 0.95
    )


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    placements = rows_of(
        pack(
            table(spark, [(None, 3, "a", 1)] * 1003, LENGTHS_SCHEMA), shard_pieces=100
        ),
        "sequence_id",
    )
    assert (
        sorted(
            Counter(sequence_id >> 32 for (sequence_id,) in set(placements)).values()
        )
        == [91] * 9 + [92] * 2
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = [
        (1, None, "a", 1),
        (2, 0, "a", 2),
        (3, -4, "a", 3),
        (4, 5, "a", 4),
        (4, 5, "a", 4),
        *[(None, 1, None, None)] * 3,
    ]
    assert rows_of(
        pack(table(spark, rows, LENGTHS_SCHEMA), 10), "sequence_id", "offset", "doc_id"
    ) == [
        (0, 0, 4),
        (0, 5, None),
        (0, 6, None),
        (0, 7, None),
        (1, 0, 4),
    ]
    assert pack(table(spark, [], LENGTHS_SCHEMA)).count() == 0


@pytest.mark.parametrize(
    "ids",
    [[1, 2, 3, 4, 5], [None, None, 3, 3, None]],
    ids=["own ids", "null and shared ids"],
)
def test_near_duplicates_never_share_a_sequence(spark, tmp_path, ids):
    near_duplicates = [
        f"{random_text(1, 5)} " * 20 + suffix
        for suffix in ("one", "two", "three", "four", "one")
    ]
    rows = [
        *zip(ids, near_duplicates),
        *((doc_id, random_text(doc_id, 20)) for doc_id in range(10, 20)),
    ]
    documents_df = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], TABLE_SCHEMAS["documents"]
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    is_near_duplicate = "doc_id IS NULL OR doc_id < 10"
    assert (
        len(
            set(
                rows_of(
                    near_copy_groups(spark, str(tmp_path)).filter(is_near_duplicate),
                    "component_id",
                )
            )
        )
        == 1
    )
    packed_df = packed_sequences(spark, str(tmp_path))
    assert Counter(rows_of(packed_df, "doc_id")) == Counter(
        (doc_id,) for doc_id, _ in rows
    )
    assert len(set(rows_of(packed_df.filter(is_near_duplicate), "sequence_id"))) == len(
        near_duplicates
    )
    assert len(set(rows_of(packed_df, "sequence_id"))) == len(near_duplicates)


def test_packed_sequences_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = [random_text(i % 50, rng.choice([5, 40, 90, 1500])) for i in range(90)] + [
        None,
        "",
    ]
    sources = [rng.choice(["hot", "hot", None, f"s{i % 9}"]) for i in range(len(texts))]
    simhashes = list(map(fingerprint_by_definition, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 3
    ]
    clusters = connected_components(range(len(texts)), edges)
    lengths = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        for text in texts
    ]
    chunks = [
        (n, start, min(2048, size - start))
        for n, size in enumerate(lengths)
        for start in range(0, size, 2048)
    ]
    sequences, expected = defaultdict(list), []
    for doc_id, start, size in sorted(chunks, key=lambda chunk: -chunk[2]):
        source_lengths = [
            length
            for other_id, _, length in chunks
            if sources[other_id] == sources[doc_id]
        ]
        is_hot_source = len(source_lengths) > 2 * math.ceil(sum(lengths) / 2048)
        limit = max(
            2,
            is_hot_source * math.ceil(sum(source_lengths) / sum(lengths) * 2048 / size),
        )
        candidates = [
            (-sum(length for _, length in members), sequence_id)
            for sequence_id, members in sequences.items()
            if sum(length for _, length in members) + size <= 2048
            and all(clusters[other_id] != clusters[doc_id] for other_id, _ in members)
            and (
                sources[doc_id] is None
                or sum(sources[other_id] == sources[doc_id] for other_id, _ in members)
                < limit
            )
        ]
        negative_fill, sequence_id = min(candidates, default=(0, len(sequences)))
        sequences[sequence_id].append((doc_id, size))
        expected.append((doc_id, start, size, sequence_id, -negative_fill))
    rows = [
        (doc_id, text, None, sources[doc_id], None) for doc_id, text in enumerate(texts)
    ]
    table(spark, rows, TABLE_SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows_of(packed_sequences(spark, str(tmp_path))) == sorted(expected)


def test_corpus_packs_with_high_utilization(spark, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    sources = read_column_by_id(corpus, "documents", "source")
    documents = {
        doc_id: (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1,
            sources[doc_id],
            text or "",
        )
        for doc_id, text in read_column_by_id(corpus, "documents", "text").items()
    }
    assert (
        assert_valid_packing(
            rows_of(packed_sequences(spark, str(corpus))), documents, 2048, 2
        )
        > 0.99
    )
