"""Test SimHash fingerprints against a reference implementation, and clusters against an all-pairs comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from namebridge.llm.hashing import xxh64_slices
from namebridge.llm.queries import near_copy_groups
from namebridge.llm.simhash import (
    drop_near_copies,
    find_near_duplicates,
    compute_fingerprints,
    find_spanning_edges,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    numbered,
    random_text,
    table,
)
from tests.support import rows_of


def fingerprint_by_definition(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def test_xxh64_slices_matches_xxhash_for_all_lengths():
    content = random.Random(0).randbytes(90)
    starts, ends = np.array(
        [(start, end) for end in range(91) for start in range(end + 1)]
    ).T
    expected = [
        xxhash.xxh64_intdigest(content[start:end], 42)
        for start, end in zip(starts, ends)
    ]
    assert xxh64_slices(content, starts, ends, 42).tolist() == expected


def test_shingles_span_chunk_boundaries_in_long_texts():
    gap = " " * 300_000
    texts = [
        *EDGE_CASE_TEXTS,
        f"a{gap}b",
        f"a{gap}b{gap}",
        f"a b c{gap}{gap}",
        f"a{gap}B{gap}c d{gap}e",
        "a " * 200_000,
    ]
    actual = compute_fingerprints(pa.array(texts).cast(pa.binary()), 3)
    assert actual.view(np.uint64).tolist() == list(
        map(fingerprint_by_definition, texts)
    )


def test_corpus_clusters_match_all_pairs_comparison(spark, corpus):
    fingerprints = {
        doc_id: fingerprint_by_definition(text)
        for doc_id, text in read_column_by_id(corpus, "documents", "text").items()
    }
    components = connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 3
        ),
    )
    assert len(set(components.values())) < len(set(fingerprints.values()))
    expected = sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert rows_of(near_copy_groups(spark, str(corpus))) == expected


@pytest.mark.parametrize(
    ("segments", "tile_size", "radius"),
    [(1, 16, 3), (3, 4, 3), (5, 4096, 2), (12, 2, 3), (2, 8, 0)],
)
def test_tile_pruning_preserves_connected_components(
    spark, segments, tile_size, radius
):
    rng = random.Random(segments)
    values = [
        0,
        (1 << 64) - 1,
        (1 << 32) - 1,
        *(rng.getrandbits(64) for _ in range(40)),
    ]
    while len(values) < 500:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    values = set(values)
    signed_rows = [
        (int(value),) for value in np.array(list(values), np.uint64).view(np.int64)
    ]
    edges = find_spanning_edges(
        table(spark, signed_rows, "fingerprint bigint"), radius, segments, tile_size
    ).collect()
    similar_pairs = [
        pair
        for pair in combinations(values, 2)
        if (pair[0] ^ pair[1]).bit_count() <= radius
    ]
    assert connected_components(
        values, [(src % (1 << 64), dst % (1 << 64)) for src, dst in edges]
    ) == connected_components(values, similar_pairs)


def test_dense_near_duplicate_cluster_yields_spanning_tree(spark):
    cluster = [1 << i | 1 << j for i, j in combinations(range(60), 2)]
    edges = find_spanning_edges(
        table(spark, [(value,) for value in cluster], "fingerprint bigint"), 4, 1, 4096
    ).collect()
    assert len(edges) == len(cluster) - 1 and set(
        connected_components(cluster, edges).values()
    ) == {3}


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    first, second, third, fourth = (random_text(seed, 3000) for seed in range(4))
    rows = [
        (5, first),
        (None, first),
        (7, first.upper() + " end"),
        (7, second),
        (8, third),
        (8, third),
        (None, fourth),
    ]
    documents = table(spark, [*rows, (None, fourth), (20, None), (21, ""), (22, " \n")])
    deduplicated = drop_near_copies(documents)
    assert deduplicated.columns == documents.columns
    assert rows_of(deduplicated, "doc_id", "text") == [
        (None, fourth),
        (5, first),
        (7, second),
        (8, third),
        (20, None),
    ]


def test_empty_table_has_no_near_duplicates(spark):
    assert find_near_duplicates(numbered(spark, [])).count() == 0
