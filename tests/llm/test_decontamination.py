"""Test greedy string tiling and the contamination search against brute-force reference implementations."""

import random
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from namebridge.llm.decontamination import (
    _prepare_benchmark_items,
    _find_candidate_pairs,
    _select_search_seeds,
    drop_contaminated,
    find_contamination,
)
from namebridge.llm.queries import benchmark_contamination
from namebridge.llm.tiling import greedy_string_tiling
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    numbered,
    random_text,
    table,
)
from tests.support import assert_same_rows, rows_of

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_tiles(
    item: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []

    def match_length(item_start: int, text_start: int) -> int:
        pairs = [*zip(item[item_start:], text[text_start:]), (None, None)]
        return next(
            length
            for length, (left, right) in enumerate(pairs)
            if left is None or left != right
        )

    while True:
        matches = [
            (i, j, match_length(i, j))
            for i in range(len(item))
            for j in range(len(text))
        ]
        item_start, text_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_length:
            return tiles
        item[item_start : item_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append((item_start, text_start, length))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=24),
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(1, 4),
)
def test_greedy_tiling_matches_brute_force(item, text, min_length):
    assert greedy_string_tiling(item, text, min_length) == brute_force_tiles(
        item, text, min_length
    )


def test_find_contamination_matches_all_pairs_tiling(spark):
    rng = random.Random(1)
    items = [random_text(seed, rng.randint(3, 14), vocabulary=4) for seed in range(14)]
    items += items[:2]
    texts = [
        random_text(100 + seed, rng.randint(0, 22), vocabulary=6) for seed in range(80)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        tilings = [
            (brute_force_tiles(item.split(), text.split(), 3), len(item.split()))
            for item in items
        ]
        coverage = [
            (item_id, sum(t[2] for t in tiles) / size, len(tiles))
            for item_id, (tiles, size) in enumerate(tilings)
        ]
        matches = [match for match in coverage if match[1] >= 0.6]
        best_match = max(matches, key=lambda match: match[1], default=(None, 0.0, 0))
        expected.append((doc_id, bool(matches), len(matches), *best_match))
    assert 10 < sum(row[1] for row in expected) < 70
    result_df = find_contamination(
        numbered(spark, texts),
        table(spark, list(enumerate(items)), ITEM_SCHEMA),
        3,
        0.6,
    )
    assert_same_rows(result_df.collect(), expected)


def test_drops_reordered_passages_and_keeps_edge_case_rows(spark):
    first, second, third = (random_text(seed, 8) for seed in (1, 2, 3))
    benchmark_df = table(
        spark,
        [(7, f"{first}. {second}? {third}"), (8, None), (None, ""), (9, "One")],
        ITEM_SCHEMA,
    )
    reordered = f"{random_text(4, 90_000)} {third.upper()}! {random_text(5, 30)}\n{first.replace(' ', ', ')} {second}"
    clean_rows = [
        (1, f"{first} {random_text(6, 50)}"),
        (None, "no id"),
        (2, "twice"),
        (2, "twice"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    documents_df = table(
        spark, [*clean_rows, (1, reordered), (None, f"{second} {first}")]
    )
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert_same_rows(rows_of(clean_df, "doc_id", "text"), clean_rows)


def test_document_containing_entire_benchmark_is_tiled_per_item(spark):
    items = [random_text(seed, 30) for seed in range(3000)]
    result_df = find_contamination(
        numbered(spark, [" ".join(items)]),
        table(spark, list(enumerate(items)), ITEM_SCHEMA),
    )
    assert rows_of(result_df) == [(0, True, 3000, 0, 1.0, 1)]


def test_search_seeds_exclude_prefix_shared_by_all_items(spark):
    texts = [
        f"which of the following is true {random_text(seed, 12)}" for seed in range(30)
    ]
    seeds_df = _select_search_seeds(
        _prepare_benchmark_items(table(spark, list(enumerate(texts)), ITEM_SCHEMA), 4),
        4,
        0.5,
    )
    assert rows_of(seeds_df.groupBy("seed").count().select("count").distinct()) == [
        (1,)
    ]


def test_single_repeated_ngram_yields_no_candidate_pairs(spark):
    items_df = _prepare_benchmark_items(
        table(spark, [(1, random_text(1, 40))], ITEM_SCHEMA), 4
    )
    excerpt_df = items_df.selectExpr(
        "0 AS excerpt",
        "array_repeat(seeds[0], 500) AS seeds",
        "sequence(0, 2495, 5) AS starts",
    )
    assert _find_candidate_pairs(excerpt_df, items_df, 4, 0.5).isEmpty()


def test_repeated_ngram_matches_are_capped_by_occurrences_on_each_side(spark):
    item = " ".join(f"a b c d item{i}" for i in range(6))
    texts = [
        " ".join(f"a b c d text{i}" for i in range(repeats)) for repeats in (3, 4, 50)
    ]
    result_df = find_contamination(
        numbered(spark, texts), table(spark, [(1, item)], ITEM_SCHEMA)
    )
    assert rows_of(result_df, "doc_id", "n_tiles") == [(0, 0), (1, 4), (2, 6)]


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            numbered(spark, []), table(spark, [(1, random_text(1, 9))], ITEM_SCHEMA)
        ).count()
        == 0
    )
    assert rows_of(
        find_contamination(numbered(spark, ["a b c d"]), table(spark, [], ITEM_SCHEMA))
    ) == [(0, False, 0, None, 0, 0)]


def test_flags_corpus_documents_containing_benchmark_items(spark, corpus):
    items = read_column_by_id(corpus, "benchmark", "text").values()
    texts = read_column_by_id(corpus, "documents", "text")
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in (text or "") for item in items)
    }
    actual = dict(
        rows_of(benchmark_contamination(spark, str(corpus)), "doc_id", "contaminated")
    )
    assert contaminated_ids and actual == {
        doc_id: doc_id in contaminated_ids for doc_id in texts
    }


def test_tiling_time_on_repetitive_text_scales_sublinearly_with_item_length():
    def measure_cpu_seconds(n_zeros: int) -> float:
        start_time = time.process_time()
        assert greedy_string_tiling([1, *[0] * n_zeros, 2], [0] * 100_000, 4) == [
            (1, 0, n_zeros)
        ]
        return time.process_time() - start_time

    assert measure_cpu_seconds(400) < 8 * measure_cpu_seconds(8)
