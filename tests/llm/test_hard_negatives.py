"""Test hard negative mining against brute-force scoring of all pairs."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from namebridge.llm.hard_negatives import (
    SortedListIndex,
    ScoreWindowTopK,
    mine_hard_negatives,
)
from tests.llm.samples import table
from tests.support import rows_of

SCHEMA = "vec_id bigint, embedding array<double>, label int"
IS_ANCHOR = "vec_id % 10 = 0"


def brute_force_triples(
    rows, positives=5, negatives=10, min_percent=30, max_percent=90
):
    valid_by_id = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            valid_by_id[vec_id] = min(
                valid_by_id.get(vec_id, (label, vector)), (label, vector)
            )
    triples = []
    for anchor_id, (anchor_label, anchor) in valid_by_id.items():
        if anchor_id % 10:
            continue
        scored = [
            (
                sum(
                    math.floor(256 * x) * math.floor(256 * y)
                    for x, y in zip(anchor, vector)
                ),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (label, vector) in sorted(valid_by_id.items())
            if vec_id != anchor_id
        ]
        scored.sort(key=lambda row: -row[0])
        for score, positive_id, _ in [row for row in scored if row[2]][:positives]:
            candidates = [
                row
                for row in scored
                if not row[2]
                and min_percent * score <= 100 * row[0] <= max_percent * score
            ]
            ranked = enumerate(candidates[:negatives], 1)
            triples += [
                (anchor_id, positive_id, rank, row[1], score, row[0])
                for rank, row in ranked
            ]
    return sorted(triples)


def run_mining(spark, rows, **settings):
    conflicting_columns = dict.fromkeys(
        "score is_anchor anchor_id windows first place before batch".split(),
        lit("extra"),
    )
    return rows_of(
        mine_hard_negatives(
            table(spark, rows, SCHEMA).withColumns(conflicting_columns),
            expr(IS_ANCHOR),
            **settings,
        )
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"block_rows": 17, "batch_bytes": 6000}],
    ids=["whole", "in small parts"],
)
def test_triples_match_brute_force(spark, settings):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.gauss(0, 0.3) for _ in range(12)], rng.randrange(6))
        for vec_id in range(-100, 500)
    ]
    expected = brute_force_triples(rows)
    assert run_mining(spark, rows, **settings) == expected and len(expected) > 2500


def test_handles_ties_duplicate_vectors_and_score_window_boundaries(spark):
    rng = random.Random(1)
    duplicate = [3 / 256, 1 / 256]
    vectors = [
        duplicate if vec_id % 3 == 0 else [rng.randint(-4, 4) / 256 for _ in range(2)]
        for vec_id in range(1500)
    ]
    rows = [
        (vec_id, vector, rng.choice([0, 0, vec_id // 2]))
        for vec_id, vector in enumerate(vectors)
    ]
    expected = brute_force_triples(rows, 3, 4, 50, 100)
    assert (
        run_mining(spark, rows, positives=3, negatives=4, percent_range=(50, 100))
        == expected
    )
    assert {0, 10} <= {
        pos_score for *_, pos_score, neg_score in expected if pos_score == neg_score
    }


def test_handles_invalid_ragged_and_duplicate_rows(spark):
    valid = [
        (0, [1.0, 0.5], 1),
        (1, [1.0, 0.4], 1),
        (2, [0.6, 0.1], 2),
        (10, [0.0, 0.0], 2),
        (20, [-1.0, -0.5], 1),
    ]
    invalid = [(None, [0.7, 0.1], 2), (30, None, 1), (40, [0.7, 0.1], None)]
    invalid += [
        (50 + 10 * n, [0.7, x], 2)
        for n, x in enumerate((None, math.nan, math.inf, -math.inf))
    ]
    ragged = [
        (100, [], 1),
        (110, [0.7], 2),
        (111, [0.5, 0.1, 9.0], 2),
        (120, [0.5, 0.1], 7),
        (121, [1e5, 0.0], 1),
    ]
    duplicates = [
        *[(3, [0.5, 0.2], 3)] * 3,
        (3, [0.9, 0.2], 3),
        (3, [0.1, 0.2], 4),
        (3, None, 0),
        valid[0],
    ]
    rows = valid + invalid + ragged + duplicates
    expected = brute_force_triples(rows)
    assert run_mining(spark, rows) == expected and {row[0] for row in expected} == {
        0,
        10,
        20,
        100,
        110,
    }
    assert (
        run_mining(spark, [])
        == run_mining(spark, invalid)
        == run_mining(spark, valid[:1])
        == []
    )


def test_raises_on_int64_score_overflow(spark):
    with pytest.raises(Exception, match="64 bits"):
        run_mining(spark, [(0, [1e8, 1e8], 1), (1, [1e8, 1e8], 1)])


@pytest.mark.parametrize("bits", [7, 15, 31, 60])
def test_scores_are_exact_at_integer_width_boundaries(bits):
    for magnitude, anchor in product(
        ((1 << bits) - 1, 1 << bits),
        ([1, 0], [-1, 0], [1, -1], [0, 1], [0, 0], [2, 300]),
    ):
        vectors = [[magnitude, 1], [-magnitude, -1], [magnitude, -1], [0, 0]]
        top_k = ScoreWindowTopK(np.array([-(1 << 62)]), np.array([1 << 62]), 4)
        SortedListIndex(np.arange(4), np.array(vectors)).search(
            np.array(anchor), np.ones(4, bool), top_k
        )
        assert top_k.scores.tolist() == sorted(
            (math.sumprod(vector, anchor) for vector in vectors), reverse=True
        )


def test_search_terminates_early_unless_a_tie_is_possible():
    vectors = np.random.default_rng(0).integers(-200, 200, (20_000, 3))
    ids = np.arange(len(vectors))
    anchor = np.array([50, -90, 0])
    top_k = ScoreWindowTopK(np.array([0, 0]), np.array([27_000, 26_000]), 10)
    assert (
        SortedListIndex(ids, vectors).search(anchor, ids % 2 == 0, top_k) < len(ids) / 8
    )
    for members, max_score in zip(top_k.members, (27_000, 26_000)):
        ranked = sorted(
            (-score, row)
            for row, score in enumerate(vectors @ anchor)
            if score <= max_score and row % 2 == 0
        )
        assert top_k.ids[members].tolist() == [row for _, row in ranked[:10]]

    top_k = ScoreWindowTopK(np.array([0]), np.array([5]), 3)
    SortedListIndex(np.roll(ids, 5000), np.ones((len(ids), 1), np.int64)).search(
        np.array([5]), ids >= 0, top_k
    )
    assert top_k.ids.tolist() == [0, 1, 2]
