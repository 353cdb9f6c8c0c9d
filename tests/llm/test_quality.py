"""Test text counts against SQL, the vote model against known accuracies, and predictions against held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest

from namebridge.llm import queries_sql
from namebridge.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    RULES,
    QualityRule,
    fit_vote_model,
    judge_quality,
    compute_text_signals,
)
from namebridge.llm.queries import quality_verdicts, read_table
from tests.llm.samples import read_column_by_id, numbered, get_physical_plan, table
from tests.support import assert_matches_sql, rows_of


def test_counts_match_sql_and_predictions_match_labels(spark, corpus):
    quality_df = quality_verdicts(spark, str(corpus))
    assert_matches_sql(
        quality_df.drop("kept", "p_good"), corpus, queries_sql.TEXT_COUNTS_SQL
    )
    assert quality_df.filter("base_failed AND kept").count() == 0
    predictions = dict(rows_of(quality_df.filter("NOT base_failed"), "doc_id", "kept"))
    confusion = Counter(
        (label, predictions.get(doc_id))
        for doc_id, label in read_column_by_id(corpus, "labels", "quality").items()
    )
    assert (
        confusion[1, True] > 50 * confusion[1, False]
        and confusion[0, False] > 10 * confusion[0, True]
    )


def test_repetition_counts_match_hand_computed_values(spark):
    expected = {
        "a a a": (0, 0),
        "a a a a": (4, 0),
        "a b c x a b c": (6, 0),
        "a b c x a b C": (0, 0),
        "a b\nc d\n\n \n\n \na b\nc d\r\na b": (10, 2),
        "ab c d a bc d": (0, 0),
    }
    signals_df = compute_text_signals(numbered(spark, list(expected)))
    assert [
        row[1:]
        for row in rows_of(signals_df, "doc_id", "n_repeat_words", "n_dup_lines")
    ] == list(expected.values())
    assert "Exchange" not in get_physical_plan(
        signals_df
    ) and "Python" not in get_physical_plan(signals_df)


def test_vote_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = [(0.95, 0.9), (0.9, 0.6), (0.8, 0.85), (0.6, 0.55), (0.85, 0.95)]

    def sample_votes(label: int) -> tuple[int, ...]:
        votes = (
            label if rng.random() < rule_accuracy[label == BAD] else -label
            for rule_accuracy in accuracies
        )
        return tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)

    model = fit_vote_model(
        Counter(
            sample_votes(GOOD if rng.random() < 0.75 else BAD) for _ in range(40_000)
        ),
        len(accuracies),
    )
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert sum(model.accuracies, ()) == pytest.approx(sum(accuracies, ()), abs=0.025)


def test_predictions_are_robust_to_a_noisy_rule(spark, corpus):
    documents_df = read_table(spark, str(corpus), "documents")
    noisy_rule = QualityRule("coin", "word_chars % 2 = 0", "word_chars % 2 = 1")
    baseline_ids, ids_with_noise = (
        set(rows_of(judge_quality(documents_df, rules).filter("kept"), "doc_id"))
        for rules in (RULES, (*RULES, noisy_rule))
    )
    assert len(baseline_ids ^ ids_with_noise) < 0.01 * len(baseline_ids)


def test_handles_null_ids_duplicate_ids_and_empty_table(spark):
    text = " ".join(
        f"the {consonant}{vowel}ing of" for consonant in "bcdfgh" for vowel in "aeiou"
    )
    quality_df = judge_quality(
        table(spark, [(None, text), (1, text), (1, text), (1, None)])
    )
    assert rows_of(quality_df, "doc_id", "kept") == [
        (None, True),
        (1, False),
        (1, True),
        (1, True),
    ]
    assert judge_quality(numbered(spark, [])).count() == 0


def test_posteriors_match_per_document_expectation_maximization(spark, corpus):
    rows = rows_of(
        judge_quality(read_table(spark, str(corpus), "documents")), "votes", "p_good"
    )
    votes, actual = map(np.array, zip(*rows))
    good_votes, bad_votes = votes == 1, votes == -1
    has_vote = good_votes | bad_votes
    p_good = 1.0 - bad_votes.any(axis=1)
    for _ in range(200):
        sensitivity = (p_good @ good_votes + 2.8) / (p_good @ has_vote + 4)
        specificity = np.maximum(
            ((1 - p_good) @ bad_votes + 2.8) / ((1 - p_good) @ has_vote + 4),
            1 - sensitivity,
        )
        joint_good = (p_good.sum() + 1) * (
            sensitivity**good_votes * (1 - sensitivity) ** bad_votes
        ).prod(axis=1)
        joint_bad = ((1 - p_good).sum() + 1) * (
            (1 - specificity) ** good_votes * specificity**bad_votes
        ).prod(axis=1)
        p_good = joint_good / (joint_good + joint_bad)
    assert np.allclose(actual, p_good, atol=1e-4)
