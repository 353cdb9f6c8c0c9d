"""Document quality scoring with weak supervision, implemented in pure Spark SQL.

Each rule votes good or bad, or abstains. Expectation-maximization estimates each rule's accuracy from the agreement
between rules, without labels (Dawid and Skene, 1979). Documents are then filtered on their posterior probability of
being good, so one unreliable rule cannot reject a document. Text is read once and never shuffled. The model is fitted
on the votes for all documents, aggregated into counts for at most ``3 ** len(rules)`` vote patterns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from namebridge.llm.frames import bound, stored, text_or_empty

GOOD, ABSTAIN, BAD = 1, 0, -1

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_WHITESPACE_CHARS}]+"
_WINDOW_WORDS = 3
_POSITION_BITS = 31
_MAX_RULES = 12
_MAX_ITERATIONS = 200
# Prior on each rule's accuracy, and the strength of that prior in documents.
_PRIOR_ACCURACY = 0.7
_PRIOR_PSEUDOCOUNT = 4


@dataclass(frozen=True)
class QualityRule:
    """A labeling rule: two SQL predicates on the ``compute_text_signals`` columns. Abstains if neither holds."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "capitals", "n_capitals < 0.1 * word_chars", "n_capitals > 0.3 * word_chars"
    ),
    QualityRule(
        "letters",
        "n_non_letters < 0.1 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    QualityRule(
        "odd_words", "n_odd_words < 0.15 * n_words", "n_odd_words > 0.3 * n_words"
    ),
    QualityRule(
        "function_words",
        "n_short_words > 0.12 * n_words",
        "n_short_words < 0.06 * n_words",
    ),
    QualityRule(
        "word_length", "false", "word_chars < 3 * n_words OR word_chars > 10 * n_words"
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    QualityRule(
        "repeated_words",
        "n_repeat_words < 0.15 * n_words",
        "n_repeat_words > 0.3 * n_words",
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """Label model parameters: the fraction of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracies: tuple[tuple[float, float], ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return, for each rule, the contribution of each vote to the log odds that a document is good."""
        return [
            {
                GOOD: math.log(good_acc / (1 - bad_acc)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good_acc) / bad_acc),
            }
            for good_acc, bad_acc in self.accuracies
        ]

    def prior_log_odds(self) -> float:
        """Return the log odds that a document is good when all rules abstain."""
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        contributions = [
            when(votes[i] == GOOD, weights[GOOD])
            .when(votes[i] == BAD, weights[BAD])
            .otherwise(0.0)
            for i, weights in enumerate(self.evidence())
        ]
        return 1 / (1 + exp(-sum(contributions, lit(self.prior_log_odds()))))


def judge_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    least_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the text signals, ``base_failed``, ``kept``, ``p_good`` and ``votes`` for each row of ``documents``.

    A document always fails if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` of them are
    repeated, as do null and empty texts. Any other document is kept if ``p_good`` is at least ``least_probability``.
    Duplicate rows are counted separately, ids do not affect scores, and other columns are ignored. Text is never
    truncated, and empty input returns no rows. See ``compute_text_signals`` for the signal columns.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"vote patterns are counted for 1 to {_MAX_RULES} rules")
    signals = stored(compute_text_signals(documents), "signals")
    votes_df = signals.withColumn("votes", array(*[rule.vote() for rule in rules]))
    model = fit_vote_model(
        {
            tuple(votes): count
            for votes, count in votes_df.groupBy("votes").count().collect()
        },
        len(rules),
    )
    n_words = col("n_words")
    p_good = model.posterior(col("votes"))
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    result_cols = {
        "base_failed": failed,
        "kept": ~failed & (p_good >= least_probability),
        "p_good": p_good,
    }
    return votes_df.withColumns(result_cols).select(
        *signals.columns, *result_cols, "votes"
    )


def compute_text_signals(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and count features for the full ``text``, splitting words on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in
    repeated trigrams. An odd word is anything other than letters with ordinary surrounding punctuation. A short
    word has up to three lowercase letters, a proxy for function words in most languages.
    """
    text = col("text")
    tokenized = documents.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "words": regexp_extract_all(text, lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    word_start = f"(?<![^{_WHITESPACE_CHARS}])"
    word_end = f"(?![^{_WHITESPACE_CHARS}])"
    plain_word = r"[\p{Ps}\p{Pi}\"'¿¡]?+\p{L}[\p{L}\p{M}'’-]*+[\p{Pe}\p{Pf}\"]?+[.,;:!?]?+[\p{Pe}\p{Pf}\"']?+"
    patterns = {
        "n_capitals": r"\p{Lu}",
        "n_non_letters": rf"[^\p{{L}}{_WHITESPACE_CHARS}\p{{M}}]",
        "n_odd_words": f"{word_start}(?!{plain_word}{word_end}){_WORD_PATTERN}",
        "n_short_words": rf"{word_start}\p{{Ll}}{{1,3}}+{word_end}",
    }
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        **{
            name: regexp_count(text, lit(pattern)) for name, pattern in patterns.items()
        },
    }
    return tokenized.select(
        "doc_id", *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )


def fit_vote_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
) -> VoteModel:
    """Fit the model by expectation-maximization, given the document count for each vote pattern."""
    model = VoteModel(0.5, ((_PRIOR_ACCURACY, _PRIOR_ACCURACY),) * num_rules)
    # Initialize from the hard filter this model replaces: a document is good unless any rule votes BAD.
    posteriors = {votes: float(BAD not in votes) for votes in sorted(pattern_counts)}
    for _ in range(_MAX_ITERATIONS if pattern_counts else 0):
        good_counts = {
            votes: pattern_counts[votes] * p_good
            for votes, p_good in posteriors.items()
        }
        bad_counts = {
            votes: pattern_counts[votes] - count for votes, count in good_counts.items()
        }
        model = VoteModel(
            (sum(good_counts.values()) + 1) / (sum(pattern_counts.values()) + 2),
            tuple(
                _estimate_accuracies(good_counts, bad_counts, rule_idx)
                for rule_idx in range(num_rules)
            ),
        )
        evidence, previous = model.evidence(), posteriors
        log_odds = {
            votes: model.prior_log_odds() + sum(map(dict.get, evidence, votes))
            for votes in previous
        }
        posteriors = {
            votes: (1 + math.tanh(logit / 2)) / 2 for votes, logit in log_odds.items()
        }
        if all(
            abs(p_good - previous[votes]) < 1e-6 for votes, p_good in posteriors.items()
        ):
            break
    return model


def _estimate_accuracies(
    good_counts: Mapping[tuple, float], bad_counts: Mapping[tuple, float], rule_idx: int
) -> tuple[float, float]:
    def smoothed_accuracy(counts: Mapping[tuple, float], label: int) -> float:
        correct = sum(
            count for votes, count in counts.items() if votes[rule_idx] == label
        )
        total = sum(
            count for votes, count in counts.items() if votes[rule_idx] != ABSTAIN
        )
        return (correct + _PRIOR_ACCURACY * _PRIOR_PSEUDOCOUNT) / (
            total + _PRIOR_PSEUDOCOUNT
        )

    # A rule may be uninformative, but clamp its accuracy so that a BAD vote never raises a document's score.
    good_acc = smoothed_accuracy(good_counts, GOOD)
    return good_acc, max(smoothed_accuracy(bad_counts, BAD), 1 - good_acc)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Each n-gram's hash and position are packed into an integer, and sorting these finds the few candidate duplicates.
    Only the candidates are then sorted and compared by text, so hash collisions do not affect the result.
    """

    def ngram_at(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_position(pos: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(pos)), _POSITION_BITS).bitwiseOR(pos)

    def resolve_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(concat_ws(" ", *ngram_at(pos)).alias("words"), pos.alias("place"))

    def find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(sorted_values: Column) -> Column:
            def matches_at(value: Column, i: Column) -> Column:
                return key(value) == key(get(sorted_values, i))

            return F.filter(
                sorted_values,
                lambda value, i: matches_at(value, i - 1) | matches_at(value, i + 1),
            )

        return bound(sort_array(values), keep_adjacent_duplicates)

    packed_hashes = transform(
        sequence(lit(0), size(words) - _WINDOW_WORDS), pack_hash_and_position
    )
    candidates = find_duplicates(
        packed_hashes, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = find_duplicates(
        transform(candidates, resolve_ngram), lambda candidate: candidate["words"]
    )
    covered = flatten(
        transform(
            duplicates["place"], lambda pos: sequence(pos, pos + _WINDOW_WORDS - 1)
        )
    )
    return when(size(words) > _WINDOW_WORDS, size(array_distinct(covered))).otherwise(0)
