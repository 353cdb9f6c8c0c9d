"""Greedy string tiling of two word sequences with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

from namebridge.llm.words import HASH_BASE
from namebridge.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MODULUS = 1 << 64
# Sentinel for a marked pattern word. It never equals a word in the text, not even a marked one.
_MARKED = "marked"


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int | None], min_match_length: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (start in ``pattern``, start in ``text``, length) that do not overlap in either sequence.

    Repeatedly marks the longest common run of unmarked words until none reaches ``min_match_length``. Ties are broken
    by earliest position in the pattern, then in the text. The search window halves on each pass, so short matches are
    only searched for among the words that longer ones left unmarked. ``None`` represents a marked word.
    """
    pattern, text, tiles = list(pattern), list(text), []
    window = num_unmarked = min(len(pattern), len(text))
    while window >= min_match_length:
        matches = sorted(_find_maximal_matches(pattern, text, window))
        while matches and num_unmarked >= window:
            negative_length, pattern_start, text_start = heapq.heappop(matches)
            length = -negative_length
            unmarked = [
                None not in (pattern[pattern_start + i], text[text_start + i])
                for i in range(length)
            ]
            if all(unmarked):
                pattern[pattern_start : pattern_start + length] = text[
                    text_start : text_start + length
                ] = [None] * length
                tiles.append((pattern_start, text_start, length))
                num_unmarked -= length
                continue
            for is_unmarked, run in groupby(range(length), unmarked.__getitem__):
                offsets = list(run)
                if is_unmarked and len(offsets) >= window:
                    heapq.heappush(
                        matches,
                        (
                            -len(offsets),
                            pattern_start + offsets[0],
                            text_start + offsets[0],
                        ),
                    )
        window = (
            min(max(window // 2, min_match_length), num_unmarked)
            if window > min_match_length
            else 0
        )
    return tiles


def _find_maximal_matches(
    pattern: list, text: list, window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, pattern start, text start) for each maximal unmarked match of at least ``window`` words.

    A maximal match only starts where the preceding words differ. Pattern windows are grouped by their preceding word,
    so all windows that merely extend a match are skipped at once, even when both sequences are highly repetitive.
    """
    index = defaultdict(lambda: defaultdict(list))
    words = [_MARKED if word is None else word for word in pattern]
    for start, window_hash in _rolling_hashes(pattern, window):
        index[window_hash][words[start - 1] if start else _MARKED].append(start)
    if not index:
        return
    for text_start, window_hash in _rolling_hashes(text, window):
        if window_hash in index:
            prev_word = text[text_start - 1] if text_start else None
            for pattern_start in (
                start
                for word, starts in index[window_hash].items()
                if word != prev_word
                for start in starts
            ):
                if (
                    length := _common_prefix_length(
                        words, pattern_start, text, text_start, window
                    )
                ) >= window:
                    yield -length, pattern_start, text_start


def _common_prefix_length(
    pattern: list, pattern_start: int, text: list, text_start: int, stride: int
) -> int:
    """Return the common prefix length from the given offsets, using a galloping search over slices."""
    length = 0
    max_length = min(len(pattern) - pattern_start, len(text) - text_start)
    growing = True
    while stride := min(stride, max_length - length):
        pattern_pos = pattern_start + length
        text_pos = text_start + length
        if pattern[pattern_pos] != text[text_pos]:
            break
        if (
            pattern[pattern_pos : pattern_pos + stride]
            == text[text_pos : text_pos + stride]
        ):
            length = length + stride
            stride = stride * 2 if growing else stride
        else:
            stride, growing = stride // 2, False
    return length


def _rolling_hashes(words: list, window: int) -> Iterator[tuple[int, int]]:
    """Yield the start and rolling hash of every window that contains no marked word."""
    outgoing_weight = pow(HASH_BASE, window, _MODULUS)
    value = run_length = 0
    for i, word in enumerate(words):
        if word is None:
            value = run_length = 0
            continue
        run_length += 1
        value = (
            value * HASH_BASE
            + word
            - (words[i - window] * outgoing_weight if run_length > window else 0)
        ) % _MODULUS
        if run_length >= window:
            yield i - window + 1, value
