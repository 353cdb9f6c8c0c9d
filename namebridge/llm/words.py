"""Convert Arrow batches of text to arrays of word hashes, processing them in size-bounded slices."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from namebridge.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Base for all polynomial hashes. Must be odd to be invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

_SLICE_BYTES = 1 << 18
_GAP, _LETTER, _SYMBOL, _IDEOGRAPH = range(4)
_IDEOGRAPHS_AND_KANA = slice(0x3040, 0xA000)
_WORD_END_PATTERN = re.compile(r"\s|\Z")


def iter_text_slices(
    texts: pa.Array, max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of an array of non-null texts, each exceeding ``max_bytes`` by at most one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    for start, stop in pairwise([0, *split_indices, len(texts)]):
        yield texts.slice(start, stop - start)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that every output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * np.uint64(HASH_BASE)
    return (values ^ (values >> 29)) * np.uint64(HASH_BASE)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each window of ``window_size`` values, indexed by start position."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        hashes = hashes * np.uint64(HASH_BASE) + values[offset : offset + num_windows]
    return hashes


def to_list_array(
    values: np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into ``num_lists`` lists by ascending ``parent_indices``, reinterpreting uint64 hashes as int64."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values.view(np.int64) if values.dtype == np.uint64 else values
    )


class WordHasher:
    """Tokenize texts and compute a case-insensitive 64-bit hash for each word.

    A word is a maximal run of letters and digits, or a single character of a script without spaces. With
    ``symbols``, each run of other visible characters is a word too.
    """

    def __init__(self, symbols: bool = False) -> None:
        characters = np.arange(0x110000, dtype="<u4").view("<U1")
        self._kinds = np.full(len(characters), _SYMBOL if symbols else _GAP, np.uint8)
        self._kinds[np.strings.isspace(characters)] = _GAP
        self._kinds[np.strings.isalnum(characters)] = _LETTER
        cjk_classes = self._kinds[_IDEOGRAPHS_AND_KANA]
        cjk_classes[cjk_classes == _LETTER] = _IDEOGRAPH
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all word hashes in order, along with the index of each word's source text."""
        lowered = pc.utf8_lower(texts).to_pylist()
        joined = " ".join(["", *lowered, ""])
        chunks, start = [], 0
        while start < len(joined):
            stop = _WORD_END_PATTERN.search(joined, start + _SLICE_BYTES).start()
            hashes, offsets = self._hash_runs(joined[start:stop])
            chunks.append((hashes, offsets + start))
            start = stop
        hashes, offsets = map(np.concatenate, zip(*chunks))
        first_word_indices = np.searchsorted(
            offsets, np.cumsum([0, *(len(text) + 1 for text in lowered)])
        )
        return hashes, np.repeat(np.arange(len(lowered)), np.diff(first_word_indices))

    def _hash_runs(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and offset of each word in ``text``, which must start with whitespace."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        if len(code_points) > len(self._powers):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(len(code_points) + _SLICE_BYTES, factor, np.uint64))
                for factor in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
            )
        char_classes = self._kinds.take(code_points)
        run_starts = (
            np.flatnonzero(
                (char_classes[1:] != char_classes[:-1])
                | (char_classes[1:] == _IDEOGRAPH)
            )
            + 1
        )
        run_sums = np.add.reduceat(
            code_points * self._powers[: len(code_points)], run_starts
        )
        word_indices = np.flatnonzero(char_classes[run_starts] != _GAP)
        return (
            mixed(
                run_sums[word_indices] * self._inverse_powers[run_starts[word_indices]]
            ),
            run_starts[word_indices],
        )


def make_word_udf(
    kernel: Callable[[pa.Array, WordHasher], pa.Array],
    return_type: str,
    symbols: bool = False,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that calls ``kernel`` with each slice of a non-null text column and a ``WordHasher``."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(symbols)
        for texts in batches:
            yield pa.concat_arrays(
                [kernel(text_slice, hasher) for text_slice in iter_text_slices(texts)]
            )

    return arrow_udf(apply_kernel, return_type)
