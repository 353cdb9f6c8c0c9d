"""Integer sets stored as bitmap tables, with one row per 64 consecutive values: a ``word`` index and its ``bits``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bitwise_not, call_function, lit, shiftright


def bitmap_word_index(value: Column) -> Column:
    """Return the index of the 64-bit word containing ``value``. Preserves sort order, including for negatives."""
    return shiftright(value, 6)


def bit_mask(value: Column) -> Column:
    """Return the single-bit mask for ``value`` within its word."""
    return _shift_to_bit_position(1, value)


def has_bit(bits: Column, value: Column) -> Column:
    """Check whether the bit for ``value`` is set in its word, ``bits``."""
    return bits.bitwiseAND(bit_mask(value)) != 0


def count_bits_below(bits: Column, value: Column) -> Column:
    """Count the set bits below the position of ``value`` in its word, ``bits``."""
    return bit_count(bits.bitwiseAND(bitwise_not(_shift_to_bit_position(-1, value))))


def _shift_to_bit_position(bit_pattern: int, value: Column) -> Column:
    return call_function(
        "shiftleft", lit(bit_pattern).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
