"""Vectorized XXH64 hashing of many short slices of one buffer, without allocating a Python object per slice."""

import numpy as np
import xxhash

from namebridge.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
# Inputs of at least this length need an extra stripe-processing stage, so they fall back to the xxhash library.
_STRIPE_BYTES = 32


def xxh64_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of ``data[start:end]`` for each pair of offsets."""
    lengths = ends - starts
    lanes = np.ndarray(
        len(data) + _STRIPE_BYTES, "<u8", data + bytes(_STRIPE_BYTES + 7), strides=1
    ).copy()
    hashes = lengths.astype(np.uint64) + np.uint64((seed + _P5) % (1 << 64))
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        idx = np.flatnonzero(lengths >= offset + 8)
        hashes[idx] = (
            _rotate_left(
                hashes[idx] ^ _rotate_left(lanes[starts[idx] + offset] * _P2, 31) * _P1,
                27,
            )
            * _P1
            + _P4
        )
    idx = np.flatnonzero(lengths & 4 > 0)
    lane = lanes[ends[idx] - (lengths[idx] & 7)] & 0xFFFFFFFF
    hashes[idx] = _rotate_left(hashes[idx] ^ lane * _P1, 23) * _P2 + _P3
    for remaining in (3, 2, 1):
        idx = np.flatnonzero(lengths & 3 >= remaining)
        hashes[idx] = (
            _rotate_left(hashes[idx] ^ (lanes[ends[idx] - remaining] & 0xFF) * _P5, 11)
            * _P1
        )
    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    hashes ^= hashes >> 32
    long_idx = np.flatnonzero(lengths >= _STRIPE_BYTES)
    long_slices = map(slice, starts[long_idx].tolist(), ends[long_idx].tolist())
    hashes[long_idx] = np.fromiter(
        (xxhash.xxh64_intdigest(data[span], seed) for span in long_slices), np.uint64
    )
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
