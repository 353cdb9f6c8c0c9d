"""Token shard file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each token id is encoded as its frequency rank within the shard, and that code is split into one-byte chunks. Level 0
stores the least significant chunk of every code, and each later level stores the next chunk of the codes that have one,
as marked in a per-level continuation bitmap. The number of set bits before a position is that code's position on the
next level; a rank directory stores this count for every 512th bit. Any token can therefore be fetched with a few small
reads, without decoding adjacent tokens.

A file consists of the magic bytes ``NBDAC001``, an 8-byte header length, a JSON header, and the data sections. The
header maps each section name to (dtype, offset, count). Numbers are little-endian.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa

from namebridge.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAGIC = b"NBDAC001"
_PREAMBLE_BYTES = len(_MAGIC) + 8
_CHUNK_BITS = 8
_RANK_BITS = 512


def write_shard(
    file: pa.NativeFile,
    token_batches: Sequence[np.ndarray],
    **extra_sections: np.ndarray,
) -> None:
    """Write batches of token ids as one contiguous sequence, along with any named ``extra_sections``."""
    vocab_size = max(int(batch.max(initial=0)) for batch in token_batches) + 1
    token_counts = sum(
        np.bincount(batch, minlength=vocab_size) for batch in token_batches
    )
    symbols = np.argsort(-token_counts, kind="stable")[: np.count_nonzero(token_counts)]
    id_to_code = np.zeros(
        vocab_size, np.promote_types(np.min_scalar_type(len(symbols)), np.uint16)
    )
    id_to_code[symbols] = np.arange(len(symbols))
    codes = np.concatenate([id_to_code.take(batch) for batch in token_batches])
    sections = {"symbols": symbols.astype("<u4"), **extra_sections}
    for level in count():
        sections[f"chunks{level}"] = codes.astype(np.uint8)
        has_next_chunk = codes >= 1 << _CHUNK_BITS
        if not has_next_chunk.any():
            break
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        popcounts = np.add.reduceat(
            np.bitwise_count(bitmap),
            np.arange(0, len(bitmap), _RANK_BITS // 8),
            dtype=np.int64,
        )
        sections |= {
            f"bitmap{level}": bitmap,
            f"ranks{level}": (np.cumsum(popcounts) - popcounts).astype("<u4"),
        }
        codes = codes.compress(has_next_chunk) >> _CHUNK_BITS

    layout, offset = {}, 0
    for name, values in sections.items():
        layout[name] = (values.dtype.str, offset, len(values))
        offset += values.nbytes
    header = json.dumps(layout).encode()
    file.write(_MAGIC + len(header).to_bytes(8, "little") + header)
    for values in sections.values():
        file.write(values.tobytes())


class ShardReader:
    """Random-access reader that fetches token ids from a shard file using range reads."""

    def __init__(self, file: pa.NativeFile) -> None:
        preamble = file.read_at(_PREAMBLE_BYTES, 0)
        if not preamble.startswith(_MAGIC):
            raise ValueError("not a token shard")
        header_bytes = int.from_bytes(preamble[len(_MAGIC) :], "little")
        self._file = file
        self._body = _PREAMBLE_BYTES + header_bytes
        self._layout = json.loads(file.read_at(header_bytes, _PREAMBLE_BYTES))
        self._symbols = self.section("symbols")

    def section(self, name: str, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Read the values in ``[start, stop)`` from a section, or the whole section by default."""
        dtype, offset, length = self._layout[name]
        item_size = np.dtype(dtype).itemsize
        stop = length if stop is None else stop
        if not 0 <= start <= stop <= length:
            raise IndexError(
                f"{name} has {length} values, so none from {start} to {stop}"
            )
        content = self._file.read_at(
            (stop - start) * item_size, self._body + offset + start * item_size
        )
        return np.frombuffer(content, dtype, stop - start)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``."""
        return self._symbols.take(self._codes(0, start, stop))

    def _codes(self, level: int, start: int, stop: int) -> np.ndarray:
        codes = self.section(f"chunks{level}", start, stop).astype(np.uint32)
        if f"bitmap{level}" not in self._layout:
            return codes
        block_index, bit_offset = divmod(start, _RANK_BITS)
        bitmap = self.section(
            f"bitmap{level}", block_index * _RANK_BITS // 8, (stop + 7) // 8
        )
        bits = np.unpackbits(
            bitmap, count=bit_offset + stop - start, bitorder="little"
        ).view(bool)
        continuation_indices = np.flatnonzero(bits[bit_offset:])
        if len(continuation_indices):
            rank = int(
                self.section(f"ranks{level}", block_index, block_index + 1)[0]
            ) + int(np.count_nonzero(bits[:bit_offset]))
            codes[continuation_indices] |= (
                self._codes(level + 1, rank, rank + len(continuation_indices))
                << _CHUNK_BITS
            )
        return codes
