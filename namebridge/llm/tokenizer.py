"""Text tokenization inside Spark tasks using a ``tokenizers`` vocabulary file."""

import ctypes
import platform
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from namebridge.llm.words import to_list_array, iter_text_slices
from namebridge.session import register_pickle_by_value

register_pickle_by_value(__name__)

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SLICE_BYTES = 2 << 20
_MOST_MEMO_BYTES = 96 << 20
_WORDS_PER_CALL = 500
_PROBE_TEXT = " It's  a\tWORD, (x)\r\ńé 12.5\x0b\x0cΟΣ 's 中文 \U0001f600 - end. "


class Encoder:
    """Encodes whole texts to the tokenizer's exact token ids, without added special tokens, truncation or padding.

    A tokenizer that discards whitespace produces the same ids for a text as for its words encoded separately. For such
    tokenizers, per-word ids are stored in a size-bounded cache and only cache misses are passed to the library.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = [_PROBE_TEXT, *_PROBE_TEXT.split()]
        encodings_match = self._encode_by_word(pa.array(probes)).to_pylist() == list(
            map(self._encode, probes)
        )
        self._by_word = encodings_match and all(
            len(token.content.split()) == 1 for token in added_tokens
        )

    def __del__(self) -> None:
        """Release freed memory to the OS. Workers are reused across jobs, and neither allocator does this by itself."""
        vars(self).clear()
        pa.default_memory_pool().release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)

    def __call__(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each non-null text, in consecutive chunks of bounded size."""
        for chunk in iter_text_slices(texts, _SLICE_BYTES):
            if self._by_word:
                yield self._encode_by_word(chunk.cast(pa.string()))
            else:
                yield pa.array(
                    [
                        np.array(self._encode(text), np.uint32)
                        for text in chunk.to_pylist()
                    ],
                    _TOKEN_IDS_TYPE,
                )
            pa.default_memory_pool().release_unused()

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each of the distinct ``words``, encoding only the cache misses."""
        hit_indices = pc.index_in(self._memo["word"], words)
        cached_ids = self._memo["ids"].filter(hit_indices.is_valid())
        take_indices = np.full(len(words), -1)
        take_indices[hit_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        new_words = words.filter(take_indices < 0)
        take_indices[take_indices < 0] = len(cached_ids) + np.arange(len(new_words))
        batches = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words) + 1, _WORDS_PER_CALL)
        )
        new_ids = pa.concat_arrays(list(map(self._encode_words, batches)))
        if len(new_words) and self._memo.nbytes < _MOST_MEMO_BYTES:
            self._memo = pa.concat_tables(
                [self._memo, pa.table({"word": new_words, "ids": new_ids})]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(take_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            " ".join(words.to_numpy(zero_copy_only=False)), add_special_tokens=False
        )
        word_ends = np.cumsum(pc.utf8_length(words).to_numpy() + 1)
        word_indices = np.searchsorted(
            word_ends, [start for start, _ in encoding.offsets], "right"
        )
        return to_list_array(
            np.array(encoding.ids, np.uint32), word_indices, len(words)
        )


class BroadcastTokenizer:
    """Reads a vocabulary file on the driver and broadcasts it, so executors need no local copy of the file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def encoder(self) -> Encoder:
        """Return this worker's encoder, cached in the broadcast value so that it outlives the task but not the job."""
        cache = self._shared.value
        if "encoder" not in cache:
            cache["encoder"] = Encoder(cache["definition"])
        return cache["encoder"]

    def count(self, text: Column) -> Column:
        """Return the token count of a non-null text column."""

        @arrow_udf("bigint")
        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [ids.value_lengths() for ids in self.encoder()(texts)]
            ).cast(pa.int64())

        return count_tokens(text)
