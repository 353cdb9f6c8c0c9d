"""Text embeddings computed by summing word vectors.

Spark tokenizes the texts, and NumPy does the 300-dimensional vector arithmetic on Arrow batches, because Spark's
array functions are interpreted element by element. Every task can read the vocabulary as a matrix (see
``vocabulary``), so encoding needs no shuffle. Only a vocabulary too large for an executor's disk falls back to a join.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    size,
    transform,
)

from namebridge.functions.text import words
from namebridge.operators.skew import join_skewed, repartition_if_small
from namebridge.operators.vocabulary import (
    Vocabulary,
    broadcast_vocabulary,
    memory_map_vocabulary,
)
from namebridge.session import register_pickle_by_value
from namebridge.sources.schemas import VECTOR_DIM

register_pickle_by_value(__name__)

# As float32 matrices, these take 30 MB of memory per worker and 10 GB of disk per executor, respectively.
MAX_BROADCAST_WORDS = 25_000
MAX_MAPPED_WORDS = 8_000_000

# The placeholder for a missing description, and the nominal frequency the index assigns to every entity.
NO_DESCRIPTION = "No description"
DEFAULT_ENTITY_FREQUENCY = 342

_VECTOR_BYTES = 8 * VECTOR_DIM
_CACHE_BLOCK_ROWS = 48
# A vector can take 100 times the memory of its packed text, so batches are unpacked in chunks.
_UNPACK_BATCH_ROWS = 2048
_WORDS_PER_SUM = 2048


class TextEncoder:
    """Encodes texts as vectors using a ``word_vectors`` table. Out-of-vocabulary words count as zero vectors."""

    def __init__(
        self,
        word_vectors: DataFrame,
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
        max_mapped_words: int = MAX_MAPPED_WORDS,
    ):
        self._word_vectors = word_vectors.select("word", "vector")
        vocab_size = word_vectors.count()
        self._is_joined = vocab_size > max_mapped_words
        if self._is_joined:
            self._open_vocabulary = broadcast_vocabulary(self._word_vectors.limit(0))
        elif vocab_size > max_broadcast_words:
            self._open_vocabulary = memory_map_vocabulary(self._word_vectors)
        else:
            self._open_vocabulary = broadcast_vocabulary(self._word_vectors)

    def mean_vectors(
        self,
        df: DataFrame,
        keys: list[str],
        text: Column,
        packed_col: str | None = None,
    ) -> DataFrame:
        """Add ``words``, ``known_words`` and the mean ``vector`` of a text. ``keys`` must uniquely identify a row.

        If ``packed_col`` is given, also add the output of ``pack`` under that name, reusing the same tokens.
        """
        if self._is_joined:
            with_sums = df.withColumn("words", size(words(text))).join(
                self._sums(df, keys, text), keys, "left"
            )
            mean = transform("total", lambda value: value / col("words"))
            encoded = with_sums.withColumns(
                {
                    "known_words": coalesce("known_words", lit(0)),
                    "vector": coalesce(mean, array_repeat(lit(0.0), VECTOR_DIM)),
                    "packed": pack_vector("total"),
                }
            )
        else:
            encode_udf = self._kernel(
                _compute_mean_vectors,
                "struct<words:int,known_words:int,vector:array<double>,packed:binary>",
            )
            encoded = df.withColumn("encoded", encode_udf(words(text))).select(
                *df.columns, "encoded.*"
            )
        extra_cols = [col("packed").alias(packed_col)] if packed_col else []
        return encoded.select(
            *df.columns, "words", "known_words", "vector", *extra_cols
        )

    def pack(
        self, df: DataFrame, keys: list[str], text: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, a compact binary encoding of the text from which ``cosine`` can compute its vector.

        The encoding holds the text's word ids (vocabulary row indices), or the summed vector for a long text. Three
        sentences take a tenth of the bytes of their vector, which reduces shuffle size in joins with candidates.
        Ids are assigned in sorted word order, so a packed text can be persisted with its vocabulary.
        """
        if not self._is_joined:
            return df.withColumn(
                output_col, self._kernel(_pack_words, "binary")(words(text))
            )
        with_sums = df.join(self._sums(df, keys, text), keys, "left")
        return with_sums.withColumn(output_col, pack_vector("total")).drop("total")

    def cosine(self, left: str, right: str) -> Column:
        """Return the cosine similarity of two packed texts, or 0 if either has a zero vector."""
        return self._kernel(_compute_cosines, "double")(left, right)

    def direction(self, packed: str) -> Column:
        """Return the unit vector of a packed text, or a zero vector if its norm is 0."""
        return self._kernel(_compute_unit_vectors, "array<double>")(packed)

    def unpacker(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that tasks can call to decode packed texts or vectors into a matrix of unit vectors."""
        return partial(_unpack_unit_matrix, self._open_vocabulary)

    def _kernel(
        self, function: Callable[..., pa.Array], return_type: str
    ) -> Callable[..., Column]:
        open_vocabulary = self._open_vocabulary

        def with_vocabulary(*columns: pa.Array) -> pa.Array:
            return function(_VectorAggregator(open_vocabulary()), *columns)

        return arrow_udf(with_vocabulary, return_type)

    def _sums(self, df: DataFrame, keys: list[str], text: Column) -> DataFrame:
        word_counts = (
            df.select(*keys, explode(words(text)).alias("word"))
            .groupBy(*keys, "word")
            .count()
        )
        weighted_sum = Summarizer.sum(
            array_to_vector(col("vector")), col("count").cast("double")
        )
        return (
            join_skewed(word_counts, self._word_vectors, "word")
            .groupBy(keys)
            .agg(
                F.sum("count").cast("int").alias("known_words"),
                vector_to_array(weighted_sum).alias("total"),
            )
        )


def pack_vector(vector_col: str) -> Column:
    """Serialize a vector column to the binary format that ``TextEncoder.cosine`` accepts."""
    return arrow_udf(_pack_vectors, "binary")(vector_col)


def description_text() -> Column:
    """Return the entity description to encode, defaulting to ``NO_DESCRIPTION`` when null."""
    return coalesce("description", lit(NO_DESCRIPTION))


def encode_entities(
    entities: DataFrame, encoder: TextEncoder, packed_col: str | None = None
) -> DataFrame:
    """Add the mean vector and word counts of each entity's description, plus a default ``freq``."""
    encoded = encoder.mean_vectors(
        repartition_if_small(entities), ["qid"], description_text(), packed_col
    )
    return encoded.withColumn("freq", lit(DEFAULT_ENTITY_FREQUENCY))


def vectors_to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow column of vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(-1, VECTOR_DIM)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow column of vectors."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, VECTOR_DIM, dtype=np.int32), matrix.ravel()
    )


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialize matrix rows to an Arrow column of packed vectors."""
    return _build_binary_array(
        np.arange(len(matrix) + 1) * _VECTOR_BYTES,
        np.ascontiguousarray(matrix, np.float64).ravel(),
    )


def unpack_matrix(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialize packed vectors to a matrix. The inverse of ``pack_matrix``."""
    return _binary_to_numpy(packed, np.float64).reshape(-1, VECTOR_DIM)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    return matrix / _row_norms(matrix)


class _VectorAggregator:
    """Looks up and sums word vectors for a batch of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids of all in-vocabulary words, and the number of those words in each text."""
        dict_encoded = texts.flatten().dictionary_encode()
        word_ids = self._vocabulary.rows_of(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        cumulative_known = np.concatenate(([0], np.cumsum(word_ids >= 0)))
        ends = cumulative_known[
            np.cumsum(texts.value_lengths().fill_null(0).to_numpy())
        ]
        return word_ids[word_ids >= 0], np.diff(ends, prepend=0)

    def totals(self, word_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum each text's word vectors. Texts of equal length are summed together in cache-sized batches."""
        totals = np.zeros((len(counts), VECTOR_DIM))
        starts = np.cumsum(counts) - counts
        for length in np.unique(counts[counts > 0]):
            length_bucket = np.flatnonzero(counts == length)
            batch_size = max(_WORDS_PER_SUM // length, 1)
            for text_indices in np.split(
                length_bucket, range(batch_size, len(length_bucket), batch_size)
            ):
                for positions in np.split(
                    np.arange(length), range(_WORDS_PER_SUM, length, _WORDS_PER_SUM)
                ):
                    vectors = self._vocabulary.vectors(
                        word_ids[starts[text_indices] + positions[:, None]]
                    )
                    totals[text_indices] += vectors.sum(axis=0, dtype=np.float64)
        return totals

    def packed(self, word_ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Pack each text as its word ids, or as its summed vector if the ids would take at least as many bytes."""
        packed_ids = _build_binary_array(
            np.append(0, np.cumsum(counts)) * word_ids.itemsize, word_ids
        )
        is_long = counts * word_ids.itemsize >= _VECTOR_BYTES
        packed_sums = pack_matrix(
            self.totals(word_ids[np.repeat(is_long, counts)], counts[is_long])
        )
        return pc.replace_with_mask(packed_ids, is_long, packed_sums)

    def directions(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the unit vectors of a batch's distinct packed texts, and each input row's index into them."""
        dict_encoded = packed.fill_null(b"").dictionary_encode()
        sizes = pc.binary_length(dict_encoded.dictionary).to_numpy()
        is_vector = sizes == _VECTOR_BYTES
        word_ids = _binary_to_numpy(
            dict_encoded.dictionary.filter(~is_vector), np.int32
        )
        totals = self.totals(
            word_ids, np.where(is_vector, 0, sizes // word_ids.itemsize)
        )
        totals[is_vector] = unpack_matrix(dict_encoded.dictionary.filter(is_vector))
        totals /= _row_norms(totals)
        return totals, dict_encoded.indices.to_numpy()


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the rows' L2 norms as a column vector, using 1 for all-zero rows."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return np.where(norms > 0, norms, 1)[:, None]


def _build_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _binary_to_numpy(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode all values of a binary column into one flat array of ``dtype``."""
    # Concatenating drops any buffer bytes that lie outside the array's values.
    compacted = pa.concat_arrays(
        [pa.array([], column.type), *getattr(column, "chunks", [column])]
    )
    return np.frombuffer(
        compacted.buffers()[2],
        dtype,
        compacted.total_values_length // np.dtype(dtype).itemsize,
    )


def _compute_mean_vectors(sums: _VectorAggregator, texts: pa.Array) -> pa.Array:
    word_ids, known_counts = sums.rows(texts)
    counts = texts.value_lengths().fill_null(0)
    means = sums.totals(word_ids, known_counts)
    means /= np.maximum(counts.to_numpy(), 1)[:, None]
    columns = [
        counts,
        pa.array(known_counts, pa.int32()),
        matrix_to_vectors(means),
        sums.packed(word_ids, known_counts),
    ]
    return pa.StructArray.from_arrays(
        columns, ["words", "known_words", "vector", "packed"]
    )


def _pack_words(sums: _VectorAggregator, texts: pa.Array) -> pa.Array:
    return sums.packed(*sums.rows(texts))


def _pack_vectors(vectors: pa.Array) -> pa.Array:
    values = vectors.flatten().to_numpy().astype(np.float64)
    return _build_binary_array(
        np.append(0, np.cumsum(vectors.value_lengths().fill_null(0).to_numpy()))
        * values.itemsize,
        values,
    )


def _unpack_unit_matrix(
    open_vocabulary: Callable[[], Vocabulary], packed: pa.Array
) -> np.ndarray:
    unit_vectors, indices = _VectorAggregator(open_vocabulary()).directions(packed)
    return unit_vectors[indices]


def _compute_unit_vectors(sums: _VectorAggregator, packed: pa.Array) -> pa.Array:
    unit_vectors, indices = sums.directions(packed)
    return matrix_to_vectors(unit_vectors[indices])


def _compute_cosines(
    sums: _VectorAggregator, left: pa.Array, right: pa.Array
) -> pa.Array:
    cosines = np.empty(len(left))
    for start in range(0, len(left), _UNPACK_BATCH_ROWS):
        chunk = slice(start, start + _UNPACK_BATCH_ROWS)
        cosines[chunk] = _compute_chunk_cosines(sums, left[chunk], right[chunk])
    return pa.array(cosines)


def _compute_chunk_cosines(
    sums: _VectorAggregator, left: pa.Array, right: pa.Array
) -> np.ndarray:
    (left_vectors, left_indices), (right_vectors, right_indices) = sums.directions(
        left
    ), sums.directions(right)
    cosines = np.empty(len(left))
    for start in range(0, len(left), _CACHE_BLOCK_ROWS):
        block = slice(start, start + _CACHE_BLOCK_ROWS)
        cosines[block] = np.einsum(
            "ij,ij->i",
            left_vectors[left_indices[block]],
            right_vectors[right_indices[block]],
        )
    return cosines
