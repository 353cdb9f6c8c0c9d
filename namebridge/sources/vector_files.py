"""Parser for pretrained word vectors in the word2vec, GloVe and fastText text format: one word and vector per line."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    lit,
    lower,
    rtrim,
    size,
    split,
    substring_index,
)

from namebridge.functions.text import WHITESPACE_CHARS, WORD_PATTERN
from namebridge.operators.skew import first_row_per_key
from namebridge.sources.raw_files import ParseResult
from namebridge.sources.schemas import VECTOR_DIM

# Some files start with a header containing the vocabulary size and vector dimension.
_HEADER_LINE_PATTERN = r"\A[0-9]+ [0-9]+\z"


def parse_vector_lines(lines: DataFrame) -> ParseResult:
    """Parse vector file lines into a ``word_vectors`` table, rejecting lines without exactly 300 finite values.

    Text encoding uses lowercased words, so non-word entries are dropped and the rest are lowercased. Deduplication
    prefers an entry that was already lowercase, then the earliest entry, which is the most frequent.
    """
    fields = split("line", " ")
    vector = F.slice(fields, 2, VECTOR_DIM + 1).try_cast("array<float>")
    entries = (
        lines.withColumn("line", rtrim("line", lit(WHITESPACE_CHARS)))
        .filter((col("line") != "") & ~col("line").rlike(_HEADER_LINE_PATTERN))
        .withColumns({"written": substring_index("line", " ", 1), "vector": vector})
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = coalesce((size("vector") == VECTOR_DIM) & is_finite, lit(False))
    words = entries.filter(
        col("written").rlike(rf"\A{WORD_PATTERN}\z") & is_valid
    ).withColumn("word", lower("written"))
    deduplicated_df = first_row_per_key(
        words, "word", col("word") != col("written"), "file_name", "line_no"
    )
    return ParseResult(
        deduplicated_df.select("word", "vector"),
        entries.filter(~is_valid).select("file_name", "line_no", "line"),
    )
