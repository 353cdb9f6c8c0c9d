"""Synthetic texts and tables for tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
_CLASHING_COLUMN_NAMES = "key words blob spans document fingerprint p part count _route digest host rule shard votes".split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``num_words`` random synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two Words",
    "ÉCOLE école İ ΟΔΟΣ ß é ́x",
    "no break line\x85next \x1c\x00 \U0001f600\U0001f600 中文没有空格",
    "a a a a a a\n\na a a a a a\n \na a a a a a\r\na a a a a a\n",
    "it's <|endoftext|> <|ENDOFTEXT|> x<|startoftext|>y 'll' 12.5% #*$&|<> \\n \\",
    "x" * 30_000,
    random_text(0, 120_000),
]
NEAR_DUPLICATES = [random_text(9, 2000 + 6 * step) for step in range(12)]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns that collide with the operators' internal column names."""
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return df.withColumns(
        {
            name: lit("extra")
            for name in _CLASHING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def numbered(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its id."""
    return table(spark, list(enumerate(texts)))


def read_column_by_id(folder: Path, table_name: str, column: str) -> dict:
    """Read a column of a Parquet table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(folder / f"{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
