"""Corpus operators with their production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains each table in ``TABLE_SCHEMAS`` as ``<name>.parquet``. Queries that write files use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from namebridge.llm import (
    capture_index,
    lexical_search,
    packing,
    secret_scan,
    sharding,
    token_store,
    warc,
)
from namebridge.llm.decontamination import find_contamination
from namebridge.llm.frames import document_key, text_or_empty
from namebridge.llm.quality import judge_quality
from namebridge.llm.simhash import find_near_duplicates, cluster_near_duplicates
from namebridge.llm.tokenizer import BroadcastTokenizer
from namebridge.llm.toxicity import ClassifierChain, score_documents, train_chain
from namebridge.operators.skew import join_skewed, repartition_if_small
from namebridge.scratch import new_work_dir

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NUM_SHARDS = 24
# Spam is only a feature for the next classifier in the chain. The quality rules handle spam filtering.
REJECTED_CATEGORIES = ("toxic",)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has too few files to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train the classifier chain (spam, then toxic) on labeled documents, treating low quality as spam."""
    labels = read_table(spark, data_dir, "labels").withColumn(
        "spam", col("quality") == 0
    )
    return train_chain(
        read_table(spark, data_dir, "documents"), labels, ("spam", "toxic")
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack documents by token count, clustering identical texts. Assumes near-duplicates are already removed."""
    return packing.pack(
        _count_document_tokens(documents, xxhash64(text_or_empty()).alias("cluster"))
    )


def _count_document_tokens(documents: DataFrame, extra_col: Column) -> DataFrame:
    """Return each document's id, token count (including the EOS token), source and ``extra_col``."""
    n_tokens = (
        BroadcastTokenizer(documents.sparkSession, get_tokenizer_path()).count(
            text_or_empty()
        )
        + 1
    )
    return documents.select("doc_id", n_tokens.alias("n_tokens"), "source", extra_col)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, in any order."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, length and CRC-32 of its token ids."""
    store_dir = new_work_dir(spark, "tokens")
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"),
        store_dir,
        get_tokenizer_path(),
        EOS_TOKEN_ID,
    )
    documents = token_store.read_documents(spark, store_dir)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, look up every URL in the capture index and return the record metadata."""
    archive_dir = new_work_dir(spark, "archives")
    pages = read_table(spark, data_dir, "pages")
    warc.write_archives(pages, archive_dir, datetime.now(timezone.utc))
    records = warc.read_records(
        capture_index.lookup_urls(pages, archive_dir), archive_dir
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    return score_documents(
        read_documents(spark, data_dir),
        train_toxicity_chain(spark, data_dir),
        REJECTED_CATEGORIES,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text counts, quality filter flags and probability of being good."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return judge_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "p_good"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, separating near-duplicates, and return each chunk's position."""
    documents = read_documents(spark, data_dir)
    token_counts = _count_document_tokens(documents, document_key().alias("key"))
    return packing.pack(
        join_skewed(token_counts, cluster_near_duplicates(documents), "key")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base rule findings, plus all findings as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    findings_df = secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), new_work_dir(spark, "ledger")
    )
    return findings_df.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards and read back each one's size, text CRC-32 and location.

    The sharding strategy (``law``) is ``rows``: shard row counts differ by at most one. Adding shards requires a full
    reshard under this strategy, so ``grown_shard`` is always null.
    """
    sharded = sharding.write_shards(
        read_table(spark, data_dir, "documents"),
        new_work_dir(spark, "shards"),
        NUM_SHARDS,
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_no",
    )


def benchmark_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents and return the top ten search hits for each benchmark item."""
    index_dir = new_work_dir(spark, "search-index")
    lexical_search.write_index(read_documents(spark, data_dir), index_dir)
    return lexical_search.search(read_table(spark, data_dir, "benchmark"), [index_dir])
