"""Command-line interface for running the corpus operators on Parquet tables."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, size, try_divide, zeroifnull

from namebridge.commands import CommandLine
from namebridge.llm import (
    capture_index,
    chat,
    lexical_search,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_store,
    toxicity,
    warc,
)
from namebridge.llm.decontamination import drop_contaminated
from namebridge.llm.frames import text_or_empty
from namebridge.llm.hard_negatives import mine_hard_negatives
from namebridge.llm.tokenizer import BroadcastTokenizer
from namebridge.llm.url_filter import UrlRule, classify_urls, train_url_model
from namebridge.operators.skew import join_skewed, repartition_if_small
from namebridge.sources.sinks import write_table
from namebridge.steps import JobMetrics

_OPTION_HELP = {
    "documents": "Parquet table with doc_id and text; for packing also source",
    "benchmark": "Parquet table with item_id and text",
    "labels": "Parquet table with doc_id and a 0/1 column per category",
    "categories": "label columns, in the order of the chain",
    "rejected": "the categories for which a document goes; all by default",
    "pages": "Parquet table with page_id, url and html",
    "labelled_urls": "Parquet table with url and blocked",
    "allow": "rules as host and path, such as example.org/docs/",
    "block": "rules as host and path, such as example.org/ads/",
    "rule_table": "Parquet table with verdict, host and path, for lists of any length",
    "versions": "Parquet table with text and the key columns",
    "ledger": "folder of earlier scans; name it again to scan only what is new",
    "events": "Parquet table with conv_id, seq, turn, kind, role and text",
    "groups": "output of group-near-copies; no sequence gets two pieces of a group",
    "most_per_source": "pieces of one source in a sequence; by default two, or more for a source that needs it",
    "tokenizer": "vocabulary file of the tokenizers library",
    "positions": "Parquet table with position",
    "store": "folder of a token store",
    "archive": "folder of web archives and their index",
    "embeddings": "Parquet table with vec_id, embedding and label",
    "anchors": "SQL condition on the embeddings, such as split = 'train'; all rows by default",
    "items": "Parquet table with item_id and text",
    "index": "new folder for a search index",
    "indexes": "folders of index-texts, which are searched as one corpus",
    "seed": "selects the order; the same rows and seed give the same shards",
    "output": "folder for the resulting Parquet table",
}
COMMAND_LINE = CommandLine(
    "namebridge.llm", "Prepare text corpora for training language models.", _OPTION_HELP
)
_command = COMMAND_LINE.add
main = COMMAND_LINE.run


@_command
def drop_toxic(
    spark: SparkSession,
    documents: str,
    labels: str,
    categories: Sequence[str],
    output: str,
    rejected: Sequence[str] = (),
    threshold: float = 0.5,
) -> JobMetrics:
    """Train a classifier chain on the labelled documents and drop the documents it flags as toxic."""
    documents_df = spark.read.parquet(documents)
    chain = toxicity.train_chain(documents_df, spark.read.parquet(labels), categories)
    return {
        "kept": write_table(
            toxicity.drop_toxic(
                repartition_if_small(documents_df),
                chain,
                rejected or categories,
                threshold,
            ),
            output,
        )
    }


@_command
def judge_quality(
    spark: SparkSession, documents: str, output: str, least_probability: float = 0.5
) -> JobMetrics:
    """Compute text statistics, rule votes and a quality probability for each document."""
    scores_df = quality.judge_quality(
        repartition_if_small(spark.read.parquet(documents)),
        least_probability=least_probability,
    )
    return {"documents": write_table(scores_df, output)}


@_command
def filter_urls(
    spark: SparkSession,
    pages: str,
    labelled_urls: str,
    output: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
    rule_table: str | None = None,
) -> JobMetrics:
    """Allow or block each page's URL using the longest matching rule, falling back to a trained classifier."""
    rules = [UrlRule.parse("allow", rule) for rule in allow] + [
        UrlRule.parse("block", rule) for rule in block
    ]
    if rule_table:
        if rules:
            raise ValueError(
                "give the rules either as --rule-table or as --allow and --block"
            )
        rules = spark.read.parquet(rule_table)
    weights = train_url_model(spark.read.parquet(labelled_urls))
    return {
        "pages": write_table(
            classify_urls(spark.read.parquet(pages), weights, rules), output
        )
    }


@_command
def group_near_copies(
    spark: SparkSession, documents: str, output: str, radius: int = 3
) -> JobMetrics:
    """Compute each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters_df = simhash.find_near_duplicates(
        repartition_if_small(spark.read.parquet(documents)), radius=radius
    )
    return {"documents": write_table(clusters_df, output)}


@_command
def drop_near_copies(
    spark: SparkSession, documents: str, output: str, radius: int = 3
) -> JobMetrics:
    """Deduplicate documents, keeping one per near-duplicate cluster."""
    return {
        "kept": write_table(
            simhash.drop_near_copies(
                repartition_if_small(spark.read.parquet(documents)), radius=radius
            ),
            output,
        )
    }


@_command
def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    least_words: int = 4,
    least_coverage: float = 0.5,
) -> JobMetrics:
    """Drop documents that contain a benchmark item, even if its passages are reordered."""
    documents_df = repartition_if_small(spark.read.parquet(documents))
    benchmark_df = spark.read.parquet(benchmark)
    return {
        "kept": write_table(
            drop_contaminated(documents_df, benchmark_df, least_words, least_coverage),
            output,
        )
    }


@_command
def find_secrets(
    spark: SparkSession,
    versions: str,
    ledger: str,
    output: str,
    keys: Sequence[str] = ("doc_id",),
) -> JobMetrics:
    """List the versions that contain credentials, with the type and location of each finding."""
    findings_df = secret_scan.find_secrets(spark.read.parquet(versions), ledger, keys)
    return {
        "with_secrets": write_table(findings_df.filter(size("findings") > 0), output)
    }


@_command
def redact_secrets(
    spark: SparkSession, documents: str, ledger: str, output: str
) -> JobMetrics:
    """Write a copy of the documents with all credentials redacted."""
    return {
        "documents": write_table(
            secret_scan.redact_secrets(spark.read.parquet(documents), ledger), output
        )
    }


@_command
def format_chats(spark: SparkSession, events: str, output: str) -> JobMetrics:
    """Replay a chat event log and render the final messages with their loss spans."""
    return {
        "parts": write_table(
            chat.render_conversations(chat.replay_events(spark.read.parquet(events))),
            output,
        )
    }


@_command
def pack(
    spark: SparkSession,
    documents: str,
    groups: str,
    tokenizer: str,
    output: str,
    capacity: int = 2048,
    most_per_source: int | None = None,
) -> JobMetrics:
    """Pack documents, each with one EOS token, into training sequences, keeping near-duplicates apart."""
    n_tokens = (BroadcastTokenizer(spark, tokenizer).count(text_or_empty()) + 1).alias(
        "n_tokens"
    )
    lengths_df = repartition_if_small(spark.read.parquet(documents)).select(
        "doc_id", "source", n_tokens
    )
    clusters_df = (
        spark.read.parquet(groups)
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("cluster"))
    )
    n_chunks = write_table(
        packing.pack(
            join_skewed(lengths_df, clusters_df, "doc_id", "left"),
            capacity,
            most_per_source,
        ),
        output,
    )
    n_sequences = count_if(col("offset") == 0)
    fill_ratio = try_divide(F.sum("n_tokens"), n_sequences * capacity).alias("fill")
    return {"pieces": n_chunks} | spark.read.parquet(output).agg(
        n_sequences.alias("sequences"), fill_ratio
    ).first().asDict()


@_command
def write_tokens(
    spark: SparkSession, documents: str, tokenizer: str, store: str, end_id: int
) -> JobMetrics:
    """Tokenize the documents and write them to a new token store."""
    token_store.write_tokens(spark.read.parquet(documents), store, tokenizer, end_id)
    totals = [
        zeroifnull(F.sum(f"n_{name}")).alias(name)
        for name in ("documents", "tokens", "bytes")
    ]
    return token_store.read_manifest(spark, store).agg(*totals).first().asDict()


@_command
def read_tokens(
    spark: SparkSession, store: str, positions: str, output: str
) -> JobMetrics:
    """Look up the token ids at the given positions in a token store."""
    return {
        "tokens": write_table(
            token_store.lookup_tokens(spark.read.parquet(positions), store), output
        )
    }


@_command
def write_archive(
    spark: SparkSession, pages: str, archive: str, captured_at: str | None = None
) -> JobMetrics:
    """Write the pages as indexed WARC files with the given ISO 8601 capture time (default: now)."""
    pages_df = spark.read.parquet(pages)
    capture_time = (
        datetime.fromisoformat(captured_at)
        if captured_at
        else datetime.now(timezone.utc)
    )
    warc.write_archives(pages_df, archive, capture_time)
    return {"records": pages_df.count()}


@_command
def fetch_domains(
    spark: SparkSession, archive: str, domains: Sequence[str], output: str
) -> JobMetrics:
    """Read the archived records for the given domains and their subdomains."""
    captures_df = capture_index.lookup_domains(
        spark.createDataFrame(domains, "string").toDF("domain"), archive
    )
    return {"records": write_table(warc.read_records(captures_df, archive), output)}


@_command
def shuffle(
    spark: SparkSession,
    documents: str,
    shards: int,
    output: str,
    seed: int = 0,
    order: sharding.RowOrder = "id",
) -> JobMetrics:
    """Shuffle the documents deterministically and write them to a new directory as shards with equal row counts."""
    sharded_df = sharding.write_shards(
        spark.read.parquet(documents), output, shards, seed, order=order
    )
    return {"documents": sharded_df.count()}


@_command
def take_shuffled(
    spark: SparkSession,
    folder: str,
    output: str,
    start: int = 0,
    stop: int | None = None,
) -> JobMetrics:
    """Copy a range of positions from shuffled shards, such as the documents for specific training steps."""
    return {
        "documents": write_table(
            sharding.read_shards(spark, folder, start, stop)[0], output
        )
    }


@_command
def mine_negatives(
    spark: SparkSession,
    embeddings: str,
    output: str,
    anchors: str = "true",
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> JobMetrics:
    """Mine (anchor, positive, negative) triplets whose negative scores within a percentage range of the positive."""
    embeddings_df = spark.read.parquet(embeddings)
    percent_range = (least_percent, most_percent)
    return {
        "triples": write_table(
            mine_hard_negatives(
                embeddings_df, expr(anchors), positives, negatives, percent_range
            ),
            output,
        )
    }


@_command
def index_texts(spark: SparkSession, documents: str, index: str) -> JobMetrics:
    """Index all document terms for ranked search."""
    documents_df = spark.read.parquet(documents)
    lexical_search.write_index(repartition_if_small(documents_df), index)
    return {"documents": documents_df.count()}


@_command
def search(
    spark: SparkSession,
    items: str,
    indexes: Sequence[str],
    output: str,
    count: int = 10,
) -> JobMetrics:
    """Retrieve the top-ranked indexed documents for each query item."""
    return {
        "hits": write_table(
            lexical_search.search(spark.read.parquet(items), indexes, count), output
        )
    }
