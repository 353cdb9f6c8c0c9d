"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All stages except the last preserve their input columns. Null text is treated as
empty, empty input yields empty output, and rows with null or duplicate ids are evaluated on their own text. Every
stage processes full texts of any length; packing splits texts longer than one sequence into chunks.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from namebridge.llm import queries
from namebridge.llm.decontamination import drop_contaminated
from namebridge.llm.secret_scan import redact_secrets
from namebridge.llm.simhash import drop_near_copies
from namebridge.llm.toxicity import drop_toxic
from namebridge.operators.skew import repartition_if_small
from namebridge.scratch import new_work_dir
from namebridge.session import build_session
from namebridge.sources import folders


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier chain on the labelled documents and drop the documents it rejects."""
    return drop_toxic(
        docs, queries.train_toxicity_chain(spark, sf_dir), queries.REJECTED_CATEGORIES
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return drop_near_copies(docs, shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose matching tiles cover at least half of any benchmark item."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mask_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger: str | None = None
) -> DataFrame:
    """Redact secrets in all documents and, if ``n_chars`` is present, recompute it from the redacted text."""
    redacted = redact_secrets(docs, ledger or new_work_dir(spark, "ledger"))
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk with its sequence and offset."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, work: str | None = None, ledger: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to ``<work>/<stage>`` and read back by the next stage.

    ``work`` defaults to a new directory under ``spark.checkpoint.dir``. Stages already completed there are skipped,
    so passing the directory of an interrupted run resumes it. With a persistent ``ledger``, secret scanning is
    incremental: only texts that no previous run has seen are scanned.
    """
    work = work or new_work_dir(spark, "pipeline")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not folders.exists(spark, f"{work}/{name}"):
            run_stage = (
                partial(stage, ledger=ledger) if stage is mask_secrets else stage
            )
            with folders.staging(spark, work) as staging_dir:
                run_stage(spark, repartition_if_small(docs), sf_dir).write.parquet(
                    staging_dir
                )
                folders.publish(spark, staging_dir, f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents, labels and benchmark as <name>.parquet",
    )
    parser.add_argument(
        "--work",
        required=True,
        help="folder for the stages' results; name it again to continue",
    )
    parser.add_argument(
        "--ledger",
        help="folder of earlier secret scans; name it again to scan only what is new",
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables, args.work, args.ledger)


if __name__ == "__main__":
    main()
