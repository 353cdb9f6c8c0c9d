"""Streaming jobs. Each maintains a ``StreamTable`` in its folder, alongside its checkpoint and any quarantined input.

Late rows are never dropped and all merges are order-independent, so results do not depend on arrival order, batch
sizes or restarts. The trade-off is unbounded state: streams that deduplicate retain every distinct row they have seen.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    current_timestamp,
    date_from_unix_date,
    flatten,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from namebridge.functions.frames import union_by_name
from namebridge.functions.ids import is_unlinked, normalize_link
from namebridge.operators.linking import explode_mention_lists, collect_mention_lists
from namebridge.operators.mention_reports import NAME_AND_TYPE_COLUMNS, unlinked
from namebridge.operators.pages import get_ready_pages
from namebridge.operators.relations import adjacency, to_edges, to_numeric_edges
from namebridge.operators.skew import first_row_per_key, top_n_per_group
from namebridge.plans.ingest_jobs import MENTION_PARSERS
from namebridge.plans.link_jobs import Tagger
from namebridge.scratch import checkpointed, measured
from namebridge.session import enable_rocksdb_state_store
from namebridge.sources import folders
from namebridge.sources.raw_files import list_empty_files, stream_files
from namebridge.sources.sinks import append, write_table
from namebridge.sources.stores import MENTION_LIST_TYPE
from namebridge.steps import run_concurrently
from namebridge.streaming.table import StreamTable

_SECONDS_PER_DAY = 86_400


class TableStream(ABC):
    """Base class for jobs that merge a streaming DataFrame (``arrivals``) into a stored table."""

    schema: str

    def __init__(self, arrivals: DataFrame, folder: str):
        self.spark = arrivals.sparkSession
        self.table = StreamTable(f"{folder}/table", self.schema, self.merge)
        self._arrivals = arrivals
        self._folder = folder

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the streaming query, using the ``availableNow`` trigger by default."""
        enable_rocksdb_state_store(self.spark)
        return (
            self.select(self._arrivals)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .foreachBatch(self.apply)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result."""
        self.start().awaitTermination()
        return self.result()

    def select(self, arrivals: DataFrame) -> DataFrame:
        """Transform the input stream into the rows passed to ``apply``."""
        return arrivals

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Transform a micro-batch into table rows and upsert them."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce table rows to one row per key."""

    def result(self) -> DataFrame:
        """Return the current result."""
        return self.table.read(self.spark)

    def _quarantine(self, df: DataFrame, category: str, batch_id: int) -> int:
        return write_table(df, f"{self._folder}/quarantine/{category}/batch={batch_id}")


class LinkedPagesStream(TableStream):
    """Maintain one mention list per page key from a ``doc_pages`` stream, using the earliest loaded valid row."""

    schema = f"page_key string, page_id bigint, mentions {MENTION_LIST_TYPE}"

    def __init__(self, arrivals: DataFrame, folder: str, tagger: Tagger):
        super().__init__(arrivals, folder)
        self._tagger = tagger

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pages = checkpointed(
            get_ready_pages(batch_df).select("page_key", "page_id", "text")
        )
        self.table.upsert(
            collect_mention_lists(
                pages.select("page_key", "page_id"), self._tagger(pages)
            ),
            batch_id,
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return first_row_per_key(df, "page_key", "page_id")

    def result(self) -> DataFrame:
        return explode_mention_lists(super().result())


class MentionTotalsStream(TableStream):
    """Count mentions and files per entity from a ``raw_files`` stream of per-page mention files."""

    schema = "qid string, mentions bigint, files bigint, last_written timestamp"

    def __init__(
        self,
        arrivals: DataFrame,
        folder: str,
        std_name: DataFrame,
        file_types: dict[str, str] | None = None,
    ):
        """``file_types`` maps each source folder to its file format, ``json`` or ``csv``."""
        super().__init__(arrivals, folder)
        self._std_name = std_name
        self._file_types = file_types or {"ner_json": "json", "ner_tsv": "csv"}

    def select(self, arrivals: DataFrame) -> DataFrame:
        return arrivals.filter(col("folder").isin(*self._file_types))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def parse_folder(folder: str) -> DataFrame:
            valid_df, rejected_df = MENTION_PARSERS[self._file_types[folder]](
                batch_df.filter(col("folder") == folder)
            )
            self._quarantine(rejected_df, folder, batch_id)
            return valid_df

        parsed = run_concurrently(
            batch_df.sparkSession,
            **{folder: partial(parse_folder, folder) for folder in self._file_types},
        )
        mentions = union_by_name(*parsed.values())
        counts_per_file = mentions.groupBy(
            normalize_link("wikipedia").alias("qid"), "file_path"
        ).agg(
            count("*").alias("mentions"),
            lit(1).alias("files"),
            F.max("written_at").alias("last_written"),
        )
        self.table.upsert(counts_per_file.drop("file_path"), batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("mentions", "files")]
        return df.groupBy("qid").agg(*sums, F.max("last_written").alias("last_written"))

    def result(self) -> DataFrame:
        labelled_df = (
            super().result().join(self._std_name.select("qid", "label"), "qid", "left")
        )
        return labelled_df.select("qid", "label", "mentions", "files", "last_written")


class MentionFolderTotalsStream(MentionTotalsStream):
    """Count mentions and files per entity for files arriving in the subfolders of ``root``.

    A zero-byte JSON file triggers a micro-batch but produces no row. Each batch therefore lists empty files on the
    executors and appends any new file names to ``quarantine/empty``.
    """

    def __init__(
        self, spark: SparkSession, root: str, folder: str, std_name: DataFrame
    ):
        self._pattern = f"{root}/*"
        super().__init__(stream_files(spark, self._pattern), folder, std_name)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        quarantine_path = f"{self._folder}/quarantine/empty"
        is_json = col("folder").isin(
            [
                name
                for name, file_type in self._file_types.items()
                if file_type == "json"
            ]
        )
        empty_files = (
            list_empty_files(spark, self._pattern).filter(is_json).select("file_name")
        )
        if folders.exists(spark, quarantine_path):
            empty_files = empty_files.join(
                spark.read.schema(empty_files.schema).parquet(quarantine_path),
                "file_name",
                "left_anti",
            )
        empty_files, metrics = measured(empty_files)
        if metrics["rows"]:
            append(empty_files, quarantine_path)
        super().apply(batch_df, batch_id)


class CuratedEntitiesStream(TableStream):
    """Upsert a ``list_rows`` stream into the stored entities, keeping the row with the highest ``row_id`` per id."""

    schema = "qid string, label string, description string, instance_of string, row_id bigint"

    def __init__(self, arrivals: DataFrame, folder: str, entities: DataFrame):
        super().__init__(arrivals, folder)
        self.table.start_from(entities.withColumn("row_id", lit(None).cast("bigint")))

    def select(self, arrivals: DataFrame) -> DataFrame:
        return arrivals.filter(col("kind") == "entity")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._quarantine(batch_df.filter(col("item").isNull()), "without_id", batch_id)
        changes = batch_df.filter(col("item").isNotNull()).select(
            col("item").alias("qid"),
            "label",
            "description",
            lit(None).cast("string").alias("instance_of"),
            "row_id",
        )
        self.table.upsert(changes, batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        # Initial rows have a null row_id, which sorts lowest, and are the only rows that can have instance_of set.
        latest = F.max(struct("row_id", "label", "description")).alias("latest")
        merged_df = df.groupBy("qid").agg(
            latest, F.max("instance_of").alias("instance_of")
        )
        return merged_df.select(
            "qid", "latest.label", "latest.description", "instance_of", "latest.row_id"
        )


class UnlinkedNamesStream(TableStream):
    """Track which unlinked names in a ``mentions`` stream have reached ``threshold`` occurrences, and when.

    The table stores each name's occurrence count and its earliest ``threshold`` occurrences. This is enough to stay
    correct when an occurrence is redelivered with an earlier timestamp.
    """

    schema = (
        "entity_name string, entity_type string, sightings bigint, "
        "earliest array<struct<tagged_at:timestamp,page_key:string,span_start:int,span_end:int>>"
    )
    _PLACE = ("page_key", "span_start", "span_end")

    def __init__(self, arrivals: DataFrame, folder: str, threshold: int = 20):
        super().__init__(arrivals, folder)
        self._threshold = threshold

    def select(self, arrivals: DataFrame) -> DataFrame:
        unlinked_mentions = unlinked(arrivals).select(
            *NAME_AND_TYPE_COLUMNS, *self._PLACE, "tagged_at"
        )
        # Every input row supplies a timestamp; each new occurrence also emits a null-timestamp row for counting.
        return union_by_name(
            unlinked_mentions, _deduplicate_stream(unlinked_mentions.drop("tagged_at"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_new = col("tagged_at").isNull()
        earliest_candidate = when(
            ~is_new, array(struct("tagged_at", *self._PLACE))
        ).alias("earliest")
        changes = _materialize_batch(batch_df).select(
            *NAME_AND_TYPE_COLUMNS,
            is_new.cast("bigint").alias("sightings"),
            earliest_candidate,
        )
        self.table.upsert(changes, batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        occurrences = df.select(*NAME_AND_TYPE_COLUMNS, inline("earliest"))
        occurrences = occurrences.groupBy(*NAME_AND_TYPE_COLUMNS, *self._PLACE).agg(
            F.min("tagged_at").alias("tagged_at")
        )
        earliest_df = (
            top_n_per_group(
                occurrences,
                NAME_AND_TYPE_COLUMNS,
                ["tagged_at", *self._PLACE],
                self._threshold,
            )
            .groupBy(*NAME_AND_TYPE_COLUMNS)
            .agg(
                sort_array(collect_list(struct("tagged_at", *self._PLACE))).alias(
                    "earliest"
                )
            )
        )
        counts_df = df.groupBy(*NAME_AND_TYPE_COLUMNS).agg(
            F.sum("sightings").alias("sightings")
        )
        return counts_df.join(earliest_df, list(NAME_AND_TYPE_COLUMNS))

    def result(self) -> DataFrame:
        timestamps = col("earliest.tagged_at")
        frequent_names = super().result().filter(col("sightings") >= self._threshold)
        return frequent_names.select(
            *NAME_AND_TYPE_COLUMNS,
            "sightings",
            array_min(timestamps).alias("first_seen"),
            array_max(timestamps).alias("reached_at"),
        )


class DailyLinkRateStream(TableStream):
    """Track the fraction of distinct ``mentions`` that are linked, per collection and UTC tagging date."""

    schema = "collection string, run_date date, mentions bigint, linked bigint"

    def select(self, arrivals: DataFrame) -> DataFrame:
        return _deduplicate_stream(arrivals)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        utc_date = date_from_unix_date(
            floor(unix_seconds("tagged_at") / _SECONDS_PER_DAY).cast("int")
        )
        changes = _materialize_batch(batch_df).select(
            "collection",
            utc_date.alias("run_date"),
            lit(1).alias("mentions"),
            (~is_unlinked("qid")).cast("int").alias("linked"),
        )
        self.table.upsert(changes, batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("collection", "run_date").agg(
            *[F.sum(name).alias(name) for name in ("mentions", "linked")]
        )

    def result(self) -> DataFrame:
        return super().result().withColumn("link_rate", col("linked") / col("mentions"))


class AdjacencyStream(TableStream):
    """Maintain a sorted adjacency list per head from a ``relation_rows`` stream, with one tail per distinct edge."""

    schema = "head bigint, tails array<bigint>"

    def select(self, arrivals: DataFrame) -> DataFrame:
        return _deduplicate_stream(to_numeric_edges(to_edges(arrivals)))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(adjacency(_materialize_batch(batch_df)), batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("head").agg(
            sort_array(flatten(collect_list("tails"))).alias("tails")
        )


def _deduplicate_stream(arrivals: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row only in the first micro-batch that contains it.

    ``dropDuplicates`` would send all duplicates of a row to one task; an aggregation combines them before the shuffle.
    The batch timestamp is stored in the checkpoint, so a replayed batch produces the same rows.
    """
    timestamped_df = arrivals.withColumn("batch_time", current_timestamp())
    distinct_df = timestamped_df.groupBy(arrivals.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return distinct_df.filter("is_new").drop("is_new")


def _materialize_batch(batch_df: DataFrame) -> DataFrame:
    """Evaluate a stateful micro-batch exactly once. Even a replayed batch must be evaluated to commit its state."""
    return checkpointed(batch_df)
