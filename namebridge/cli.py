"""Command-line interface with one command per job. Each function reads its inputs; its parameters are CLI options."""

import logging
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from namebridge import queries
from namebridge.commands import CommandLine
from namebridge.functions.frames import union_by_name
from namebridge.models.term_classifier import HASH_WIDTH
from namebridge.operators.linking import explode_mention_lists
from namebridge.operators.mention_reports import get_latest_mention_lists
from namebridge.operators.relations import DEFAULT_PROPERTIES
from namebridge.operators.snapshot import Snapshot
from namebridge.plans import (
    end_to_end,
    graph_jobs,
    ingest_jobs,
    kb_jobs,
    link_jobs,
    model_jobs,
    release_jobs,
    store_jobs,
)
from namebridge.queries.inputs import QueryInputs
from namebridge.scratch import new_work_dir
from namebridge.sources import lookup_store, releases, stores
from namebridge.sources.collections import SourceLayout
from namebridge.sources.csv_files import LIST_HEADERS, read_list_files
from namebridge.sources.json_files import ENTITY_URL_PREFIX, read_annotation_files
from namebridge.sources.raw_files import ParseResult, list_files, read_files, read_lines
from namebridge.sources.schemas import KB_FILE_HEADERS
from namebridge.sources.sinks import write_table
from namebridge.sources.tables import (
    read_edges,
    read_relation_files,
    read_table,
    stream_table,
)
from namebridge.steps import JobMetrics
from namebridge.streaming import jobs as streams

_log = logging.getLogger("namebridge")

# Help text is shared because an option has the same meaning in every command.
_OPTION_HELP = {
    "snapshot": "folder with source_items.parquet and source_claims.parquet",
    "tables": "folder with the standard tables as <name>.parquet",
    "kb": "knowledge-base folder, as build-base-kb or merge-kb writes it",
    "index": "index folder, as build-index writes it",
    "pages": "Parquet table of doc_pages",
    "mentions": "Parquet table of mentions; or give --linked-pages",
    "linked_pages": "output folder of link, or a mention store",
    "word_vectors": "Parquet table of word_vectors",
    "titles": "Parquet table of page_titles",
    "edges": "CSV file or folder with the columns head, type and tail, as build-edges writes it",
    "model": "new folder for the trained model",
    "recognizer": "model folder of train-recognizer",
    "linker": "model folder of train-linker",
    "collections": "the collections to take; all by default",
    "sample": "take only this many pages, drawn at random",
    "done_files": "folder of <page key>.json files, whose pages count as finished",
    "slice_characters": "save progress after about this much text; by default a few minutes of work",
    "gathered": "CSV table of mentions, such as the rows folder of gather or gather-files",
    "base_model": "saved recognizer to continue from; it is left as it is",
    "hash_width": "weights per class with which a new recognizer finds where names begin and end",
    "least_uses": "leave out words that are used less often",
    "work": "folder for the stages; name it again to continue after a stop",
    "labels": "labels to add to the model's label set",
    "store": "folder of numbered releases",
    "delivery": "name of this set of files; a name is published only once",
    "annotation_files": "annotation JSON files, folders or patterns",
    "adjacency": "tab-separated adjacency file, or a folder of them",
    "keep": "how many of the latest releases must stay loadable",
    "arrivals": "folder in which files arrive; mention files arrive in its ner_json and ner_tsv",
}
COMMAND_LINE = CommandLine(
    "namebridge", "Build knowledge bases and link documents to them.", _OPTION_HELP
)
_command = COMMAND_LINE.add
main = COMMAND_LINE.run


@_command
def build_base_kb(
    spark: SparkSession,
    leaders: str,
    ministers: str,
    senate: str,
    house: str,
    snapshot: str,
    output: str,
) -> JobMetrics:
    """Build a knowledge base from four CSV lists. The senate and house lists have entity URLs in an "item" column."""
    url_headers = LIST_HEADERS | {"item": "item"}
    lists_by_kind = {
        "leaders": _read_list_rows(spark, [leaders]),
        "ministers": _read_list_rows(spark, [ministers]),
        "senate": _read_list_rows(spark, [senate], url_headers),
        "house": _read_list_rows(spark, [house], url_headers),
    }
    list_rows = union_by_name(
        *[df.withColumn("kind", lit(kind)) for kind, df in lists_by_kind.items()]
    )
    return kb_jobs.build_base_kb(list_rows, _read_snapshot(spark, snapshot), output)


@_command
def merge_kb(
    spark: SparkSession,
    kb: str,
    entity_files: Sequence[str],
    snapshot: str,
    output: str,
    alias_files: Sequence[str] = (),
) -> JobMetrics:
    """Merge entity and alias CSV files, in the order given, into a new copy of a knowledge base."""
    stored_kb = stores.load_kb(spark, kb)
    curated_lists = _read_curated_lists(spark, entity_files, alias_files)
    return kb_jobs.merge_into_new_kb(
        stored_kb, *curated_lists, _read_snapshot(spark, snapshot), output
    )


@_command
def append_kb(spark: SparkSession, kb: str, entity_files: Sequence[str]) -> JobMetrics:
    """Append new entities to a knowledge base in place, leaving existing entities unchanged."""
    return kb_jobs.append_to_kb(spark, kb, _read_list_rows(spark, entity_files))


@_command
def start_releases(spark: SparkSession, kb: str, store: str) -> JobMetrics:
    """Publish a knowledge base as release 0 of a store, which can then be passed to other commands as --kb."""
    return release_jobs.start_releases(stores.load_kb(spark, kb), store)


@_command
def publish_release(
    spark: SparkSession,
    store: str,
    delivery: str,
    entity_files: Sequence[str],
    alias_files: Sequence[str] = (),
    snapshot: str | None = None,
) -> JobMetrics:
    """Merge entity and alias CSV files into a knowledge base's latest release and publish the result as a new one."""
    source = _read_snapshot(spark, snapshot) if snapshot else None
    return release_jobs.publish_release(
        store, delivery, *_read_curated_lists(spark, entity_files, alias_files), source
    )


@_command
def restore_release(spark: SparkSession, store: str, release: int) -> JobMetrics:
    """Roll back a knowledge base, index or other store to an earlier release without copying data."""
    return {"release": releases.restore(spark, store, release)}


@_command
def release_history(spark: SparkSession, store: str, output: str) -> JobMetrics:
    """Write the release history of each knowledge-base entry."""
    return {"rows": write_table(release_jobs.get_release_history(spark, store), output)}


@_command
def unused_folders(spark: SparkSession, store: str, keep: int) -> dict[str, list[str]]:
    """List the store folders that the latest releases do not reference. Nothing is deleted."""
    return {"folders": releases.find_unused_folders(spark, store, keep)}


@_command
def format_list(
    spark: SparkSession,
    entity_list: str,
    columns: Sequence[str],
    snapshot: str,
    entity_output: str,
    alias_output: str,
    alias_list: str | None = None,
    alias_columns: Sequence[str] = (),
) -> JobMetrics:
    """Convert a curated list to entity and alias files. Columns: id, label, description; alias columns: id, label."""
    entity_rows = _read_list_rows(
        spark, [entity_list], {name: name for name in columns if name}
    )
    alias_rows = (
        _read_list_rows(
            spark, [alias_list], {name: name for name in alias_columns if name}
        )
        if alias_list
        else None
    )
    source = _read_snapshot(spark, snapshot)
    return kb_jobs.format_list(
        entity_rows,
        columns,
        source,
        entity_output,
        alias_output,
        alias_rows,
        alias_columns,
    )


@_command
def build_index(
    spark: SparkSession, kb: str, word_vectors: str, output: str
) -> JobMetrics:
    """Compile a knowledge base into the index used for linking and disambiguation."""
    stored_kb = stores.load_kb(spark, kb)
    vectors = read_table(spark, word_vectors, "word_vectors")
    return kb_jobs.build_index(
        stored_kb.named_entities(), stored_kb.aliases, vectors, output
    )


@_command
def train_recognizer(
    spark: SparkSession,
    annotation_files: Sequence[str],
    model: str,
    labels: Sequence[str] = (),
    iterations: int = 50,
    base_model: str | None = None,
    hash_width: int = HASH_WIDTH,
) -> JobMetrics:
    """Train an entity recognizer on annotation JSON files, from scratch or from a saved model."""
    annotations = _get_valid_rows(
        read_annotation_files(spark, annotation_files, "train")
    )
    return model_jobs.train_recognizer(
        annotations, model, labels, iterations, base_model, hash_width
    )


@_command
def train_linker(
    spark: SparkSession, example_files: Sequence[str], index: str, model: str
) -> JobMetrics:
    """Train an entity linker on annotation JSON files whose "wiki" field gives the gold entity of the first entry."""
    return model_jobs.train_linker(
        _get_valid_rows(read_annotation_files(spark, example_files, "link")),
        index,
        model,
    )


@_command
def train_word_vectors(
    spark: SparkSession, pages: str, kb: str, output: str, least_uses: int = 1
) -> JobMetrics:
    """Train word vectors on pages and entity descriptions."""
    entities = stores.load_kb(spark, kb).named_entities()
    return model_jobs.train_word_vectors(
        read_table(spark, pages, "doc_pages"), entities, output, least_uses
    )


@_command
def classify_entities(spark: SparkSession, kb: str, model: str) -> JobMetrics:
    """Predict a class for each unclassified entity."""
    return model_jobs.classify_entities(
        stores.load_kb(spark, kb).named_entities(), model
    )


@_command
def link(
    spark: SparkSession,
    pages: str,
    index: str,
    output: str,
    collections: Sequence[str] = (),
    sample: int | None = None,
    recognizer: str | None = None,
    linker: str | None = None,
    done_files: str | None = None,
    slice_characters: int | None = None,
) -> JobMetrics:
    """Link all unprocessed pages by dictionary lookup, or with a trained recognizer and linker if both are given."""
    processed_keys = (
        stores.extract_mention_file_keys(list_files(spark, done_files))
        if done_files
        else None
    )
    tagger = _tagger(spark, index, recognizer, linker)
    doc_pages = read_table(spark, pages, "doc_pages")
    return link_jobs.link_pages(
        doc_pages,
        tagger,
        output,
        collections or None,
        sample,
        processed_keys,
        slice_characters,
    )


@_command
def link_source(
    spark: SparkSession,
    table: str,
    name: str,
    id_column: str,
    body_column: str,
    index: str,
    output: str,
    page_column: str | None = None,
    recognizer: str | None = None,
    linker: str | None = None,
    slice_characters: int | None = None,
) -> JobMetrics:
    """Link the unprocessed pages of a Parquet table with a custom schema, writing to <output>/<name>."""
    layouts = {name: SourceLayout(id_column, body_column, page_column)}
    tagger = _tagger(spark, index, recognizer, linker)
    return link_jobs.link_sources(
        lambda _: spark.read.parquet(table), layouts, tagger, output, slice_characters
    )[name]


@_command
def store_mentions(
    spark: SparkSession,
    store: str,
    mentions: str | None = None,
    linked_pages: str | None = None,
) -> JobMetrics:
    """Populate a mention store with each page's latest mentions."""
    mention_lists = (
        get_latest_mention_lists(read_table(spark, mentions, "mentions"))
        if mentions
        else _lists(spark, linked_pages)
    )
    return store_jobs.store_mentions(mention_lists, store)


@_command
def refresh_mentions(
    spark: SparkSession,
    store: str,
    pages: str,
    index: str,
    recognizer: str | None = None,
    linker: str | None = None,
    slice_characters: int | None = None,
) -> JobMetrics:
    """Sync a mention store with the full page table: drop deleted pages and tag new and changed ones."""
    tagger = _tagger(spark, index, recognizer, linker)
    return store_jobs.refresh_mentions(
        store, read_table(spark, pages, "doc_pages"), tagger, slice_characters
    )


@_command
def audit_links(
    spark: SparkSession,
    pages: str,
    kb: str,
    word_vectors: str,
    output: str,
    mentions: str | None = None,
    linked_pages: str | None = None,
) -> JobMetrics:
    """Write the embedding distance between each link's page and its entity's description."""
    mentions_df = _read_mentions(spark, mentions, linked_pages)
    entities = stores.load_kb(spark, kb).entities
    vectors = read_table(spark, word_vectors, "word_vectors")
    doc_pages = read_table(spark, pages, "doc_pages")
    return store_jobs.audit_links(mentions_df, doc_pages, entities, vectors, output)


@_command
def draft_annotations(
    spark: SparkSession,
    pages: str,
    index: str,
    annotation_files: Sequence[str],
    output: str,
) -> JobMetrics:
    """Pre-annotate the sentences missing from the annotation files and write them as new annotation files."""
    annotations = _get_valid_rows(
        read_annotation_files(spark, annotation_files, "train")
    )
    return store_jobs.draft_annotations(
        read_table(spark, pages, "doc_pages"), index, annotations, output
    )


@_command
def gather_files(
    spark: SparkSession,
    folder: str,
    file_type: Literal["json", "csv"],
    kb: str,
    output: str,
) -> JobMetrics:
    """Aggregate a folder of per-page mention files into one CSV table with standard names."""
    std_name = stores.load_kb(spark, kb).std_name
    return ingest_jobs.aggregate_mention_files(
        read_files(spark, folder), file_type, std_name, output
    )


@_command
def gather(spark: SparkSession, linked_pages: str, kb: str, output: str) -> JobMetrics:
    """Aggregate the output of "link" into one CSV table with standard names."""
    std_name = stores.load_kb(spark, kb).std_name
    return ingest_jobs.gather_linked_pages(
        stores.load_linked_pages(spark, linked_pages), std_name, output
    )


@_command
def search_unlinked(
    spark: SparkSession,
    snapshot: str,
    person_output: str,
    location_output: str,
    mentions: str | None = None,
    linked_pages: str | None = None,
    gathered: str | None = None,
    least: int = 20,
    most: int = 50,
) -> JobMetrics:
    """Search the snapshot for frequently unlinked names and write person and location worklists for manual review."""
    mentions_df = (
        ingest_jobs.read_aggregated_mentions(spark, gathered)
        if gathered
        else _read_mentions(spark, mentions, linked_pages)
    )
    return link_jobs.write_worklists(
        mentions_df,
        _read_snapshot(spark, snapshot),
        least,
        most,
        person_output,
        location_output,
    )


@_command
def link_by_title(
    spark: SparkSession,
    titles: str,
    output: str,
    mentions: str | None = None,
    linked_pages: str | None = None,
) -> JobMetrics:
    """Link unlinked person mentions using encyclopedia titles and their redirects."""
    mentions_df = _read_mentions(spark, mentions, linked_pages)
    return link_jobs.link_people_by_title(
        mentions_df, read_table(spark, titles, "page_titles"), output
    )


@_command
def relink(
    spark: SparkSession,
    index: str,
    output: str,
    mentions: str | None = None,
    linked_pages: str | None = None,
) -> JobMetrics:
    """Link the unlinked mentions whose name has exactly one candidate in a newer index."""
    return link_jobs.relink_mentions(
        _read_mentions(spark, mentions, linked_pages),
        stores.load_index(spark, index),
        output,
    )


@_command
def harvest(
    spark: SparkSession,
    id_list: str,
    snapshot: str,
    output: str,
    id_column: str = KB_FILE_HEADERS["qid"],
    properties: Sequence[str] = DEFAULT_PROPERTIES,
) -> JobMetrics:
    """Write relation files for the ids in a CSV list, skipping ids whose relations are already in the output folder."""
    ids = _read_list_rows(spark, [id_list], {"qid": id_column})
    return graph_jobs.harvest_relations(
        ids, "qid", properties, _read_snapshot(spark, snapshot), output
    )


@_command
def build_edges(spark: SparkSession, relations: str, output: str) -> JobMetrics:
    """Combine a folder of relation files into one edge list."""
    return graph_jobs.build_edges(read_relation_files(spark, relations), output)


@_command
def disambiguate(
    spark: SparkSession,
    index: str,
    edges: str,
    output: str,
    route: Literal[
        "targets", "references", "weighted-references", "fallback", "rounds"
    ] = "references",
    mentions: str | None = None,
    linked_pages: str | None = None,
) -> JobMetrics:
    """Resolve each page's ambiguous names using the knowledge graph."""
    mentions_df = _read_mentions(spark, mentions, linked_pages)
    return graph_jobs.disambiguate(
        mentions_df,
        stores.load_index(spark, index),
        read_edges(spark, edges),
        output,
        route,
    )


@_command
def ingest(
    spark: SparkSession,
    kind: Literal["kb", "annotations", "lookups", "relations", "vectors"],
    folder: str,
    output: str,
    url_prefix: str = ENTITY_URL_PREFIX,
) -> JobMetrics:
    """Load knowledge-base or relation CSV files, annotation files, saved lookups or word vectors into a table."""
    if kind == "relations":
        return ingest_jobs.ingest_relation_files(spark, folder, output)
    if kind == "vectors":
        return ingest_jobs.ingest_word_vectors(read_lines(spark, folder), output)
    files = read_files(spark, folder)
    if kind == "lookups":
        return ingest_jobs.ingest_lookup_results(files, output, url_prefix)
    return (
        ingest_jobs.ingest_kb_files
        if kind == "kb"
        else ingest_jobs.ingest_annotation_files
    )(files, output)


@_command
def fetch_links(spark: SparkSession, folder: str, kb: str, output: str) -> JobMetrics:
    """Look up every entity's link list in a folder of tab-separated adjacency files."""
    return ingest_jobs.fetch_link_lists(
        read_lines(spark, folder), stores.load_kb(spark, kb).entities, output
    )


@_command
def build_lookup_store(
    spark: SparkSession,
    adjacency: str,
    edges: str,
    store: str,
    mentions: str | None = None,
    linked_pages: str | None = None,
) -> JobMetrics:
    """Publish each entity's article links, relations and the pages that mention it to a lookup store."""
    mentions_df = _read_mentions(spark, mentions, linked_pages)
    return store_jobs.build_lookup_store(
        read_lines(spark, adjacency), read_edges(spark, edges), mentions_df, store
    )


@_command
def look_up(
    spark: SparkSession,
    store: str,
    output: str,
    ids: Sequence[str] = (),
    id_list: str | None = None,
) -> JobMetrics:
    """Fetch rows by id from a store created by build-lookup-store. Pass the ids directly or as a CSV list."""
    if ids:
        requested_ids = spark.createDataFrame(zip(ids), "qid string")
    else:
        requested_ids = _read_list_rows(
            spark,
            [_require_option(id_list, "--ids or --id-list")],
            {"qid": KB_FILE_HEADERS["qid"]},
        )
    return {
        "rows": write_table(lookup_store.fetch_by_ids(requested_ids, store), output)
    }


@_command
def run_all(spark: SparkSession, tables: str, work: str) -> dict[str, JobMetrics]:
    """Run or resume the end-to-end pipeline, from raw lists to totals, on a folder of the standard tables."""
    inputs = QueryInputs(spark, tables)
    sources = (
        inputs["list_rows"],
        inputs.snapshot(),
        inputs["doc_pages"],
        inputs["word_vectors"],
    )
    return end_to_end.link_from_lists(*sources, work)


@_command
def link_through_graph(
    spark: SparkSession,
    pages: str,
    kb: str,
    snapshot: str,
    work: str,
    relations: str | None = None,
    properties: Sequence[str] = DEFAULT_PROPERTIES,
) -> dict[str, JobMetrics]:
    """Harvest relations missing from the relations folder, then link the names on all pages using that graph."""
    existing_relations = read_relation_files(spark, relations or [])
    doc_pages = read_table(spark, pages, "doc_pages")
    stored_kb = stores.load_kb(spark, kb)
    source = _read_snapshot(spark, snapshot)
    return end_to_end.link_through_graph(
        doc_pages, stored_kb, source, existing_relations, properties, work
    )


@_command
def review(
    spark: SparkSession,
    entity_list: str,
    snapshot: str,
    kb: str,
    word_vectors: str,
    pages: str,
    work: str,
) -> dict[str, JobMetrics]:
    """Merge a curated list that uses the standard headers, relink, and report added, removed and changed links."""
    vectors = read_table(spark, word_vectors, "word_vectors")
    doc_pages = read_table(spark, pages, "doc_pages")
    entity_rows = _read_list_rows(spark, [entity_list])
    stored_kb = stores.load_kb(spark, kb)
    return end_to_end.relink_after_review(
        entity_rows,
        _read_snapshot(spark, snapshot),
        stored_kb,
        vectors,
        doc_pages,
        work,
    )


@_command
def stream(
    spark: SparkSession,
    kind: Literal[
        "pages", "mention-files", "entities", "unlinked", "link-rate", "relations"
    ],
    arrivals: str,
    folder: str,
    kb: str | None = None,
    index: str | None = None,
    recognizer: str | None = None,
    linker: str | None = None,
    every: str | None = None,
) -> JobMetrics:
    """Process the available files and stop, or keep running if given a trigger interval such as "1 minute"."""

    def load_stored_kb():
        return stores.load_kb(spark, _require_option(kb, "--kb"))

    def read_stream(name: str) -> DataFrame:
        return stream_table(spark, arrivals, name)

    match kind:
        case "pages":
            tagger = _tagger(
                spark, _require_option(index, "--index"), recognizer, linker
            )
            job = streams.LinkedPagesStream(read_stream("doc_pages"), folder, tagger)
        case "mention-files":
            job = streams.MentionFolderTotalsStream(
                spark, arrivals, folder, load_stored_kb().std_name
            )
        case "entities":
            job = streams.CuratedEntitiesStream(
                read_stream("list_rows"), folder, load_stored_kb().named_entities()
            )
        case "unlinked":
            job = streams.UnlinkedNamesStream(read_stream("mentions"), folder)
        case "link-rate":
            job = streams.DailyLinkRateStream(read_stream("mentions"), folder)
        case "relations":
            job = streams.AdjacencyStream(read_stream("relation_rows"), folder)
    (job.start(processingTime=every) if every else job.start()).awaitTermination()
    return {"rows": job.result().count()}


@_command
def query(spark: SparkSession, name: str, tables: str, output: str) -> JobMetrics:
    """Run a built-in query on a folder of the standard tables and write the result as Parquet."""
    registry = queries.get_query_registry()
    if name not in registry:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(registry))}"
        )
    return {"rows": write_table(registry[name](spark, tables), output)}


def _read_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    return QueryInputs(spark, folder).snapshot()


def _read_list_rows(
    spark: SparkSession, paths: Sequence[str], headers: Mapping[str, str] = LIST_HEADERS
) -> DataFrame:
    return _get_valid_rows(read_list_files(spark, paths, headers))


def _read_curated_lists(
    spark: SparkSession, entity_files: Sequence[str], alias_files: Sequence[str]
) -> tuple[DataFrame, ...]:
    entity_rows = _read_list_rows(spark, entity_files)
    return entity_rows, (
        _read_list_rows(spark, alias_files) if alias_files else entity_rows.limit(0)
    )


def _get_valid_rows(parsed: ParseResult) -> DataFrame:
    if not parsed.rejected.isEmpty():
        quarantine_dir = new_work_dir(parsed.rows.sparkSession, "unreadable")
        _log.warning(
            "%d unreadable inputs are listed in %s",
            write_table(parsed.rejected, quarantine_dir),
            quarantine_dir,
        )
    return parsed.rows


def _read_mentions(
    spark: SparkSession, table: str | None, linked_pages: str | None
) -> DataFrame:
    if table:
        return read_table(spark, table, "mentions")
    return explode_mention_lists(_lists(spark, linked_pages)).filter(
        col("span_start").isNotNull()
    )


def _lists(spark: SparkSession, linked_pages: str | None) -> DataFrame:
    folder = _require_option(linked_pages, "--mentions or --linked-pages")
    loader = (
        store_jobs.load_mention_lists
        if releases.list_release_numbers(spark, folder)
        else stores.load_linked_pages
    )
    return loader(spark, folder)


def _tagger(
    spark: SparkSession, index: str, recognizer: str | None, linker: str | None
) -> link_jobs.Tagger:
    if recognizer or linker:
        return model_jobs.load_tagger(
            spark,
            index,
            _require_option(recognizer, "--recognizer"),
            _require_option(linker, "--linker"),
        )
    return link_jobs.dictionary_tagger(spark, index)


def _require_option(value: str | None, option: str) -> str:
    if not value:
        raise ValueError(f"this command also needs {option}")
    return value
