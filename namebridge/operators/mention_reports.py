"""Reports over stored mentions. Mentions are heavily skewed toward a few names, so they are reduced before joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bool_and,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    grouping_id,
    last_day,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_substr,
    sequence,
    sort_array,
    struct,
    substring,
    trunc,
    when,
    year,
)

from namebridge.functions.entity_types import PERSON, is_published_type
from namebridge.functions.frames import union_by_name
from namebridge.functions.ids import is_unlinked, normalize_link
from namebridge.functions.text import BLOCK_LENGTH, offset_to_block, blocks
from namebridge.operators.linking import SPAN_KEYS, collect_mention_lists
from namebridge.operators.skew import join_skewed, repartition_by_key, top_n_per_group
from namebridge.operators.snapshot import Snapshot
from namebridge.scratch import checkpointed

OFFICE_HELD_PROPERTY = "P39"
NAME_AND_TYPE_COLUMNS = ("entity_name", "entity_type")

_MENTIONS_PER_TASK = 500_000
_UNLINKED_SALT_BUCKETS = 4096


def with_standard_names(
    file_mentions: DataFrame, standard_names: DataFrame
) -> DataFrame:
    """Add the linked entity's standard name to mentions read from files, using the gathered table's schema."""
    names = standard_names.select(
        col("qid").alias("wikipedia"), col("label").alias("item_label")
    )
    # The many unlinked mentions share one id, so salt the join key to spread them across tasks.
    is_hot_key = is_unlinked("wikipedia")
    salt = pmod(F.hash("file_name", "span_start"), _UNLINKED_SALT_BUCKETS)
    max_salt = when(is_hot_key, _UNLINKED_SALT_BUCKETS - 1).otherwise(0)
    names = names.withColumn("lane", explode(sequence(lit(0), max_salt)))
    salted_mentions = file_mentions.withColumn(
        "lane", when(is_hot_key, salt).otherwise(0)
    )
    return join_skewed(salted_mentions, names, ["wikipedia", "lane"], "left").select(
        col("entity_name").alias("entity"),
        col("span_start").alias("estart"),
        col("span_end").alias("eend"),
        col("entity_type").alias("enttype"),
        "wikipedia",
        col("file_name").alias("file"),
        "item_label",
    )


def get_latest_mention_lists(mentions: DataFrame) -> DataFrame:
    """Return each page with the timestamp of its latest tagging run and that run's publishable mentions."""
    return collect_mention_lists(
        _get_latest_runs(mentions), get_latest_mentions(mentions)
    )


def get_latest_mentions(mentions: DataFrame) -> DataFrame:
    """Return the publishable mentions of each page's latest tagging run, keeping duplicates, with NIL if unlinked."""
    latest = join_skewed(
        mentions.filter(is_published_type()),
        _get_latest_runs(mentions),
        ["page_key", "tagged_at"],
        "left_semi",
    )
    return latest.select(*SPAN_KEYS, "entity_type", normalize_link("qid").alias("qid"))


def unlinked(mentions: DataFrame) -> DataFrame:
    """Return the publishable mentions that have no link."""
    return mentions.filter(is_unlinked("qid") & is_published_type())


def summarize_unlinked_names(mentions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Report how often and where each name failed to link, and whether it is an alias in the knowledge base."""
    name_stats = (
        unlinked(mentions)
        .groupBy(*NAME_AND_TYPE_COLUMNS)
        .agg(
            count("*").alias("mentions"),
            count_distinct("page_key").alias("pages"),
            sort_array(collect_set("collection")).alias("collections"),
        )
    )
    labels = aliases.select(
        col("label").alias("entity_name"), lit(True).alias("is_alias")
    ).distinct()
    return join_skewed(name_stats, labels, "entity_name", "left").fillna(
        {"is_alias": False}
    )


def search_unlinked(
    mentions: DataFrame, snapshot: Snapshot, min_mentions: int, max_mentions: int
) -> DataFrame:
    """Search the source for names left unlinked ``min_mentions`` to ``max_mentions`` times.

    Each result is assigned to the ``person`` or ``location`` worklist.
    """
    name_counts = (
        unlinked(mentions)
        .groupBy(*NAME_AND_TYPE_COLUMNS)
        .agg(count("*").alias("mentions"))
    )
    names = name_counts.filter(
        col("mentions").between(min_mentions, max_mentions)
    ).withColumn("name", col("entity_name"))
    is_person = col("entity_type") == PERSON
    results = snapshot.search(names.filter(is_person), humans_only=True).union(
        snapshot.search(names.filter(~is_person))
    )
    worklist = when(is_person, "person").otherwise("location").alias("worklist")
    return results.select(
        worklist,
        *NAME_AND_TYPE_COLUMNS,
        "mentions",
        "hits",
        "qid",
        "label",
        "description",
        "sitelinks",
    )


def build_entity_profiles(mentions: DataFrame, entities: DataFrame) -> DataFrame:
    """Return each entity's distinct mention, page and name counts, and its most frequent name and type."""
    spans = (
        mentions.filter(col("qid").isNotNull())
        .select("qid", *SPAN_KEYS, "entity_type")
        .distinct()
    )

    def compute_mode(column: str, output_col: str, *extra_aggs: Column) -> DataFrame:
        mode = F.min(struct(-col("count"), column))[column].alias(output_col)
        return (
            spans.groupBy("qid", column).count().groupBy("qid").agg(*extra_aggs, mode)
        )

    totals = spans.groupBy("qid").agg(
        count("*").alias("mentions"), count_distinct("page_key").alias("pages")
    )
    return (
        entities.select("qid", "label")
        .join(totals, "qid", "left")
        .join(
            compute_mode("entity_name", "top_name", count("*").alias("names")),
            "qid",
            "left",
        )
        .join(compute_mode("entity_type", "top_type"), "qid", "left")
        .fillna(0)
    )


def compute_link_rates(mentions: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute link rates per collection and type, per collection (null type) and overall (both null).

    Links are pre-aggregated by id before the join to entities. Pages are counted separately, with a partition count
    that scales with the number of mentions. Each page is in exactly one partition, so the subtotals sum partial
    counts and carry no page keys.
    """
    group_cols = ["collection", "entity_type"]
    published = mentions.filter(is_published_type())
    min_partitions = mentions.count() // _MENTIONS_PER_TASK
    is_linked = ~is_unlinked("qid")
    kb_ids = entities.select("qid", lit(True).alias("held")).hint("shuffle_hash")
    id_counts = repartition_by_key(
        published.groupBy(*group_cols, "qid").count(), "qid", least=min_partitions
    ).join(kb_ids, "qid", "left")
    conditions = {
        "mentions": lit(True),
        "linked": is_linked,
        "in_kb": is_linked & col("held"),
    }
    sums = [
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    link_counts = id_counts.rollup(*group_cols).agg(
        bit_count(grouping_id()).alias("level"), *sums
    )

    level = col("level")
    page_counts = (
        repartition_by_key(
            published.select(*group_cols, "page_key").distinct(),
            "page_key",
            least=min_partitions,
        )
        .withColumn("level", explode(lit([0, 1, 2])))
        .withColumn("collection", when(level < 2, col("collection")))
        .withColumn("entity_type", when(level < 1, col("entity_type")))
        .distinct()
        .groupBy(*group_cols, "level")
        .agg(count("*").alias("pages"))
    )
    agg_exprs = [F.sum(name).alias(name) for name in (*conditions, "pages")]
    totals = (
        union_by_name(link_counts, page_counts)
        .groupBy(*group_cols, "level")
        .agg(*agg_exprs)
        .drop("level")
    )
    return totals.withColumn("link_rate", col("linked") / col("mentions"))


def get_top_entities(
    mentions: DataFrame, entities: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` entities by distinct page count for each collection and type."""
    group_cols = ["collection", "entity_type"]
    page_counts = mentions.groupBy(*group_cols, "qid").agg(
        count_distinct("page_key").alias("pages")
    )
    ranked = top_n_per_group(
        page_counts.join(entities.select("qid", "label"), "qid"),
        group_cols,
        [desc("pages"), "qid"],
        top_n,
    )
    return ranked.select(*group_cols, "place", "qid", "label", "pages")


def build_entity_timeline(
    mentions: DataFrame, pages: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return page and document counts per entity and document year, with its share of that year's tagged pages."""
    dated_pages = pages.select(
        "page_key", "doc_id", year("doc_date").alias("doc_year")
    ).dropna(subset="doc_year")
    entity_pages = join_skewed(
        mentions.select("page_key", "qid").distinct(), dated_pages, "page_key"
    )
    year_totals = (
        dated_pages.join(mentions.select("page_key").distinct(), "page_key")
        .groupBy("doc_year")
        .count()
    )
    entity_counts = entity_pages.groupBy("qid", "doc_year").agg(
        count("*").alias("pages"), count_distinct("doc_id").alias("documents")
    )
    labelled = entity_counts.join(entities.select("qid", "label"), "qid")
    share = (col("pages") / col("count")).alias("share")
    return join_skewed(labelled, year_totals, "doc_year").select(
        "qid", "doc_year", "label", "pages", "documents", share
    )


def find_offices_at_date(
    mentions: DataFrame, pages: DataFrame, relation_rows: DataFrame
) -> DataFrame:
    """Return the offices each mentioned entity held on its page's date. A term with no known end is open-ended.

    The range join uses each entity's distinct dates rather than its pages, and is binned by year: terms are clipped
    to the years in which the entity is mentioned, and identical clipped terms are deduplicated.
    """
    terms = (
        relation_rows.filter(
            (col("reln_type") == OFFICE_HELD_PROPERTY) & col("reln_id").isNotNull()
        )
        .select("qid", "reln_id", _parse_date("start_date"), _parse_date("end_date"))
        .toDF("qid", "office_id", "term_start", "term_end")
        .filter(col("term_start").isNotNull())
    )
    page_dates = pages.filter(col("doc_date").isNotNull()).select(
        "page_key", "doc_date"
    )
    entity_pages = mentions.select("page_key", "qid").distinct()
    holder_pages = join_skewed(
        entity_pages, terms.select("qid").distinct(), "qid", "left_semi"
    )
    dated_pages = checkpointed(join_skewed(holder_pages, page_dates, "page_key"))
    entity_dates = dated_pages.select(
        "qid", "doc_date", trunc("doc_date", "year").alias("year")
    ).distinct()
    latest_start = F.max("term_start").alias("term_start")
    terms_by_year = (
        join_skewed(terms, entity_dates.select("qid", "year").distinct(), "qid")
        .withColumn("since", greatest("term_start", "year"))
        .withColumn("until", least("term_end", last_day(add_months("year", 11))))
        .filter(col("since") <= col("until"))
        .groupBy("qid", "year", "office_id", "since", "until")
        .agg(latest_start)
    )
    active_terms = (
        join_skewed(terms_by_year, entity_dates, ["qid", "year"])
        .filter(col("doc_date").between(col("since"), col("until")))
        .groupBy("qid", "doc_date", "office_id")
        .agg(latest_start)
    )
    page_offices = join_skewed(dated_pages, active_terms, ["qid", "doc_date"])
    return page_offices.select("page_key", "qid", "office_id", "doc_date", "term_start")


def audit_spans(mentions: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each page's stored spans whose text still matches their name, and flag pages that need retagging.

    Page text and spans are joined by block. This spreads a long page with many spans across tasks, and no comparison
    has to scan the page up to its offset.
    """
    start = col("span_start").cast("bigint")
    end = col("span_end").cast("bigint")
    spans = mentions.select(*SPAN_KEYS).distinct()
    well_formed = spans.filter(
        (start >= 0) & (start < end) & (length("entity_name") == end - start)
    )
    span_blocks = well_formed.withColumn(
        "block_no", explode(sequence(offset_to_block(start), offset_to_block(end - 1)))
    )
    page_blocks = pages.select(
        "page_key", posexplode(blocks("text")).alias("block_no", "block")
    )
    block_start = col("block_no").cast("bigint") * BLOCK_LENGTH
    slice_start = greatest(start, block_start)
    slice_end = least(end, block_start + BLOCK_LENGTH)
    text_slice = substring(
        "block",
        (slice_start - block_start + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    name_slice = substring(
        "entity_name",
        (slice_start - start + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    intact_counts = (
        join_skewed(span_blocks, page_blocks, ["page_key", "block_no"], "left")
        .groupBy(*SPAN_KEYS)
        .agg(bool_and(text_slice.eqNullSafe(name_slice)).alias("same"))
        .groupBy("page_key")
        .agg(count_if("same").alias("intact"))
    )
    return (
        spans.groupBy("page_key")
        .agg(count("*").alias("spans"))
        .join(intact_counts, "page_key", "left")
        .join(pages.select("page_key", lit(True).alias("has_page")), "page_key", "left")
        .fillna({"intact": 0, "has_page": False})
        .select(
            "page_key",
            "has_page",
            "spans",
            "intact",
            expr("has_page AND intact < spans").alias("retag"),
        )
    )


def _get_latest_runs(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("page_key").agg(F.max("tagged_at").alias("tagged_at"))


def _parse_date(column: str) -> Column:
    return regexp_substr(column, lit(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")).try_cast(
        "date"
    )
