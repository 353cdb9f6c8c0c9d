"""Knowledge graph inputs: harvested relation rows, edges and adjacency lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lit,
    nullif,
    sort_array,
    try_divide,
    when,
)

from namebridge.functions.ids import id_number, node_number
from namebridge.operators.skew import first_row_per_key, join_skewed
from namebridge.operators.snapshot import Snapshot
from namebridge.scratch import lookup_table
from namebridge.sources.schemas import RELATION_FILE_HEADERS

# Citizenship, office held, political group, employer and membership.
DEFAULT_PROPERTIES = ("P27", "P39", "P102", "P108", "P463")
# Qualifiers holding a statement's start and end dates.
START_TIME = "P580"
END_TIME = "P582"

HARVEST_KEY = ("qid", "reln_type")


def harvest(
    ids: DataFrame, properties: Sequence[str], existing: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Extract relation rows for each pair of classified id and property that is not already in ``existing``.

    Each statement yields one row per combination of its start dates, its end dates and the properties whose
    best-ranked statements link the same id to the same value.
    """
    classified = snapshot.classified_ids().join(
        ids.select("qid").distinct(), "qid", "left_semi"
    )
    claims = snapshot.claims.filter(col("claim_value").isNotNull()).withColumnRenamed(
        "claim_value", "reln_id"
    )
    requested_claims = claims.filter(col("prop").isin(*properties)).withColumnRenamed(
        "prop", "reln_type"
    )
    new_claims = join_skewed(
        requested_claims,
        existing.select(*HARVEST_KEY).distinct(),
        HARVEST_KEY,
        "left_anti",
    )
    dated_claims = (
        join_skewed(new_claims, classified, "qid", "left_semi")
        .withColumn("start_date", explode_outer(_get_qualifier_texts(START_TIME)))
        .withColumn("end_date", explode_outer(_get_qualifier_texts(END_TIME)))
        .select("qid", "reln_type", "reln_id", "start_date", "end_date")
    )
    truthy_edges = claims.filter("truthy").select("qid", "reln_id", "prop").distinct()
    rows = join_skewed(dated_claims, truthy_edges, ["qid", "reln_id"])
    for id_column, label_column in (
        ("prop", "reln_type_name"),
        ("qid", "item_label"),
        ("reln_id", "reln_name"),
    ):
        rows = snapshot.with_label(rows, id_column, label_column)
    return rows.select(*RELATION_FILE_HEADERS).distinct()


def to_edges(relation_rows: DataFrame) -> DataFrame:
    """Convert relation rows to (``head``, ``type``, ``tail``) edges. No rows are dropped; empty tails become null."""
    tail = nullif("reln_id", lit("")).alias("tail")
    return relation_rows.select(
        col("qid").alias("head"), col("reln_type").alias("type"), tail
    )


def to_numeric_edges(edges: DataFrame) -> DataFrame:
    """Convert ``head`` and ``tail`` to numeric node ids, dropping edges where either id is invalid."""
    numeric_edges = edges.select(
        node_number("head").alias("head"), "type", node_number("tail").alias("tail")
    )
    return numeric_edges.dropna(subset=["head", "tail"])


def get_distinct_node_pairs(relation_rows: DataFrame) -> DataFrame:
    """Return the distinct numeric (``head``, ``tail``) pairs, ignoring relation type."""
    return to_numeric_edges(to_edges(relation_rows)).drop("type").distinct()


def adjacency(numeric_edges: DataFrame) -> DataFrame:
    """Build each head's adjacency list (``tails``) in ascending order, with one entry per edge."""
    return numeric_edges.groupBy("head").agg(
        sort_array(collect_list("tail")).alias("tails")
    )


def get_first_link_lines(link_lines: DataFrame) -> DataFrame:
    """Return each ``head`` with the ``tails`` from its first line in the link files."""
    return first_row_per_key(link_lines, "head", "file_name", "line_no").select(
        "head", "tails"
    )


def lookup_links(entities: DataFrame, link_lines: DataFrame) -> DataFrame:
    """Look up each entity's ``tails`` from the first link file line matching its numeric id, or null if none matches.

    If the ids are small enough to broadcast, other lines are filtered out before the shuffle. For repeated lookups,
    ``sources.lookup_store`` avoids reading them at all.
    """
    requested_ids = entities.select("qid", id_number("qid").alias("head"))
    heads, stats = lookup_table(requested_ids.select("head").dropna())
    if stats["broadcast"]:
        link_lines = link_lines.join(heads, "head", "left_semi")
    return join_skewed(
        requested_ids, get_first_link_lines(link_lines), "head", "left"
    ).drop("head")


def coverage(
    relation_rows: DataFrame, entities: DataFrame, claims: DataFrame
) -> DataFrame:
    """Report, per property, the stored edges' knowledge base coverage and how many are no longer in the source."""
    edge_key = ["qid", "reln_type", "reln_id"]
    edges = relation_rows.filter(col("reln_id").isNotNull()).select(edge_key).distinct()
    source_edges = (
        claims.select("qid", "prop", "claim_value")
        .toDF(*edge_key)
        .distinct()
        .withColumn("stated", lit(True))
    )
    flagged = edges.join(source_edges, edge_key, "left")
    for id_column, flag in (("qid", "head_held"), ("reln_id", "tail_held")):
        flagged = join_skewed(
            flagged,
            entities.select(col("qid").alias(id_column), lit(True).alias(flag)),
            id_column,
            "left",
        )
    kb_heads = count_distinct(when(col("head_held"), col("qid")))
    return flagged.groupBy("reln_type").agg(
        count("*").alias("edges"),
        kb_heads.alias("kb_heads"),
        try_divide(kb_heads, lit(entities.count())).alias("coverage"),
        count_distinct(when(col("tail_held").isNull(), col("reln_id"))).alias(
            "outside_tails"
        ),
        count_if(col("stated").isNull()).alias("stale_edges"),
    )


def _get_qualifier_texts(prop: str) -> Column:
    return array_distinct(
        F.filter("qualifiers", lambda qualifier: qualifier["prop"] == prop)["text"]
    )
