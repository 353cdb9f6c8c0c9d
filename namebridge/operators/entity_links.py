"""Combine each entity's article, relation and page links into a common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, explode, lit

from namebridge.functions.frames import union_by_name
from namebridge.functions.ids import NIL
from namebridge.operators.mention_reports import get_latest_mentions
from namebridge.operators.relations import get_first_link_lines, to_numeric_edges


def build_entity_links(
    link_lines: DataFrame, edges: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Return one row per ``qid``, ``kind`` and ``target``, with its number of ``occurrences``.

    ``article`` targets are the ids on the entity's first line in the link files. ``relation`` targets are the tails
    of its distinct edges between valid ids, counted once per type. ``page`` targets are the pages whose latest
    tagging run links to it, counted once per distinct publishable mention. Mentions without a ``tagged_at`` column,
    such as the output of linking, are treated as a single tagging run.
    """
    latest_mentions = (
        get_latest_mentions(mentions) if "tagged_at" in mentions.columns else mentions
    )

    def to_qid_pairs(numeric_edges: DataFrame) -> DataFrame:
        return numeric_edges.select(
            [
                concat(lit("Q"), col(endpoint).cast("string"))
                for endpoint in ("head", "tail")
            ]
        )

    pairs = {
        "article": to_qid_pairs(
            get_first_link_lines(link_lines).select(
                "head", explode("tails").alias("tail")
            )
        ),
        "relation": to_qid_pairs(to_numeric_edges(edges).distinct()),
        "page": latest_mentions.filter(col("qid") != NIL)
        .distinct()
        .select("qid", "page_key"),
    }
    links = union_by_name(
        *[
            df.toDF("qid", "target").withColumn("kind", lit(kind))
            for kind, df in pairs.items()
        ]
    )
    return links.groupBy("qid", "kind", "target").agg(count("*").alias("occurrences"))
