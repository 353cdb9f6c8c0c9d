"""Expand the entities on each page into join keys that related entities have in common.

An entity's keys are its tails and its own node id. Two entities on a page share a key if and only if they share a
tail, one is a tail of the other, or they are the same entity.

Nearly all pages are *light*: their keys fit in a single row, so keys that occur only once (usually most of them) are
dropped before the explode, and no further work on the page needs a shuffle. The keys of a *heavy* page stay
distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from namebridge.functions.frames import union_by_name
from namebridge.operators.relations import to_numeric_edges
from namebridge.operators.skew import MAX_WINDOW_ROWS, join_skewed, repartition_by_key
from namebridge.scratch import checkpointed, lookup_table, split_lookup_table

# An entity with more distinct tails than this is a hub. Its tails are never collected into one array, and any page
# that mentions it is heavy.
HUB_DEGREE_THRESHOLD = 1000

_MEMBER_COLUMNS = ["page_key", "node"]
_KEY_LIST_COLUMNS = ["key", "ways", "mutual"]


def is_self_key() -> Column:
    """Return whether a row's key is the entity's own node id rather than a tail."""
    return col("tails") == 0


class RelationKeys:
    """The keys of a graph of (head, type, tail) ``edges``.

    ``sizes`` has each head's ``node`` number, its ``degree`` (distinct tails) and its ``relations``, in which a
    tail counts once per type. *Members* are rows with these columns and a ``page_key``. Expanding adds a ``key``
    that stands for so many distinct ``tails``, reached in so many ``ways``; ``mutual`` says the tail points back.
    """

    def __init__(self, edges: DataFrame, hub_degree: int = HUB_DEGREE_THRESHOLD):
        both_directions = expr("stack(2, head, tail, 1, tail, head, 0)").alias(
            "node", "key", "forward"
        )
        self._hub_degree = hub_degree
        self._tails = checkpointed(
            to_numeric_edges(edges)
            .distinct()
            .select(both_directions)
            .groupBy("node", "key")
            .agg(
                lit(1).alias("tails"),
                F.sum("forward").alias("ways"),
                (F.min("forward") == 0).alias("mutual"),
            )
            .filter(col("ways") > 0)
        )
        self.sizes = self._tails.groupBy("node").agg(
            count("*").alias("degree"), F.sum("ways").alias("relations")
        )
        non_hub_tails = join_skewed(
            self._tails,
            self.sizes.filter(col("degree") > hub_degree),
            "node",
            "left_anti",
        )
        key_lists = non_hub_tails.groupBy("node").agg(
            collect_list(struct("key", "ways", "mutual")).alias("list")
        )
        # Three flat arrays are a third the size of one array of structs.
        key_lists, stats = lookup_table(
            key_lists.select("node", "list.key", "list.ways", "list.mutual")
        )
        self._lists, self._short_lists = (
            (key_lists, None)
            if stats["broadcast"]
            else split_lookup_table(key_lists, size("key"))
        )

    def split(self, members: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``members`` into those on light pages and those on heavy pages (None if no page is heavy)."""
        page_stats = members.groupBy("page_key").agg(
            F.sum(col("degree") + 1).alias("keys"), F.max("degree").alias("degree")
        )
        is_heavy = (col("keys") > MAX_WINDOW_ROWS) | (col("degree") > self._hub_degree)
        heavy_pages, stats = lookup_table(
            page_stats.filter(is_heavy).select("page_key")
        )
        if not stats["rows"]:
            return members, None
        return join_skewed(members, heavy_pages, "page_key", "left_anti"), join_skewed(
            members, heavy_pages, "page_key", "left_semi"
        )

    def expand_light(self, members: DataFrame) -> DataFrame:
        """Return a row for each member's self key and for each key it shares on its page, partitioned by page."""
        members_with_keys = self._with_lists(members)
        # The null appended to each member's shared keys explodes into its self-key row.
        shared_keys = array_append(
            array_intersect("repeated", "key"), lit(None).cast("bigint")
        )
        key_index = array_position("key", col("shared")).cast("int") - 1
        return (
            members_with_keys.groupBy("page_key")
            .agg(
                collect_list(struct(*members_with_keys.drop("page_key").columns)).alias(
                    "members"
                )
            )
            .withColumn(
                "in_order", sort_array(concat(flatten("members.key"), "members.node"))
            )
            .withColumn(
                "repeated",
                F.filter("in_order", lambda key, i: key == get("in_order", i + 1)),
            )
            .select("page_key", "repeated", inline("members"))
            .withColumn("shared", explode(shared_keys))
            .select(
                *members.columns,
                coalesce("shared", "node").alias("key"),
                col("shared").isNotNull().cast("int").alias("tails"),
                coalesce(get("ways", key_index), lit(0)).alias("ways"),
                get("mutual", key_index).alias("mutual"),
            )
        )

    def expand_heavy(self, members: DataFrame) -> DataFrame:
        """Return a row per member and key, but only probe each page's highest-degree member for the others' keys.

        This avoids replicating a hub's tails to every page that mentions it, which can be a third of all pages. Its
        unmatched tails can be shared only with itself, so they are collapsed into one row keyed by its negated node id.
        """
        keys = union_by_name(
            self._tails,
            self.sizes.selectExpr("node", "node AS key", "0 AS tails", "0 AS ways"),
        )
        largest = members.groupBy("page_key").agg(
            F.max(struct("degree", "node", "relations")).alias("largest")
        )
        largest = checkpointed(largest.select("page_key", "largest.*"))
        expanded = checkpointed(
            join_skewed(
                join_skewed(members, largest, _MEMBER_COLUMNS, "left_anti"),
                keys,
                "node",
            )
        )
        probe_keys = (
            expanded.select("page_key", "key")
            .union(largest.select(_MEMBER_COLUMNS))
            .distinct()
        )
        matched = join_skewed(
            join_skewed(probe_keys, largest.select(_MEMBER_COLUMNS), "page_key"),
            keys,
            ["node", "key"],
        )
        matched_totals = matched.groupBy(_MEMBER_COLUMNS).agg(
            F.sum("tails").alias("tails"), F.sum("ways").alias("ways")
        )
        unmatched = largest.join(matched_totals, _MEMBER_COLUMNS).select(
            *_MEMBER_COLUMNS,
            (-col("node")).alias("key"),
            (col("degree") - col("tails")).alias("tails"),
            (col("relations") - col("ways")).alias("ways"),
        )
        largest_member_keys = checkpointed(
            union_by_name(matched, unmatched.filter(col("tails") > 0))
        )
        return union_by_name(
            expanded, join_skewed(members, largest_member_keys, _MEMBER_COLUMNS)
        )

    def _with_lists(self, members: DataFrame) -> DataFrame:
        """Join members to their key lists and return them partitioned by page.

        Member rows are smaller than their lists, so they are repartitioned before the join. If not all lists can be
        broadcast, the longest still are, and only short ones are shuffled once per page that mentions their entity.
        """
        if self._short_lists is None:
            return join_skewed(members.repartition("page_key"), self._lists, "node")
        short_lists = self._short_lists.select(
            "node", struct(_KEY_LIST_COLUMNS).alias("short")
        )
        partitioned = repartition_by_key(
            join_skewed(members, short_lists, "node", "left"), "page_key"
        )
        list_columns = [
            coalesce(name, f"short.{name}").alias(name) for name in _KEY_LIST_COLUMNS
        ]
        return join_skewed(partitioned, self._lists, "node", "left").select(
            *members.columns, *list_columns
        )
