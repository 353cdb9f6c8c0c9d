"""Collapse each strongly connected component (SCC) of a hierarchy, so a cycle is processed as a single node.

Nodes in an SCC have the same ancestors and descendants, so merging them preserves reachability. SCCs are found using
only joins, regardless of graph size. Each node is labelled with the lowest-hash node it can reach and the lowest-hash
node that can reach it. If the two labels match, the node is in the same SCC as that label. Edges between differently
labelled nodes cannot be part of a cycle and are dropped, and the remaining graph is searched again with a new hash seed.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, struct, xxhash64

from namebridge.operators.skew import join_skewed
from namebridge.scratch import lookup_table, measured


class GraphCondensation:
    """SCCs of a graph of distinct (``node``, ``ancestor``) id pairs; ``edges`` holds the condensed graph."""

    def __init__(self, edges: DataFrame):
        self._leaders, _ = lookup_table(strongly_connected_components(edges))
        condensed = self.merged(self.merged(edges, "node"), "ancestor")
        self.edges = (
            condensed.filter(col("node") != col("ancestor"))
            .select("node", "ancestor")
            .distinct()
        )

    def merged(self, df: DataFrame, id_col: str) -> DataFrame:
        """Replace each id in ``id_col`` with its SCC's representative, leaving ids outside any cycle unchanged."""
        joined = join_skewed(df, self._leaders.toDF(id_col, "leader"), id_col, "left")
        return joined.withColumn(id_col, coalesce("leader", id_col)).drop("leader")

    def with_sizes(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add an ``ids`` column with the size of the SCC represented by the node in ``id_col``."""
        sizes = self._leaders.groupBy(col("leader").alias(id_col)).agg(
            F.count("*").alias("ids")
        )
        return join_skewed(df, sizes, id_col, "left").fillna({"ids": 1})


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in a multi-node SCC, with the component's smallest node as its ``leader``."""
    edges = edges.select("node", "ancestor").filter("node != ancestor")
    assignments = edges.limit(0).toDF("node", "root")
    for seed in count():
        edges, edge_count = _trim_sources_and_sinks(edges)
        if not edge_count:
            break
        labels = _propagate_min_labels(edges, seed)
        assignments = assignments.union(
            labels.filter("above = below").select("node", "above")
        )
        unassigned = labels.filter("above != below")
        join_keys = ["ancestor", "above", "below"]
        edges = join_skewed(
            join_skewed(edges, unassigned, "node"),
            unassigned.toDF(*join_keys),
            join_keys,
            "left_semi",
        )
    components = (
        assignments.groupBy("root")
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return join_skewed(assignments, components, "root").select("node", "leader")


def _trim_sources_and_sinks(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop source and sink edges until a pass removes at most 10%; return the remaining edges and their count."""
    edges, stats = measured(edges.select("node", "ancestor"))
    for step in count(2):
        previous_count, trimmed = stats["rows"], edges
        if previous_count:
            for join_key, opposite_col in (("node", "ancestor"), ("ancestor", "node")):
                trimmed = join_skewed(
                    trimmed,
                    edges.select(col(opposite_col).alias(join_key)).distinct(),
                    join_key,
                    "left_semi",
                )
            edges, stats = measured(trimmed.select("node", "ancestor"), step)
        if 10 * stats["rows"] >= 9 * previous_count:
            return edges, stats["rows"]


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each ``node`` with its lowest-hash ancestor (``above``) and descendant (``below``), including itself.

    Labels propagate to a node from its neighbours, its current label node and a ``far`` pointer whose distance doubles
    each iteration (pointer jumping). A chain or cycle thus converges in a number of steps logarithmic in its length.
    """
    adjacency = edges.selectExpr(
        "stack(2, true, node, ancestor, false, ancestor, node) AS (upward, node, via)"
    )
    grouped_by_node = adjacency.union(
        adjacency.select("upward", "via", lit(None))
    ).groupBy("upward", "node")
    labels = grouped_by_node.agg(
        col("node").alias("label"), coalesce(F.min("via"), "node").alias("far")
    )
    min_label = F.min(struct(xxhash64(lit(seed), "label"), "label"))["label"]
    current_label = expr("max(if(role = 'own', label, NULL))")
    next_pointer = expr("max(if(role = 'far', far, NULL))")
    for step in count(1):
        pointers = labels.selectExpr(
            "upward", "node", "stack(3, node, 'own', label, 'label', far, 'far')"
        )
        label_lookups = adjacency.withColumn("role", lit("neighbour")).union(pointers)
        labels, stats = measured(
            join_skewed(
                label_lookups,
                labels.withColumnRenamed("node", "via"),
                ["upward", "via"],
            )
            .groupBy("upward", "node")
            .agg(
                min_label.alias("label"),
                next_pointer.alias("far"),
                (min_label != current_label).alias("changed"),
            ),
            step,
            changed=count_if("changed"),
        )
        if not stats["changed"]:
            ancestor_labels, descendant_labels = (
                labels.filter(col("upward") == upward).select("node", "label")
                for upward in (True, False)
            )
            return ancestor_labels.toDF("node", "above").join(
                descendant_labels.toDF("node", "below"), "node"
            )
