"""A compressed ancestor index for a hierarchy that avoids materializing the full transitive closure.

The hierarchy is decomposed into upward *paths*. Reaching one node of a path implies reaching all nodes above it, so
a node's ancestors are encoded by the maximum depth it reaches on each path (Jagadish, 1990). Each path follows the
child with the largest subtree, so in a tree of any depth a node reaches only O(log n) paths (Sleator and
Tarjan, 1983). A node with multiple parents is always the top of its path.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, floor, lit, struct, zeroifnull

from namebridge.functions.frames import union_by_name
from namebridge.operators.graph import resolve_chains, transitive_closure
from namebridge.operators.skew import MAX_WINDOW_ROWS, join_skewed
from namebridge.scratch import checkpointed, measured


class HeavyPathDecomposition:
    """Heavy path decomposition of distinct ``node`` values and the distinct (``node``, ``ancestor``) edges between them.

    ``places`` maps each ``node`` to its ``path``, identified by the path's top node, and its ``depth`` below that node.
    ``reached`` has the same columns and holds the maximum depth of a node or its ancestors on each path.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        edges = checkpointed(edges)
        path = coalesce("target", "node").alias("path")
        depth = coalesce("hops", lit(0)).alias("depth")
        path_tops = resolve_chains(_find_heavy_edges(edges))
        self.places = checkpointed(
            nodes.join(path_tops, "node", "left").select("node", path, depth)
        )

        light_edges = join_skewed(
            edges, self.places.filter("depth = 0").select("node"), "node", "left_semi"
        )
        path_edges = join_skewed(
            light_edges, self.places.withColumnRenamed("node", "ancestor"), "ancestor"
        )
        path_edges = checkpointed(
            path_edges.select(col("node").alias("top"), "path", "depth")
        )
        path_closure = transitive_closure(
            path_edges.select("top", "path").toDF("node", "ancestor")
        ).toDF("top", "via")
        indirect_edges = join_skewed(
            path_closure, path_edges.withColumnRenamed("top", "via"), "via"
        ).drop("via")
        max_depth = F.max("depth").alias("depth")
        entry_points = (
            path_edges.unionByName(indirect_edges).groupBy("top", "path").agg(max_depth)
        )
        inherited = join_skewed(
            self.places.select("node", col("path").alias("top")), entry_points, "top"
        ).drop("top")
        self.reached = checkpointed(
            self.places.unionByName(inherited).groupBy("node", "path").agg(max_depth)
        )

    def sums_from_below(
        self, measures: DataFrame, stretch_nodes: int = MAX_WINDOW_ROWS
    ) -> DataFrame:
        """Return each ``node`` with cumulative sums of the measures at its ``depth`` or deeper on its ``path``.

        Every other column of ``measures`` is summed, treating null as 0. Each path is summed in segments of
        ``stretch_nodes`` nodes, so only its segment totals have to be processed in a single task.
        """
        measure_cols = [
            name for name in measures.columns if name not in ("path", "depth")
        ]
        node_totals = checkpointed(
            union_by_name(self.places, measures)
            .groupBy("path", "depth")
            .agg(
                F.max("node").alias("node"),
                *[zeroifnull(F.sum(name)).alias(name) for name in measure_cols]
            )
            .withColumn("stretch", floor(col("depth") / stretch_nodes))
        )
        path_window = Window.partitionBy("path").orderBy(desc("stretch"))
        offsets = struct(
            *[
                (F.sum(name).over(path_window) - col(name)).alias(name)
                for name in measure_cols
            ]
        )
        segments = node_totals.groupBy("path", "stretch").agg(
            *[F.sum(name).alias(name) for name in measure_cols]
        )
        with_offsets = node_totals.join(
            segments.select("path", "stretch", offsets.alias("deeper")),
            ["path", "stretch"],
        )
        segment_window = Window.partitionBy("path", "stretch").orderBy(desc("depth"))
        running_sums = [
            (col("deeper")[name] + F.sum(name).over(segment_window)).alias(name)
            for name in measure_cols
        ]
        return with_offsets.select("node", *running_sums)


def _find_heavy_edges(edges: DataFrame) -> DataFrame:
    """Return the edge (``node``, ``target``) to each parent from its single-parent child with the largest subtree.

    Uses pointer jumping: each node tracks its subtree ``size`` down to some distance and the ancestor ``above`` it at
    that distance. Propagating the size to that ancestor doubles the distance. Sizes are overcounted on a cycle, which
    affects only the choice of paths.
    """
    parents = edges.groupBy("node").agg(
        F.count("*").alias("parents"), F.min("ancestor").alias("target")
    )
    children = parents.filter("parents = 1").select(
        "node", "target", col("target").alias("above")
    )
    subtree_sizes, metrics = measured(
        children.withColumn("size", lit(1).cast("bigint"))
    )
    prev_active_count = metrics["rows"]
    for step in count(1):
        active_nodes = subtree_sizes.filter(col("above").isNotNull()).select(
            "node", "above", "size"
        )
        jumps = join_skewed(
            active_nodes,
            subtree_sizes.select("node", "above").toDF("above", "beyond"),
            "above",
        )
        subtree_sizes, metrics = measured(
            union_by_name(
                subtree_sizes.drop("above"),
                active_nodes.select(col("above").alias("node"), "size"),
                jumps.select("node", col("beyond").alias("above")),
            )
            .groupBy("node")
            .agg(
                F.max("target").alias("target"),
                F.max("above").alias("above"),
                F.sum("size").alias("size"),
            )
            .filter(col("target").isNotNull()),
            step,
            climbing=F.count("above"),
        )
        if metrics["climbing"] in (0, prev_active_count):
            return subtree_sizes.groupBy("target").agg(
                F.max(struct("size", "node"))["node"].alias("node")
            )
        prev_active_count = metrics["climbing"]
