"""Iterative graph algorithms. Each iteration is a join and an aggregation, saved to the shared checkpoint directory.

There is no depth limit. Where the graph can be deep, each iteration doubles the distance covered or contracts the
graph, so the number of iterations is logarithmic in the depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from namebridge.functions.frames import union_by_name
from namebridge.operators.skew import join_skewed
from namebridge.scratch import checkpointed, lookup_table, measured

# Most searches converge within this many iterations; only longer ones incur the cost of path doubling.
_SINGLE_HOP_ITERATIONS = 6
# Path doubling continues while its self-join produces at most this many pairs per edge.
_MAX_PAIRS_PER_EDGE = 32


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow (``node``, ``target``) links, one per node, by pointer jumping until a target has no outgoing link.

    Returns each ``node`` with its final ``target`` and the ``hops`` to it. Nodes that lead into a cycle are dropped:
    once an iteration resolves no chain, no later iteration can.
    """
    pending = checkpointed(
        links.select("node", "target", lit(1).cast("bigint").alias("hops"))
    )
    pending = pending.withColumn("ended", lit(False))
    resolved = pending.limit(0)
    for iteration in count(1):
        successors = resolved.unionByName(pending).select(
            col("node").alias("target"),
            struct("target", "hops", "ended").alias("onward"),
        )
        advanced, metrics = measured(
            join_skewed(pending, successors, "target", "left").select(
                "node",
                coalesce("onward.target", "target").alias("target"),
                (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
                coalesce("onward.ended", lit(True)).alias("ended"),
            ),
            iteration,
            ended=count_if("ended"),
        )
        resolved = resolved.unionByName(advanced.filter("ended"))
        pending = advanced.filter(~col("ended"))
        if metrics["ended"] in (0, metrics["rows"]):
            return resolved.drop("ended")


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all (``node``, ``ancestor``) pairs of distinct nodes connected by a path of (``node``, ``ancestor``) edges.

    A shortest path longer than the current depth starts with one of exactly that length, so only pairs at that
    depth are extended.
    """
    not_self_loop = col("node") != col("ancestor")
    closure, metrics = measured(
        edges.filter(not_self_loop).distinct().withColumn("hops", lit(1))
    )
    depth, frontier_size = 1, metrics["rows"]
    for iteration in count(1):
        if not frontier_size:
            return closure.drop("hops")
        frontier = closure.filter(col("hops") == depth).select(
            "node", col("ancestor").alias("via")
        )
        extensions = closure.select(
            col("node").alias("via"), "ancestor", (col("hops") + depth).alias("hops")
        )
        extended_paths = (
            join_skewed(frontier, extensions, "via").drop("via").filter(not_self_loop)
        )
        depth *= 2
        closure, metrics = measured(
            closure.unionByName(extended_paths)
            .groupBy("node", "ancestor")
            .agg(F.min("hops").alias("hops")),
            iteration,
            at_the_edge=count_if(col("hops") == depth),
        )
        frontier_size = metrics["at_the_edge"]


def shortest_distances(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` to each ``node`` reachable from the seeds over distinct (``head``, ``tail``) edges.

    Seed nodes must be distinct and have no incoming edges. A node with in-degree 1 is one hop further than its
    predecessor, so chains of such nodes are contracted first and the search visits only junctions (in-degree > 1).
    Deep searches apply path doubling at each iteration, as long as the self-join stays within its size limit.
    """
    in_degrees = checkpointed(
        edges.groupBy("tail").agg(
            F.count("*").alias("ways"), F.min("head").alias("head")
        )
    )
    chains = resolve_chains(
        in_degrees.filter("ways = 1").select("tail", "head").toDF("node", "target")
    )
    junction_edges = join_skewed(
        edges, in_degrees.filter("ways > 1").select("tail"), "tail", "left_semi"
    )
    shortcuts, shortcut_metrics = measured(
        join_skewed(
            junction_edges, chains.withColumnRenamed("node", "head"), "head", "left"
        )
        .groupBy(coalesce("target", "head").alias("node"), "tail")
        .agg(F.min(coalesce("hops", lit(0)) + 1).alias("length"))
    )

    def propagate(start_nodes: DataFrame, paths: DataFrame) -> DataFrame:
        distance = (col("hops") + col("length")).alias("hops")
        return join_skewed(paths, start_nodes, "node").select(
            col("tail").alias("node"), distance
        )

    sources = seeds.select("node", lit(0).cast("bigint").alias("hops"))
    frontier, junctions = sources, sources.limit(0)
    doubled_paths = _iter_doubled_paths(
        shortcuts, _MAX_PAIRS_PER_EDGE * shortcut_metrics["rows"]
    )
    for iteration in count(1):
        if (
            iteration > _SINGLE_HOP_ITERATIONS
            and (longer_paths := next(doubled_paths, None)) is not None
        ):
            shortcuts = shortcuts.unionByName(longer_paths)
        candidates = propagate(frontier, shortcuts).unionByName(
            junctions.withColumn("before", col("hops")), allowMissingColumns=True
        )
        is_improved = ~F.min("hops").eqNullSafe(F.min("before"))
        distances = candidates.groupBy("node").agg(
            F.min("hops").alias("hops"), is_improved.alias("nearer")
        )
        distances, metrics = measured(distances, iteration, nearer=count_if("nearer"))
        frontier = distances.filter("nearer").drop("nearer")
        junctions = distances.drop("nearer")
        if not metrics["nearer"]:
            break
    visited = sources.unionByName(junctions)
    return visited.unionByName(
        propagate(
            visited,
            chains.select("target", "node", "hops").toDF("node", "tail", "length"),
        )
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``head``, ``tail``) pairs with its ``component`` (smallest member) and component size.

    The graph is contracted until no edges remain. In each iteration, every node looks two hops ahead along
    lowest-hash neighbours to choose a root, and nodes with the same root merge. The hash is reseeded every iteration,
    so the graph shrinks by a constant factor regardless of its topology or node ids.
    """
    edges, merges = checkpointed(pairs), []
    for iteration in count(1):
        mapping, _ = measured(_choose_merge_roots(edges, iteration), iteration)
        merges.append(mapping)
        for side in ("head", "tail"):
            edges = (
                join_skewed(edges, mapping.withColumnRenamed("node", side), side)
                .drop(side)
                .withColumnRenamed("root", side)
            )
        cross_edges = edges.filter(col("head") != col("tail"))
        canonical_edges = cross_edges.select(
            least("head", "tail").alias("head"), greatest("head", "tail").alias("tail")
        )
        edges, metrics = measured(canonical_edges.distinct(), iteration)
        if not metrics["rows"]:
            break
    roots = checkpointed(reduce(_compose_merges, reversed(merges)))
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return join_skewed(roots, components, "root").drop("root")


def page_rank(
    pairs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in the distinct (``head``, ``tail``) pairs; scores sum to 1.

    A score is the node's inflow along edges plus a uniform base: the rank mass not sent along any edge, divided
    equally. Only inflows are therefore stored, and the base is derived from metrics collected during the write.
    Inflows are never broadcast, since the driver would then collect every node's inflow in every iteration.
    """
    edges = checkpointed(pairs)
    endpoints = edges.select(
        posexplode(array("head", "tail")).alias("end", "node")
    ).groupBy("node")
    degrees = endpoints.agg(
        count_if(col("end") == 0).alias("ways_out"), F.sum("end").alias("ways_in")
    )
    nodes, metrics = lookup_table(degrees)
    node_count = max(metrics["rows"], 1)
    # Heads with no incoming edges all have the base score, so their edges are pre-aggregated per tail.
    transitions = checkpointed(
        join_skewed(edges.withColumnRenamed("head", "node"), nodes, "node")
        .groupBy(when(col("ways_in") > 0, col("node")).alias("node"), "tail")
        .agg(F.sum(damping / col("ways_out")).alias("share"))
    )
    internal_edges = transitions.filter("node IS NOT NULL")
    source_edges = transitions.filter("node IS NULL")
    inflows = transitions.limit(0).select("node", lit(0.0).alias("inflow"))
    base_score = 1 / node_count
    inflow = coalesce("inflow", lit(0.0))
    for iteration in range(1, iterations + 1):
        total_inflow = F.sum((inflow + base_score) * col("share")).alias("inflow")
        contributions = union_by_name(
            join_skewed(internal_edges, inflows.hint("merge"), "node", "left"),
            source_edges,
        )
        next_inflows = contributions.groupBy(col("tail").alias("node")).agg(
            total_inflow
        )
        inflows, metrics = measured(next_inflows, iteration, flow=F.sum("inflow"))
        base_score = (1 - (metrics["flow"] or 0.0)) / node_count
    node_inflows = nodes.select("node").unionByName(inflows, allowMissingColumns=True)
    return node_inflows.groupBy("node").agg((F.sum(inflow) + base_score).alias("score"))


def _iter_doubled_paths(paths: DataFrame, max_pairs: int) -> Iterator[DataFrame]:
    """Yield shortest paths (``node``, ``tail``, ``length``) of 2, 4, 8 ... segments while each join fits ``max_pairs``."""
    for iteration in count(1):
        endpoints = paths.select(
            posexplode(array("node", "tail")).alias("end", "via")
        ).groupBy("via")
        pair_counts = endpoints.agg(
            (count_if(col("end") == 0).cast("double") * F.sum("end")).alias("pairs")
        )
        if not 0 < (pair_counts.agg(F.sum("pairs")).first()[0] or 0) <= max_pairs:
            return
        joined = join_skewed(
            paths.toDF("node", "via", "length"),
            paths.toDF("via", "tail", "further"),
            "via",
        )
        length = F.min(col("length") + col("further")).alias("length")
        paths, _ = measured(
            joined.filter("node != tail").groupBy("node", "tail").agg(length), iteration
        )
        yield paths


def _choose_merge_roots(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str):
        return xxhash64(lit(seed), column)

    undirected = (
        edges.select("head", "tail")
        .union(edges.select("tail", "head"))
        .toDF("node", "neighbour")
    )
    min_neighbours = undirected.groupBy("node").agg(
        min_by("neighbour", hash_node("neighbour")).alias("first")
    )
    root = when(hash_node("first") < hash_node("second"), col("first")).otherwise(
        col("second")
    )
    return join_skewed(
        min_neighbours, min_neighbours.toDF("first", "second"), "first"
    ).select("node", root.alias("root"))


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = join_skewed(earlier, later.toDF("root", "final_root"), "root", "left")
    return joined.select("node", coalesce("final_root", "root").alias("root"))
