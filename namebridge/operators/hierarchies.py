"""Transitive graph queries: redirect resolution, class inference, part-of rollups and harvest reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from namebridge.functions.entity_types import OTHER_TYPE, TYPE_BY_UPPER_CLASS
from namebridge.functions.frames import union_by_name
from namebridge.functions.ids import NIL, is_source_id
from namebridge.operators.cycles import GraphCondensation
from namebridge.operators.graph import (
    shortest_distances,
    resolve_chains,
    transitive_closure,
)
from namebridge.operators.lineages import HeavyPathDecomposition
from namebridge.operators.skew import join_skewed
from namebridge.operators.snapshot import INSTANCE_OF, SUBCLASS_OF
from namebridge.scratch import checkpointed

# The "located in" and "parent organization" properties.
PART_OF_PROPERTIES = ("P131", "P749")


def resolve_titles(titles: DataFrame) -> DataFrame:
    """Resolve each encyclopedia title's redirects, with status ``linked``, ``no_item``, ``dead_end`` or ``loop``."""
    articles = titles.filter(col("redirect_to").isNull())
    redirects = titles.filter(col("redirect_to").isNotNull())
    chains = resolve_chains(
        redirects.select(col("title").alias("node"), col("redirect_to").alias("target"))
    )
    destinations = articles.select(
        col("title").alias("target"), col("title").alias("final_title"), "qid"
    )
    redirect_targets = redirects.select("title").join(
        chains.withColumnRenamed("node", "title"), "title", "left"
    )
    resolved = join_skewed(
        redirect_targets, destinations, "target", "left"
    ).unionByName(destinations.withColumns({"title": col("target"), "hops": lit(0)}))
    status = (
        when(col("target").isNull(), "loop")
        .when(col("final_title").isNull(), "dead_end")
        .when(col("qid").isNull(), "no_item")
        .otherwise("linked")
    )
    return resolved.select(
        "title",
        status.alias("status"),
        "final_title",
        when(col("final_title").isNotNull(), col("hops").cast("int")).alias("hops"),
        coalesce("qid", lit(NIL)).alias("qid"),
    )


def infer_types_from_classes(entities: DataFrame, claims: DataFrame) -> DataFrame:
    """Count each entity's transitive ``classes`` and infer its mention type from the highest-precedence one.

    The class graph is reduced before computing the transitive closure: cycles are condensed, classes unreachable
    from any entity are pruned, and a class reachable through only one other class is contracted into that class.
    """
    truthy_claims = claims.filter(col("truthy") & col("claim_value").isNotNull())
    ids = entities.select("qid")
    subclasses = (
        truthy_claims.filter(col("prop") == SUBCLASS_OF)
        .select("qid", "claim_value")
        .toDF("node", "ancestor")
    )
    condensation = GraphCondensation(checkpointed(subclasses.distinct()))
    instances = truthy_claims.filter(col("prop") == INSTANCE_OF).select(
        "qid", col("claim_value").alias("node")
    )
    direct_classes = checkpointed(
        condensation.merged(
            join_skewed(instances, ids, "qid", "left_semi"), "node"
        ).distinct()
    )
    seeds = checkpointed(direct_classes.select("node").distinct())
    groups, group_edges = _contract_reachable_graph(
        seeds, checkpointed(condensation.edges)
    )
    closure = transitive_closure(group_edges).union(seeds.select("node", "node"))

    class_precedence = posexplode(lit(list(TYPE_BY_UPPER_CLASS))).alias(
        "precedence", "node"
    )
    upper_classes = condensation.merged(
        ids.sparkSession.range(1).select(class_precedence), "node"
    )
    upper_classes = upper_classes.groupBy("node").agg(
        F.min("precedence").alias("precedence")
    )
    agg_exprs = [
        F.sum("classes").alias("classes"),
        F.min("precedence").alias("precedence"),
    ]
    members = (
        condensation.with_sizes(groups, "node")
        .withColumnRenamed("ids", "classes")
        .join(upper_classes, "node", "left")
    )
    group_stats = members.groupBy(col("group").alias("ancestor")).agg(*agg_exprs)
    closure = checkpointed(
        join_skewed(
            join_skewed(closure, seeds, "node", "left_semi"), group_stats, "ancestor"
        )
    )
    # Most entities have one direct class and reuse its aggregates; only the rest are expanded to all their ancestors.
    class_counts = direct_classes.groupBy("qid").agg(
        count("*").alias("direct"), F.min("node").alias("node")
    )
    single_class_stats = join_skewed(
        class_counts.filter("direct = 1"),
        closure.groupBy("node").agg(*agg_exprs),
        "node",
    )
    multi_class = join_skewed(
        direct_classes,
        class_counts.filter("direct > 1").select("qid"),
        "qid",
        "left_semi",
    )
    multi_class_stats = (
        join_skewed(multi_class, closure, "node")
        .drop("node")
        .distinct()
        .groupBy("qid")
        .agg(*agg_exprs)
    )

    ranked_types = enumerate(TYPE_BY_UPPER_CLASS.values())
    entity_type = coalesce(
        *[when(col("precedence") == rank, name) for rank, name in ranked_types]
    )
    return (
        ids.join(
            single_class_stats.drop("node", "direct").unionByName(multi_class_stats),
            "qid",
            "left",
        )
        .select("qid", entity_type.alias("entity_type"), "classes")
        .fillna({"entity_type": OTHER_TYPE, "classes": 0})
    )


def rollup_mentions(mentions: DataFrame, relation_rows: DataFrame) -> DataFrame:
    """Count the members, own pages and total pages (own or any member's) of each place or organization in a hierarchy.

    A page is counted once per ``HeavyPathDecomposition`` path, at the maximum depth its ids reach, and the counts are
    summed bottom-up. Pages are pre-aggregated by *lead*, the id on the page that reaches the most paths. Only the
    other ids are expanded per page; where one reaches deeper than the lead, an adjustment moves the page's count to
    that depth. Ids in a cycle have the same totals and are condensed into one node.
    """
    edges = relation_rows.filter(
        col("reln_type").isin(*PART_OF_PROPERTIES)
        & is_source_id("qid")
        & is_source_id("reln_id")
    )
    edges = checkpointed(
        edges.select("qid", "reln_id").toDF("node", "ancestor").distinct()
    )
    condensation = GraphCondensation(edges)
    ids = edges.select(explode(array("node", "ancestor")).alias("qid")).distinct()
    ids = checkpointed(condensation.merged(ids.withColumn("node", col("qid")), "node"))
    decomposition = HeavyPathDecomposition(
        ids.select("node").distinct(), condensation.edges
    )
    reachable = decomposition.reached
    entity_pages = checkpointed(
        join_skewed(mentions.select("qid", "page_key").distinct(), ids, "qid")
    )
    reach_stats = reachable.groupBy("node").agg(
        struct(count("*").alias("paths"), F.sum("depth")).alias("reach")
    )
    node_pages = checkpointed(
        join_skewed(
            entity_pages.select("node", "page_key").distinct(), reach_stats, "node"
        )
    )
    leads = node_pages.groupBy("page_key").agg(
        F.max(struct("reach", "node"))["node"].alias("lead")
    )

    lead_counts = join_skewed(
        reachable, leads.groupBy(col("lead").alias("node")).count(), "node"
    )
    non_leads = join_skewed(
        join_skewed(node_pages.drop("reach"), leads, "page_key").filter("node != lead"),
        reachable,
        "node",
    )
    max_depths = non_leads.groupBy("page_key", "lead", "path").agg(
        F.max("depth").alias("other_depth")
    )
    depth_pairs = join_skewed(
        max_depths,
        reachable.toDF("lead", "path", "lead_depth"),
        ["lead", "path"],
        "left",
    )
    adjustments = depth_pairs.filter(
        "other_depth > coalesce(lead_depth, -1)"
    ).selectExpr(
        "path", "stack(2, other_depth, 1L, lead_depth, -1L) AS (depth, total_pages)"
    )
    measures = union_by_name(
        condensation.with_sizes(reachable, "node").select("path", "depth", "ids"),
        lead_counts.select("path", "depth", col("count").alias("total_pages")),
        adjustments.filter(col("depth").isNotNull()),
    )
    totals = decomposition.sums_from_below(measures).withColumn(
        "members", col("ids") - 1
    )
    own_counts = entity_pages.groupBy("qid").agg(count("*").alias("own_pages"))
    entity_counts = join_skewed(ids, totals, "node").join(own_counts, "qid", "left")
    return entity_counts.select("qid", "members", "own_pages", "total_pages").fillna(0)


def compute_expansion_hops(entities: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the ids outside the knowledge base that repeated harvests would reach, with hop and referrer counts."""
    seeds = entities.select(col("qid").alias("node"))
    relations = claims.filter(
        col("truthy")
        & ~col("prop").isin(INSTANCE_OF, SUBCLASS_OF)
        & is_source_id("claim_value")
    ).select(col("qid").alias("head"), col("claim_value").alias("tail"))
    edges = checkpointed(
        join_skewed(relations, seeds.toDF("tail"), "tail", "left_anti").distinct()
    )
    distances = checkpointed(shortest_distances(seeds, edges))
    referrer_counts = (
        join_skewed(edges, distances.withColumnRenamed("node", "head"), "head")
        .groupBy("tail", "hops")
        .count()
    )
    min_hops = referrer_counts.groupBy("tail").agg(
        F.min("hops").alias("hops"), min_by("count", "hops").alias("referrers")
    )
    return min_hops.select(
        col("tail").alias("qid"),
        (col("hops") + 1).cast("int").alias("hops"),
        "referrers",
    )


def _contract_reachable_graph(
    seeds: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each ``node`` reachable from the seeds with its ``group``, and the edges between groups.

    A non-seed node with in-degree 1 is contracted into the group of its predecessor.
    """
    non_seed_edges = join_skewed(
        edges, seeds.toDF("ancestor"), "ancestor", "left_anti"
    ).select("node", "ancestor")
    reachable = checkpointed(
        shortest_distances(
            seeds, checkpointed(non_seed_edges.toDF("head", "tail"))
        ).select("node")
    )
    reachable_edges = join_skewed(non_seed_edges, reachable, "node", "left_semi")
    in_degrees = reachable_edges.groupBy("ancestor").agg(
        count("*").alias("ways"), F.min("node").alias("below")
    )
    chains = resolve_chains(
        in_degrees.filter("ways = 1").select("ancestor", "below").toDF("node", "target")
    )
    group = coalesce("target", "node").alias("group")
    groups = checkpointed(reachable.join(chains, "node", "left").select("node", group))
    ancestor_groups = groups.toDF("ancestor", "upper_group")
    group_edges = join_skewed(
        join_skewed(edges, groups, "node"), ancestor_groups, "ancestor"
    ).select("group", "upper_group")
    return groups, group_edges.toDF("node", "ancestor")
