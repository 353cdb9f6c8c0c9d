"""Queries for knowledge graph construction, graph analytics and graph-based entity disambiguation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namebridge.operators import disambiguation, graph, hierarchies, relations
from namebridge.operators.entity_pairs import find_most_similar_by_relations
from namebridge.operators.knowledge_base import KnowledgeBase
from namebridge.plans import end_to_end, graph_jobs
from namebridge.queries.inputs import QueryInputs
from namebridge.scratch import new_work_dir
from namebridge.sources.tables import read_edges, read_relation_files


def kg_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing relations for the default properties, plus those harvested for ids that had none."""
    inputs = QueryInputs(spark, data_dir)
    output = new_work_dir(spark, "relations")
    existing_relations = inputs["relation_rows"].filter(
        col("reln_type").isin(*relations.DEFAULT_PROPERTIES)
    )
    graph_jobs.harvest_relations(
        inputs["kb_entities"],
        "qid",
        relations.DEFAULT_PROPERTIES,
        inputs.snapshot(),
        output,
        existing_relations,
    )
    return read_relation_files(spark, output)


def kg_edges_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edge list from all relation rows."""
    output = new_work_dir(spark, "edges")
    graph_jobs.build_edges(QueryInputs(spark, data_dir)["relation_rows"], output)
    return read_edges(spark, output)


def kg_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's adjacency list of numeric ids."""
    return relations.adjacency(
        relations.to_numeric_edges(_load_edges(QueryInputs(spark, data_dir))).distinct()
    )


def kg_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the existing relations' knowledge base coverage and stale edge count for each property."""
    inputs = QueryInputs(spark, data_dir)
    return relations.coverage(
        inputs["relation_rows"], inputs["kb_entities"], inputs["source_claims"]
    )


def kg_expansion_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities reachable from the knowledge base by repeated harvesting, with their hop counts."""
    inputs = QueryInputs(spark, data_dir)
    return hierarchies.compute_expansion_hops(
        inputs["kb_entities"], inputs["source_claims"]
    )


def kg_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graph's connected components. Disambiguation cannot find evidence across components."""
    return graph.connected_components(
        relations.get_distinct_node_pairs(QueryInputs(spark, data_dir)["relation_rows"])
    )


def kg_entity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's PageRank as a measure of its prominence."""
    return graph.page_rank(
        relations.get_distinct_node_pairs(QueryInputs(spark, data_dir)["relation_rows"])
    )


def similar_entities_by_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's closest match by relation similarity, to identify potential duplicates."""
    return find_most_similar_by_relations(
        relations.get_distinct_node_pairs(QueryInputs(spark, data_dir)["relation_rows"])
    )


def hierarchy_mention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up page counts from towns to countries and from subsidiaries to parent organizations."""
    inputs = QueryInputs(spark, data_dir)
    return hierarchies.rollup_mentions(inputs["mentions"], inputs["relation_rows"])


def mention_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's names as references, targets or unusable (unknown or isolated)."""
    inputs = QueryInputs(spark, data_dir)
    return disambiguation.assign_name_roles(
        inputs["mentions"], inputs.index(), _load_edges(inputs)
    )


def target_overlap_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ambiguous name's candidates against those of the page's other ambiguous names."""
    return _build_page_graphs(QueryInputs(spark, data_dir)).target_scores().drop("rank")


def reference_overlap_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ambiguous name's candidates against the page's unambiguous entities."""
    return (
        _build_page_graphs(QueryInputs(spark, data_dir)).reference_scores().drop("rank")
    )


def disambiguate_by_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ambiguous name using the page's other ambiguous names."""
    return _run_disambiguation(QueryInputs(spark, data_dir), "targets")


def disambiguate_by_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ambiguous name using the page's unambiguous entities."""
    return _run_disambiguation(QueryInputs(spark, data_dir), "references")


def disambiguate_by_weighted_references(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Like ``disambiguate_by_references``, but double the weight of shared relations after a page's first reference."""
    return _run_disambiguation(QueryInputs(spark, data_dir), "weighted-references")


def disambiguate_in_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve ambiguous names iteratively, using the page's unambiguous entities and previously resolved names."""
    return _run_disambiguation(QueryInputs(spark, data_dir), "rounds")


def disambiguate_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ambiguous name using the page's unambiguous entities or, if it has none, its other names."""
    inputs = QueryInputs(spark, data_dir)
    output = new_work_dir(spark, "chosen-links")
    graph_jobs.disambiguate(
        inputs["mentions"],
        inputs.index(),
        kg_edges_build(spark, data_dir),
        output,
        "fallback",
    )
    return spark.read.parquet(output)


def harvest_to_graph_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every dictionary mention using the graph of existing and newly harvested relations."""
    inputs = QueryInputs(spark, data_dir)
    work_dir = new_work_dir(spark, "graph-links")
    kb = KnowledgeBase.of(inputs["kb_entities"], inputs["kb_aliases"])
    sources = inputs["doc_pages"], kb, inputs.snapshot(), inputs["relation_rows"]
    end_to_end.link_through_graph(*sources, relations.DEFAULT_PROPERTIES, work_dir)
    return spark.read.parquet(f"{work_dir}/links")


def disambiguation_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per ambiguous name, how often the two scoring methods agree with each other and with the stored links."""
    inputs = QueryInputs(spark, data_dir)
    return disambiguation.compare_scoring_methods(
        inputs["mentions"], _build_page_graphs(inputs)
    )


def _load_edges(inputs: QueryInputs) -> DataFrame:
    return relations.to_edges(inputs["relation_rows"])


def _build_page_graphs(inputs: QueryInputs) -> disambiguation.PageGraphs:
    return disambiguation.PageGraphs(
        inputs["mentions"], inputs.index(), _load_edges(inputs)
    )


def _run_disambiguation(inputs: QueryInputs, method: str) -> DataFrame:
    output = new_work_dir(inputs.spark, "chosen-links")
    graph_jobs.disambiguate(
        inputs["mentions"], inputs.index(), _load_edges(inputs), output, method
    )
    return inputs.spark.read.parquet(output)
