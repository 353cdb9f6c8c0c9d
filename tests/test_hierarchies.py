"""Tests for class and part-of hierarchies with cycles and unused nodes, checked against a reference traversal."""

import random
from collections import defaultdict

import pytest

from namebridge.functions.entity_types import TYPE_BY_UPPER_CLASS
from namebridge.operators import graph, hierarchies, lineages
from namebridge.operators.cycles import GraphCondensation
from tests.support import rows_of, table


def reach(edges: list[tuple[str, str]], *start_nodes: str) -> set[str]:
    adjacency = defaultdict(list)
    visited = set(start_nodes)
    stack = list(start_nodes)
    for node, ancestor in edges:
        adjacency[node].append(ancestor)
    while stack:
        unvisited = set(adjacency[stack.pop()]) - visited
        visited |= unvisited
        stack += unvisited
    return visited


def random_graph_edges(seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (f"Q{node}", f"Q{max(node + rng.randint(-7, 4), 1)}")
        for node in rng.choices(range(1, 70), k=110)
    ]


def cycle_edges(size: int) -> list[tuple[str, str]]:
    return [(f"Q{1000 + i}", f"Q{1000 + (i + 1) % size}") for i in range(size)]


def run_types_by_class(
    spark, classes: dict[str, list[str]], edges: list[tuple[str, str]]
) -> list[tuple]:
    claims = [
        (qid, "P31", class_id) for qid in classes for class_id in classes[qid]
    ] + [(a, "P279", b) for a, b in edges]
    claims_df = table(
        spark,
        "source_claims",
        "qid prop claim_value truthy",
        [(*claim, True) for claim in claims],
    )
    return rows_of(
        hierarchies.infer_types_from_classes(
            table(spark, "kb_entities", "qid", [(qid,) for qid in classes]), claims_df
        )
    )


def run_mention_rollup(
    spark, mentions: list[tuple[str, str]], edges: list[tuple[str, str]]
) -> list[tuple]:
    relations_df = table(
        spark,
        "relation_rows",
        "qid reln_id reln_type",
        [(*edge, "P131") for edge in edges],
    )
    return rows_of(
        hierarchies.rollup_mentions(
            table(spark, "mentions", "page_key qid", mentions), relations_df
        )
    )


@pytest.fixture
def closure_sizes(monkeypatch) -> list[int]:
    """Record the row count of each transitive closure computed during the test."""
    sizes = []

    def record_closure_size(edges):
        closure_df = graph.transitive_closure(edges)
        sizes.append(closure_df.count())
        return closure_df

    for module in (hierarchies, lineages):
        monkeypatch.setattr(module, "transitive_closure", record_closure_size)
    return sizes


@pytest.mark.parametrize("seed", [1, 4])
def test_condensation_merges_nodes_by_strongly_connected_component(spark, seed):
    chained_cycles = [
        edge
        for n in range(2000, 2040, 2)
        for edge in ((n, n + 1), (n + 1, n), (n + 1, n + 2))
    ]
    edges = list(
        {
            *random_graph_edges(seed),
            *cycle_edges(30),
            *((f"Q{node}", f"Q{ancestor}") for node, ancestor in chained_cycles),
        }
    )
    edges_df = spark.createDataFrame(edges, "node string, ancestor string")
    component_ids = dict(
        rows_of(
            GraphCondensation(edges_df).merged(
                edges_df.selectExpr("node AS id", "node"), "node"
            ),
            "id",
            "node",
        )
    )
    components = {
        node: {other for other in reach(edges, node) if node in reach(edges, other)}
        for node in component_ids
    }
    assert (
        component_ids == {node: min(members) for node, members in components.items()}
        and component_ids["Q1029"] == "Q1000"
    )


def test_inferred_types_match_reference_traversal(spark):
    rng = random.Random(2)
    edges = random_graph_edges(2)
    classes = {
        f"E{i}": [f"Q{rng.randrange(1, 75)}" for _ in range(i % 3)] for i in range(20)
    }
    reachable = {
        qid: reach(edges, *direct_classes) for qid, direct_classes in classes.items()
    }
    entity_types = {
        qid: [
            entity_type
            for class_id, entity_type in TYPE_BY_UPPER_CLASS.items()
            if class_id in ancestors
        ]
        for qid, ancestors in reachable.items()
    }
    assert run_types_by_class(spark, classes, edges) == sorted(
        (qid, [*entity_types[qid], "MISC"][0], len(reachable[qid])) for qid in classes
    )


def test_mention_rollup_matches_reference_traversal(spark):
    rng = random.Random(3)
    edges = random_graph_edges(3)
    mentions = [
        (f"p{rng.randrange(40)}", f"Q{rng.randrange(1, 80)}") for _ in range(150)
    ]

    def count_pages(ids: set[str]) -> int:
        return len({page for page, qid in mentions if qid in ids})

    descendants = {
        qid: reach([edge[::-1] for edge in edges], qid)
        for edge in edges
        for qid in edge
    }
    assert run_mention_rollup(spark, mentions, edges) == sorted(
        (qid, len(ids) - 1, count_pages({qid}), count_pages(ids))
        for qid, ids in descendants.items()
    )


def test_long_cycles_chains_and_unused_classes_do_not_inflate_closure(
    spark, closure_sizes
):
    chain_edges = [
        (f"Q{start + i}", f"Q{start + i + 1}")
        for start in (100_000, 200_000)
        for i in range(2000)
    ]
    classes = {"chained": ["Q100000"]} | {
        f"on {node}": [node] for node, _ in cycle_edges(10_000)
    }
    expected = [("chained", "MISC", 2001)] + [
        (qid, "PERSON", 10_001) for qid in sorted(classes)[1:]
    ]
    assert (
        run_types_by_class(
            spark, classes, [*cycle_edges(10_000), ("Q5000", "Q5"), *chain_edges]
        )
        == expected
    )

    rollup_rows = run_mention_rollup(
        spark, [("p", "Q1000"), ("q", "Q1000"), ("q", "Q1001")], cycle_edges(10_000)
    )
    assert rollup_rows == sorted(
        (qid, 9999, {"Q1000": 2, "Q1001": 1}.get(qid, 0), 2)
        for qid, _ in cycle_edges(10_000)
    )
    assert closure_sizes == [0, 0]


def test_rollup_of_deep_branching_hierarchy_uses_linear_space(spark, closure_sizes):
    depth = 5000
    main_path, branches, leaves = (
        [f"Q{start + level}" for level in range(depth)]
        for start in (10_000, 20_000, 30_000)
    )
    edges = [
        *zip(main_path[1:], main_path),
        *zip(branches, main_path),
        *zip(leaves, branches),
    ]
    mentions = [
        ("both ends", leaves[0]),
        ("both ends", leaves[-1]),
        ("middle", branches[2000]),
        ("middle", main_path[10]),
    ]
    expected = []
    for level in range(depth):
        leaf_page_count = int(level in (0, depth - 1))
        branch_page_count = int(level == 2000)
        expected += [
            (
                main_path[level],
                3 * (depth - level) - 1,
                int(level == 10),
                1 + (level <= 2000),
            ),
            (
                branches[level],
                1,
                branch_page_count,
                leaf_page_count + branch_page_count,
            ),
            (leaves[level], 0, leaf_page_count, leaf_page_count),
        ]
    assert run_mention_rollup(spark, mentions, edges) == sorted(expected)
    assert closure_sizes == [depth - 1]


def test_descendant_sums_span_path_segments_and_uncondensed_cycles(spark):
    edges = list(
        {
            *random_graph_edges(4),
            *cycle_edges(9),
            *((f"Q{node + 1}", f"Q{node}") for node in range(69, 90)),
        }
    )
    nodes = {node for edge in edges for node in edge}
    hierarchy = lineages.HeavyPathDecomposition(
        spark.createDataFrame([(node,) for node in nodes], "node string"),
        spark.createDataFrame(edges, "node string, ancestor string"),
    )
    sizes_df = hierarchy.sums_from_below(
        hierarchy.reached.groupBy("path", "depth").count(), stretch_nodes=3
    )
    assert rows_of(sizes_df) == sorted(
        (node, len(reach([edge[::-1] for edge in edges], node))) for node in nodes
    )
