"""Tests for graph algorithms on topologies that are rare in real data: long chains, cycles and alternate paths."""

import random

from namebridge import scratch
from namebridge.operators import graph
from namebridge.operators.graph import (
    connected_components,
    shortest_distances,
    resolve_chains,
    page_rank,
    transitive_closure,
)
from tests.support import rows_of


def pairs(spark, rows, schema="head long, tail long"):
    return spark.createDataFrame(rows, schema).coalesce(2)


def test_resolve_chains_handles_long_chains_and_excludes_cycles(spark):
    chain_edges = [(node, node - 1) for node in range(1, 3000)]
    cyclic_edges = [(-1, -2), (-2, -3), (-3, -2), (-4, -4)]
    resolved_df = resolve_chains(
        pairs(spark, chain_edges + cyclic_edges, "node long, target long")
    )
    assert rows_of(resolved_df) == [(node, 0, node) for node in range(1, 3000)]


def test_transitive_closure_handles_deep_hierarchy_ending_in_cycle(spark):
    edges = [(node, node + 1) for node in range(70)] + [(70, 68), (3, 3), (0, 1)]
    expected = {
        (node, ancestor) for ancestor in range(71) for node in range(ancestor)
    } | {(70, 68), (70, 69), (69, 68)}
    assert rows_of(
        transitive_closure(pairs(spark, edges, "node long, ancestor long"))
    ) == sorted(expected)


def test_shortest_distances_match_breadth_first_search(spark):
    rng = random.Random(4)
    edges = {(node, node + 1) for node in range(900)} | {
        (rng.randrange(900), rng.randrange(1, 900)) for _ in range(25)
    }
    edges |= {(-1, -2), (-2, -1), (-2, 40), (-3, -4)}
    expected, frontier = {}, {0: 0}
    while frontier:
        expected |= frontier
        frontier = {
            tail: frontier[head] + 1
            for head, tail in edges
            if head in frontier and tail not in expected
        }
    assert rows_of(
        shortest_distances(spark.range(1).toDF("node"), pairs(spark, list(edges)))
    ) == sorted(expected.items())


def test_shortest_distances_converge_in_few_iterations_on_deep_layered_graph(
    spark, monkeypatch
):
    steps = []

    def record_step(df, step=1, **metrics):
        steps.append(step)
        return scratch.measured(df, step, **metrics)

    monkeypatch.setattr(graph, "measured", record_step)
    layers = [[0], *([2 * level - 1, 2 * level] for level in range(1, 500))]
    edges = [
        (head, tail)
        for layer, next_layer in zip(layers, layers[1:])
        for head in layer
        for tail in next_layer
    ]
    distances_df = shortest_distances(spark.range(1).toDF("node"), pairs(spark, edges))
    assert rows_of(distances_df) == [
        (node, level) for level, layer in enumerate(layers) for node in layer
    ]
    assert max(steps) < 25


def test_connected_components_handles_long_path_star_pair_and_self_loop(spark):
    path = list(range(100, 2100))
    random.Random(5).shuffle(path)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 50) for leaf in range(10, 40)),
        (2, 1),
        (1, 2),
        (7, 7),
    ]
    components = [path, [50, *range(10, 40)], [1, 2], [7]]
    expected = sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )
    assert rows_of(connected_components(pairs(spark, edges))) == expected


def test_empty_edge_list_returns_no_nodes(spark):
    assert connected_components(pairs(spark, [])).isEmpty()
    assert page_rank(pairs(spark, []), iterations=2).isEmpty()


def test_page_rank_iterations_do_not_broadcast_scores(spark, monkeypatch):
    captured_dfs = []

    def make_spy(save_fn):
        return lambda df, *args, **kwargs: captured_dfs.append(df) or save_fn(
            df, *args, **kwargs
        )

    for name in ("measured", "lookup_table"):
        monkeypatch.setattr(graph, name, make_spy(getattr(scratch, name)))
    ranks_df = page_rank(
        pairs(spark, [(node, (node + 1) % 50) for node in range(50)]), iterations=3
    )
    assert {round(score, 12) for _, score in ranks_df.collect()} == {0.02} and len(
        captured_dfs
    ) == 4
    assert not any(
        "Broadcast" in df._jdf.queryExecution().executedPlan().toString()
        for df in captured_dfs
    )
