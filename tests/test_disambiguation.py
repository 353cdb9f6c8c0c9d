"""Test graph disambiguation scores against pairwise reference implementations."""

import random
from collections import defaultdict
from itertools import count

import pytest

from namebridge.operators.aliases import AliasIndex
from namebridge.operators.disambiguation import PageGraphs
from namebridge.operators.relation_keys import HUB_DEGREE_THRESHOLD
from namebridge.operators.relations import to_edges
from namebridge.queries import graph_sql
from namebridge.queries.graph import disambiguate_in_rounds
from namebridge.queries.inputs import QueryInputs
from namebridge.queries.inputs_sql import CANDIDATES_CTE, EDGES_CTE
from namebridge.sources import schemas
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb, table


def brute_force_disambiguate(mentions, aliases, edges):
    candidates = defaultdict(set)
    neighbors = defaultdict(list)
    names_by_page = defaultdict(set)
    for qid, label in aliases:
        candidates[label].add(qid)
    for head, _, tail in set(edges):
        neighbors[head].append(tail)
    for page, name in mentions:
        names_by_page[page].add(name)

    def score_pair(qid, ref_qid):
        bonus = (
            2
            if qid == ref_qid
            else int(ref_qid in neighbors[qid] or qid in neighbors[ref_qid])
        )
        return (
            sum(tail in neighbors[ref_qid] for tail in neighbors[qid])
            / len(neighbors[qid])
            + bonus
        )

    for page, page_names in names_by_page.items():
        references = {
            qid
            for name in page_names
            if len(candidates[name]) == 1
            for qid in candidates[name]
            if neighbors[qid]
        }
        unresolved = {name for name in page_names if len(candidates[name]) > 1}
        for round_number in count(1):
            resolved = {}
            for name in unresolved:
                scores = sorted(
                    (sum(score_pair(qid, ref_qid) for ref_qid in references), qid)
                    for qid in candidates[name]
                    if neighbors[qid]
                )
                if (
                    scores
                    and scores[-1][0] > 0
                    and all(
                        scores[-1][0] - other_score > 1e-9
                        for other_score, _ in scores[:-1]
                    )
                ):
                    resolved[name] = scores[-1][1]
                    yield page, name, resolved[name], round_number, scores[-1][0]
            if not resolved:
                break
            references |= set(resolved.values())
            unresolved -= set(resolved)
        yield from ((page, name, "NIL", None, None) for name in unresolved)


@pytest.mark.parametrize(
    "hub_degree", [HUB_DEGREE_THRESHOLD, 1], ids=["light pages", "heavy pages"]
)
def test_iterative_disambiguation_matches_brute_force_on_dense_graph(spark, hub_degree):
    rng = random.Random(3)
    qids = [f"Q{i}" for i in range(1, 60)]
    aliases = [(rng.choice(qids), f"name {rng.randrange(25)}") for _ in range(60)]
    edges = [(rng.choice(qids), rng.choice("ab"), rng.choice(qids)) for _ in range(110)]
    edges += (
        [(head, "c", tail) for head, _, tail in edges[:10]]
        + edges[:5]
        + [("Q1", "a", "Q1")]
    )
    mentions = [
        (f"page {rng.randrange(40)}", f"name {rng.randrange(27)}") for _ in range(300)
    ]
    entities = table(spark, "kb_entities", "qid", [(qid,) for qid in qids])
    graphs = PageGraphs(
        table(spark, "mentions", "page_key entity_name", mentions),
        AliasIndex.of(entities, table(spark, "kb_aliases", "qid label", aliases)),
        spark.createDataFrame(
            [*edges, ("Q2", "a", None), ("Q2", "a", "HQ3")], schemas.EDGE_SCHEMA
        ),
        hub_degree,
    )
    expected = list(brute_force_disambiguate(mentions, aliases, edges))
    assert {row[3] for row in expected} >= {None, 1, 2, 3}
    assert_same_rows(graphs.choose_in_rounds().collect(), expected)


def test_iterative_disambiguation_matches_brute_force_on_standard_tables(spark, tables):
    with connect_duckdb(tables) as connection:
        mentions = connection.sql(
            "SELECT page_key, entity_name FROM mentions"
        ).fetchall()
        aliases = connection.sql(
            f"WITH {CANDIDATES_CTE} SELECT qid, entity_name FROM options"
        ).fetchall()
        edges = connection.sql(
            f"WITH {EDGES_CTE} SELECT qid, reln_type, reln_id FROM edges"
        ).fetchall()
    assert_same_rows(
        disambiguate_in_rounds(spark, str(tables)).collect(),
        list(brute_force_disambiguate(mentions, aliases, edges)),
    )


def test_scores_match_sql_with_low_hub_degree_threshold(spark, tables):
    inputs = QueryInputs(spark, str(tables))
    graphs = PageGraphs(
        inputs["mentions"],
        inputs.index(),
        to_edges(inputs["relation_rows"]),
        hub_degree=1,
    )
    assert_matches_sql(
        graphs.target_scores().drop("rank"), tables, graph_sql.TARGET_OVERLAP_SCORES
    )
    assert_matches_sql(
        graphs.reference_scores().drop("rank"),
        tables,
        graph_sql.REFERENCE_OVERLAP_SCORES,
    )
