"""Validate similarity searches that avoid all-pairs comparison, and sketch estimates, against brute force."""

import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, explode, lit, size

from namebridge import scratch
from namebridge.operators import neighbours, sketches
from namebridge.operators.aliases import AliasIndex
from namebridge.operators.entity_pairs import (
    MAX_ENUMERATED_SET_SIZE,
    find_most_similar_by_relations,
    compute_cooccurrence,
)
from namebridge.operators.neighbours import find_nearest_entities
from namebridge.operators.relinking import find_fuzzy_aliases
from namebridge.queries import graph, knowledge_base, mentions, mentions_sql
from namebridge.queries.inputs import QueryInputs
from namebridge.queries.inputs_sql import (
    CANDIDATES_CTE,
    EDGES_CTE,
    IS_PUBLISHABLE,
    IS_UNLINKED,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    rows_of,
    table,
)


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def assert_best_matches(result_df, edges):
    tails = defaultdict(set)
    for head, tail in edges:
        tails[head].add(tail)

    def dice(a, b):
        return 2 * len(tails[a] & tails[b]) / (len(tails[a]) + len(tails[b]))

    best_scores = [
        (head, max(dice(head, other) for other in tails if other != head))
        for head in tails
    ]
    actual = result_df.collect()
    assert assert_same_rows(
        [(row.head, row.overlap) for row in actual],
        [row for row in best_scores if row[1] >= 0.6],
    )
    assert all(
        head != other and overlap == pytest.approx(dice(head, other))
        for head, other, overlap in actual
    )


def assert_nearest_neighbors(result_df, vectors, least_recall):
    unit_vectors = {
        qid: np.array(vector) / np.linalg.norm(vector)
        for qid, vector in vectors
        if any(vector)
    }
    matrix = np.array(list(unit_vectors.values()))
    k = min(5, len(unit_vectors) - 1)
    rows = rows_of(result_df, "qid", "place", "neighbour", "cosine")
    assert [row[:2] for row in rows] == [
        (qid, rank + 1) for qid in sorted(unit_vectors) for rank in range(k)
    ]
    assert len(
        {(qid, neighbour) for qid, _, neighbour, _ in rows if qid != neighbour}
    ) == len(rows)
    assert np.allclose(
        [row[3] for row in rows],
        [unit_vectors[qid] @ unit_vectors[neighbour] for qid, _, neighbour, _ in rows],
    )
    assert all(a[3] >= b[3] for a, b in zip(rows, rows[1:]) if a[0] == b[0])
    kth_cosine = {
        qid: np.sort(matrix @ unit_vector)[-k - 1]
        for qid, unit_vector in unit_vectors.items()
    }
    assert sum(
        cosine >= kth_cosine[qid] - 1e-6 for qid, _, _, cosine in rows
    ) >= least_recall * len(rows)


def test_cooccurrence_matches_sql_with_small_block_size(spark, tables):
    inputs = QueryInputs(spark, str(tables))
    result_df = compute_cooccurrence(
        inputs["mentions"], inputs["kb_entities"], inputs["relation_rows"], block=3
    )
    assert_matches_sql(result_df, tables, mentions_sql.ENTITY_COOCCURRENCE)


def test_cooccurrence_counts_dense_pages_without_pair_explosion(spark):
    entities_df = spark.range(100_000).select(concat(lit("Q"), "id").alias("qid"))
    dense_pages_df = entities_df.select(
        explode(lit(["index", "register"])).alias("page_key"), "qid"
    )
    mentions_df = dense_pages_df.union(
        spark.createDataFrame([("letter", "Q1"), ("letter", "Q2")])
    )
    relations_df = table(spark, "relation_rows", "qid reln_id", [("Q2", "Q1")])
    assert rows_of(compute_cooccurrence(mentions_df, entities_df, relations_df)) == [
        ("Q1", "Q2", 3, 1.0, True)
    ]


@pytest.mark.parametrize("largest_listed", [MAX_ENUMERATED_SET_SIZE, 2])
def test_relation_similarity_finds_all_best_matches(spark, largest_listed):
    rng = random.Random(6)
    base_sets = [
        rng.sample(range(60), rng.choice([1, 2, 3, 7, 10, 11, 25])) for _ in range(70)
    ]
    edges = {
        (head, tail)
        for head in range(200)
        for tail in [*rng.choice(base_sets), *rng.sample(range(6), rng.randrange(3))]
        if head % 3 == 0 or rng.random() < 0.8
    }
    assert_best_matches(
        find_most_similar_by_relations(
            spark.createDataFrame(list(edges), "head long, tail long"),
            largest_listed=largest_listed,
        ),
        edges,
    )


def test_relation_similarity_has_high_recall_for_large_sets_of_frequent_tails(spark):
    rng = np.random.default_rng(3)
    adjacency = rng.permuted(np.tile(np.arange(50) < 12, (1500, 1)), axis=1).astype(int)
    overlaps = (adjacency @ adjacency.T - 12 * np.eye(1500)) / 12
    edges_df = spark.createDataFrame(
        np.argwhere(adjacency).tolist(), "head long, tail long"
    )
    matches = find_most_similar_by_relations(edges_df, most_holders=20).collect()
    assert all(
        0.6 <= overlap == pytest.approx(overlaps[head, other])
        for head, other, overlap in matches
    )
    num_near_best = sum(
        overlap >= overlaps[head].max() - 0.1 for head, _, overlap in matches
    )
    assert num_near_best >= 0.98 * np.sum(overlaps.max(axis=1) >= 0.6) > 100


def test_relation_similarity_handles_near_duplicates_and_large_sets_without_pair_explosion(
    spark,
):
    near_duplicates_df = spark.range(3000).selectExpr(
        "id AS head",
        "explode(concat(sequence(1L, 9), sequence(-3 * id - 3, -3 * id - 1)))",
    )
    large_sets_df = spark.range(12_000).selectExpr(
        "stack(2, -1L, id + 100, -2L, id + 3100)"
    )
    result_df = find_most_similar_by_relations(
        near_duplicates_df.union(large_sets_df).toDF("head", "tail")
    )
    assert rows_of(result_df.groupBy("overlap").count()) == [(0.75, 3002)]


def test_similar_entities_query_matches_brute_force(spark, tables):
    with connect_duckdb(tables) as connection:
        edges = connection.sql(
            f"WITH {EDGES_CTE} SELECT head, tail FROM edges"
        ).fetchall()
    assert_best_matches(graph.similar_entities_by_relations(spark, str(tables)), edges)


def test_fuzzy_matching_finds_all_aliases_at_edit_distance_one(spark):
    rng = random.Random(7)
    labels, names = (
        {"".join(rng.choices("a😀 ", k=rng.randint(4, 8))) for _ in range(400)}
        for _ in range(2)
    )
    labels.add("ab" * 2000)
    names.add("ab" * 1000 + "b" + "ab" * 1000)
    for length in (199, 200, 201, 202):
        labels.add(label := "".join(rng.choices("abc", k=length)))
        names |= {
            label[:i] + inserted + label[i + num_deleted :]
            for i in (0, 99, 100, 198)
            for inserted in ("", "x")
            for num_deleted in (0, 1)
        }
    aliases_df = table(
        spark,
        "kb_aliases",
        "qid label",
        [("Q1", label) for label in labels] + [("Q2", "unusable")],
    )
    unlinked_df = table(
        spark,
        "mentions",
        "entity_name qid",
        [(name, "") for name in [*names, *names, "unusablx"]],
    )
    result_df = find_fuzzy_aliases(
        unlinked_df,
        AliasIndex.of(table(spark, "kb_entities", "qid", [("Q1",)]), aliases_df),
    )
    expected = [
        (name, label, 1)
        for name in names - labels
        for label in labels
        if len(name) > 5 and is_one_edit_apart(name, label)
    ]
    assert assert_same_rows(result_df.collect(), expected) > 100


def test_fuzzy_alias_query_matches_brute_force(spark, tables):
    with connect_duckdb(tables) as connection:
        names = connection.sql(
            f"SELECT DISTINCT entity_name FROM mentions WHERE {IS_UNLINKED}"
        ).fetchall()
        labels = dict(
            connection.sql(
                f"WITH {CANDIDATES_CTE} SELECT entity_name, candidates FROM options"
            ).fetchall()
        )
    query_names = [name for (name,) in names if len(name) > 5 and name not in labels]
    expected = [
        (name, *label)
        for name in query_names
        for label in labels.items()
        if is_one_edit_apart(name, label[0])
    ]
    assert assert_same_rows(
        mentions.fuzzy_alias_candidates(spark, str(tables)).collect(), expected
    )


def test_nearest_entities_query_meets_recall_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    vectors = (
        knowledge_base.entity_vectors(spark, data_dir).select("qid", "vector").collect()
    )
    assert_nearest_neighbors(
        knowledge_base.nearest_entities_by_vector(spark, data_dir),
        vectors,
        least_recall=0.95,
    )


@pytest.mark.parametrize(("different", "copies"), [(300, 150), (3, 0), (1, 8), (1, 0)])
def test_nearest_entities_handles_unclustered_duplicate_and_zero_vectors(
    spark, different, copies
):
    points = np.random.default_rng(8).normal(size=(different, 300)).tolist()
    vectors = [
        (f"Q{i}", vector)
        for i, vector in enumerate([*points, *[points[0]] * copies, [0.0] * 300])
    ]
    vectors_df = spark.createDataFrame(vectors, "qid string, vector array<double>")
    assert_nearest_neighbors(
        find_nearest_entities(vectors_df, block=16), vectors, least_recall=0.95
    )


def test_vector_probing_many_small_cells_is_not_replicated(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_tiles", Mock(wraps=neighbours._tiles))
    points = np.random.default_rng(7).normal(size=(900, 300))
    vectors = [(f"Q{i}", vector) for i, vector in enumerate(points.tolist())]
    result_df = find_nearest_entities(
        spark.createDataFrame(vectors, "qid string, vector array<double>")
    )
    assert_nearest_neighbors(result_df, vectors, least_recall=0.95)
    num_rows, num_probes = (
        neighbours._tiles.call_args.args[0]
        .agg(F.count("*"), F.sum(size("leaves")))
        .first()
    )
    assert num_rows == 900 and num_probes > 20 * num_rows


def test_nearest_entities_with_multilevel_index(spark):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(40, 300)).repeat(30, axis=0) + rng.normal(
        scale=0.6, size=(1200, 300)
    )
    vectors = [(f"Q{i}", vector) for i, vector in enumerate(points.tolist())]
    vectors_df = spark.createDataFrame(vectors, "qid string, vector array<double>")
    assert_nearest_neighbors(
        find_nearest_entities(vectors_df, fan_out=6), vectors, least_recall=0.95
    )


def test_nearest_entities_shuffles_packed_descriptions_without_broadcasting_entities(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)]
    checkpoint_inputs = []
    vocabulary = list(zip(words, rng.normal(size=(60, 300)).tolist()))
    descriptions = [(f"Q{i}", " ".join(rng.choice(words, i % 5))) for i in range(400)]
    table(spark, "word_vectors", "word vector", vocabulary).write.parquet(
        f"{tmp_path}/word_vectors.parquet"
    )
    table(spark, "kb_entities", "qid description", descriptions).write.parquet(
        f"{tmp_path}/kb_entities.parquet"
    )
    monkeypatch.setattr(neighbours, "_tiles", Mock(wraps=neighbours._tiles))
    monkeypatch.setattr(
        neighbours,
        "checkpointed",
        lambda df: checkpoint_inputs.append(df) or scratch.checkpointed(df),
    )
    result_df = knowledge_base.nearest_entities_by_vector(spark, str(tmp_path))
    vectors = rows_of(
        knowledge_base.entity_vectors(spark, str(tmp_path)), "qid", "vector"
    )
    assert_nearest_neighbors(result_df, vectors, least_recall=0.95)
    assert (
        neighbours._tiles.call_args.args[0].agg(F.max(F.length("direction"))).first()[0]
        == 16
    )
    for df in (*checkpoint_inputs, result_df):
        assert (
            "BroadcastHashJoin [qid"
            not in df._jdf.queryExecution().executedPlan().toString()
        )


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    num_rows = 1_500_000
    name_counts = {"hot": 500_000, "just enough": 1500, "too rare": 749}
    when_clauses, upper_bound = "", 0
    for name, count in name_counts.items():
        upper_bound += count
        when_clauses += f" WHEN id * 7 % {num_rows} < {upper_bound} THEN '{name}'"
    estimates = dict(
        sketches.estimate_frequent_names(
            spark.range(num_rows).selectExpr(
                f"CASE {when_clauses} ELSE string(id) END AS entity_name"
            )
        ).collect()
    )
    assert estimates == pytest.approx(
        {"hot": 500_000, "just enough": 1500}, abs=0.0005 * num_rows
    )


def test_frequent_unlinked_query_is_within_error_bounds(spark, data_root):
    with connect_duckdb(data_root / "sf0.01") as connection:
        names = connection.sql(
            f"SELECT entity_name FROM mentions WHERE {IS_UNLINKED} AND {IS_PUBLISHABLE}"
        ).fetchall()
    counts = Counter(name for (name,) in names)
    estimates = dict(
        mentions.approx_frequent_unlinked(spark, str(data_root / "sf0.01")).collect()
    )
    assert {name for name in counts if counts[name] >= 0.001 * len(names)} <= set(
        estimates
    )
    assert all(
        counts[name] >= 0.0005 * len(names) >= abs(estimate - counts[name])
        for name, estimate in estimates.items()
    )
