"""Tests for graph-based page expansion when the relation key lists exceed the broadcast limit."""

from namebridge import scratch
from namebridge.operators.relation_keys import RelationKeys
from tests.support import rows_of, settings, shuffled_columns


def test_large_key_list_is_not_shuffled_per_mentioning_page(spark, monkeypatch):
    edges_df = spark.range(2, 700).selectExpr(
        "concat('Q', if(id < 60, 1, id)) AS head",
        "'P1' AS type",
        "concat('Q', id % 70 + 1) AS tail",
    )
    mentions_df = spark.range(60, 160).selectExpr(
        "string(id) AS page_key", "explode(array(1, id, id + 70)) AS node"
    )

    def expand_mentions():
        relation_keys = RelationKeys(edges_df)
        return relation_keys.expand_light(mentions_df.join(relation_keys.sizes, "node"))

    expected = rows_of(expand_mentions())
    monkeypatch.setattr(scratch, "MOST_BROADCAST_BYTES", 20_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        expanded_df = expand_mentions()
        assert rows_of(expanded_df) == expected and len(expected) > 500
        assert "binary" not in {dtype for _, dtype in shuffled_columns(expanded_df)}
