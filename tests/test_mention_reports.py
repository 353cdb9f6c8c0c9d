"""Tests for mention reports and their handling of data skew."""

from pyspark.sql.functions import spark_partition_id

from namebridge.operators.mention_reports import compute_link_rates, with_standard_names
from tests.support import rows_of, settings, get_shuffle_columns, table


def test_link_rates_aggregate_mentions_before_entity_join(spark):
    rows = [
        ("a", "ORG", "p1", "Q1"),
        ("a", "ORG", "p1", "Q2"),
        ("a", "GPE", "p1", "NIL"),
        ("b", "ORG", "p1", None),
    ]
    mentions_df = table(
        spark,
        "mentions",
        "collection entity_type page_key qid",
        [*rows, *[("b", "ORG", "p2", "Q1")] * 4],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rates_df = compute_link_rates(
            mentions_df, table(spark, "kb_entities", "qid", [("Q1",), ("NIL",)])
        )
        assert rows_of(rates_df) == [
            (None, None, 8, 6, 5, 2, 0.75),
            ("a", None, 3, 2, 1, 1, 2 / 3),
            ("a", "GPE", 1, 0, 0, 1, 0.0),
            ("a", "ORG", 2, 2, 1, 1, 1.0),
            ("b", None, 5, 4, 4, 2, 0.8),
            ("b", "ORG", 5, 4, 4, 2, 0.8),
        ]
        assert not any(
            {"page_key", "qid"} <= dict(columns).keys()
            for columns in get_shuffle_columns(rates_df)
        )


def test_standard_name_join_avoids_skew_from_unlinked_mentions(spark):
    mentions_df = spark.range(4000).selectExpr(
        "'Ana' AS entity_name",
        "int(id % 9) AS span_start",
        "9 AS span_end",
        "'ORG' AS entity_type",
        "if(id = 0, 'Q1', if(id < 200, NULL, 'NIL')) AS wikipedia",
        "string(id div 9) AS file_name",
    )
    entities_df = table(
        spark, "kb_entities", "qid label", [("Q1", "Ana"), ("NIL", "nobody")]
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        labeled_df = with_standard_names(mentions_df, entities_df).withColumn(
            "task", spark_partition_id()
        )
        assert rows_of(labeled_df.groupBy("item_label").count()) == [
            (None, 199),
            ("Ana", 1),
            ("nobody", 3800),
        ]
        assert (
            max(
                row_count
                for _, row_count in rows_of(labeled_df.groupBy("task").count())
            )
            < 1000
        )
