"""Test detection of entity link changes between two runs."""

from namebridge.operators.linking import find_changed_links
from namebridge.sources.stores import LINKED_PAGES_SCHEMA
from tests.support import _flatten_plan, rows_of, settings


def test_explodes_only_changed_link_arrays(spark):
    def make_linked_pages(**qids_by_page):
        pages = qids_by_page | {"kept": ["Q1"] * 500}
        rows = [
            (
                key,
                [(start, start + 1, "ORG", "A", qid) for start, qid in enumerate(qids)],
            )
            for key, qids in pages.items()
        ]
        return spark.createDataFrame(rows, LINKED_PAGES_SCHEMA).coalesce(1)

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        changes = find_changed_links(
            make_linked_pages(a=["Q1", "Q2"], b=["Q1"], c=[]),
            make_linked_pages(a=["Q1", "Q3"], c=["Q4"], d=["Q5"]),
        )
        assert rows_of(changes) == [
            ("a", 1, 2, "A", "Q2", "Q3", "moved"),
            ("b", 0, 1, "A", "Q1", None, "lost"),
            ("c", 0, 1, "A", None, "Q4", "gained"),
            ("d", 0, 1, "A", None, "Q5", "gained"),
        ]
        changes.collect()
    generate_nodes = [
        node
        for node in _flatten_plan(changes._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Generate"
    ]
    assert (
        sum(node.metrics().apply("numOutputRows").value() for node in generate_nodes)
        == 7
    )
